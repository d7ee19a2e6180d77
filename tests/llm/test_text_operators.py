"""Operators that read or judge texts, against plain Python on small rows that the tests make up."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from centwise.llm import jaccard_join, quality_rules
from centwise.llm.byte_bpe import SPLIT_PATTERN, decode_texts, encode_texts, read_ranks
from centwise.llm.jaccard_join import jaccard_components
from centwise.llm.language_id import identify_languages, language_examples
from centwise.llm.toxicity import learn_toxicity, score_toxicity
from centwise.llm.words import chunks
from corpus_pipeline import without_near_duplicates

compare = jaccard_join._compare
# Made up: texts that are empty, odd, long, equal or nearly equal.
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", " \n\t", "One", "one ", BASE, BASE.upper(), BASE + " end", BASE.replace("word30", "other"), "a b c　d", "x" * 3000,
         "don't  stop\n\nnow\r\n", "日本語 text \U0001f600!!", "#### $$$$ ####", "<|endoftext|>", "same words here again " * 40, "q " * 5000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "extra", 7) for i, t in enumerate(TEXTS)] + [(5, BASE, "extra", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, mix_size int")


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())


def test_words_of_batches():
    texts = [*TEXTS, "ends with a word", "Ünï"]
    got = [[c.word(i).encode() for i in range(a, b)] for c in chunks(pa.array(texts), chunk_bytes=500) for a, b in zip(c.word_bounds, c.word_bounds[1:])]
    assert got == [words_of(t) for t in texts]


def test_encoding_equals_the_public_tokenizer_and_decodes(documents):
    ranks = read_ranks()
    public = tiktoken.Encoding("public", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_texts(encode_texts(documents, ranks), ranks).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == public.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    at_once = encode_texts(documents, ranks, decode=True)
    assert sorted(map(str, at_once.collect())) == sorted(map(str, rows))


def brute_components(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = words_of(text)
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_jaccard_components_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = list(enumerate(TEXTS))
    for family in range(12):  # sets around the boundary between the light and the heavy side, and far above it
        size = [5, 8, 14, 16, 17, 18, 20, 30, 60, 90, 150, 300][family]
        base = [f"f{family}w{i}" for i in range(size)]
        for _ in range(8):
            copy = list(base)
            for place in rng.integers(0, size, rng.integers(0, 3)):
                copy[place] = f"new{rng.integers(1 << 30)}"
            rows.append((len(rows), " ".join(copy[rng.integers(0, 2) :])))
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows, 4, 85)


def test_common_phrases_link_nothing(spark, monkeypatch):
    # Made up: 1,500 texts, each of 12 out of 60 phrases of ten words, and one near copy of the first.
    rng = np.random.default_rng(9)
    phrases = [" ".join(f"p{i}w{k}" for k in range(10)) for i in range(60)]
    texts = [" ".join(phrases[i] for i in rng.permutation(60)[:12]) for _ in range(1500)]
    monkeypatch.setattr(jaccard_join, "LIST_PART", 100)
    families = []
    monkeypatch.setattr(jaccard_join, "_compare", lambda texts, sets, found, *rest: families.append(found) or compare(texts, sets, found, *rest))
    rows = list(enumerate([*texts, texts[0] + " end"]))
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id != r.component_id} == {1500: 0}
    assert families[0].groupBy("component").count().agg(F.max("count")).first()[0] <= 20


def test_signatures_rule_out_no_similar_set():
    rng = np.random.default_rng(10)
    for size in (3, 40, 64, 65, 120, 130, 700, 3000):
        grams = rng.integers(0, 2**64, 2 * size, dtype=np.uint64)
        for keep in (0.5, 0.92, 0.93, 0.99):
            a, b = grams[:size], grams[size - int(keep * size) :][: max(1, int(size * (2 - keep)))]
            alike = 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))
            roots = jaccard_join.possibly_linked(np.array([len(a), len(b)]), [jaccard_join.signature(a), jaccard_join.signature(b)], 85)
            assert roots[1] == 0 or not alike


def test_pipeline_drops_copies_with_a_fifth_more_text(spark):
    # Made up: the second text shares 56 of 68 five-word runs with the first (0.82), the third 56 of 72 (0.78).
    texts = [BASE, BASE + "".join(f" a{i}" for i in range(12)), BASE + "".join(f" b{i}" for i in range(16))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in without_near_duplicates(spark, documents, "").collect()) == [0, 2]


def test_quality_counts(documents):
    rows = quality_rules.text_counts(documents, F.lit(None)).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        w = re.findall(r"[^ \t-\r]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
        grams = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if grams[tuple(w[i : i + 5])] > 1 for k in range(5)}
        want = (len(w), sum(map(len, w)), sum(text.count(c) for c in quality_rules.SYMBOLS), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[c] for c in quality_rules.COUNTS) == want


def test_binomial_bound():
    from math import comb

    for n, p in ((20, 0.1), (300, 0.03)):
        exact = [sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)) for k in range(n)]
        assert np.allclose([quality_rules.binomial_at_most(k, n, p) for k in range(n)], exact)
        assert quality_rules.allowed_rejections(n, p, 0.05) == sum(x <= 0.05 for x in exact) - 1


def test_few_hundred_good_documents_are_enough_to_reject_bad_ones(spark):
    # Made up: 500 plain texts labelled good in one language and 50 in another, and texts full of symbols in both.
    rows = [(i, " ".join(f"word{i + k}" for k in range(30)), "aa" if i < 500 else "bb") for i in range(550)]
    rows += [(1000 + i, " ".join(f"#$%{i + k}" for k in range(30)), "aa" if i < 5 else "bb") for i in range(10)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = documents.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    found = quality_rules.judged(documents, labels, stratum=F.col("lang"), base_failed=F.lit(False))
    assert sorted(r.doc_id for r in found.where("not kept").collect()) == [1000, 1001, 1002, 1003, 1004]


def test_language_examples_reach_past_a_shared_header(spark):
    # Made up: 20 texts that open with the same 500 characters.
    rows = [(i, "header " * 72 + "contents " * 400, "aa") for i in range(20)]
    examples = language_examples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert examples["aa"].count(b"contents") > examples["aa"].count(b"header")


def test_nearest_examples_equal_a_full_scan(spark):
    # Made up: 400 examples of 30 odd words and plain filler; most examples with odd words are toxic.
    rng = np.random.default_rng(8)
    rows = [(i, int(i % 3 == 0), " ".join(["plain"] * 3 + [f"odd{w}" for w in rng.zipf(1.5, 6) % 30 if i % 3 == 0 or w > 25])) for i in range(400)]
    examples = spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    index = learn_toxicity(examples, examples, margin=1.0)
    assert len(index.idf) > 10 and len(index.ids) > 128
    vectors = np.zeros((len(index.ids), len(index.idf)))
    for term, begins in enumerate(index.begins):
        own = slice(begins[0], begins[-1])
        vectors[index.examples[own], term] = index.weights[own]
    assert np.allclose((vectors**2).sum(axis=1), 1)
    for vector in vectors[::7]:
        terms = np.flatnonzero(vector)
        places, cosines = index.nearest(terms, vector[terms], 15)
        assert np.allclose(cosines, np.sort(vectors @ vector)[::-1][:15]) and np.allclose(cosines, vectors[places] @ vector)


def test_held_out_accuracy(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents, labels = read("documents"), read("labels")
    found = identify_languages(documents.where(held_out), language_examples(documents.where(~held_out)))
    assert found.where("lang = lang_pred").count() > 0.85 * found.count()
    index = learn_toxicity(documents, labels.where(~held_out))
    judged = score_toxicity(documents.where(held_out), index).join(labels, "doc_id")
    assert judged.where("toxicity >= 0.7 and toxic = 0").count() <= 2
    assert judged.where("toxicity >= 0.7 and toxic = 1").count() >= 0.5 * judged.where("toxic = 1").count()
