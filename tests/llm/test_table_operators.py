"""Mixing, chat trees, vector search and URL rules, on small rows that the tests make up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from centwise.llm import nearest_vectors as vector_search
from centwise.llm.byte_bpe import read_ranks
from centwise.llm.chat_tree import ChatCoder, escape, pack_conversations, unescape, unpack_conversations
from centwise.llm.components import connected_components
from centwise.llm.mixing import mixed, repeated, source_plan
from centwise.llm.nearest_vectors import nearest_vectors
from centwise.llm.url_filter import filter_urls


def water_filling(sizes: list[int], weights: list[float], most: int) -> list[float]:
    target, open_sources, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_sources:
        level = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if weights[i] * level > most * sizes[i]}
        for i in full or open_sources:
            target[i] = most * sizes[i] if full else weights[i] * level
        if not full:
            break
        left -= sum(target[i] for i in full)
        open_sources -= full
    return target


def test_mix_reaches_the_targets(spark):
    rng = np.random.default_rng(4)
    names = ["a", "b", "c", "é", None]
    rows = [(i, "w " * int(rng.integers(0, 50)), names[min(4, int(rng.exponential(1.2)))], "x") for i in range(600)]
    documents = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, source string, mix_taken string")
    documents = documents.withColumns({"mix_source": F.lit(1), "mix_cut": F.lit("x"), "mix_note": F.lit("kept")})
    plan = source_plan(documents)
    taken = mixed(documents, plan).select("source", "mix_size", "mix_taken", "mix_target").toPandas()
    assert len(taken) == 603 and (taken.mix_taken <= 3 * taken.mix_size).all()
    by_source = taken.fillna({"source": "~"}).groupby("source")
    sizes = by_source.mix_size.sum()
    order = ["a", "b", "c", "é", "~"]
    want = water_filling([int(sizes[n]) for n in order], [5, 2, 1, 5, 2], 3)
    assert np.allclose([by_source.mix_target.max()[n] for n in order], want)
    assert np.allclose([by_source.mix_taken.sum()[n] for n in order], want, atol=50)
    copies = repeated(documents, plan)
    assert copies.columns == documents.columns
    assert {tuple(r) for r in copies.select("mix_taken", "mix_source", "mix_cut", "mix_note").distinct().collect()} == {("x", 1, "x", "kept")}


def test_mix_of_blank_sources(spark):
    documents = spark.createDataFrame([(1, "a b c", "a"), (2, None, "b"), (3, " ", "b"), (4, "", None)], "doc_id long, text string, source string")
    taken = mixed(documents, source_plan(documents)).collect()
    assert {r.doc_id: (r.mix_source_size, r.mix_target, r.mix_taken) for r in taken} == {1: (3, 3.0, 3), 2: (0, 0.0, 0), 3: (0, 0.0, 0), 4: (0, 0.0, 0)}
    assert mixed(documents.limit(0), source_plan(documents.limit(0))).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 101), (103, 102), (102, 101)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(31)] + [(i, 100) for i in range(100, 104)]


@pytest.mark.parametrize("text", ["<|im_end|>", "<\\|im_end|>", "<\\\\|", "a<b|c\\", "<<|\n|>"])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations_survive_packing_and_share_turns(spark):
    # Chat turns made up for the test; some hold control strings, some conversations are equal.
    rows = [(c, t, ("user", "assistant")[t % 2], f"turn {t} " + ("" if t < 2 else f"of {c % 5} <|im_end|>")) for c in range(40) for t in range(1 + c % 4)]
    rows += [(50, 0, None, None), (50, None, "a\nb\\", "<|im_start|>")]
    ranks = read_ranks()
    packed = pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ranks, max_tokens=400)
    got = {r.conv_id: r for r in unpack_conversations(packed, ranks).collect()}
    for c in range(40):
        turns = [(r, x) for i, _, r, x in rows if i == c]
        assert [(t.role, t.text) for t in got[c].turns] == turns
        assert got[c].learned == "".join(x for r, x in turns if r == "assistant")
    assert [(t.role, t.text) for t in got[50].turns] == [("a\nb\\", "<|im_start|>"), ("", "")]
    written = sum(len(r.token_ids) // 4 for r in packed.collect())
    assert written < sum(s["last"] - s["first"] for r in packed.collect() for s in r.segments) / 2


@pytest.mark.parametrize("max_tokens", [60, 1 << 20])
def test_every_turn_attends_to_its_own_conversation(spark, max_tokens):
    # Chat turns made up for the test: conversations branch off from each other after one to four turns.
    rng = np.random.default_rng(3)
    rows = [(c, t, ("user", "assistant")[t % 2], f"said {rng.integers(2)}") for c in range(60) for t in range(rng.integers(1, 6))]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ranks = read_ranks()
    coder = ChatCoder(ranks)
    packed = pack_conversations(conversations, ranks, max_tokens=max_tokens)
    sequences = {}
    for row in packed.collect():
        sequences.setdefault(row.pack, []).append(row)
    assert len(sequences) > 1 or max_tokens > 60
    for members in sequences.values():
        members.sort(key=lambda r: r.place)
        ids = np.frombuffer(b"".join(r.token_ids for r in members), "<u4")
        beginnings = {}
        for row in members:
            turns = [coder.turn(r, x)[0] for c, _, r, x in rows if c == row.conv_id]
            assert [s.position for s in row.segments] == [sum(map(len, turns[:i])) for i in range(len(turns))]
            assert [ids[s.first : s.last].tolist() for s in row.segments] == turns
            for i, s in enumerate(row.segments):
                assert beginnings.setdefault(str(turns[: i + 1]), (s.first, s.last)) == (s.first, s.last)
        assert sum(last - first for first, last in beginnings.values()) == len(ids)
    alike = [sorted(map(str, unpack_conversations(packed, ranks, in_order=o).collect())) for o in (False, True)]
    assert alike[0] == alike[1] and len(alike[0]) == 60


@pytest.mark.parametrize("hashes, block", [(None, 16_384), (3, 16_384), (2, 7)])
def test_nearest_vectors_with_copies_and_unusable_rows(spark, monkeypatch, hashes, block):
    monkeypatch.setattr(vector_search, "_BLOCK", block)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 400)] + 0.3 * rng.normal(size=(400, 16))
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (450, [0.0] * 16), (500, [float("nan")] * 16), (550, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, hashes=hashes).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 50):
        near = (unit * unit[q]).sum(axis=1)
        near[q] = -2
        own = found[found.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own.score, near[own.vec_id])
        hits += len({*np.lexsort((np.arange(400), -near.round(12)))[:5]} & {*own.vec_id})
    assert hits >= 36 and set(found.query_id) == set(range(0, 400, 50))


def test_nearest_vectors_of_few_or_no_rows(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [(r.rank, r.vec_id) for r in nearest_vectors(rows, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest_vectors(rows.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors(rows.limit(1), F.lit(True)).count() == 0


def test_url_rules(spark):
    urls = [None, "no address", "http://A.Example.NET/en/1?x", "http://example.net/de", "https://x.org/fr/#a", "ftp://badnet/", "http://example.com/de/", "http://net", "http://q.example.com/en/"]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls * 3)), "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: (r.host, r.path, r.rule) for r in filter_urls(pages, rules).collect()}
    assert len(got) == 27
    assert [got[i] for i in range(9)] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de", "net/"), ("x.org", "/fr/", "org/fr/"),
        ("badnet", "/", None), ("example.com", "/de/", "example.com/de/"), ("net", "", None), ("q.example.com", "/en/", None),
    ]


def test_url_model_beats_the_suffix(spark):
    # Made up: pages with many parameters are blocked and others allowed, under one suffix in equal, under another in unequal numbers.
    rng = np.random.default_rng(12)
    urls = []
    for i in range(1200):
        spam = rng.random() < (0.5 if i % 2 else 0.3)
        section = "new" if i % 3 == 0 else "bad" if spam else "good"
        query = "?" + "&".join(f"k{k}={rng.integers(1000, 9999)}" for k in range(6)) if spam else ""
        urls.append((i, f"http://w{rng.integers(50)}.site.{('com', 'org')[i % 2]}/{section}/{rng.integers(100)}{query}", spam))
    pages = spark.createDataFrame(urls, "page_id long, url string, spam boolean")
    rules = {f"{suffix}/{section}/": verdict for suffix in ("com", "org") for section, verdict in (("bad", "block"), ("good", "allow"))}
    unruled = filter_urls(pages, rules).where("rule is null").join(pages, "page_id").collect()
    assert len(unruled) == 400
    right = sum((r.verdict == "block") == r.spam for r in unruled)
    assert right > 0.95 * len(unruled)
    assert filter_urls(pages.limit(0), rules).count() == 0
