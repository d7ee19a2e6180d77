"""The filter audit against applying all filters one by one, on small rows that the tests make up."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from centwise.llm import filter_audit as audit


def fails(text: str) -> set[str]:
    words = re.findall(r"[^ \t-\r]+", text)
    found = {"A"} if len(words) < 50 else set()
    found |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
    found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
    return found | ({"D"} if re.search("[#$%&*|]", text) else set())


def brute_force(documents, labels):
    failed = []
    for i, text, source in documents:
        copy = any(i is not None and j is not None and j < i and (t or "") == (text or "") for j, t, _ in documents)
        failed.append((i, source or "", fails(text or "") | ({"E"} if copy else set())))
    good, toxic = ({i for i, *x in labels if i is not None and x[k] == 1} for k in (0, 1))
    rows, shapley = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in {s for _, s, _ in failed}:
            left = [(i, f) for i, s, f in failed if s == part]
            all_of_it = left
            for step, f in enumerate(order, 1):
                removed = [i for i, x in left if f in x]
                left = [(i, x) for i, x in left if f not in x]
                rows[part, order, step] = [
                    len(left), len(removed), sum(f in x for _, x in all_of_it) - len(removed), sum(x == {f} for _, x in all_of_it),
                    len([i for i in removed if i in good]), len([i for i in removed if i in toxic]),
                ]
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_equals_applying_the_filters(spark, monkeypatch):
    monkeypatch.setattr(audit, "RANGE_BYTES", 10_000)
    rng = np.random.default_rng(5)
    texts = [None, "", " ", "#", "A", "ü" * 30, "x " * 5000] + [
        " ".join(f"{'W' if i % 3 else 'w'}ord{w}{'#' if i % 7 == 0 else ''}" for w in rng.integers(0, (20, 2000)[i % 2], int(rng.integers(30, 90)))) for i in range(60)
    ]
    shared = "the same header on many texts " * 10
    texts += [shared + str(i) for i in range(50)] + [shared]
    documents = [(int(i), texts[int(t)], ("a", "b", "", None)[int(s)]) for i, t, s in zip(rng.permutation(400), rng.integers(0, len(texts), 400), rng.integers(0, 4, 400))]
    documents += documents[:5] + [(None, shared, "a"), (None, shared, "a")]
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 400, 2)] + [(0, None, 1), (3, None, None), (None, 1, 1)]
    given = spark.createDataFrame([(*d, "clash", 1) for d in documents], "doc_id long, text string, source string, part string, mask int").repartition(4)
    found = audit.filter_interactions(given, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    want = brute_force(documents, labels)
    assert len(found) == len(want) == 3 * 600
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == want


def test_ranges_grow_where_texts_begin_alike(spark):
    texts = spark.createDataFrame([("a common beginning " * 9 + f"{i:04}",) for i in range(900)] + [(f"{i:04}",) for i in range(100)], "text string")
    ranges = audit.text_ranges(texts, 10, 1000)
    assert len(ranges) == 9
    counts = np.bincount([sum(s <= r.text.encode() for s in ranges) for r in texts.collect()])
    assert len(counts) == 10 and counts.max() <= 110


def test_trie_holds_the_smallest_id_of_each_text():
    rng = np.random.default_rng(1)
    texts = [bytes(rng.integers(97, 99, int(n)).tolist()) for n in rng.integers(0, 9, 500)]
    trie = audit.Trie()
    copies = [trie.insert(t, i, audit.Counter()) for i, t in zip(rng.permutation(500).tolist(), texts)]
    originals = list(trie.originals())
    assert sorted(t for t, *_ in originals) == sorted(set(texts))
    assert len(originals) + sum(c is not None for c in copies) == 500


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit.filter_interactions(documents, documents.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))).count() == 0
