"""Ranked search against scoring every document by hand, on small rows that the tests make up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from centwise.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, k=10):
    counts = [(i, Counter(terms_of(text))) for i, text in documents]
    used = [c for _, c in counts if c]
    size, words = len(used), sum(map(Counter.total, used))
    df = Counter(t for c in used for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * size // max(1, words)
            scores.append((-sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms_of(text)) if c[t]), doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return out


@pytest.mark.parametrize("query_bytes", [search.QUERY_BYTES, 4000])
def test_search_equals_scoring_every_document(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(f"W{w}," for w in rng.zipf(1.3, n) % 300)
    documents = [(i, text(int(rng.integers(1, 60)))) for i in range(700)]
    documents += [(700 + i, documents[i][1]) for i in range(40)]  # equal scores
    documents += [(800, None), (801, ""), (802, "?!"), (803, "w1 " * 20_000), (804, "ÄÖ w7_w7"), (805, "äÖ Äö")]
    items = [(i, text(12)) for i in range(60)] + [(60, None), (61, "--"), (62, "ÄÖ"), (63, "unheard"), (64, "w7 W7 w7")]
    given = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, rank int, terms string").repartition(3)
    found = search.ranked_search(given, spark.createDataFrame([(*i, 5) for i in items], "item_id long, text string, score int"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(documents, items)


def test_an_index_skips_strata_that_cannot_compete():
    # Two strata: short documents that hold the term, and one long document that does too.
    index = search.StratifiedIndex(np.arange(5), np.array([10, 10, 10, 10, 900]), np.arange(5), np.zeros(5, np.int64), np.array([3, 1, 2, 3, 1]))
    ids, scores = index.search(np.array([0]), np.array([1000]), 2, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    assert ids.tolist() == [0, 3] and scores.tolist() == [1000 * (3 * 10**9 // 3080)] * 2
    better = (np.array([7, 8]), np.array([10**12, 10**12]))
    assert index.search(np.array([0]), np.array([1000]), 2, better)[0].tolist() == [7, 8]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_search(documents.limit(0), items).count() == 0
    assert search.ranked_search(documents, items.limit(0)).count() == 0
