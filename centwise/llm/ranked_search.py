"""Ranked lexical search over an index whose documents are grouped by equal length normaliser.

A document's score for a query sums, over the query's terms, the term's weight times an
impact that depends only on how often the document has the term (tf) and on the document's
length normaliser m. Documents of equal m form a stratum. Inside a stratum the lists of a
term are ordered by tf, so an impact is computed once for each tf, and the first one bounds
the rest. A search adds these bounds up for each stratum, visits the strata that promise
most, and stops when no other stratum can reach the lowest of the best documents found.

Each task indexes and searches its own documents; the best of all tasks are then ranked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centwise.llm.tables import stored
from centwise.llm.words import Chunk, chunks

#: Terms are runs of ASCII letters, digits and all other characters beyond ASCII.
TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Bytes of query texts that are searched for in one pass over the documents.
QUERY_BYTES = 16 << 20
#: Entries that a task indexes at once; bounds its memory.
_ENTRIES = 2_000_000


@dataclass
class Queries:
    """Some queries: query i asks for terms[bounds[i]:bounds[i + 1]], places in the sorted vocabulary of hashes."""

    ids: list
    vocabulary: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray


def read_queries(ids: list, texts: list[str | None]) -> Queries:
    parts = [(c.first, c.text_of_word, c.word_hashes()) for c in chunks(pa.array(texts, pa.string()), word_bytes=TERM_BYTES)]
    query = np.concatenate([first + text for first, text, _ in parts]) if parts else np.zeros(0, np.int64)
    vocabulary, term = np.unique(np.concatenate([h for *_, h in parts]) if parts else np.zeros(0, np.uint64), return_inverse=True)
    pairs = np.unique(query * max(1, len(vocabulary)) + term)  # each term once for each query
    query, term = np.divmod(pairs, max(1, len(vocabulary)))
    return Queries(ids, vocabulary, term, np.searchsorted(query, np.arange(len(ids) + 1)))


def _term_counts(chunk: Chunk, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (text, term, tf), sorted, for the chunk's terms that are in the vocabulary."""
    if not len(vocabulary):
        return (np.zeros(0, np.int64),) * 3
    hashes, texts = chunk.word_hashes(), chunk.text_of_word
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    pairs, tf = np.unique(texts[known] * len(vocabulary) + at[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), tf


def _count(queries):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = queries.value.vocabulary
        for batch in batches:
            for chunk in chunks(batch.column("text"), word_bytes=TERM_BYTES):
                text, term, tf = _term_counts(chunk, vocabulary)
                offsets = pa.array(np.searchsorted(text, np.arange(chunk.n_texts + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (term, tf)]
                ids = batch.column("doc_id").slice(chunk.first, chunk.n_texts)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(chunk.word_bounds), pa.int64()), *lists], names=["doc_id", "n", "terms", "tfs"])

    return run


class StratifiedIndex:
    """Documents grouped by equal m, with their terms' entries sorted by term, stratum and falling tf."""

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        self.doc_ids = doc_ids
        self.m, stratum_of_doc = np.unique(m, return_inverse=True)
        stratum = stratum_of_doc[doc]
        order = np.lexsort((-tf, stratum, term))
        self.doc, stratum, term, tf = doc[order], stratum[order], term[order], tf[order]
        kinds, kind = np.unique(stratum * (tf.max(initial=0) + 1) + tf, return_inverse=True)
        of_kind, tfs = np.divmod(kinds, tf.max(initial=0) + 1)
        self.impact = (1_000_000_000 * tfs // (1000 * tfs + 8 * self.m[of_kind]))[kind]
        self.starts = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(stratum, prepend=-1) != 0))
        self.ends = np.append(self.starts[1:], len(term))
        self.list_term, self.list_stratum = term[self.starts], stratum[self.starts]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The k best (doc_ids, scores) of this index and of those already found, best first, equal scores by doc_id."""
        ids, scores = best
        first, last = np.searchsorted(self.list_term, terms), np.searchsorted(self.list_term, terms, side="right")
        lists = _ranges(first, last)
        weight = np.repeat(weights, last - first)
        stratum = self.list_stratum[lists]
        bounds = np.bincount(stratum, weight * self.impact[self.starts[lists]], minlength=len(self.m))
        promising, done, step = np.argsort(-bounds, kind="stable"), 0, 4
        while done < len(promising) and bounds[promising[done]] > 0 and (len(ids) < k or bounds[promising[done]] >= scores[k - 1]):
            visited = np.zeros(len(self.m), bool)
            visited[promising[done : done + step]] = True
            own = np.flatnonzero(visited[stratum])
            starts, ends = self.starts[lists[own]], self.ends[lists[own]]
            entries = _ranges(starts, ends)
            total = np.bincount(self.doc[entries], np.repeat(weight[own], ends - starts) * self.impact[entries])
            found = np.flatnonzero(total)
            if len(found) > k:
                found = found[total[found] >= np.partition(total[found], -k)[-k]]
            ids, scores = np.concatenate([ids, self.doc_ids[found]]), np.concatenate([scores, total[found].astype(np.int64)])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            done, step = done + step, 2 * step
        return ids, scores


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges start .. end - 1, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[StratifiedIndex]:
    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += len(batch.column("terms").flatten())
        if entries >= _ENTRIES:
            yield _index(held)
            held, entries = [], 0
    if held:
        yield _index(held)


def _index(batches: list[pa.RecordBatch]) -> StratifiedIndex:
    rows = pa.Table.from_batches(batches).combine_chunks()
    sizes = rows.column("terms").combine_chunks().value_lengths().to_numpy()
    lists = (rows.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "tfs"))
    return StratifiedIndex(rows.column("doc_id").to_numpy(), rows.column("m").to_numpy(), np.repeat(np.arange(len(sizes)), sizes), *lists)


def _search(queries, weights, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Queries = queries.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked.ids)
        for index in _indexes(batches):
            for i, (a, b) in enumerate(zip(asked.bounds, asked.bounds[1:])):
                terms = asked.terms[a:b]
                best[i] = index.search(terms, weights.value[terms], k, best[i])
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        for part in range(0, len(query), 100_000):
            own = slice(part, part + 100_000)
            columns = [query, np.concatenate([ids for ids, _ in best]), np.concatenate([scores for _, scores in best])]
            yield pa.RecordBatch.from_arrays([pa.array(c[own], pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return run


def _best_documents(documents: DataFrame, queries: Queries, k: int) -> DataFrame:
    context = documents.sparkSession.sparkContext
    shared = context.broadcast(queries)
    counted = stored(documents.mapInArrow(_count(shared), "doc_id long, n long, terms array<int>, tfs array<int>"), "search-terms")
    size, words = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    frequencies = np.zeros(len(queries.vocabulary))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequencies[term] = n
    weights = np.floor(1000 * np.log((2 * size + 2) / (2 * frequencies + 1))).astype(np.int64)
    normalised = counted.where("doc_id is not null and size(terms) > 0").withColumn("m", F.expr(f"10 + (90 * n * {size}L) div {words}L"))
    found = normalised.select("doc_id", "m", "terms", "tfs").mapInArrow(_search(shared, context.broadcast(weights), k), "query long, doc_id long, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def ranked_search(documents: DataFrame, items: DataFrame, *, k: int = 10) -> DataFrame:
    """The k best documents (doc_id, text) for each item (item_id, text): item_id, rank from 1, doc_id, score.

    Equal scores are ranked by doc_id, and only scores above 0 count, so an item without
    terms, such as a null or empty one, has no rows. Each row of either table stands for
    itself, also if it repeats another. Documents without an id count in the statistics but
    are not returned. Items are searched for in blocks of about QUERY_BYTES of text, in one
    pass over the documents each; other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    n_blocks = 1 + (items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0) // QUERY_BYTES
    found = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        best = _best_documents(documents, read_queries([r.item_id for r in rows], [r.text for r in rows]), k)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]
