"""Approximate nearest neighbours by cross-polytope hashing, with exact ranking of the candidates.

A pseudo-random rotation (three rounds of random signs and a Hadamard transform) turns a
unit vector, and the signed axis nearest to it is its hash. Several hashes joined make a
bucket, more of them as the table grows, and each of several tables has rotations of its own.

A query looks into every bucket within its reach: the squared gaps between its nearest axes
and those of the bucket, added up. How far queries must reach to find most of their true
neighbours is measured on a bounded sample of them, compared with all vectors. So the nearer
the neighbours are, the fewer vectors are read. What a query finds is ranked by the exact
cosine. Equal vectors are searched once, whatever the number of their copies, and buckets are
compared in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centwise.llm.tables import runs, stored

#: Most queries, and most candidates, compared in one block; and most cosines held at once.
_BLOCK, _COSINES = 16_384, 4_000_000
#: Queries that are compared with all vectors to measure the reach, and the share of their neighbours it must cover.
SAMPLE, COVERED = 256, 0.97


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors, padded to a power of two, under the table's pseudo-random rotation (scaled)."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    for s in signs:
        out *= s
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
    return out


def axis_gaps(vectors: np.ndarray, rotation: int) -> np.ndarray:
    """For each unit vector and signed axis (2 * axis, plus 1 if negative) how much nearer its nearest axis is, squared."""
    turned = rotated(vectors, rotation) / (1 << max(0, vectors.shape[1] - 1).bit_length()) ** 1.5
    both = np.stack([turned, -turned], axis=2).reshape(len(turned), -1)
    return (both.max(axis=1, keepdims=True) - both) ** 2


def _unit(column: pa.Array, dimension: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _best(queries: np.ndarray, keys: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where the k highest scores of each query stand, ties to the smaller key."""
    order = np.lexsort((keys, -scores, queries))
    sorted_queries = queries[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k]


def _needed_reach(shared, dimension: int, tables: int, hashes: int, k: int):
    """The k vectors of each batch nearest to each sampled query, and the reach with which it would find them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_keys, queries = shared.value
        gaps = [axis_gaps(queries, r) for r in range(tables * hashes)]
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, vectors = batch.column("key").to_numpy(), _unit(batch.column("vector"), dimension)
            near = queries @ vectors.T
            near[query_keys[:, None] == keys] = -np.inf
            found = np.argpartition(-near, min(k, len(keys)) - 1, axis=1)[:, :k]
            query, row = np.repeat(np.arange(len(queries)), found.shape[1]), found.ravel()
            query, row = (x[near[query, row] > -np.inf] for x in (query, row))
            own = [axis_gaps(vectors, r).argmin(axis=1)[row] for r in range(tables * hashes)]
            needs = np.array([gap[query, axis] for gap, axis in zip(gaps, own)]).reshape(tables, hashes, -1).sum(axis=1).min(axis=0)
            yield pa.RecordBatch.from_arrays([query_keys[query], near[query, row], needs], names=["query", "score", "need"])

    return run


def measured_reach(vectors: DataFrame, dimension: int, tables: int, hashes: int, k: int) -> float:
    """The reach that finds COVERED of the k nearest vectors of at most SAMPLE searched ones."""
    drawn = vectors.where("searched").orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("key", "vector").toArrow().combine_chunks()
    if not drawn.num_rows:
        return 0.0
    sample = vectors.sparkSession.sparkContext.broadcast((drawn["key"].to_numpy(), _unit(drawn["vector"].combine_chunks(), dimension)))
    near = vectors.mapInArrow(_needed_reach(sample, dimension, tables, hashes, k), "query long, score double, need double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "need"))
    needs = near.withColumn("r", rank).where(F.col("r") <= k).select("need").toArrow()["need"].to_numpy()  # k for each of the sample
    return float(np.quantile(needs, COVERED, method="higher")) if len(needs) else 0.0


def _cells(dimension: int, tables: int, hashes: int, reach: float, parts: tuple[np.ndarray, ...] | None):
    """The cells (table and all hashes but the last) in which each vector is a candidate, and those it is searched for in.

    Without parts: how many of both each cell has. With parts, which gives the cells of more
    than one block and the blocks of their queries and candidates: every entry with its vector
    and the reach left for the last hash, once for each block of the other side.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unit(batch.column("vector"), dimension)
            keys, where = batch.column("key").to_numpy(), np.flatnonzero(batch.column("searched").to_numpy(zero_copy_only=False))
            entries = []
            for table in range(tables):
                own = np.full(len(keys), table)
                row, cell, left = where, np.full(len(where), table), np.full(len(where), reach)
                for rotation in range(table * hashes, table * hashes + hashes - 1):
                    gaps = axis_gaps(vectors, rotation)
                    own = own * gaps.shape[1] + gaps.argmin(axis=1)
                    at, axis = np.nonzero(gaps[row] <= left[:, None])
                    left = left[at] - gaps[row[at], axis]
                    row, cell = row[at], cell[at] * gaps.shape[1] + axis
                entries += [(np.arange(len(keys)), own, np.zeros(len(keys)), np.zeros(len(keys), bool)), (row, cell, left, np.ones(len(row), bool))]
            row, cell, left, query = map(np.concatenate, zip(*entries))
            if parts is None:
                pairs, n = np.unique(np.stack([cell, query]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pairs[0], pairs[1].astype(bool), n], names=["cell", "is_query", "n"])
                continue
            large, *blocks = parts
            at = np.minimum(np.searchsorted(large, cell), max(0, len(large) - 1))
            of_queries, of_candidates = (np.where(large[at] == cell, b[at], 1) if len(large) else np.ones(len(cell), int) for b in blocks)
            part, other = keys[row] % np.where(query, of_queries, of_candidates), np.where(query, of_candidates, of_queries)
            again = np.repeat(np.arange(len(row)), other)
            facing = np.arange(len(again)) - np.repeat(np.cumsum(other) - other, other)
            for i in range(0, len(again), 10_000):
                s, f = again[i : i + 10_000], facing[i : i + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [cell[s], np.where(query[s], part[s], f), np.where(query[s], f, part[s]), pa.array(query[s]), left[s], keys[row[s]], batch.column("vector").take(pa.array(row[s]))],
                    names=["cell", "query_part", "candidate_part", "is_query", "left", "key", "vector"],
                )

    return run


def _ranked(dimension: int, hashes: int, width: int, k: int):
    """The k nearest candidates of each query inside each block, among those whose last hash is within its reach."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, ["cell", "query_part", "candidate_part"]):
            is_query = block.column("is_query").to_numpy()
            if is_query.all() or not is_query.any():
                continue
            keys, vectors = block.column("key").to_numpy(), _unit(block.column("vector").combine_chunks(), dimension)
            rotation = (block.column("cell")[0].as_py() // width ** (hashes - 1)) * hashes + hashes - 1
            axes = axis_gaps(vectors[~is_query], rotation).argmin(axis=1)
            order = np.argsort(axes, kind="stable")
            candidates, candidate_keys = vectors[~is_query][order], keys[~is_query][order]
            queries, query_keys = vectors[is_query], keys[is_query]
            reached = axis_gaps(queries, rotation) <= block.column("left").to_numpy()[is_query][:, None]
            edges = np.searchsorted(axes[order], np.arange(width + 1))
            found = []
            for axis in np.flatnonzero(np.diff(edges)):
                first, last = edges[axis], edges[axis + 1]
                rows = np.flatnonzero(reached[:, axis])
                step = max(1, _COSINES // (last - first))
                for i in range(0, len(rows), step):
                    near = queries[rows[i : i + step]] @ candidates[first:last].T
                    least = np.partition(near, -k, axis=1)[:, -k:][:, :1] if near.shape[1] > k else -2.0
                    query, candidate = np.nonzero(near >= least - 1e-12)
                    found.append((rows[i + query], candidate + first))
            if not found:
                continue
            query, candidate = map(np.concatenate, zip(*found))
            scores = np.concatenate([(candidates[candidate[i : i + 100_000]] * queries[query[i : i + 100_000]]).sum(axis=1) for i in range(0, len(query), 100_000)] or [np.zeros(0)])
            best = _best(query, candidate_keys[candidate], scores, k)
            yield pa.RecordBatch.from_arrays([query_keys[query[best]], candidate_keys[candidate[best]], scores[best]], names=["query", "key", "score"])

    return run


def _search(vectors: DataFrame, dimension: int, tables: int, hashes: int, reach: float, k: int) -> DataFrame:
    """(query, key, score): the k nearest distinct vectors found for each one that is searched."""
    width = 2 << max(0, dimension - 1).bit_length()
    counted = vectors.mapInArrow(_cells(dimension, tables, hashes, reach, None), "cell long, is_query boolean, n long")
    sizes = counted.groupBy("cell").agg(*(F.sum(F.when(F.col("is_query") == q, F.col("n"))).alias(name) for name, q in (("queries", True), ("candidates", False))))
    large = sizes.where(F.greatest("queries", "candidates") > _BLOCK).orderBy("cell").fillna(0).toArrow()  # at most one for each block of entries
    parts = (large["cell"].to_numpy(), *(np.maximum(1, -(-large[c].to_numpy() // _BLOCK)) for c in ("queries", "candidates")))
    block = ["cell", "query_part", "candidate_part"]
    vector = vectors.schema["vector"].dataType.simpleString()
    entries = vectors.mapInArrow(
        _cells(dimension, tables, hashes, reach, parts), f"cell long, query_part long, candidate_part long, is_query boolean, left double, key long, vector {vector}"
    )
    found = entries.repartition(*block).sortWithinPartitions(*block).mapInArrow(_ranked(dimension, hashes, width, k), "query long, key long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return found.groupBy("query", "key").agg(F.max("score").alias("score")).withColumn("r", F.row_number().over(best)).where(F.col("r") <= k).drop("r")


def nearest_vectors(embeddings: DataFrame, is_query: Column, *, k: int = 5, tables: int = 6, hashes: int | None = None) -> DataFrame:
    """For each query row of embeddings (vec_id, embedding) its k nearest other rows by cosine.

    Returns query_id, rank (from 1), vec_id and score, nearest first, ties to the smaller
    vec_id. Rows whose vector is null, empty, zero, of another dimension than most, or holds
    null or non-finite components take no part, nor do rows without vec_id; rows that repeat
    a vec_id with the same vector count once. A query that finds too few candidates is
    compared with all vectors. Without hashes (2 or more), a bucket joins as many as keep the
    vectors that share all but the last to about a block.
    """
    usable = F.expr("exists(vector, x -> x <> 0) and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), is_query.alias("is_query"))
    rows = rows.where(usable & F.col("vec_id").isNotNull()).withColumn("is_query", F.coalesce("is_query", F.lit(False)))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimension = sizes["size"] if sizes else 1
    rows = rows.where(F.size("vector") == dimension)
    distinct = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("key"), F.max("is_query").alias("searched")), "vectors")
    copies = Window.partitionBy("vector").orderBy("vec_id")
    first_copies = rows.select("vector", "vec_id").withColumn("r", F.row_number().over(copies)).where(F.col("r") <= k + 1)
    members = stored(first_copies.join(distinct, "vector").select("key", "vec_id").distinct(), "vector-copies")
    queries = rows.where("is_query").join(distinct, "vector").select(F.col("vec_id").alias("query_id"), F.col("key").alias("query")).distinct()

    width = 2 << max(0, dimension - 1).bit_length()
    hashes = hashes or 1 + max(1, math.ceil(math.log(max(1, distinct.count() / _BLOCK), width)))
    reach = measured_reach(distinct, dimension, tables, hashes, k)
    found = stored(_search(distinct, dimension, tables, hashes, reach, k + 1), "vectors-found")
    lacking = distinct.where("searched").join(
        found.groupBy("query").count().where(F.col("count") > k), F.col("key") == F.col("query"), "left_anti"
    )
    if lacking.limit(1).count():
        lacking = lacking.select("key").withColumn("lacks", F.lit(True))
        again = distinct.join(lacking, "key", "left").select("vector", "key", F.coalesce("lacks", F.lit(False)).alias("searched"))
        found = found.join(lacking, found.query == lacking.key, "left_anti").unionByName(_search(again, dimension, 1, 2, math.inf, k + 1))
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        queries.join(found, "query").join(members, "key").where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
