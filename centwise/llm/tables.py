"""Reading the corpus tables, and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from centwise.session import fresh_path
from centwise.sources.tables import table_path


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table with the columns its files declare."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The frame written to the shared folder and read back, so that lost executors cost no recomputation."""
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut batches sorted by the key columns (integers) into one table for each key."""
    open_parts: list[pa.RecordBatch] = []
    open_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(batch.num_rows - 1, dtype=bool)
        for c in columns:
            changes |= c[1:] != c[:-1]
        edges = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for start, stop in zip(edges, edges[1:]):
            key = tuple(c[start] for c in columns)
            if open_parts and key != open_key:
                yield pa.Table.from_batches(open_parts)
                open_parts = []
            open_key = key
            open_parts.append(batch.slice(start, stop - start))
    if open_parts:
        yield pa.Table.from_batches(open_parts)


def small_batches(batches: Iterable[pa.RecordBatch], column: str, n_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column holds about n_bytes, or one larger value."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        cut = np.flatnonzero(np.diff(np.cumsum(sizes) // n_bytes)) + 1
        edges = [0, *cut.tolist(), batch.num_rows]
        for start, stop in zip(edges, edges[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)
