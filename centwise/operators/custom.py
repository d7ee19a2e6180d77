"""Custom Python functions applied per row or per group, for logic column expressions cannot say.

Both run inside tasks on Arrow batches: rows never pass through the driver, and
a shared lookup travels once per executor as a broadcast variable. Prefer column
expressions where they can express the logic; these are the slow path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Output rows that a group's function may have waiting.
ROWS_AT_ONCE = 10_000


def _arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(schema if isinstance(schema, StructType) else StructType.fromDDL(schema))


def flat_map_rows(
    df: DataFrame,
    fn: Callable[[dict, Any], Iterable[dict]],
    schema: StructType | str,
    shared: Any = None,
) -> DataFrame:
    """Turn each row (as a dict) and a shared value into zero or more output rows (dicts).

    ``shared`` is broadcast once to every executor; ``fn`` runs in Python workers.
    """
    spark = df.sparkSession
    shared_var = spark.sparkContext.broadcast(shared)
    out_schema = _arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = shared_var.value
        for batch in batches:
            out = [row for record in batch.to_pylist() for row in fn(record, lookup)]
            yield pa.RecordBatch.from_pylist(out, schema=out_schema)

    return df.mapInArrow(apply, schema=schema)


def flat_map_groups(
    df: DataFrame,
    keys: list[str],
    fn: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType | str,
    order: tuple[Column, ...] = (),
) -> DataFrame:
    """Turn each whole group into zero or more output rows (dicts).

    ``fn`` gets an iterator over all rows of one group as dicts, in the given ``order``. They
    are streamed, and so is what it yields: a group of any size passes in constant memory,
    unless ``fn`` keeps its rows. One task handles the whole group, so its size is limited by
    the time that takes.
    """
    out_schema = _arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = iter(fn(row for batch in batches for row in batch.to_pylist()))
        while out := list(islice(found, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(out, schema=out_schema)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).groupBy(*keys).applyInArrow(apply, schema=schema)
