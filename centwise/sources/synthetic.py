"""Reproducible stand-in events and group totals.

Every value is drawn from a 64-bit hash of (seed, row number, field), so the same
seed and size give the same rows whatever the partitioning or cluster size.

Events: ``n`` rows with event_time a whole second of one UTC day, group_no uniform
over 1..k and weight a uniform multiple of 0.0001 in 0.0001..100.0000. Ids are
consecutive in event_time order, starting at a value drawn from 100001..200000.
They are assigned without a global sort: rows are counted per second (at most
86,400 counts), running offsets are taken over those counts, and each row adds its
rank within its second.

Groups: one row per group_no 1..k with total_value a uniform multiple of 0.01 in
5.00..100.00.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centwise.sources.tables import MONEY, WEIGHT

SECONDS_PER_DAY = 86_400
DEFAULT_DAY = "2022-08-01"


def _draw(seed: int, row: Column, field: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), row, F.lit(field))


def _uniform(seed: int, row: Column, field: str, low: int, high: int) -> Column:
    """A uniform integer in [low, high] for each row."""
    return F.pmod(_draw(seed, row, field), F.lit(high - low + 1)) + F.lit(low)


def generate_events(
    spark: SparkSession,
    n: int,
    n_groups: int,
    seed: int = 0,
    day: str = DEFAULT_DAY,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` stand-in events over groups 1..``n_groups`` on one UTC day.

    ``partitions`` sets how many tasks generate the rows; the rows do not depend on it.
    """
    if n_groups < 1 and n > 0:
        raise ValueError("events need at least one group")
    rows = spark.range(0, n, 1, partitions).select(
        F.col("id").alias("_row"),
        _uniform(seed, F.col("id"), "second", 0, SECONDS_PER_DAY - 1).alias("_second"),
        _uniform(seed, F.col("id"), "group", 1, max(n_groups, 1)).alias("group_no"),
        (_uniform(seed, F.col("id"), "weight", 1, 1_000_000).cast("decimal(16,0)") * F.lit(Decimal("0.0001")))
        .cast(WEIGHT)
        .alias("weight"),
    )
    # At most one row per second of the day: a fixed-size table, safe to broadcast.
    per_second = rows.groupBy("_second").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_second.select(
        "_second",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    start = F.pmod(F.xxhash64(F.lit(int(seed)), F.lit("first id")), F.lit(100_000)) + F.lit(100_001)
    within = F.row_number().over(Window.partitionBy("_second").orderBy("_row")) - 1
    midnight = datetime.combine(date.fromisoformat(day), datetime.min.time(), tzinfo=timezone.utc)
    day_start = F.lit(int(midnight.timestamp()))
    return rows.join(F.broadcast(offsets), "_second").select(
        (start + F.col("_offset") + within).cast("bigint").alias("id"),
        F.timestamp_seconds(day_start + F.col("_second")).alias("event_time"),
        F.col("group_no").cast("bigint").alias("group_no"),
        "weight",
    )


def generate_groups(
    spark: SparkSession, n_groups: int, seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """Group totals for groups 1..``n_groups``; the rows do not depend on ``partitions``."""
    groups = spark.range(1, n_groups + 1, 1, partitions)
    cents = _uniform(seed, F.col("id"), "total", 500, 10_000)
    return groups.select(
        F.col("id").alias("group_no"), (cents.cast("decimal(16,0)") * F.lit(Decimal("0.01"))).cast(MONEY).alias("total_value")
    )
