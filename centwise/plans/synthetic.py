"""Stand-in data shaped like the ``weighted_events`` table, and the allocation over it.

The size comes from the real table (its row count and number of distinct groups),
so the stand-in benchmark grows with the data it stands in for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centwise.operators.allocation import allocation_frame
from centwise.sources.synthetic import generate_events, generate_groups
from centwise.sources.tables import read_table


def events_shape(spark: SparkSession, tables_dir: str) -> tuple[int, int]:
    """(row count, distinct non-null group_no) of the events table, from one aggregate."""
    events = read_table(spark, tables_dir, "weighted_events")
    row = events.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("group_no").alias("k")).first()
    return int(row["n"]), int(row["k"])


def synth_events(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    n, k = events_shape(spark, tables_dir)
    return generate_events(spark, n, k, seed)


def synth_groups(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    _, k = events_shape(spark, tables_dir)
    return generate_groups(spark, k, seed)


def allocate_synthetic(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """The exact allocation over stand-in events and totals, with each row's group total."""
    n, k = events_shape(spark, tables_dir)
    events = generate_events(spark, n, k, seed)
    groups = generate_groups(spark, k, seed)
    frame = allocation_frame(events, groups, groups_bound=k)
    return frame.select("id", "event_time", "group_no", "weight", "total_value", "value")
