"""Validation reports on the allocation inputs: keys, repeats and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.operators.allocation import distinct_events, group_join, group_total_stats, total_conflicts
from centwise.operators.joins import DEFAULT_BROADCAST_ROWS, DEFAULT_ROWS_PER_SALT


def group_key_conflicts(groups: DataFrame) -> DataFrame:
    """Group numbers occurring in more than one row, and whether their totals disagree."""
    stats = group_total_stats(groups)
    return stats.where(F.col("rows") > 1).select(
        "group_no",
        "rows",
        "distinct_totals",
        (F.col("distinct_totals") > 1).alias("conflicting"),
    )


def duplicate_event_rows(events: DataFrame, key: str = "id") -> DataFrame:
    """Ids delivered more than once: number of copies and whether the copies are identical.

    Copies are identical when, column by column, they are all null or none is null
    and the smallest and largest values agree. Each test is a plain min, max or count,
    so the aggregate combines map-side in a hash table even for wide rows.
    """
    others = [c for c in events.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("copies")]
    for i, c in enumerate(others):
        aggs += [
            F.count(F.col(c)).alias(f"_n{i}"),
            F.min(F.col(c)).alias(f"_lo{i}"),
            F.max(F.col(c)).alias(f"_hi{i}"),
        ]
    stats = events.groupBy(key).agg(*aggs)
    identical = F.lit(True)
    for i, _ in enumerate(others):
        all_null = F.col(f"_n{i}") == 0
        none_null_and_equal = (F.col(f"_n{i}") == F.col("copies")) & (F.col(f"_lo{i}") == F.col(f"_hi{i}"))
        identical = identical & (all_null | none_null_and_equal)
    return stats.where(F.col("copies") > 1).select(key, "copies", identical.alias("identical"))


def _event_counts(events: DataFrame) -> DataFrame:
    return distinct_events(events).groupBy("group_no").agg(F.count(F.lit(1)).alias("events"))


def allocation_coverage_gaps(events: DataFrame, groups: DataFrame) -> DataFrame:
    """Groups that cannot be allocated: 'no_total', 'no_events', 'conflicting_total', 'null_group'.

    Both sides are aggregated to one row per group before the full outer join, so
    the join's size follows the number of groups, not of events.
    """
    counts = _event_counts(events)
    stats = total_conflicts(groups)
    in_events = counts.where(F.col("group_no").isNotNull())
    joined = in_events.join(stats, "group_no", "full_outer")
    reason = (
        F.when(F.col("events").isNull(), F.lit("no_events"))
        .when(F.col("conflicting").isNull(), F.lit("no_total"))
        .when(F.col("conflicting"), F.lit("conflicting_total"))
    )
    gaps = joined.select(
        "group_no", reason.alias("reason"), F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events")
    ).where(F.col("reason").isNotNull())
    null_group = counts.where(F.col("group_no").isNull()).select(
        "group_no", F.lit("null_group").alias("reason"), F.col("events").cast("bigint").alias("events")
    )
    return gaps.unionByName(null_group)


def events_left_out(
    events: DataFrame,
    groups: DataFrame,
    *,
    groups_bound: int | None = None,
    events_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Distinct event rows the allocation does not return, with the reason.

    Allocation keeps exactly the events whose group has one unambiguous total, so
    the rest are classified directly from the per-group total statistics. Rows
    without a group never join anything (they would all meet in one task); the
    others reach the statistics through a group join that salts hot groups.
    """
    bound = groups.count() if groups_bound is None else groups_bound
    events_bound = events.count() if events_bound is None else events_bound
    ev = distinct_events(events, events_bound)
    no_group = ev.where(F.col("group_no").isNull()).withColumn("reason", F.lit("null_group"))
    grouped = ev.where(F.col("group_no").isNotNull())
    counts = grouped.groupBy("group_no").agg(F.count(F.lit(1)).alias("_n"))
    joins = group_join(events, counts, bound, events_bound, broadcast_rows, rows_per_salt)
    joined = joins.join(joins.salted_events(grouped), total_conflicts(groups), "left")
    reason = F.when(F.col("conflicting").isNull(), F.lit("no_total")).when(
        F.col("conflicting"), F.lit("conflicting_total")
    )
    classified = joined.select("id", "event_time", "group_no", "weight", reason.alias("reason"))
    return classified.where(F.col("reason").isNotNull()).unionByName(no_group)
