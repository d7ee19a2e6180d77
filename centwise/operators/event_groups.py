"""Group-level views of the events: weight sums, weight fractions and nested event lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.operators.allocation import (
    DEFAULT_BROADCAST_ROWS,
    _broadcast_bound,
    distinct_events,
    group_join,
    match_events,
    unambiguous_totals,
)
from centwise.operators.joins import DEFAULT_ROWS_PER_SALT


def group_weight_totals(events: DataFrame) -> DataFrame:
    """Per non-null group_no in the events: distinct events, null weights and the exact weight sum."""
    ev = distinct_events(events).where(F.col("group_no").isNotNull())
    return ev.groupBy("group_no").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("weight").isNull(), F.lit(1))).alias("null_weights"),
        F.try_sum("weight").cast("decimal(26,4)").alias("total_weight"),
    )


def event_weight_shares(
    events: DataFrame,
    groups: DataFrame,
    *,
    groups_bound: int | None = None,
    events_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Each matched event's weight, its group's weight sum and its fraction of that sum (double).

    The group totals and the weight sums reach the events through one group join,
    so when the events are shuffled they are shuffled once, with hot groups salted.
    """
    bound = _broadcast_bound(groups, groups_bound)
    events_bound = events.count() if events_bound is None else events_bound
    ev = distinct_events(events, events_bound).where(F.col("group_no").isNotNull())
    counts = ev.groupBy("group_no").agg(F.count(F.lit(1)).alias("_n"))
    joins = group_join(events, counts, bound, events_bound, broadcast_rows, rows_per_salt)
    matched = joins.join(joins.salted_events(ev), unambiguous_totals(groups).select("group_no"))
    sums = matched.groupBy("group_no").agg(F.try_sum("weight").cast("decimal(26,4)").alias("total_weight"))
    joined = joins.join(matched, sums)
    share = F.when(
        F.col("total_weight") != 0, F.col("weight").cast("double") / F.col("total_weight").cast("double")
    )
    return joined.select("id", "group_no", "weight", "total_weight", share.alias("share"))


def group_event_lists(
    events: DataFrame,
    groups: DataFrame,
    *,
    groups_bound: int | None = None,
    events_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """One nested record per matched group: total and events ordered by event_time (null first), id.

    A group's list is one value, so its size is bounded by what one row may hold;
    the list is built with map-side partial lists, and the ordering is applied
    once per group.
    """
    matched = match_events(
        events,
        groups,
        groups_bound=groups_bound,
        events_bound=events_bound,
        broadcast_rows=broadcast_rows,
        rows_per_salt=rows_per_salt,
    )
    items = F.struct(F.col("event_time"), F.col("id"), F.col("weight"))
    nested = matched.groupBy("group_no").agg(
        F.max("total_value").alias("total_value"),
        F.sort_array(F.collect_list(items)).alias("_items"),
    )
    ordered = F.transform(
        F.col("_items"),
        lambda e: F.struct(e["id"].alias("id"), e["event_time"].alias("event_time"), e["weight"].alias("weight")),
    )
    return nested.select("group_no", "total_value", ordered.alias("events"))
