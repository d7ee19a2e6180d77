"""Allocation jobs over a tables folder holding ``weighted_events`` and ``value_groups``.

Each function takes a session and the folder of input tables and returns a
DataFrame. :func:`run_allocation_job` is the full job: it reads both tables with
their declared types, allocates, stores the allocated events as a table and
records control totals for the input, rough and final stages beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centwise.functions.numeric import HALF_EVEN, HALF_UP
from centwise.operators import allocation as alloc
from centwise.operators import event_groups, validation
from centwise.operators.allocation_per_group import allocate_per_group as per_group_allocation
from centwise.operators.relational import reconcile
from centwise.session import fresh_path
from centwise.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    events = read_table(spark, tables_dir, "weighted_events")
    groups = read_table(spark, tables_dir, "value_groups")
    # The groups table's row count bounds every per-group table; from Parquet
    # footers it costs no scan of the data.
    return events, groups, groups.count()


@dataclass(frozen=True)
class AllocationOutputs:
    """Where a job stored its results, and the stored tables read back."""

    path: str
    allocated: DataFrame
    detail: DataFrame
    control_totals: DataFrame


def run_allocation_job(
    spark: SparkSession,
    events: DataFrame,
    groups: DataFrame,
    out_dir: str,
    rounding: str = HALF_UP,
    groups_bound: int | None = None,
) -> AllocationOutputs:
    """Allocate, store the allocated events and the control totals, and read both back.

    The allocated events are stored once, with their rough share and a correction
    flag as audit columns; the control totals are computed from that stored table
    and the inputs, so the allocation itself runs once. Writing fails if ``out_dir``
    already holds the tables.
    """
    detail = alloc.allocation_frame(events, groups, rounding, groups_bound=groups_bound)
    detail_path = f"{out_dir}/allocated_events"
    detail.write.mode("errorifexists").parquet(detail_path)
    stored = spark.read.parquet(detail_path)
    totals_path = f"{out_dir}/control_totals"
    alloc.control_totals_from_detail(events, groups, stored).write.mode("errorifexists").parquet(totals_path)
    return AllocationOutputs(
        path=out_dir,
        allocated=stored.select(*alloc.ALLOCATED_COLUMNS),
        detail=stored,
        control_totals=spark.read.parquet(totals_path),
    )


def allocate_by_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allocation job: exact shares, half away from zero, stored with control totals."""
    events, groups, bound = _inputs(spark, tables_dir)
    out = run_allocation_job(spark, events, groups, fresh_path(spark, "allocation"), HALF_UP, bound)
    return out.allocated


def allocate_by_weight_half_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allocation with rough shares rounded half to even."""
    events, groups, bound = _inputs(spark, tables_dir)
    return alloc.allocate(events, groups, HALF_EVEN, groups_bound=bound)


def allocate_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allocation by one streamed call per group."""
    events, groups, bound = _inputs(spark, tables_dir)
    return per_group_allocation(events, groups, HALF_UP, groups_bound=bound)


def allocate_per_group_half_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-group method with rough shares rounded half to even."""
    events, groups, bound = _inputs(spark, tables_dir)
    return per_group_allocation(events, groups, HALF_EVEN, groups_bound=bound)


def allocate_rough(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, bound = _inputs(spark, tables_dir)
    return alloc.allocate_rough(events, groups, groups_bound=bound)


def allocation_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, bound = _inputs(spark, tables_dir)
    return alloc.allocation_residuals(events, groups, groups_bound=bound)


def allocation_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, bound = _inputs(spark, tables_dir)
    return alloc.control_totals(events, groups, groups_bound=bound)


def allocation_method_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows found in only one of the two methods' results, in both directions (expected empty)."""
    events, groups, bound = _inputs(spark, tables_dir)
    by_weight = alloc.allocate(events, groups, HALF_UP, groups_bound=bound)
    per_group = per_group_allocation(events, groups, HALF_UP, groups_bound=bound)
    return reconcile(by_weight, per_group, "by_weight_only", "per_group_only")


def largest_share_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, bound = _inputs(spark, tables_dir)
    return alloc.largest_share_events(events, groups, groups_bound=bound)


def allocation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, bound = _inputs(spark, tables_dir)
    return alloc.allocation_audit(events, groups, groups_bound=bound)


def events_with_group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, bound = _inputs(spark, tables_dir)
    return alloc.match_events(events, groups, groups_bound=bound)


def event_weight_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, bound = _inputs(spark, tables_dir)
    return event_groups.event_weight_shares(events, groups, groups_bound=bound)


def group_weight_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_groups.group_weight_totals(read_table(spark, tables_dir, "weighted_events"))


def group_event_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, bound = _inputs(spark, tables_dir)
    return event_groups.group_event_lists(events, groups, groups_bound=bound)


def distinct_groups_with_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null group numbers of the events, ascending."""
    events = read_table(spark, tables_dir, "weighted_events")
    return events.select("group_no").where(F.col("group_no").isNotNull()).distinct().orderBy("group_no")


def group_events(spark: SparkSession, tables_dir: str, group_no: int = 1) -> DataFrame:
    """All event rows of one group (repeats kept); the filter reaches the Parquet scan."""
    events = read_table(spark, tables_dir, "weighted_events")
    return events.where(F.col("group_no") == F.lit(group_no))


def allocation_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, _ = _inputs(spark, tables_dir)
    return validation.allocation_coverage_gaps(events, groups)


def group_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.group_key_conflicts(read_table(spark, tables_dir, "value_groups"))


def duplicate_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.duplicate_event_rows(read_table(spark, tables_dir, "weighted_events"))


def events_left_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, bound = _inputs(spark, tables_dir)
    return validation.events_left_out(events, groups, groups_bound=bound)


def allocated_value_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, bound = _inputs(spark, tables_dir)
    return alloc.allocated_value_by_day(alloc.allocate(events, groups, groups_bound=bound))


def unallocatable_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, bound = _inputs(spark, tables_dir)
    return alloc.unallocatable_groups(events, groups, groups_bound=bound)


def allocation_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per allocated group: total, weight sum, rough and final sums, rounding error and corrected event."""
    events, groups, bound = _inputs(spark, tables_dir)
    return alloc.allocation_group_summary(events, groups, groups_bound=bound)


def residual_sign_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, groups, bound = _inputs(spark, tables_dir)
    return alloc.residual_sign_flips(events, groups, groups_bound=bound)


def allocation_changes(spark: SparkSession, tables_dir: str, cutoff: str = "2026-04-14T00:00:00Z") -> DataFrame:
    """New and changed rows for a copy of the allocation made from the events before ``cutoff``."""
    events, groups, bound = _inputs(spark, tables_dir)
    return alloc.allocation_changes(events, groups, cutoff, groups_bound=bound)
