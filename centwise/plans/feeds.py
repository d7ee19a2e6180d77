"""Jobs over delivered feed files (CSV with a header row, all columns text).

These take the paths of the delivered files, so they run wherever the files land.
:func:`allocation_job_from_csv` is the whole allocation job on raw files: read and
type both feeds, report values that failed to cast, allocate each group's total
exactly, record control totals, store the allocated events, and reconcile the
result with the per-group method.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from centwise.functions.numeric import HALF_UP
from centwise.operators.allocation_per_group import allocate_per_group
from centwise.operators.relational import reconcile
from centwise.plans.allocation import AllocationOutputs, run_allocation_job
from centwise.sources import feeds


def load_group_feed(spark: SparkSession, group_csv: str) -> DataFrame:
    return feeds.type_group_feed(feeds.read_group_feed_text(spark, group_csv))


def load_event_feed(spark: SparkSession, event_csv: str) -> DataFrame:
    return feeds.type_event_feed(feeds.read_event_feed_text(spark, event_csv))


def feed_cast_failures(spark: SparkSession, group_csv: str, event_csv: str) -> DataFrame:
    return feeds.feed_failure_report(
        feeds.check_group_feed(feeds.read_group_feed_text(spark, group_csv)),
        feeds.check_event_feed(feeds.read_event_feed_text(spark, event_csv)),
    )


@dataclass(frozen=True)
class CsvAllocationOutputs:
    allocation: AllocationOutputs
    cast_failures: DataFrame
    method_diff: DataFrame


def allocation_job_from_csv(
    spark: SparkSession, group_csv: str, event_csv: str, out_dir: str, rounding: str = HALF_UP
) -> CsvAllocationOutputs:
    """Read, type, allocate, report and store; fails if ``out_dir`` already holds results.

    The files are read once; every later step uses the typed feeds stored in ``out_dir``.
    """
    feeds.check_group_feed(feeds.read_group_feed_text(spark, group_csv)).write.mode("errorifexists").parquet(f"{out_dir}/groups")
    feeds.check_event_feed(feeds.read_event_feed_text(spark, event_csv)).write.mode("errorifexists").parquet(f"{out_dir}/events")
    checked_groups, checked_events = spark.read.parquet(f"{out_dir}/groups"), spark.read.parquet(f"{out_dir}/events")
    groups, events = checked_groups.drop("unread"), checked_events.drop("unread")
    feeds.feed_failure_report(checked_groups, checked_events).write.mode("errorifexists").parquet(f"{out_dir}/cast_failures")
    bound = groups.count()
    allocation = run_allocation_job(spark, events, groups, out_dir, rounding, bound)
    per_group = allocate_per_group(events, groups, rounding, groups_bound=bound)
    reconcile(allocation.allocated, per_group, "by_weight_only", "per_group_only").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/method_diff")
    return CsvAllocationOutputs(
        allocation=allocation,
        cast_failures=spark.read.parquet(f"{out_dir}/cast_failures"),
        method_diff=spark.read.parquet(f"{out_dir}/method_diff"),
    )
