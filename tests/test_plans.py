"""Plan shapes that matter at scale: no group-partitioned window, pushed filters, pruned columns."""

from __future__ import annotations

import re

from centwise.operators import allocation as alloc
from centwise.operators.allocation_per_group import allocate_per_group
from centwise.plans import allocation as jobs
from centwise.sources.tables import read_table
from tests.sqlcheck import plan_text


def test_allocation_has_no_window_and_no_python(spark, sf001):
    events = read_table(spark, sf001, "weighted_events")
    groups = read_table(spark, sf001, "value_groups")
    plan = plan_text(alloc.allocate(events, groups))
    assert "Window" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_group_tables_are_not_broadcast(spark, sf001):
    events = read_table(spark, sf001, "weighted_events")
    groups = read_table(spark, sf001, "value_groups")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(alloc.allocate(events, groups, groups_bound=10**9, broadcast_rows=1000), mode="simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    broadcasts = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    # The only broadcast left is the small table of hot groups, bounded by construction.
    assert broadcasts and all("_hot_key" in line for line in broadcasts)
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_per_group_method_sorts_once(spark, sf001):
    events = read_table(spark, sf001, "weighted_events")
    groups = read_table(spark, sf001, "value_groups")
    plan = plan_text(allocate_per_group(events, groups))
    assert plan.count("FlatMapGroupsInArrow") >= 1
    sorts = re.findall(r"^\(\d+\) Sort\b", plan, flags=re.MULTILINE)
    assert len(sorts) == 1, plan


def test_group_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(jobs.group_events(spark, sf001))
    assert re.search(r"PushedFilters: \[.*EqualTo\(group_no,1\)", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.distinct_groups_with_events(spark, sf001))
    assert "ReadSchema: struct<group_no:bigint>" in plan


def test_hot_group_spreads_over_salts(spark):
    from pyspark.sql import functions as F

    from centwise.operators.joins import SALT, GroupJoin
    from centwise.sources.synthetic import generate_events

    # Two groups share 4,000 events, so each is far above 300 rows per salt.
    events = generate_events(spark, 4000, 2, seed=9)
    counts = events.groupBy("group_no").agg(F.count(F.lit(1)).alias("_n"))
    joins = GroupJoin(
        counts, key="group_no", groups_bound=10**9, events_bound=4000, broadcast_rows=10,
        rows_per_salt=300, salt_columns=("id", "event_time", "weight"),
    )
    salted = joins.salted_events(events)
    salts = {r.group_no: r.n for r in salted.groupBy("group_no").agg(F.countDistinct(SALT).alias("n")).collect()}
    assert all(n >= 6 for n in salts.values())
    per_group = counts.select("group_no", F.lit(1).alias("x"))
    joined = joins.join(salted, per_group)
    assert joined.count() == 4000


def test_many_events_are_dealt_over_tasks_by_their_number(spark, monkeypatch):
    from pyspark.sql import functions as F

    from centwise.sources.synthetic import generate_events

    monkeypatch.setattr(alloc, "ROWS_PER_TASK", 100)
    events = generate_events(spark, 4000, 20, seed=9)
    found = alloc.distinct_events(events.unionByName(events))
    rows = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == events.distinct().count()
    assert max(rows) <= 200


def test_shuffled_events_are_dealt_over_tasks_by_their_number(spark):
    from pyspark.sql import functions as F

    from centwise.operators.joins import GroupJoin
    from centwise.sources.synthetic import generate_events

    events = generate_events(spark, 4000, 500, seed=9)
    counts = events.groupBy("group_no").agg(F.count(F.lit(1)).alias("_n"))
    joins = GroupJoin(
        counts, key="group_no", groups_bound=10**9, events_bound=4000, broadcast_rows=10,
        rows_per_salt=100, salt_columns=("id", "event_time", "weight"),
    )
    joined = joins.join(joins.salted_events(events), counts)
    rows = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 4000
    assert max(rows) <= 400


def test_a_task_ranks_a_quarter_million_events_at_most(spark):
    events = spark.range(2_000_000).selectExpr(
        "id", "timestamp_seconds(id) event_time", "id % 1000 group_no", "cast(id % 7 as decimal(16,4)) weight"
    )
    assert alloc.distinct_events(events).rdd.getNumPartitions() == 8
