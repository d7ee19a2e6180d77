"""Reconciliation of two results and ranked first rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from centwise.operators.allocation import allocate
from centwise.operators.relational import first_rows_ranked, reconcile, union_all
from centwise.sources.tables import read_table


def test_reconcile_reports_both_directions(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z"), (None, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (4, "w"), (4, "w")], "k int, v string")
    got = sorted((tuple(r) for r in reconcile(a, b, "a_only", "b_only").collect()), key=repr)
    assert got == sorted([("a_only", 3, "z"), ("a_only", None, None), ("b_only", 4, "w")], key=repr)


def test_reconcile_finds_a_changed_allocation(spark, sf001):
    events = read_table(spark, sf001, "weighted_events")
    groups = read_table(spark, sf001, "value_groups")
    good = allocate(events, groups)
    # Move one cent between two rows of the same group: two rows differ on each side.
    ids = [r.id for r in good.where("group_no = 2 and value is not null").orderBy("id").limit(2).collect()]
    shifted = good.withColumn(
        "value",
        F.when(F.col("id") == ids[0], F.col("value") + F.lit(0.01).cast("decimal(16,2)"))
        .when(F.col("id") == ids[1], F.col("value") - F.lit(0.01).cast("decimal(16,2)"))
        .otherwise(F.col("value"))
        .cast("decimal(16,2)"),
    )
    diff = reconcile(good, shifted, "by_weight_only", "changed_only")
    sides = sorted((r.side, r.id) for r in diff.collect())
    assert sides == sorted([("by_weight_only", ids[0]), ("by_weight_only", ids[1]), ("changed_only", ids[0]), ("changed_only", ids[1])])


def test_first_rows_and_union(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count bigint")
    top = [(r["rank"], r.word) for r in first_rows_ranked(df, 3, [F.col("count").desc(), F.col("word")]).collect()]
    assert top == [(1, "c"), (2, "a"), (3, "b")]
    assert union_all([df, df]).count() == 8
    assert union_all([], df.schema).count() == 0
