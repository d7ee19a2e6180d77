"""Allocation: hand-built edge cases, both methods, and laws on the shared tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from centwise.functions.numeric import HALF_EVEN, HALF_UP
from centwise.operators import allocation as alloc
from centwise.operators.validation import events_left_out
from centwise.operators.allocation_per_group import allocate_per_group, share_cents
from centwise.sources.tables import EVENTS_SCHEMA, GROUPS_SCHEMA, read_table
from tests.conftest import table_dirs

T0 = dt.datetime(2026, 4, 1, 0, 0, 0)


def D(x):
    return None if x is None else Decimal(str(x))


def one_group(spark, total, weights, times=None):
    """Events 1..n of group 7 at increasing times (or the given ones), and the group's total."""
    times = times or [T0 + dt.timedelta(seconds=i) for i in range(len(weights))]
    events = spark.createDataFrame(
        [(i + 1, times[i], 7, D(w)) for i, w in enumerate(weights)], EVENTS_SCHEMA
    )
    groups = spark.createDataFrame([(7, D(total))], GROUPS_SCHEMA)
    return events, groups


def values(df):
    return [r.value for r in df.orderBy("id").collect()]


CASES = [
    # (total, weights, rounding, expected values in id order)
    ("100.00", [1, 1, 1], HALF_UP, ["33.34", "33.33", "33.33"]),
    ("-100.00", [1, 1, 1], HALF_UP, ["-33.34", "-33.33", "-33.33"]),
    ("0.25", [1, 1], HALF_UP, ["0.12", "0.13"]),
    ("0.25", [1, 1], HALF_EVEN, ["0.13", "0.12"]),
    ("1.00", [1, "199.0001"], HALF_UP, ["0.00", "1.00"]),
    ("0.10", [33, 34, 33], HALF_UP, ["0.04", "0.03", "0.03"]),
    ("0.03", [1, 1, 1, 1, 1, 1], HALF_UP, ["-0.02", "0.01", "0.01", "0.01", "0.01", "0.01"]),
    ("0.01", [1, 1, 1], HALF_UP, ["0.01", "0.00", "0.00"]),
    ("10.00", [3, -1], HALF_UP, ["15.00", "-5.00"]),
    ("10.00", [1, -1], HALF_UP, [None, None]),
    ("10.00", [1, None, 3], HALF_UP, ["2.50", None, "7.50"]),
    (None, [1, 1], HALF_UP, [None, None]),
]


@pytest.mark.parametrize("total,weights,rounding,expected", CASES)
def test_edge_cases_both_methods(spark, total, weights, rounding, expected):
    events, groups = one_group(spark, total, weights)
    want = [D(v) for v in expected]
    assert values(alloc.allocate(events, groups, rounding)) == want
    assert values(allocate_per_group(events, groups, rounding)) == want


def test_half_even_examples(spark):
    # Shares of exactly 0.135 and -0.125 round to the even cent.
    for total, share in [("0.27", "0.14"), ("-0.25", "-0.12"), ("0.25", "0.12")]:
        events, groups = one_group(spark, total, [1, 1])
        assert values(alloc.allocate_rough(events, groups, HALF_EVEN)) == [D(share), D(share)]
    assert share_cents(125, 1000, True) == 0 and share_cents(-1250, 100, True) == -12
    assert share_cents(1350, 100, True) == 14 and share_cents(1250, 100, False) == 13


def test_equal_times_break_ties_on_lowest_id(spark):
    same = [T0, T0, T0]
    events, groups = one_group(spark, "100.00", [1, 1, 1], times=same)
    assert values(alloc.allocate(events, groups)) == [D("33.34"), D("33.33"), D("33.33")]
    events, groups = one_group(spark, "100.00", [1, 1, 1], times=[T0, None, T0])
    # A null event_time ranks first among equal shares.
    assert values(alloc.allocate(events, groups)) == [D("33.33"), D("33.34"), D("33.33")]


def test_matching_repeats_conflicts_and_missing_groups(spark):
    rows = [
        (1, T0, 1, D(1)), (1, T0, 1, D(1)),  # an exact repeat counts once
        (2, T0, 1, D(3)),
        (3, T0, 2, D(1)),  # group 2 has conflicting totals
        (4, T0, 3, D(1)),  # group 3 has no total
        (5, T0, None, D(1)),  # no group
        (6, T0, 4, D(1)),  # group 4 repeated with the same total: fine
    ]
    events = spark.createDataFrame(rows, EVENTS_SCHEMA)
    groups = spark.createDataFrame(
        [(1, D("4.00")), (2, D("1.00")), (2, D("2.00")), (4, D("9.99")), (4, D("9.99")), (5, D("1.00")), (6, None), (6, None)],
        GROUPS_SCHEMA,
    )
    got = {(r.id, r.value) for r in alloc.allocate(events, groups).collect()}
    assert got == {(1, D("1.00")), (2, D("3.00")), (6, D("9.99"))}
    left_out = {(r.id, r.reason) for r in events_left_out(events, groups).collect()}
    assert left_out == {(3, "conflicting_total"), (4, "no_total"), (5, "null_group")}


def test_empty_input_keeps_schema(spark):
    events = spark.createDataFrame([], EVENTS_SCHEMA)
    groups = spark.createDataFrame([], GROUPS_SCHEMA)
    out = alloc.allocate(events, groups)
    assert out.count() == 0
    assert [f.name for f in out.schema] == ["id", "event_time", "group_no", "weight", "value"]
    assert out.schema["value"].dataType.simpleString() == "decimal(16,2)"
    assert allocate_per_group(events, groups).count() == 0


def test_out_of_range_share_is_null(spark):
    # Twice the largest total does not fit decimal(16,2): that share is null and left
    # out of the residual, which then lands on the other event.
    events, groups = one_group(spark, "99999999999999.99", [2, -1])
    want = [None, D("99999999999999.99")]
    assert values(alloc.allocate(events, groups)) == want
    assert values(allocate_per_group(events, groups)) == want


def test_group_batches_give_the_same_rows(spark, sf001):
    events = read_table(spark, sf001, "weighted_events")
    groups = read_table(spark, sf001, "value_groups")
    once = allocate_per_group(events, groups)
    batched = allocate_per_group(events, groups, group_batches=3)
    assert once.exceptAll(batched).count() == 0 and batched.exceptAll(once).count() == 0


def test_laws_on_tables(spark, data_root):
    for tables in table_dirs(data_root):
        events = read_table(spark, tables, "weighted_events")
        groups = read_table(spark, tables, "value_groups")
        frame = alloc.allocation_frame(events, groups)
        per_group = frame.groupBy("group_no").agg(
            F.sum("value").alias("s"),
            F.max("total_value").alias("v"),
            F.max("total_weight").alias("w"),
            F.count(F.when(~F.col("value").eqNullSafe(F.col("rough")), 1)).alias("changed"),
            F.count(F.when(F.col("rough").isNotNull() & F.col("value").isNull(), 1)).alias("overflow"),
        )
        assert per_group.where(F.col("changed") > 1).count() == 0
        unbalanced = per_group.where(
            F.col("v").isNotNull() & F.col("w").isNotNull() & (F.col("w") != 0) & (F.col("overflow") == 0)
            & F.col("s").isNotNull() & (F.col("s") != F.col("v"))
        )
        assert unbalanced.count() == 0
        by_weight = alloc.allocate(events, groups)
        per_call = allocate_per_group(events, groups)
        assert by_weight.exceptAll(per_call).count() == 0
        assert per_call.exceptAll(by_weight).count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf001):
    events = read_table(spark, sf001, "weighted_events")
    groups = read_table(spark, sf001, "value_groups")
    a = alloc.allocate(events, groups)
    b = alloc.allocate(events.repartition(13).orderBy(F.rand(3)), groups.repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_control_totals_on_empty_input(spark):
    events = spark.createDataFrame([], EVENTS_SCHEMA)
    groups = spark.createDataFrame([], GROUPS_SCHEMA)
    row = alloc.control_totals(events, groups).first()
    assert (row.input_events, row.output_events) == (0, 0)
    assert row.allocated_total is None and row.rough_total is None


def test_per_group_method_in_another_session_time_zone(spark, sf0001):
    events = read_table(spark, sf0001, "weighted_events")
    groups = read_table(spark, sf0001, "value_groups")
    expected = sorted((tuple(r) for r in alloc.allocate(events, groups).collect()), key=repr)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sorted((tuple(r) for r in allocate_per_group(events, groups).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == expected


def test_residual_total_is_null_when_every_group_balances(spark):
    events, groups = one_group(spark, "10.00", [1, 1])
    assert alloc.control_totals(events, groups).first()["residual_total"] is None
