"""Validation reports and group-level views on hand-built rows and on the shared tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from centwise.operators import event_groups, validation
from centwise.operators.allocation import match_events
from centwise.sources.tables import EVENTS_SCHEMA, GROUPS_SCHEMA, read_table

T0 = dt.datetime(2026, 4, 1)


def test_duplicates_and_conflicts(spark):
    events = spark.createDataFrame(
        [(1, T0, 1, Decimal(1)), (1, T0, 1, Decimal(1)), (2, T0, 1, Decimal(1)), (2, None, 1, Decimal(1)), (3, T0, None, None)],
        EVENTS_SCHEMA,
    )
    got = {(r.id, r.copies, r.identical) for r in validation.duplicate_event_rows(events).collect()}
    assert got == {(1, 2, True), (2, 2, False)}
    groups = spark.createDataFrame(
        [(1, Decimal("1.00")), (1, Decimal("1.00")), (2, Decimal("1.00")), (2, None), (3, None), (3, None), (4, Decimal(5))],
        GROUPS_SCHEMA,
    )
    conflicts = {(r.group_no, r.rows, r.distinct_totals, r.conflicting) for r in validation.group_key_conflicts(groups).collect()}
    assert conflicts == {(1, 2, 1, False), (2, 2, 2, True), (3, 2, 1, False)}


def test_coverage_gaps(spark):
    events = spark.createDataFrame(
        [(1, T0, 1, Decimal(1)), (2, T0, 2, Decimal(1)), (3, T0, 9, Decimal(1)), (4, T0, None, Decimal(1)), (4, T0, None, Decimal(1))],
        EVENTS_SCHEMA,
    )
    groups = spark.createDataFrame([(1, Decimal(1)), (2, Decimal(1)), (2, Decimal(2)), (5, Decimal(3))], GROUPS_SCHEMA)
    got = {(r.group_no, r.reason, r.events) for r in validation.allocation_coverage_gaps(events, groups).collect()}
    assert got == {(2, "conflicting_total", 1), (9, "no_total", 1), (5, "no_events", 0), (None, "null_group", 1)}


def test_group_event_lists_are_ordered_and_whole(spark, sf001):
    events = read_table(spark, sf001, "weighted_events")
    groups = read_table(spark, sf001, "value_groups")
    nested = event_groups.group_event_lists(events, groups)
    matched = match_events(events, groups)
    assert nested.count() == matched.select("group_no").distinct().count()
    total_items = sum(len(r.events) for r in nested.collect())
    assert total_items == matched.count()
    hot = nested.where("group_no = 1").first()
    keys = [((e.event_time is not None, e.event_time or T0), e.id) for e in hot.events]
    assert keys == sorted(keys)
    assert len(hot.events) == matched.where("group_no = 1").count()
