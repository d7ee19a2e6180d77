"""Jobs over whole tables, compared with the SQL that states their results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from centwise.operators.cost_breakdown import cost_breakdown
from centwise.operators.purchase_credit import purchase_credit
from centwise.operators.supplier_totals import order_totals_by_supplier
from centwise.plans import allocation
from centwise.sources.tables import ORDER_LINES_SCHEMA, USER_EVENTS_SCHEMA


def test_supplier_totals_of_odd_orders(spark):
    nan = float("nan")
    totals = spark.createDataFrame([(1, 1.0), (2, nan), (3, 5.0), (4, 2.0)], "o_orderkey long, o_totalprice double")
    lines = spark.createDataFrame(
        [(1, 10, 1, 1.0), (1, 11, 2, 1.0), (1, None, 3, 1.0), (2, 10, 1, 3.0), (3, 11, 1, None), (4, 12, 1, nan), (4, 12, 2, 7.0), (9, 13, 1, 1.0)],
        ORDER_LINES_SCHEMA,
    )
    got = {r.l_suppkey: (r.lines, r.value_total) for r in order_totals_by_supplier(totals, lines).collect()}
    assert got == {10: (2, Decimal("0.34")), 11: (2, Decimal("0.33")), None: (1, Decimal("0.33")), 12: (2, Decimal("2.00"))}


def test_purchase_credit_by_another_rule(spark):
    # Made up: two users; the rule gives the whole value to the event right before the purchase.
    t = [dt.datetime(2026, 4, 1, h) for h in range(5)]
    rows = [
        (1, t[0], 7, "view", 1.0, None), (2, t[1], 7, "click", None, None), (3, t[1], 7, "purchase", 10.0, None), (3, t[1], 7, "purchase", 10.0, None),
        (4, t[2], 7, "purchase", float("nan"), None), (5, t[3], 7, "view", 1.0, None), (6, t[0], 8, "purchase", -0.05, None), (7, None, 8, "view", 1.0, None),
    ]
    events = spark.createDataFrame(rows, USER_EVENTS_SCHEMA)

    def last_touch(user_events):
        before = {}
        for event in user_events:
            if event["event_type"] == "purchase":
                yield {"user_id": event["user_id"], "purchase_id": event["event_id"], "event_id": before.get("event_id"), "cents": event["cents"]}
            before = event

    got = {(r.purchase_id, r.event_id, r.value) for r in purchase_credit(events, last_touch).collect()}
    assert got == {(3, 2, Decimal("10.00")), (4, 3, None), (6, None, Decimal("-0.05"))}
    equal = {(r.purchase_id, r.event_id, r.value) for r in purchase_credit(events).collect()}
    assert equal == {(3, 1, Decimal("5.00")), (3, 2, Decimal("5.00")), (4, None, None), (6, None, Decimal("-0.05"))}


def test_breakdown_adds_up_at_every_level(spark):
    rows = [(1, 1, c, Decimal(w)) for c, w in enumerate([1, 1, 1])] + [(1, 2, 10, Decimal(-1)), (1, 2, 11, Decimal(1)), (2, 3, 20, Decimal(2))]
    weights = spark.createDataFrame(rows, "region long, nation long, customer long, weight decimal(38,0)")
    got = {(r.level, r.node_key): r.amount for r in cost_breakdown(weights, Decimal("1.00")).collect()}
    money = lambda *cents: [Decimal(c) / 100 for c in cents]
    assert [got["region", k] for k in (1, 2)] == money(60, 40)
    assert [got["nation", k] for k in (1, 2, 3)] == money(60, 0, 40)
    assert [got["customer", k] for k in (0, 1, 2, 20)] == money(20, 20, 20, 40)
    assert got["customer", 10] is None and got["customer", 11] is None
