"""Stand-in data: the laws the generated rows must obey, whatever the partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from centwise.operators.allocation import allocation_frame
from centwise.sources.synthetic import generate_events, generate_groups


def test_events_laws(spark):
    rows = generate_events(spark, 5000, 37, seed=11, partitions=3).collect()
    assert len(rows) == 5000
    ids = sorted(r.id for r in rows)
    assert ids == list(range(ids[0], ids[0] + 5000))
    assert 100001 <= ids[0] <= 200000
    by_id = sorted(rows, key=lambda r: r.id)
    assert [r.event_time for r in by_id] == sorted(r.event_time for r in rows)
    day = dt.datetime(2022, 8, 1)
    assert all(day <= r.event_time < day + dt.timedelta(days=1) and r.event_time.microsecond == 0 for r in rows)
    assert {r.group_no for r in rows} <= set(range(1, 38))
    assert all(Decimal("0.0001") <= r.weight <= Decimal("100.0000") for r in rows)


def test_same_seed_same_rows_any_partitioning(spark):
    a = generate_events(spark, 3000, 20, seed=5, partitions=1)
    b = generate_events(spark, 3000, 20, seed=5, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate_events(spark, 3000, 20, seed=6, partitions=7)
    assert c.exceptAll(a).count() > 0
    g1 = generate_groups(spark, 50, seed=5, partitions=1)
    g2 = generate_groups(spark, 50, seed=5, partitions=4)
    assert g1.exceptAll(g2).count() == 0
    totals = [r.total_value for r in g1.collect()]
    assert len(totals) == 50 and all(Decimal("5.00") <= t <= Decimal("100.00") for t in totals)


def test_allocation_over_stand_ins_balances(spark):
    events = generate_events(spark, 4000, 25, seed=1)
    groups = generate_groups(spark, 25, seed=1)
    frame = allocation_frame(events, groups)
    per_group = frame.groupBy("group_no").agg(
        F.sum("value").alias("s"),
        F.max("total_value").alias("v"),
        F.count(F.when(F.col("value") != F.col("rough"), 1)).alias("changed"),
    )
    assert per_group.where((F.col("s") != F.col("v")) | (F.col("changed") > 1)).count() == 0
    assert per_group.count() == 25


def test_allocation_over_stand_ins_brute_force(spark):
    from collections import defaultdict
    from fractions import Fraction

    events = generate_events(spark, 3000, 12, seed=3)
    groups = generate_groups(spark, 12, seed=3)
    rows = allocation_frame(events, groups).select("id", "event_time", "group_no", "weight", "total_value", "value").collect()
    by_group = defaultdict(list)
    for r in rows:
        by_group[r.group_no].append(r)
    for members in by_group.values():
        total = members[0].total_value
        w_sum = sum(Fraction(r.weight) for r in members)
        shares = {}
        for r in members:
            x = Fraction(total) * 100 * Fraction(r.weight) / w_sum
            q, rem = divmod(x.numerator, x.denominator)
            shares[r.id] = q + (1 if 2 * rem >= x.denominator else 0)
        target = min(members, key=lambda r: (-shares[r.id], r.event_time, r.id))
        residual = int(total * 100) - sum(shares.values())
        for r in members:
            expected = shares[r.id] + (residual if r.id == target.id else 0)
            assert int(r.value * 100) == expected
