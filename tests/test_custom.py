"""Per-row and per-group custom functions, checked against the column-expression jobs."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
from pyspark.sql import functions as F
from centwise.operators.custom import flat_map_groups, flat_map_rows
from centwise.session import fresh_path
from centwise.sources import files
from centwise.sources.tables import read_table


def bonus_rows(employee: dict, rates: dict) -> list[dict]:
    """Bonus of one employee from a rates dict with a 'default' entry, exactly, to the cent."""
    dept = employee["dept"]
    rate = rates[dept] if dept in rates else rates["default"]
    pay = employee["yearly_gross_pay"]
    if pay is None or pd.isna(pay):
        bonus = None
    else:
        bonus = (Decimal(repr(float(pay))) * rate / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        if abs(bonus) >= Decimal("1e14"):
            bonus = None
    return [{"emp_id": int(employee["emp_id"]), "bonus": bonus}]


def test_group_function_sees_whole_groups(spark, sf001):
    events = read_table(spark, sf001, "weighted_events").where(F.col("group_no").isNotNull())

    def summarise(group: Iterator[dict]) -> list[dict]:
        rows = list(group)
        return [{"group_no": rows[0]["group_no"], "rows": len(rows)}]

    got = flat_map_groups(events, ["group_no"], summarise, "group_no bigint, rows bigint")
    want = events.groupBy("group_no").agg(F.count(F.lit(1)).alias("rows"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_format_round_trip(spark, sf001):
    languages = read_table(spark, sf001, "languages")
    order = [F.col("num_users").desc(), F.col("language").asc()]
    back = files.format_round_trip(languages, "parquet", fresh_path(spark, "rt"), order)
    assert back.exceptAll(languages).count() == 0 and languages.exceptAll(back).count() == 0
    text = files.format_round_trip(languages, "csv", fresh_path(spark, "rt"), order)
    assert text.schema.simpleString() == "struct<language:string,num_users:string>"
    assert text.count() == languages.count()


def test_row_function_keeps_instants_in_any_session_time_zone(spark, sf0001):
    events = read_table(spark, sf0001, "weighted_events").where(F.col("event_time").isNotNull())
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        echoed = flat_map_rows(
            events, lambda row, _: [{"id": row["id"], "event_time": row["event_time"]}], "id bigint, event_time timestamp"
        )
        original = events.select("id", "event_time")
        assert echoed.exceptAll(original).count() == 0 and original.exceptAll(echoed).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_large_integers_beside_nulls_stay_exact(spark):
    rows = [(1, 1152921504606846977), (1, None), (2, 9007199254740993)]
    given = spark.createDataFrame(rows, "k bigint, n bigint")
    by_rows = flat_map_rows(given, lambda row, _: [row], "k bigint, n bigint")
    by_groups = flat_map_groups(given, ["k"], lambda group: group, "k bigint, n bigint")
    assert sorted(map(tuple, by_rows.collect()), key=str) == sorted(rows, key=str)
    assert sorted(map(tuple, by_groups.collect()), key=str) == sorted(rows, key=str)


def test_group_function_streams_rows_in_order(spark):
    rows = spark.range(50_000).select((F.col("id") % 2).alias("k"), (-F.col("id")).alias("n")).repartition(4)

    def steps(group: Iterator[dict]) -> Iterator[dict]:
        before = next(group)
        for row in group:
            yield {"k": row["k"], "step": row["n"] - before["n"]}
            before = row

    got = flat_map_groups(rows, ["k"], steps, "k bigint, step bigint", order=(F.col("n"),))
    assert {tuple(r) for r in got.groupBy("k", "step").count().collect()} == {(0, 2, 24_999), (1, 2, 24_999)}
