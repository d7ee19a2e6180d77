"""Typing of delivered text and the allocation job on raw CSV files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from centwise.functions.parse import parse_bigint, parse_decimal, parse_timestamp
from centwise.plans import feeds as jobs
from centwise.session import fresh_path
from centwise.sources import feeds
from centwise.sources.files import write_csv
from centwise.sources.tables import read_table
from tests.sqlcheck import assert_matches_sql


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_integer_text(spark):
    # Delivered text, made up and deliberately malformed for the test.
    values = [" 12 ", "+7", "-3", "12.0", "G12", "id-5", "", None, "99999999999999999999", "1 2", "\t42\t"]
    got = [r.x for r in one_column(spark, values).select(parse_bigint(F.col("v")).alias("x")).collect()]
    assert got == [12, 7, -3, None, None, None, None, None, None, None, 42]


def test_decimal_text(spark):
    # Delivered text, made up and deliberately malformed for the test.
    values = ["4.2e+01", "1,079.4831", "$5.44", "387,97", "n/a", "2527.115", "-0.00005", "  40.8134 ", ".5", "7.", "1e30", "heavy"]
    got = [r.x for r in one_column(spark, values).select(parse_decimal(F.col("v"), 16, 4).alias("x")).collect()]
    assert got == [
        Decimal("42.0000"), None, None, None, None, Decimal("2527.1150"), Decimal("-0.0001"),
        Decimal("40.8134"), Decimal("0.5000"), Decimal("7.0000"), None, None,
    ]
    cents = one_column(spark, ["2527.115", "-2527.125", "123.0"]).select(parse_decimal(F.col("v"), 16, 2).alias("x"))
    assert [r.x for r in cents.collect()] == [Decimal("2527.12"), Decimal("-2527.13"), Decimal("123.00")]


def test_timestamp_text(spark):
    # Delivered text, made up and deliberately malformed for the test.
    values = [
        "2026-04-03T01:02:03+00:00",
        "2026-04-03T01:02:03+02:00",
        "2026-04-03T01:02:03-05:00",
        "2026-04-03 01:02:03",
        "2026-04-05T22:11:59.250+00:00",
        "2026-04-03T01:02:03Z",
        "2026-04-03",
        "not a time",
        "2026-02-30T01:02:03+00:00",
    ]
    got = [r.x for r in one_column(spark, values).select(parse_timestamp(F.col("v")).alias("x")).collect()]
    assert got == [
        dt.datetime(2026, 4, 3, 1, 2, 3),
        dt.datetime(2026, 4, 2, 23, 2, 3),
        dt.datetime(2026, 4, 3, 6, 2, 3),
        dt.datetime(2026, 4, 3, 1, 2, 3),
        dt.datetime(2026, 4, 5, 22, 11, 59, 250000),
        dt.datetime(2026, 4, 3, 1, 2, 3),
        None,
        None,
        None,
    ]


@pytest.fixture()
def feed_files(spark, sf001):
    """The raw feed tables written out as the delivered CSV files."""
    group_csv, event_csv = fresh_path(spark, "groups-csv"), fresh_path(spark, "events-csv")
    write_csv(read_table(spark, sf001, "group_feed_raw"), group_csv)
    write_csv(read_table(spark, sf001, "event_feed_raw"), event_csv)
    return group_csv, event_csv


def test_csv_keeps_raw_text(spark, sf001, feed_files):
    group_csv, event_csv = feed_files
    raw = read_table(spark, sf001, "event_feed_raw")
    back = feeds.read_event_feed_text(spark, event_csv)
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0


def test_allocation_job_on_csv(spark, sf001, feed_files):
    group_csv, event_csv = feed_files
    out_dir = fresh_path(spark, "csv-job")
    result = jobs.allocation_job_from_csv(spark, group_csv, event_csv, out_dir)
    assert_matches_sql(result.allocation.allocated, sf001, "allocate_from_csv")
    assert result.method_diff.count() == 0
    totals = result.allocation.control_totals.first()
    assert totals.output_events == result.allocation.allocated.count()
    assert (totals.rough_total or 0) + (totals.residual_total or 0) == (totals.allocated_total or 0)
    with pytest.raises(Exception):
        jobs.allocation_job_from_csv(spark, group_csv, event_csv, out_dir)


def test_times_with_a_line_break_and_extreme_exponents(spark):
    from pyspark.sql import functions as F

    from centwise.functions.parse import parse_decimal, parse_timestamp

    # Made up for the test: values that damaged feeds could hold.
    rows = spark.createDataFrame([("2026-04-03T01:02:03Z\n",), ("1e-20000000",), ("1e20000000",), ("0e99999999999999999999",), ("2.5e1",)], "t string")
    got = [tuple(r) for r in rows.select(parse_timestamp(F.col("t")).isNull(), parse_decimal(F.col("t"), 16, 4).cast("double")).collect()]
    assert got == [(True, None), (True, 0.0), (True, None), (True, 0.0), (True, 25.0)]
