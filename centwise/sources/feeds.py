"""Typing of delivered feed files: group totals and events as read from CSV text.

Each column is cast by name to its declared type with the strict text rules of
:mod:`centwise.functions.parse`. Unreadable text becomes null and the row stays,
and :func:`feed_failure_report` reports every value that did not survive the cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centwise.functions.parse import parse_bigint, parse_decimal, parse_timestamp
from centwise.sources.files import read_csv_text

GROUP_FEED_COLUMNS = ["group_no", "total_value"]
EVENT_FEED_COLUMNS = ["id", "event_time", "group_no", "weight"]

GROUP_FEED_TYPES = {
    "group_no": lambda c: parse_bigint(c),
    "total_value": lambda c: parse_decimal(c, 16, 2),
}
EVENT_FEED_TYPES = {
    "id": lambda c: parse_bigint(c),
    "event_time": lambda c: parse_timestamp(c),
    "group_no": lambda c: parse_bigint(c),
    "weight": lambda c: parse_decimal(c, 16, 4),
}


def _typed(raw: DataFrame, types: dict) -> DataFrame:
    return raw.select(*[types[name](F.col(name)).alias(name) for name in types])


def type_group_feed(raw: DataFrame) -> DataFrame:
    """group_no bigint, total_value decimal(16,2) from text columns of the same names."""
    return _typed(raw, GROUP_FEED_TYPES)


def type_event_feed(raw: DataFrame) -> DataFrame:
    """id bigint, event_time timestamp, group_no bigint, weight decimal(16,4) from text columns."""
    return _typed(raw, EVENT_FEED_TYPES)


def read_group_feed_text(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_text(spark, path, GROUP_FEED_COLUMNS)


def read_event_feed_text(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_text(spark, path, EVENT_FEED_COLUMNS)


def _checked(raw: DataFrame, types: dict) -> DataFrame:
    """The typed columns, and in ``unread`` the (column_name, raw_text) of non-null text that typed to null."""
    unread = [
        F.when(
            F.col(name).isNotNull() & rule(F.col(name)).isNull(),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_text")),
        )
        for name, rule in types.items()
    ]
    return raw.select(*[rule(F.col(name)).alias(name) for name, rule in types.items()], F.array_compact(F.array(*unread)).alias("unread"))


def check_group_feed(raw: DataFrame) -> DataFrame:
    """The typed group feed with the values that could not be read."""
    return _checked(raw, GROUP_FEED_TYPES)


def check_event_feed(raw: DataFrame) -> DataFrame:
    """The typed event feed with the values that could not be read."""
    return _checked(raw, EVENT_FEED_TYPES)


def feed_failure_report(checked_groups: DataFrame, checked_events: DataFrame) -> DataFrame:
    """Per (table_name, column_name, raw_text): input rows whose non-null text typed to null."""
    tables = {"group_feed_raw": checked_groups, "event_feed_raw": checked_events}
    failures = [df.select(F.lit(name).alias("table_name"), F.inline("unread")) for name, df in tables.items()]
    return failures[0].unionByName(failures[1]).groupBy("table_name", "column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))


def tag_source(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("source", F.lit(source))


def union_event_sources(typed_tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of several event sets, matched by column name, tagged with their source name."""
    frames = [tag_source(df.select(*EVENT_FEED_COLUMNS), name) for name, df in typed_tables.items()]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
