"""Declared schemas of the input tables and a reader that applies them.

Each table is one Parquet file (or folder) named after the table inside a tables
folder. Reading with the declared schema, rather than trusting whatever the files
say, fixes the column types every job relies on and lets Spark prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(16, 2)
WEIGHT = DecimalType(16, 4)
RATE = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EVENTS_SCHEMA = _schema(
    ("id", LongType()), ("event_time", TimestampType()), ("group_no", LongType()), ("weight", WEIGHT)
)
GROUPS_SCHEMA = _schema(("group_no", LongType()), ("total_value", MONEY))
GROUP_FEED_SCHEMA = _schema(("group_no", StringType()), ("total_value", StringType()))
EVENT_FEED_SCHEMA = _schema(
    ("id", StringType()), ("event_time", StringType()), ("group_no", StringType()), ("weight", StringType())
)
EMPLOYEES_SCHEMA = _schema(
    ("emp_id", LongType()), ("name", StringType()), ("dept", StringType()), ("yearly_gross_pay", DoubleType())
)
RATES_SCHEMA = _schema(("dept", StringType()), ("rate_pct", RATE))
TEXT_LINES_SCHEMA = _schema(("line_id", LongType()), ("arrived_at", TimestampType()), ("value", StringType()))
LANGUAGES_SCHEMA = _schema(("language", StringType()), ("num_users", LongType()))
DELIVERED_LINES_SCHEMA = _schema(
    ("line_id", LongType()), ("delivered_on", DateType()), ("source_file", StringType()), ("value", StringType())
)
# Only the columns that the jobs read.
ORDERS_SCHEMA = _schema(("o_orderkey", LongType()), ("o_totalprice", DoubleType()), ("o_custkey", LongType()))
ORDER_LINES_SCHEMA = _schema(
    ("l_orderkey", LongType()), ("l_suppkey", LongType()), ("l_linenumber", IntegerType()), ("l_extendedprice", DoubleType())
)
REGION_SCHEMA = _schema(("r_regionkey", IntegerType()))
NATION_SCHEMA = _schema(("n_nationkey", IntegerType()), ("n_regionkey", IntegerType()))
CUSTOMER_SCHEMA = _schema(("c_custkey", LongType()), ("c_nationkey", IntegerType()))
USER_EVENTS_SCHEMA = _schema(
    ("event_id", LongType()), ("ts", TimestampType()), ("user_id", LongType()), ("event_type", StringType()),
    ("value", DoubleType()), ("props", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "weighted_events": EVENTS_SCHEMA,
    "value_groups": GROUPS_SCHEMA,
    "group_feed_raw": GROUP_FEED_SCHEMA,
    "event_feed_raw": EVENT_FEED_SCHEMA,
    "employees": EMPLOYEES_SCHEMA,
    "dept_rates": RATES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "languages": LANGUAGES_SCHEMA,
    "delivered_lines": DELIVERED_LINES_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "lineitem": ORDER_LINES_SCHEMA,
    "region": REGION_SCHEMA,
    "nation": NATION_SCHEMA,
    "customer": CUSTOMER_SCHEMA,
    "events": USER_EVENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
