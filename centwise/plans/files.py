"""File round trips and exports of the ``languages`` and ``weighted_events`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centwise.functions.timefmt import iso_utc_text
from centwise.session import fresh_path
from centwise.sources import files
from centwise.sources.tables import LANGUAGES_SCHEMA, read_table

COUNTED_TABLES = (
    "weighted_events", "value_groups", "group_feed_raw", "event_feed_raw", "employees", "dept_rates", "text_lines", "languages"
)


def language_order() -> list[Column]:
    """Users descending; equal counts by language in UTF-8 byte order, so the order is total."""
    return [F.col("num_users").desc(), F.col("language").asc()]


def sql_over_views(spark: SparkSession, query: str, views: dict[str, DataFrame]) -> DataFrame:
    """Run ``query``, in which ``{name}`` stands for the frame of that name; the session's own views stay as they are."""
    return spark.sql(query, **views)


def languages_by_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The languages table through SQL over a named frame, by user count descending."""
    languages = read_table(spark, tables_dir, "languages")
    return sql_over_views(
        spark, "SELECT language, num_users FROM {languages} ORDER BY num_users DESC", {"languages": languages}
    )


def _sorted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "languages")


def languages_parquet_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort, store as one Parquet file, read back with the stored schema."""
    path = fresh_path(spark, "languages-parquet")
    files.export_sorted_single_file(_sorted_languages(spark, tables_dir), path, language_order(), "parquet")
    return spark.read.parquet(path)


def languages_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort, store as one CSV file with a header, read back as text."""
    path = fresh_path(spark, "languages-csv")
    files.export_sorted_single_file(_sorted_languages(spark, tables_dir), path, language_order(), "csv")
    return files.read_csv_text(spark, path, ["language", "num_users"])


def languages_csv_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store as one CSV file, read back against the declared schema so the types survive."""
    path = fresh_path(spark, "languages-csv-typed")
    files.export_sorted_single_file(_sorted_languages(spark, tables_dir), path, language_order(), "csv")
    return files.read_csv_typed(spark, path, LANGUAGES_SCHEMA)


def languages_delta_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort, create a Delta table, read back its latest snapshot (needs the Delta connector)."""
    path = fresh_path(spark, "languages-delta")
    files.write_delta(_sorted_languages(spark, tables_dir).orderBy(*language_order()), path)
    return files.read_delta(spark, path)


def export_sorted_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the languages sorted into exactly one file; read back each row's 1-based position in it."""
    path = fresh_path(spark, "languages-export")
    files.export_sorted_single_file(_sorted_languages(spark, tables_dir), path, language_order(), "parquet")
    stored = spark.read.parquet(path).select(
        "language", "num_users", "_metadata.row_index", "_metadata.file_path"
    )
    data_files = stored.select("file_path").distinct().count()
    if data_files > 1:
        raise RuntimeError(f"expected one data file under {path}, found {data_files}")
    return stored.select((F.col("row_index") + 1).alias("position"), "language", "num_users")


def events_for_csv(events: DataFrame) -> DataFrame:
    """Events as text in the allocation job's input layout.

    Plain digits for id and group_no, event_time as UTC ISO-8601 with '+00:00',
    weight with exactly four decimals; nulls stay null (written as empty fields).
    """
    return events.select(
        F.col("id").cast("string").alias("id"),
        iso_utc_text(F.col("event_time")).alias("event_time"),
        F.col("group_no").cast("string").alias("group_no"),
        F.col("weight").cast("decimal(16,4)").cast("string").alias("weight"),
    )


def events_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the events as CSV in the job's input layout and read the text back."""
    path = fresh_path(spark, "events-csv")
    files.write_csv(events_for_csv(read_table(spark, tables_dir, "weighted_events")), path)
    return files.read_csv_text(spark, path, ["id", "event_time", "group_no", "weight"], line_breaks=False)


def events_iso_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's time as ISO-8601 text in UTC, whatever the session time zone."""
    events = read_table(spark, tables_dir, "weighted_events")
    return events.select("id", iso_utc_text(F.col("event_time")).alias("event_time_text"))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every input table, as one small union of per-table counts."""
    counts = [
        read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in COUNTED_TABLES
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
