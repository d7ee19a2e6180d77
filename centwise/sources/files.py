"""Reading and writing tables as Parquet, CSV and Delta, and sorted single-file exports.

Writes never overwrite: an existing target path is an error and leaves the data
there unchanged. CSV options are set so that text survives a round trip byte for
byte: quotes are doubled rather than backslash-escaped, leading and trailing
spaces are kept, an empty string is written as ``""`` and a null as an empty
field, and records may span lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Unquoted empty fields are null. Text never equals this value, so quoted empty text stays text.
    "nullValue": "\x00",
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header; fails if ``path`` exists."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def _csv_options(spark: SparkSession, path: str, line_breaks: bool | None = None) -> dict[str, str]:
    """The options to read ``path`` with. Files are split over tasks, unless text in them holds line breaks.

    ``line_breaks`` says whether it may; if the caller can't tell, the files are searched
    first. A line on which quoted text goes on to the next has an odd number of quotes.
    """
    if line_breaks is not None:
        return CSV_READ_OPTIONS | {"multiLine": str(line_breaks).lower()}
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    spans_lines = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    return CSV_READ_OPTIONS | {"multiLine": str(spans_lines).lower()}


def read_csv_text(
    spark: SparkSession, path: str, columns: list[str] | None = None, *, line_breaks: bool | None = None
) -> DataFrame:
    """Read CSV with a header; every column is text. ``columns`` fixes the expected header.

    ``line_breaks=False`` promises that no text spans lines, which saves a pass over the files.
    """
    reader = spark.read.options(**_csv_options(spark, path, line_breaks))
    if columns is not None:
        schema = StructType.fromJson(
            {"type": "struct", "fields": [{"name": c, "type": "string", "nullable": True, "metadata": {}} for c in columns]}
        )
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, *, line_breaks: bool | None = None) -> DataFrame:
    """Read CSV with a header against a declared schema (no inference); the header must match. ``line_breaks`` as above."""
    return spark.read.options(**_csv_options(spark, path, line_breaks)).option("enforceSchema", "false").schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def export_sorted_single_file(df: DataFrame, path: str, order: list[Column], file_format: str = "parquet") -> None:
    """Write ``df`` sorted by ``order`` as exactly one data file.

    All rows go to one task, which sorts them and writes the file, so their order
    does not depend on where partitions are read first.
    """
    writer = df.repartition(1).sortWithinPartitions(*order).write.mode("errorifexists").format(file_format)
    if file_format == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.save(path)


def format_round_trip(df: DataFrame, file_format: str, path: str, order: list[Column]) -> DataFrame:
    """Sort, store as one file in ``file_format`` ('parquet', 'csv' or 'delta') and read it back.

    Parquet and Delta keep the types; CSV comes back as text with its header.
    """
    spark = df.sparkSession
    if file_format == "delta":
        write_delta(df.repartition(1).sortWithinPartitions(*order), path)
        return read_delta(spark, path)
    export_sorted_single_file(df, path, order, file_format)
    if file_format == "csv":
        return read_csv_text(spark, path, df.columns)
    return spark.read.format(file_format).load(path)


DELTA_MISSING = (
    "the Delta Lake connector is not on this session's classpath; start Spark with a "
    "delta-spark package matching the Spark version to read or write Delta tables"
)


def _delta_missing(error: Exception) -> bool:
    return "DATA_SOURCE_NOT_FOUND" in str(error) or "Failed to find data source: delta" in str(error)


def write_delta(df: DataFrame, path: str) -> None:
    """Create a Delta table at ``path``; fails if a table is already there.

    Without the connector this raises a clear error and writes nothing; it never
    falls back to another format.
    """
    try:
        df.write.format("delta").mode("errorifexists").save(path)
    except Exception as error:
        if _delta_missing(error):
            raise RuntimeError(DELTA_MISSING) from error
        raise


def read_delta(spark: SparkSession, path: str) -> DataFrame:
    """The latest snapshot of the Delta table at ``path``."""
    try:
        return spark.read.format("delta").load(path)
    except Exception as error:
        if _delta_missing(error):
            raise RuntimeError(DELTA_MISSING) from error
        raise
