"""Word-count jobs over the ``text_lines`` table, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centwise.operators import words as w
from centwise.session import fresh_path
from centwise.sources.tables import SCHEMAS, read_table, table_path
from centwise.streaming import lines as stream


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.word_count(_lines(spark, tables_dir))


def top_twenty_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.top_words(_lines(spark, tables_dir), 20)


def normalized_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.normalized_lines(_lines(spark, tables_dir))


def line_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.line_words(_lines(spark, tables_dir))


def distinct_word_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.distinct_word_estimate(_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.approx_top_words(_lines(spark, tables_dir), 100)


def _line_stream(spark: SparkSession, tables_dir: str, table: str = "text_lines") -> DataFrame:
    # A pattern, so that the stream takes the table whether it is one file or a folder of files.
    path = table_path(tables_dir, table).removesuffix("t") + "[t]"
    return stream.stream_lines(spark, path, schema=SCHEMAS[table])


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the running word count over the line files until caught up; return its last ranking."""
    checkpoint = fresh_path(spark, "word-count-stream")
    stream.start_running_word_count(_line_stream(spark, tables_dir), checkpoint).awaitTermination()
    return stream.running_word_count(spark, checkpoint)


def word_count_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly windowed word count until caught up; return the final counts."""
    work = fresh_path(spark, "word-count-hourly")
    stream.start_hourly_word_count(_line_stream(spark, tables_dir), f"{work}/hours", f"{work}/checkpoint").awaitTermination()
    return stream.hourly_word_count(spark, f"{work}/hours", f"{work}/checkpoint")


def stream_lines_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the line stream in a Parquet folder exactly once; return the folder's rows."""
    work = fresh_path(spark, "lines-archive")
    query = stream.start_archive(_line_stream(spark, tables_dir), f"{work}/lines", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/lines")


def word_count_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the word count of each delivered file until caught up; return its last counts."""
    checkpoint = fresh_path(spark, "word-count-by-file")
    lines = _line_stream(spark, tables_dir, "delivered_lines")
    stream.start_running_word_count(lines, checkpoint, by=("source_file",)).awaitTermination()
    return stream.running_state(spark, checkpoint)


def word_count_current_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the word count of delivered files, in which a file sent again replaces its earlier delivery; return its last ranking."""
    checkpoint = fresh_path(spark, "word-count-current-files")
    columns = {"file_col": "source_file", "version_col": "delivered_on"}
    stream.start_current_word_count(_line_stream(spark, tables_dir, "delivered_lines"), checkpoint, **columns).awaitTermination()
    return stream.current_word_count(spark, checkpoint, **columns)


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word follows another, and how many times more often than chance."""
    return w.word_pairs(_lines(spark, tables_dir))
