"""Structured Streaming jobs over arriving text lines.

Sources: a folder of Parquet (or text) files, which scales and replays, or a
socket, kept as an option for interactive use. Every job records its progress in
a checkpoint folder, so a stopped job restarts where it left off: the file source
remembers which files it has read, and the state store keeps running counts.

Running counts are read straight from the state store, which holds the whole result
as it stood after each batch; a batch only writes the counts that it changed. Rows
that are final once written, such as the lines themselves or the counts of an hour
that is over, go to Spark's file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from centwise.functions.text import split_words
from centwise.operators.words import ranking, words
from centwise.sources.tables import TEXT_LINES_SCHEMA

# Lines may arrive up to an hour out of order; one extra minute keeps a line that is
# exactly an hour late on the right side of the watermark.
HOURLY_LATENESS = "61 minutes"
_HOURLY_SCHEMA = "window_start timestamp, word string, count bigint"


def stream_lines(
    spark: SparkSession,
    path: str | None = None,
    *,
    source: str = "files",
    file_format: str = "parquet",
    schema: StructType = TEXT_LINES_SCHEMA,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    host: str = "localhost",
    port: int = 9999,
) -> DataFrame:
    """An unbounded frame of lines.

    ``source="files"`` reads new files appearing under ``path`` (Parquet with the
    declared schema, or plain text as one ``value`` column); ``file_glob`` limits
    which file names count. ``source="socket"`` reads lines from ``host:port``.
    """
    if source == "socket":
        return spark.readStream.format("socket").option("host", host).option("port", port).load()
    if source != "files":
        raise ValueError(f"source must be 'files' or 'socket', got {source!r}")
    if path is None:
        raise ValueError("a file source needs a path")
    reader = spark.readStream.format(file_format)
    if file_format != "text":
        reader = reader.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def _started(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def running_state(spark: SparkSession, checkpoint_dir: str, batch_id: int | None = None) -> DataFrame:
    """What a stream's aggregation held after a batch, by default the latest: its keys and values as columns.

    Past batches can be read as long as the session that ran them kept them, the last 100
    unless spark.sql.streaming.minBatchesToRetain says otherwise.
    """
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(checkpoint_dir).select("key.*", "value.*")


def start_running_word_count(
    lines: DataFrame,
    checkpoint_dir: str,
    *,
    by: tuple[str, ...] = (),
    text_col: str = "value",
    available_now: bool = True,
    show: bool = False,
) -> StreamingQuery:
    """Keep running word counts across batches, over all lines or for each value of the columns ``by``.

    ``show`` also prints the whole ranking after each batch. It passes through the driver
    then, so that is for small vocabularies.
    """
    counts = words(lines, text_col, keep=by).groupBy(*by, "word").count()
    if show:
        return _started(counts.orderBy(*ranking()).writeStream.outputMode("complete").format("console"), checkpoint_dir, available_now)
    return _started(counts.writeStream.outputMode("update").format("noop"), checkpoint_dir, available_now)


def running_word_count(spark: SparkSession, checkpoint_dir: str, batch_id: int | None = None) -> DataFrame:
    """The ranking as it stood after one batch, by default the latest: (word, count) by count descending, then word."""
    return running_state(spark, checkpoint_dir, batch_id).orderBy(*ranking())


def start_current_word_count(
    lines: DataFrame, checkpoint_dir: str, *, file_col: str, version_col: str, text_col: str = "value", available_now: bool = True
) -> StreamingQuery:
    """Keep word counts of files that may be sent again, for each delivery of a file.

    A delivery without any word is counted too, under a null word, since it replaces the
    file's earlier words all the same.
    """
    one_each = F.explode_outer(split_words(F.col(text_col)))
    counts = lines.select(file_col, version_col, one_each.alias("word")).groupBy(file_col, version_col, "word").count()
    return _started(counts.writeStream.outputMode("update").format("noop"), checkpoint_dir, available_now)


def current_word_count(
    spark: SparkSession, checkpoint_dir: str, *, file_col: str, version_col: str, batch_id: int | None = None
) -> DataFrame:
    """The ranking over the latest delivery of every file as it stood after one batch, by default the latest."""
    counts = running_state(spark, checkpoint_dir, batch_id)
    newest = counts.groupBy(file_col).agg(F.max(version_col).alias(version_col))
    held = counts.where("word is not null").join(newest, [file_col, version_col])
    return held.groupBy("word").agg(F.sum("count").alias("count")).orderBy(*ranking())


def start_hourly_word_count(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    time_col: str = "arrived_at",
    text_col: str = "value",
    lateness: str = HOURLY_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Word counts per hour of arrival, tolerating lines up to an hour out of order.

    An hour is closed, written to ``out_dir`` and dropped from the state store once
    lines an hour past its end have arrived.
    """
    timed = lines.withWatermark(time_col, lateness)
    counts = (
        words(timed, text_col, keep=(time_col,))
        .groupBy(F.window(F.col(time_col), "1 hour").alias("window"), "word")
        .count()
        .select(F.col("window.start").alias("window_start"), "word", "count")
    )
    return _started(counts.writeStream.outputMode("append").format("parquet").option("path", out_dir), checkpoint_dir, available_now)


def hourly_word_count(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """(window_start, word, count) of all hours: the closed ones as written, and the others as counted so far."""
    closed = spark.read.schema(_HOURLY_SCHEMA).parquet(out_dir)
    # Hours close in their order. One that was written just before a failure may still be in the state.
    last_closed = closed.agg(F.max("window_start").alias("last_closed"))
    counted = running_state(spark, checkpoint_dir).select(F.col("window.start").alias("window_start"), "word", "count")
    still_open = counted.join(F.broadcast(last_closed), F.coalesce(F.col("window_start") > F.col("last_closed"), F.lit(True)))
    return closed.unionByName(still_open.drop("last_closed"))


def start_archive(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving line to a Parquet folder exactly once.

    The file sink keeps a log of committed files next to the data, and readers
    of the folder only see committed files, so restarts never duplicate lines.
    """
    return _started(lines.writeStream.outputMode("append").format("parquet").option("path", out_dir), checkpoint_dir, available_now)
