"""Streaming jobs: per-batch snapshots, restarts from the checkpoint, late lines and exactly-once landing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from centwise.operators import words as w
from centwise.session import fresh_path
from centwise.sources.tables import DELIVERED_LINES_SCHEMA, TEXT_LINES_SCHEMA
from centwise.streaming import lines as stream

LINE_1 = "hello.  this is a test; i am testing THIS thing."
LINE_2 = "  i hope it works."
T0 = dt.datetime(2026, 4, 1, 0, 0, 0)


def add_file(spark, folder, rows):
    """Drop one more Parquet file of lines into the watched folder."""
    spark.createDataFrame(rows, TEXT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def ranking(df):
    return [(row.word, row["count"]) for row in df.collect()]


def run_count(spark, folder, work):
    lines = stream.stream_lines(spark, folder, max_files_per_trigger=1)
    stream.start_running_word_count(lines, work).awaitTermination()
    return ranking(stream.running_word_count(spark, work))


def test_running_count_snapshots_survive_restart(spark):
    folder, work = fresh_path(spark, "lines-in"), fresh_path(spark, "count-work")
    add_file(spark, folder, [(1, T0, LINE_1)])
    first = run_count(spark, folder, work)
    assert first == [("this", 2)] + [(x, 1) for x in ["a", "am", "hello", "i", "is", "test", "testing", "thing"]]
    # Stopped; a new file arrives; the job restarts from its checkpoint and counts only the new lines.
    add_file(spark, folder, [(2, T0, LINE_1), (3, T0, LINE_2)])
    second = run_count(spark, folder, work)
    assert second == (
        [("this", 4), ("i", 3)]
        + [(x, 2) for x in ["a", "am", "hello", "is", "test", "testing", "thing"]]
        + [(x, 1) for x in ["hope", "it", "works"]]
    )
    # A restart with nothing new changes nothing.
    assert run_count(spark, folder, work) == second


def test_final_ranking_does_not_depend_on_batches(spark, sf001):
    folder, work = fresh_path(spark, "lines-split"), fresh_path(spark, "count-split")
    table = spark.read.schema(TEXT_LINES_SCHEMA).parquet(f"{sf001}/text_lines.parquet")
    for part in range(3):
        table.where(F.pmod(F.col("line_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folder)
    streamed = run_count(spark, folder, work)
    assert streamed == ranking(w.word_count(table))


def test_hourly_counts_keep_late_lines_and_survive_restart(spark):
    folder, work = fresh_path(spark, "hourly-in"), fresh_path(spark, "hourly-work")
    h = dt.timedelta(hours=1)

    def run():
        lines = stream.stream_lines(spark, folder, max_files_per_trigger=1)
        stream.start_hourly_word_count(lines, f"{work}/hours", f"{work}/checkpoint").awaitTermination()
        rows = stream.hourly_word_count(spark, f"{work}/hours", f"{work}/checkpoint").collect()
        got = {(row.window_start, row.word): row["count"] for row in rows}
        assert len(got) == len(rows)
        return got

    add_file(spark, folder, [(1, T0 + dt.timedelta(minutes=10), "a b"), (2, T0 + 2 * h + dt.timedelta(minutes=5), "a")])
    assert run() == {(T0, "a"): 1, (T0, "b"): 1, (T0 + 2 * h, "a"): 1}
    # Fifty-nine minutes behind the latest line: still counted in its own hour.
    add_file(spark, folder, [(3, T0 + h + dt.timedelta(minutes=6), "b b"), (4, T0 + 3 * h, "c")])
    want = {(T0, "a"): 1, (T0, "b"): 1, (T0 + 2 * h, "a"): 1, (T0 + h, "b"): 2, (T0 + 3 * h, "c"): 1}
    assert run() == want
    # Lines a day later close all these hours; they are written once and leave the state store.
    add_file(spark, folder, [(5, T0 + 24 * h, "d")])
    add_file(spark, folder, [(6, T0 + 25 * h, "d d")])
    assert run() == run() == want | {(T0 + 24 * h, "d"): 1, (T0 + 25 * h, "d"): 2}
    written = spark.read.parquet(f"{work}/hours")
    assert {(row.window_start, row.word): row["count"] for row in written.collect()} == want
    assert stream.running_state(spark, f"{work}/checkpoint").count() == 2


def test_archive_lands_each_line_once(spark):
    folder, work = fresh_path(spark, "archive-in"), fresh_path(spark, "archive-work")
    rows = [(1, T0, "x"), (2, T0, None), (3, T0, ""), (4, T0, "  spaced\ttext ")]
    add_file(spark, folder, rows[:2])
    for _ in range(2):
        stream.start_archive(
            stream.stream_lines(spark, folder), f"{work}/lines", f"{work}/checkpoint"
        ).awaitTermination()
    add_file(spark, folder, rows[2:])
    stream.start_archive(stream.stream_lines(spark, folder), f"{work}/lines", f"{work}/checkpoint").awaitTermination()
    landed = sorted(tuple(r) for r in spark.read.parquet(f"{work}/lines").collect())
    assert landed == sorted(rows)


def test_socket_source_is_configured_without_connecting(spark):
    lines = stream.stream_lines(spark, source="socket", host="localhost", port=9999)
    assert lines.isStreaming and lines.columns == ["value"]


def test_table_stored_as_a_folder_streams_like_one_file(spark, sf0001, tmp_path):
    from centwise.plans import words as jobs
    from centwise.sources.tables import read_table

    read_table(spark, sf0001, "text_lines").repartition(3).write.parquet(str(tmp_path / "text_lines.parquet"))
    for job in (jobs.word_count_stream, jobs.word_count_hourly, jobs.stream_lines_archive):
        one, several = job(spark, sf0001), job(spark, str(tmp_path))
        assert one.count() == several.count() > 0
        assert one.exceptAll(several).count() == 0


def test_any_batch_of_the_ranking_can_be_read_again(spark):
    folder, work = fresh_path(spark, "history-in"), fresh_path(spark, "history-work")
    for i, line in enumerate(["b a b", "a a", None]):
        add_file(spark, folder, [(i, T0, line)])
        run_count(spark, folder, work)
    after = [ranking(stream.running_word_count(spark, work, batch)) for batch in range(3)]
    assert after == [[("b", 2), ("a", 1)], [("a", 3), ("b", 2)], [("a", 3), ("b", 2)]]


def test_files_sent_again_replace_their_earlier_delivery(spark):
    folder, work = fresh_path(spark, "resent-in"), fresh_path(spark, "resent-work")
    columns = {"file_col": "source_file", "version_col": "delivered_on"}

    def deliver(day, files):
        rows = [(0, dt.date(2026, 4, day), name, line) for name, lines in files.items() for line in lines]
        spark.createDataFrame(rows, DELIVERED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        lines = stream.stream_lines(spark, folder, schema=DELIVERED_LINES_SCHEMA)
        stream.start_current_word_count(lines, work, **columns).awaitTermination()
        return ranking(stream.current_word_count(spark, work, **columns))

    first = deliver(1, {"f": ["a b", "a"], "F": ["b"], "g": ["only here"]})
    assert first == [("a", 2), ("b", 2), ("here", 1), ("only", 1)]
    assert deliver(2, {"f": ["a b", "a"]}) == first  # the same again
    assert deliver(3, {"f": ["c"], "g": [None, "?"]}) == [("b", 1), ("c", 1)]  # a file that lost all its words
    assert ranking(stream.current_word_count(spark, work, batch_id=0, **columns)) == first


def test_ranking_can_be_shown_after_each_batch(spark):
    folder = fresh_path(spark, "shown-in")
    add_file(spark, folder, [(1, T0, "a b a")])
    checkpoint = fresh_path(spark, "shown")
    stream.start_running_word_count(stream.stream_lines(spark, folder), checkpoint, show=True).awaitTermination()
    assert ranking(stream.running_word_count(spark, checkpoint)) == [("a", 2), ("b", 1)]
