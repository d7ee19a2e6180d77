"""File round trips, single-file exports, typed CSV reads and the Delta connector check."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from centwise.functions.timefmt import iso_utc_text
from centwise.plans import files as jobs
from centwise.session import fresh_path
from centwise.sources import files
from centwise.sources.tables import LANGUAGES_SCHEMA, read_table
from tests.sqlcheck import assert_matches_sql

# Names made up for the test, chosen to break naive CSV handling.
TRICKY = [
    ("Py, thon", 5),
    ('say "hi"', 5),
    ("  leading spaces", 0),
    ("trailing spaces  ", 0),
    ("café ü", 3),
    ("x" * 300, 7),
    ("multi\nline", 2),
]


@pytest.fixture()
def tricky(spark):
    return spark.createDataFrame(TRICKY, LANGUAGES_SCHEMA)


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def data_files(path: str) -> list[str]:
    return [p for p in glob.glob(os.path.join(local(path), "part-*")) if not p.endswith(".crc")]


def test_parquet_round_trip_keeps_rows_and_types(spark, tricky):
    path = fresh_path(spark, "rt-parquet")
    files.export_sorted_single_file(tricky, path, jobs.language_order(), "parquet")
    back = spark.read.parquet(path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(TRICKY)
    assert back.schema["num_users"].dataType.simpleString() == "bigint"
    assert len(data_files(path)) == 1


def test_csv_round_trip_keeps_text(spark, tricky):
    path = fresh_path(spark, "rt-csv")
    files.export_sorted_single_file(tricky, path, jobs.language_order(), "csv")
    text = files.read_csv_text(spark, path, ["language", "num_users"])
    assert sorted(tuple(r) for r in text.collect()) == sorted((a, str(b)) for a, b in TRICKY)
    typed = files.read_csv_typed(spark, path, LANGUAGES_SCHEMA)
    assert sorted(tuple(r) for r in typed.collect()) == sorted(TRICKY)
    stored_order = [r.language for r in text.collect()]
    assert stored_order == [a for a, _ in sorted(TRICKY, key=lambda x: (-x[1], x[0].encode("utf-8")))]


def test_csv_keeps_empty_text_and_null_apart(spark):
    path = fresh_path(spark, "rt-empty")
    files.write_csv(spark.createDataFrame([("", 1), (None, 2)], LANGUAGES_SCHEMA), path)
    assert sorted((r.num_users, r.language) for r in files.read_csv_text(spark, path).collect()) == [("1", ""), ("2", None)]


def test_single_file_is_sorted_by_its_writer(spark, tricky, tmp_path):
    files.export_sorted_single_file(tricky.repartition(4), str(tmp_path / "one"), [F.col("num_users").desc(), F.col("language")])
    assert len(list((tmp_path / "one").glob("part-*"))) == 1
    stored = [r.num_users for r in spark.read.parquet(str(tmp_path / "one")).collect()]
    assert stored == sorted(stored, reverse=True)


def test_single_file_keeps_sorted_order(spark, sf001):
    exported = jobs.export_sorted_single_file(spark, sf001)
    rows = [(r.position, r.num_users, r.language) for r in exported.orderBy("position").collect()]
    assert [p for p, _, _ in rows] == list(range(1, len(rows) + 1))
    keys = [(-n, lang.encode("utf-8")) for _, n, lang in rows]
    assert keys == sorted(keys)
    assert_matches_sql(exported, sf001, "export_sorted_single_file")


def test_existing_target_is_an_error_and_stays_unchanged(spark, tricky):
    path = fresh_path(spark, "exists")
    files.write_parquet(tricky, path)
    before = sorted(os.listdir(local(path)))
    with pytest.raises(AnalysisException):
        files.write_parquet(tricky.limit(1), path)
    with pytest.raises(AnalysisException):
        files.write_csv(tricky, path)
    assert sorted(os.listdir(local(path))) == before
    assert spark.read.parquet(path).count() == len(TRICKY)


def test_delta_fails_clearly_without_connector(spark, tricky):
    path = fresh_path(spark, "delta")
    try:
        files.write_delta(tricky, path)
    except RuntimeError as error:
        assert "Delta Lake connector" in str(error)
        assert not os.path.exists(local(path))
        return
    back = files.read_delta(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(TRICKY)


def test_iso_text_ignores_session_time_zone(spark, sf001):
    events = read_table(spark, sf001, "weighted_events")
    expected = sorted(tuple(r) for r in events.select("id", iso_utc_text(F.col("event_time"))).collect())
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = sorted(tuple(r) for r in events.select("id", iso_utc_text(F.col("event_time"))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert shifted == expected
    assert_matches_sql(jobs.events_iso_export(spark, sf001), sf001, "events_iso_export")


def test_events_csv_export_reads_back_as_the_table(spark, sf001):
    text = jobs.events_csv_export(spark, sf001)
    assert_matches_sql(text, sf001, "events_csv_export")
    from centwise.sources.feeds import type_event_feed

    typed = type_event_feed(text)
    events = read_table(spark, sf001, "weighted_events")
    assert typed.exceptAll(events).count() == 0 and events.exceptAll(typed).count() == 0


def test_sql_over_a_named_view(spark, sf001):
    result = jobs.languages_by_users(spark, sf001)
    users = [r.num_users for r in result.collect()]
    assert users == sorted(users, reverse=True)
    assert_matches_sql(result, sf001, "languages_by_users")


def test_table_row_counts(spark, sf001):
    assert_matches_sql(jobs.table_row_counts(spark, sf001), sf001, "table_row_counts")


def test_only_files_with_line_breaks_in_text_are_read_whole(spark, tricky):
    spanning, plain = fresh_path(spark, "csv-spanning"), fresh_path(spark, "csv-plain")
    files.write_csv(tricky, spanning)
    files.write_csv(tricky.where(~F.col("language").contains("\n")), plain)
    assert files._csv_options(spark, spanning)["multiLine"] == "true"
    assert files._csv_options(spark, plain)["multiLine"] == "false"
    assert sorted(r.language for r in files.read_csv_text(spark, plain).collect()) == sorted(a for a, _ in TRICKY if "\n" not in a)
    # A caller who knows saves the search.
    assert files._csv_options(spark, "no such file", line_breaks=False)["multiLine"] == "false"
    columns = ["language", "num_users"]
    known = files.read_csv_text(spark, plain, columns, line_breaks=False)
    assert known.exceptAll(files.read_csv_text(spark, plain, columns)).count() == 0
