"""Word counts: the two-line transcript, normalisation edge cases, estimates and table checks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from centwise.operators import words as w
from centwise.sources.tables import read_table
from tests.conftest import table_dirs
from tests.sqlcheck import plan_text

LINE_1 = "hello.  this is a test; i am testing THIS thing."
LINE_2 = "  i hope it works."


def lines_frame(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_id bigint, value string")


def ranking(df):
    return [(row.word, row["count"]) for row in df.collect()]


def test_transcript_first_line(spark):
    got = ranking(w.word_count(lines_frame(spark, [LINE_1])))
    assert got == [("this", 2)] + [(x, 1) for x in ["a", "am", "hello", "i", "is", "test", "testing", "thing"]]


def test_transcript_second_line(spark):
    got = ranking(w.word_count(lines_frame(spark, [LINE_1, LINE_1, LINE_2])))
    assert got == (
        [("this", 4), ("i", 3)]
        + [(x, 2) for x in ["a", "am", "hello", "is", "test", "testing", "thing"]]
        + [(x, 1) for x in ["hope", "it", "works"]]
    )


def test_normalisation_edge_cases(spark):
    lines = lines_frame(spark, ["don't", "café", "a\tb", "?!;", None, "", "  Two  Spaces ", "line\nbreak", "R2D2 42"])
    norm = [row.normalized for row in w.normalized_lines(lines).orderBy("line_id").collect()]
    assert norm == ["dont", "caf", "ab", "", None, "", "  two  spaces ", "linebreak", "r2d2 42"]
    counts = dict(ranking(w.word_count(lines)))
    assert counts == {"dont": 1, "caf": 1, "ab": 1, "two": 1, "spaces": 1, "linebreak": 1, "r2d2": 1, "42": 1}
    per_line = {(row.line_id, row.word): row.occurrences for row in w.line_words(lines).collect()}
    assert per_line[(7, "two")] == 1 and (4, "") not in per_line


def test_top_words_numbering_and_ties(spark):
    lines = lines_frame(spark, ["b a", "c b a", "d"])
    got = [(row["rank"], row.word, row["count"]) for row in w.top_words(lines, 3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_ranking_order_is_total(spark, sf001):
    got = ranking(w.word_count(read_table(spark, sf001, "text_lines")))
    assert got == sorted(got, key=lambda x: (-x[1], x[0]))
    assert sum(c for _, c in got) == sum(
        row.n for row in w.line_words(read_table(spark, sf001, "text_lines")).agg(F.sum("occurrences").alias("n")).collect()
    )


def test_estimates_within_their_bounds(spark, data_root):
    for tables in table_dirs(data_root):
        lines = read_table(spark, tables, "text_lines")
        exact = dict(ranking(w.word_count(lines)))
        total = sum(exact.values())
        distinct = w.distinct_word_estimate(lines).first().distinct_words
        assert abs(distinct - len(exact)) <= 0.05 * len(exact)
        approx = {row.word: row.count_estimate for row in w.approx_top_words(lines, 100).collect()}
        assert len(approx) == min(100, len(exact))
        for word, estimate in approx.items():
            assert abs(estimate - exact[word]) <= 0.001 * total
        hundredth = sorted(exact.values(), reverse=True)[:100][-1]
        must_appear = [x for x, c in exact.items() if c > hundredth + 0.002 * total]
        assert set(must_appear) <= set(approx)


def test_word_plan_has_no_python(spark, sf001):
    plan = plan_text(w.word_count(read_table(spark, sf001, "text_lines")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan


def test_case_does_not_matter(spark):
    a = Counter(dict(ranking(w.word_count(lines_frame(spark, ["Ga ga GA gA"])))))
    assert a == Counter({"ga": 4})
