"""Word counts over text lines, for tables and streams alike.

Every operator here uses the same word rule (see :mod:`centwise.functions.text`)
and stays inside Spark's generated code: normalisation and splitting are column
expressions, counting is an aggregate with map-side combining, so a very frequent
word is summed per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.functions.text import normalize_text, split_words
from centwise.operators.relational import first_rows_ranked


def ranking() -> list:
    """Count descending, then word ascending."""
    return [F.col("count").desc(), F.col("word").asc()]


def words(lines: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence (column ``word``), keeping the ``keep`` columns."""
    return lines.select(*keep, F.explode(split_words(F.col(text_col))).alias("word"))


def word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """(word, count) over all lines, unordered; works on batch and streaming frames."""
    return words(lines, text_col).groupBy("word").count()


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """(word, count) ranked by count descending, then word ascending."""
    return word_counts(lines, text_col).orderBy(*ranking())


def normalized_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """Each line after deleting unwanted characters and lower-casing (spaces kept as they are)."""
    return lines.select(id_col, normalize_text(F.col(text_col)).alias("normalized"))


def line_words(lines: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """One row per (line, distinct word) with the word's occurrences in that line."""
    return (
        words(lines, text_col, keep=(id_col,))
        .groupBy(id_col, "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def top_words(lines: DataFrame, n: int = 20, text_col: str = "value") -> DataFrame:
    """The first ``n`` rows of the word ranking, numbered from 1 as ``rank``."""
    ranked = first_rows_ranked(word_counts(lines, text_col), n, ranking())
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "count")


def distinct_word_estimate(lines: DataFrame, text_col: str = "value", relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++), in memory independent of the vocabulary."""
    return words(lines, text_col).agg(
        F.approx_count_distinct("word", rsd=relative_error).cast("double").alias("distinct_words")
    )


def approx_top_words(
    lines: DataFrame, n: int = 100, text_col: str = "value", items_tracked: int = 10_000
) -> DataFrame:
    """Approximate ``n`` most frequent words with a mergeable frequent-items sketch.

    Each task keeps a sketch tracking at most ``items_tracked`` words; sketches are
    merged map-side and once more after the shuffle. With 10,000 tracked items
    the count error stays far below 0.1% of all words.
    """
    sketch = words(lines, text_col).agg(
        F.expr(f"approx_top_k(word, {int(n)}, {int(items_tracked)})").alias("_top")
    )
    top = sketch.select(F.explode("_top").alias("_item"))
    return top.select(
        F.col("_item.item").alias("word"), F.col("_item.count").cast("bigint").alias("count_estimate")
    )


def word_pairs(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """(first_word, second_word, count, lift) for each pair of words that follow each other in a line.

    ``lift`` is the pair's count over the count expected if second words were dealt at
    random to first words; above 1 means more often than chance. The sums for a word come
    from the counted pairs, so a frequent word is not shuffled once for each occurrence;
    its pairs, as many as words that follow it, are joined with the sums by broadcast where
    these are small, or else split by adaptive execution.
    """
    in_order = lines.select(split_words(F.col(text_col)).alias("_words")).where(F.size("_words") > 1)
    following = F.arrays_zip(
        F.slice("_words", F.lit(1), F.size("_words") - 1).alias("first_word"), F.slice("_words", F.lit(2), F.size("_words") - 1).alias("second_word")
    )
    pairs = in_order.select(F.inline(following)).toDF("first_word", "second_word").groupBy("first_word", "second_word").count()
    firsts = pairs.groupBy("first_word").agg(F.sum("count").alias("_firsts"))
    seconds = pairs.groupBy("second_word").agg(F.sum("count").alias("_seconds"))
    total = F.broadcast(pairs.agg(F.sum("count").alias("_total")))
    lift = F.col("count").cast("double") * F.col("_total") / (F.col("_firsts").cast("double") * F.col("_seconds"))
    joined = pairs.join(firsts, "first_word").join(seconds, "second_word").join(total)
    return joined.select("first_word", "second_word", "count", lift.alias("lift"))
