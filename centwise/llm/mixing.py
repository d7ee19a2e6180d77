"""Mixing the sources of a corpus to target weights, with a limit on repetition.

Capped water-filling: every source wants the share of the mix that its weight gives it; a
source that would have to be read more than max_epochs times stops there, and the others
share what it leaves by their weights, until no source is above its limit. A source that
must give f times its words gives every document floor(f) times, and then, in a seeded
random order, whole documents until the target is reached; the document at the cut gives
only the words that are still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centwise.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source's random order that are summed before the cut is sought inside one of them.
_PARTS_BITS = 12


def n_words(text: Column) -> Column:
    """The number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Rows (source, source_size, target) from rows (source, source_size), one for each source.

    Weights go to the sources in the order of their names, null last, over and over. The
    common level at which unlimited sources stand is the highest of those that arise when
    the sources are limited one by one, the soonest exhausted first.
    """
    given = F.array(*(F.lit(float(w)) for w in weights))
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", F.element_at(given, (F.col("place") % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = ranked.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    return level.select(
        "source", "source_size", F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target")
    )


def source_plan(documents: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How each source of documents (doc_id, text, source) is read: one row for each source.

    source_size and target are in words. Every document is taken `epochs` times; those
    whose place in the random order lies before cut are taken once more, and the one at cut
    gives cut_words words.
    """
    sized = stored(documents.select("source", n_words(F.col("text")).alias("size"), _place(seed).alias("place")), "mixing-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    targets = stored(
        targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long"))
        .withColumn("missing", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")),
        "mixing-targets",
    )
    part = F.shiftright("place", 63 - _PARTS_BITS)
    parts = sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("size"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    done = F.sum("size").over(Window.partitionBy("source").orderBy("part")) - F.col("size")
    cut_parts = (
        parts.withColumn("done", done).join(targets.select(F.col("source").alias("s"), "missing"), F.col("source").eqNullSafe(F.col("s")))
        .where("done < missing and done + size >= missing").select("s", "part", F.col("missing") - F.col("done"))
        .toDF("s", "cut_part", "missing")
    )
    inside = sized.join(cut_parts, F.col("source").eqNullSafe(F.col("s")) & (part == F.col("cut_part"))).drop("s")
    done = F.sum("size").over(Window.partitionBy("source").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    cuts = (
        inside.withColumn("done", done).where("done < missing and done + size >= missing")
        .groupBy("source").agg(F.min("place").alias("cut"), F.min(F.col("missing") - F.col("done")).alias("cut_words"))
    )
    joined = targets.join(cuts, same(targets, cuts), "left")
    return stored(joined.select(targets.source, "source_size", "target", "epochs", "cut", "cut_words"), "mixing-plan")


def _place(seed: int) -> Column:
    """A document's place in the seeded random order, from 0 to 2^63 - 1."""
    return F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 63) - 1))


def mixed(documents: DataFrame, plan: DataFrame, *, seed: int = 17) -> DataFrame:
    """Every row of documents with what the mix takes from it.

    mix_size is its number of words and mix_taken the number of words taken, repetitions
    counted; mix_copies rounds that to whole documents. Null or blank texts give nothing, so
    a source of these has the target 0; a null source is a source of its own. Repeated rows
    are documents of their own. Columns of documents with names that begin with mix_ are
    replaced where the result has such a column, and are otherwise left as they are.
    """
    plan = plan.select(*(F.col(c).alias(f"mix_{c}") for c in plan.columns))
    documents = documents.drop(*plan.columns, "mix_size", "mix_extra", "mix_taken", "mix_copies")
    size, place = F.col("mix_size"), _place(seed)
    extra = F.when(place < F.col("mix_cut"), size).when(place == F.col("mix_cut"), F.least(size, "mix_cut_words")).otherwise(0)
    return (
        documents.withColumn("mix_size", n_words(F.col("text")))
        .join(plan, F.col("source").eqNullSafe(F.col("mix_source")))
        .withColumn("mix_extra", extra)
        .withColumn("mix_taken", F.col("mix_epochs") * size + F.col("mix_extra"))
        .withColumn("mix_copies", F.when(size > 0, F.col("mix_epochs") + (2 * F.col("mix_extra") >= size).cast("long")).otherwise(0))
    )


def repeated(documents: DataFrame, plan: DataFrame, *, seed: int = 17) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, in whole copies, with the columns of documents."""
    kept = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(documents.columns)]  # under names that the plan doesn't use
    taken = mixed(documents.select("doc_id", "text", "source", *kept), plan, seed=seed).where("mix_copies > 0")
    once_each = taken.select("*", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))))
    return once_each.select(*(F.col(f"kept_{i}").alias(c) for i, c in enumerate(documents.columns)))
