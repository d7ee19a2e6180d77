"""Quality rules whose cutoffs limit, with statistical certainty, how many good documents they reject.

Every rule measures one property of a text as a share of a limit, the value that one in a
hundred good documents exceeds. The limits are learned from a part of the labels that is
used for nothing else. The risk of a text is the largest of these shares, and texts whose
risk is above a cutoff are rejected. For
each stratum the cutoff is lowered along a fixed grid for as long as an exact binomial test
on labelled good documents shows that no more than the allowed share of them is rejected.
Going down the grid until the first failure needs no correction for the number of cutoffs,
and one risk for all rules none for the number of rules; the number of strata is corrected
for by dividing the error probability among them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centwise.llm.tables import stored
from centwise.llm.words import chunks, mix, ngram_hashes

#: Characters that prose hardly uses.
SYMBOLS = "#*$%&|<>"
_WINDOW = 5
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[np.frombuffer(SYMBOLS.encode(), np.uint8)] = True
#: Cutoffs are multiples of one in this many.
GRID = 1000
#: One labelled document in so many serves to learn the limits, the others to prove cutoffs.
LIMIT_FOLDS = 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rules() -> dict[str, Column]:
    """Each rule's measure of a text, from its counts; larger is worse."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "long_words": F.col("word_chars") / words,
        "short_words": 1 / F.greatest(F.col("word_chars") / words, F.lit(1)),
        "symbols": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / words,
        "repeated_words": F.col("n_repeat_words") / words,
    }


def learned_limits(good_counts: DataFrame) -> dict[str, float]:
    """What each measure is divided by to be comparable with the others, from the counts of good documents."""
    found = good_counts.agg(*(F.percentile_approx(measure, 0.99, 10_000).alias(rule) for rule, measure in rules().items())).first()
    return {rule: max(found[rule] or 0.0, 0.001) for rule in rules()}


def risk_step(limits: dict[str, float]) -> Column:
    """The step of the grid that the risk of a text reaches, from its counts."""
    return F.ceil(F.greatest(*(measure / limits[rule] for rule, measure in rules().items())) * GRID)


def _repeated_words(words: np.ndarray, text_of_word: np.ndarray, n_texts: int) -> np.ndarray:
    """For each text, its words that lie in a window of five words that the text has more than once."""
    grams = ngram_hashes(words, _WINDOW)
    inside = np.flatnonzero(text_of_word[: len(grams)] == text_of_word[_WINDOW - 1 :])
    keys = mix(grams[inside] + text_of_word[inside].astype(np.uint64))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    twice = inside[order[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])]] if len(order) else inside
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + _WINDOW, -1)
    return np.bincount(text_of_word[np.cumsum(edges[:-1]) > 0], minlength=n_texts)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [np.zeros((5, 0), np.int64)]
        for chunk in chunks(batch.column("text"), lower=False):
            data, bounds = chunk.data, chunk.text_bounds
            total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
            characters = total((data & 0xC0) != 0x80) - total((data == 32) | ((data - np.uint8(9)) <= 4))
            repeated_lines = []
            raw = data.tobytes()
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                lines = [line for line in raw[a:b].split(b"\n") if line and not line.isspace()]
                repeated_lines.append(len(lines) - len(set(lines)))
            repeated = _repeated_words(chunk.word_hashes(), chunk.text_of_word, chunk.n_texts)
            parts.append(np.stack([np.diff(chunk.word_bounds), characters, total(_IS_SYMBOL[data]), repeated_lines, repeated]))
        columns = np.concatenate(parts, axis=1).astype(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "stratum"]).columns, *columns], names=["doc_id", "stratum", *COUNTS])


def text_counts(documents: DataFrame, stratum: Column) -> DataFrame:
    """doc_id, stratum (text) and the counts of every whole text of documents (doc_id, text); null texts count as empty."""
    given = documents.select("doc_id", stratum.cast("string").alias("stratum"), F.col("text").cast("string").alias("text"))
    return given.mapInArrow(_count, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """The probability of at most k successes in n trials of probability p."""
    if k >= n:
        return 1.0
    return _incomplete_beta(n - k, k + 1, 1 - p)


def _incomplete_beta(a: float, b: float, x: float) -> float:
    """The regularised incomplete beta function, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(b, a, 1 - x)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    tiny, c, d = 1e-300, 1.0, 1 - (a + b) * x / (a + 1)
    d = 1 / (d if abs(d) > tiny else tiny)
    value = d
    for m in range(1, 100_000):
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 + step * d, 1 + step / c
            d, c = 1 / (d if abs(d) > tiny else tiny), c if abs(c) > tiny else tiny
            value *= d * c
        if abs(d * c - 1) < 1e-12:
            break
    return front * value


def allowed_rejections(n: int, rate: float, error: float) -> int:
    """The most rejections among n good documents that still prove a rate of false rejection of at most `rate`; -1: none do."""
    low, high = -1, n
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if binomial_at_most(middle, n, rate) <= error else (low, middle)
    return low


def risk_controlled_cutoffs(good_counts: DataFrame, risk: Column, *, false_rejection: float, error: float) -> dict[str | None, int]:
    """For every stratum the lowest step of the grid above which texts can be rejected, as proven on the labelled good documents.

    What is collected is one number for each stratum and step of the grid that occurs. A
    stratum with too few good documents to prove any cutoff is left out.
    """
    rows = good_counts.groupBy("stratum", risk.alias("step")).count().collect()
    steps: dict[str | None, list[tuple[int, int]]] = defaultdict(list)
    for row in rows:
        steps[row.stratum].append((row.step, row["count"]))
    cutoffs = {}
    for stratum, counted in steps.items():
        allowed = allowed_rejections(sum(n for _, n in counted), false_rejection, error / len(steps))
        rejected = 0
        for step, n in sorted(counted, reverse=True):
            if rejected > allowed:
                break
            cutoffs[stratum] = step  # rejects what lies above this step
            rejected += n
    return cutoffs


def judged(documents: DataFrame, labels: DataFrame, *, stratum: Column, base_failed: Column, false_rejection: float = 0.01, error: float = 0.05) -> DataFrame:
    """doc_id, the counts, base_failed and kept for every row of documents.

    base_failed is a condition on the counts that always rejects. Other documents are
    rejected when their risk is above the cutoff of their stratum. The cutoffs reject at most
    the share false_rejection of good documents in each stratum, but for the probability
    error. Without enough labelled good documents to prove that (436 for the defaults and
    four strata) nothing more is rejected in a stratum. labels has doc_id and quality (1:
    good; other values and null are no holdouts).
    """
    counts = stored(text_counts(documents, stratum).withColumn("base_failed", base_failed), "text-counts")
    good = labels.where("quality = 1").select("doc_id").distinct()
    good_counts = stored(counts.where("not base_failed").join(good, "doc_id"), "good-text-counts")
    for_limits = F.pmod(F.xxhash64("doc_id"), F.lit(LIMIT_FOLDS)) == 0
    risk = risk_step(learned_limits(good_counts.where(for_limits)))
    cutoffs = risk_controlled_cutoffs(good_counts.where(~for_limits), risk, false_rejection=false_rejection, error=error)
    rejected = F.lit(False)
    for s, cutoff in cutoffs.items():
        rejected = rejected | (F.col("stratum").eqNullSafe(F.lit(s)) & (risk > cutoff))
    return counts.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))
