"""URL filtering: block and allow rules by host and path, and a model of their pattern for all other URLs.

URLs that a rule decides are the labelled examples. Gradient-boosted trees learn from
lexical features of these (length, depth, share of digits, entropy, numbers of parameters,
statistics of the host's suffix) and judge the URLs that no rule fits. Everything runs as
DataFrame expressions and Spark ML.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
_ALPHABET = string.ascii_lowercase + string.digits + "/.-_?&=:"


def url_host(url: Column) -> Column:
    """What follows the first :// up to / ? # or the end, A-Z in lower case; otherwise empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written host/path, that fits the host or a parent domain and starts the path; else null."""

    def fits(rule: str) -> Column:
        domain, slash, rest = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)

    found = [F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=lambda r: (-len(r), r))]
    return F.coalesce(*found, F.lit(None).cast("string"))


def _features(pages: DataFrame) -> DataFrame:
    """pages (url, host, path) with the lexical features f_... and the host's suffix."""
    url = F.coalesce(F.lower(F.col("url")), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda of, c: F.length(of) - F.length(F.replace(of, F.lit(c), F.lit("")))
    pages = pages.withColumn("f_counts", F.array(*(count(url, c) for c in _ALPHABET)))
    shares = F.transform("f_counts", lambda n: F.when(n > 0, -n / length * F.log2(n / length)).otherwise(0.0))
    return (
        pages.withColumn("f_length", length.cast("double"))
        .withColumn("f_depth", count(F.col("path"), "/").cast("double"))
        .withColumn("f_digits", (F.length(url) - F.length(F.regexp_replace(url, "[0-9]", ""))) / length)
        .withColumn("f_entropy", F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))
        .withColumn("f_parameters", count(F.substring_index(url, "#", 1), "=").cast("double"))
        .withColumn("f_hyphens", count(F.col("host"), "-").cast("double"))
        .withColumn("f_labels", count(F.col("host"), ".").cast("double"))
        .withColumn("f_path_length", F.length("path").cast("double"))
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .drop("f_counts")
    )


_INPUTS = ["f_length", "f_depth", "f_digits", "f_entropy", "f_parameters", "f_hyphens", "f_labels", "f_path_length", "f_suffix_blocked", "f_suffix_seen"]


def filter_urls(pages: DataFrame, rules: dict[str, str], *, training_rows: int = 20_000, trees: int = 10, seed: int = 3) -> DataFrame:
    """page_id, host, path, rule and verdict ('block' or 'allow') for every row of pages (page_id, url).

    rules maps rules like 'example.net/en/' to verdicts. The model is trained on about
    training_rows of the URLs that rules decide, drawn by a hash. If these all have one
    verdict, so do the other URLs; if there are none, the others are allowed. A url that is
    null or has no :// has an empty host and path. Repeated rows are kept.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"))
    pages = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else None
    pages = pages.withColumn("verdict", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))
    labelled = pages.where("rule is not null")
    counts = {r.verdict: r["count"] for r in labelled.groupBy("verdict").count().collect()}
    result = ["page_id", "host", "path", "rule"]
    if len(counts) < 2:
        return pages.select(*result, F.coalesce("verdict", F.lit(next(iter(counts), ALLOW))).alias("verdict"))

    blocked = F.col("verdict").eqNullSafe(F.lit(BLOCK)).cast("double")
    share = counts.get(BLOCK, 0) / sum(counts.values())
    by_suffix = _features(labelled).groupBy("suffix").agg(F.sum(blocked).alias("n_blocked"), F.count("*").alias("n_seen"))

    def inputs(rows: DataFrame) -> DataFrame:
        """The features of rows; what a suffix tells about a labelled row comes from the other rows with it."""
        own, blocks = F.col("verdict").isNotNull().cast("double"), F.coalesce(blocked, F.lit(0.0))
        joined = _features(rows).join(by_suffix, "suffix", "left").fillna(0, ["n_blocked", "n_seen"])
        others, blocked_others = F.col("n_seen") - own, F.col("n_blocked") - own * blocks
        known = joined.withColumn("f_suffix_blocked", (blocked_others + 10 * share) / (others + 10)).withColumn("f_suffix_seen", F.log1p(others))
        return VectorAssembler(inputCols=_INPUTS, outputCol="features").transform(known)

    drawn = F.pmod(F.xxhash64(F.lit(seed), "page_id", "url"), F.lit(1 << 30)) < min(1.0, training_rows / sum(counts.values())) * (1 << 30)
    training = inputs(labelled.where(drawn)).select("features", blocked.alias("label"))
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=seed).fit(training)
    judged = model.transform(inputs(pages))
    likely = vector_to_array("probability")[1] >= 0.5
    return judged.select(*result, F.coalesce("verdict", F.when(likely, BLOCK).otherwise(ALLOW)).alias("verdict"))
