"""From raw documents to the tokens of a training mix: toxic, unidentifiable and repeated documents go, sources are balanced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centwise.llm.jaccard_join import jaccard_components
from centwise.llm.language_id import UNDETERMINED, identify_languages, language_examples
from centwise.llm.mixing import repeated, source_plan
from centwise.llm.queries import TOXIC, encoding_digests
from centwise.llm.tables import read_corpus, stored
from centwise.llm.toxicity import learn_toxicity, score_toxicity


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one, so that an operator's results can't replace any of them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")] or ["doc_id"]
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in others)).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*(F.col(c if c in ("doc_id", "text") else f"others.`{c}`").alias(c) for c in columns))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not like the toxic ones among the labelled. Null and empty texts are scored like any other."""
    labels = read_corpus(spark, sf_dir, "labels").select("doc_id", "toxic")
    return _unpacked(score_toxicity(_packed(docs), learn_toxicity(docs, labels)).where(F.col("toxicity") < TOXIC), docs.columns)


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told from compression; those without any letter go."""
    found = identify_languages(_packed(docs), language_examples(docs))
    return _unpacked(found.where((F.col("lang_pred") != UNDETERMINED) & F.col("lang_reliable")), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group whose sets of five-word runs are alike to 80 hundredths. Rows that repeat a doc_id stay or go together."""
    repeats = jaccard_components(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def balanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return repeated(docs, source_plan(docs))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, token_ids, their number, and digests of them and of the text they decode to."""
    return encoding_digests(docs.select("doc_id", "source", "text"))


STAGES = [
    ("toxicity", without_toxic),
    ("language identification", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("source mixing", balanced),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
