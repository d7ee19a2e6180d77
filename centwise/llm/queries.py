"""Jobs that apply the corpus operators to the corpus tables: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centwise.llm.byte_bpe import encode_texts, read_ranks
from centwise.llm.filter_audit import filter_interactions
from centwise.llm.jaccard_join import jaccard_components
from centwise.llm.language_id import identify_languages, language_examples
from centwise.llm.main_text import extract_main_text
from centwise.llm.mixing import mixed, source_plan
from centwise.llm.nearest_vectors import nearest_vectors
from centwise.llm.quality_rules import judged
from centwise.llm.ranked_search import ranked_search
from centwise.llm.tables import read_corpus
from centwise.llm.toxicity import learn_toxicity, score_toxicity
from centwise.llm.url_filter import filter_urls

#: Rules for web addresses: host and start of the path, and what becomes of such pages.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOXIC = 0.7


def fold(folds: int) -> Column:
    """The fold of a document, from 0 to folds - 1, drawn by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight, none read more than three times."""
    documents = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "source")
    taken = mixed(documents, source_plan(documents))
    names = {"mix_size": "size", "mix_source_size": "source_size", "mix_target": "target", "mix_taken": "taken"}
    return taken.select("doc_id", *(F.col(old).alias(new) for old, new in names.items()))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents whose sets of four-word runs are alike to 85 hundredths, by links between them."""
    return jaccard_components(read_corpus(spark, tables_dir, "documents"))


def filtered_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to fetch each page, by rules for hosts and paths and a model of the addresses that these decide."""
    return filter_urls(read_corpus(spark, tables_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labels."""
    documents = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, tables_dir, "labels").where(fold(3) != 1).select("doc_id", "toxic")
    scored = score_toxicity(documents, learn_toxicity(documents, labels))
    return scored.select(
        "doc_id", (fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), F.col("toxicity_evidence").alias("evidence"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(read_corpus(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules use."""
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    documents = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return judged(documents, read_corpus(spark, tables_dir, "labels"), stratum=F.col("lang"), base_failed=failed)


def encoding_digests(documents: DataFrame) -> DataFrame:
    """documents (text) with token_ids, their number, and digests of the ids and of what they decode to."""
    return (
        encode_texts(documents, read_ranks(), decode=True)
        .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
        .withColumn("ids_sha256", F.sha2("token_ids", 256))
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("text", "decoded")
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of their decoding, to compare tokenizers and verify round trips."""
    return encoding_digests(read_corpus(spark, tables_dir, "documents").select("doc_id", "text")).drop("token_ids")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the declared ones."""
    documents = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    examples = language_examples(documents.where(fold(5) != 0))
    found = identify_languages(documents.select("doc_id", "text"), examples)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_reliable").alias("reliable"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where benchmark texts leaked into the corpus."""
    return ranked_search(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order, and which good and toxic documents go with it."""
    documents = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return filter_interactions(documents, read_corpus(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page, without what stands around it."""
    return extract_main_text(read_corpus(spark, tables_dir, "pages").select("page_id", "url", "html"))
