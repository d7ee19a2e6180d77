"""The pipeline's stages on odd documents that the test makes up."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import STAGES

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, mix_taken string"
PROSE = "the people of the village walked to the market in the morning and came home before the evening rain "


def test_stages_take_odd_documents_and_keep_their_columns(spark, tmp_path):
    texts = [None, "", " \n", PROSE * 3, PROSE * 3, "x" * 20_000, "12 34 !!", PROSE.upper()]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else "web", 7, "own", None) for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[3], (None, PROSE, "en", "web", 1, "own", None)], COLUMNS)
    labels = spark.createDataFrame([(3, 0), (7, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    given = {tuple(r) for r in documents.collect()}
    for name, stage in STAGES[:-1]:
        for docs in (documents, documents.limit(0)):
            kept = stage(spark, docs, str(tmp_path))
            assert kept.columns == documents.columns, name
            assert {tuple(r) for r in kept.collect()} <= given, name
    tokens = STAGES[-1][1](spark, documents, str(tmp_path))
    assert tokens.count() == 10 and tokens.where(F.col("n_tokens") == 0).count() == 2
