"""The corpus drops exactly the documents that the toxicity job calls toxic."""

from __future__ import annotations

import corpus_pipeline
from changelane.llm import queries, toxicity


def test_one_threshold_for_both(spark, small, monkeypatch):
    # Made-up scores from 0 to 0.9 take the place of learned ones.
    monkeypatch.setattr(toxicity, "fit", lambda *_: None)
    monkeypatch.setattr(toxicity, "score", lambda docs, _: docs.selectExpr(
        "*", "doc_id % 10 / 10D as score", "array(doc_id) as neighbours", "array('x') as terms"))
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, small).select("doc_id").collect()}
    assert kept == {r.doc_id for r in queries.toxicity_scores(spark, small).where("predicted = 0").collect()}
