"""The corpus pipeline from documents to packed sequences."""

import os

import numpy as np

import corpus_pipeline
from tessera.llm.quality_model import quality_score, text_features


def test_every_stage_takes_effect_and_all_kept_text_is_packed(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    n, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        left = docs.count()
        assert 0.5 * n < left <= n, name
        n = left
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r[0] for r in pieces.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").collect()}


def test_quality_stage_learns_from_every_labelled_document(spark, scratch, monkeypatch):
    docs = spark.range(31_000).selectExpr("id AS doc_id", "repeat('word ', int(1 + id % 97)) AS text")
    docs.selectExpr("doc_id", "int(doc_id % 97 > 20) AS quality").write.parquet(f"{scratch}/labels.parquet")
    models = []
    monkeypatch.setattr(corpus_pipeline, "quality_score", lambda text, model: models.append(model) or quality_score(text, model))
    corpus_pipeline.keep_good_quality(spark, docs, scratch)
    learned = docs.groupBy("text").count().collect()
    features, n = np.array([text_features(r["text"]) for r in learned], float), np.array([r["count"] for r in learned])
    assert n.sum() == 31_000
    np.testing.assert_allclose(models[0].mean, n @ features / n.sum(), atol=1e-9)
