"""Quality ranking and language identification on held-out rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import language
from tessera.llm.language import fit_language, identify_language
from tessera.llm.quality_model import CUT_OFF, fit_quality, fit_ranking, quality_score, score_documents, text_features
from tessera.llm.samples import held_out, labelled_sample, lowest_hashes


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = score_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = [r["predicted"] == r["quality"] for r in rows]
    assert len(rows) > 50 and sum(right) / len(right) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_a_sample_ranks_little_more_than_it_takes(spark):
    rows = (spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 30, "rare").otherwise("common").alias("label"))
            .withColumn("hash", F.xxhash64("doc_id")))
    left = lowest_hashes(rows, "label", 500).groupBy("label").count().collect()
    counts = {r["label"]: r["count"] for r in left}
    assert counts["rare"] == 30 and 500 <= counts["common"] < 550
    free = sorted((r["hash"], r["doc_id"], r["label"]) for r in rows.where(~held_out("doc_id")).collect())
    wanted = {i for _, i, label in free if label == "rare"} | {i for _, i, label in [r for r in free if r[2] == "common"][:500]}
    assert {r["doc_id"] for r in labelled_sample(rows, "label", 500).collect()} == wanted


def test_odd_texts_and_labels_have_scores(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", " ", "x", "word " * 9000, "x"])],
                                 "doc_id long, text string")
    for labels in ([], [(1, 1), (None, 0), (3, None)], [(i, i % 2) for i in range(6)]):
        model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [r[0] for r in docs.select(quality_score("text", model)).collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores) and scores[3] == scores[5]


def test_ranking_learns_the_order_and_cuts_at_the_poor_share():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 5))
    good = x[:, 0] - x[:, 1] > -1
    model = fit_ranking(x, good)
    score = model.score(x)
    assert ((score >= CUT_OFF) == good).mean() > 0.97
    assert not text_features("").any()


def test_every_labelled_document_is_learned_from(spark):
    docs = spark.range(31_000).selectExpr("id AS doc_id", "repeat('word ', int(1 + id % 97)) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 97 > 20) AS quality")
    model = fit_quality(docs, labels)
    learned = docs.where(~held_out("doc_id")).groupBy("text").count().collect()
    features, n = np.array([text_features(r["text"]) for r in learned], float), np.array([r["count"] for r in learned])
    assert n.sum() > 20_000
    np.testing.assert_allclose(model.mean, n @ features / n.sum(), atol=1e-9)


def test_ranking_minimizes_the_loss_over_all_pairs():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 4))
    good = x[:, 0] + rng.normal(size=600) > 1
    model = fit_ranking(x, good)
    pairs = (model.standard(x[good])[:, None] - model.standard(x[~good])).reshape(-1, 4)
    gradient = 1e-4 * model.weights - pairs.T @ (1 / (1 + np.exp(pairs @ model.weights))) / len(pairs)
    assert np.abs(gradient).max() < 1e-3 < np.abs(pairs.mean(0) / 2).max()
    assert (model.strength(x) < model.cut).sum() == (~good).sum()


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("length(text) > 40")
    rows = docs.select("text", "lang").orderBy("doc_id").collect()
    model = fit_language([r["text"] for r in rows[::2]], [r["lang"] for r in rows[::2]], epochs=3)
    held_out = spark.createDataFrame(rows[1::2], "text string, lang string")
    found = held_out.select("lang", identify_language(spark, "text", model).alias("f")).select("lang", "f.*").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) / len(found) > 0.97
    assert sum(r["accepted"] for r in found) / len(found) > 0.97


def test_logits_of_a_text_are_the_mean_of_its_subwords(monkeypatch):
    monkeypatch.setattr(language, "LETTERS_AT_ONCE", 7)
    model = fit_language(["the cat sat", "le chat noir"] * 10, ["en", "fr"] * 10)
    letters = language._LetterLogits(model)
    for text in ["a", "The cat's 2nd hat; a-b", "\u0391\u03a3 \u0391\u03a3\u0391 \u0130x \U00020000\u6f22\u5b57", "<b>x</b> " * 40]:
        buckets = [b for word in text.split() for b in language.subword_buckets(word)]
        np.testing.assert_allclose(letters.mean(text), model.logits[buckets].mean(0, dtype=float), atol=1e-5)
    assert len(letters) < 60  # what is worked out and kept does not grow with repeats
    assert letters.mean("12 !?") is None


def test_texts_without_letters_are_unknown(spark):
    model = fit_language(["the cat sat", "le chat noir"] * 10, ["en", "fr"] * 10)
    df = spark.createDataFrame([(None,), ("",), ("12 ½ !?",), ("the cat",)], "text string")
    got = [tuple(r[0]) for r in df.select(identify_language(spark, "text", model)).collect()]
    assert [g[0] for g in got] == ["und", "und", "und", "en"]
    assert got[0][1:] == (0.0, False)
    nothing = fit_language([], [])
    assert df.select(identify_language(spark, "text", nothing).alias("f")).where("f.lang_pred = 'und'").count() == 4
    assert df.limit(0).select(F.lit(1), identify_language(spark, "text", model)).count() == 0
