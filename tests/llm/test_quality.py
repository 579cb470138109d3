"""Quality scores separate held-out labels and are defined for odd rows."""

import os

import numpy as np

from marketlens.llm.quality import document_quality, fit_additive, learn_quality, quality_scores


def auc(scores, labels):
    order = np.argsort(scores, kind="stable")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    good = labels == 1
    return (ranks[good].mean() - (good.sum() + 1) / 2) / (~good).sum()


def test_pairs_catch_an_interaction():
    rng = np.random.default_rng(2)
    features = rng.random((4000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = fit_additive(features, labels)
    assert model.pairs[0] == (0, 1)
    fresh = rng.random((2000, 3))
    assert auc(model.probability(fresh), ((fresh[:, 0] > 0.5) ^ (fresh[:, 1] > 0.5)).astype(int)) > 0.95


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert len(rows) > 500
    assert auc(rows.score.to_numpy(), rows.quality.to_numpy()) > 0.95
    assert (rows.predicted == rows.quality).mean() > 0.93


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, "", 6), (None, "a b", 7), (2, "x" * 3_000_000, None)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, quality int")
    scored = quality_scores(rows, learn_quality(rows, labels))
    assert scored.columns == ["doc_id", "text", "quality", "quality_score"]
    assert all(0 <= r.quality_score <= 1 for r in scored.collect()) and scored.count() == 4
    assert quality_scores(rows.limit(0), learn_quality(rows.limit(0), labels.limit(0))).collect() == []
