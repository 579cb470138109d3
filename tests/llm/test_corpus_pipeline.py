"""The pipeline keeps clean documents, and each stage's decisions take effect."""

import os

import corpus_pipeline
from marketlens.llm.near_duplicates import keep_one_of_each


def test_stages_on_a_small_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns and 0.5 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(tokens) == docs.count() < before
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) for r in tokens)


def test_one_of_each_class_stays(spark):
    """Texts are made up."""
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text), (2, text), (2, text), (4, text + " more"), (5, None), (6, ""), (6, ""), (7, "other words")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 6, 6, 7]


def test_unlike_texts_stay_whatever_their_ids(spark):
    """Texts are made up; ids are missing or shared by different texts."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (None, text("c")), (1, text("d")), (1, text("e")), (2, text("e") + " more"), (None, text("e"))]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept.collect()) == [(0, "a"), (0, "b"), (0, "c"), (1, "d"), (1, "e")]
