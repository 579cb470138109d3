"""Language scores equal a sum over every segmentation, and held-out texts are told apart."""

import os

import numpy as np
import pytest

from marketlens.llm.language import FLOOR, Segmenter, document_languages, identify


def every_cut(word, chances):
    if not word:
        return 1.0
    return sum(
        chances.get(word[:k], FLOOR if k == 1 else 0.0) * every_cut(word[k:], chances) for k in range(1, len(word) + 1)
    )


def test_forward_sums_all_segmentations():
    chances = {"a": 0.2, "ab": 0.3, "b": 0.1, "ba": 0.25, " a": 0.15}
    segmenter = Segmenter(list(chances), np.array(list(chances.values()))[:, None])
    words = [" abba", " b", " aabz", "abab"]
    assert segmenter.scores(words)[:, 0] == pytest.approx([np.log(every_cut(w, chances)) for w in words])


def test_long_words_and_pieces_are_summed_whole():
    rng = np.random.default_rng(5)
    chances = {"a": 0.2, "b": 0.1, "abababababab": 0.05, "ba": 0.25, "bbaab": 0.04, " a": 0.15}
    word = " " + "".join(rng.choice(["a", "b", "ab" * 6], 90))

    def log_chance(own):
        reached = [1.0]
        for end in range(1, len(word) + 1):
            sizes = range(1, min(end, 12) + 1)
            reached.append(sum(reached[end - k] * own.get(word[end - k : end], FLOOR if k == 1 else 0.0) for k in sizes))
        return np.log(reached[-1])

    segmenter = Segmenter(list(chances), np.array(list(chances.values()))[:, None])
    assert len(word) > 200 and segmenter.scores([word])[0, 0] == pytest.approx(log_chance(chances))
    # The expected uses of a piece are the slope of the log-probability over the log of its chance.
    uses = segmenter.expected([word, " b"], np.array([[1.0], [0.0]]))[:, 0]
    slopes = [(log_chance({**chances, piece: p * 1.0001}) - log_chance({**chances, piece: p / 1.0001})) / (2 * np.log(1.0001)) for piece, p in chances.items()]
    assert uses == pytest.approx(slopes, rel=1e-4, abs=1e-6)


def test_words_too_long_for_a_double_keep_their_score():
    segmenter = Segmenter(["a", "b"], np.array([[0.9, 0.1], [0.1, 0.9]]))
    assert segmenter.scores(["a" * 5000])[0] == pytest.approx([5000 * np.log(0.9), 5000 * np.log(0.1)])


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(truth, "doc_id").where("held_out and lang_pred != 'und'").collect()
    assert len(rows) > 150 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_odd_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (None, "ab"), (4, "a" * 50000)], "doc_id long, text string")
    got = {r.doc_id: r for r in identify(rows, ["a", "b"], ["x", "y"], np.array([[0.9, 0.1], [0.1, 0.9]])).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3, 4)] == ["und", "und", "und", "x"] and got[4].score > 0.99
    assert {r.lang_pred for r in identify(rows, ["a"], [], np.empty((1, 0))).collect()} == {"und"}
