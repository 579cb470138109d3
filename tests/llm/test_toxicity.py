"""The string kernel equals a count of common subsequences; held-out labels are told apart."""

import os
from itertools import combinations

import numpy as np
import pytest

from marketlens.llm.toxicity import DECAY, LEVELS, LONGEST, StringMachine, WordCounter, document_toxicity, learn_toxicity, subsequence_kernel, toxicity_scores, words_of


def count_subsequences(a, b):
    total = 0.0
    for size in range(2, LONGEST + 1):
        for i in combinations(range(len(a)), size):
            for j in combinations(range(len(b)), size):
                if [a[k] for k in i] == [b[k] for k in j]:
                    total += DECAY ** (i[-1] - i[0] + 1 + j[-1] - j[0] + 1)
    return total


def test_kernel_counts_subsequences():
    words, others = ["banana", "ab", "x", "aaaa"], ["bandana", "ba", "abba"]
    want = [[count_subsequences(a, b) for b in others] for a in words]
    assert subsequence_kernel(words, others) == pytest.approx(np.array(want), rel=1e-4)


def test_margins_equal_the_kernel_sum():
    machine = StringMachine(["banana", "bandit", "tide"])
    machine.fit(["banana", "bandit", "tide", "edit"], np.array([1, 1, 0, 0]), np.ones(4))
    words = ["band", "tidal", "b", "xylophone", "bananas"]
    assert machine.margins(words) == pytest.approx(machine.similarities(words) @ machine.weights + machine.offset, abs=1e-3)


def test_broken_up_words_are_whole():
    """Made-up evasions."""
    assert words_of("You b.a.d b a d ba*d, ok 1") == ["you", "bad", "bad", "bad", "ok"]


def test_one_mention_differs_from_many():
    """Labelled texts are made up: a clean one mentions the word once, a toxic one several times."""
    machine = StringMachine(["bandit", "tide"])
    machine.fit(["bandit", "tide"], np.array([1, 0]), np.ones(2))
    texts = ["tide, bandit, tide", "bandit tide bandit, bandit", "tide", None]
    counts = WordCounter(machine).counts(texts)
    assert counts[:, LEVELS.index(0)].tolist() == [1, 3, 0, 0]
    machine.fit_texts(counts, np.array([0, 1, 0, 0]), np.ones(4))
    assert (machine.text_margins(counts) > 0).tolist() == [False, True, False, False]


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    languages = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_toxicity(spark, folder).join(labels, "doc_id").join(languages, "doc_id").where("held_out").toPandas()
    toxic = rows.toxic == 1
    assert toxic.sum() > 50 and (rows.predicted[toxic] == 1).mean() > 0.85 and (rows.predicted[~toxic] == 0).mean() > 0.98
    assert (rows[~toxic].groupby("lang").predicted.mean() < 0.03).all()


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (2, "x" * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert all(r.toxicity < 0.5 for r in toxicity_scores(rows, learn_toxicity(rows, labels)).collect())
    machine = StringMachine(["bad", "good"])
    assert toxicity_scores(rows, machine).count() == 4 and toxicity_scores(rows.limit(0), machine).collect() == []
