"""Text quality by an additive model with pairwise interactions.

A text is described by a few shares and averages.  Every feature has a lookup
table over its value bins, and so have the strongest pairs of features.  The
tables are learned by cyclic boosting: in turn, each feature or pair gets a
shallow tree fitted to what the model still has wrong, added to its table at
a small rate.  A text's score is the sum of its table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.labels import held_out, labelled_sample
from marketlens.llm.text import slices, text_bytes, word_hashes

#: Labelled documents that the model is fitted on, about; all when there are fewer.
MAX_TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.15
#: Least sum of row weights in a leaf.
LEAF_WEIGHT = 2.0

FEATURES = [
    "log_bytes", "log_words", "word_bytes", "distinct_words", "distinct_pairs", "repeated_next", "capitals", "digits",
    "commas_and_stops", "exclamation", "symbols", "bars", "other_marks", "beyond_ascii", "line_ends", "spaces",
]


def _bytes_in(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


#: Bytes whose share in a text is a feature, in the order of ``FEATURES`` from "capitals" on.
BYTE_CLASSES = np.stack([
    _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_in("0123456789"), _bytes_in(",."), _bytes_in("!?"), _bytes_in("#$%&*@^~"),
    _bytes_in("|"), _bytes_in("()[]{}<>:;/\\_=+-\"'`"), np.arange(256) >= 128, _bytes_in("\n\r"), _bytes_in(" \t"),
]).astype(np.float64)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a null or empty text has zeros."""
    data, bounds = text_bytes(column)
    hashes, first = word_hashes(data, bounds)
    out = np.zeros((len(column), len(FEATURES)))
    for i in range(len(column)):
        size, words = int(bounds[i + 1] - bounds[i]), hashes[first[i] : first[i + 1]]
        if not size:
            continue
        shares = BYTE_CLASSES @ np.bincount(data[bounds[i] : bounds[i + 1]], minlength=256) / size
        n = max(1, len(words))
        pairs = words[1:] * np.uint64(3) + words[:-1]
        out[i, :6] = (
            np.log1p(size), np.log1p(len(words)), size / n, len(np.unique(words)) / n,
            len(np.unique(pairs)) / max(1, len(pairs)), (words[1:] == words[:-1]).sum() / n,
        )
        out[i, 6:] = shares
    return out


@dataclass
class AdditiveModel:
    """Bin edges of each feature, and the tables that a score sums up."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, features[:, k], "right") for k, edges in enumerate(self.edges)], axis=1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[_coarse(bins[:, a]), _coarse(bins[:, b])]
        return total

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margin(self.bins(features)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // (BINS + 1)


def _leaf(gradient: float, weight: float) -> float:
    return float(np.clip(gradient / (weight + 1.0), -4, 4))


def _cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two; place 0: none."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    rest_g, rest_w = gradient.sum() - g, weight.sum() - w
    gain = g**2 / (w + 1) + rest_g**2 / (rest_w + 1) - gradient.sum() ** 2 / (weight.sum() + 1)
    gain[(w < LEAF_WEIGHT) | (rest_w < LEAF_WEIGHT)] = 0
    best = int(gain.argmax()) if len(gain) else 0
    return (float(gain[best]), best + 1) if len(gain) and gain[best] > 1e-9 else (0.0, 0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """What a tree of ``depth`` levels over the bins of one feature adds to each bin."""
    _, place = _cut(gradient, weight) if depth else (0.0, 0)
    if not place:
        return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    return np.concatenate([shallow_tree(g, w, depth - 1) for g, w in ((gradient[:place], weight[:place]), (gradient[place:], weight[place:]))])


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain of a tree that cuts one feature, then the other in each half, and what it adds."""
    found = []
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        for place in range(1, len(g)):
            out, gain = np.empty_like(g), -g.sum() ** 2 / (w.sum() + 1)
            for half in (slice(None, place), slice(place, None)):
                gs, ws = g[half].sum(0), w[half].sum(0)
                own, cut = _cut(gs, ws)
                gain += own + gs.sum() ** 2 / (ws.sum() + 1)
                out[half] = np.concatenate([np.full(len(a), _leaf(a.sum(), b.sum())) for a, b in ((gs[:cut], ws[:cut]), (gs[cut:], ws[cut:]))])
            found.append((gain, out.T if turned else out))
    return max(found, key=lambda x: x[0])


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to labels 0 and 1; with one class only, the score is constant."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(column) else np.empty(0) for column in features.T]
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, float(np.log(rate / (1 - rate))), [np.zeros(len(e) + 1) for e in edges])
    if not 0 < labels.sum() < len(labels):
        return model
    bins = model.bins(features)
    margin = model.margin(bins)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = _sigmoid(margin)
        return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            step = RATE * shallow_tree(*sums(bins[:, k], len(table)))
            table += step
            margin += step[bins[:, k]]
    cells = {(a, b): _coarse(bins[:, a]) * PAIR_BINS + _coarse(bins[:, b]) for a, b in combinations(range(len(edges)), 2)}
    square = lambda pair: [x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(cells[pair], PAIR_BINS**2)]
    model.pairs = sorted(cells, key=lambda pair: -pair_tree(*square(pair))[0])[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = RATE * pair_tree(*square(pair))[1]
            table += step
            margin += step.ravel()[cells[pair]]
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to ``labels.quality`` on a bounded sample outside the held-out fifth."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = pa.array(text_features(part.column("text")).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, part.column("label")], ["features", "label"])

    sample = labelled_sample(documents, labels, "quality", max_rows).select("text", "label")
    rows = sample.mapInArrow(describe, "features array<double>, label int").toPandas()
    features = np.array(rows.features.tolist(), np.float64).reshape(-1, len(FEATURES))
    return fit_additive(features, (rows.label.to_numpy() > 0).astype(np.float64))


def quality_scores(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """All columns of ``documents`` plus ``quality_score`` (0 to 1, higher: label 1 likelier).

    Null and empty texts are scored as texts without words.  A column of that
    name is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = pa.array(model.probability(text_features(part.column("text"))))
            yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, "quality_score"])

    documents = documents.drop("quality_score")
    schema = StructType([*documents.schema.fields, StructField("quality_score", DoubleType())])
    return documents.mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fifth."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    model = learn_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality_scores(documents, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )
