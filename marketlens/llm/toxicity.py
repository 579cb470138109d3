"""Toxic texts by a string-kernel support vector machine.

Two words are similar when they share many subsequences of letters; a gap
costs some of the weight but does not break the match, so insults with
inserted or missing characters stay close to the plain ones.  Landmark words
turn the kernel into a short vector (the Nystroem method), on which a linear
support vector machine is fitted.

Labels belong to documents, so training looks at their sentences: words that
are over-represented in distinct sentences of toxic documents are the
positive examples, and words of clean sentences the negative ones, above all
those that an earlier fit takes for toxic.  A second machine, fitted on the
labelled texts, weighs how many words of a text reach each of several margins:
one doubtful word may be harmless where several are an insult.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.labels import held_out, labelled_sample
from marketlens.llm.tables import written
from marketlens.llm.text import slices

#: Labelled documents that the model is fitted on, about; all when there are fewer.
MAX_TRAINING_ROWS = 20_000
#: Positive examples, landmarks of either kind, random negative examples and the hardest ones added in each round.
TOXIC_WORDS, TOXIC_LANDMARKS, CLEAN_LANDMARKS, CLEAN_WORDS, HARD_WORDS = 400, 96, 96, 4000, 3000
#: A word is a toxic example when at least this share of its distinct sentences is toxic, at two standard deviations.
TOXIC_SHARE, DEVIATIONS = 0.6, 2.0
#: What each letter that a match spans costs, and the longest common subsequence counted.
DECAY, LONGEST = 0.5, 4
#: Longer words are compared in overlapping parts of this size.
PART = 20
PENALTY, ROUNDS, STEEPNESS = 100.0, 4, 4.0
#: Clean sentences above the threshold weigh as much as this many toxic ones below it.
FALSE_ALARM = 20.0
#: Word margins at which the words of a text are counted.
LEVELS = (-0.5, -0.25, 0.0, 0.25, 0.5)
REMEMBERED = 400_000

_MARKS = re.compile(r"[^\w\s]+|[\d_]+").sub
_SPELLED = re.compile(r"(?<!\S)(?:\w\s){2,}\w(?!\S)")
_SENTENCES = re.compile(r"[.!?\n]+").split


def words_of(text: str | None) -> list[str]:
    """Lower-cased words without marks and digits inside them; letters spelled one by one are one word."""
    plain = _MARKS("", (text or "").lower())
    plain = _SPELLED.sub(lambda m: re.sub(r"\s", "", m[0]), plain)
    return plain.split()


def _codes(words: list[str], fill: int) -> np.ndarray:
    size = max(map(len, words), default=1)
    return np.array([[*map(ord, word), *[fill] * (size - len(word))] for word in words], np.int32).reshape(len(words), size)


def subsequence_kernel(words: list[str], others: list[str], paired: bool = False) -> np.ndarray:
    """Weighted number of common subsequences of 2 to ``LONGEST`` letters, for all combinations or pair by pair."""
    a, b = _codes(words, -1), _codes(others, -2)
    b = b[:, None, :] if paired else b[None, :, :]
    size = b.shape[2]
    shape = (len(a), b.shape[1], size)
    spread = np.array([[DECAY ** (j - k - 1) if j > k else 0 for j in range(size)] for k in range(size)], np.float32)
    ahead = [np.ones(shape, np.float32)] + [np.zeros(shape, np.float32) for _ in range(LONGEST - 1)]
    total = np.zeros(shape[:2], np.float32)
    for x in range(a.shape[1]):
        match = (a[:, x, None, None] == b) * np.float32(DECAY**2)
        for length in range(LONGEST, 0, -1):
            ends = match * ahead[length - 1]
            if length > 1:
                total += ends.sum(2)
            if length < LONGEST:
                ahead[length] = ahead[length] * np.float32(DECAY) + ends @ spread
    return total


def support_vectors(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights and offset of a squared-hinge support vector machine, by Newton steps."""
    features = np.hstack([features, np.ones((len(features), 1))])
    solution = np.zeros(features.shape[1])
    target = np.where(labels > 0, 1.0, -1.0)
    ridge = np.eye(len(solution)) / penalty
    ridge[-1, -1] *= 1e-3
    for _ in range(30):
        active = target * (features @ solution) < 1
        x = features[active] * weights[active, None]
        step = np.linalg.solve(x.T @ features[active] + ridge, x.T @ target[active])
        if np.allclose(step, solution, atol=1e-8):
            break
        solution = step
    return solution


class StringMachine:
    """The fitted machine: landmarks, their weights and an offset, and what counts of words say about a text."""

    def __init__(self, landmarks: list[str]) -> None:
        self.landmarks = landmarks
        self.own = np.sqrt(subsequence_kernel(landmarks, landmarks, paired=True)[:, 0]) if landmarks else np.empty(0)
        self.weights, self.offset = np.zeros(len(landmarks)), -1.0
        self.count_weights, self.text_offset = np.zeros(len(LEVELS)), -1.0
        self._tabulate()

    def similarities(self, words: list[str]) -> np.ndarray:
        """Normalised kernel of words of at most ``PART`` letters with the landmarks."""
        out = np.zeros((len(words), len(self.landmarks)), np.float32)
        sizes = np.array([len(word) for word in words])
        for size in np.unique(sizes):
            places = np.flatnonzero(sizes == size)
            for start in range(0, len(places), 512):
                part = places[start : start + 512]
                own = [words[i] for i in part]
                norm = np.sqrt(np.maximum(subsequence_kernel(own, own, paired=True), 1e-9))
                out[part] = subsequence_kernel(own, self.landmarks) / (norm * self.own)
        return out

    def fit(self, words: list[str], labels: np.ndarray, weights: np.ndarray) -> None:
        """Learn the margins of words from their Nystroem features."""
        values, vectors = np.linalg.eigh(self.similarities(self.landmarks).astype(np.float64))
        root = vectors / np.sqrt(np.maximum(values, 1e-4)) @ vectors.T
        solution = support_vectors(self.similarities(words) @ root, labels, weights)
        self.weights, self.offset = root @ solution[:-1], float(solution[-1])

        self._tabulate()

    def _tabulate(self) -> None:
        """The weighted sum over landmarks as one weight for each subsequence, so that a word costs a few lookups."""
        letters = sorted(set("".join(self.landmarks)))
        self.places = {letter: i + 1 for i, letter in enumerate(letters)}
        self.tables = [np.zeros((len(letters) + 1,) * size, np.float32) for size in range(2, LONGEST + 1)]
        for landmark, weight in zip(self.landmarks, self.weights / self.own):
            codes = [self.places[letter] for letter in landmark]
            for table in self.tables:
                for at in combinations(range(len(codes)), table.ndim):
                    table[tuple(codes[i] for i in at)] += weight * DECAY ** (at[-1] - at[0] + 1)

    def margins(self, words: list[str]) -> np.ndarray:
        """Margin of each word: that of its most toxic part when it is long."""
        if not self.landmarks or not words:
            return np.full(len(words), self.offset)
        parts = [[word[i : i + PART] for i in range(0, max(1, len(word) - PART // 2), PART // 2)] if len(word) > PART else [word] for word in words]
        flat = [part for own in parts for part in own]
        found = np.empty(len(flat))
        sizes = np.array([len(part) for part in flat])
        for size in np.unique(sizes):
            places = np.flatnonzero(sizes == size)
            for start in range(0, len(places), 2048):
                rows = places[start : start + 2048]
                own = [flat[i] for i in rows]
                codes = np.array([self.places.get(letter, 0) for part in own for letter in part]).reshape(len(own), size).T
                total = np.zeros(len(own), np.float32)
                for table in self.tables:
                    for at in combinations(range(size), table.ndim):
                        total += table[tuple(codes[i] for i in at)] * np.float32(DECAY ** (at[-1] - at[0] + 1))
                found[rows] = total / np.sqrt(np.maximum(subsequence_kernel(own, own, paired=True)[:, 0], 1e-9))
        return np.maximum.reduceat(found, np.cumsum([0, *map(len, parts)])[:-1]) + self.offset

    def fit_texts(self, counts: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """Learn the margins of texts from their ``counts`` of words at each level; more toxic words never lower one."""
        used = np.arange(len(LEVELS))
        while True:
            solution = support_vectors(np.log1p(counts[:, used]), labels, weights)
            if not len(used) or solution[:-1].min() >= 0:
                break
            used = np.delete(used, solution[:-1].argmin())
        self.count_weights = np.zeros(len(LEVELS))
        self.count_weights[used], self.text_offset = solution[:-1], float(solution[-1])

    def text_margins(self, counts: np.ndarray) -> np.ndarray:
        return np.log1p(counts) @ self.count_weights + self.text_offset


class WordCounter:
    """Counts the words of texts that reach each level, and remembers the margins of words."""

    def __init__(self, machine: StringMachine) -> None:
        self.machine, self.known = machine, {}

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Number of words (texts x levels), repeated ones each time."""
        split = [words_of(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list(set().union(*split).difference(self.known))
        self.known.update(zip(fresh, np.searchsorted(LEVELS, self.machine.margins(fresh), "right").tolist()))
        reached = np.array([np.bincount([self.known[word] for word in words], minlength=len(LEVELS) + 1) for words in split])
        return reached.reshape(-1, len(LEVELS) + 1)[:, :0:-1].cumsum(1)[:, ::-1]


def _sentence_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        sentences, labels = [], []
        for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
            for sentence in {" ".join(sorted({w for w in words_of(s) if 2 < len(w) <= PART})) for s in _SENTENCES(text or "")} - {""}:
                sentences.append(sentence)
                labels.append(label)
        yield pa.RecordBatch.from_arrays([pa.array(sentences, pa.string()), pa.array(labels, pa.int32())], ["sentence", "label"])


def _sure_share():
    """Lower bound of the share of toxic sentences among those that hold the word (Wilson)."""
    n, z = F.col("toxic") + F.col("clean"), DEVIATIONS
    middle = F.col("toxic") + z**2 / 2
    return (middle - z * F.sqrt(F.col("toxic") * F.col("clean") / n + z**2 / 4)) / (n + z**2)


def learn_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> StringMachine:
    """Fit the machine to ``labels.toxic`` on a bounded sample outside the held-out fifth.

    Equal sentences count once, so copies of a toxic document do not make its
    other words look toxic.  Without toxic examples every text scores low.
    """
    sample = labelled_sample(documents, labels, "toxic", max_rows).select("text", "label")
    sentences = sample.mapInArrow(_sentence_words, "sentence string, label int").groupBy("sentence").agg(F.max("label").alias("label"))
    words = written(
        sentences.select(F.explode(F.split("sentence", " ")).alias("word"), "label")
        .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")),
        "toxicity/words",
    )
    toxic = words.where(_sure_share() >= TOXIC_SHARE).orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).collect()
    usual = words.where("clean > 0").orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS).collect()
    if not toxic or not usual:
        return StringMachine([])
    bad, good, hard = [r.word for r in toxic], [r.word for r in usual], []
    for _ in range(ROUNDS):
        machine = StringMachine(bad[:TOXIC_LANDMARKS] + [r.word for r in hard or usual][:CLEAN_LANDMARKS])
        machine.fit(bad + good, np.repeat([1, 0], [len(bad), len(good)]), np.ones(len(bad) + len(good)))
        hard = _hardest(words, machine)
        good = list({*good, *(r.word for r in hard)})
    _set_threshold(machine, toxic, hard)
    _learn_counts(sample, machine)
    return machine


def _hardest(words: DataFrame, machine: StringMachine) -> list:
    """The clean words that the machine finds most toxic: word, clean, margin."""
    shared = words.sparkSession.sparkContext.broadcast(machine)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = shared.value.margins(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(margins, pa.float64())], ["word", "clean", "margin"])

    clean = words.where((F.col("clean") > 0) & (_sure_share() < TOXIC_SHARE)).select("word", "clean")
    return clean.mapInArrow(judge, "word string, clean long, margin double").orderBy(F.desc("margin"), "word").limit(HARD_WORDS).collect()


def _set_threshold(machine: StringMachine, toxic: list, hard: list) -> None:
    """Move the offset to where missed toxic sentences and false alarms cost least."""
    margins = np.concatenate([machine.margins([r.word for r in toxic]), [r.margin for r in hard]])
    costs = np.concatenate([[float(r.toxic) for r in toxic], [-FALSE_ALARM * r.clean for r in hard]])
    order = np.argsort(-margins)
    gains = np.cumsum(costs[order])
    best = int(gains.argmax())
    after = margins[order[best + 1]] if best + 1 < len(order) else margins[order[best]] - 1
    machine.offset -= (margins[order[best]] + after) / 2


def _learn_counts(sample: DataFrame, machine: StringMachine) -> None:
    """Fit the margins of texts on the labelled ones."""
    shared = sample.sparkSession.sparkContext.broadcast(machine)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(shared.value)
        for part in slices(batches):
            counts = counter.counts(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(counts.tolist(), pa.list_(pa.int64()))], ["label", "counts"])

    rows = sample.mapInArrow(count, "label int, counts array<long>").groupBy("label", "counts").agg(F.count(F.lit(1)).alias("n")).orderBy("label", "counts").collect()
    machine.fit_texts(np.array([r.counts for r in rows]), np.array([r.label for r in rows]), np.array([float(r.n) for r in rows]))


def toxicity_scores(documents: DataFrame, machine: StringMachine) -> DataFrame:
    """All columns of ``documents`` plus ``toxicity`` (0 to 1), from how many words are how toxic.

    A text that is null or has no word scores 0.  A column of that name is
    replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(shared.value)
        for part in slices(batches):
            counts = counter.counts(part.column("text").to_pylist())
            scores = np.where(counts.any(1), 1 / (1 + np.exp(-STEEPNESS * shared.value.text_margins(counts))), 0.0)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "toxicity"])

    documents = documents.drop("toxicity")
    return documents.mapInArrow(run, StructType([*documents.schema.fields, StructField("toxicity", DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fifth."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    machine = learn_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity_scores(documents, machine).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
