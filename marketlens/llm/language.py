"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public
vocabulary.  A word can be cut into pieces in many ways; a forward pass over
its characters sums the probabilities of all of them.  A text's score in a
language is the sum over its words, and Bayes' rule turns the scores into a
probability.  The piece probabilities come from expectation maximisation over
word counts, which Spark gathers and re-estimates.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.labels import held_out
from marketlens.llm.tables import written
from marketlens.llm.text import slices

VOCABULARY = "piece_bpe_32k.model"
#: Documents of one language that the piece probabilities are learned from, about.
MAX_DOCUMENTS = 4000
ROUNDS = 3
#: Probability of a single character that is no piece, and the least of any piece.
FLOOR = 1e-7
UNDETERMINED = "und"
#: Words, and letters in them, that a task scores before its table starts afresh, or counts before it hands them on.
REMEMBERED, LETTERS = 300_000, 8_000_000
#: Letters of a word between two rescalings of its sums, few enough for the least chances to stay above zero.
STRETCH = 24

_LETTERS = re.compile(r"[^\W\d_]+").findall


def words_of(text: str | None) -> list[str]:
    """Runs of letters, lower-cased, each after a space."""
    return [f" {word}" for word in _LETTERS(text.lower())] if text else []


def read_pieces(path: str) -> list[str]:
    """Lower-case letter pieces of a sentencepiece vocabulary, with a space for a word's start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", " ").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.strip().isalpha() and " " not in p[1:])


#: Base of the polynomial that names a run of characters by a 64-bit number.
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _name(piece: str) -> int:
    total = 0
    for character in piece:
        total = (total * int(_BASE) + ord(character)) % (1 << 64)
    return total


class Segmenter:
    """Forward and backward sums over all ways to cut words into pieces, for many equally long words at once.

    Words are gone through in stretches.  After each one the sums are divided
    by the last of them, so that words of any length keep their precision.
    """

    def __init__(self, pieces: list[str], chances: np.ndarray) -> None:
        names = np.array([_name(piece) for piece in pieces], np.uint64)
        self.order = np.argsort(names)
        self.names = names[self.order]
        self.chances = np.vstack([chances, np.full((1, chances.shape[1]), FLOOR)])
        self.single = len(pieces)
        self.longest = max(map(len, pieces))

    def steps(self, letters: np.ndarray, start: int) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """(end, size, words, pieces) for the pieces that end in the stretch from ``start``, by end."""
        first = max(0, start - self.longest + 1)
        window = letters[:, first : start + STRETCH]
        names = np.zeros((len(window), window.shape[1] + 1), np.uint64)
        found = []
        for size in range(1, min(self.longest, window.shape[1]) + 1):
            names = names[:, :-1] * _BASE + window[:, size - 1 :]
            skipped = max(0, start - first - size + 1)
            ending = names[:, skipped:]
            place = np.minimum(np.searchsorted(self.names, ending), self.single - 1)
            known = self.names[place] == ending
            pieces = np.where(known, self.order[place], self.single)
            for column in range(ending.shape[1]) if size == 1 else np.flatnonzero(known.any(0)):
                words = np.arange(len(window)) if size == 1 else np.flatnonzero(known[:, column])
                found.append((int(column) + skipped + size - 1 + first - start, size, words, pieces[words, column]))
        return sorted(found, key=lambda step: step[:2])

    def forward(self, steps: list, before: np.ndarray, length: int) -> np.ndarray:
        """Summed chances of all ways to reach each position of a stretch, after those of the positions before it."""
        sums = np.concatenate([before, np.zeros((length, *before.shape[1:]))])
        for end, size, words, pieces in steps:
            at = self.longest + end
            sums[at, words] += sums[at - size, words] * self.chances[pieces]
        return sums

    def _beginning(self, count: int) -> np.ndarray:
        before = np.zeros((self.longest, count, self.chances.shape[1]))
        before[-1] = 1
        return before

    def scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        out = np.zeros((len(words), self.chances.shape[1]))
        for places, letters in by_length(words):
            before = self._beginning(len(places))
            for start in range(0, letters.shape[1], STRETCH):
                sums = self.forward(self.steps(letters, start), before, min(STRETCH, letters.shape[1] - start))
                out[places] += np.log(sums[-1])
                before = sums[-self.longest :] / sums[-1]
        return out

    def expected(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece, given how often each language has each word."""
        total = np.zeros_like(self.chances)
        for places, letters in by_length(words):
            n = letters.shape[1]
            befores, scales = [self._beginning(len(places))], []
            for start in range(0, n, STRETCH):
                sums = self.forward(self.steps(letters, start), befores[-1], min(STRETCH, n - start))
                scales.append(sums[-1])
                befores.append(sums[-self.longest :] / sums[-1])
            after = np.zeros_like(befores[0])
            after[-1] = weights[places]
            for start, before, scale in reversed(list(zip(range(0, n, STRETCH), befores, scales))):
                length = min(STRETCH, n - start)
                steps = self.steps(letters, start)
                ahead = self.forward(steps, before, length)
                back = np.zeros_like(ahead)
                back[-self.longest :] = after / scale
                for end, size, rows, pieces in reversed(steps):
                    at = self.longest + end
                    through = self.chances[pieces] * back[at, rows]
                    np.add.at(total, pieces, through * ahead[at - size, rows])
                    back[at - size, rows] += through
                after = back[: self.longest]
        return total[: self.single]


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and letters (words x length) of equally long words, some 500,000 letters at a time."""
    sizes = np.array([len(word) for word in words])
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        step = max(1, 500_000 // size)
        for start in range(0, len(places), step):
            part = places[start : start + step]
            yield part, np.array([words[i] for i in part], f"<U{size}").view(np.uint32).reshape(len(part), size).astype(np.uint64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        keys = list(counts)
        out = pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()), pa.array(list(counts.values()), pa.int64())],
            ["lang", "word", "n"],
        )
        counts.clear()
        return out

    letters = 0
    for part in slices(batches):
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            for word, n in Counter(words_of(text)).items():
                if (lang, word) not in counts:
                    letters += len(word)
                counts[lang, word] += n
        if len(counts) > REMEMBERED or letters > LETTERS:
            letters = 0
            yield flush()
    yield flush()


def learn_pieces(documents: DataFrame, pieces: list[str], max_documents: int = MAX_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities (pieces x languages).

    Learns from the text and non-null lang of documents outside the held-out
    fifth: all of a language with up to ``max_documents`` of them, else about
    that many, chosen by a hash of doc_id.
    """
    known = documents.select(F.col("doc_id").cast("long"), "text", "lang").where(F.col("lang").isNotNull() & ~held_out())
    sizes = {row.lang: row.n for row in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.empty((len(pieces), 0))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_documents / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    counts = written(
        chosen.select("lang", "text").mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("word", "lang").agg(F.sum("n").alias("n")),
        "language/words",
    )
    place = {lang: i for i, lang in enumerate(languages)}
    chances = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(ROUNDS):
        shared = counts.sparkSession.sparkContext.broadcast((pieces, chances))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            segmenter = Segmenter(*shared.value)
            total = np.zeros_like(shared.value[1])
            for batch in batches:
                rows = [place[lang] for lang in batch.column("lang").to_pylist()]
                weights = np.zeros((len(rows), len(languages)))
                weights[np.arange(len(rows)), rows] = batch.column("n").to_numpy()
                total += segmenter.expected(batch.column("word").to_pylist(), weights)
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(language), pa.array(total[piece, language])], ["piece", "language", "uses"]
            )

        sums = counts.mapInArrow(expect, "piece long, language long, uses double").groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.zeros_like(chances)
        uses[sums.piece, sums.language] = sums.uses
        chances = np.maximum(uses / np.maximum(uses.sum(0), 1e-300), FLOOR)
    return languages, chances


def identify(documents: DataFrame, pieces: list[str], languages: list[str], chances: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score) for every row: the likeliest language and its probability.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no language was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast((pieces, chances))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(*shared.value)
        places: dict[str, int] = {}
        letters = 0
        table = np.empty((REMEMBERED, len(languages)))
        for part in slices(batches):
            split = [words_of(text) if languages else [] for text in part.column("text").to_pylist()]
            fresh = list(set().union(*split).difference(places))
            letters += sum(map(len, fresh))
            if len(places) + len(fresh) > len(table) or letters > LETTERS:
                places.clear()
                fresh = list(set().union(*split))
                letters = sum(map(len, fresh))
                table = np.empty((max(REMEMBERED, len(fresh)), len(languages)))
            if fresh:
                table[len(places) : len(places) + len(fresh)] = segmenter.scores(fresh)
                places.update(zip(fresh, range(len(places), len(places) + len(fresh))))
            found, scores = [], []
            for words in split:
                if not words:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = table[np.fromiter(map(places.__getitem__, words), np.int64, len(words))].sum(0)
                best = int(total.argmax())
                found.append(languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def default_vocabulary() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fifth."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = read_pieces(default_vocabulary())
    return identify(documents, pieces, *learn_pieces(documents, pieces)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
