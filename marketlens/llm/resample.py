"""Drawing the documents of a corpus that look most like a target collection.

1. Every word falls into one of ``BUCKETS`` buckets by its checksum.  Both
   collections are counted, and a bucket's gain is the logarithm of how much
   more common it is in the target.  The gains are one small array.
2. A document's weight is the mean gain of its words.  Noise that depends on
   its doc_id alone turns a weight into a score, so that taking the highest
   scores is a random draw without replacement by importance.
3. The last score drawn is found without sorting all of them.  A quantile
   sketch gives a bracket around it, exact counts outside show whether it lies
   there, and if not the bracket grows.  A bracket with many rows is bracketed
   again; only the last, small one is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import written
from marketlens.llm.text import LOWER, slices, span_checksums, text_bytes, words
from marketlens.operators.tiles import global_position

BUCKETS = 10_000
#: Bytes that separate words: all of ASCII but digits and letters.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: A bracket with at most this many rows is sorted.
SORTED_ROWS = 10_000
#: Half the width of the first bracket, as a share of all rows.
MARGIN = 0.002


def _word_buckets(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(part.column("text"))
    starts, ends, first = words(data, bounds, SEPARATORS)
    return span_checksums(LOWER[data], starts, ends) % BUCKETS, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for part in slices(batches):
        total += np.bincount(_word_buckets(part)[0], minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(documents: DataFrame) -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for row in documents.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of the target's smoothed share over the corpus's, rounded down."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            buckets, first = _word_buckets(part)
            sums = np.concatenate([[0], np.cumsum(gains[buckets])])[first]
            n = np.diff(first)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), pa.array(np.diff(sums) // np.maximum(n, 1))], ["doc_id", "n_features", "weight"])

    return run


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the seed and doc_id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def nth_smallest(rows: DataFrame, column: str, n: int) -> tuple[int, int]:
    """The ``n``-th smallest value of an integer column without nulls (from 1), and how many rows hold smaller ones."""
    inside, size, below, bracket = rows, rows.count(), 0, None

    def outside(low: int, high: int) -> tuple[int, int] | None:
        """Rows below the bracket and in it, if the value lies there."""
        value = F.col(column)
        smaller, within = inside.agg(F.count_if(value < low), F.count_if(value.between(low, high))).first()
        return (below + smaller, within) if below + smaller < n <= below + smaller + within else None

    while size > SORTED_ROWS and (bracket is None or bracket[0] < bracket[1]):
        share, margin, counts = (n - below - 0.5) / size, MARGIN, None
        while not counts:
            found = tuple(inside.agg(F.percentile_approx(column, [max(0.0, share - margin), min(1.0, share + margin)], 10_000)).first()[0])
            if found == bracket:  # a few values hold all rows: halve their range
                middle = sum(found) // 2
                found = (found[0], middle) if outside(found[0], middle) else (middle + 1, found[1])
            counts, margin = outside(*found), 4 * margin
        bracket, (below, size) = found, counts
        inside = inside.where(F.col(column).between(*bracket))
    if bracket and bracket[0] == bracket[1]:
        return bracket[0], below
    value = inside.select(column).orderBy(column).offset(n - below - 1).first()[0]
    return value, below + inside.where(F.col(column) < value).count()


def draw_like(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``documents``; ``target`` needs ``text`` only.

    Of the N documents with ``least_words`` words or more, those with the
    highest ``percent * N / 100`` scores are drawn and ranked from 1; ties go
    to the smaller doc_id, null last, then to the earlier row.  The others'
    rank is null.  A text that is null or has no word has weight 0.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    weighed = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_weigh(gains), "doc_id long, n_features long, weight long")
    keys = {"loss": -F.col("score"), "tie": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "row": F.monotonically_increasing_id()}
    scored = written(weighed.withColumn("score", F.col("weight") + _noise(seed)).withColumns(keys), "resample/scores")
    eligible = F.col("n_features") >= least_words
    result = ["doc_id", "n_features", "weight", "score"]
    left = scored.where(eligible).count() * percent // 100
    if not left:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    tied, last = scored.where(eligible), []
    for key in keys:
        value, smaller = nth_smallest(tied, key, left)
        tied, left = tied.where(F.col(key) == value), left - smaller
        last.append(F.lit(value).cast("long").alias(key))
    drawn = eligible & (F.struct(*keys) <= F.struct(*last))
    ranked = global_position(scored.where(drawn), [F.col(key) for key in keys], "rank")
    return ranked.select(*result, F.col("rank").cast("long")).unionByName(scored.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents that resemble the benchmark's texts most, drawn by importance."""
    return draw_like(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
