"""Finding passages of benchmark items in documents.

Each benchmark item is compared with windows of a document that are as long
as the item.

1. A window can only reach the similarity when it shares a shingle with the
   item, so windows are laid wherever a shingle of any item occurs.
2. Windows and items get SimHash fingerprints, weighted by how often each
   shingle occurs.  Fingerprints within the radius are equal up to a few bits
   in at least one of their blocks; an index of those near blocks finds them
   all without comparing every window with every item.
3. The pairs found are verified by the exact similarity of their weighted
   shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import shingles, slices, text_bytes, word_hashes, words

WIDTH, PERCENT = 5, 80
#: Fingerprints of windows and items at the similarity differ in about 10 of 64 bits, give or take 3; hardly one pair in 100,000 differs in more than this.
RADIUS = 23
BLOCKS, BLOCK_BITS = 8, 8
#: By the pigeonhole principle one of the blocks differs in no more bits than this.
BLOCK_RADIUS = RADIUS // BLOCKS
#: Bytes of benchmark text that one pass over the documents looks for.
PASS_BYTES = 16 << 20

_BITS = np.arange(64, dtype=np.uint64)


def signed_bits(hashes: np.ndarray) -> np.ndarray:
    """Each hash as 64 numbers, 1 for a set bit and -1 otherwise."""
    return ((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def fingerprint(sums: np.ndarray) -> np.ndarray:
    """SimHash: the signs of summed bits as one 64-bit number each."""
    return ((sums > 0).astype(np.uint64) << _BITS).sum(axis=-1, dtype=np.uint64)


class ItemIndex:
    """Benchmark items by their shingles and by the near values of their fingerprint blocks."""

    def __init__(self, item_ids: list[int], texts: list[str]) -> None:
        data, bounds = text_bytes(pa.array(texts, pa.string()))
        hashes, first = word_hashes(data, bounds)
        values, starts = shingles(hashes, first, WIDTH)
        keep = np.flatnonzero(np.diff(starts))
        self.item_ids = np.array(item_ids, np.int64)[keep]
        self.sets = [np.unique(values[starts[i] : starts[i + 1]], return_counts=True) for i in keep]
        self.sizes = np.diff(starts)[keep]
        self.words = np.diff(first)[keep]
        self.all = np.unique(values)
        self.prints = np.array([fingerprint(signed_bits(values[starts[i] : starts[i + 1]]).sum(0)) for i in keep], np.uint64)
        masks = [sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), n)]
        self.near = np.zeros((BLOCKS, 1 << BLOCK_BITS, len(keep)), bool)
        for block in range(BLOCKS):
            own = (self.prints >> np.uint64(block * BLOCK_BITS)).astype(np.int64) & (1 << BLOCK_BITS) - 1
            for mask in masks:
                self.near[block, own ^ mask, np.arange(len(keep))] = True

    def matches(self, values: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(item, first shingle, shingles, similarity) of the best window for each item in one text."""
        hits = np.flatnonzero(self.all[np.minimum(np.searchsorted(self.all, values), len(self.all) - 1)] == values) if len(self.all) else []
        if not len(hits):
            return []
        best: dict[int, tuple[float, int, int]] = {}
        for size in np.unique(self.sizes):
            places = np.unique((hits[:, None] - np.arange(size)).ravel())
            length = min(int(size), len(values))
            places = np.unique(np.clip(places, 0, len(values) - length))
            for group in np.split(places, np.flatnonzero(np.diff(places) > length) + 1):
                low, high = group[0], group[-1] + length
                sums = np.zeros((high - low + 1, 64), np.int32)
                np.cumsum(signed_bits(values[low:high]), axis=0, out=sums[1:])
                found = fingerprint(sums[group - low + length] - sums[group - low])
                items = np.flatnonzero(self.sizes == size)
                close = np.zeros((len(group), len(items)), bool)
                for block in range(BLOCKS):
                    close |= self.near[block, (found >> np.uint64(block * BLOCK_BITS)).astype(np.int64) & (1 << BLOCK_BITS) - 1][:, items]
                window, item = np.nonzero(close)
                near = np.bitwise_count(found[window] ^ self.prints[items[item]]) <= RADIUS
                for w, i in zip(group[window[near]].tolist(), items[item[near]].tolist()):
                    similarity = self.similarity(i, values[w : w + length])
                    if 100 * similarity >= PERCENT and similarity > best.get(i, (0.0,))[0]:
                        best[i] = (similarity, w, length)
        return [(i, w, length, similarity) for i, (similarity, w, length) in sorted(best.items())]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity: shared occurrences of shingles over all occurrences."""
        names, counts = self.sets[item]
        place = np.minimum(np.searchsorted(names, window), len(names) - 1)
        there = np.bincount(place[names[place] == window], minlength=len(names))
        shared = np.minimum(there, counts).sum()
        return float(shared / (len(window) + counts.sum() - shared))


def _passes(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """The benchmark in parts of bounded size, read through one partition at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(-1 if row.item_id is None else row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= PASS_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(row_key, doc_id, item_id, similarity, start, end) for every item found in every row of ``documents``.

    ``start`` and ``end`` are byte offsets of the most similar window in the
    UTF-8 text.  Items and texts shorter than a shingle count as one shingle;
    null and wordless ones match nothing.  A benchmark larger than
    ``PASS_BYTES`` is looked for in several passes over the documents.
    """
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), "text")
    schema = "row_key long, doc_id long, item_id long, similarity double, start long, end long"
    found = documents.sparkSession.createDataFrame([], schema)
    for ids, texts in _passes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(ItemIndex(ids, texts))
        found = found.unionByName(keyed.mapInArrow(_search(shared), schema))
    return found


def _passages(index: ItemIndex, texts: pa.Array) -> list[tuple[int, int, float, int, int]]:
    """(row, item, similarity, start, end) of the best window for each item found in each text."""
    data, bounds = text_bytes(texts)
    hashes, first = word_hashes(data, bounds)
    values, starts = shingles(hashes, first, WIDTH)
    known = index.all[np.minimum(np.searchsorted(index.all, values), len(index.all) - 1)] == values if len(index.all) else np.zeros(len(values), bool)
    rows = []
    spans = None
    for d in np.unique(np.searchsorted(starts, np.flatnonzero(known), "right") - 1):
        for item, at, length, similarity in index.matches(values[starts[d] : starts[d + 1]]):
            spans = spans or words(data, bounds)
            last = min(first[d] + at + length + WIDTH - 1, first[d + 1]) - 1
            rows.append((d, index.item_ids[item], similarity, spans[0][first[d] + at] - bounds[d], spans[1][last] - bounds[d]))
    return rows


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = _passages(shared.value, part.column("text"))
            d, item, similarity, start, end = zip(*rows) if rows else [()] * 5
            place = pa.array(d, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key").take(place), part.column("doc_id").take(place), pa.array(item, pa.int64()), pa.array(similarity, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                ["row_key", "doc_id", "item_id", "similarity", "start", "end"],
            )

    return run


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` in which no benchmark item is found, with all their columns.

    Each pass over the benchmark lets the clean rows through where they are,
    so no text is shuffled.
    """
    for ids, texts in _passes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(ItemIndex(ids, texts))
        documents = documents.mapInArrow(_let_clean_through(shared), documents.schema)
    return documents


def _let_clean_through(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            clean = np.ones(part.num_rows, bool)
            clean[[row for row, *_ in _passages(shared.value, part.column("text"))]] = False
            yield part.filter(pa.array(clean))

    return run


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document: doc_id, item_id, similarity and where it stands."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_passages(documents, benchmark).drop("row_key")
