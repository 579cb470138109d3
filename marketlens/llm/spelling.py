"""Spelling variants: words one character apart, and the usual form of each.

1. The words of all texts are counted; the frequent, long enough ones are the
   vocabulary.
2. The vocabulary goes into blocked Bloom filters, one shard for each word
   length, which are broadcast.  A word needs one 64-bit block, so a lookup
   reads one number.  Shards that exceed a fixed size together are broadcast
   one set after the other, and a length with too many words is split.
3. Every word's shorter and equally long neighbours are made from its
   characters as hash values, never as strings, and looked up.  Longer
   neighbours are found from the longer word's side, and of two equally long
   ones the one with the smaller differing character finds the other.
4. Only neighbours that pass become strings and meet the vocabulary in a join,
   which removes the false ones.
5. A word's form is its most frequent neighbour if that is clearly more
   frequent.  Following forms doubles the distance in every round.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import written
from marketlens.llm.text import LOWER, mix, slices, span_checksums, text_bytes, words

LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A form is at least so many times as frequent as the word.
RATIO = 2
#: Characters of words after lower-casing; À to ß and × stand among the others, since only A-Z are lower-cased.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
#: One word in this many loses a character, as chosen by a checksum of doc_id and word.
DAMAGED = 97
#: The shards that are broadcast together hold at most this many words, at two bytes each.
FILTER_WORDS = 1 << 24
#: Blocks that one task fills.
SEGMENT_BLOCKS = 1 << 16
#: Words whose neighbours one task makes, and letters that are replaced at once.
TASK_WORDS, LETTERS_AT_ONCE = 25_000, 2048

_LETTER = np.array([b < 128 and chr(b).isalpha() or b == 0xC3 for b in range(256)])
_BASE = 0xD1342543DE82EF95
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
#: Sets of up to four of a block's bits, by the last twelve bits of a hash.
_BITS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(5).integers(0, 64, (4096, 4), np.uint64), axis=1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, limit=4 << 20):
        data, bounds = text_bytes(part.column("text"))
        lower = LOWER[data]
        inside = _LETTER[data]
        inside[1:] |= data[:-1] == 0xC3  # the second byte of À to ÿ
        starts, ends, first = words(inside.view(np.uint8), bounds, np.array([True, False]))
        origin = np.array([zlib.crc32(f"{'' if d is None else d}:".encode()) for d in part.column("doc_id").to_pylist()], np.uint32)
        checks = span_checksums(lower, starts, ends, np.repeat(origin, np.diff(first)))
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(lower[inside]))
        damaged = checks % DAMAGED == 0
        usual = found.filter(pa.array(~damaged & (ends - starts >= LEAST_LENGTH)))
        lost = [(word[: (at := check % len(word))] + word[at + 1 :]) for word, check in zip(found.filter(pa.array(damaged)).to_pylist(), checks[damaged].tolist())]
        counts = pa.chunked_array([usual, pa.array(lost, pa.large_string())]).value_counts()
        yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])


def vocabulary(documents: DataFrame) -> DataFrame:
    """(word, n): words of ``LEAST_LENGTH`` characters or more that occur ``LEAST_COUNT`` times or more in all rows."""
    counted = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count, "word string, n long")
    return counted.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _letters(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as rows of characters, and their places in the column."""
    sizes = pc.utf8_length(column).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        own = "".join(column.take(pa.array(places)).to_pylist())
        yield np.frombuffer(own.encode("utf-32-le"), np.uint32).astype(np.uint64).reshape(len(places), size), places


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _BASE, np.uint64)]), dtype=np.uint64)


class Shard(NamedTuple):
    """The words of one length, or of one of several parts of them by hash, in blocks."""

    length: int
    part: int
    parts: int
    blocks: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(24)) & np.uint64(255)) * np.uint64(self.parts) >> np.uint64(8) == self.part

    def places(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)) * np.uint64(self.blocks) >> np.uint64(32)


def shard_sets(sizes: dict[int, int]) -> list[list[Shard]]:
    """Shards for so many words of each length, in sets of bounded size; four words share a block."""
    sets: list[list[Shard]] = []
    room = 0
    for length, n in sorted(sizes.items()):
        parts = -(-n // FILTER_WORDS)
        for part in range(parts):
            if n // parts > room:
                sets.append([])
                room = FILTER_WORDS
            sets[-1].append(Shard(length, part, parts, n // parts // 4 + 1))
            room -= n // parts
    return sets


def _hash_into(shards: list[Shard]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters, _ in _letters(batch.column("word")):
                hashes = mix(letters @ _powers(letters.shape[1]))
                for number, shard in enumerate(shards):
                    if shard.length == letters.shape[1]:
                        own = hashes[shard.holds(hashes)]
                        places = shard.places(own).astype(np.int64)
                        columns = [np.full(len(own), number), places // SEGMENT_BLOCKS, places % SEGMENT_BLOCKS, (own & np.uint64(4095)).astype(np.int64)]
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in columns], ["shard", "segment", "place", "bits"])

    return run


def _fill(group: pa.Table) -> pa.Table:
    blocks = np.zeros(SEGMENT_BLOCKS, np.uint64)
    np.bitwise_or.at(blocks, group.column("place").to_numpy(), _BITS[group.column("bits").to_numpy()])
    return pa.table({"shard": group.column("shard")[:1], "segment": group.column("segment")[:1], "blocks": pa.array([blocks.tobytes()])})


def bloom_filters(counted: DataFrame, shards: list[Shard]) -> list[tuple[Shard, np.ndarray]]:
    """The blocks of every shard, filled by Spark and gathered for a broadcast of at most two bytes a word."""
    hashed = counted.select("word").mapInArrow(_hash_into(shards), "shard int, segment int, place int, bits int")
    filters = [(shard, np.zeros(-(-shard.blocks // SEGMENT_BLOCKS) * SEGMENT_BLOCKS, np.uint64)) for shard in shards]
    for row in hashed.groupBy("shard", "segment").applyInArrow(_fill, "shard int, segment int, blocks binary").toLocalIterator():
        filters[row.shard][1][row.segment * SEGMENT_BLOCKS :][:SEGMENT_BLOCKS] = np.frombuffer(row.blocks, np.uint64)
    return [(shard, blocks[: shard.blocks]) for shard, blocks in filters]


def _seen(filters: list[tuple[Shard, np.ndarray]], length: int, sums: np.ndarray) -> np.ndarray:
    """Which words of a length, given by their sums, may be in the filters."""
    seen = np.zeros(sums.shape, bool)
    own = [f for f in filters if f[0].length == length]
    if own:
        hashes = mix(sums)
        bits = _BITS[hashes & np.uint64(4095)]
        for shard, blocks in own:
            seen |= (blocks[shard.places(hashes)] & bits == bits) & (shard.parts == 1 or shard.holds(hashes))
    return seen


def _neighbours(letters: np.ndarray, filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words and the letters of their possible neighbours: one letter less, or a larger one instead."""
    size = letters.shape[1]
    powers = _powers(size)
    before = np.zeros((len(letters), size + 1), np.uint64)
    np.cumsum(letters * powers, axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    shorter = _seen(filters, size - 1, before[:, :-1] + (whole - before[:, 1:]) * _INVERSE)
    shorter[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # of equal letters in a row the first stands for all
    for word, at in zip(*np.nonzero(shorter)):
        yield word, np.delete(letters[word], at)
    for start in range(0, size, LETTERS_AT_ONCE):
        own = letters[:, start : start + LETTERS_AT_ONCE, None]
        sums = whole[:, :, None] + (ALPHABET - own) * powers[start : start + LETTERS_AT_ONCE, None]
        for word, at, letter in zip(*np.nonzero(_seen(filters, size, sums) & (own < ALPHABET))):
            changed = letters[word].copy()
            changed[start + at] = ALPHABET[letter]
            yield word, changed


def _probe(broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = broadcast.value
        for batch in batches:
            for letters, places in _letters(batch.column("word")):
                step = max(1, LETTERS_AT_ONCE // letters.shape[1])
                for start in range(0, len(letters), step):
                    found = [(start + word, near.astype(np.uint32).tobytes().decode("utf-32-le")) for word, near in _neighbours(letters[start : start + step], filters)]
                    if found:
                        rows, near = zip(*found)
                        own = batch.take(pa.array(places[list(rows)]))
                        yield pa.RecordBatch.from_arrays([own.column("word"), own.column("n"), pa.array(near)], ["word", "n", "near"])

    return run


def near_words(counted: DataFrame) -> DataFrame:
    """(word, near, near_n) for all words of a table (word, n) of distinct words that differ by one inserted, deleted or replaced character."""
    spark = counted.sparkSession
    sizes = {row.size: row.n for row in counted.groupBy(F.length("word").alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()}
    dealt = counted.repartition(max(1, -(-sum(sizes.values()) // TASK_WORDS)), "word")
    near = "word string, near string, near_n long"
    pairs = spark.createDataFrame([], near)
    for shards in shard_sets(sizes):
        lengths = {length for shard in shards for length in (shard.length, shard.length + 1)}
        filters = spark.sparkContext.broadcast(bloom_filters(counted, shards))
        possible = dealt.where(F.length("word").isin(lengths)).mapInArrow(_probe(filters), "word string, n long, near string")
        found = written(possible.join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "spelling/near")
        pairs = pairs.union(found.select("word", "near", "near_n")).union(found.select("near", "word", "n"))
    return pairs


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of (word, form) ends when forms are followed; there must be no circle."""
    roots, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling/roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.select("word", "root")
    return roots


def spelling_variants(documents: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the vocabulary.

    ``form`` is the most frequent word one character away, ties to the
    smallest, if it is at least ``RATIO`` times as frequent; ``root`` is the
    last form reached from it, or the word itself.  Null texts hold no words,
    a null doc_id counts as an empty one, and repeated rows count repeatedly.
    """
    counted = written(vocabulary(documents), "spelling/vocabulary")
    best = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"))
    usual = F.col("best.rank") <= -RATIO * F.col("n")
    forms = written(
        counted.join(best, "word", "left").select(
            "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n")
        ),
        "spelling/forms",
    )
    roots = last_forms(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(spark.read.parquet(f"{folder}/documents.parquet"))
