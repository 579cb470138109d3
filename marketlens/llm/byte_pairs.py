"""Byte-level BPE encoding and decoding of whole texts.

Lookup has two tiers.  A minimal perfect hash resolves every pre-token that
is itself in the vocabulary, for all new pre-tokens of a slice at once.  The
rest are merged from single bytes: neighbours are linked, and a heap yields
the pair of lowest rank, the leftmost first.  Each task remembers the
pre-tokens it has met, in a table of bounded size.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import prefix_hashes, slices, span_hashes

#: The split pattern that belongs to the rank files, with white space as Unicode defines it.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same splits, found faster, for texts without the characters of ``UNUSUAL``.
PLAIN_PATTERN = r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
#: Anything but Latin, Greek, Cyrillic and Hebrew text and common punctuation: other numerals and separators are among it.
UNUSUAL = "[^\t-\r\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u05ff\u2010-\u2027\u20ac]"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PerfectHash:
    """Minimal perfect hash of byte strings: as many slots as keys, one key in each.

    Keys fall into small buckets.  From the largest bucket on, each gets the
    first displacement that sends all of its keys to free slots.  A bucket of
    one key names its slot outright, as a negative displacement.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = len(keys)
        self.buckets = max(1, self.size // 2)
        self.displacement = np.zeros(self.buckets, np.int64)
        self.keys: list[bytes] = [b""] * self.size
        hashes = hash_strings(keys)
        owner = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if self.size else []
        taken = bytearray(self.size)
        groups.sort(key=len, reverse=True)
        free: list[int] = []
        for group in groups:
            own = [int(h) for h in hashes[group]]
            step = 0
            if len(own) == 1:
                free = free or [slot for slot in range(self.size) if not taken[slot]]
                slots = [free.pop()]
                step = -slots[0] - 1
            else:
                while True:
                    slots = [self._slot(h, step) for h in own]
                    if len(set(slots)) == len(own) and not any(taken[slot] for slot in slots):
                        break
                    step += 1
            self.displacement[owner[group[0]]] = step
            for slot, key in zip(slots, group):
                taken[slot] = 1
                self.keys[slot] = keys[key]

    def _slot(self, h: int, step: int) -> int:
        twisted = (h >> 20) ^ (step * 0x9E3779B97F4A7C15 % (1 << 44))
        return twisted * 0xD6E8FEB86659FD93 % (1 << 64) % self.size

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The only slot where each key can be."""
        steps = self.displacement[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        twisted = (hashes >> np.uint64(20)) ^ ((steps.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64((1 << 44) - 1))
        searched = ((twisted * np.uint64(0xD6E8FEB86659FD93)) % np.uint64(self.size)).astype(np.int64)
        return np.where(steps < 0, -steps - 1, searched)


def hash_strings(strings: list[bytes]) -> np.ndarray:
    ends = np.cumsum([0, *map(len, strings)])
    return span_hashes(prefix_hashes(np.frombuffer(b"".join(strings), np.uint8)), ends[:-1], ends[1:])


class Encoder:
    """Encodes texts by the ranks of a vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.hash = PerfectHash(list(ranks))
        self.slot_ids = [np.uint32(ranks[key]).tobytes() for key in self.hash.keys]
        self.unusual = re.compile(UNUSUAL).search
        self.split_plain = re.compile(PLAIN_PATTERN).findall
        self.split_any = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split_any(text) if self.unusual(text) else self.split_plain(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list(set().union(*split).difference(self.known))
        if fresh:
            raw = [piece.encode() for piece in fresh]
            keys, ids = self.hash.keys, self.slot_ids
            for piece, token, slot in zip(fresh, raw, self.hash.slots(hash_strings(raw)).tolist()):
                self.known[piece] = ids[slot] if keys[slot] == token else self.merge(token)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def merge(self, token: bytes) -> bytes:
        """Ids of a pre-token that is no token itself."""
        rank_of, n = self.ranks.get, len(token)
        ends = list(range(1, n + 1))  # where the part that starts here ends; 0: merged into another
        before = list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(token[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = ends[i]
            if not middle or middle >= end or ends[middle] != end:
                continue
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                if (rank := rank_of(token[i : ends[end]])) is not None:
                    heappush(heap, (rank, i, ends[end]))
            left = before[i]
            if left >= 0 and (rank := rank_of(token[left:end])) is not None:
                heappush(heap, (rank, left, end))
        out, i = [], 0
        while i < n:
            out.append(rank_of(token[i : ends[i]]))
            i = ends[i]
        return struct.pack(f"<{len(out)}I", *out)


class Decoder:
    """Gives back the bytes of ids from one array with the bytes of all tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, column: pa.Array) -> pa.Array:
        """The bytes of every row of ids, laid end to end behind one set of offsets."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        ids = np.frombuffer(column.buffers()[2] or b"", "<u4")[bounds[0] // 4 : bounds[-1] // 4]
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        found = self.bytes[np.repeat(self.starts[ids] - ends[:-1], self.sizes[ids]) + np.arange(ends[-1])]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends[(bounds - bounds[0]) // 4]), pa.py_buffer(found)])


_MADE: dict[tuple[type, str], Encoder | Decoder] = {}


def _made(kind: type, path: str, shared) -> Encoder | Decoder:
    """One encoder or decoder for each Python worker and vocabulary."""
    if (kind, path) not in _MADE:
        _MADE[kind, path] = kind(shared.value)
    return _MADE[kind, path]


def encode_documents(documents: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, ids) for every row: ``ids`` holds little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  The vocabulary, read once
    from ``rank_path``, is of fixed size and shipped to the executors.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _made(Encoder, rank_path, shared)
        for part in slices(batches):
            ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that the ids of each row stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _made(Decoder, rank_path, shared)
        for part in slices(batches, "ids"):
            yield pa.RecordBatch.from_arrays([*part.columns, decoder.decode(part.column("ids")).cast(pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def encode_and_decode(documents: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row: its text as ids, and the bytes these ids stand for.

    Gives what ``decode_documents`` makes of ``encode_documents``, in one pass:
    a task then needs one Python worker with one vocabulary instead of two.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _made(Encoder, rank_path, shared), _made(Decoder, rank_path, shared)
        for part in slices(batches):
            ids = pa.array(encoder.encode([text or "" for text in part.column("text").to_pylist()]), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, decoder.decode(ids).cast(pa.binary())], ["doc_id", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ids, their digest and the digest of the decoded bytes for every document."""
    ranks = default_ranks()
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_and_decode(documents, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
