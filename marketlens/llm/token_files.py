"""Token ids as compact binary files of patched frame-of-reference blocks.

Ids are cut into blocks.  A block stores its smallest id, the differences to
it packed at the width that fits most of them, and the few wider ones in an
exception list.  Where each block starts is kept in an index, so any block
can be read alone.

A token table is a folder of Parquet files whose rows are segments, one
``payload`` each, in ascending order of documents.  Parquet is only the
envelope: it lets tasks write to any shared store and commits a job's files
together.  A payload holds, in little-endian order:

- magic ``PFB1``, then as unsigned 32-bit integers the number of documents,
  ids, blocks and exceptions;
- per document its doc_id (signed 64-bit; null as the smallest) and number of ids (unsigned 32-bit);
- per block its smallest id and where it starts in the packed bytes (unsigned 32-bit), its width (unsigned 8-bit);
- per exception its position among all ids and the id (unsigned 32-bit);
- the packed bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.text import slices, text_bytes
from marketlens.session import fresh_dir

MAGIC = b"PFB1"
BLOCK = 128
#: Share of a block's ids that fit its packed width at least.
PACKED_SHARE = 0.9
VOCABULARY = "word_bpe_49k.json"
END_ID = 1
NULL_ID = -(1 << 63)
#: Parts of words that a task remembers before it starts afresh.
REMEMBERED = 700_000
#: Bytes of text that become one payload; a longer text has its own.
SLICE_BYTES = 4 << 20


def pack_ids(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One payload from documents and their ids laid end to end."""
    blocks = -(-len(ids) // BLOCK)
    full = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, "<u4")
    full[: len(ids)] = ids
    full = full.reshape(blocks, BLOCK)
    least = full.min(1) if blocks else np.empty(0, "<u4")
    rest = full - least[:, None]
    usual = np.sort(rest, axis=1)[:, int(PACKED_SHARE * BLOCK)] if blocks else least
    widths = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    wide = (rest >> widths[:, None].astype(np.uint32)) > 0
    positions = np.flatnonzero(wide)
    packed: list[bytes] = [b""] * blocks
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[own].view(np.uint8).reshape(len(own), BLOCK, 4), axis=2, bitorder="little")[:, :, :width]
        for k, row in zip(own, np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")):
            packed[k] = row.tobytes()
    starts = np.cumsum([0, *map(len, packed)])[:-1]
    head = np.array([len(doc_ids), len(ids), blocks, len(positions)], "<u4")
    parts = [head, doc_ids.astype("<i8"), counts.astype("<u4"), least, starts.astype("<u4"), widths, positions.astype("<u4"), full.ravel()[positions]]
    return MAGIC + b"".join(part.tobytes() for part in parts) + b"".join(packed)


def unpack_ids(payload: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, their numbers of ids and all ids of a payload."""
    if payload[:4] != MAGIC:
        raise ValueError("not a token payload")
    at = 4

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(payload, kind, n, at)
        at += out.nbytes
        return out

    documents, total, blocks, exceptions = take("<u4", 4).tolist()
    doc_ids, counts = take("<i8", documents), take("<u4", documents)
    least, starts, widths = take("<u4", blocks), take("<u4", blocks), take("u1", blocks)
    positions, values = take("<u4", exceptions), take("<u4", exceptions)
    packed = np.frombuffer(payload, np.uint8, offset=at)
    ids = np.repeat(least, BLOCK).reshape(blocks, BLOCK)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        rows = packed[starts[own].astype(np.int64)[:, None] + np.arange(BLOCK * int(width) // 8)]
        bits = np.zeros((len(own), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(own), BLOCK, width)
        ids[own] += np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    ids = ids.ravel()
    ids[positions] = values
    return doc_ids, counts, ids[:total]


#: Stands between the parts that are encoded together; no text gets a token of its own from it by chance.
_MARK = "\x01"
#: Bytes that separate words: line feed and space.  Marks and digits are the other ASCII characters that aren't letters.
_GAP = np.isin(np.arange(256), [10, 32])
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK_OR_DIGIT = np.array([32 < b < 127 and not chr(b).isalpha() for b in range(256)])


def word_parts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of words start, and the index of each text's first part.

    A part ends with its word, or where an ASCII mark or digit follows a Latin
    letter (A to z, and À to ɏ but for ×, ÷ and İ), which always ends a token.
    """
    inside = ~_GAP[data]
    pair = np.zeros(len(data), np.uint16)
    pair[1:] = (data[:-1].astype(np.uint16) << 8) | data[1:]
    letter = _LETTER[data] | ((pair >= 0xC380) & (pair <= 0xC98F) & ~np.isin(pair, [0xC397, 0xC3B7, 0xC4B0]))
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = ~inside[:-1] | (letter[:-1] & _MARK_OR_DIGIT[data[1:]])
    begins[bounds] = True
    starts = np.flatnonzero(inside & begins[:-1])
    return starts, np.searchsorted(starts, bounds)


_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+").fullmatch


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, keeps to white space and marks the ends of words.

    Texts are put together from the ids of the parts of their words.  Each
    distinct part goes through the tokenizers library once, many of them in
    one call.
    """

    def __init__(self, model: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.mark = self._ids([_MARK])[0]
        self.ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of new parts, encoded many at a time.

        Where letters alone end shows in their last token; other parts may
        have several words, so a mark stands behind each.
        """
        letters = [part for part in parts if _LETTERS(part)]
        others = [part for part in parts if not _LETTERS(part)] if len(letters) < len(parts) else []
        odd = [part for part in others if _MARK in part]
        self.known.update((part, ids.tobytes()) for part, ids in zip(odd, self._ids(odd)))
        for kind, gap, skip in ((letters, " ", 0), ([part for part in others if _MARK not in part] if odd else others, f" {_MARK} ", 1)):
            for start in range(0, len(kind), 200):
                group = kind[start : start + 200]
                (ids,) = self._ids([gap.join([*group, ""])])
                ends = np.flatnonzero(ids == self.mark if skip else self.ends[ids]) + 1
                raw = ids.tobytes()
                self.known.update((part, raw[4 * first : 4 * (end - skip)]) for part, first, end in zip(group, [0, *ends.tolist()], ends.tolist()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, each with ``end_id`` behind it, and how many each text has.

        The distinct parts of all texts become one table of ids, from which
        the texts are put together by position.
        """
        data, bounds = text_bytes(texts)
        starts, first = word_parts(data, bounds)
        inside = ~_GAP[data]
        offsets = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside))
        found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
        parts = found.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([part for part in parts if part not in self.known])
        table = [*map(self.known.__getitem__, parts), np.uint32(end_id).tobytes()]
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        order = np.insert(found.indices.to_numpy(), first[1:], len(parts))
        own = sizes[order]
        place = np.concatenate([[0], np.cumsum(own)])
        ids = np.frombuffer(b"".join(table), "<u4")[np.repeat((np.cumsum(sizes) - sizes)[order] - place[:-1], own) + np.arange(place[-1])]
        return ids, np.diff(place[first + np.arange(len(first))])


_ENCODERS: dict[str, WordEncoder] = {}


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write its ids plus ``end_id``, in ascending doc_id order, to a new folder.

    A null text counts as empty; null ids come first, and equal ids in order
    of a hash of their texts.  Rows are dealt out by ranges of that order, so each task
    writes one stretch of it, also when many rows have no id.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if vocabulary not in _ENCODERS:
            _ENCODERS[vocabulary] = WordEncoder(shared.value)
        stretch, first = TaskContext.get().partitionId(), 0
        for part in slices(batches, limit=SLICE_BYTES):
            ids, counts = _ENCODERS[vocabulary].encode(part.column("text"), end_id)
            payload = pack_ids(part.column("doc_id").fill_null(NULL_ID).to_numpy(), counts, ids)
            yield pa.RecordBatch.from_pydict({"stretch": [stretch], "first_id": [first], "n_ids": [len(ids)], "payload": [payload]})
            first += len(ids)

    order = F.col("doc_id"), F.xxhash64("text")
    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(run, "stretch long, first_id long, n_ids long, payload binary")
        .write.option("compression", "uncompressed").parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) from a token table: ``start`` counts the ids of all documents before."""
    segments = spark.read.parquet(path)
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = segments.groupBy("stretch").agg(F.sum("n_ids").alias("n")).select(
        "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stretch, first, payload in zip(*(batch.column(c).to_pylist() for c in ("stretch", "first_id", "payload"))):
                doc_ids, counts, ids = unpack_ids(payload)
                ends = np.cumsum(counts, dtype=np.int64)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, mask=doc_ids == NULL_ID),
                        pa.array(np.full(len(counts), stretch, np.int64)),
                        pa.array(first + ends - counts),
                        pa.array([raw[4 * (end - n) : 4 * end] for end, n in zip(ends.tolist(), counts.tolist())], pa.binary()),
                    ],
                    ["doc_id", "stretch", "start", "ids"],
                )

    found = segments.select("stretch", "first_id", "payload").mapInArrow(run, "doc_id long, stretch long, start long, ids binary")
    return found.join(F.broadcast(stretches), "stretch").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids")


def default_vocabulary() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents as token files and report each document as read back."""
    path = fresh_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, default_vocabulary())
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
