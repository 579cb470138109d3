"""Removal of long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would be one sort of all its bytes.
Instead, texts are first cut where their content says so: of every window of
``least`` bytes, the short string with the smallest hash is its anchor, and a
run of windows with one anchor is a zone.  Equal windows have equal anchors.

1. Zones that occur twice as a whole are repeats, whatever their number.
2. Of the rest, only zones whose anchor occurs in another zone can hold a
   repeat.  They are gathered by anchor, one copy of each, and an enhanced
   suffix array over them yields the maximal repeats: a stack scan builds the
   tree of common-prefix intervals, and an interval whose occurrences all
   follow the same byte is passed over, since a longer repeat covers it.
3. An anchor with very many different zones is resolved window by window,
   with one counted hash for each, so that no task receives them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import written
from marketlens.llm.text import POWERS, prefix_hashes, runs, slices, span_hashes, text_bytes

LEAST, ANCHOR = 200, 60
#: Different zones of one anchor that a task takes together.
GROUP_ZONES = 2500
#: Bytes of zones that one suffix array covers, at least one anchor's.
ARRAY_BYTES = 1 << 19


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def zones(data: np.ndarray, bounds: np.ndarray, prefix: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, end, anchor) of all runs of windows with one anchor."""
    n = len(data) - ANCHOR + 1
    if len(data) < least:
        return (np.empty(0, np.int64),) * 3
    _, down = POWERS.get(len(data))
    hashes = (prefix[ANCHOR:] - prefix[:n]) * down[:n]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    low = np.uint64((1 << 32) - 1)
    anchors = (sliding_least((hashes & ~low) | np.arange(n, dtype=np.uint64), least - ANCHOR + 1) & low).astype(np.int64)
    whole = np.zeros(len(anchors) + 1, bool)
    for start, end in zip(bounds[:-1], bounds[1:]):
        whole[start : max(start, end - least + 1)] = True
    change = np.ones(len(anchors), bool)
    change[1:] = anchors[1:] != anchors[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(anchors))]
    change[inner] = True
    whole = whole[:-1]
    starts = np.flatnonzero(whole & (change | ~np.concatenate([[False], whole[:-1]])))
    ends = np.flatnonzero(whole & np.concatenate([change[1:] | ~whole[1:], [True]])) + 1
    return starts, ends, anchors[starts]


#: Stands before each text's number, in a byte that UTF-8 never uses, so that no match runs on into the next text.
_SEPARATOR = b"\xff"


def suffix_order(data: np.ndarray, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes sorted by their first ``longest`` bytes at least, and names of their first 1, 2, 4, ... bytes."""
    key, width, names = data.astype(np.uint64), 1, []
    while width < 8:
        names.append(key.astype(f"u{width}"))
        after = np.zeros(len(data), np.uint64)
        after[:-width] = key[width:]
        key, width = (key << np.uint64(8 * width)) | after, 2 * width
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        names.append(rank.astype(np.uint32))
        if width >= longest or int(rank.max(initial=0)) == len(data):
            return order, names
        after = np.zeros(len(data), np.uint64)
        after[:-width] = rank[width:]
        key, width = (rank << np.uint64(32)) | after, 2 * width


def common_prefixes(order: np.ndarray, names: list[np.ndarray]) -> np.ndarray:
    """Bytes that each suffix has in common with the one before it in the order."""
    a, b = order[:-1].copy(), order[1:].copy()
    total, n = np.zeros(len(a), np.int64), len(names[0])
    for k in range(len(names) - 1, -1, -1):
        while True:
            same = (a < n) & (b < n)
            same[same] = names[k][a[same]] == names[k][b[same]]
            for x in (total, a, b):
                x += same << k
            if k < len(names) - 1 or not same.any():
                break
    return total


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, text of each occurrence, start of each) of all repeats of ``least`` bytes or more that cannot be extended.

    Equal strings count wherever they start, also twice in one text.
    """
    marks = [_SEPARATOR + np.base_repr(i, 36).rjust(7, "0").encode() for i in range(len(texts))]
    data = np.frombuffer(b"".join(part for pair in zip(texts, marks) for part in pair), np.uint8)
    starts = np.cumsum([0, *(len(text) + 8 for text in texts)])[:-1]
    sizes = np.array([len(text) for text in texts])
    order, names = suffix_order(data, int(sizes.max()))
    owner = np.searchsorted(starts, order, "right") - 1
    long = starts[owner] + sizes[owner] - order >= least
    order, owner = order[long], owner[long]
    if len(order) < 2:
        return
    depth = np.concatenate([[0], np.minimum(common_prefixes(order, names), (starts + sizes)[owner][1:] - order[1:]), [0]])
    before = np.where(order == starts[owner], -1 - order, data[np.maximum(order, 1) - 1].astype(np.int64))
    turns = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    joined = depth >= least
    firsts = np.flatnonzero(~joined[:-1] & joined[1:])
    lasts = np.flatnonzero(joined[:-1] & ~joined[1:])
    diverse = turns[lasts] > turns[firsts]
    for first, last in zip(firsts[diverse].tolist(), lasts[diverse].tolist()):
        stack: list[tuple[int, int]] = []  # open intervals as (common bytes, first suffix)
        for i, common in enumerate([*depth[first + 1 : last + 1].tolist(), 0], first + 1):
            low = i - 1
            while stack and stack[-1][0] > common:
                length, low = stack.pop()
                if i - 1 > low and turns[i - 1] > turns[low]:
                    yield length, owner[low:i], order[low:i] - starts[owner[low:i]]
            if common and (not stack or stack[-1][0] < common):
                stack.append((common, low))


_ZONE = "row_key long, start int, size int, anchor long, whole long"


def _zone_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, bounds = text_bytes(part.column("text"))
        prefix = prefix_hashes(data)
        starts, ends, anchors = zones(data, bounds, prefix)
        row = np.searchsorted(bounds, starts, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                part.column("row_key").take(pa.array(row)), pa.array((starts - bounds[row]).astype(np.int32)), pa.array((ends - starts).astype(np.int32)),
                pa.array(span_hashes(prefix, anchors, anchors + ANCHOR).view(np.int64)), pa.array(span_hashes(prefix, starts, ends + LEAST - 1).view(np.int64)),
            ],
            ["row_key", "start", "size", "anchor", "whole"],
        )


def _packed(documents: DataFrame) -> DataFrame:
    """(row_key, doc_id, packed): texts compressed, since they are shuffled whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3).compress
        for part in slices(batches):
            packed = [press((text or "").encode()) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("row_key"), part.column("doc_id"), pa.array(packed, pa.binary())], ["row_key", "doc_id", "packed"])

    return documents.mapInArrow(run, "row_key long, doc_id long, packed binary")


def _cut_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for part in slices(batches, "packed"):
        out: list[list] = [[], [], [], [], []]
        for row_key, packed, own in zip(*(part.column(c).to_pylist() for c in ("row_key", "packed", "zones"))):
            text = unpack(packed)
            for zone in own:
                start = zone["start"]
                for column, value in zip(out, (row_key, start, zone["anchor"], zone["kinds"], text[start : start + zone["size"] + LEAST - 1])):
                    column.append(value)
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(out, kinds)], ["row_key", "start", "anchor", "kinds", "zone"])


def joined_spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of each text with overlapping and touching ones made one."""
    order = np.lexsort((starts, text))
    text, starts, ends = text[order], starts[order], ends[order]
    shift = text.astype(np.int64) << 32
    reach = np.maximum.accumulate(ends + shift) if len(text) else ends
    first = np.ones(len(text), bool)
    first[1:] = (starts + shift)[1:] > reach[:-1]
    last = np.flatnonzero(np.concatenate([first[1:], [True]])) if len(text) else np.empty(0, np.int64)
    return text[first], starts[first], reach[last] - shift[last]


def _array_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats inside groups of zones; several small groups share one suffix array."""

    def resolve(held: dict[tuple[int, int], bytes]) -> pa.RecordBatch:
        keys = np.array(list(held), np.int64).reshape(-1, 2)
        found = [(text, start, start + length) for length, text, start in maximal_repeats(list(held.values()), LEAST)]
        text, starts, ends = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 3
        text, starts, ends = joined_spans(text, starts, ends)
        at = keys[text, 1]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[text, 0]), pa.array((at + starts).astype(np.int32)), pa.array((at + ends).astype(np.int32))], ["row_key", "start", "end"]
        )

    held: dict[tuple[int, int], bytes] = {}
    size = 0
    for group in runs(batches, "anchor"):
        for row_key, start, zone in zip(*(group.column(c).to_pylist() for c in ("row_key", "start", "zone"))):
            held[row_key, start] = zone
            size += len(zone)
        if size >= ARRAY_BYTES:
            yield resolve(held)
            held, size = {}, 0
    if held:
        yield resolve(held)


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "zone"):
        data = np.frombuffer(b"".join(part.column("zone").to_pylist()), np.uint8)
        sizes = np.diff(np.concatenate([[0], np.cumsum([len(z) for z in part.column("zone").to_pylist()])]))
        count = sizes - LEAST + 1
        row = np.repeat(np.arange(len(sizes)), count)
        own = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = own + np.repeat(np.cumsum(sizes) - sizes, count)
        hashes = span_hashes(prefix_hashes(data), at, at + LEAST)
        start = part.column("start").to_numpy()[row] + own
        yield pa.RecordBatch.from_arrays([part.column("row_key").take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(hashes.view(np.int64))], ["row_key", "start", "window"])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(row_key, start, end): bytes of keyed documents covered by strings of ``LEAST`` bytes that occur elsewhere too."""
    found = documents.select("row_key", "text").mapInArrow(_zone_batches, _ZONE)
    again = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = written(found.join(again.hint("merge"), "anchor"), "repeats/zones")
    kinds = shared.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row_key", "start", "size")).alias("one"))
    whole = shared.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select(
        "row_key", "start", (F.col("start") + F.col("size") + F.lit(LEAST - 1)).alias("end")
    )
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = (
        kinds.join(mixed, "anchor").select("one.*", "anchor", "kinds")
        .groupBy("row_key").agg(F.collect_list(F.struct("start", "size", "anchor", "kinds")).alias("zones"))
    )
    cut = written(
        _packed(documents).join(wanted.hint("merge"), "row_key").select("row_key", "packed", "zones")
        .mapInArrow(_cut_zones, "row_key long, start int, anchor long, kinds long, zone binary"),
        "repeats/mixed",
    )
    spans = "row_key long, start int, end int"
    few = cut.where(F.col("kinds") <= GROUP_ZONES).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_array_batches, spans)
    windows = cut.where(F.col("kinds") > GROUP_ZONES).mapInArrow(_window_batches, "row_key long, start int, window long").distinct()
    many = windows.join(windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "window")
    return whole.unionByName(few).unionByName(many.select("row_key", "start", (F.col("start") + F.lit(LEAST)).alias("end")))


def _remove_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    unpack = zstandard.ZstdDecompressor().decompress
    for part in slices(batches, "packed"):
        sizes, spans, rest = [], [], []
        for packed, found in zip(part.column("packed").to_pylist(), part.column("spans").to_pylist()):
            text = unpack(packed)
            merged: list[dict] = []
            for one in sorted(found or [], key=lambda x: x["start"]):
                if merged and one["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], one["end"])
                else:
                    merged.append(one)
            edges = [0, *(x for one in merged for x in (one["start"], one["end"])), len(text)]
            sizes.append(len(text))
            spans.append(merged)
            rest.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(rest, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept), one row per row of ``documents``.

    ``spans`` are the maximal runs of bytes covered by a string of ``LEAST``
    bytes that also starts anywhere else in the table, the same text
    included, and ``kept`` are the other bytes.  Texts count as UTF-8; null
    and empty ones have no bytes.  Repeated rows repeat each other.
    """
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(keyed).distinct().groupBy("row_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return _packed(keyed).join(spans.hint("merge"), "row_key", "left").select("doc_id", "packed", "spans").mapInArrow(
        _remove_batches, "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats, and a digest of what is left."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
