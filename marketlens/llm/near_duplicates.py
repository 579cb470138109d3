"""Near-duplicate documents by mergeable sketches, bands and exact verification.

Every document becomes the set of its word shingles.  A SetSketch summarises
a set: register i holds the smallest of the set's values under hash i, put on
an exponential scale.  Sketches of parts merge by taking the larger register,
and similar sets agree in many registers.

1. Documents with equal sets are one node, so a group of copies costs one row.
2. Bands of registers put nodes into buckets; a bucket's smallest node is its
   centre, and every node that shares a bucket belongs to the centre's group.
   Two nodes that share a bucket thus meet in at least one group.
3. Inside a group a joint likelihood of the registers drops nodes that cannot
   be similar to any other.  Large groups are cut into blocks, and every pair
   of blocks is one unit of work of bounded size.
4. The full sets of the nodes left are compared exactly.  A unit gives a
   spanning forest of its links, never all pairs.
5. Connected components of the links give each document its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import free_name, written
from marketlens.llm.text import runs, shingles, slices, text_bytes, word_hashes
from marketlens.operators.graph import connected_components

#: Base and rate of the exponential scale; registers fit 16 bits for sets of up to 2^60 shingles.
SCALE_BASE, SCALE_RATE, TOP_REGISTER = 1.001, 20.0, 65535
BAND_WIDTH, BANDS = 5, 40
REGISTERS = BAND_WIDTH * BANDS
#: Nodes of a group that one unit of work takes from each of its two blocks.
BLOCK_NODES = 400
#: A pair is dropped when its likelihood at the threshold is lower than its best by this much (six standard deviations).
LIKELIHOOD_GAP = 18.0

_HASH_STEPS = np.random.default_rng(20).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def set_registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers (sets x registers) of non-empty sets of 64-bit hashes laid end to end."""
    least = np.empty((len(bounds) - 1, REGISTERS), np.uint64)
    for i, step in enumerate(_HASH_STEPS):
        least[:, i] = np.minimum.reduceat(hashes * step, bounds[:-1])
    uniform = (least.astype(np.float64) + 1.0) * 2.0**-64
    waits = -np.log1p(-np.minimum(uniform, 1 - 1e-16)) / SCALE_RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(SCALE_BASE)), 0, TOP_REGISTER).astype(np.uint16)


def _sketch_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, bounds = text_bytes(part.column("text"))
            values, first = shingles(*word_hashes(data, bounds), width)
            rows = [np.unique(values[a:b]) for a, b in zip(first, first[1:])]
            sizes = np.array([len(r) for r in rows], np.int64)
            filled = np.flatnonzero(sizes)
            registers: list[bytes | None] = [None] * len(rows)
            names: list[bytes | None] = [None] * len(rows)
            if len(filled):
                flat = np.concatenate([rows[i] for i in filled])
                starts = np.concatenate([[0], np.cumsum(sizes[filled])])
                found = set_registers(flat, starts)
                total = np.add.reduceat(flat, starts[:-1])
                twist = np.bitwise_xor.reduceat(flat * np.uint64(0xD6E8FEB86659FD93), starts[:-1])
                for k, i in enumerate(filled):
                    registers[i] = found[k].tobytes()
                    names[i] = total[k].tobytes() + twist[k].tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row_key"), pa.array(sizes), pa.array(names, pa.binary()), pa.array(registers, pa.binary())],
                ["doc_id", "row_key", "n_shingles", "set_key", "registers"],
            )

    return run


def sketch_documents(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, set_key, registers) for every row.

    ``set_key`` is equal for equal shingle sets and null for empty ones.
    """
    keyed = documents.select("doc_id", "text", _row_key())
    return keyed.mapInArrow(
        _sketch_batches(width), "doc_id long, row_key long, n_shingles long, set_key binary, registers binary"
    )


def _row_key():
    return F.xxhash64("doc_id", "text").alias("row_key")


def _register_likelihood(similarity, up, down, same, share_a, share_b):
    """Log-likelihood of register comparisons: larger in a, larger in b, equal."""
    log_base = np.log(SCALE_BASE)
    p = lambda x: -np.log1p(-np.clip(x, 0, 1) * (SCALE_BASE - 1) / SCALE_BASE) / log_base
    above, below = p(share_a - share_b * similarity), p(share_b - share_a * similarity)
    tiny = 1e-12
    return up * np.log(above + tiny) + down * np.log(below + tiny) + same * np.log(np.maximum(1 - above - below, 0) + tiny)


def plausible(registers: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may reach the similarity with at least one other of the group."""
    keep = np.zeros(len(sizes), bool)
    threshold = percent / 100
    for i in range(len(sizes) - 1):
        rest = slice(i + 1, None)
        fits = np.minimum(sizes[i], sizes[rest]) * 100 >= percent * np.maximum(sizes[i], sizes[rest])
        js = np.flatnonzero(fits) + i + 1
        if not len(js):
            continue
        up = (registers[i] > registers[js]).sum(1)
        same = (registers[i] == registers[js]).sum(1)
        down = REGISTERS - up - same
        share = sizes[i] / (sizes[i] + sizes[js])
        most = np.minimum(share / (1 - share), (1 - share) / share)
        grid = np.linspace(0, 1, 26)[:, None] * most
        args = up, down, same, share, 1 - share
        best = np.maximum.reduce(_register_likelihood(grid, *args))
        at = _register_likelihood(np.minimum(threshold, most), *args)
        good = (at >= best - LIKELIHOOD_GAP) | (same >= threshold * REGISTERS)
        if good.any():
            keep[i] = True
            keep[js[good]] = True
    return keep


def _plausible_batches(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "unit"):
            if len(unit) < 2:
                continue
            registers = np.frombuffer(b"".join(unit.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            keep = plausible(registers, unit.column("n_shingles").to_numpy(), percent)
            if keep.any():
                yield from unit.select(["unit", "node", "row_key"]).filter(pa.array(keep)).to_batches()

    return run


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets of distinct hashes, compared exactly."""
    sizes = np.array([len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    packed = np.zeros((len(sets), int(shared.sum()) // 64 + 1), np.uint64)
    for own, columns in zip(packed, np.split(column, np.cumsum(sizes)[:-1])):
        bits = np.zeros(64 * len(own), bool)
        bits[place[columns[shared[columns]]]] = True
        own[:] = np.packbits(bits).view(np.uint64)
    root = np.arange(len(sets))
    found = []
    for i in range(len(sets) - 1):
        js = np.flatnonzero(root[i + 1 :] != root[i]) + i + 1
        js = js[np.minimum(sizes[i], sizes[js]) * 100 >= percent * np.maximum(sizes[i], sizes[js])]
        if not len(js):
            continue
        both = np.bitwise_count(packed[i] & packed[js]).sum(1, dtype=np.int64)
        for j in js[100 * both >= percent * (sizes[i] + sizes[js] - both)]:
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                found.append((i, int(j)))
    return found


def _link_batches(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources, targets = [], []
        for unit in runs(batches, "unit"):
            nodes, place = np.unique(unit.column("node").to_numpy(), return_index=True)
            if len(nodes) < 2:
                continue
            sets = []
            for part in slices(unit.select(["text"]).take(pa.array(place)).to_batches()):
                values, first = shingles(*word_hashes(*text_bytes(part.column("text"))), width)
                sets += [np.unique(values[a:b]) for a, b in zip(first, first[1:])]
            for i, j in linked(sets, percent):
                sources.append(nodes[i])
                targets.append(nodes[j])
        yield pa.RecordBatch.from_arrays([pa.array(sources, pa.int64()), pa.array(targets, pa.int64())], ["src", "dst"])

    return run


def _units(nodes: DataFrame) -> DataFrame:
    """(unit, node): every two nodes that share a bucket meet in one unit of bounded size."""
    bytes_per_band = 2 * BAND_WIDTH
    bands = nodes.select(
        "node",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(BANDS - 1)),
                lambda b: F.xxhash64(b, F.substring("registers", b * bytes_per_band + 1, F.lit(bytes_per_band))),
            )
        ).alias("bucket"),
    )
    buckets = bands.groupBy("bucket").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = bands.join(buckets, "bucket").select("centre", "node").distinct()
    blocks = members.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_NODES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (
        members.join(blocks, "centre")
        .select("centre", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.xxhash64("centre", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), "node")
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, row_key, class_key, n_shingles, component_id, kept), one row per row of ``documents``.

    Links documents whose shingle sets of ``width`` words have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the
    smallest doc_id reachable over links, null only where every id of the
    class is null.  A null or wordless text has no shingles and is linked
    with nothing.  Rows that share a doc_id are documents of their own.
    ``row_key`` is a hash of doc_id and text.  ``class_key`` tells classes
    apart, also those with one ``component_id``; it is null without shingles.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    rows = written(sketch_documents(documents, width), "near_duplicates/rows")
    nodes = written(
        rows.where("n_shingles > 0").groupBy("set_key").agg(
            F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"), F.min("row_key").alias("row_key"),
        ).withColumn("node", F.monotonically_increasing_id()),
        "near_duplicates/nodes",
    )
    likely = written(
        _units(nodes).join(nodes.select("node", "n_shingles", "registers", "row_key"), "node")
        .repartition("unit").sortWithinPartitions("unit")
        .mapInArrow(_plausible_batches(percent), "unit long, node long, row_key long"),
        "near_duplicates/likely",
    )
    links = (
        likely.join(documents.select(_row_key(), "text").hint("merge"), "row_key").select("unit", "node", "text")
        .repartition("unit").sortWithinPartitions("unit")
        .mapInArrow(_link_batches(width, percent), "src long, dst long")
    )
    parts = connected_components(links).withColumnRenamed("component", "part")
    classes = nodes.select("node", "set_key", "least_id").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    least = classes.groupBy("part").agg(F.min("least_id").alias("component_id"))
    named = classes.join(least, "part").select("set_key", "component_id", F.col("part").alias("class_key"))
    return rows.select("doc_id", "row_key", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "row_key", "class_key", "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without near duplicates: of each class one row of the smallest doc_id stays.

    Documents without words are in no class and stay.
    """
    key, copy = free_name(documents, "_near_duplicate_key"), free_name(documents, "_copy")
    found = near_duplicates(documents, width, percent)
    alone = found.where("n_shingles = 0").select(F.col("row_key").alias(key))
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    first = found.where("n_shingles > 0").groupBy("class_key").agg(least.alias("least")).select(F.col("least.row_key").alias(key))
    keyed = documents.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), "text"))
    extra = Window.partitionBy(key).orderBy(F.lit(1))
    wordless = keyed.join(alone.distinct(), key, "left_semi")
    return wordless.select(documents.columns).unionByName(
        keyed.join(first, key, "left_semi").withColumn(copy, F.row_number().over(extra)).where(F.col(copy) == 1).select(documents.columns)
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=85).drop("row_key", "class_key")
