"""Approximate nearest neighbours by multi-probe p-stable hashing.

Vectors are projected on random directions, and each table of a block of
vectors keeps them in buckets of equal rounded projections.  A query looks
into its own bucket of every table and then into neighbouring ones, in the
order in which they are likely to hold near vectors.  The candidates of all
tables are merged and ranked by their exact inner product.

Vectors are dealt out in blocks of bounded size, queries in chunks.  Every
chunk meets every block, and each meeting hands on a query's best few only.
Equal vectors cost one search, and only the smallest ids among them can be
results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import written
from marketlens.llm.text import runs

TABLES, CELL, PROBES = 14, 2.4, 140
BLOCK_ROWS, CHUNK_QUERIES = 16_384, 8_192


def probe_order(projections: int, probes: int) -> list[tuple[int, ...]]:
    """Sets of perturbations, likeliest first, as ranks among the sorted distances to cell borders.

    Ranks r and 2 * projections - 1 - r are the two borders of one cell side
    and exclude each other.  Costs are the expected squared distances.
    """
    m = projections
    cost = [(j * (j + 1)) / (4 * (m + 1) * (m + 2)) if j <= m else 1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2)) for j in range(1, 2 * m + 1)]
    found: list[tuple[int, ...]] = [()]
    heap = [(cost[0], (0,))]
    while heap and len(found) < probes:
        total, ranks = heapq.heappop(heap)
        if all(2 * m - 1 - r not in ranks for r in ranks):
            found.append(ranks)
        last = ranks[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*ranks[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*ranks, last + 1)))
    return found


class BucketTables:
    """Hash tables over one block of vectors, searched by largest inner product.

    Vectors are scaled into the unit ball and get one more component that
    brings them to length 1, so the largest inner product is the smallest
    distance.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.projections = max(4, round(np.log2(len(vectors))) - 2)  # more vectors, finer buckets
        norms = np.linalg.norm(vectors, axis=1)
        scaled = vectors / norms.max()
        lifted = np.hstack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))[:, None]])
        rng = np.random.default_rng(7)
        self.directions = rng.standard_normal((lifted.shape[1], TABLES * self.projections))
        self.shifts = rng.random(TABLES * self.projections)
        self.steps = rng.integers(1, 2**62, self.projections) * 2 + 1
        codes = self._codes(np.floor(lifted @ self.directions / CELL + self.shifts).astype(np.int64).reshape(-1, TABLES, self.projections))
        self.buckets, self.members = zip(*(np.unique(codes[:, t], return_inverse=True) for t in range(TABLES)))
        sets = probe_order(self.projections, PROBES)
        self.template = np.zeros((len(sets), 2 * self.projections), np.int64)
        for i, ranks in enumerate(sets):
            self.template[i, list(ranks)] = 1

    def _codes(self, cells: np.ndarray) -> np.ndarray:
        return (cells * self.steps).sum(-1)

    def candidates(self, queries: np.ndarray) -> np.ndarray:
        """Which vectors (columns) lie in a bucket that a query (row) looks into."""
        unit = queries / np.linalg.norm(queries, axis=1)[:, None]
        places = (unit @ self.directions[:-1] / CELL + self.shifts).reshape(-1, TABLES, self.projections)
        cells = np.floor(places).astype(np.int64)
        inside = places - cells
        borders = np.concatenate([inside, 1 - inside], axis=2)
        order = np.argsort(borders, axis=2)
        moves = np.where(order < self.projections, -1, 1) * self.steps[order % self.projections]
        codes = self._codes(cells)[:, :, None] + moves @ self.template.T
        near = np.zeros((len(queries), len(self.vectors)), bool)
        for t, (buckets, members) in enumerate(zip(self.buckets, self.members)):
            place = np.minimum(np.searchsorted(buckets, codes[:, t]), len(buckets) - 1)
            query, probe = np.nonzero(buckets[place] == codes[:, t])
            open_buckets = np.zeros((len(queries), len(buckets)), bool)
            open_buckets[query, place[query, probe]] = True
            near |= open_buckets[:, members]
        return near

    def search(self, queries: np.ndarray, wanted: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and exact inner products of each query's best candidates, ties to the earlier row.

        All rows are candidates if too few are found.  One matrix product
        ranks them roughly; those that may be among the best are computed
        again one by one, so that equal vectors have equal products.
        """
        near = self.candidates(queries)
        near[near.sum(1) < wanted] = True
        rough = np.where(near, queries @ self.vectors.T, -np.inf)
        last = max(0, len(self.vectors) - wanted)
        least = np.partition(rough, last, axis=1)[:, last]
        for query, own, bound in zip(queries, rough, least - 1e-9 * np.maximum(1, np.abs(least))):
            rows = np.flatnonzero(own >= bound)
            scores = (self.vectors[rows] * query).sum(1)
            best = np.lexsort((rows, -scores))[:wanted]
            yield rows[best], scores[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _search_batches(wanted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "unit"):
            asks = unit.column("asks").to_numpy()
            ids, vectors = unit.column("id").to_numpy(), _matrix(unit.column("vector"))
            order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
            queries, query_keys, rows, row_ids = vectors[asks], ids[asks], vectors[order], ids[order]
            if not len(queries) or not len(rows):
                continue
            tables = BucketTables(rows)
            for start in range(0, len(queries), 256):
                found, scores = zip(*tables.search(queries[start : start + 256], wanted))
                keys = np.repeat(query_keys[start : start + 256], [len(rows) for rows in found])
                columns = [keys, row_ids[np.concatenate(found)], np.concatenate(scores)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, wanted: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``wanted`` found with the largest inner product, ties to the smaller vec_id.

    Both tables have ``vec_id`` and ``embedding``; a query never finds its own
    vec_id.  Vectors that are null, zero or hold a null or non-finite
    component take no part, and only vectors of equal length are compared.
    Repeated equal rows count once.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            df.select(F.col("vec_id").cast("long"), vector.alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
            .where(finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id", "vector"])
        )

    # Of equal vectors, a query's results are those with the smallest ids: one more than wanted, as it may be one itself.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = written(usable(vectors).withColumn("copy", copy).where(F.col("copy") <= wanted + 1).select(F.col("vec_id").alias("id"), "vector"), "nearest/rows")
    asks = written(usable(queries).withColumnRenamed("vec_id", "query_id"), "nearest/queries")
    searches = written(asks.select("vector").distinct().withColumn("id", F.monotonically_increasing_id()), "nearest/searches")
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    n_chunks = max(1, -(-searches.count() // CHUNK_QUERIES))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = rows.select("id", "vector", F.lit(False).alias("asks"), own(n_blocks).alias("block"), every(n_chunks).alias("chunk")).unionByName(
        searches.select("id", "vector", F.lit(True).alias("asks"), own(n_chunks).alias("chunk"), every(n_blocks).alias("block"))
    ).select(F.xxhash64(F.size("vector"), "block", "chunk").alias("unit"), "asks", "id", "vector")
    found = met.repartition("unit").sortWithinPartitions("unit").mapInArrow(_search_batches(wanted + 1), "id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asks.join(searches, "vector").select("query_id", "id").join(found, "id").where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
