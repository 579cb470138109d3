"""A table kept up to date batch by batch, without rewriting all of it each time.

Every batch becomes a layer of its own, a committed folder with only that
batch's rows.  Layers that cover equally many batches are merged into one as
the next is written, so after n batches there are at most log2(n) + 1 of them
and each row has been written at most that often.  The table is what
``combine`` makes of all layers together; it must give the same result
however rows are grouped beforehand, as sums and maxima do.

A layer's name tells which batches it holds.  A stopped run leaves a folder
that is not committed and never read, and a batch that is already in a layer
is passed over, so each batch counts exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import new_version
from marketlens.sources.catalog import committed_versions


class LayeredTable:
    """Layers named ``b<first>-<last>-<version>`` under one folder, for batches numbered from 0."""

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.combine = spark, path.rstrip("/"), combine

    def layers(self) -> list[tuple[int, int, str]]:
        """(first, last, path) of the layers that make up the table, oldest first."""
        found = []
        for path in committed_versions(self.spark, self.path):
            first, last = path.rsplit("/", 1)[-1][1:].split("-")[:2]
            found.append((int(first), int(last), path))
        out: list[tuple[int, int, str]] = []
        while found:
            newest = min(found, key=lambda layer: (-layer[1], layer[0]))  # of the last ones, the one that reaches furthest back
            out.insert(0, newest)
            found = [layer for layer in found if layer[1] < newest[0]]
        return out

    def has_batch(self, batch: int) -> bool:
        layers = self.layers()
        return bool(layers) and batch <= layers[-1][1]

    def add(self, batch: int, rows: DataFrame) -> None:
        """Commit the rows of the next batch, merged with the layers before that are no larger."""
        if self.has_batch(batch):
            return
        first, parts = batch, [rows]
        for start, end, path in reversed(self.layers()):
            if end - start > batch - first:
                break
            first = start
            parts.append(self.spark.read.parquet(path))
        merged = self.combine(reduce(DataFrame.unionByName, parts))
        merged.write.mode("errorifexists").parquet(f"{self.path}/b{first:09d}-{batch:09d}-{new_version()}")

    def read(self) -> DataFrame | None:
        """The table after all batches so far, or None before the first."""
        layers = [self.spark.read.parquet(path) for _, _, path in self.layers()]
        return self.combine(reduce(DataFrame.unionByName, layers)) if layers else None
