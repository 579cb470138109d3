"""Stored tables: versioned writes, publishing by name, SQL over published tables.

Every write goes to a new version folder ``<root>/<name>/<version>``; a
version is visible only once Spark has committed it (its ``_SUCCESS``
marker is present), and the newest committed version is the table.  A
stopped run therefore never exposes a half-written table, a rerun simply
commits newer versions, and nothing is ever deleted or appended to.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import new_version, side_by_side, work_root
from marketlens.sources.tables import _hadoop_fs


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a stored table, oldest first."""
    fs, jpath = _hadoop_fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        if status.isDirectory():
            path = status.getPath()
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
            if fs.exists(marker):
                out.append(str(path.toString()))
    return sorted(out, key=lambda p: p.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new committed version under ``table_dir``; return its path."""
    path = f"{table_dir.rstrip('/')}/{new_version()}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return path


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(path)


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame], purpose: str, root: str | None = None) -> dict[str, DataFrame]:
    """Write each table as a new version under ``root/<name>``; return the read-back tables."""
    root = (root or f"{work_root(spark)}/{purpose}").rstrip("/")
    paths = side_by_side(lambda name: write_version(tables[name], f"{root}/{name}"), tables)
    return {name: spark.read.parquet(path) for name, path in zip(tables, paths)}


def register(spark: SparkSession, name: str, path: str) -> None:
    """Make a stored version queryable by name in every session of the catalog.

    The catalog's view of that name turns to the new version in one step.  A
    temporary view of this session would hide it, so that one goes.
    """
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    spark.catalog.dropTempView(name)


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str | None = None) -> DataFrame:
    """Store every table under its name and bind the name to the new version.

    Returns (table_name, n_rows) counted from the stored tables read back.
    """
    root = (root or f"{work_root(spark)}/published").rstrip("/")
    counts = []
    paths = side_by_side(lambda name: write_version(tables[name], f"{root}/{name}"), tables)
    for name, path in zip(tables, paths):
        register(spark, name, path)
        counts.append((name, spark.read.parquet(path)))
    from pyspark.sql import functions as F

    from marketlens.plans.common import union_all

    return union_all(
        stored.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, stored in counts
    ).orderBy("table_name")


def open_published(spark: SparkSession, names, root: str | None = None) -> dict[str, DataFrame]:
    """Bind each name to the newest committed version of its published table."""
    root = (root or f"{work_root(spark)}/published").rstrip("/")
    out = {}
    for name in names:
        path = latest_version(spark, f"{root}/{name}")
        if path is None:
            raise FileNotFoundError(f"table {name!r} has not been published under {root}")
        register(spark, name, path)
        out[name] = spark.read.parquet(path)
    return out


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL text (Spark's dialect) over the published tables."""
    return spark.sql(text)
