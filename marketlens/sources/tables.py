"""Reading raw table folders.

A raw folder holds one file (or one folder of part files) per table.  The
table name is the file's base name up to the first dot.  The nine known
marketplace tables are read with their declared column types; any other file
is read with the types its format carries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import RAW_SCHEMAS, TABLE_NAMES

READERS = {"parquet": "parquet", "csv": "csv", "json": "json", "orc": "orc"}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def replace_folder(spark: SparkSession, new: str, target: str, retired: str) -> None:
    """Move the finished folder ``new`` to ``target``; what stood there moves to ``retired``."""
    fs, at = _hadoop_fs(spark, target)
    _, source = _hadoop_fs(spark, new)
    _, aside = _hadoop_fs(spark, retired)
    if fs.exists(at):
        fs.mkdirs(aside.getParent())
        if not fs.rename(at, aside):
            raise OSError(f"cannot move {target} to {retired}")
    if not fs.rename(source, at):
        raise OSError(f"cannot move {new} to {target}")


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, listed through the Hadoop file system."""
    fs, jpath = _hadoop_fs(spark, pattern)
    statuses = fs.globStatus(jpath)
    return sorted(str(s.getPath().toString()) for s in (statuses or []))


def table_name_of(path: str) -> str:
    """Base name of a path up to its first dot: ``a.b.csv`` names table ``a``."""
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return base.split(".", 1)[0]


def name_files(paths: Iterable[str]) -> dict[str, str]:
    """Map table name to path; two paths with one table name are an error."""
    named: dict[str, str] = {}
    for p in paths:
        name = table_name_of(p)
        if not name:
            continue
        if name in named:
            raise ValueError(f"two files name table {name!r}: {named[name]} and {p}")
        named[name] = p
    return named


def format_of(path: str) -> str:
    suffix = path.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[-1].lower()
    return READERS.get(suffix, "parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Give a known table its declared column types (other columns pass through)."""
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    declared = {f.name: f.dataType for f in schema.fields}
    return df.select(
        [F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c) for c in df.columns]
    )


def read_table_file(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read one table file or part-file folder, typed when the table is known."""
    name = name or table_name_of(path)
    fmt = format_of(path)
    reader = spark.read
    if fmt == "csv":
        from marketlens.sources.csv import read_csv

        return read_csv(spark, path, schema=RAW_SCHEMAS.get(name))
    return conform(reader.format(fmt).load(path), name)


def raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One known raw table of a folder of Parquet tables."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), name)


def raw_tables(spark: SparkSession, folder: str, names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    """The named raw tables of a folder, lazily."""
    return {n: raw_table(spark, folder, n) for n in names}


def load_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read every table file of a folder and register each as a temp view by name."""
    paths = [p for p in list_paths(spark, f"{folder.rstrip('/')}/*") if not table_name_of(p).startswith("_")]
    tables = {name: read_table_file(spark, path, name) for name, path in name_files(paths).items()}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def table_sizes(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, n_rows (repeats included), n_cols."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("long").alias("n_cols")
        )
        for name, df in sorted(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def load_raw_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load and register every table of a raw folder; report each table's shape."""
    return table_sizes(spark, load_raw_tables(spark, folder))
