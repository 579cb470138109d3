"""Table profiles: shape, missing cells and full-row duplicates.

A table is profiled in one pass: rows are grouped on every column (NULL
equals NULL), which combines identical rows inside each task before the
shuffle, so even a row repeated millions of times costs one partial group
per task.  From the groups come the row count, the duplicates (a group of k
rows adds k - 1) and the missing cells (NULLs of a group, weighted by k).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.plans.common import union_all


def _missing(df: DataFrame, c: str) -> Column:
    """True when a cell is missing: NULL, or NaN in a floating-point column."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row: table_name, n_rows, n_cols, n_missing, n_duplicates."""
    cols = df.columns
    nulls_in_row = sum((_missing(df, c).cast("long") for c in cols), F.lit(0).cast("long"))
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    return groups.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.col("_k") * nulls_in_row), F.lit(0)).cast("long").alias("n_missing"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("n_duplicates"),
    ).select(
        F.lit(name).alias("table_name"),
        "n_rows",
        F.lit(len(cols)).cast("long").alias("n_cols"),
        "n_missing",
        "n_duplicates",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, one row each, by table name."""
    return union_all(profile_table(n, df) for n, df in sorted(tables.items())).orderBy("table_name")


def profile_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each table."""
    return union_all(
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("long").alias("n_cols")
        )
        for n, df in sorted(tables.items())
    ).orderBy("table_name")


def missing_by_column(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, n_missing) for every column, from one aggregation."""
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in df.columns])).alias("v")
    )
    return stacked.select(F.lit(name).alias("table_name"), "v.column_name", F.col("v.n_missing").cast("long").alias("n_missing"))


def profile_missing(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values per column, listing only columns that have some."""
    return (
        union_all(missing_by_column(n, df) for n, df in sorted(tables.items()))
        .where(F.col("n_missing") > 0)
        .orderBy("table_name", "column_name")
    )


def profile_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows repeating an earlier row in full, per table."""
    return profile_tables(tables).select("table_name", "n_duplicates")


def verify_cleaning(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Missing cells and duplicate rows left after cleaning; reports, never fails."""
    return profile_tables(cleaned).select("table_name", "n_missing", "n_duplicates")
