"""Working tables that operators write once and read several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import fresh_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows as a table in the shared working folder, so that a lost executor costs no recomputation."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
