"""CSV input and output that keeps text intact.

Reading: every field is read as text with quoted newlines and doubled
quotes honoured and no white space trimmed; the missing-value tokens become
NULL; then columns get their declared types, or, for an unknown table, the
narrowest of long, double or string that every value parses as (decided by
one aggregation).  Writing: a header, doubled quotes, no trimming, NULL as
an empty field and an empty string as ``""``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import new_version
from marketlens.sources.tables import list_paths, name_files, replace_folder

# Text read as missing: the empty field and the common spellings of "not available".
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "null", "None", "NaN", "nan"]

# Text read as a number; a cast alone would also take codes such as "1d".
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "PERMISSIVE",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def _null_tokens(df: DataFrame, tokens: Iterable[str]) -> DataFrame:
    tokens = list(tokens)
    return df.select([F.when(F.col(c).isin(tokens), None).otherwise(F.col(c)).alias(c) for c in df.columns])


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each text column to long, else double, else keep text, from one aggregation."""
    checks = []
    for c in df.columns:
        v = F.col(c)
        checks += [
            F.count_if(v.isNotNull() & v.try_cast("long").isNull()).alias(f"{c}\u0000long"),
            F.count_if(v.isNotNull() & ~v.rlike(NUMBER)).alias(f"{c}\u0000double"),
        ]
    failed = df.agg(*checks).first().asDict()
    out = []
    for c in df.columns:
        if failed[f"{c}\u0000long"] == 0:
            out.append(F.col(c).cast("long").alias(c))
        elif failed[f"{c}\u0000double"] == 0:
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, tokens: Iterable[str] = MISSING_TOKENS, line_breaks: bool = True
) -> DataFrame:
    """Read one CSV file or folder of part files faithfully (see the module notes).

    A file whose quoted values may hold line breaks is read by one task, since
    only the text before a place tells whether it is inside quotes.  Without
    such values, ``line_breaks=False`` lets many tasks share a large file.
    """
    text = spark.read.options(**READ_OPTIONS | {"multiLine": str(line_breaks).lower()}).csv(path)
    text = _null_tokens(text, tokens)
    if schema is None:
        return infer_types(text)
    declared = {f.name: f.dataType for f in schema.fields}
    return text.select(
        [F.col(c).try_cast(declared[c]).alias(c) if c in declared else F.col(c) for c in text.columns]
    )


def csv_folder_load(
    spark: SparkSession, pattern: str, schemas: dict[str, T.StructType] | None = None, one_line_tables: Iterable[str] = ()
) -> dict[str, DataFrame]:
    """Load every CSV matching a glob, one table per file named by its base name.

    Two matches with one table name are an error.  Each table is also bound
    as a temporary view under its name.  Files of ``one_line_tables`` hold no
    line breaks inside values, so many tasks share each of them.
    """
    from marketlens.schemas import RAW_SCHEMAS

    schemas = RAW_SCHEMAS if schemas is None else schemas
    whole_lines = set(one_line_tables)
    tables = {
        name: read_csv(spark, path, schemas.get(name), line_breaks=name not in whole_lines)
        for name, path in name_files(list_paths(spark, pattern)).items()
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a CSV folder with a header; ``single_file`` keeps a sorted result in one part."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def export_csv(df: DataFrame, out_dir: str, name: str, single_file: bool = False) -> DataFrame:
    """Export a result as the CSV folder ``out_dir/name``, in place of an earlier export.

    The rows are first written under ``out_dir/_staged`` and then moved, so a
    stopped run leaves nothing half written under the name.  The earlier
    export moves to ``out_dir/_replaced``; nothing is deleted.  A run stopped
    between the two moves leaves nothing at the name; ``current_export`` then
    finds the new export where it was written.  Returns ``df``.
    """
    out_dir, version = out_dir.rstrip("/"), new_version()
    staged = f"{out_dir}/_staged/{name}/{version}"
    write_csv(df, staged, single_file)
    replace_folder(df.sparkSession, staged, f"{out_dir}/{name}", f"{out_dir}/_replaced/{name}/{version}")
    return df


def current_export(spark: SparkSession, out_dir: str, name: str) -> str:
    """Where the export ``name`` stands, also after a run that stopped while replacing it."""
    out_dir = out_dir.rstrip("/")
    if list_paths(spark, f"{out_dir}/{name}"):
        return f"{out_dir}/{name}"
    finished = [path.rsplit("/", 1)[0] for path in list_paths(spark, f"{out_dir}/_staged/{name}/*/_SUCCESS")]
    if not finished:
        raise FileNotFoundError(f"no export {name!r} under {out_dir}")
    return max(finished, key=lambda path: path.rsplit("/", 1)[-1])


def read_export(spark: SparkSession, out_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read back the export ``name``."""
    return read_csv(spark, current_export(spark, out_dir, name), schema, tokens=[])
