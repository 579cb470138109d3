"""Secrets in texts: known forms, and parts of credentials that only count together.

Assigned passwords and tokens, access identifiers and long hexadecimal keys
are reported by their form alone.  Login names, random-looking strings and
addresses of services are weak candidates, since most of them are harmless.
A credential needs complementary parts: who logs in, with what, and where.
So every weak candidate is joined with the parts that lie within its scope,
``SCOPE`` characters on either side, and is reported only if one of them is a
certain part of another role, or if all three roles meet there.

Everything is DataFrame expressions.  Texts are read once and leave as
lengths: the pieces between the matches of a pattern and the matches, whose
running sums are the places of the matches.  The join meets parts in cells of
one scope's width, so a long text spreads over many tasks and no text pairs
all its parts with each other.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import written

SCOPE = 200


class Form(NamedTuple):
    """How one kind of part looks: a match counts if the value in ``group`` fits."""

    kind: str
    role: str
    certain: bool
    pattern: str
    group: int = 0
    fits: Callable[[Column], Column] = lambda value: F.lit(True)


def _random_looking(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")


FORMS = (
    Form("assign", "secret", True, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, lambda value: F.length(value) >= 6),
    Form("access", "identity", True, r"AKIA[A-Z0-9]{16,}"),
    Form("hex", "secret", True, r"[0-9a-f]{24,}"),
    Form("login", "identity", False, r"""(?i:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""),
    Form("random", "secret", False, r"[A-Za-z0-9+/_=-]{20,}", 0, _random_looking),
    Form("endpoint", "place", False, r"""(?i:https?|wss?|s?ftp|s3|amqps?|redis|mongodb|mysql|postgres(?:ql)?)://[^\s"'<>]+"""),
)
ROLES = ("identity", "secret", "place")

_SPANS = "array<struct<start:int,end:int,kind:string>>"


def _matches(form: Form) -> Column:
    """Lengths of the text before each match and of the match, and whether it fits; null without a match."""
    length = lambda values: F.transform(values, lambda x: F.length(x))
    found = lambda group: F.regexp_extract_all("text", F.lit(form.pattern), F.lit(group))
    matches = F.arrays_zip(
        length(F.split("text", form.pattern, -1)).alias("before"), length(found(0)).alias("size"), F.transform(found(form.group), form.fits).alias("fits")
    )
    facts = [F.lit(form.kind).alias("kind"), F.lit(form.role).alias("role"), F.lit(form.certain).alias("certain")]
    return F.when(F.col("text").rlike(form.pattern), F.struct(*facts, matches.alias("matches")))


def _places(rows: DataFrame) -> DataFrame:
    """(row, kind, role, certain, start, end) of every part.

    The text before a match and the match itself add up to the match's end.
    The piece after the last match has no size and is left out.
    """
    so_far = Window.partitionBy("row", "kind").orderBy("pos")
    return (
        rows.select("row", F.inline("forms")).select("row", "kind", "role", "certain", F.posexplode("matches").alias("pos", "match")).where("match.size IS NOT NULL")
        .withColumn("end", F.sum(F.col("match.before") + F.col("match.size")).over(so_far).cast("int"))
        .where("match.fits").select("row", "kind", "role", "certain", (F.col("end") - F.col("match.size")).alias("start"), "end")
    )


def _linked(parts: DataFrame) -> DataFrame:
    """The weak parts (row, kind, start, end) with complementary parts in their scope, outside certain ones."""

    def in_cells(df: DataFrame, reach: int) -> DataFrame:
        cell = lambda place: F.floor(place / F.lit(SCOPE))
        return df.withColumn("cell", F.explode(F.sequence(cell(F.col("start") - reach), cell(F.col("end") + reach))))

    weak = in_cells(parts.where("NOT certain"), 0).alias("weak")
    other = in_cells(parts, SCOPE).alias("other")
    overlap = F.expr("other.start < weak.end AND weak.start < other.end")
    near = F.expr(f"other.start <= weak.end + {SCOPE} AND weak.start <= other.end + {SCOPE}")
    beside = lambda role: F.max(~overlap & (F.col("other.role") == role))
    met = (
        weak.join(other, F.expr("weak.row = other.row AND weak.cell = other.cell AND (other.certain OR other.role != weak.role)") & near)
        .groupBy("weak.row", "weak.kind", "weak.role", "weak.start", "weak.end")
        .agg(
            F.max(F.col("other.certain") & overlap).alias("covered"),
            F.max(~overlap & F.col("other.certain") & F.expr("other.role != weak.role")).alias("certain_partner"),
            *(beside(role).alias(role) for role in ROLES),
        )
    )
    all_roles = F.expr(" AND ".join(f"({role} OR role = '{role}')" for role in ROLES))
    return met.where(~F.col("covered") & (F.col("certain_partner") | all_roles)).select("row", "kind", "start", "end")


def find_credentials(documents: DataFrame) -> DataFrame:
    """(row, doc_id, base, found), one row per row of ``documents``; repeated rows each have their own.

    ``base`` holds the spans of known forms, ``found`` those of weak parts
    with complementary parts in their scope, each with start, end (code
    points, end exclusive) and kind, by start.  A null or empty text has none.
    ``row`` numbers the rows.  Other columns are not read.
    """
    forms = F.filter(F.array(*map(_matches, FORMS)), lambda form: form.isNotNull())
    rows = written(documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), forms.alias("forms")), "credentials/rows")
    parts = written(_places(rows.where(F.size("forms") > 0)), "credentials/parts")

    def spans(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias(name))

    none = F.array().cast(_SPANS)
    return (
        rows.select("row", "doc_id").join(spans(parts.where("certain"), "base"), "row", "left").join(spans(_linked(parts), "found"), "row", "left")
        .select("row", "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("found", none).alias("found"))
    )


def _listed(spans: Column) -> Column:
    """kind:start:end of all spans by start, then by the order of the forms, joined by commas."""
    rank = lambda span: F.array_position(F.array(*(F.lit(form.kind) for form in FORMS)), span["kind"])
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), rank(x).alias("rank"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of secrets in every document."""
    found = find_credentials(spark.read.parquet(f"{folder}/documents.parquet"))
    number = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(number(form.kind) for form in FORMS if form.certain),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", "found")).alias("spans"),
    )
