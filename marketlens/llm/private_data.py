"""Personal data in texts: known formats, and identifiers discovered from their contexts.

Emails, IP addresses, card numbers and phone numbers of the usual form are
found by their format.  They are the seeds.  The words around them are
lexical patterns.  A pattern is trusted for a kind when nearly all distinct
identifier-like strings in its context are known to be of that kind; strings
in trusted contexts become known in turn, so each round can trust more
patterns.  Spark scores this graph of patterns and strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import free_name, written
from marketlens.llm.text import slices
from marketlens.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
#: A pattern is trusted with this many distinct known strings and this share of known ones among all.
SUPPORT, TRUST = 5, 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+").finditer
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").finditer
_NO_DIGITS = re.compile(r"[^0-9]+").sub
#: Where an identifier-like string may be: an at sign, or digits, also in groups with spaces, brackets, hyphens or a dot between them.
_HINT = re.compile(r"@|[0-9]++(?:(?:\.|[\x20\xa0()-]{1,3}+)[0-9]++)*+").search
_THREE_DIGITS = re.compile(r"[0-9]{3}").search
#: Digits that groups of one or two need together, as many as a short phone number has.
_GROUPED_DIGITS = 7

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def known_formats(text: str) -> list[Span]:
    """(start, end, kind) of personal data of the usual form, by start, then kind."""
    found: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN(text, at) if start < at else None
        if match:
            last = match.end()
            found.append((start, last, "email"))
        at = text.find("@", match.end() if match else at + 1)
    for match in _IP(text):
        if all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in _CARD(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits := _NO_DIGITS("", match[0])) <= 19 and passes_luhn(digits):
            found.append((*match.span(), "card"))
    if "+" in text:
        found += [(*match.span(), "phone") for match in _PHONE(text) if 9 <= len(_NO_DIGITS("", match[0])) <= 15]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def identifier_like(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Strings that hold an at sign, three digits in a row or many in groups, outside known spans.

    They reach from white space to white space; neighbouring groups of digits are one string.
    """
    found, done, at = [], 0, 0
    for known_start, known_end in [*((a, b) for a, b, _ in sorted(known)), (len(text), len(text))]:
        while at < known_start and (match := _HINT(text, at, known_start)):
            start, end = match.span()
            at = end
            if match[0] != "@" and not _THREE_DIGITS(match[0]) and len(_NO_DIGITS("", match[0])) < _GROUPED_DIGITS:
                continue
            while start > done and not text[start - 1].isspace():
                start -= 1
            while end < len(text) and not text[end].isspace():
                end += 1
            at = done = end
            own = text[start:end]
            first, last = start + len(own) - len(own.lstrip("([{<\"'")), start + len(own.rstrip(")]}>\"'.,;:!?"))
            if first > start and text[first - 1] == "(" and ")" in text[first:last]:
                first -= 1
            if last - first >= 5 and not any(a < last and first < b for a, b, _ in known):
                found.append((first, last))
        at = max(at, known_end)
    return found


def _word_before(text: str, end: int, ends: set[int]) -> tuple[int, int]:
    while end > 0 and text[end - 1].isspace():
        end -= 1
    start = max(0, end - 1)
    while start > 0 and not text[start - 1].isspace() and start not in ends:
        start -= 1
    return start, end


def contexts(text: str, spans: list[tuple[int, int]]) -> list[list[str]]:
    """The lexical patterns around each span: two words before it, and one on either side.

    Words end at white space and at the edges of other spans, and count whole
    whatever their length.
    """
    starts, ends, found = {a for a, _ in spans}, {b for _, b in spans}, []
    for start, end in spans:
        near = _word_before(text, start, ends)
        words = [text[a:b].strip(".,;:!?()\"'").lower() for a, b in (_word_before(text, near[0], ends), near) if a < b]
        first = end
        while first < len(text) and text[first].isspace():
            first += 1
        last = first
        while last < len(text) and not text[last].isspace() and (last == first or last not in starts):
            last += 1
        after = text[first:last].strip(".,;:!?()\"'").lower()
        found.append(([" ".join(words) + " _"] if len(words) == 2 else []) + ([f"{words[-1]} _ {after}"] if words and first < last else []))
    return found


_SPAN = "array<struct<start:int,end:int,kind:string>>"
_STRING = "array<struct<start:int,end:int,kind:string,value:string,patterns:array<string>>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    string = pa.struct([*span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
    for part in slices(batches):
        spans, strings = [], []
        for text in part.column("text").to_pylist():
            text = text or ""
            known = known_formats(text)
            near = [*known, *((a, b, None) for a, b in identifier_like(text, known))]
            spans.append([{"start": a, "end": b, "kind": kind} for a, b, kind in known])
            around = contexts(text, [(a, b) for a, b, _ in near])
            strings.append([{"start": a, "end": b, "kind": kind, "value": text[a:b].lower(), "patterns": own} for (a, b, kind), own in zip(near, around)])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("row_key"), pa.array(spans, pa.list_(span)), pa.array(strings, pa.list_(string))],
            ["doc_id", "row_key", "base", "strings"],
        )


def trusted_patterns(strings: DataFrame) -> DataFrame:
    """(pattern, kind) found trustworthy, from (pattern, value, kind) where kind is null if unknown.

    Known strings and trusted patterns only grow, so this ends when a round adds no pattern.
    """
    edges = strings.groupBy("pattern", "value").agg(F.min("kind").alias("kind")).checkpoint(eager=True)
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))
    known = seeds = edges.where("kind IS NOT NULL").select("value", "kind").distinct()
    before = -1
    while True:
        trusted = (
            edges.select("pattern", "value").join(known, "value").groupBy("pattern", "kind").agg(F.countDistinct("value").alias("hits"))
            .where(F.col("hits") >= SUPPORT).join(sizes, "pattern").where(F.col("hits") >= TRUST * F.col("n")).select("pattern", "kind")
        ).checkpoint(eager=True)
        if (now := trusted.count()) in (0, before):
            break
        before = now
        known = seeds.union(edges.join(trusted.withColumnRenamed("kind", "found"), "pattern").select("value", "found")).distinct()
    return trusted


def find_private_data(documents: DataFrame) -> DataFrame:
    """(row_key, doc_id, base, found), one row per row of ``documents``.

    ``base`` holds the spans of known formats, ``found`` those discovered by
    context, each with start, end (code points, end exclusive) and kind.  A
    null or empty text has none.  ``row_key`` is a hash of doc_id and text.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    checkpoint_root(documents.sparkSession)
    rows = written(keyed.mapInArrow(_scan, f"doc_id long, row_key long, base {_SPAN}, strings {_STRING}"), "private_data/rows")
    strings = rows.where(F.size("strings") > 0).select("row_key", F.inline("strings"))
    trusted = trusted_patterns(strings.select(F.explode("patterns").alias("pattern"), "value", "kind"))
    found = (
        strings.where("kind IS NULL").select("row_key", "start", "end", F.explode("patterns").alias("pattern")).join(trusted, "pattern")
        .groupBy("row_key", "start", "end").agg(F.min("kind").alias("kind"))
        .groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("found"))
    )
    return rows.select("row_key", "doc_id", "base").join(found, "row_key", "left").withColumn("found", F.coalesce("found", F.array().cast(_SPAN)))


def _joined(spans):
    rank = lambda x: F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]).cast("int")
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), rank(x).alias("rank"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind in angle brackets."""
    spans = find_private_data(documents).select("row_key", F.concat("base", "found").alias("spans")).where(F.size("spans") > 0).dropDuplicates(["row_key"])
    key, own = free_name(documents, "_private_row_key"), free_name(documents, "_private_spans")
    joined = documents.withColumn(key, F.xxhash64("doc_id", "text")).join(spans.withColumnsRenamed({"row_key": key, "spans": own}), key, "left")

    @F.pandas_udf("string")
    def cover(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cover(text, own) if own is not None else text for text, own in zip(texts, spans)], dtype=object)

    text = F.when(F.col(own).isNull(), F.col("text")).otherwise(cover("text", own))
    return joined.withColumn("text", text).select(documents.columns)


def _cover(text: str, spans) -> str:
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out += [text[at : span["start"]], f"<{span['kind']}>"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = find_private_data(spark.read.parquet(f"{folder}/documents.parquet"))
    number = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, KINDS), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.concat("base", "found")).alias("spans")
    )
