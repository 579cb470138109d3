"""Labelled training rows: which documents may teach a model, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the fifth of documents that no model may learn from, chosen by a checksum of doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of about ``max_rows`` labelled documents outside the held-out fifth.

    All of them are taken when there are no more than that.  Rows are chosen
    by a hash of doc_id.  A document labelled several times counts once, with
    its largest label; null labels and ids are passed over.
    """
    known = (
        labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < int(share * 1_000_000))
    return documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
