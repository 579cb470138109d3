"""Preparing a text corpus for training, stage by stage.

Each stage takes the documents that the one before kept and returns them with
the columns of ``documents``; the last turns them into token ids.  ``run``
writes every stage's rows as a table in the shared working folder and reads
them again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.byte_pairs import default_ranks, encode_and_decode
from marketlens.llm.decontaminate import remove_contaminated
from marketlens.llm.near_duplicates import keep_one_of_each
from marketlens.llm.private_data import redact
from marketlens.llm.quality import learn_quality, quality_scores
from marketlens.llm.tables import written

#: Documents scored lower are rejected.
LEAST_QUALITY = 0.3


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model, learned from the labelled ones, scores low."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_scores(docs, model).where(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def cover_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them: doc_id, ids, n_tokens, n_bytes."""
    return encode_and_decode(docs, default_ranks()).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.octet_length("decoded").cast("long").alias("n_bytes")
    )


STAGES = [
    ("quality", reject_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("private_data", cover_private_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus/{name}")
    return docs
