"""Values come back as they stand in the input."""

import os

from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_datetime_text
from marketlens.operators.graph import connected_components
from marketlens.plans.approx import sampled_review_audit_job
from marketlens.sources.csv import infer_types
from marketlens.sources.tables import raw_table


def test_audited_reviews_exist_in_the_raw_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sample = sampled_review_audit_job(spark, folder)
    raw = raw_table(spark, folder, "order_reviews").select(sample.columns)
    found = {tuple(r) for r in sample.collect()}
    assert found and found <= {tuple(r) for r in raw.collect()}


def test_codes_stay_text_and_line_ends_are_no_dates(spark):
    codes = spark.createDataFrame([("1d", "1.5", "7"), ("2f", "-2e3", "8")], "a string, b string, c string")
    assert [kind for _, kind in infer_types(codes).dtypes] == ["string", "double", "bigint"]
    dates = spark.createDataFrame([("2022-01-02 03:04:05",), ("2022-01-02 03:04:05\n",)], "t string")
    assert dates.where(parse_datetime_text("t").isNotNull()).count() == 1


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(150).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    parts = connected_components(chain)
    assert parts.count() == 151 and [r.component for r in parts.select("component").distinct().collect()] == [0]
