"""Models checked on held-out orders; the forecast against a direct least-squares fit."""

import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from marketlens.operators.cleaning import coerce_timestamps, dedupe_table
from marketlens.plans import models
from marketlens.plans.common import categories, cleaned, gross, is_live
from marketlens.schemas import ORDER_TIMESTAMPS
from marketlens.sources.tables import raw_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _auc(pred, labels, col):
    joined = pred.join(labels, [c for c in pred.columns if c != col])
    return BinaryClassificationEvaluator(rawPredictionCol=col, labelCol="label").evaluate(joined)


def test_text_normalisation_ignores_case_spaces_and_quotes(spark):
    # Made-up review messages that differ only in case, spacing and quoting.
    df = spark.createDataFrame([('  "Ótimo   PRODUTO" ',), ("ótimo produto",), ("'ótimo\tproduto'",)], "t string")
    assert len({r[0] for r in df.select(models.normalized_text("t")).collect()}) == 1


def test_review_text_sentiment_holdout_auc(spark, folder):
    reviews = dedupe_table("order_reviews", raw_table(spark, folder, "order_reviews"))
    pred = models.review_text_sentiment(reviews)
    labels = reviews.where("review_score is not null and review_comment_message is not null").select(
        "review_id", "order_id", (F.col("review_score") <= 2).cast("double").alias("label")).distinct()
    assert pred.where("p_negative < 0 or p_negative > 1").count() == 0
    assert _auc(pred, labels, "p_negative") >= 0.75


def test_negative_review_classifier_holdout_auc(spark, folder):
    pred = models.negative_review_classifier_job(spark, folder)
    reviews = dedupe_table("order_reviews", raw_table(spark, folder, "order_reviews"))
    labels = reviews.where("review_score is not null").select(
        "review_id", "order_id", (F.col("review_score") <= 2).cast("double").alias("label")).distinct()
    assert _auc(pred, labels, "p_negative") >= 0.6
    assert pred.count() == labels.where(models.is_holdout()).select("review_id", "order_id").distinct().count()


def test_track_records_hold_only_earlier_outcomes(spark):
    # Made-up orders: bought, arrived, late or not; ids that start with 0 are held out.
    rows = [("a", "s", "2022-01-01", "2022-01-05", 1.0), ("b", "s", "2022-01-05", "2022-01-07", 0.0),
            ("c", "s", "2022-01-06", "2022-01-09", 1.0), ("0", "s", "2022-01-02", "2022-01-06", 0.0),
            ("d", "s", "2022-01-08", "2022-01-09", 1.0), ("e", None, "2022-01-10", "2022-01-11", 0.0)]
    examples = spark.createDataFrame(rows, "order_id string, seller_id string, bought_at string, arrived_at string, label double").select(
        "order_id", "seller_id", "label", F.to_timestamp_ntz("bought_at").alias(models.PURCHASE), F.to_timestamp_ntz("arrived_at").alias(models.ARRIVAL))
    found, names = models.add_track_records(examples, ["seller_id"], prior_weight=1.0)
    assert names == ["track_all", "track_seller_id"]
    got = {r.order_id: (r.track_all, r.track_seller_id) for r in found.collect()}
    assert got == {"a": (0, 0), "0": (0, 0), "b": (0, 0), "c": (1, 1), "d": (0.5, 0.5), "e": (0.75, 0.75)}


def _small_shop(spark):
    """Made-up order "a": a copied early snapshot and a later one, three items of two products and two sellers."""
    stamps = ", ".join(f"{c} string" for c in ORDER_TIMESTAMPS)
    early = ("a", "c", "shipped", "2022-01-01 10:00:00", "2022-01-01 11:00:00", None, None, "2022-01-09 10:00:00")
    late = ("a", "c", "delivered", "2022-01-01 10:00:00", "2022-01-01 11:00:00", "2022-01-02 10:00:00", "2022-01-05 10:00:00", "2022-01-09 10:00:00")
    orders = coerce_timestamps(spark.createDataFrame([early, early, late], f"order_id string, customer_id string, order_status string, {stamps}"))
    lines = spark.createDataFrame(
        [("a", "p", "s", 1.0, 0.5), ("a", "q", "s", 2.0, 0.5), ("a", "q", "t", 4.0, 0.5)],
        "order_id string, product_id string, seller_id string, price double, freight_value double")
    products = spark.createDataFrame([("p", 1.0, 1.0, 1.0, 1.0), ("q", 2.0, 1.0, 1.0, 2.0)], f"product_id string, {', '.join(f'{c} double' for c in models.SIZES)}")
    sellers = spark.createDataFrame([("s", "SP", 1), ("t", "RJ", 2)], "seller_id string, seller_state string, seller_zip_code_prefix long")
    buyers = spark.createDataFrame([("c", "SP", 2)], "customer_id string, customer_state string, customer_zip_code_prefix long")
    return orders, lines, products, sellers, buyers


def test_purchase_features_count_without_copying_item_rows(spark):
    found = models.purchase_features(*_small_shop(spark))
    (row,) = found.collect()
    assert (row.order_status, row.n_lines, row.n_products, row.n_sellers, row.seller_id) == ("delivered", 3, 2, 2, "s")
    assert (row.price_sum, row.freight_sum, row.weight_sum, row.volume_sum, row.same_state) == (7.0, 1.5, 5.0, 5.0, 1.0)
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_purchase_features_of_asked_rows(spark):
    # Made-up reviews: two of the order, one of an order that does not exist.
    reviews = spark.createDataFrame([("r1", "a", 5), ("r2", "a", 1), ("r3", "z", 1)], "review_id string, order_id string, review_score long")
    found = models.purchase_features(*_small_shop(spark), asked=reviews).collect()
    assert sorted((r.review_id, r.review_score, r.n_lines, r.customer_state) for r in found) == [("r1", 5, 3, "SP"), ("r2", 1, 3, "SP")]


def test_trees_train_on_all_rows_in_few_partitions(spark):
    seen = []

    class Watched(GBTRegressor):
        def fit(self, dataset, params=None):
            states = dataset.schema["features"].metadata["ml_attr"]["attrs"]["nominal"]
            seen.append((dataset.rdd.getNumPartitions(), dataset.count(), len(states)))
            return super().fit(dataset, params)

    # Made-up orders over many partitions; ids that start with 0, 1 or 2 are held out.
    rows = [(f"{i % 10}-{i}", float(i % 7), float(i % 7 > 3), "SP" if i % 2 else None, "RJ") for i in range(500)]
    examples = spark.createDataFrame(rows, "order_id string, x double, label double, customer_state string, seller_state string").repartition(64)
    found = models._train_and_score(examples, ["x"], Watched(maxIter=2, maxDepth=2), ["order_id"], "guess", regression=True)
    partitions, trained, states = seen[0]
    assert partitions <= spark.sparkContext.defaultParallelism and (trained, states) == (350, 2)
    assert {r.order_id: round(r.guess, 6) for r in found.collect()} == {r[0]: r[2] for r in rows if r[0][0] in "012"}


def test_delivery_days_regression_beats_median(spark, folder):
    pred = models.delivery_days_regression_job(spark, folder)
    (orders,) = cleaned(spark, folder, "order_headers")
    target = (
        orders.where("order_status = 'delivered' and order_delivered_customer_date is not null and order_purchase_timestamp is not null")
        .groupBy("order_id")
        .agg(F.max(F.timestamp_diff("MICROSECOND", "order_purchase_timestamp", "order_delivered_customer_date") / 86400e6).alias("y"))
    )
    median = target.where(~models.is_holdout()).agg(F.median("y")).first()[0]
    mae = pred.join(target, "order_id").agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("y"))).alias("m"), F.avg(F.abs(F.lit(median) - F.col("y"))).alias("b")
    ).first()
    assert mae.m <= 0.95 * mae.b


def test_segments_cover_every_buyer(spark, folder):
    seg = models.customer_segments_kmeans_job(spark, folder)
    assert seg.select("segment").distinct().count() == 5
    assert seg.count() == seg.select("customer_unique_id").distinct().count()


def test_forecast_matches_least_squares(spark, folder):
    orders, lines, products, names = cleaned(spark, folder, "order_headers", "order_lines", "catalog_products", "category_names")
    cats = categories(products, names)
    fc = models.category_revenue_forecast(orders, lines, cats)
    monthly = (
        orders.where(is_live() & F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("m"))
        .join(lines, "order_id").join(cats, "product_id")
        .groupBy("category", "m").agg(F.sum(gross()).cast("double").alias("y"))
    ).collect()
    months = sorted({r.m for r in monthly})
    first, last = months[0], months[-1]
    def index(d):
        return (d.year - first.year) * 12 + d.month - first.month
    cat = sorted({r.category for r in monthly})[0]
    pts = [(index(r.m), r.y) for r in monthly if r.category == cat]
    t, y = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts])
    slope, intercept = np.polyfit(t, y, 1)
    got = {r.step: r.forecast_revenue for r in fc.where(F.col("category") == cat).collect()}
    for step in (1, 2, 3):
        assert got[step] == pytest.approx(max(0.0, intercept + slope * (index(last) + step)), abs=0.01)
