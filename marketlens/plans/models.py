"""Learned models: review risk, late delivery, delivery days, text sentiment,
customer segments and category revenue forecasts.

Examples and features are assembled with DataFrame joins and aggregations;
models are Spark ML estimators (gradient-boosted trees, logistic
regression, k-means), so training and scoring run on the executors.  The
hold-out set is every order whose id starts with 0, 1 or 2; training uses
the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import MICROS_PER_DAY, duration_micros
from marketlens.operators.cleaning import clean_table, coerce_timestamps, dedupe_table, impute_median
from marketlens.operators.current_state import latest_snapshots
from marketlens.operators.quantiles import scalars
from marketlens.plans.common import categories, cleaned, gross, is_delivered, is_live, month_of
from marketlens.plans.delivery import haversine_km
from marketlens.sources.catalog import write_tables
from marketlens.sources.tables import raw_table

PURCHASE = "order_purchase_timestamp"
ARRIVAL = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"


def is_holdout(order_id: Column | str = "order_id") -> Column:
    c = F.col(order_id) if isinstance(order_id, str) else order_id
    return F.substring(c, 1, 1).isin("0", "1", "2")


def _days(start: str, end: str) -> Column:
    return duration_micros(F.col(start), F.col(end)) / F.lit(float(MICROS_PER_DAY))


def purchase_features(orders: DataFrame, lines: DataFrame, products: DataFrame, sellers: DataFrame,
                      buyers: DataFrame, zips: DataFrame | None = None, asked: DataFrame | None = None) -> DataFrame:
    """One row per order with facts known when it was placed, or one per row of ``asked`` that has an order.

    Order rows are reduced to each order's most advanced snapshot; item
    rows are summed per order; the seller side uses the order's seller with
    the most items; areas come from zip centres when ``zips`` is given.

    Distinct products and sellers are counted in separate groupings, as two
    distinct counts in one would copy every item row for each of them.
    Rows of ``asked`` meet their order while orders are still dealt by
    ``order_id``; joined to the finished features, all of these would be
    shuffled once more.
    """
    current = latest_snapshots(orders)
    if asked is not None:
        current = asked.join(current, "order_id")
    line_facts = lines.select("order_id", "product_id", "price", "freight_value").join(
        products.select("product_id", *SIZES), "product_id", "left"
    )
    per_order = line_facts.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("product_id").alias("n_products"),
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        F.sum("product_weight_g").alias("weight_sum"),
        F.sum(F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume_sum"),
    )
    main_seller = (
        lines.groupBy("order_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("_k"))
        .groupBy("order_id")
        .agg(F.count("seller_id").alias("n_sellers"), F.max(F.struct("_k", "seller_id")).alias("_m"))
        .select("order_id", "n_sellers", F.col("_m.seller_id").alias("seller_id"))
    )
    feats = (
        current.join(per_order, "order_id", "left")
        .join(main_seller, "order_id", "left")
        .join(sellers.select("seller_id", "seller_state", "seller_zip_code_prefix"), "seller_id", "left")
        .join(buyers.select("customer_id", "customer_state", "customer_zip_code_prefix"), "customer_id", "left")
    )
    feats = feats.withColumns(
        {
            "est_days": _days(PURCHASE, ESTIMATE),
            "purchase_month": F.month(PURCHASE).cast("double"),
            "purchase_dow": F.dayofweek(PURCHASE).cast("double"),
            "purchase_hour": F.hour(PURCHASE).cast("double"),
            "freight_ratio": F.try_divide(F.col("freight_sum"), F.col("price_sum")),
            "same_state": (F.col("seller_state") == F.col("customer_state")).cast("double"),
            "purchase_day": (F.unix_date(F.to_date(PURCHASE))).cast("double"),
            "lane": F.concat_ws(">", F.coalesce("seller_state", F.lit("?")), F.coalesce("customer_state", F.lit("?"))),
        }
    )
    if zips is not None:
        # Stored, the centres are averaged once, and Spark knows that they are small before it shuffles orders to join them.
        centre = _stored(zips.select(F.col("geolocation_zip_code_prefix").alias("_zip"), F.col("geolocation_lat").alias("_lat"), F.col("geolocation_lng").alias("_lng")), "centres")
        b = centre.select(F.col("_zip").alias("customer_zip_code_prefix"), F.col("_lat").alias("b_lat"), F.col("_lng").alias("b_lng"))
        s = centre.select(F.col("_zip").alias("seller_zip_code_prefix"), F.col("_lat").alias("s_lat"), F.col("_lng").alias("s_lng"))
        feats = feats.join(b, "customer_zip_code_prefix", "left").join(s, "seller_zip_code_prefix", "left")
        feats = feats.withColumn("distance_km", haversine_km(F.col("b_lat"), F.col("b_lng"), F.col("s_lat"), F.col("s_lng")))
    return feats


NUMERIC = ["n_lines", "n_products", "n_sellers", "price_sum", "freight_sum", "weight_sum", "volume_sum",
           "est_days", "purchase_month", "purchase_dow", "purchase_hour", "freight_ratio", "same_state", "purchase_day"]
STATES = ["customer_state", "seller_state"]
SIZES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def _fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna(0.0, subset=cols).fillna("unknown", subset=STATES)


def _known_outcomes(examples: DataFrame, key: Column) -> DataFrame:
    """(key, bought, s, n): sum and number of the training labels known before each day of purchase.

    Labels are summed per key and day first, so a running sum sees one row
    for each day of a key, however many orders it has.
    """
    arrived = examples.where(~is_holdout()).groupBy(key.alias("key"), F.to_date(ARRIVAL).alias("bought")).agg(
        F.sum("label").alias("s"), F.count(F.lit(1)).alias("n")
    )
    asked = examples.select(key.alias("key"), "bought", F.lit(0.0).alias("s"), F.lit(0).alias("n")).distinct()
    earlier = Window.partitionBy("key").orderBy("bought").rowsBetween(Window.unboundedPreceding, -1)
    return (
        arrived.unionByName(asked).where("key IS NOT NULL AND bought IS NOT NULL")
        .groupBy("key", "bought").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        .select("key", "bought", F.sum("s").over(earlier).alias("s"), F.sum("n").over(earlier).alias("n"))
    )


def add_track_records(examples: DataFrame, cols: list[str], prior_weight: float = 20.0) -> tuple[DataFrame, list[str]]:
    """Add, per key column, the smoothed mean label of its key's earlier orders.

    Only training orders that arrived on a day before the purchase count, as
    no other outcome was known then.  Means shrink toward that of all such
    orders with ``prior_weight`` pseudo-rows.  Returns the widened examples
    and the new columns.
    """
    examples = examples.withColumn("bought", F.to_date(PURCHASE))
    # Stored, records of few keys are known to be small, and examples are not shuffled to join them.
    records = write_tables(
        examples.sparkSession,
        {"track_all": _known_outcomes(examples, F.lit("all")), **{f"track_{c}": _known_outcomes(examples, F.col(c)) for c in cols}},
        "models",
    )
    usual = records["track_all"].select("bought", F.coalesce(F.try_divide("s", "n"), F.lit(0.0)).alias("track_all"))
    out = examples.join(usual, "bought", "left").fillna(0.0, subset=["track_all"])
    for c in cols:
        known = records[f"track_{c}"].withColumnRenamed("key", c)
        s, n = (F.coalesce(x, F.lit(0)) for x in ("s", "n"))
        out = (
            out.join(known, [c, "bought"], "left")
            .withColumn(f"track_{c}", (s + F.lit(prior_weight) * F.col("track_all")) / (n + F.lit(prior_weight)))
            .drop("s", "n")
        )
    return out.drop("bought"), ["track_all", *(f"track_{c}" for c in cols)]


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the session's shared folder and read back."""
    return write_tables(rows.sparkSession, {name: rows}, "models")[name]


def feature_points(examples: DataFrame, numeric: list[str], keys: list[str], track: list[str] | None = None) -> DataFrame:
    """Stored (keys, label, features) rows of all examples, in about as many partitions as the session has cores.

    Every level of every tree is a pass over the training rows.  Stored, they
    come without the joins that made them, and in few partitions a pass costs
    what its rows cost rather than what starting its tasks does.
    """
    used = dict.fromkeys([*keys, "order_id", "label", *numeric, *STATES, *([PURCHASE, ARRIVAL, *track] if track else [])])
    examples = _stored(_fill(examples, numeric).select(*used), "examples")
    indexer = StringIndexer(inputCols=STATES, outputCols=[f"{c}_ix" for c in STATES], handleInvalid="keep")
    states = indexer.fit(examples.where(~is_holdout()))
    if track:
        examples, extra = add_track_records(examples, track)
        numeric = numeric + extra
    assembler = VectorAssembler(inputCols=numeric + indexer.getOutputCols(), outputCol="features", handleInvalid="keep")
    points = assembler.transform(states.transform(examples)).select(*keys, "label", "features")
    return _stored(points.repartition(points.sparkSession.sparkContext.defaultParallelism), "points")


def _train_and_score(examples: DataFrame, numeric: list[str], estimator, keys: list[str], out: str,
                     regression: bool = False, track: list[str] | None = None) -> DataFrame:
    points = feature_points(examples, numeric, keys, track)
    scored = estimator.fit(points.where(~is_holdout())).transform(points.where(is_holdout()))
    value = F.col("prediction") if regression else vector_to_array("probability")[1]
    return scored.select(*keys, value.cast("double").alias(out))


def negative_review_classifier(orders, lines, reviews_raw, products, sellers, buyers) -> DataFrame:
    """p_negative for hold-out reviews: chance that the score is 1 or 2.

    Features add the delivery outcome to the purchase facts: whether and
    how late the order arrived, and its status.
    """
    reviews = (
        reviews_raw.select("review_id", "order_id", "review_score")
        .where(F.col("review_score").isNotNull())
        .dropDuplicates(["review_id", "order_id"])
    )
    examples = purchase_features(orders, lines, products, sellers, buyers, asked=reviews).withColumns(
        {
            "label": (F.col("review_score") <= 2).cast("double"),
            "delivered": is_delivered().cast("double"),
            "arrived": F.col(ARRIVAL).isNotNull().cast("double"),
            "days_late": _days(ESTIMATE, ARRIVAL),
            "actual_days": _days(PURCHASE, ARRIVAL),
            "live": is_live().cast("double"),
        }
    )
    numeric = NUMERIC + ["delivered", "arrived", "days_late", "actual_days", "live"]
    gbt = GBTClassifier(maxIter=60, maxDepth=4, stepSize=0.1, seed=7, maxBins=64)
    return _train_and_score(examples, numeric, gbt, ["review_id", "order_id"], "p_negative")


def late_delivery_classifier(orders, lines, products, sellers, buyers, zips=None) -> DataFrame:
    """p_late for hold-out delivered orders from facts known at purchase."""
    arrived = orders.where(is_delivered() & F.col(ARRIVAL).isNotNull())
    numeric = NUMERIC + (["distance_km"] if zips is not None else [])
    examples = purchase_features(arrived, lines, products, sellers, buyers, zips).withColumn(
        "label", F.coalesce(F.col(ARRIVAL) > F.col(ESTIMATE), F.lit(False)).cast("double")
    )
    gbt = GBTClassifier(maxIter=60, maxDepth=4, stepSize=0.1, seed=7, maxBins=64)
    return _train_and_score(examples, numeric, gbt, ["order_id"], "p_late", track=["seller_id", "lane", "customer_zip_code_prefix"])


def delivery_days_regression(orders, lines, products, sellers, buyers, zips) -> DataFrame:
    """predicted_days for hold-out delivered orders (purchase to arrival)."""
    arrived = orders.where(is_delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull())
    numeric = NUMERIC + ["distance_km", "b_lat", "b_lng", "s_lat", "s_lng"]
    examples = purchase_features(arrived, lines, products, sellers, buyers, zips).withColumn("label", _days(PURCHASE, ARRIVAL))
    gbt = GBTRegressor(maxIter=80, maxDepth=5, stepSize=0.1, seed=7, maxBins=64, lossType="absolute")
    return _train_and_score(examples, numeric, gbt, ["order_id"], "predicted_days", regression=True,
                            track=["seller_id", "lane", "customer_zip_code_prefix"])


def normalized_text(c: Column | str) -> Column:
    """Lower case, single spaces, no surrounding quotes or blanks."""
    col = F.col(c) if isinstance(c, str) else c
    t = F.lower(col)
    t = F.regexp_replace(t, r"\s+", " ")
    t = F.regexp_replace(t, r"^[\s\"'“”]+|[\s\"'“”]+$", "")
    return t


def review_text_sentiment(reviews_raw: DataFrame) -> DataFrame:
    """p_negative for hold-out reviews from the comment message alone.

    Words and word pairs of the normalised text are hashed into a sparse
    TF-IDF vector and scored with logistic regression.
    """
    examples = (
        reviews_raw.select("review_id", "order_id", "review_score", "review_comment_message")
        .where(F.col("review_comment_message").isNotNull() & F.col("review_score").isNotNull())
        .dropDuplicates(["review_id", "order_id"])
        .withColumn("text", normalized_text("review_comment_message"))
        .withColumn("label", (F.col("review_score") <= 2).cast("double"))
        .cache()
    )
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(maxIter=25, regParam=0.02, elasticNetParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(examples.where(~is_holdout()))
    scored = model.transform(examples.where(is_holdout()))
    return scored.select("review_id", "order_id", vector_to_array("probability")[1].alias("p_negative"))


def customer_segments_kmeans(orders, lines, buyers, k: int = 5, seed: int = 11) -> DataFrame:
    """Five behaviour segments of persons from recency, frequency and monetary value.

    Measures cover delivered orders; recency is days before the newest
    purchase in the data.  Log-scaled, standardised features feed k-means.
    """
    per_order = (
        orders.where(is_delivered())
        .select("order_id", "customer_id", PURCHASE)
        .join(lines.select("order_id", "price", "freight_value"), "order_id")
        .groupBy("order_id", "customer_id")
        .agg(F.sum(gross()).cast("double").alias("g"), F.max(PURCHASE).alias("ts"))
    )
    people = (
        per_order.join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.max("ts").alias("last"), F.count_distinct("order_id").alias("frequency"), F.sum("g").alias("monetary"))
    )
    newest = people.agg(F.max("last")).scalar()
    people = people.withColumn(
        "recency_days", duration_micros(F.col("last"), newest) / F.lit(float(MICROS_PER_DAY))
    ).withColumns({"_r": F.log1p("recency_days"), "_f": F.log1p("frequency"), "_m": F.log1p("monetary")})
    people = people.fillna(0.0, subset=["_r", "_f", "_m"]).cache()
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipe.fit(people)
    return model.transform(people).select(
        "customer_unique_id", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency",
        F.round("monetary", 2).alias("monetary"),
    )


def category_revenue_forecast(orders, lines, cats, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of gross revenue per category from a linear trend.

    Each category's monthly live gross revenue is fitted by least squares
    against the month number (closed form from five sums per category);
    categories with one month of history forecast that month's level.
    Forecasts start after the newest month in the data and are not negative.
    """
    monthly = (
        orders.where(is_live() & F.col(PURCHASE).isNotNull())
        .select("order_id", F.trunc(F.to_date(PURCHASE), "month").alias("m"))
        .join(lines.select("order_id", "product_id", "price", "freight_value"), "order_id")
        .join(cats, "product_id")
        .groupBy("category", "m")
        .agg(F.sum(gross()).cast("double").alias("y"))
    )
    origin = scalars(monthly.agg(F.min("m").alias("m0"), F.max("m").alias("m1")))
    m0, m1 = origin["m0"], origin["m1"]
    fit = (
        monthly.withColumn("t", F.months_between("m", m0).cast("double"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).cast("double").alias("n"),
            F.sum("t").alias("st"),
            F.sum("y").alias("sy"),
            F.sum(F.col("t") * F.col("t")).alias("stt"),
            F.sum(F.col("t") * F.col("y")).alias("sty"),
        )
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    last_t = F.months_between(m1, m0)
    return (
        fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "category",
            F.date_format(F.add_months(m1, F.col("step")), "yyyy-MM").alias("month"),
            "step",
            F.round(F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * (last_t + F.col("step"))), 2).alias("forecast_revenue"),
        )
        .orderBy("category", "step")
    )


# ---- jobs over a raw folder -------------------------------------------------


def _order_tables(spark, folder):
    """Parsed orders and the cleaned tables around them.

    Orders keep their repeat rows: features take each order's most advanced
    snapshot, which copies do not change.  Only the measures that features
    read are filled.
    """
    orders = coerce_timestamps(raw_table(spark, folder, "order_headers"))
    lines, products, sellers, buyers = cleaned(spark, folder, "order_lines", "catalog_products", "merchants", "buyers")
    return orders, lines, impute_median(products, SIZES), sellers, buyers


def negative_review_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines, products, sellers, buyers = _order_tables(spark, folder)
    reviews = dedupe_table("order_reviews", raw_table(spark, folder, "order_reviews"))
    return negative_review_classifier(orders, lines, reviews, products, sellers, buyers)


def late_delivery_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines, products, sellers, buyers = _order_tables(spark, folder)
    (zips,) = cleaned(spark, folder, "zip_locations")
    return late_delivery_classifier(orders, lines, products, sellers, buyers, zips)


def delivery_days_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines, products, sellers, buyers = _order_tables(spark, folder)
    (zips,) = cleaned(spark, folder, "zip_locations")
    return delivery_days_regression(orders, lines, products, sellers, buyers, zips)


def review_text_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_text_sentiment(dedupe_table("order_reviews", raw_table(spark, folder, "order_reviews")))


def customer_segments_kmeans_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_segments_kmeans(*cleaned(spark, folder, "order_headers", "order_lines", "buyers"))


def category_revenue_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines, products, names = cleaned(spark, folder, "order_headers", "order_lines", "catalog_products", "category_names")
    return category_revenue_forecast(orders, lines, categories(products, names))


__all__ = ["clean_table", "month_of"]
