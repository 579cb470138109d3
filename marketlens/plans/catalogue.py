"""Catalogue reports: categories, reviews by category, freight burden, product pairs.

Item rows are pre-aggregated per product before the product lookup, so a
product holding a few percent of all rows meets the join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import cents, mean_money, money, percent, percent_money, rounded_ratio
from marketlens.plans.common import categories, cleaned, gross, is_live, lookup_join
from marketlens.session import checkpoint_root


def product_sales(lines: DataFrame) -> DataFrame:
    """Per product: item rows, non-NULL item ids, exact price and freight sums, distinct orders."""
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("order_item_id").alias("n_item_ids"),
        F.sum(money("price")).alias("price_sum"),
        F.count("price").alias("n_price"),
        F.sum(money("freight_value")).alias("freight_sum"),
        F.count("freight_value").alias("n_freight"),
    )


def category_sales(lines: DataFrame, cats: DataFrame) -> DataFrame:
    """Per category: the product_sales sums, after an inner join to products."""
    return (
        product_sales(lines)
        .join(cats, "product_id")
        .groupBy("category")
        .agg(*[F.sum(c).alias(c) for c in ("n_lines", "n_item_ids", "price_sum", "n_price", "freight_sum", "n_freight")])
    )


def top_categories(lines: DataFrame, cats: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` categories by item revenue (freight excluded); no status filter."""
    order = [F.col("price_sum").desc(), F.col("category").asc()]
    return (
        category_sales(lines, cats)
        .orderBy(*order)
        .limit(n)
        .select(
            "category",
            F.col("n_item_ids").alias("items_sold"),
            F.col("price_sum").cast("double").alias("revenue"),
            mean_money(F.col("price_sum"), F.col("n_price")).alias("avg_price"),
            mean_money(F.col("freight_sum"), F.col("n_freight")).alias("avg_freight"),
            "price_sum",
        )
        .orderBy(*order)
        .drop("price_sum")
    )


def review_by_category(
    lines: DataFrame, cats: DataFrame, orders: DataFrame, reviews: DataFrame, more_than: int = 100, n: int = 20
) -> DataFrame:
    """Review score breakdown per category with more than ``more_than`` joined rows.

    A review counts once per item row of its order and per order row; NULL
    scores stay in the percentage denominators.
    """
    joined = (
        lines.select("order_id", "product_id")
        .join(orders.select("order_id"), "order_id")
        .join(reviews.select("order_id", "review_score"), "order_id")
    )
    s = F.col("review_score")
    per_product = joined.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(s).alias("score_sum"),
        F.count(s).alias("score_n"),
        F.count_if(s == 5).alias("n5"),
        F.count_if(s >= 4).alias("npos"),
        F.count_if(s <= 2).alias("nneg"),
    )
    per_cat = (
        per_product.join(cats, "product_id")
        .groupBy("category")
        .agg(*[F.sum(c).alias(c) for c in ("rows", "score_sum", "score_n", "n5", "npos", "nneg")])
        .where(F.col("rows") > more_than)
        .select(
            "category",
            F.col("rows").alias("review_count"),
            rounded_ratio(F.col("score_sum"), F.col("score_n"), 2).alias("avg_score"),
            percent(F.col("n5"), F.col("rows"), 1).alias("pct_5star"),
            percent(F.col("npos"), F.col("rows"), 1).alias("pct_positive"),
            percent(F.col("nneg"), F.col("rows"), 1).alias("pct_negative"),
        )
    )
    order = [F.col("avg_score").desc_nulls_last(), F.col("category").asc()]
    return per_cat.orderBy(*order).limit(n)


def freight_burden(lines: DataFrame, cats: DataFrame, more_than: int = 30, n: int = 15) -> DataFrame:
    """Categories with more than ``more_than`` item rows ranked by freight share of revenue.

    The rank uses the unrounded ratio (as a ratio of whole cents, so equal
    ratios tie exactly); the output sorts by the rounded percentage.
    """
    c = category_sales(lines, cats).where(F.col("n_lines") > more_than)
    ratio = F.when(F.col("price_sum") != 0, cents(F.col("freight_sum")).cast("double") / cents(F.col("price_sum")).cast("double"))
    ranked = c.withColumn("_ratio", ratio).withColumn(
        "freight_burden_rank", F.rank().over(Window.orderBy(F.col("_ratio").desc_nulls_last())).cast("long")
    )
    out = ranked.select(
        "category",
        F.col("n_item_ids").alias("items_sold"),
        F.col("price_sum").cast("double").alias("total_revenue"),
        F.col("freight_sum").cast("double").alias("total_freight"),
        percent_money(F.col("freight_sum"), F.col("price_sum"), 2).alias("freight_pct"),
        "freight_burden_rank",
    )
    order = [F.col("freight_pct").desc_nulls_last(), "freight_burden_rank", "category"]
    return out.orderBy(*order).limit(n)


def category_item_counts(lines: DataFrame, products: DataFrame, names: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` English category names by item rows; untranslated categories drop out."""
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    from marketlens.plans.common import lookup_join

    per_cat = (
        lookup_join(
            per_product.join(products.select("product_id", "product_category_name"), "product_id"),
            names,
            "product_category_name",
        )
        .groupBy(F.col("product_category_name_english").alias("category"))
        .agg(F.sum("n").alias("n"))
    )
    return per_cat.orderBy(F.col("n").desc(), F.col("category").asc()).limit(n)


def category_scorecard(lines: DataFrame, cats: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every category with lines: sales, freight share and mean review score.

    The score averages distinct (review_id, order_id) rows of the category's
    distinct orders, so an order with several lines of one category counts
    its reviews once.
    """
    line_cats = lines.select("order_id", "product_id", "price", "freight_value", "order_item_id").join(cats, "product_id")
    sales = line_cats.groupBy("category").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(money("price")).alias("revenue"),
        F.sum(money("freight_value")).alias("freight"),
    )
    order_scores = (
        reviews.select("review_id", "order_id", "review_score")
        .dropDuplicates(["review_id", "order_id"])
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n"))
    )
    scores = (
        line_cats.select("category", "order_id")
        .distinct()
        .join(order_scores, "order_id")
        .groupBy("category")
        .agg(F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"))
    )
    return (
        sales.join(scores, "category", "left")
        .select(
            "category",
            "items_sold",
            "orders",
            F.col("revenue").cast("double").alias("revenue"),
            F.col("freight").cast("double").alias("freight"),
            percent_money(F.col("freight"), F.col("revenue"), 2).alias("freight_pct"),
            rounded_ratio(F.col("score_sum"), F.col("score_n"), 2).alias("avg_score"),
        )
        .orderBy("category")
    )


def top_products_per_category(lines: DataFrame, cats: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products by revenue within each category.

    A per-category window with a rank filter lets Spark keep only the top
    rows of each partition before the window's shuffle.
    """
    per_product = lines.groupBy("product_id").agg(
        F.sum(money("price")).alias("revenue"), F.count(F.lit(1)).alias("units")
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        per_product.join(cats, "product_id")
        .withColumn("product_rank", F.row_number().over(w))
        .where(F.col("product_rank") <= n)
        .select(
            "category",
            F.col("product_rank").cast("int").alias("product_rank"),
            "product_id",
            "units",
            F.col("revenue").cast("double").alias("revenue"),
        )
        .orderBy("category", "product_rank")
    )


def co_purchase_pairs(lines: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` product pairs most often bought together, counted as item-row pairs.

    Item rows are first counted per (order, product); a pair (a, b) with
    a < b in one order then adds count_a * count_b.  This equals the plain
    self-join of item rows while joining only distinct products per order.
    The self-join is an equi-join on order_id; should one order hold a very
    large basket, adaptive execution splits that skewed join partition
    across tasks.
    """
    counted = lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("k"))
    a = counted.select("order_id", F.col("product_id").alias("product_a"), F.col("k").alias("ka"))
    b = counted.select("order_id", F.col("product_id").alias("product_b"), F.col("k").alias("kb"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum(F.col("ka") * F.col("kb")).alias("co_purchase_count"))
    )
    return pairs.orderBy(F.col("co_purchase_count").desc(), "product_a", "product_b").limit(n)


def category_seasonality_index(orders: DataFrame, lines: DataFrame, cats: DataFrame) -> DataFrame:
    """Each category's revenue per calendar month against its mean month.

    Live gross revenue is pooled over years by month of purchase; the index
    is ``100 * month revenue / (category revenue / 12)``, so 100 is an
    average month and a category selling evenly all year scores 100 in every
    month.  Months without sales have no row.  Item rows are summed per
    (product, month) before the category lookup; the per-category total is a
    window over at most twelve rows per category.
    """
    live = orders.where(is_live() & F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.month("order_purchase_timestamp").alias("month_of_year")
    )
    per_product = (
        live.join(lines.select("order_id", "product_id", "price", "freight_value"), "order_id")
        .groupBy("product_id", "month_of_year")
        .agg(F.sum(gross()).alias("revenue"))
    )
    per_cat = (
        per_product.join(cats, "product_id")
        .groupBy("category", "month_of_year")
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    yearly = F.sum("revenue").over(Window.partitionBy("category"))
    return per_cat.select(
        "category",
        "month_of_year",
        F.col("revenue").cast("double").alias("revenue"),
        rounded_ratio(cents(F.col("revenue")) * F.lit(1200), cents(yearly), 2).alias("seasonality_index"),
    ).orderBy("category", "month_of_year")


def local_supply_gaps(orders: DataFrame, lines: DataFrame, buyers: DataFrame, sellers: DataFrame, cats: DataFrame) -> DataFrame:
    """What each customer state buys per category, how much of it from sellers of the same state, and how many those are.

    A line counts once for each customer of its order.  ``local_sellers``
    counts sellers located in the state that sold the category to anyone.
    Item rows are summed per order, seller and category before they meet the buyers.
    """
    checkpoint_root(lines.sparkSession)
    sold = (
        lookup_join(lines.select("order_id", "seller_id", "product_id", "price"), cats, "product_id")
        .groupBy("order_id", "seller_id", "category").agg(F.count(F.lit(1)).alias("items"), F.sum(money("price")).alias("revenue"))
    )
    sold = lookup_join(sold, sellers.select("seller_id", "seller_state"), "seller_id")
    bought = orders.select("order_id", "customer_id").distinct().join(buyers.select("customer_id", "customer_state"), "customer_id")
    flows = sold.join(bought, "order_id").groupBy("customer_state", "category", "seller_state", "seller_id").agg(
        F.sum("items").alias("items"), F.sum("revenue").alias("revenue")
    ).checkpoint()
    local = flows.groupBy(F.col("seller_state").alias("customer_state"), "category").agg(F.count_distinct("seller_id").alias("local_sellers"))
    own = F.when(F.col("seller_state") == F.col("customer_state"), F.col("items")).otherwise(0)
    return (
        flows.groupBy("customer_state", "category").agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"), F.sum(own).alias("local"))
        .join(local, ["customer_state", "category"], "left")
        .select(
            "customer_state", "category", "items", F.col("revenue").cast("double").alias("revenue"),
            rounded_ratio(F.col("local") * F.lit(100), F.col("items"), 2).alias("local_pct"), F.coalesce("local_sellers", F.lit(0)).cast("long").alias("local_sellers"),
        )
        .orderBy("customer_state", "category")
    )


# ---- jobs over a raw folder -------------------------------------------------


def _lines_and_categories(spark: SparkSession, folder: str):
    lines, products, names = cleaned(spark, folder, "order_lines", "catalog_products", "category_names")
    return lines, categories(products, names)


def top_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_categories(*_lines_and_categories(spark, folder))


def review_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    lines, cats = _lines_and_categories(spark, folder)
    orders, reviews = cleaned(spark, folder, "order_headers", "order_reviews")
    return review_by_category(lines, cats, orders, reviews)


def freight_burden_job(spark: SparkSession, folder: str) -> DataFrame:
    return freight_burden(*_lines_and_categories(spark, folder))


def top_categories_by_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_item_counts(*cleaned(spark, folder, "order_lines", "catalog_products", "category_names"))


def category_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    lines, cats = _lines_and_categories(spark, folder)
    (reviews,) = cleaned(spark, folder, "order_reviews")
    return category_scorecard(lines, cats, reviews)


def top_products_per_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_per_category(*_lines_and_categories(spark, folder))


def co_purchase_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return co_purchase_pairs(*cleaned(spark, folder, "order_lines"))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Orders per (item rows, distinct products) in the basket."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("product_id").alias("n_products")
    )
    return per_order.groupBy("n_lines", "n_products").agg(F.count(F.lit(1)).alias("n_orders")).orderBy("n_lines", "n_products")


def basket_size_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return basket_size_distribution(*cleaned(spark, folder, "order_lines"))


def category_seasonality_index_job(spark: SparkSession, folder: str) -> DataFrame:
    lines, cats = _lines_and_categories(spark, folder)
    (orders,) = cleaned(spark, folder, "order_headers")
    return category_seasonality_index(orders, lines, cats)


def local_supply_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    lines, cats = _lines_and_categories(spark, folder)
    orders, buyers, sellers = cleaned(spark, folder, "order_headers", "buyers", "merchants")
    return local_supply_gaps(orders, lines, buyers, sellers, cats)
