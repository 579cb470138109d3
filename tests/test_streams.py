"""Streams over made-up feeds, each stopped after one file and started again with the next."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.session import fresh_dir
from marketlens.streaming import jobs
from tests.helpers import cleaned_table, line, order, table


@pytest.fixture
def feed(spark):
    """Runs a stream once per batch of rows, as if it were stopped in between; returns the last result."""

    def run(stream, name, batches, *lookups):
        source, out = fresh_dir(spark, "test_feed"), fresh_dir(spark, "test_stream")
        for rows in batches:
            table(spark, name, rows).coalesce(1).write.mode("append").parquet(source)
            result = stream(spark, source, *lookups, out)
        return result

    return run


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hourly_counts_keep_late_orders_apart(feed):
    first = [order("a", purchase="2022-01-01 10:05:00"), order("b", purchase="2022-01-01 10:59:59"), order("a", purchase="2022-01-01 10:05:00"),
             order("x", purchase="N/A"), order("c", purchase="2022-01-05 00:00:00")]
    second = [order("d", purchase="2022-01-01 10:30:00"), order("b", "shipped", purchase="2022-01-01 10:59:59"), order("e", purchase="2022-01-05 00:10:00")]
    found = rows(feed(jobs.hourly_order_count_stream, "order_headers", [first, second]))
    early, late = dt.datetime(2022, 1, 1, 10), dt.datetime(2022, 1, 5)
    hour = dt.timedelta(hours=1)
    assert found == [(early, early + hour, 2, 1, True), (late, late + hour, 2, 0, False)]


def test_deduplicated_orders_come_once(feed):
    first, second = [order("a"), order("a"), order("b")], [order("b"), order("c")]
    assert [r[0] for r in rows(feed(jobs.order_dedup_stream, "order_headers", [first, second]))] == ["a", "b", "c"]


def test_upsert_keeps_the_most_advanced_row(feed):
    first = [order("a", "shipped", carrier="2022-01-03 00:00:00"), order("b", "created")]
    second = [order("a", "delivered", carrier="2022-01-03 00:00:00", arrival="2022-01-06 00:00:00")]
    state = feed(jobs.order_upsert_stream, "order_headers", [first, second]).select("order_id", "order_status")
    assert rows(state) == [("a", "delivered"), ("b", "created")]


def test_alerts_hold_the_largest_delay(feed):
    first = [order("a", arrival="2022-01-21 12:00:00"), order("b", arrival="2022-01-19 00:00:00"), order("c", arrival=None)]
    second = [order("a", arrival="2022-01-23 00:00:00"), order("a", arrival="2022-01-21 12:00:00")]
    assert rows(feed(jobs.late_delivery_alert_stream, "order_headers", [first, second])) == [("a", 3.0)]


def test_review_scores_by_category(spark, feed):
    def review(key, oid, score):
        return (key, oid, score, None, None, "2022-01-01 00:00:00", "2022-01-02 00:00:00")

    categories = spark.createDataFrame([("o1", "toys"), ("o1", "garden"), ("o2", "toys")], "order_id string, category string")
    found = feed(jobs.review_score_by_category_stream, "order_reviews", [[review("r1", "o1", 5), review("r1", "o1", 5)], [review("r2", "o2", 2), review("r1", "o1", 5), review("r3", "o2", None)]], categories)
    assert rows(found.select("category", "reviews", F.col("avg_score").cast("double"))) == [("garden", 1, 5.0), ("toys", 3, 3.5)]


def test_monthly_revenue_adds_each_line_once(spark, feed):
    orders = cleaned_table(spark, "order_headers", [order("a"), order("b", purchase="2022-02-01 00:00:00"), order("c", "canceled")])
    first = [line("a", 1, price=10.0, freight=1.0), line("a", 1, price=10.0, freight=1.0), line("c", 1)]
    second = [line("a", 2, price=5.5), line("b", 1, price=2.0), line("a", 1, price=10.0, freight=1.0)]
    found = feed(jobs.monthly_revenue_stream, "order_lines", [first, second, [line("b", 2, price=1.0)]], orders)
    assert rows(found) == [("2022-01", 1, 15.5, 1.0, 16.5), ("2022-02", 1, 3.0, 0.0, 3.0)]
