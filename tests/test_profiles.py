"""Profiles, fills and the price cap on rows counted by hand."""

from marketlens.operators.cleaning import fill_review_text
from marketlens.operators.profiling import profile_missing, profile_shape
from marketlens.plans.explore import price_clip
from tests.helpers import line, table


def test_shape_and_missing_cells(spark):
    tables = {
        "b": spark.createDataFrame([(1, None, float("nan")), (1, "x", 2.0), (None, None, None)], "k int, s string, d double"),
        "a": spark.createDataFrame([(1,), (1,)], "k int"),
    }
    assert [tuple(r) for r in profile_shape(tables).collect()] == [("a", 2, 1), ("b", 3, 3)]
    assert [tuple(r) for r in profile_missing(tables).collect()] == [("b", "d", 2), ("b", "k", 1), ("b", "s", 2)]


def test_missing_review_text_is_filled(spark):
    # Made-up reviews.
    times = ("2022-01-01 00:00:00", "2022-01-02 00:00:00")
    reviews = table(spark, "order_reviews", [("r1", "o1", 5, None, None, *times), ("r2", "o2", 1, "Bad", "", *times)])
    found = fill_review_text(reviews).select("review_comment_title", "review_comment_message").collect()
    assert [tuple(r) for r in found] == [("No Title", "No Comment"), ("Bad", "")]


def test_prices_are_capped_at_their_quantile(spark):
    lines = table(spark, "order_lines", [line(f"o{i}", 1, price=float(i)) for i in range(1, 6)])
    assert sorted(r.price for r in price_clip(lines, 0.5).collect()) == [1.0, 2.0, 3.0, 3.0, 3.0]
    assert sorted(r.price for r in price_clip(lines, 0.875).collect()) == [1.0, 2.0, 3.0, 4.0, 4.5]
