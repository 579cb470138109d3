"""Hand-computed cases for the report and cleaning semantics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import cleaning, profiling
from marketlens.plans import catalogue, delivery, explore, people, sales
from marketlens.plans.common import categories
from tests.helpers import cleaned_table, line, order, table


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_timestamp_parsing_is_strict(spark):
    raw = table(spark, "order_headers", [
        order("a", purchase="2018-01-02 03:04:05"), order("b", purchase="bad"), order("c", purchase=""),
        order("d", purchase="2022-02-30 00:00:00"), order("e", purchase="0000-00-00 00:00:00"),
        order("f", purchase="2021-10-13T18:01:00"), order("g", purchase="N/A"),
    ])
    got = dict(rows(cleaning.coerce_timestamps(raw).select("order_id", "order_purchase_timestamp")))
    assert got == {"a": dt.datetime(2018, 1, 2, 3, 4, 5), "b": None, "c": None, "d": None, "e": None,
                   "f": dt.datetime(2021, 10, 13, 18, 1), "g": None}


def test_quarantine_keeps_bad_text_and_skips_blank(spark):
    raw = table(spark, "order_headers", [order("a", approved="not a date"), order("b", approved="  "), order("a", approved="not a date")])
    assert rows(cleaning.quarantine_bad_timestamps(raw)) == [("a", "order_approved_at", "not a date")]


def test_missing_and_duplicates_null_equals_null(spark):
    raw = table(spark, "category_names", [("x", None), ("x", None), ("x", "a")])
    prof = rows(profiling.profile_tables({"t": raw}))
    assert prof == [("t", 3, 2, 2, 1)]
    assert cleaning.drop_duplicate_rows(raw).count() == 2


def test_collapse_geolocation_first_non_null_in_order(spark):
    raw = table(spark, "zip_locations", [
        (1, -10.0, -40.0, None, "SP"), (1, -10.0, -40.0, None, "SP"), (1, -20.0, -50.0, "z", "RJ"),
        (1, -30.0, -60.0, "a", "RJ"), (None, 0.0, 0.0, "n", "XX"),
    ]).coalesce(1)
    assert rows(cleaning.collapse_geolocation(raw)) == [(1, -20.0, -50.0, "z", "SP")]


def test_median_imputation_even_count_and_all_null(spark):
    raw = table(spark, "catalog_products", [
        ("p1", "c", 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("p2", "c", 2.0, None, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("p3", None, None, None, 1.0, 1.0, 1.0, 1.0, 1.0),
    ])
    got = {r.product_id: (r.product_name_lenght, r.product_description_lenght, r.product_category_name)
           for r in cleaning.clean_products(raw).collect()}
    assert got["p3"] == (1.5, None, "unknown")


def test_payment_share_and_split(spark):
    pays = cleaned_table(spark, "order_payments", [("o1", 1, "card", 1, 30.0), ("o2", 1, "card", 1, 30.0), ("o3", 1, None, 1, 40.0)])
    assert rows(explore.payment_type_share(pays)) == [("card", 2, 100.0)]
    split = {r.payment_type: (r.pct_of_txns, r.pct_of_revenue) for r in sales.payment_split(pays).collect()}
    assert split == {"card": (66.67, 60.0), None: (33.33, 40.0)}


def test_price_histogram_edges(spark):
    lines = cleaned_table(spark, "order_lines", [line(f"o{i}", 1, price=float(i)) for i in range(1, 102)])
    assert rows(explore.price_quantile(lines)) == [(100.0,)]
    hist = explore.price_histogram(lines).collect()
    assert len(hist) == 60 and sum(r.n for r in hist) == 101 and hist[-1].n == 3
    assert hist[0].hi - hist[0].lo == pytest.approx(1.65)


def test_live_filter_and_no_status_filter(spark):
    orders = cleaned_table(spark, "order_headers", [
        order("o1", "delivered", customer="c1"), order("o2", "shipped", customer="c1"),
        order("o3", "canceled", customer="c1"), order("o4", None, customer="c1"),
    ])
    lines = cleaned_table(spark, "order_lines", [line(f"o{i}", 1, price=10.0) for i in range(1, 5)])
    buyers = cleaned_table(spark, "buyers", [("c1", "u1", 1, "x", "SP")])
    assert rows(sales.monthly_revenue(orders, lines).select("gross_revenue")) == [(20.0,)]
    assert rows(sales.state_market_share(orders, buyers, lines).select("revenue")) == [(40.0,)]


def test_ltv_average_is_per_item_row(spark):
    orders = cleaned_table(spark, "order_headers", [order("o1", customer="c1")])
    lines = cleaned_table(spark, "order_lines", [line("o1", 1, price=10.0), line("o1", 2, price=30.0)])
    buyers = cleaned_table(spark, "buyers", [("c1", "u1", 1, "x", "SP")])
    r = people.customer_ltv(buyers, orders, lines).first()
    assert (r.total_orders, r.lifetime_value, r.avg_order_value) == (1, 40.0, 20.0)


def test_seller_revenue_counts_each_review(spark):
    orders = cleaned_table(spark, "order_headers", [order("o1")])
    lines = cleaned_table(spark, "order_lines", [line("o1", 1, seller="s1", price=100.0)])
    reviews = cleaned_table(spark, "order_reviews", [("r1", "o1", 5, None, None, "2022-01-01 00:00:00", "2022-01-02 00:00:00"),
                                                     ("r2", "o1", 1, None, None, "2022-01-01 00:00:00", "2022-01-02 00:00:00")])
    sellers = cleaned_table(spark, "merchants", [("s1", 1, "x", "SP")])
    r = people.seller_ranking(sellers, lines, orders, reviews).first()
    assert (r.orders_fulfilled, r.total_revenue, r.avg_review_score, r.revenue_rank) == (1, 200.0, 3.0, 1)


def test_dense_rank_and_rank_with_gaps(spark):
    orders = cleaned_table(spark, "order_headers", [order(f"o{i}") for i in range(3)])
    lines = cleaned_table(spark, "order_lines", [line("o0", 1, seller="a", price=9.0), line("o1", 1, seller="b", price=9.0), line("o2", 1, seller="c", price=5.0)])
    reviews = cleaned_table(spark, "order_reviews", [])
    sellers = cleaned_table(spark, "merchants", [("a", 1, "x", "S"), ("b", 1, "x", "S"), ("c", 1, "x", "S")])
    assert [r.revenue_rank for r in people.seller_ranking(sellers, lines, orders, reviews).collect()] == [1, 1, 2]
    products = cleaned_table(spark, "catalog_products", [(f"p{i}", f"k{i}", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(3)])
    names = cleaned_table(spark, "category_names", [])
    fl = cleaned_table(spark, "order_lines", [line(f"o{k}{i}", 1, product=f"p{k}", price=100.0, freight=f) for k, f in ((0, 9.0), (1, 9.0), (2, 5.0)) for i in range(31)])
    ranks = [r.freight_burden_rank for r in catalogue.freight_burden(fl, categories(products, names)).collect()]
    assert ranks == [1, 1, 3]


def test_delivery_days_are_fractional(spark):
    orders = cleaned_table(spark, "order_headers", [order("o1", purchase="2022-01-01 00:00:00", arrival="2022-01-02 12:00:00", estimate="2022-01-02 00:00:00")])
    buyers = cleaned_table(spark, "buyers", [("co1", "u1", 1, "x", "SP")])
    r = delivery.delivery_time_by_state(orders, buyers).first()
    assert (r.avg_actual_days, r.avg_estimated_days, r.avg_days_ahead_of_estimate) == (1.5, 1.0, -0.5)


def test_late_rate_counts_items_over_orders(spark):
    orders = cleaned_table(spark, "order_headers", [
        order("o1", purchase="2022-01-01 00:00:00", arrival="2022-01-03 12:00:00", estimate="2022-01-02 00:00:00"),
        order("o2", purchase="2022-01-01 00:00:00", arrival="2022-01-02 00:00:00", estimate="2022-01-02 00:00:00"),
    ])
    lines = cleaned_table(spark, "order_lines", [line("o1", i, seller="s1") for i in (1, 2, 3)] + [line("o2", 1, seller="s2")])
    sellers = cleaned_table(spark, "merchants", [("s1", 1, "x", "A"), ("s2", 1, "x", "B")])
    got = rows(delivery.late_delivery_by_seller_state(orders, lines, sellers))
    assert got == [("A", 1, 3, 300.0, 1.5), ("B", 1, 0, 0.0, None)]


def test_review_threshold_and_null_scores(spark):
    orders = cleaned_table(spark, "order_headers", [order(f"o{i}") for i in range(4)])
    lines = cleaned_table(spark, "order_lines", [line(f"o{i}", 1) for i in range(4)])
    reviews = cleaned_table(spark, "order_reviews", [(f"r{i}", f"o{i}", s, None, None, "2022-01-01 00:00:00", "2022-01-01 00:00:00") for i, s in enumerate([5, 4, 1, None])])
    products = cleaned_table(spark, "catalog_products", [("p1", "k", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)])
    names = cleaned_table(spark, "category_names", [])
    cats = categories(products, names)
    assert rows(catalogue.review_by_category(lines, cats, orders, reviews, more_than=3)) == [("k", 4, 3.33, 25.0, 50.0, 25.0)]
    assert catalogue.review_by_category(lines, cats, orders, reviews, more_than=4).count() == 0


def test_growth_skips_missing_months(spark):
    orders = cleaned_table(spark, "order_headers", [order("a", purchase="2022-01-05 00:00:00"), order("b", purchase="2022-02-05 00:00:00"), order("c", purchase="2022-04-05 00:00:00")])
    lines = cleaned_table(spark, "order_lines", [line("a", 1, price=0.0), line("b", 1, price=100.0), line("c", 1, price=150.0)])
    assert [r.mom_growth_pct for r in sales.mom_growth(orders, lines).collect()] == [None, None, 50.0]
    cum = rows(sales.cumulative_revenue(orders, lines).select("cumulative_revenue", "monthly_share_pct"))
    assert cum == [(0.0, 0.0), (100.0, 40.0), (250.0, 60.0)]


def test_rfm_tiles_sizes_and_recency_direction(spark):
    orders = cleaned_table(spark, "order_headers", [order(f"o{i}", purchase=f"2022-01-0{i + 1} 00:00:00", customer=f"c{i}") for i in range(7)])
    lines = cleaned_table(spark, "order_lines", [line(f"o{i}", 1) for i in range(7)])
    buyers = cleaned_table(spark, "buyers", [(f"c{i}", f"u{i}", 1, "x", "S") for i in range(7)])
    table_ = people.customer_rfm_table(buyers, orders, lines).collect()
    sizes = sorted([sum(1 for r in table_ if r.r_score == t) for t in range(1, 6)], reverse=True)
    assert sizes == [2, 2, 1, 1, 1]
    newest = max(table_, key=lambda r: r.last_purchase)
    assert newest.r_score == 1


def test_state_pareto_curve(spark):
    orders = cleaned_table(spark, "order_headers", [order("o1", customer="c1"), order("o2", customer="c2"), order("o3", customer="c3")])
    lines = cleaned_table(spark, "order_lines", [line("o1", 1, price=50.0), line("o2", 1, price=25.0), line("o3", 1, price=25.0)])
    buyers = cleaned_table(spark, "buyers", [("c1", "u1", 1, "x", "A"), ("c2", "u2", 1, "x", "B"), ("c3", "u3", 1, "x", "C")])
    assert [r.cumulative_share_pct for r in sales.state_market_share(orders, buyers, lines).collect()] == [50.0, 75.0, 100.0]


def test_pairs_count_item_row_pairs(spark):
    lines = cleaned_table(spark, "order_lines", [line("o1", i, product=p) for i, p in enumerate("AABBB", start=1)])
    assert rows(catalogue.co_purchase_pairs(lines)) == [("A", "B", 6)]


def test_funnel_keeps_negative_stages(spark):
    orders = cleaned_table(spark, "order_headers", [order("o1", purchase="2022-01-01 00:00:00", approved="2022-01-01 10:00:00",
                                                          carrier="2022-01-01 04:00:00", arrival="2022-01-02 04:00:00")])
    buyers = cleaned_table(spark, "buyers", [("co1", "u1", 1, "x", "SP")])
    r = delivery.delivery_funnel(orders, buyers).first()
    assert (r.hrs_to_approval, r.hrs_approval_to_carrier, r.hrs_carrier_to_customer, r.hrs_total_end_to_end) == (10.0, -6.0, 24.0, 28.0)


def test_freight_threshold_and_zero_revenue(spark):
    products = cleaned_table(spark, "catalog_products", [("p1", "k1", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), ("p2", "k2", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)])
    names = cleaned_table(spark, "category_names", [])
    lines = cleaned_table(spark, "order_lines", [line(f"a{i}", 1, product="p1", price=1.0) for i in range(30)]
                          + [line(f"b{i}", 1, product="p2", price=0.0, freight=1.0) for i in range(31)])
    got = rows(catalogue.freight_burden(lines, categories(products, names)).select("category", "freight_pct"))
    assert got == [("k2", None)]


def test_repeat_intervals_match_a_per_person_sort(spark):
    # made-up buyers: u1 buys twice at one instant, across midnight and after a gap;
    # u2 has one order; a canceled order and a missing purchase time add no interval
    orders = cleaned_table(spark, "order_headers", [
        order("a", customer="c1", purchase="2022-01-01 10:00:00"),
        order("b", customer="c1", purchase="2022-01-01 10:00:00"),
        order("c", customer="c1", purchase="2022-01-01 23:59:59"),
        order("d", customer="c2", purchase="2022-01-02 00:00:01"),
        order("e", customer="c1", purchase="2022-01-09 00:00:00"),
        order("x", customer="c1", status="canceled", purchase="2022-01-05 00:00:00"),
        order("y", customer="c1", purchase="bad"),
        order("z", customer="c3", purchase="2022-03-01 00:00:00"),
    ])
    buyers = cleaned_table(spark, "buyers", [("c1", "u1", 1, "x", "SP"), ("c2", "u1", 1, "x", "SP"),
                                             ("c3", "u2", 1, "x", "SP")])
    got = rows(people.repeat_purchase_interval(buyers, orders))
    times = sorted([dt.datetime(2022, 1, 1, 10), dt.datetime(2022, 1, 1, 10), dt.datetime(2022, 1, 1, 23, 59, 59),
                    dt.datetime(2022, 1, 2, 0, 0, 1), dt.datetime(2022, 1, 9)])
    gaps = [(b - a).days for a, b in zip(times, times[1:])]
    assert gaps == [0, 0, 0, 6]
    assert got == [(0, 3, 75.0, 75.0), (6, 1, 25.0, 100.0)]


def test_instalment_profile_measures_delivered_orders_only(spark):
    payments = cleaned_table(spark, "order_payments", [
        ("o1", 1, "credit_card", 3, 30.0), ("o1", 2, "voucher", 1, 10.005),
        ("o2", 1, "credit_card", 3, 20.0), ("o3", 1, "boleto", None, 5.0),
    ])
    orders = cleaned_table(spark, "order_headers", [
        order("o1", arrival="2022-01-25 00:00:00"), order("o2", status="shipped"), order("o3", arrival="2022-01-02 00:00:00"),
    ])
    got = rows(sales.payment_installment_profile(payments, orders))
    assert got == [(None, 1, 5.0, 5.0, 1, 0, 0.0), (3, 2, 60.01, 30.01, 1, 1, 100.0)]


def test_seasonality_index_is_against_the_mean_month(spark):
    orders = cleaned_table(spark, "order_headers", [
        order("o1", purchase="2021-01-05 00:00:00"), order("o2", purchase="2022-01-07 00:00:00"),
        order("o3", purchase="2022-06-01 00:00:00"), order("o4", status="canceled", purchase="2022-06-02 00:00:00"),
    ])
    lines = cleaned_table(spark, "order_lines", [line("o1", 1, price=10.0), line("o2", 1, price=20.0),
                                                 line("o3", 1, price=30.0), line("o4", 1, price=99.0)])
    products = cleaned_table(spark, "catalog_products", [("p1", "cat", *[1.0] * 7)])
    names = cleaned_table(spark, "category_names", [("cat", "Cat")])
    got = rows(catalogue.category_seasonality_index(orders, lines, categories(products, names)))
    assert got == [("Cat", 1, 30.0, 600.0), ("Cat", 6, 30.0, 600.0)]


def test_seller_cohorts_count_distinct_sellers(spark):
    orders = cleaned_table(spark, "order_headers", [
        order("o1", purchase="2022-01-05 00:00:00"), order("o2", purchase="2022-02-07 00:00:00"),
        order("o3", purchase="2022-02-09 00:00:00"),
    ])
    lines = cleaned_table(spark, "order_lines", [line("o1", 1, seller="s1"), line("o1", 2, seller="s2"),
                                                 line("o2", 1, seller="s1"), line("o3", 1, seller="s3")])
    got = rows(people.seller_cohort_retention(lines, orders))
    assert got == [("2022-01", 0, 2, 2, 100.0), ("2022-01", 1, 2, 1, 50.0), ("2022-02", 0, 1, 1, 100.0)]


def test_dispatch_sla_uses_the_earliest_handover_per_order(spark):
    # made-up orders: o1 has two snapshots with different carrier dates, o2 is late, o3 has no handover
    orders = cleaned_table(spark, "order_headers", [
        order("o1", carrier="2022-01-03 00:00:00"), order("o1", status="shipped", carrier="2022-01-01 12:00:00"),
        order("o2", carrier="2022-01-05 06:00:00"), order("o3"),
    ])
    lines = cleaned_table(spark, "order_lines", [
        ("o1", 1, "p1", "s1", "2022-01-02 00:00:00", 1.0, 0.0),
        ("o2", 1, "p1", "s1", "2022-01-05 00:00:00", 1.0, 0.0),
        ("o2", 2, "p1", "s1", "bad", 1.0, 0.0),
        ("o3", 1, "p1", "s2", "2022-01-02 00:00:00", 1.0, 0.0),
    ])
    sellers = cleaned_table(spark, "merchants", [("s1", 1, "x", "SP"), ("s2", 1, "y", "RJ")])
    assert rows(delivery.seller_dispatch_sla(sellers, lines, orders)) == [("s1", "SP", 2, 1, 50.0, 6.0)]


def test_lapsed_buyers_are_measured_from_the_newest_purchase(spark):
    # made-up buyers: u1 last bought 200 days before the newest order, u2 bought recently
    orders = cleaned_table(spark, "order_headers", [
        order("a", customer="c1", purchase="2022-01-01 00:00:00"),
        order("b", customer="c1", purchase="2022-02-01 00:00:00"),
        order("c", customer="c2", purchase="2022-08-20 00:00:00"),
        order("x", customer="c2", status="canceled", purchase="2022-09-01 00:00:00"),
    ])
    lines = cleaned_table(spark, "order_lines", [line("a", 1, price=10.0, freight=1.5), line("c", 1, price=5.0)])
    buyers = cleaned_table(spark, "buyers", [("c1", "u1", 1, "x", "SP"), ("c2", "u2", 1, "x", "SP")])
    got = rows(people.lapsed_buyers(buyers, orders, lines))
    assert got == [("u1", dt.datetime(2022, 2, 1), 200, 2, 11.5)]
