"""The order table, address periods, lane promises, seller audits and local supply on small made-up orders."""

import datetime as dt

from marketlens.plans import catalogue, delivery, marts, people
from tests.helpers import cleaned_table, line, order


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_each_fact_counts_once_per_order(spark):
    orders = cleaned_table(spark, "order_headers", [
        order("a", "shipped", customer="c1"), order("a", approved="2022-01-02 00:00:00", arrival="2022-01-21 12:00:00", customer="c1"), order("b", "canceled", estimate=None),
    ])
    lines = cleaned_table(spark, "order_lines", [line("a", 1, freight=1.25), line("a", 2, freight=1.25), line("gone", 1)])
    paid = cleaned_table(spark, "order_payments", [("a", i, "voucher", 1, 7.5) for i in (1, 2, 3)])
    reviews = cleaned_table(spark, "order_reviews", [(r, "a", s, None, None, "2022-01-22 00:00:00", "2022-01-23 00:00:00") for r, s in (("r1", 4), ("r2", 5), ("r3", None), ("r4", 4))])
    buyers = cleaned_table(spark, "buyers", [("c1", "p", 1, "x", "SP")])
    start = dt.datetime(2022, 1, 1)
    assert sorted(rows(marts.order_mart(orders, lines, paid, reviews, buyers))) == [
        ("a", "c1", "p", "SP", "delivered", start, 20.5, True, 2, 20.0, 2.5, 22.5, 4.33),
        ("b", "cb", None, None, "canceled", start, None, None, 0, 0.0, 0.0, 0.0, None),
    ]


def test_moving_back_starts_a_new_period(spark):
    day = lambda d: dt.datetime(2022, 1, d)
    bought = [(1, "c1"), (2, "c1"), (3, "c2"), (3, "c3"), (5, "c1"), (6, "c4")]
    orders = cleaned_table(spark, "order_headers", [order(str(i), purchase=str(day(d)), customer=c) for i, (d, c) in enumerate(bought)] + [order("x", purchase="?", customer="c2")])
    buyers = cleaned_table(spark, "buyers", [("c1", "p", 10, "x", "SP"), ("c2", "p", 30, "x", "SP"), ("c3", "p", 20, "x", "SP"), ("c4", "q", 10, "x", "SP")])
    assert sorted(rows(marts.buyer_address_history(buyers, orders)), key=lambda r: (r[0], r[2])) == [
        ("p", 10, day(1), day(3)), ("p", 20, day(3), day(5)), ("p", 10, day(5), None), ("q", 10, day(6), None),
    ]


def test_nine_in_ten_deliveries_keep_the_new_promise(spark):
    arrivals = [f"2022-01-{d:02d} 06:00:00" for d in (2, 2, 3, 3, 4, 4, 5, 5, 6, 25)]
    orders = cleaned_table(spark, "order_headers", [order(str(i), arrival=a, customer="c") for i, a in enumerate(arrivals)])
    lines = cleaned_table(spark, "order_lines", [line(str(i), k) for i in range(10) for k in (1, 2)])
    sellers, buyers = cleaned_table(spark, "merchants", [("s1", 1, "x", "RJ")]), cleaned_table(spark, "buyers", [("c", "p", 1, "x", "SP")])
    assert rows(delivery.delivery_promise_by_lane(orders, lines, sellers, buyers)) == [("RJ", "SP", 10, 19.0, 90.0, 6)]


def test_sellers_are_compared_with_others_of_their_categories(spark):
    lines = cleaned_table(spark, "order_lines", [line("a", 1), line("a", 2), line("b", 1, seller="s2"), line("c", 1, product="p2", seller="s2", price=5.0), line("d", 1, product="lost", seller="s3")])
    reviews = cleaned_table(spark, "order_reviews", [(o, o, s, None, None, "2022-01-22 00:00:00", "2022-01-23 00:00:00") for o, s in (("a", 2), ("b", 4), ("c", 1), ("d", 1))])
    cats = spark.createDataFrame([("p1", "toys"), ("p2", "books")], "product_id string, category string")
    assert rows(people.seller_peer_audit(lines, reviews, cats)) == [("s1", 1, 2.0, 4.0, 50.0, 20.0), ("s2", 1, 4.0, 2.0, 200.0, 15.0)]


def test_local_sellers_count_whoever_bought(spark):
    orders = cleaned_table(spark, "order_headers", [order("a", customer="c1"), order("a", "shipped", customer="c1"), order("b", customer="c2")])
    lines = cleaned_table(spark, "order_lines", [line("a", 1), line("a", 2, seller="s2"), line("a", 3, seller="s2"), line("b", 1), line("b", 2, product="lost")])
    buyers = cleaned_table(spark, "buyers", [("c1", "p", 1, "x", "SP"), ("c2", "q", 1, "x", "RJ")])
    sellers = cleaned_table(spark, "merchants", [("s1", 1, "x", "SP"), ("s2", 1, "x", "BA")])
    cats = spark.createDataFrame([("p1", "toys")], "product_id string, category string")
    assert rows(catalogue.local_supply_gaps(orders, lines, buyers, sellers, cats)) == [("RJ", "toys", 1, 10.0, 0.0, 0), ("SP", "toys", 3, 30.0, 33.33, 1)]
