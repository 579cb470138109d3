"""Settlement and service reports on small made-up orders, counted by hand."""

import random
from fractions import Fraction

import pytest

from marketlens.plans import service, settlement
from tests.helpers import cleaned_table, line, order


def rows(df):
    return [tuple(r) for r in df.collect()]


def payment(oid, number, value):
    return (oid, number, "voucher", 1, value)


def test_only_unbalanced_orders_are_listed(spark):
    lines = cleaned_table(spark, "order_lines", [line("a", 1, freight=1.5), line("a", 2), line("b", 1), line("c", 1), line("free", 1, price=0.0)])
    paid = cleaned_table(spark, "order_payments", [payment("a", 1, 20.0), payment("a", 2, 1.5), payment("b", 1, 9.99), payment("x", 1, 3.0), payment("x", 1, 3.0)])
    assert rows(settlement.payment_reconciliation(lines, paid)) == [("b", 10.0, 9.99, -0.01), ("c", 10.0, 0.0, -10.0), ("x", 0.0, 3.0, 3.0)]


def test_left_over_cents_go_to_those_who_lost_most(spark):
    orders = cleaned_table(spark, "order_headers", [
        order("a", arrival="2022-01-31 00:00:00"), order("a", arrival="2022-02-01 00:00:00"), order("b", arrival="2022-02-03 00:00:00"), order("c", status="shipped"),
    ])
    lines = cleaned_table(spark, "order_lines", [line("a", i, seller=f"s{i}") for i in (1, 2, 3)] + [line("b", 1, seller="s1", price=0.0), line("b", 2, seller="s2", price=0.0), line("c", 1)])
    paid = cleaned_table(spark, "order_payments", [payment("a", 1, 0.5), payment("a", 2, 0.5), payment("b", 1, 0.03), payment("c", 1, 9.0)])
    assert rows(settlement.seller_payout_statement(orders, lines, paid)) == [
        ("s1", "2022-02", 2, 10.0, 0.36), ("s2", "2022-02", 2, 10.0, 0.34), ("s3", "2022-02", 1, 10.0, 0.33),
    ]


def test_payouts_equal_a_plain_split(spark):
    rng = random.Random(3)
    orders, lines, paid, due = [], [], [], {}
    for o in range(120):
        oid = f"o{o:03d}"
        prices = {f"s{s}": rng.choice([0, 1, 333, 1999, 1999, rng.randrange(10**7)]) for s in rng.sample(range(9), rng.randrange(1, 7))}
        total = rng.choice([sum(prices.values()), rng.randrange(10**6), 7])
        orders.append(order(oid, arrival="2022-03-01 00:00:00"))
        lines += [line(oid, i, seller=s, price=p / 100) for i, (s, p) in enumerate(prices.items())]
        paid.append(payment(oid, 1, total / 100))
        weights = prices if any(prices.values()) else dict.fromkeys(prices, 1)
        exact = {s: Fraction(total * w, sum(weights.values())) for s, w in weights.items()}
        cut = {s: int(x) for s, x in exact.items()}
        for s in sorted(exact, key=lambda s: (cut[s] - exact[s], s))[: total - sum(cut.values())]:
            cut[s] += 1
        for s, x in cut.items():
            due[s] = due.get(s, 0) + x
    tables = [cleaned_table(spark, n, t) for n, t in (("order_headers", orders), ("order_lines", lines), ("order_payments", paid))]
    got = {r.seller_id: r.payout for r in settlement.seller_payout_statement(*tables).collect()}
    assert got == pytest.approx({s: x / 100 for s, x in due.items()}, abs=1e-9)


def test_overdue_orders_stay_closed_once_delivered(spark):
    orders = cleaned_table(spark, "order_headers", [
        order("new", "created", purchase="2022-02-01 12:00:00", estimate="2022-03-01 00:00:00"),
        order("a", "shipped", carrier="2022-01-05 00:00:00"), order("a", "approved", estimate="2022-01-31 00:00:00"),
        order("b", "invoiced", approved="2022-01-02 00:00:00"), order("c", "shipped"), order("c", "delivered"),
        order("d", "shipped", arrival="2022-01-19 00:00:00"), order("e", "canceled"), order("f", "created", estimate=None), order("g", "processing"),
    ])
    assert rows(service.overdue_open_orders(orders)) == [("b", 12.5, "approved"), ("g", 12.5, "purchased"), ("a", 1.5, "carrier")]


def test_late_orders_and_buyers_who_return(spark):
    at = lambda day, hour=0: f"2022-01-{day:02d} {hour:02d}:00:00"
    orders = cleaned_table(spark, "order_headers", [
        order("a", arrival=at(20, 23), customer="c1"), order("b", arrival=at(19, 23), customer="c2"), order("c", arrival=at(20), customer="c3"),
        order("d", "created", purchase=at(25), customer="c4"), order("e", "canceled", purchase=at(26), customer="c3"),
    ])
    buyers = cleaned_table(spark, "buyers", [(f"c{i}", person, 1, "x", "SP") for i, person in ((1, "p"), (2, "q"), (3, "r"), (4, "p"))])
    reviews = cleaned_table(spark, "order_reviews", [(r, o, s, None, None, at(21), at(22)) for r, o, s in (("r1", "a", 2), ("r2", "a", 5), ("r3", "c", None))])
    assert rows(service.late_delivery_impact(orders, reviews, buyers)) == [(-1, 1, None, 0.0), (0, 2, 3.5, 50.0)]


def test_freight_bands_count_each_customer_once(spark):
    """One degree of longitude at the equator is 111.19 km."""
    orders = cleaned_table(spark, "order_headers", [order("a", customer="c1"), order("a", "shipped", customer="c1"), order("b", customer="c1"), order("b", customer="c2")])
    lines = cleaned_table(spark, "order_lines", [line("a", 1, freight=1.0), line("a", 2, freight=2.0), line("b", 1, freight=4.0), line("lost", 1, freight=8.0), line("a", 3, seller="s9", price=0.0)])
    buyers = cleaned_table(spark, "buyers", [("c1", "p1", 1, "x", "SP"), ("c2", "p2", 2, "x", "SP")])
    sellers = cleaned_table(spark, "merchants", [("s1", 1, "x", "SP")])
    zips = cleaned_table(spark, "zip_locations", [(1, 0.0, 0.0, "x", "SP"), (2, 0.0, 1.0, "x", "SP")])
    assert rows(service.freight_by_distance_band(orders, lines, buyers, sellers, zips)) == [(0, 3, 2.33, 23.33), (100, 1, 4.0, 40.0), (None, 2, 4.0, 80.0)]
