"""Operators checked against brute-force versions and exact round trips on small made-up rows."""

import csv
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import selection
from marketlens.operators.current_state import merge_into_state, order_current_state
from marketlens.operators.graph import co_purchase_edges, connected_components, pagerank
from marketlens.operators.quantiles import exact_quantiles
from marketlens.plans import approx, graph_jobs
from marketlens.plans.state_jobs import merge_order_batches, replay_batch
from marketlens.session import fresh_dir
from marketlens.sources import tables
from marketlens.sources.catalog import publish_tables, run_sql
from marketlens.sources.csv import csv_folder_load, export_csv, read_csv, read_export
from marketlens.sources.layers import LayeredTable
from marketlens.streaming import jobs
from tests.helpers import line, order, table


@pytest.mark.parametrize("few_rows", [1000, 2])
def test_tiles_found_by_counting_equal_builtin_ntile(spark, monkeypatch, few_rows):
    monkeypatch.setattr(selection, "FEW_ROWS", few_rows)
    monkeypatch.setattr(selection, "BUCKETS", 4)
    rnd = random.Random(2)
    for n in (0, 1, 4, 7, 60, 403):
        rows = [("".join(rnd.choices("aé😀", k=rnd.randrange(9))) + f"-{i}", float(i % 3), rnd.choice([1.0, rnd.gauss(0, 1e6)]), rnd.choice([0.0, float("inf"), -5.0])) for i in range(n)]
        df = spark.createDataFrame(rows, "person string, v double, w double, x double").repartition(3)
        ours = selection.add_tiles(df, {f"tile_{c}": c for c in "vwx"}, "person", 5)
        builtin = df.withColumns({f"tile_{c}": F.ntile(5).over(Window.orderBy(c, "person")) for c in "vwx"})
        assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, builtin.collect()))


def test_selection_of_odd_numbers(spark, monkeypatch):
    monkeypatch.setattr(selection, "FEW_ROWS", 1)
    values = [float("-inf"), -1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1e-323, 2.0, 2.0, 1.7e308, float("inf"), float("nan"), float("nan")]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double").repartition(2)
    got = [value for value, _ in selection.rows_at(df, ["v"], lambda n: range(1, n + 1))["v"]]
    assert repr([v + 0.0 for v in got]) == repr([v + 0.0 for v in values])


def test_csv_round_trip_keeps_text(spark):
    # Made-up review text with CR/LF, quotes, blanks and a literal missing-value token.
    texts = ['line1\r\nline2', 'say "hi"', '  padded  ', 'ção 😀', '', 'NA', None]
    reviews = table(spark, "order_reviews", [(f"r{i}", f"o{i}", 5, None, t, "2022-01-01 00:00:00", "2022-01-02 00:00:00") for i, t in enumerate(texts)])
    out = fresh_dir(spark, "test_csv")
    export_csv(reviews, out, "reviews", single_file=True)
    path = f"{out}/reviews"
    local = path.replace("file:", "", 1)
    part = next(f for f in sorted(os.listdir(local)) if f.startswith("part-"))
    with open(os.path.join(local, part), newline="", encoding="utf-8") as fh:
        records = list(csv.reader(fh))
    assert records[0] == reviews.columns
    by_id = {r[0]: r[4] for r in records[1:]}
    assert by_id == {f"r{i}": ("" if t is None else t) for i, t in enumerate(texts)}
    faithful = {r.review_id: r.review_comment_message for r in read_csv(spark, path, reviews.schema).collect()}
    assert faithful["r0"] == "line1\r\nline2" and faithful["r2"] == "  padded  "
    assert faithful["r4"] is None and faithful["r5"] is None and faithful["r6"] is None


def test_a_layered_table_writes_each_row_a_few_times(spark):
    path = fresh_dir(spark, "test_layers")
    summed = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    batch = lambda i: spark.createDataFrame([(f"k{i}", i), ("all", 1)], "k string, n long")
    for i in range(9):
        table = LayeredTable(spark, path, summed)
        table.add(i, batch(i))
        table.add(i, batch(i))  # a replayed batch
        assert len(table.layers()) == bin(i + 1).count("1")
    assert {r.k: r.n for r in table.read().collect()} == {f"k{i}": i for i in range(9)} | {"all": 9}
    spark.createDataFrame([("all", 100)], "k string, n long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/b000000009-000000009-v0")
    assert not table.has_batch(9) and table.read().where("k = 'all'").first().n == 9  # a stopped write is never read


def test_order_batches_merge_like_all_at_once_and_resume(spark):
    rows = [order(f"o{i % 7}", "shipped" if i < 9 else "delivered", carrier="2022-01-03 00:00:00", arrival=None if i < 9 else f"2022-01-{i:02} 00:00:00") for i in range(20)]
    folder, state = fresh_dir(spark, "test_batches"), fresh_dir(spark, "test_state")
    paths = [f"{folder}/{i}.parquet" for i in range(5)]
    for i, path in enumerate(paths):
        table(spark, "order_headers", rows[4 * i : 4 * i + 4]).write.parquet(path)
    whole = sorted(map(tuple, order_current_state(table(spark, "order_headers", rows)).collect()))
    merge_order_batches(spark, paths[:3], state)  # stopped here, then started again with all batches
    assert sorted(map(tuple, merge_order_batches(spark, paths, state).collect())) == whole
    assert sorted(map(tuple, replay_batch(spark, paths[1], state).collect())) == whole


@pytest.mark.parametrize("steps", [0, 1, 2])
def test_a_stopped_export_leaves_one_complete_result(spark, monkeypatch, steps):
    """The job stops before it moves anything, between the two moves, or not at all."""
    out = fresh_dir(spark, "test_export")
    export_csv(spark.range(3), out, "x")
    file_system = tables._hadoop_fs

    class Stopping:
        left = steps

        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def rename(self, source, target):
            if not Stopping.left:
                raise KeyboardInterrupt
            Stopping.left -= 1
            return self.fs.rename(source, target)

    monkeypatch.setattr(tables, "_hadoop_fs", lambda session, path: (Stopping((found := file_system(session, path))[0]), found[1]))
    if steps < 2:
        with pytest.raises(KeyboardInterrupt):
            export_csv(spark.range(5), out, "x")
    else:
        export_csv(spark.range(5), out, "x")
    monkeypatch.undo()
    assert read_export(spark, out, "x").count() == (5 if steps else 3)
    export_csv(spark.range(7), out, "x")
    assert read_export(spark, out, "x").count() == 7


def test_csv_folder_load_shares_large_files_between_tasks(spark, tmp_path):
    lines = "".join(f"o{i},{i}\n" for i in range(40_000))
    (tmp_path / "many.2024.csv").write_text("order_id,n\n" + lines)
    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n2,NA\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        tables = csv_folder_load(spark, f"file:{tmp_path}/*.csv", one_line_tables=["many"])
        assert sorted(tables) == ["many", "notes"] and tables["many"].rdd.getNumPartitions() > 4
        assert tables["many"].agg(F.count("*"), F.sum("n")).first()[:] == (40_000, sum(range(40_000)))
        assert spark.table("notes").collect() == [(1, "two\nlines"), (2, None)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        for name in ("many", "notes"):
            spark.catalog.dropTempView(name)


def test_export_replaces_the_earlier_one(spark):
    out = fresh_dir(spark, "test_export")
    df = spark.range(3)
    export_csv(df, out, "x")
    export_csv(df.where("id > 0"), out, "x")
    assert sorted(r.id for r in read_export(spark, out, "x").collect()) == [1, 2]
    assert sorted(r.id for r in spark.read.csv(f"{out}/x", header=True).collect()) == ["1", "2"]


def test_publish_twice_binds_newest(spark):
    root = fresh_dir(spark, "test_publish")
    publish_tables(spark, {"t_demo": spark.range(5)}, root).collect()
    counts = publish_tables(spark, {"t_demo": spark.range(2)}, root).collect()
    assert [tuple(r) for r in counts] == [("t_demo", 2)]
    assert spark.table("t_demo").count() == 2
    assert run_sql(spark.newSession(), "SELECT max(id) AS top FROM t_demo").first().top == 1


def test_a_published_table_stands_before_a_loaded_one(spark):
    spark.range(9).createOrReplaceTempView("t_loaded")
    publish_tables(spark, {"t_loaded": spark.range(3)}, fresh_dir(spark, "test_publish")).collect()
    assert spark.table("t_loaded").count() == 3


def test_current_state_merge_is_idempotent_and_order_free(spark):
    rows_ = [
        order("o1", "shipped", approved="2022-01-01 01:00:00", carrier="2022-01-02 00:00:00"),
        order("o1", "delivered", approved="2022-01-01 01:00:00", carrier="2022-01-02 00:00:00", arrival="2022-01-05 00:00:00"),
        order("o2", "created"),
    ]
    whole = order_current_state(table(spark, "order_headers", rows_))
    later_first = merge_into_state(merge_into_state(None, table(spark, "order_headers", rows_[1:])), table(spark, "order_headers", rows_[:1]))
    replayed = merge_into_state(later_first, table(spark, "order_headers", rows_[1:]))
    expect = sorted(map(tuple, whole.collect()))
    assert sorted(map(tuple, later_first.collect())) == expect == sorted(map(tuple, replayed.collect()))
    assert dict((r.order_id, r.order_status) for r in whole.collect()) == {"o1": "delivered", "o2": "created"}


BASKETS = {"o1": "ABC", "o2": "AB", "o3": "AB", "o4": "CD", "o5": "EF", "o6": "EF", "o7": "G", "o8": "AAB"}


def _lines(spark):
    return table(spark, "order_lines", [line(o, i, product=p) for o, ps in BASKETS.items() for i, p in enumerate(ps, 1)])


def _edge_weights():
    w = {}
    for ps in BASKETS.values():
        for a, b in itertools.combinations(sorted(set(ps)), 2):
            w[(a, b)] = w.get((a, b), 0) + 1
    return w


def test_edges_and_components_match_brute_force(spark):
    w = _edge_weights()
    assert {(r.src, r.dst): r.weight for r in co_purchase_edges(_lines(spark)).collect()} == w
    got = {r.product_id: (r.component, r.size) for r in graph_jobs.copurchase_components(_lines(spark)).collect()}
    assert got == {"A": ("A", 2), "B": ("A", 2), "E": ("E", 2), "F": ("E", 2)}
    all_edges = spark.createDataFrame([(a, b, c) for (a, b), c in w.items()], "src string, dst string, weight long")
    comp = {r.node: r.component for r in connected_components(all_edges).collect()}
    assert comp == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "E", "F": "E"}


def test_pagerank_matches_power_iteration(spark):
    w = _edge_weights()
    nodes = sorted({n for e in w for n in e})
    ix = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), c in w.items():
        m[ix[a], ix[b]] = m[ix[b], ix[a]] = c
    p = m / m.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        r = 0.15 / len(nodes) + 0.85 * r @ p
    edges = spark.createDataFrame([(a, b, c) for (a, b), c in w.items()], "src string, dst string, weight long")
    got = {row.node: row.rank for row in pagerank(edges).collect()}
    assert all(abs(got[n] - r[ix[n]]) < 1e-8 for n in nodes)


def test_association_rules_match_brute_force(spark):
    baskets = [set(ps) for ps in BASKETS.values()]
    n = len(baskets)
    def count(s):
        return sum(1 for b in baskets if s <= b)
    items = sorted(set().union(*baskets))
    expected = {}
    for k in (2, 3):
        for s in map(set, itertools.combinations(items, k)):
            if count(s) >= 2:
                for y in s:
                    ante = s - {y}
                    conf = count(s) / count(ante)
                    if conf >= 0.05:
                        expected[(tuple(sorted(ante)), y)] = (count(s) / n, conf, conf / (count({y}) / n))
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
           for r in graph_jobs.basket_association_rules(_lines(spark)).collect()}
    assert got.keys() == expected.keys()
    assert all(np.allclose(got[k], expected[k]) for k in got)


def test_approximate_summaries_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    from marketlens.plans.common import categories, cleaned

    lines, products, names, orders, buyers, reviews = cleaned(
        spark, folder, "order_lines", "catalog_products", "category_names", "order_headers", "buyers", "order_reviews"
    )
    exact = lines.groupBy("product_id").count()
    n = lines.count()
    freq = {r.product_id: r.approx_count for r in approx.frequent_products(lines).collect()}
    must = {r.product_id for r in exact.where(F.col("count") >= 0.005 * n).collect()}
    banned = {r.product_id for r in exact.where(F.col("count") < 0.004 * n).collect()}
    assert must <= freq.keys() and not (banned & freq.keys())
    approx_month = {r.month: r.approx_persons for r in approx.approx_distinct_buyers_by_month(orders, buyers).collect()}
    from marketlens.plans.common import is_live, month_of
    exact_month = {r.month: r.n for r in orders.where(is_live() & F.col("order_purchase_timestamp").isNotNull())
                   .join(buyers, "customer_id").groupBy(month_of("order_purchase_timestamp").alias("month"))
                   .agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    assert approx_month.keys() == exact_month.keys()
    for m, e in exact_month.items():
        assert approx_month[m] == e if e < 100 else abs(approx_month[m] - e) <= 0.05 * e
    sample = approx.sampled_review_audit(reviews)
    per = {r.review_score: r.c for r in sample.groupBy("review_score").agg(F.count("*").alias("c")).collect()}
    sizes = {r.review_score: r.c for r in reviews.groupBy("review_score").agg(F.count("*").alias("c")).collect()}
    assert per == {k: min(50, v) for k, v in sizes.items()}
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, approx.sampled_review_audit(reviews.repartition(7)).collect()))
    cats = categories(products, names)
    q = approx.approx_price_quantiles_by_category(lines, cats).collect()
    priced = lines.join(cats, "product_id")
    for r in q[:5]:
        prices = sorted(x.price for x in priced.where(F.col("category") == r.category).select("price").collect())
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = prices.index(v) + 1
            hi = len(prices) - prices[::-1].index(v)
            assert lo - (0.01 * r.n + 1) <= qq * r.n <= hi + (0.01 * r.n + 1)


def _interpolated(values, q):
    """Brute-force linearly interpolated quantile of a list, as the percentile aggregate defines it."""
    xs = sorted(values)
    if not xs:
        return None
    pos = (len(xs) - 1) * q
    lo, hi = int(pos // 1), int(-(-pos // 1))
    if lo == hi or xs[lo] == xs[hi]:
        return xs[lo]
    return (hi - pos) * xs[lo] + (pos - lo) * xs[hi]


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.99, 1.0])
def test_exact_quantiles_match_brute_force(spark, q):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, rnd.randint(-20, 40) / 4]), rnd.choice([None, 2.0]), None, float(i)) for i in range(997)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    got = exact_quantiles(df, ["a", "b", "c", "d"], q).first()
    for i, name in enumerate("abcd"):
        want = _interpolated([r[i] for r in rows if r[i] is not None], q)
        if want is None:
            assert got[name] is None
        else:
            assert got[name] == pytest.approx(want)


def test_stream_state_goes_to_rocksdb_unless_the_session_names_a_provider(spark):
    before = spark.conf.get(jobs.STATE_PROVIDER)
    try:
        spark.conf.set(jobs.STATE_PROVIDER, jobs.HEAP_STATE)
        jobs.keep_state_on_disk(spark)
        assert spark.conf.get(jobs.STATE_PROVIDER) == jobs.DISK_STATE
        spark.conf.set(jobs.STATE_PROVIDER, "example.CustomStateStoreProvider")
        jobs.keep_state_on_disk(spark)
        assert spark.conf.get(jobs.STATE_PROVIDER) == "example.CustomStateStoreProvider"
    finally:
        spark.conf.set(jobs.STATE_PROVIDER, before)
