"""Benchmark passages are found wherever a brute-force comparison of all windows finds them."""

import random
from collections import Counter

from marketlens.llm.decontaminate import find_benchmark_passages, remove_contaminated


def runs_of(text):
    words = (text or "").lower().split()
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def best_similarity(text, item):
    a, b = runs_of(text), runs_of(item)
    best = 0.0
    for i in range(max(1, len(a) - len(b) + 1)) if a and b else []:
        window, whole = Counter(a[i : i + len(b)]), Counter(b)
        best = max(best, (window & whole).total() / (window | whole).total())
    return best


def test_passages_equal_brute_force(spark):
    """Texts are made up: items planted whole, edited, cut and repeated in other text."""
    rng = random.Random(11)
    text = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    items = [text(n) for n in (12, 20, 33, 33, 60, 3)] + [["again"] * 30]
    rows = []
    for k in range(140):
        item = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 2])):
            item[rng.randrange(len(item))] = "edited"
        rows.append((k, " ".join(text(rng.randrange(60)) + item + text(rng.randrange(60))).replace("w1", "W1")))
    rows += [(900, None), (901, ""), (902, "one two"), (903, " ".join(items[5])), (904, "again " * 9000)]
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (50, None), (51, "")], "item_id long, text string")
    documents = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, row_key string")
    got = {(r.doc_id, r.item_id): r for r in find_benchmark_passages(documents, benchmark).collect()}
    want = {(d, i): s for d, t in rows if d != 904 for i, item in enumerate(items) if (s := best_similarity(t, " ".join(item))) >= 0.8}
    want[904, 6] = 1.0
    assert got.keys() == want.keys()
    assert all(abs(got[k].similarity - s) < 1e-9 for k, s in want.items())
    texts = dict(rows)
    exact = next(r for (d, i), r in got.items() if i == 4 and r.similarity == 1)
    assert texts[exact.doc_id][exact.start : exact.end].lower() == " ".join(items[4])
    kept = remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(texts) - {d for d, _ in want}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert find_benchmark_passages(some, items).collect() == [] and remove_contaminated(some, items).count() == 1
    assert find_benchmark_passages(empty, some.withColumnRenamed("doc_id", "item_id")).collect() == []
