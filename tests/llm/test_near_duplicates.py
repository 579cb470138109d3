"""Near-duplicate classes equal a brute-force comparison of all pairs."""

import random
import re

from marketlens.llm.near_duplicates import keep_one_of_each, near_duplicates


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = [shingle_set(text, width) for _, text in rows]
    part = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    return sorted(
        (d, len(s), min(rows[k][0] for k in range(len(rows)) if part[k] == part[i]))
        for i, ((d, _), s) in enumerate(zip(rows, sets))
    )


def edited(rng, words, share):
    return [rng.choice("abcdefgh") + str(rng.randrange(999)) if rng.random() < share else w for w in words]


def test_classes_equal_brute_force(spark):
    """Texts are made up: chains of edits, copies in other case, and odd rows."""
    rng = random.Random(5)
    rows = []
    for group in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([3, 40, 150, 400]))]
        for k in range(rng.choice([1, 3, 30])):
            words = edited(rng, base, rng.choice([0, 0.01, 0.03, 0.06]))
            rows.append((len(rows) * 7 % 1000, (" " if k % 2 else "\n").join(words).replace("w", "W" if k % 3 else "w")))
    rows += [(5001, None), (5002, ""), (5003, " \n"), (5004, "two words"), (5005, "Two  words"), (5006, "one"), (5006, "one"), (5007, "x " * 60000)]
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, registers string")
    got = near_duplicates(df, 3, 85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(df).collect() == []


def test_columns_of_any_name_are_kept(spark):
    names = ["doc_id", "text", "_copy", "_near_duplicate_key"]
    rows = spark.createDataFrame([(1, "one two", 7, "x"), (2, "one two", 8, "y"), (3, "", 9, "z")], names)
    assert sorted(map(tuple, keep_one_of_each(rows).collect())) == [(1, "one two", 7, "x"), (3, "", 9, "z")]
