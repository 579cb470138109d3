"""Neighbours and forms equal a comparison of all words."""

import random
import re
import zlib
from collections import Counter

import pytest

from marketlens.llm import spelling


def plain_words(documents):
    counts = Counter()
    for doc_id, text in documents:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if check % 97 == 0:
                at = check % len(word)
                word = word[:at] + word[at + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(documents):
    counts = plain_words(documents)
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out)


def corpus():
    rng = random.Random(8)
    words = ["".join(rng.choices("abÀéÿ÷z", k=rng.randrange(4, 9))) for _ in range(60)] + ["aaaaaa", "aaaaa", "x" * 3000, "x" * 2999 + "y", "x" * 3001]
    words += [w[: (i := rng.randrange(len(w)))] + rng.choice("abé") + w[i + rng.randrange(2) :] for w in words for _ in range(4)]
    usual = [w for i, w in enumerate(words) for _ in range(1 + 60 // (i + 1))]
    return [(i, rng.choice([" ", "1", "ā", "\n"]).join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in rng.choices(usual, k=60))) for i in range(60)] + [(None, "apple " * 50), (70, None), (71, "")]


@pytest.mark.parametrize("filter_words", [1 << 24, 40])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, filter_words):
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)
    documents = corpus()
    rows = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, word string")
    assert sorted(map(tuple, spelling.spelling_variants(rows).collect()), key=lambda r: r[0]) == plain_variants(documents)


def test_forms_are_followed_to_the_end(spark):
    forms = spark.createDataFrame([(f"w{i:02}", f"w{i + 1:02}") for i in range(11)], "word string, form string")
    assert {r.root for r in spelling.last_forms(forms).collect()} == {"w11"}


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
