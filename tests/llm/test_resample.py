"""The draw equals one made by sorting all scores."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from marketlens.llm import resample
from marketlens.llm.text import span_checksums


def plain_draw(documents, target):
    lower = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    buckets = lambda text: [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))]
    own, wanted = [0] * 10_000, [0] * 10_000
    for counts, texts in ((own, [t for _, t in documents]), (wanted, target)):
        for text in texts:
            for b in buckets(text):
                counts[b] += 1
    s_all, t_all = sum(own), sum(wanted)
    out = []
    for doc_id, text in documents:
        found = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((own[b] + 1) * (t_all + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[: 10 * len(able) // 100])}
    return sorted((*r, ranks.get(r[0])) for r in out)


@pytest.mark.parametrize("sorted_rows", [10_000, 3])
def test_draw_equals_a_full_sort(spark, monkeypatch, sorted_rows):
    monkeypatch.setattr(resample, "SORTED_ROWS", sorted_rows)
    rng = random.Random(3)
    vocabulary = ["apple", "Pear", "été", "x1", "2024", "ÀB", "naïve", "a" * 90, "😀"]
    text = lambda: rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=rng.randrange(60)))
    documents = [(i, text()) for i in range(700)] + [(700, None), (701, ""), (702, "?!")]
    target = [text() for _ in range(5)] + [None]
    got = resample.draw_like(spark.createDataFrame(documents, "doc_id long, text string").repartition(3), spark.createDataFrame([(t, 1) for t in target], "text string, bucket int"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain_draw(documents, target)


def test_repeated_rows_and_small_tables(spark):
    """Equal rows tie to the end, so one of them may be drawn and the next not."""
    documents = spark.createDataFrame([(5, "w " * 20)] * 15 + [(None, "w " * 20)] * 5, "doc_id long, text string")
    got = resample.draw_like(documents, documents.limit(0))
    assert sorted(r.rank for r in got.collect() if r.rank) == [1, 2]
    assert resample.draw_like(documents.limit(0), documents).collect() == []
    assert [r.rank for r in resample.draw_like(documents.limit(3), documents).collect()] == [None] * 3


def test_nth_smallest_with_ties(spark, monkeypatch):
    monkeypatch.setattr(resample, "SORTED_ROWS", 20)
    values = [random.Random(i).choice([1, 1, 1, 7, i]) for i in range(900)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for n in (1, 400, 700, 899, 900):
        wanted = sorted(values)[n - 1]
        assert resample.nth_smallest(rows, "v", n) == (wanted, sum(v < wanted for v in values))


def test_nth_smallest_of_two_values(spark, monkeypatch):
    monkeypatch.setattr(resample, "SORTED_ROWS", 20)
    rows = spark.range(1000).selectExpr("if(id % 2 = 0, -40, 1000) AS v")
    assert [resample.nth_smallest(rows, "v", n) for n in (500, 501)] == [(-40, 0), (1000, 500)]


def test_span_checksums():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    starts = np.array([0, 5, 5, 100, 7, 4990]); ends = np.array([0, 6, 70, 5000, 71, 5000])
    before = np.array([zlib.crc32(b"12:")] * 6)
    assert span_checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]
    assert span_checksums(data, starts, ends, before).tolist() == [zlib.crc32(b"12:" + data[a:b].tobytes()) for a, b in zip(starts, ends)]
