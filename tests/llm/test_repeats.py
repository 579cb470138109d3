"""Removed bytes equal those of a plain search for repeated strings."""

import random
from collections import Counter, defaultdict

from marketlens.llm import repeats
from marketlens.llm.repeats import LEAST, maximal_repeats, remove_repeats


def plain_removal(texts):
    data = [(text or "").encode() for text in texts]
    counts = Counter(t[i : i + LEAST] for t in data for i in range(len(t) - LEAST + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - LEAST + 1):
            if counts[t[i : i + LEAST]] > 1:
                gone[i : i + LEAST] = b"\1" * LEAST
        out.append(bytes(b for b, g in zip(t, gone) if not g))
    return data, out


def test_maximal_repeats_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(40):
        texts = [bytes(rng.choices(b"ab", k=rng.randrange(1, 40))) for _ in range(3)]
        places = defaultdict(list)
        for k, text in enumerate(texts):
            for i in range(len(text)):
                for j in range(i + 4, len(text) + 1):
                    places[text[i:j]].append((k, i))
        wider = lambda s, where: len({texts[k][i - 1 : i] if i else (k, i) for k, i in where}) > 1 and len({texts[k][i + len(s) : i + len(s) + 1] or (k, i) for k, i in where}) > 1
        want = {s: sorted(where) for s, where in places.items() if len(where) > 1 and wider(s, where)}
        got = {texts[t[0]][p[0] : p[0] + n]: sorted(zip(t.tolist(), p.tolist())) for n, t, p in maximal_repeats(texts, 4)}
        assert got == want


def test_removal_equals_a_plain_search(spark, monkeypatch):
    """Texts are made up: shared passages of several lengths, copies, periodic text and odd rows."""
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choices("abcdé fgh", k=n))
    passages = [prose(n) for n in (150, 190, 205, 260, 700)]
    texts = [prose(rng.randrange(300)) + rng.choice(passages) + prose(rng.randrange(300)) for _ in range(60)]
    texts += [texts[0], texts[1][5:], "ab" * 400, "x" * 199, "x" * 200, None, "", None, passages[4][:400] + "!" + passages[4][400:]]
    texts += [prose(40) + passages[3] for _ in range(30)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)], "doc_id long, text string, start int")
    data, want = plain_removal([*texts, texts[0]])
    for limit in (500, 5):
        monkeypatch.setattr(repeats, "GROUP_ZONES", limit)
        got = remove_repeats(df).collect()
        assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == sorted((i % len(texts), len(d), w) for i, (d, w) in enumerate(zip(data, want)))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
