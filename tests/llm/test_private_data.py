"""Personal data equals a plain search by format; contexts reveal what formats miss."""

import random
import re

from marketlens.llm.private_data import contexts, find_private_data, identifier_like, known_formats, passes_luhn, redact, trusted_patterns


def plain_search(text):
    out = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append((*m.span(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((*m.span(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((*m.span(), "phone"))
    return sorted(out, key=lambda x: (x[0], ["email", "ip", "card", "phone"].index(x[2])))


def test_formats_equal_a_plain_search():
    """Texts are made up from fragments of identifiers; none is real."""
    rng = random.Random(9)
    pieces = ["a", "b.c", "@", "x.org", ".", "1", "25", "255", "256", "0", " ", "-", "+", "(", ")", "4111 1111 1111 1111", "é", "٣", "+1 202 555", "%", "\n", "000"]
    for _ in range(30000):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        assert known_formats(text) == plain_search(text), repr(text)
    assert known_formats("1" * 200_000) == []


def test_context_reveals_identifiers_and_redaction(spark):
    """Names and numbers are made up; "desk NNNNN" is a phone in a form of its own."""
    rows = [(i, f"some words then call desk +1 202 555 01{i:02d} today ok", 1) for i in range(40)]
    rows += [(100, "other words, call desk 55501-77 today", 1), (101, "a part number 55501-99 here", 1), (102, None, 1), (103, "", 1), (None, "me@b.example.org", 1), (None, "me@b.example.org", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row_key int")
    got = {r.doc_id: r for r in find_private_data(documents).collect()}
    assert [(s.kind, s.start, s.end) for s in got[100].found] == [("phone", 23, 31)]
    assert not got[101].found and not got[102].base and not got[103].base and got[None].base[0].kind == "email"
    clean = redact(documents)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == documents.columns and clean.count() == len(rows)
    assert texts[100] == "other words, call desk <phone> today" and texts[None] == "<email>" and texts[102] is None


def test_identifiers_in_groups_are_one_string():
    """Numbers are made up."""
    found = lambda text: [text[a:b] for a, b in identifier_like(text, known_formats(text))]
    assert found("desk 202 555 0101, or (202) 555-0102.") == ["202 555 0101", "(202) 555-0102"]
    assert found("card 4111 1111 1111 1112 and 06 12 34 56 78 at 10-12") == ["4111 1111 1111 1112", "06 12 34 56 78"]
    assert found("host 10.0.0.1 12345 in 2024. 15 came (55501)") == ["12345", "55501"]
    assert found("key " + "k123" * 50) == ["k123" * 50]


def test_context_reveals_grouped_numbers(spark):
    """Numbers are made up."""
    rows = [(i, f"some words then call desk +1 202 555 01{i:02d} today ok") for i in range(40)] + [(100, "please call desk 202 555 0101 today")]
    texts = {r.doc_id: r.text for r in redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[100] == "please call desk <phone> today"


def test_long_neighbours_count_whole():
    """Words and number are made up."""
    long = "a" * 70
    text = f"call {long} 55501-77 {long}b, then 55501-78,55501-79"
    spans = [(76, 84), (text.index("55501-78"), text.index("55501-78") + 8), (text.index("55501-79"), len(text))]
    assert contexts(text, spans) == [
        [f"call {long} _", f"{long} _ {long}b"],
        [f"{long}b then _", "then _ "],
        ["55501-78  _"],
    ]


def test_columns_of_any_name_are_kept(spark):
    """The address is made up."""
    names = ["doc_id", "text", "_private_row_key", "_private_spans", "_PRIVATE_SPANS_"]
    rows = spark.createDataFrame([(1, "to me@b.example.org", 2, "x", 3.0)], names)
    assert [tuple(r) for r in redact(rows).collect()] == [(1, "to <email>", 2, "x", 3.0)] and redact(rows).columns == names


def test_trust_spreads_to_the_end_of_a_chain(spark):
    """Made-up strings: each pattern is trusted once the one before it has revealed a string of both."""
    rows = [("0", "seed8", "phone")] + [(str(k), f"seed{i}", "phone") for k in range(6) for i in range(8)]
    rows += [(str(k), f"new{i}", None) for k in range(6) for i in (k - 1, k) if i >= 0]
    assert sorted(r.pattern for r in trusted_patterns(spark.createDataFrame(rows, "pattern string, value string, kind string")).collect()) == list("012345")


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert find_private_data(documents).collect() == [] and redact(documents).collect() == []
