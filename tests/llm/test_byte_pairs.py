"""Byte-pair ids equal those of the tiktoken library, and decode to the same bytes."""

import random

import tiktoken

import corpus_pipeline
from marketlens.llm.byte_pairs import Encoder, decode_documents, default_ranks, encode_and_decode, encode_documents, read_ranks

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_equal_the_library(spark):
    """Texts are made up from letters, marks, digits, emoji and all kinds of white space."""
    ranks = read_ranks(default_ranks())
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    alphabet = list("aaabcdeethonißéñ 's't0129.,!#\n\t  ") + ["\x1c", "\x1f", "\x85", "\xa0", " ", "　", "😀", "é", "漢", "́", "٣", "²"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(4000)]
    texts += ["", None, "a" * 3000, " " * 5000 + "x", "<|endoftext|>", "it's we'LL"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    path = default_ranks()
    got = {r.doc_id: r for r in decode_documents(encode_documents(rows, path), path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode_ordinary(text or "")
        ids = [int.from_bytes(got[i].ids[k : k + 4], "little") for k in range(0, len(got[i].ids), 4)]
        assert ids == want, repr(text)
        assert bytes(got[i].decoded) == (text or "").encode()


def test_one_pass_encodes_and_decodes(spark):
    # Made-up texts; ids repeat or are missing.
    rows = spark.createDataFrame([(1, "it's we'LL 漢"), (1, None), (None, ""), (2, "ßéñ\t 12")], "doc_id long, text string")
    path = default_ranks()
    both = encode_and_decode(rows, path)
    plain = lambda df: sorted((str(r.doc_id), bytes(r.ids), bytes(r.decoded)) for r in df.collect())
    assert plain(both) == plain(decode_documents(encode_documents(rows, path), path))
    stage = corpus_pipeline.encode_tokens(spark, rows, "")
    assert stage._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_perfect_hash_fills_every_slot():
    ranks = read_ranks(default_ranks())
    assert sorted(Encoder(ranks).hash.keys) == sorted(ranks)
