"""Token files give back exactly the ids of the tokenizers library, in order."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from marketlens.llm.token_files import default_vocabulary, pack_ids, read_token_files, unpack_ids, write_token_files
from marketlens.session import fresh_dir


def test_payload_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 5000):
        ids = np.where(rng.random(n) < 0.05, rng.integers(0, 2**32, n), rng.integers(300, 900, n)).astype(np.uint32)
        counts = np.array([n // 2, n - n // 2])
        docs, back_counts, back = unpack_ids(pack_ids(np.array([-4, 9]), counts, ids))
        assert docs.tolist() == [-4, 9] and back_counts.tolist() == counts.tolist() and (back == ids).all()


def test_files_equal_the_library(spark):
    """Texts are made up from letters, marks, special-token strings and white space."""
    rng = random.Random(7)
    pieces = ["Thé", "abc", "ΑΣ", "Σ", " ", "  ", "\n", "\t", "\xa0", " ", "́", "e", "<|endoftext|>", "it's", "12", "!?", "İ", "漢字", "\x1c", "😀"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(1500)] + [None, "", "word " * 30000]
    ids = rng.sample(range(-50, 5000), len(texts))
    rows = spark.createDataFrame([*zip(ids, texts), (None, "no id")], "doc_id long, text string").repartition(5)
    library = Tokenizer.from_file(default_vocabulary())
    library.encode_special_tokens = True
    path = fresh_dir(spark, "token_test")
    write_token_files(rows, path, default_vocabulary())
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text) in zip(got, [(None, "no id"), *sorted(zip(ids, texts), key=lambda x: x[0])], strict=True):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert (row.doc_id, row.start, zlib.crc32(row.ids)) == (doc_id, start, zlib.crc32(want)), repr(text)[:200]
        start += len(want) // 4


def test_empty_table(spark):
    path = fresh_dir(spark, "token_test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, default_vocabulary())
    assert read_token_files(spark, path).collect() == []
