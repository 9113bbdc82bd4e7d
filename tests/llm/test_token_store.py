"""Token files: an exact round trip, whatever the text."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshop.llm import token_store as store

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary")
# Invented texts: blank, odd white space, marks after spaces, special-token strings, very long.
TEXTS = [None, "", "Hello, world's end", "a b c ́x\té İI", "<|endoftext|> x<|startoftext|>y", "ΑΣ Σ \x85\x1c z",
         "word " * 50_000, "x" * 5000, "\U0001f600\x00 1234 don't"]


def test_round_trip(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(store, "SHARD_BYTES", 1000)
    plain = Tokenizer.from_file(TOKENIZER)
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)] + [(None, "null id"), (7, "twice"), (7, "twice")]
    rows += [(1000 + i, f"document number {i} of many") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit(0)).repartition(5)
    path = str(tmp_path / "t")
    store.write_tokens(docs, path, TOKENIZER)
    got = sorted(store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [r[0] for r in want]
    start = 0
    for r, (_, text) in zip(got, want):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.ids, r.start, r.n_tokens) == (ids, start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert store.read_document(spark, path, 98) == plain.encode(TEXTS[2], add_special_tokens=False).ids + [1]
    assert store.read_document(spark, path, 5) is None


def test_no_documents(spark, tmp_path):
    store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), TOKENIZER)
    assert store.read_tokens(spark, str(tmp_path / "t")).count() == 0
