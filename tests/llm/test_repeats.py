"""Removed words and bytes against a plain search through all windows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lakeshop.llm import repeats
from lakeshop.llm.repeated_bytes import remove_repeated_bytes
from lakeshop.llm.repeated_words import remove_repeated_words


def removed(texts, window, within):
    """Per document (id, tokens), which tokens an earlier window covers."""
    first = {}
    for doc, tokens in texts:
        for i in range(len(tokens) - window + 1):
            key = tuple(tokens[i:i + window])
            first[key] = min(first.get(key, (doc, i)), (doc, i))
    out = []
    for doc, tokens in texts:
        gone = [False] * len(tokens)
        for i in range(len(tokens) - window + 1):
            d, j = first[tuple(tokens[i:i + window])]
            if d < doc or within and (d, j) < (doc, i):
                gone[i:i + window] = [True] * window
        out.append(gone)
    return out


def corpus():
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "of", "a"]) if rng.random() < 0.5 else f"w{rng.randrange(300)}é"
    passages = [[word() for _ in range(rng.choice([5, 13, 14, 30, 70]))] for _ in range(12)]
    texts = []
    for _ in range(120):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += [word() for _ in range(rng.randint(0, 25))] + rng.choice(passages)
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    texts += [texts[3], texts[3], "spam " * 40, "spam " * 60, "a b " * 50, "b a " * 30, None, "", "\n", "x" * 350, "x" * 90]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("batch", [2_000_000, 300])
def test_words(spark, monkeypatch, batch):
    monkeypatch.setattr(repeats, "BATCH_TOKENS", batch)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1)).repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_words(docs).collect()}
    want = {}
    for (doc, text), gone in zip(rows, removed([(d, (t or "").split()) for d, t in rows], 13, False)):
        words = (text or "").split()
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        want[doc] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert got == want and sum(w[1] for w in want.values()) > 1000


def test_bytes(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_TOKENS", 3000)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_bytes(docs).collect()}
    want = {}
    for (doc, text), gone in zip(rows, removed([(d, (t or "").encode()) for d, t in rows], 100, True)):
        data = (text or "").encode()
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not before for before, g in zip([False, *gone], gone))
        want[doc] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    assert got == want


def test_null_and_repeated_ids_and_no_rows(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_words(docs).collect()) == [(0, 0), (2, 0), (4, 40), (4, 40)]
    assert remove_repeated_bytes(docs).count() == 4
    assert remove_repeated_words(docs.limit(0)).count() == 0 and remove_repeated_bytes(docs.limit(0)).count() == 0


def test_spans_stay_with_their_text_where_ids_are_shared(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    texts = [(-5, passage), (7, f"{'start ' * 12}{passage} end"), (7, "short"), (7, "x y z " + passage), (7, "x y z " + passage), (8, "other " * 3)]
    for ids in ({}, {-5: None}, {7: None, -5: None}):
        docs = [(ids.get(d, d), t) for d, t in texts]
        frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
        first = [(-(2**63) if d is None else d, t) for d, t in docs]
        words = removed([(d, t.split()) for d, t in first], 13, False)
        got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_words(frame).collect())
        assert got == sorted((d or 0, len(g), sum(g)) for (d, _), g in zip(docs, words))
        data = removed([(d, t.encode()) for d, t in first], 100, True)
        got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_repeated_bytes(frame).collect())
        assert got == sorted((d or 0, len(g), sum(g)) for (d, _), g in zip(docs, data))
