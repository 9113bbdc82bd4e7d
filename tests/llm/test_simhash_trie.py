"""Fingerprints and groups against all pairs of a small, clustered set."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshop.llm import simhash_trie as trie


def groups_by_all_pairs(prints, distance):
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= distance:
                group[max(root(a), root(b))] = min(root(a), root(b))
    return {p: root(p) for p in prints}


def clustered(n, seed):
    rng = random.Random(seed)
    prints = {0, 2**64 - 1, 1, 2**63}
    while len(prints) < n:
        p = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 40])):
            prints.add(p)
            for _ in range(rng.randint(1, 4)):
                p ^= 1 << rng.randrange(64)
    return sorted(prints)


@pytest.mark.parametrize("cell_rows", [20_000, 7])
def test_components_match_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(trie, "CELL_ROWS", cell_rows)
    prints = clustered(400, 1)
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    edges = trie.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 3).collect()
    plain = {(int(np.int64(e.u).view(np.uint64)), int(np.int64(e.v).view(np.uint64))) for e in edges}
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for u, v in plain:
        group[max(root(u), root(v))] = min(root(u), root(v))
    assert {p: root(p) for p in prints} == groups_by_all_pairs(prints, 3)


def test_groups_of_documents_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base), (9, base.upper()), (7, base + " more"), (4, None), (8, ""), (8, ""), (6, "one"), (None, "one"), (2, "other text here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("x"))
    got = {(r.doc_id, r.component_id) for r in trie.near_duplicates(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 3), (7, 3), (4, 4), (8, 4), (6, 6), (None, 6), (2, 2)}
    kept = trie.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6]
    assert trie.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_null_or_shared_ids_are_kept(spark):
    texts = [" ".join(f"{c}{i}" for i in range(60)) for c in "abcd"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (None, texts[3])]
    kept = trie.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(texts, [None, None, 7, 7]))


def test_hash_is_that_of_spark(spark):
    value = spark.range(1).select(F.xxhash64(F.lit("a b ç"))).first()[0]
    assert trie.fingerprint("A b ç") == int(np.int64(value).view(np.uint64))
