"""Importance resampling against a plain count of every word run."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from lakeshop.llm import importance


def runs(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def bucket(run):
    return zlib.crc32(run.encode()) % 10_000


def test_same_draw_as_a_plain_count(spark):
    rng = random.Random(1)
    vocabulary = ["data", "Spark", "été", "x1", "the", "日本", "n" * 70, "of", "B", "zebra"]
    texts = [rng.choice([" ", ", ", "--\n"]).join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 19, 20, 40, 90]))) for _ in range(400)]
    texts += [None, "", " .,;", "same text " * 15, "same text " * 15, "ab " * 100_000, "".join(chr(97 + i % 26) for i in range(9999))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "word " * 30)]
    target = ["data of the zebra", None, "Spark data, spark DATA"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("other")).repartition(3)
    got = {r.doc_id: r for r in importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}

    counted = {i: runs(t) for i, t in rows}
    s = Counter(bucket(r) for _, rs in counted.values() for r in rs)
    t = Counter(bucket(r) for text in target for r in runs(text)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000)))) for b in s}
    scores = {}
    for i, (n_words, rs) in counted.items():
        weight = sum(gain[bucket(r)] for r in rs)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(rs), weight, score)
        if n_words >= 20:
            scores[i] = score
    best = sorted(scores, key=lambda i: (-scores[i], -1 if i is None else i))[:5 * len(scores) // 100]
    assert {i: r.rank for i, r in got.items() if r.rank} == {i: n for n, i in enumerate(best, 1)} and len(got) == len(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two three " * 8)] * 3, "doc_id long, text string")
    assert importance.resample(none, some).count() == 0
    assert [r.rank for r in importance.resample(some, none, percent=50).orderBy("rank").collect()] == [None, None, 1]
