"""Leaked items against a comparison of every window with every item."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lakeshop.llm import decontaminate


def similarity(a, b):
    a, b = (Counter(tuple(x[i:i + 5]) for i in range(len(x) - 4)) for x in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_matches_every_window_compared(spark):
    rng = random.Random(2)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") + rng.choice(["", "x", "y"])
    items = [[word() for _ in range(n)] for n in (5, 12, 30, 30, 60, 61)] + [["re", "peat"] * 12]
    docs = []
    for i in range(60):
        text = [word() for _ in range(rng.randint(0, 80))]
        item = list(rng.choice(items))
        if i % 4 == 0 and len(item) > 20:
            item[rng.choice([0, 1, len(item) // 2, -1])] = "changed"
        if i % 4 == 1 and len(item) > 20:
            item = item[2:]
        at = rng.randint(0, len(text))
        docs.append(text[:at] + (item if i % 5 else []) + text[at:])
    rows = [(i, "\n ".join(d).title() if i % 2 else " ".join(d)) for i, d in enumerate(docs)]
    rows += [(100, None), (101, ""), (102, " ".join(items[4] * 2)), (102, " ".join(items[4] * 2)), (None, " ".join(items[5]))]
    bench = [(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, "too short"), (None, "null id of an item here")]
    found = decontaminate.benchmark_leaks(
        spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit(0)),
        spark.createDataFrame(bench, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    want = {}
    for i, text in rows:
        words = (text or "").lower().split()
        for k, item in enumerate(items):
            best = max((similarity(words[s:s + len(item)], item) for s in range(max(1, len(words) - 4))), default=0)
            if best >= 0.8:
                want[i, k] = best
    assert set(got) == set(want) and len(want) > 20
    assert all(abs(got[k] - want[k]) < 0.04 for k in want)


def test_drop_keeps_clean_documents(spark):
    item = " ".join(f"q{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"see {item} there"), (2, "clean " * 9), (None, "x"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs.withColumn("leaked", F.lit(1)), bench).collect()} == {2, 3, None}
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == 4


def test_drop_goes_by_document_not_by_id(spark):
    item = " ".join(f"q{i}" for i in range(30))
    rows = [(None, f"see {item} there"), (None, "clean"), (5, item), (5, "also clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert {(r.doc_id, r.text) for r in decontaminate.drop_contaminated(docs, bench).collect()} == {(None, "clean"), (5, "also clean")}


def test_short_items_are_found_whole(spark):
    rows = [(1, "A red\nfox ran"), (2, "red the fox"), (3, "fox"), (4, "red foxes"), (5, None), (None, "one red fox and a red fox")]
    bench = [(0, "Red fox"), (1, "a red fox ran"), (2, "ran"), (3, " "), (4, "not there at all")]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                          spark.createDataFrame(bench, "item_id long, text string"))
    got = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.similarity) for r in found.collect()}
    assert got == {(1, 0, 1, 2, 1.0), (1, 1, 0, 4, 1.0), (1, 2, 3, 1, 1.0), (None, 0, 1, 2, 1.0)}
