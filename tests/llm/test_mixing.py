"""Mixing against a step-by-step fill of the targets and a plain apportionment."""

import random

from pyspark.sql import functions as F

from lakeshop.llm import mixing


def fill(sizes, weights, share):
    """Targets by repeated sharing: cap what is full, share the rest again by weight."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 2 * sizes[s] <= level * weight[s]}
        for s in full or open_:
            target[s] = min(2 * sizes[s], level * weight[s])
            left -= target[s]
        open_ -= full or open_
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", "d", "é", None, "hot", "hot", "hot"]), "w " * rng.choice([0, 1, 30, 300])) for i in range(3000)]
    rows += [(3000, "tiny", "one two"), (3001, "empty", None), (3001, "empty", None), (None, "a", "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("mix", F.lit(0)).repartition(5)
    mixed, name = mixing.mix(docs)
    got = mixed.select("doc_id", "source", f"{name}.*").collect()
    assert len(got) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    want = fill(sizes, (5, 2, 1), 1.5)
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 * (1 + want[s])
        assert abs(taken[s] - want[s]) <= 64 + 0.01 * want[s]
    again = mixing.mix(docs.repartition(3))[0].select("doc_id", "source", f"{name}.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_quotas_are_those_of_highest_quotients(spark):
    rng = random.Random(3)
    shards = [("s", i, rng.randint(1, 5000)) for i in range(40)] + [("big", 0, 90_000)]
    df = spark.createDataFrame([(s, i, n, float(n) * 1.3) for s, i, n in shards], "source string, shard long, shard_size long, claim double")
    got = {(r.source, r.shard): r.blocks for r in mixing.apportion(df, 64, 2).collect()}
    seats, won = round(sum(n * 1.3 for *_, n in shards) / 64), {(s, i): 0 for s, i, _ in shards}
    room = {(s, i): 2 * -(-n // 64) for s, i, n in shards}
    for _ in range(seats):
        s, i, n = max((x for x in shards if won[x[:2]] < room[x[:2]]), key=lambda x: x[2] * 1.3 / (2 * won[x[:2]] + 1))
        won[s, i] += 1
    assert sum(got.values()) == seats and got == won


def test_mixed_documents_hold_the_taken_words(spark):
    rows = [(i, "ab"[i % 2], " ".join(f"w{j}" for j in range(i % 50)) + "\n") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed, name = mixing.mix(docs)
    want = {r.doc_id: r.taken for r in mixed.select("doc_id", f"{name}.taken").collect()}
    out = mixing.mixed_documents(docs)
    got = {}
    for r in out.collect():
        assert r.text.split() == rows[r.doc_id][2].split()[: len(r.text.split())]
        got[r.doc_id] = got.get(r.doc_id, 0) + len(r.text.split())
    assert out.columns == docs.columns and got == {k: v for k, v in want.items() if v}
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
