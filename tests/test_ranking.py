"""Distributed ranks and positions against a brute-force ranking in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeshop.operators.ranking import rank_by_value, row_positions, value_prefix


def brute_rows_before(rows, descending):
    out = {}
    for key, group, value in rows:
        if value is None:
            out[key] = None
            continue
        same = [v for _, g, v in rows if g == group and v is not None]
        out[key] = sum(1 for v in same if (v > value if descending else v < value))
    return out


def test_rank_by_value_with_ties_groups_and_a_hot_value(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        group = rng.choice(["a", "b", "c"])
        # a third of the rows share one value; the rest spread out, with a few nulls
        value = 5.0 if i % 3 == 0 else (None if i % 97 == 0 else float(rng.randint(0, 200)))
        rows.append((i, group, value))
    df = spark.createDataFrame(rows, "k long, g string, v double")
    for descending in (False, True):
        got = {r["k"]: r["rows_before"] for r in
               rank_by_value(df, "v", partition_by=["g"], descending=descending, ranges=8).collect()}
        assert got == brute_rows_before(rows, descending)


def test_value_prefix_sums(spark):
    rows = [(i, float(i % 17), float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, v double, w double")
    got = {r["v"]: (r["n"], r["n_before"], r["w_before"]) for r in
           value_prefix(df, "v", {"w": F.sum("w")}, ranges=4).collect()}
    for v, (n, n_before, w_before) in got.items():
        assert n == sum(1 for _, x, _ in rows if x == v)
        assert n_before == sum(1 for _, x, _ in rows if x < v)
        assert w_before == sum(w for _, x, w in rows if x < v)


def test_row_positions_number_a_total_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, *range(40)])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, t long")
    order = [F.col("t").desc_nulls_last(), F.col("id").asc()]
    key = F.coalesce(-F.col("t").cast("double"), F.lit(float("inf")))
    got = {r["id"]: r["position"] for r in row_positions(df, order, key, ranges=8).collect()}
    expected_order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected_order)}
