"""Reports whose plans must stay cheap on large tables, with their results checked by hand-made counts."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakeshop.operators import relational
from lakeshop.plans import analytics, quality, silver
from tests import edge_data as E


@pytest.fixture()
def plan(capsys):
    """The text of a table's plan as it ran last, or as it is planned."""
    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]
    return text


@pytest.mark.parametrize("size, slide", [(60, 15), (50, 15), (30, 30)])
def test_sliding_windows_count_each_buyer_once(spark, plan, size, slide):
    rng, start = random.Random(1), dt.datetime(1969, 12, 31, 20)
    rows = [(rng.choice([1, 1, 1, 2, 3]), start + dt.timedelta(seconds=rng.randrange(0, 90_000, 300)), rng.randrange(1, 9999) / 100)
            for _ in range(400)] + [(1, None, 5.0)]
    got = analytics.hourly_buyers_sliding(
        spark.createDataFrame(rows, "id_client bigint, date_achat timestamp_ntz, montant double"), size, slide)
    expected, epoch = {}, dt.datetime(1970, 1, 1)
    for client, at, amount in rows[:-1]:
        first = epoch + (at - epoch) // dt.timedelta(minutes=slide) * dt.timedelta(minutes=slide)
        for back in range(size // slide + 1):
            window = first - dt.timedelta(minutes=slide * back)
            if at < window + dt.timedelta(minutes=size):
                expected.setdefault(window, []).append((client, amount))
    assert {r["window_start"]: (r["window_end"], r["buyers"], r["nb_ventes"], r["revenu_total"]) for r in got.collect()} == {
        w: (w + dt.timedelta(minutes=size), len({c for c, _ in v}), len(v), round(sum(round(a * 100) for _, a in v) / 100, 2))
        for w, v in expected.items()}
    assert "Expand" not in plan(got)  # purchases aren't copied into each of their windows


def test_product_pairs_with_a_client_who_bought_everything(spark):
    rng = random.Random(2)
    owned = {c: set(rng.sample(range(12), rng.randrange(1, 8))) for c in range(40)} | {99: set(range(20_000))}
    purchases = spark.createDataFrame([(c, f"p{p:05d}") for c, ps in owned.items() for p in ps], "id_client bigint, produit string")
    for least in (2, 9):
        expected = {}
        for a, b in combinations(range(12), 2):
            n = sum(a in ps and b in ps for ps in owned.values())
            if n >= least:
                expected[f"p{a:05d}", f"p{b:05d}"] = n
        got = analytics.product_pairs(purchases, least).collect()
        assert {(r["product_a"], r["product_b"]): r["common_buyers"] for r in got} == expected


def test_outliers_are_found_without_gathering_a_product(spark, plan):
    rows = [(i, f"p{i % 3}", 100 + i / 100) for i in range(3_000)] + [(-1, "p0", 9000.0), (-2, "same", 1.0), (-3, None, 1e6)]
    got = quality.amount_outliers(spark.createDataFrame(rows, "id_achat bigint, produit string, montant double"))
    # Purchases are the only table with ids, and are joined by product and amount.
    join = next(line for line in plan(got).splitlines() if "Join" in line)
    assert "produit" in join.split("], [")[0] and "montant" in join.split("], [")[0]
    assert [(r["id_achat"], r["median_amount"]) for r in got.collect()] == [(-1, 115.0)]


def test_copies_are_counted_among_ids_on_several_lines_only(spark, plan):
    at = dt.datetime(2024, 1, 1)
    columns = "id_achat bigint, id_client bigint, date_achat string, montant string, produit string, source_file string, source_line bigint, landed_at timestamp_ntz"
    purchases = spark.createDataFrame([
        (1, 1, "d", "5", None, "a", 1, at), (1, 1, "d", "5", None, "a", 1, at),  # one line loaded twice
        (2, 1, "d", "5", None, "a", 2, at), (2, 1, "d", "6", None, "b", 1, at), (2, 1, "d", "5", None, "b", 2, at),
        (3, 1, "d", "5", None, "a", 3, at)], columns)
    clients = spark.createDataFrame([], "id_client bigint, nom string, email string, date_inscription string, pays string, "
                                        "source_file string, source_line bigint, landed_at timestamp_ntz")
    got = quality.conflicting_copies(clients, purchases)
    assert [tuple(r) for r in got.collect()] == [("achat", 2, 3, 2, "a", 2)]
    text = plan(got)
    assert text.index("Expand") < text.index("Window")  # lines are picked first, and copied for counting after


def test_purchases_are_not_sorted_by_client(spark, plan):
    clients = silver.silver_clients(E.raw_clients(spark), E.AS_OF)
    raw = E.raw_purchases(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many clients
    try:
        for df in (silver.silver_purchases(raw, clients), silver.orphan_purchases(raw, clients), silver.purchase_rejects(raw, clients)):
            text = plan(df)
            assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_tables_are_dealt_out_into_more_parts(spark, monkeypatch):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    rows = spark.range(10 * usual + 25)
    assert relational.deal_out(rows, "id").rdd.getNumPartitions() == usual + 3


def test_a_part_of_a_large_table_has_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 1000)
    dealt = relational.deal_out(spark.range(3_500), "id")  # few enough bytes for Spark to put all parts together
    sizes = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 4 and max(r["count"] for r in sizes) < 1100


def test_purchases_are_dealt_out_before_they_are_added_up_per_client(spark, plan):
    day = dt.datetime(2024, 1, 5)
    rows = [(1, day, "a", 1.0), (1, day, "a", 2.0), (2, day, "a", 4.0), (2, day, "b", 8.0), (3, day, "b", 16.0), (1, None, None, 32.0)]
    purchases = spark.createDataFrame(rows, "id_client bigint, date_achat timestamp_ntz, produit string, montant double")
    clients = spark.createDataFrame([(1, "X"), (2, "X"), (3, None)], "id_client bigint, pays string")
    months, products = analytics.country_monthly_sales(clients, purchases), analytics.country_product_revenue(clients, purchases)
    assert [tuple(r) for r in months.collect()] == [("X", "2024-01", 4, 15.0, 3.75, 2)]
    assert {tuple(r)[:5] for r in products.collect()} == {("X", "a", 3, 7.0, 2), ("X", "b", 1, 8.0, 1)}
    for df in (months, products):
        text = plan(df)
        assert text.rindex("HashAggregate(keys=[id_client") < text.index("REPARTITION_BY")


def test_amounts_are_parsed_once_to_filter_them(spark, plan):
    valid = silver.clean_purchase_columns(E.raw_purchases(spark)).filter(silver.valid_amount(F.col("montant")))
    assert plan(valid).count("[eE]") == 2  # the pattern of amounts: in the filter and in the result
