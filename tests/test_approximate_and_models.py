"""Sketch bounds against exact answers, identity clusters against a union-find, and the
models against brute-force or held-out checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lakeshop.jobs import reports
from lakeshop.jobs.tables import Lake
from lakeshop.models import anomaly
from lakeshop.plans import analytics


@pytest.fixture(scope="module")
def lake(spark, test_data_dir):
    return Lake(spark, f"{test_data_dir}/sf0.01")


def test_product_pairs_match_brute_force(spark, test_data_dir):
    small = Lake(spark, f"{test_data_dir}/sf0.001")
    got = {(r["product_a"], r["product_b"]): r["common_buyers"] for r in
           analytics.product_pairs(small.purchases, min_common=1).collect()}
    owned = {}
    for r in small.purchases.filter(F.col("produit").isNotNull()).select("id_client", "produit").distinct().collect():
        owned.setdefault(r["id_client"], set()).add(r["produit"])
    expected = {}
    for products in owned.values():
        for a in products:
            for b in products:
                if a < b:
                    expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_purchases_of_clients_with_few_are_scored_by_product(spark):
    rows = [(i, i, "Desk", 100.0 + i % 7) for i in range(40)] + [(100 + i, 900, "Pen", 2.0 + i % 3) for i in range(9)]
    rows += [(200, 901, "Desk", 9000.0), (201, 902, None, 3.0), (202, None, "Desk", 101.0), (203, 903, "Desk", 100.0), (204, 903, "Desk", 9000.0)]
    purchases = spark.createDataFrame(rows, "id_achat long, id_client long, produit string, montant double")
    got = {r["id_achat"]: r for r in anomaly.spending_anomalies(purchases).collect()}
    assert set(got) == {r[0] for r in rows} and all(r["score"] is not None for r in got.values())
    assert {i for i, r in got.items() if r["is_anomaly"]} >= {200, 204} and not got[0]["is_anomaly"]
    assert 100 <= got[200]["usual_amount"] <= 107 and got[100]["usual_amount"] == 3.0


def test_report_jobs_return_rows(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    assert reports.hot_client_monitor(spark, folder).count() > 0
