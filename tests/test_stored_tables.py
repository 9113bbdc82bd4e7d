"""Jobs store their tables, answer from stored ones, and keep the table they replace."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from lakeshop.functions.numeric import money_sum
from lakeshop.jobs import pipeline, reports, tables
from lakeshop.plans import gold, silver
from lakeshop.sources.raw import RAW_CLIENTS_SCHEMA, RAW_PURCHASES_SCHEMA
from tests import edge_data as E


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return E.write_landing_zone(spark, str(tmp_path_factory.mktemp("landing")))


@pytest.mark.parametrize("job, path", [
    (tables.silver_clients, "silver_clients"), (tables.silver_purchases, "silver_achats"),
    (tables.purchase_rejects, "silver_achats_rejects"), (tables.client_summary, "gold/client_summary"),
    (tables.product_analytics, "gold/product_analytics"), (tables.monthly_sales, "gold/monthly_sales"),
    (tables.country_analytics, "gold/country_analytics")])
def test_table_jobs_write_and_replace_their_table(spark, data, tmp_path, job, path):
    lake = str(tmp_path)
    first = job(spark, data, E.AS_OF, lake).collect()
    assert spark.read.parquet(f"{lake}/{path}").count() == len(first) > 0
    assert sorted(map(str, job(spark, data, E.AS_OF, lake).collect())) == sorted(map(str, first))
    assert len(glob.glob(f"{lake}/{path}.replaced-*")) == 1


def test_lookup_reads_only_stored_gold(spark, data, tmp_path):
    lake = str(tmp_path)
    pipeline.gold_refresh(spark, data, lake, E.AS_OF)
    found = tables.client_lookup(spark, "/no/such/folder", client_id=1, lake_dir=lake)
    assert [os.path.relpath(f.removeprefix("file://"), lake).split("/part-")[0] for f in found.inputFiles()] == ["gold/client_summary"]
    assert [r.montant_total for r in found.collect()] == [160.25]
    panels = tables.dashboard_snapshot(spark, "/no/such/folder", lake_dir=lake)
    assert [(r.rank, r.label, r.value) for r in panels.filter("panel = 'client'").orderBy("rank").limit(2).collect()] == [
        (1, "Anne O'Neil", 160.25), (2, "Jean-Luc Roy", 50.0)]


def test_latest_copies_change_revenue(spark, data):
    """Purchase 2 was corrected from 50 to 999, purchase 4 from -5 to 70."""
    got = {r.annee_mois: tuple(r)[1:] for r in reports.correction_impact(spark, data, E.AS_OF).collect()}
    assert got == {"2024-01": (3, 200.0, 3, 1149.0, 949.0), "2024-02": (2, 50.25, 3, 120.25, 70.0)}


def test_generated_clients(spark, tmp_path):
    def rows(folder):
        return pipeline.generate_clients(spark, "", 500, output_dir=f"{tmp_path}/{folder}").orderBy("id_client").collect()

    clients = rows("a")
    assert [r.id_client for r in clients] == list(range(1, 501)) and clients == rows("b")
    assert len({r.email for r in clients}) == 500 and len({r.pays for r in clients}) == 9
    assert "2022-01-01" <= str(min(r.date_inscription for r in clients)) <= str(max(r.date_inscription for r in clients)) <= "2025-01-01"
    written = spark.read.option("header", True).csv(f"{tmp_path}/a")
    assert written.filter(F.col("nom").isNotNull()).count() == 500


def test_client_history_keeps_each_change(spark, tmp_path):
    # Made-up client lines: a copy that differs in case, a move, and a return to the first country.
    lines = [(1, "ann lee", "a@x.org", "2024-01-01", "France"), (1, " ANN LEE", "A@x.org", "2024-01-01", "france"),
             (1, "Ann Lee", "a@x.org", "2024-01-01", None), (1, "Ann Lee", "a@x.org", "2024-01-01", "France"),
             (2, None, None, None, None), (2, "NA", "", "bad", "null")]
    rows = [(*r, f"f{i}", 2, E.LANDED + dt.timedelta(days=i)) for i, r in enumerate(lines)]
    spark.createDataFrame(rows + rows[:1], RAW_CLIENTS_SCHEMA).write.parquet(f"{tmp_path}/data/raw_clients.parquet")
    found = tables.client_history(spark, f"{tmp_path}/data", f"{tmp_path}/lake").orderBy("id_client", "version").collect()
    day = lambda n: E.LANDED + dt.timedelta(days=n)
    assert [(r.id_client, r.version, r.nom, r.pays, r.valid_from, r.valid_to) for r in found] == [
        (1, 1, "Ann Lee", "France", day(0), day(2)), (1, 2, "Ann Lee", None, day(2), day(3)),
        (1, 3, "Ann Lee", "France", day(3), None), (2, 1, None, None, day(4), None)]
    assert spark.read.parquet(f"{tmp_path}/lake/client_history").count() == 4


def test_withdrawn_file_stays_out(spark, tmp_path):
    # Made-up purchases: the second file repeats purchase 1, whose first copy had a bad amount.
    lines = [(1, 1, "2024-01-05", "-5", "Mouse", "a"), (2, 1, "2024-01-06", "10", "Mouse", "a"),
             (1, 1, "2024-02-05", "7.5", "Mouse", "b"), (3, 1, "2024-03-01", "1", "Mouse", "b")]
    data, lake = f"{tmp_path}/data", f"{tmp_path}/lake"
    E.raw_clients(spark).write.parquet(f"{data}/raw_clients.parquet")
    spark.createDataFrame([(*r[:5], r[5], i, E.LANDED + dt.timedelta(days=r[5] == "b")) for i, r in enumerate(lines)],
                          RAW_PURCHASES_SCHEMA).write.parquet(f"{data}/raw_achats.parquet")
    impact = tables.withdraw_purchase_file(spark, data, as_of=E.AS_OF, lake_dir=lake).orderBy("annee_mois").collect()
    assert list(map(tuple, impact)) == [("2024-01", 1, 10.0, 0, 0.0), ("2024-02", 0, 0.0, 1, 7.5), ("2024-03", 1, 1.0, 1, 1.0)]
    pipeline.silver_refresh(spark, data, lake, E.AS_OF)
    assert sorted(r.id_achat for r in spark.read.parquet(f"{lake}/silver_achats").collect()) == [1, 3]
    assert [r.annee_mois for r in spark.read.parquet(f"{lake}/gold/monthly_sales").orderBy("annee_mois").collect()] == ["2024-02", "2024-03"]


def test_only_purchases_of_a_withdrawn_file_are_cleaned_again(spark):
    # Made-up purchases: the file "a" holds the first copies of 1 and of the missing id.
    lines = [(1, 1, "2024-01-05", "5", "Mouse", "a"), (None, 1, "2024-01-06", "10", "Mouse", "a"), (2, 1, "2024-02-04", "3", "Mouse", "b"),
             (1, 1, "2024-02-05", "7.5", "Mouse", "b"), (None, 1, "2024-02-06", "8", "Mouse", "b")]
    raw = spark.createDataFrame([(*r, i, E.LANDED + dt.timedelta(days=r[5] == "b")) for i, r in enumerate(lines)], RAW_PURCHASES_SCHEMA)
    clients = silver.silver_clients(E.raw_clients(spark), E.AS_OF)
    stored = silver.silver_purchases(raw, clients, E.AS_OF).withColumn("produit", F.lit("Stored"))
    rows = silver.purchases_without_file(stored, raw, clients, "a", E.AS_OF).collect()
    assert {(r.id_achat, r.montant, r.produit) for r in rows} == {(1, 7.5, "Mouse"), (None, 8.0, "Mouse"), (2, 3.0, "Stored")}
    assert len(rows) == 3


def test_extreme_amounts_reach_gold(spark):
    amounts = spark.createDataFrame([("big", 1e40), ("big", 2.5), ("tiny", 4e-7), ("tiny", 4e-7), ("none", None)], "k string, v double")
    sums = {r.k: r.s for r in amounts.groupBy("k").agg(money_sum(F.col("v")).alias("s")).collect()}
    assert sums == {"big": 1e40, "tiny": 8e-7, "none": None}
    clients = silver.silver_clients(E.raw_clients(spark), E.AS_OF)
    purchases = silver.silver_purchases(E.raw_purchases(spark), clients, E.AS_OF).withColumn("montant", F.lit(1e40))
    assert gold.client_summary(clients, purchases, E.AS_OF).filter("id_client = 1").first().montant_total >= 1e40
    assert gold.country_analytics(clients, purchases, E.AS_OF).agg(F.max("revenu_total")).first()[0] >= 1e40
