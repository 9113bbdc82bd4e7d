"""Silver and gold tables on the hand-made dirty landing zone, with values worked out
by hand from the cleaning and aggregation rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshop.plans import gold, quality, serving, silver
from tests import edge_data as E


@pytest.fixture(scope="module")
def edge(spark):
    rc, ra = E.raw_clients(spark), E.raw_purchases(spark)
    clients = silver.silver_clients(rc, E.AS_OF)
    purchases = silver.silver_purchases(ra, clients, E.AS_OF)
    return {"raw_clients": rc, "raw_purchases": ra, "clients": clients, "purchases": purchases}


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_silver_clients(edge):
    got = rows_by(edge["clients"], "id_client")
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1]["nom"] == "Anne O'Neil" and got[1]["email"] == "anne@example.com" and got[1]["pays"] == "France"
    assert got[2]["nom"] == "Jean-Luc Roy" and got[2]["pays"] == "Uk"
    assert got[3]["email"] is None and got[3]["date_inscription"] is None and got[3]["pays"] == "France"
    assert got[5]["pays"] is None
    assert {k for k, v in got.items() if v["is_email_valid"]} == {1, 4, 5}


def test_silver_purchases_and_rejects(edge, spark):
    kept = rows_by(edge["purchases"], "id_achat")
    assert sorted(kept) == [1, 2, 3, 7, 8, 9]
    assert kept[2]["montant"] == 50.0 and kept[2]["produit"] == "Mouse"
    assert kept[7]["date_achat"] is None and kept[7]["produit"] == "Usb2Go" and kept[7]["jour_semaine"] is None
    assert kept[8]["produit"] is None and kept[8]["jour_semaine"] == "Thursday"
    rejects = silver.purchase_rejects(edge["raw_purchases"], edge["clients"], E.AS_OF).collect()
    reasons = sorted((r["id_achat"], r["reason"]) for r in rejects)
    assert reasons == [
        (2, "duplicate"), (4, "amount"), (4, "duplicate"), (5, "amount"), (6, "orphan"),
        (10, "amount"), (11, "amount"), (12, "amount"),
    ]
    # raw rows = kept rows + rejected rows
    assert edge["raw_purchases"].count() == len(kept) + len(rejects)
    orphans = silver.orphan_purchases(edge["raw_purchases"], edge["clients"], E.AS_OF).collect()
    assert [r["id_achat"] for r in orphans] == [6]


def test_client_summary(edge):
    got = rows_by(gold.client_summary(edge["clients"], edge["purchases"], E.AS_OF), "id_client")
    expected = {
        1: (3, 160.25, 53.42, 10.25, 100.0, "Laptop", 365, 160.25),
        2: (1, 50.0, 50.0, 50.0, 50.0, "Mouse", 0, 18250.0),
        3: (1, 30.0, 30.0, 30.0, 30.0, "Usb2Go", None, None),
        4: (0, 0.0, 0.0, None, None, None, 184, 0.0),
        5: (1, 40.0, 40.0, 40.0, 40.0, "Laptop", -1, -14600.0),
    }
    cols = ("nb_achats", "montant_total", "montant_moyen", "montant_min", "montant_max",
            "produit_favori", "jours_depuis_inscription", "valeur_client")
    for cid, values in expected.items():
        assert tuple(got[cid][c] for c in cols) == values, cid


def test_product_analytics(edge):
    got = rows_by(gold.product_analytics(edge["purchases"], E.AS_OF), "produit")
    assert {k: (v["nb_ventes"], v["revenu_total"], v["prix_moyen"], v["nb_clients_uniques"], v["part_marche_pct"])
            for k, v in got.items()} == {
        "Laptop": (2, 140.0, 70.0, 2, 51.85),
        "Mouse": (2, 100.0, 50.0, 2, 37.04),
        "Usb2Go": (1, 30.0, 30.0, 1, 11.11),
    }


def test_monthly_sales(edge):
    got = rows_by(gold.monthly_sales(edge["purchases"], E.AS_OF), "annee_mois")
    assert {k: (v["nb_ventes"], v["revenu_total"], v["panier_moyen"], v["nb_clients_uniques"], v["top_produit"])
            for k, v in got.items()} == {
        "2024-01": (3, 200.0, 66.67, 2, "Laptop"),
        "2024-02": (2, 50.25, 25.12, 2, "Laptop"),
    }


def test_country_analytics_and_kpis(edge):
    countries = gold.country_analytics(edge["clients"], edge["purchases"], E.AS_OF)
    got = rows_by(countries, "pays")
    assert {k: (v["nb_achats"], v["revenu_total"], v["panier_moyen"], v["nb_clients_actifs"],
                v["nb_clients_total"], v["revenu_par_client"], v["taux_conversion_pct"])
            for k, v in got.items()} == {
        "France": (4, 190.25, 47.56, 2, 2, 95.12, 100.0),
        "Uk": (1, 50.0, 50.0, 1, 1, 50.0, 100.0),
        "Canada": (0, 0.0, None, 0, 1, 0.0, 0.0),
    }
    summary = gold.client_summary(edge["clients"], edge["purchases"], E.AS_OF)
    products = gold.product_analytics(edge["purchases"], E.AS_OF)
    kpis = gold.global_kpis(summary, countries, products).collect()
    assert [tuple(r) for r in kpis] == [(5, 6, 280.25, 46.71, "France", "Laptop")]


def test_kpis_on_empty_tables(edge):
    summary = gold.client_summary(edge["clients"], edge["purchases"], E.AS_OF).limit(0)
    countries = gold.country_analytics(edge["clients"], edge["purchases"], E.AS_OF).limit(0)
    products = gold.product_analytics(edge["purchases"], E.AS_OF).limit(0)
    kpis = gold.global_kpis(summary, countries, products).collect()
    assert [tuple(r) for r in kpis] == [(0, 0, 0.0, 0.0, "N/A", "N/A")]


def test_serving_queries(edge):
    summary = gold.client_summary(edge["clients"], edge["purchases"], E.AS_OF)
    page = serving.list_clients(summary, page=1, page_size=2).collect()
    assert [(r["rank"], r["id_client"], r["total"]) for r in page] == [(1, 1, 5), (2, 2, 5)]
    page3 = serving.list_clients(summary, page=3, page_size=2).collect()
    assert [(r["rank"], r["id_client"]) for r in page3] == [(5, 4)]
    assert serving.list_clients(summary, page=9, page_size=2).count() == 0
    assert serving.list_clients(summary, pays="UK").count() == 0
    assert [r["id_client"] for r in serving.list_clients(summary, pays="Uk").collect()] == [2]
    asc = serving.list_clients(summary, sort_by="montant_min", sort_order="asc").collect()
    assert [r["id_client"] for r in asc][:1] == [4]  # null is lowest
    with pytest.raises(ValueError):
        serving.list_clients(summary, sort_order="up")
    top = serving.top_clients(summary, limit=2, by="nb_achats").collect()
    assert [(r["rank"], r["id_client"]) for r in top] == [(1, 1), (2, 2)]
    assert serving.client_lookup(summary, 4).collect()[0]["nb_achats"] == 0
    assert serving.client_lookup(summary, 404).count() == 0


def test_quality_checks(edge, spark):
    summary = gold.client_summary(edge["clients"], edge["purchases"], E.AS_OF)
    tables = {
        "client_summary": summary,
        "product_analytics": gold.product_analytics(edge["purchases"], E.AS_OF),
        "monthly_sales": gold.monthly_sales(edge["purchases"], E.AS_OF),
        "country_analytics": gold.country_analytics(edge["clients"], edge["purchases"], E.AS_OF),
    }
    counts = {r["collection"]: r["row_count"] for r in quality.table_row_counts(tables).collect()}
    assert counts == {"clients_summary": 5, "products_analytics": 3, "monthly_sales": 2, "country_analytics": 3}
    checks = {(r["table_name"], r["check"]): r["violations"] for r in quality.constraint_violations(tables).collect()}
    assert checks[("client_summary", "duplicate_key")] == 0
    assert checks[("client_summary", "null_email")] == 1
    assert checks[("client_summary", "null_valeur_client")] == 1
    assert checks[("client_summary", "null_pays")] == 1
    landing = rows_by(quality.landing_report(E.landed_files(spark), edge["raw_clients"], edge["raw_purchases"]),
                      "file_name")
    assert landing[E.CLIENT_FILE]["lines_landed"] == 6 and landing[E.CLIENT_FILE]["count_matches"] is True
    assert landing[E.PURCHASE_FILE]["count_matches"] is None
    assert landing["landing/achats/never_arrived.csv"]["missing"] is True


def test_session_boundaries_and_weekday_of_missing_time(spark):
    from lakeshop.plans import analytics

    # Made-up purchase times around the 30-minute session gap.
    times = ["2024-01-01 10:00:00", "2024-01-01 10:29:59.999999", "2024-01-01 10:59:59.999999",
             "2024-01-01 11:30:00", "2024-01-02 09:00:00"]
    rows = [(i, 1, t, 10.0) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "id_achat long, id_client long, t string, montant double").select(
        "id_achat", "id_client", F.col("t").cast("timestamp_ntz").alias("date_achat"), "montant")
    sessions = sorted((r["nb_achats"], str(r["session_start"])) for r in analytics.purchase_sessions(df).collect())
    # 29:59.999999 apart: same session; exactly 30 minutes apart: a new one
    assert sessions == [(1, "2024-01-01 10:59:59.999999"), (1, "2024-01-01 11:30:00"),
                        (1, "2024-01-02 09:00:00"), (2, "2024-01-01 10:00:00")]
    kept = rows_by(silver.silver_purchases(E.raw_purchases(spark), silver.silver_clients(E.raw_clients(spark))),
                   "id_achat")
    assert kept[7]["jour_semaine"] is None
