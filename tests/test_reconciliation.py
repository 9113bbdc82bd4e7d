"""Hand-worked cases of the reports that explain differing figures."""

from pyspark.sql import functions as F

from lakeshop.jobs import reports, tables
from lakeshop.plans import reconciliation

PURCHASES = "id_client long, date_achat timestamp_ntz, montant double, produit string"


def frame(spark, rows, schema):
    """Rows with times written as text."""
    fields = [f.split() for f in schema.split(", ")]
    texts = spark.createDataFrame(rows, ", ".join(f"{n} {'string' if t == 'timestamp_ntz' else t}" for n, t in fields))
    return texts.select(*[F.col(n).cast(t) for n, t in fields])


def test_country_at_purchase(spark):
    clients = frame(spark, [(1, "France"), (2, None), (3, "Spain")], "id_client long, pays string")
    history = frame(spark, [
        (1, 1, "France", "2024-02-01", "2024-03-01"), (1, 2, "Italy", "2024-03-01", "2024-03-01"),
        (1, 3, "Spain", "2024-03-01", None), (2, 1, None, "2024-01-01", None), (3, 1, "Spain", "2024-01-01", None),
    ], "id_client long, version int, pays string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    purchases = frame(spark, [
        (1, "2024-01-01", 1.0, "A"), (1, None, 2.0, "A"), (1, "2024-02-29", 4.0, "A"),  # all by the first version
        (1, "2024-03-01", 8.0, "A"), (2, "2024-05-01", 16.0, "A")], PURCHASES)
    rows = {r.pays: tuple(r)[1:] for r in reconciliation.country_at_purchase(clients, purchases, history).collect()}
    assert rows == {"France": (3, 7.0, 4, 15.0), "Spain": (1, 8.0, 0, 0.0), None: (1, 16.0, 1, 16.0)}


def test_merged_clients(spark):
    clients = frame(spark, [
        (1, None, "bad", None, "2024-02-01", False), (2, "Ann", "ann@x.org", None, "2024-01-01", True),
        (3, "Anna", "a@x.org", "Spain", None, True), (9, "Bob", None, None, None, False)],
        "id_client long, nom string, email string, pays string, date_inscription timestamp_ntz, is_email_valid boolean")
    purchases = frame(spark, [(1, "2024-03-01", 0.004, "B"), (2, "2024-04-01", 0.004, "A"), (3, None, 1.0, "A")], PURCHASES)
    members = frame(spark, [(1, 1), (2, 1), (3, 1), (9, 9)], "id_client long, cluster_id long")
    # The total is rounded once, not per client.
    one, other = reconciliation.merged_clients(clients, purchases, members).orderBy("cluster_id").collect()
    assert (one.nb_ids, one.nom, one.email, one.pays, one.nb_achats, one.produit_favori) == (3, "Ann", "ann@x.org", "Spain", 3, "A")
    assert (one.montant_total, str(one.date_inscription)[:10], str(one.dernier_achat)[:10]) == (
        1.01, "2024-01-01", "2024-04-01")
    assert (other.nb_ids, other.nom, other.email, other.nb_achats, other.montant_total) == (1, "Bob", None, 0, 0.0)


def test_reports_agree_with_the_stored_tables(spark, odd_dir, scratch_dir):
    lake = {"lake_dir": f"{scratch_dir}/lake"}
    purchases = tables.silver_purchases(spark, odd_dir, **lake)
    for row in reports.gold_reconciliation(spark, odd_dir, **lake).collect():
        assert row.achats_ecart == 0 and abs(row.revenu_ecart) < 1
    split = reports.country_at_purchase(spark, odd_dir, **lake)
    assert tuple(split.agg(F.sum("ventes"), F.sum("ventes_fiche")).first()) == (purchases.count(),) * 2
    usual = tables.sales_by_country(spark, odd_dir, **lake).select("pays", "revenu_total")
    assert split.join(usual, "pays").filter("revenu_fiche != revenu_total").count() == 0
    latest = reports.reported_revenue(spark, odd_dir, **lake).groupBy("annee_mois").agg(
        F.max_by("ventes_connues", "mois_connu").alias("n"), F.max_by("revenu_connu", "mois_connu").alias("r"))
    today = tables.list_monthly_sales(spark, odd_dir, **lake).select("annee_mois", "nb_ventes", "revenu_total")
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, today.collect()))
    persons = reports.merged_clients(spark, odd_dir, **lake)
    assert persons.agg(F.sum("nb_achats")).first()[0] == purchases.count()
