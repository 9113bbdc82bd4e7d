"""Gold tables built from the silver tables: per client, per product, per month and per
country, plus the one-row headline KPIs.

Sums are exact decimal sums cast to double, means are that sum over the count, and
every published figure is rounded to cents last (half to even) from unrounded inputs.
Rows with a null product, time or country leave the tables keyed on them, so the gold
tables need not reconcile with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.functions.dates import as_of_literal, month_key
from lakeshop.functions.numeric import (exact_mean, floor_days, merged_parts, money, money_parts, money_sum, nonzero, pct,
                                        round2)
from lakeshop.operators.relational import arg_max_label

CLIENT_SUMMARY_COLUMNS = (
    "id_client", "nom", "email", "date_inscription", "pays", "is_email_valid", "processed_at",
    "nb_achats", "montant_total", "montant_moyen", "montant_min", "montant_max",
    "premier_achat", "dernier_achat", "produit_favori", "jours_depuis_inscription", "valeur_client",
)
CLIENT_SUMMARY_SCHEMA = (
    "id_client bigint, nom string, email string, date_inscription timestamp_ntz, pays string, is_email_valid boolean, "
    "processed_at timestamp_ntz, nb_achats bigint, montant_total double, montant_moyen double, montant_min double, "
    "montant_max double, premier_achat timestamp_ntz, dernier_achat timestamp_ntz, produit_favori string, "
    "jours_depuis_inscription bigint, valeur_client double"
)
PRODUCT_COLUMNS = (
    "produit", "nb_ventes", "revenu_total", "prix_moyen", "prix_min", "prix_max",
    "nb_clients_uniques", "premiere_vente", "derniere_vente", "part_marche_pct", "processed_at",
)
MONTHLY_COLUMNS = (
    "annee_mois", "nb_ventes", "revenu_total", "panier_moyen", "nb_clients_uniques",
    "top_produit", "processed_at",
)
COUNTRY_COLUMNS = (
    "pays", "nb_achats", "revenu_total", "panier_moyen", "nb_clients_actifs",
    "nb_clients_total", "revenu_par_client", "taux_conversion_pct", "processed_at",
)
KPI_COLUMNS = ("total_clients", "total_achats", "chiffre_affaires", "panier_moyen", "top_pays", "top_produit")


def purchases_per_client(purchases: DataFrame) -> DataFrame:
    """One row per buying client: count, exact total, min, max, first and last time and
    favourite product (most purchases, ties to the smallest name).

    A single hash aggregation: the partial aggregate runs before the shuffle, so the
    busiest client costs one row per map task, not a tenth of the data in one task.
    """
    return purchases.groupBy("id_client").agg(
        F.count(F.lit(1)).alias("nb_achats"),
        money_sum(F.col("montant")).alias("_total"),
        F.min("montant").alias("montant_min"),
        F.max("montant").alias("montant_max"),
        F.min("date_achat").alias("premier_achat"),
        F.max("date_achat").alias("dernier_achat"),
        F.mode("produit", True).alias("produit_favori"),
    )


def client_summary(clients: DataFrame, purchases: DataFrame, as_of=None) -> DataFrame:
    """One row per silver client, buyer or not (aggregate first, then join)."""
    return client_rows(clients.join(purchases_per_client(purchases), "id_client", "left"), as_of)


def client_rows(joined: DataFrame, as_of=None, *keep: str) -> DataFrame:
    """The client summary from clients with the figures of ``purchases_per_client`` beside them,
    and any other columns to keep."""
    total = F.coalesce(F.col("_total").cast("double"), F.lit(0.0))
    count = F.coalesce(F.col("nb_achats"), F.lit(0)).cast("bigint")
    days = floor_days(F.col("date_inscription"), as_of_literal(as_of))
    return joined.select(
        "id_client", "nom", "email", "date_inscription", "pays", "is_email_valid",
        as_of_literal(as_of).alias("processed_at"),
        count.alias("nb_achats"),
        round2(total).alias("montant_total"),
        F.coalesce(round2(exact_mean(F.col("_total"), count)), F.lit(0.0)).alias("montant_moyen"),
        "montant_min", "montant_max", "premier_achat", "dernier_achat", "produit_favori",
        days.alias("jours_depuis_inscription"),
        round2(total / nonzero(days) * F.lit(365.0)).alias("valeur_client"), *keep,
    )


def product_analytics(purchases: DataFrame, as_of=None) -> DataFrame:
    """One row per non-null product; market share over all rows with a product."""
    per_product = (
        purchases.filter(F.col("produit").isNotNull())
        .groupBy("produit")
        .agg(
            F.count(F.lit(1)).alias("nb_ventes"),
            money_parts(F.col("montant")).alias("_parts"),
            F.min("montant").alias("prix_min"),
            F.max("montant").alias("prix_max"),
            F.count_distinct("id_client").alias("nb_clients_uniques"),
            F.min("date_achat").alias("premiere_vente"),
            F.max("date_achat").alias("derniere_vente"),
        )
    )
    return product_rows(per_product, as_of)


def product_rows(per_product: DataFrame, as_of=None) -> DataFrame:
    """The product table from one row of figures per product, its revenue as ``money_parts``."""
    # Scalar subquery over the (catalogue-sized) per-product table: no join, no window.
    grand_total = per_product.select(money(merged_parts(F.col("_parts")))).scalar()
    return per_product.withColumn("_total", money(F.col("_parts"))).select(
        "produit",
        F.col("nb_ventes").cast("bigint").alias("nb_ventes"),
        round2(F.col("_total").cast("double")).alias("revenu_total"),
        round2(exact_mean(F.col("_total"), F.col("nb_ventes"))).alias("prix_moyen"),
        "prix_min", "prix_max",
        F.col("nb_clients_uniques").cast("bigint").alias("nb_clients_uniques"),
        "premiere_vente", "derniere_vente",
        pct(F.col("_total"), grand_total).alias("part_marche_pct"),
        as_of_literal(as_of).alias("processed_at"),
    )


def month_product_revenue(purchases: DataFrame) -> DataFrame:
    """Exact revenue per (month, non-null product), the input of the month's top product."""
    return (
        purchases.filter(F.col("date_achat").isNotNull() & F.col("produit").isNotNull())
        .groupBy(month_key(F.col("date_achat")).alias("annee_mois"), "produit")
        .agg(money_sum(F.col("montant")).alias("_revenue"))
    )


def top_product_per_month(purchases: DataFrame) -> DataFrame:
    """Per month, the product with the largest unrounded revenue (ties: smallest name)."""
    return top_product(month_product_revenue(purchases))


def top_product(revenue: DataFrame) -> DataFrame:
    """Per month, the best product from the revenue of each month and product."""
    return (
        revenue.groupBy("annee_mois")
        .agg(
            arg_max_label(F.col("produit"), F.col("_revenue")).alias("top_produit"),
            F.max("_revenue").alias("_top_revenue"),
        )
    )


def monthly_sales(purchases: DataFrame, as_of=None) -> DataFrame:
    """One row per calendar month with dated purchases, month ascending.

    Two aggregations of the purchases: per month (counts, revenue, distinct buyers) and
    per (month, product) for the top product; both outputs are month-sized.
    """
    dated = purchases.filter(F.col("date_achat").isNotNull())
    per_month = dated.groupBy(month_key(F.col("date_achat")).alias("annee_mois")).agg(
        F.count(F.lit(1)).alias("nb_ventes"),
        money_sum(F.col("montant")).alias("_total"),
        F.count_distinct("id_client").alias("nb_clients_uniques"),
    )
    return month_rows(per_month, top_product_per_month(purchases).select("annee_mois", "top_produit"), as_of)


def month_rows(per_month: DataFrame, top: DataFrame, as_of=None) -> DataFrame:
    """The monthly table from one row of figures per month and each month's top product."""
    return per_month.join(top, "annee_mois", "left").select(
        "annee_mois",
        F.col("nb_ventes").cast("bigint").alias("nb_ventes"),
        round2(F.col("_total").cast("double")).alias("revenu_total"),
        round2(exact_mean(F.col("_total"), F.col("nb_ventes"))).alias("panier_moyen"),
        F.col("nb_clients_uniques").cast("bigint").alias("nb_clients_uniques"),
        "top_produit",
        as_of_literal(as_of).alias("processed_at"),
    )


def country_analytics(clients: DataFrame, purchases: DataFrame, as_of=None) -> DataFrame:
    """One row per non-null client country.

    Purchases are first reduced to one row per client, joined to the client's country,
    and only then grouped by country, so the fact table is shuffled once, by client.
    """
    per_client = purchases.groupBy("id_client").agg(
        F.count(F.lit(1)).alias("_n"), money_parts(F.col("montant")).alias("_parts")
    )
    located = clients.filter(F.col("pays").isNotNull()).select("id_client", "pays")
    per_country = (
        located.join(per_client, "id_client", "left")
        .groupBy("pays")
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("nb_achats"),
            money(merged_parts(F.col("_parts"))).alias("_total"),
            F.count("_n").alias("nb_clients_actifs"),
            F.count(F.lit(1)).alias("nb_clients_total"),
        )
    )
    return country_rows(per_country, as_of)


def country_rows(per_country: DataFrame, as_of=None) -> DataFrame:
    """The country table from one row of figures per country."""
    total = F.coalesce(F.col("_total").cast("double"), F.lit(0.0))
    return per_country.select(
        "pays",
        F.col("nb_achats").cast("bigint").alias("nb_achats"),
        round2(total).alias("revenu_total"),
        round2(exact_mean(F.col("_total"), F.col("nb_achats"))).alias("panier_moyen"),
        F.col("nb_clients_actifs").cast("bigint").alias("nb_clients_actifs"),
        F.col("nb_clients_total").cast("bigint").alias("nb_clients_total"),
        round2(total / nonzero(F.col("nb_clients_actifs"))).alias("revenu_par_client"),
        pct(F.col("nb_clients_actifs"), F.col("nb_clients_total")).alias("taux_conversion_pct"),
        as_of_literal(as_of).alias("processed_at"),
    )


def global_kpis(client_summary_df: DataFrame, country_df: DataFrame, product_df: DataFrame) -> DataFrame:
    """One row of headline figures from the gold tables.

    Revenue sums the already rounded client totals. Each figure is a one-row aggregate
    (a scalar subquery), so nothing is joined and no table is gathered.
    """
    totals = client_summary_df.agg(
        F.count(F.lit(1)).alias("total_clients"),
        F.coalesce(F.sum("nb_achats"), F.lit(0)).cast("bigint").alias("total_achats"),
        F.coalesce(money_sum(F.col("montant_total")), F.lit(0)).cast("double").alias("_revenue"),
    )
    top_country = country_df.filter(F.col("pays").isNotNull()).agg(
        arg_max_label(F.col("pays"), F.col("revenu_total")).alias("top_pays")
    )
    top_product = product_df.filter(F.col("produit").isNotNull()).agg(
        arg_max_label(F.col("produit"), F.col("revenu_total")).alias("top_produit")
    )
    top_pays = F.coalesce(top_country.scalar(), F.lit("N/A"))
    top_produit = F.coalesce(top_product.scalar(), F.lit("N/A"))
    return totals.select(
        F.col("total_clients").cast("bigint").alias("total_clients"),
        "total_achats",
        round2(F.col("_revenue")).alias("chiffre_affaires"),
        F.coalesce(
            round2(F.try_divide(F.col("_revenue"), F.col("total_achats").cast("double"))), F.lit(0.0)
        ).alias("panier_moyen"),
        top_pays.alias("top_pays"),
        top_produit.alias("top_produit"),
    )


def headline_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The main figures of all four gold tables in one layout, to compare two states of them."""
    layout = {
        "client_summary": ("id_client", "nb_achats", "montant_total", None, "produit_favori"),
        "product_analytics": ("produit", "nb_ventes", "revenu_total", "nb_clients_uniques", None),
        "monthly_sales": ("annee_mois", "nb_ventes", "revenu_total", "nb_clients_uniques", "top_produit"),
        "country_analytics": ("pays", "nb_achats", "revenu_total", "nb_clients_actifs", None),
    }
    names = ("row_key", "nb", "revenu", "acheteurs", "produit")
    types = ("string", "bigint", "double", "bigint", "string")
    rows = [tables[table].select(F.lit(table).alias("table_name"), *[
        (F.lit(None) if column is None else F.col(column)).cast(kind).alias(name) for column, name, kind in zip(columns, names, types)])
        for table, columns in layout.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
