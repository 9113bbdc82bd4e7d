"""Serving queries over the gold tables: filtered pages, top-k lists and lookups.

Sorting puts nulls lowest (last when descending) and breaks ties on the table key, so
every rank is reproducible. Values are copied from the gold tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.operators.relational import check_columns, ranked_page, rank_all
from lakeshop.plans import gold

CLIENT_RESULT_COLUMNS = (
    "id_client", "nom", "email", "pays", "date_inscription", "nb_achats",
    "montant_total", "montant_moyen", "produit_favori", "valeur_client",
)
PRODUCT_RESULT_COLUMNS = (
    "produit", "nb_ventes", "revenu_total", "prix_moyen", "nb_clients_uniques", "part_marche_pct",
)
MONTH_RESULT_COLUMNS = (
    "annee_mois", "nb_ventes", "revenu_total", "panier_moyen", "nb_clients_uniques", "top_produit",
)
COUNTRY_RESULT_COLUMNS = (
    "pays", "nb_achats", "revenu_total", "panier_moyen", "nb_clients_actifs",
    "nb_clients_total", "revenu_par_client", "taux_conversion_pct",
)


def _bounded(name: str, value: int, low: int, high: int) -> int:
    if not isinstance(value, int) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer in {low}..{high}, not {value!r}")
    return value


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Exact, case-sensitive match; ``None`` or ``''`` means no filter."""
    if value is None or value == "":
        return df
    return df.filter(F.col(column) == F.lit(value))


def list_clients(
    summary: DataFrame,
    page: int = 1,
    page_size: int = 20,
    pays: str | None = None,
    sort_by: str = "montant_total",
    sort_order: str = "desc",
) -> DataFrame:
    """One page of client summaries, with the number of matching clients on every row."""
    check_page(summary, page, page_size, sort_by)
    matching = filter_equals(summary, "pays", pays)
    rows = ranked_page(matching, sort_by, sort_order, ["id_client"], (page - 1) * page_size, page_size)
    return client_page(rows, matching.select(F.count(F.lit(1))).scalar(), page, page_size)


def check_page(summary: DataFrame, page: int, page_size: int, sort_by: str) -> None:
    _bounded("page", page, 1, 2**31 - 1)
    _bounded("page_size", page_size, 1, 100)
    check_columns(summary, sort_by)


def client_page(rows: DataFrame, total: Column, page: int, page_size: int) -> DataFrame:
    """The layout of a page, from its ranked rows and the number of matching clients."""
    return rows.select(
        "rank", *CLIENT_RESULT_COLUMNS,
        total.cast("bigint").alias("total"),
        F.lit(page).cast("int").alias("page"),
        F.lit(page_size).cast("int").alias("page_size"),
    )


def top_clients(summary: DataFrame, limit: int = 10, by: str = "montant_total") -> DataFrame:
    """The ``limit`` clients with the largest total spend or purchase count."""
    _bounded("limit", limit, 1, 50)
    if by not in ("montant_total", "nb_achats"):
        raise ValueError(f"by must be 'montant_total' or 'nb_achats', not {by!r}")
    rows = ranked_page(summary, by, "desc", ["id_client"], 0, limit)
    return rows.select("rank", *CLIENT_RESULT_COLUMNS)


def client_lookup(summary: DataFrame, client_id: int) -> DataFrame:
    """One client's summary by id; no row when the id is unknown."""
    return summary.filter(F.col("id_client") == F.lit(int(client_id)).cast("bigint")).select(
        *CLIENT_RESULT_COLUMNS
    )


def clients_of_country(summary: DataFrame, pays: str | None = "France") -> DataFrame:
    """All client summaries of one country (exact match); none or '' gives every client."""
    return filter_equals(summary, "pays", pays).select(*CLIENT_RESULT_COLUMNS)


def list_products(products: DataFrame, sort_by: str = "revenu_total", sort_order: str = "desc") -> DataFrame:
    """Every product, sorted, with the number of products on every row."""
    ranked = rank_all(products, sort_by, sort_order, ["produit"])
    total = products.select(F.count(F.lit(1))).scalar()
    return ranked.select("rank", *PRODUCT_RESULT_COLUMNS, total.cast("bigint").alias("total"))


def top_products(products: DataFrame, limit: int = 5, by: str = "revenu_total") -> DataFrame:
    """The ``limit`` best products by revenue, sales count or distinct buyers."""
    _bounded("limit", limit, 1, 20)
    if by not in ("revenu_total", "nb_ventes", "nb_clients_uniques"):
        raise ValueError(f"by must be revenu_total, nb_ventes or nb_clients_uniques, not {by!r}")
    rows = ranked_page(products, by, "desc", ["produit"], 0, limit)
    return rows.select("rank", *PRODUCT_RESULT_COLUMNS)


def list_monthly_sales(monthly: DataFrame, sort_order: str = "asc") -> DataFrame:
    """The monthly series in either direction, with the number of months."""
    ranked = rank_all(monthly, "annee_mois", sort_order, ["annee_mois"])
    total = monthly.select(F.count(F.lit(1))).scalar()
    return ranked.select("rank", *MONTH_RESULT_COLUMNS, total.cast("bigint").alias("total"))


def sales_by_country(countries: DataFrame, sort_by: str = "revenu_total", sort_order: str = "desc") -> DataFrame:
    """Every country's figures, sorted, without the bookkeeping column."""
    ranked = rank_all(countries, sort_by, sort_order, ["pays"])
    return ranked.select("rank", *COUNTRY_RESULT_COLUMNS)


def dashboard_snapshot(clients: DataFrame, products: DataFrame, months: DataFrame, countries: DataFrame,
                       longest: int = 10) -> DataFrame:
    """One row per entry of the dashboard's panels: headline figures, every month, the best
    products, every country and the best clients. ``rank`` counts from 1 inside a panel."""
    kpis = gold.global_kpis(clients, countries, products)
    names = ("total_clients", "total_achats", "chiffre_affaires", "panier_moyen")
    figures = F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).cast("double").alias("value")) for n in names])
    panels = kpis.select(F.posexplode(figures).alias("i", "kpi")).select(
        F.lit("kpi").alias("panel"), (F.col("i") + 1).alias("rank"), "kpi.label", "kpi.value",
        F.lit(None).cast("bigint").alias("ventes"))

    def panel(name: str, table: DataFrame, order: list, label: str, value: str, sales: str) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(*order))
        return table.select(F.lit(name).alias("panel"), rank.alias("rank"), F.col(label).alias("label"),
                            F.col(value).alias("value"), F.col(sales).cast("bigint").alias("ventes"))

    # Months and countries are few; products and clients are cut to the best before they are numbered.
    by_revenue, by_spend = F.col("revenu_total").desc(), F.col("montant_total").desc()
    best_products = products.orderBy(by_revenue, "produit").limit(longest)
    best_clients = clients.orderBy(by_spend, "id_client").limit(longest)
    for rows in (
        panel("month", months, [F.col("annee_mois")], "annee_mois", "revenu_total", "nb_ventes"),
        panel("product", best_products, [by_revenue, F.col("produit")], "produit", "revenu_total", "nb_ventes"),
        panel("country", countries, [by_revenue, F.col("pays")], "pays", "revenu_total", "nb_achats"),
        panel("client", best_clients, [by_spend, F.col("id_client")], "nom", "montant_total", "nb_achats"),
    ):
        panels = panels.unionByName(rows)
    return panels
