"""Jobs for the shop's tables: each takes ``(spark, data_dir)`` plus keyword parameters.

Silver and gold tables are stored under ``lake_dir`` and read back from there. Jobs named
after a table build and replace it; the others answer from the stored tables and build only
those that are missing. Without a ``lake_dir`` a run stores its tables in a fresh folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.plans import analytics, gold, serving, silver
from lakeshop.session import new_lake_dir
from lakeshop.sources import paged, sinks
from lakeshop.sources.raw import read_landed_files, read_raw_clients, read_raw_purchases

SILVER_TABLES = {"silver_clients": "silver_clients", "silver_purchases": "silver_achats"}
REJECTS_TABLE = "silver_achats_rejects"
HISTORY_TABLE = "client_history"
WITHDRAWN_TABLE = "withdrawn_files"
# Tables that rows are looked up in by their key.
KEYS = {"gold/client_summary": "id_client"}


def without_withdrawn(raw_purchases: DataFrame, lake_dir: str | None) -> DataFrame:
    """Purchase lines but for those of files withdrawn from the lake."""
    spark, path = raw_purchases.sparkSession, f"{lake_dir}/{WITHDRAWN_TABLE}"
    if lake_dir is None or not sinks.path_exists(spark, path):
        return raw_purchases
    return raw_purchases.join(spark.read.parquet(path), "source_file", "left_anti").select(*raw_purchases.columns)


@dataclass
class Lake:
    """The raw tables of one data folder and the stored tables derived from them.

    A table is built on first use, unless ``lake_dir`` already holds it. Reading each one
    from its own files lets the runtime split a busy client when purchases are checked
    against clients, and lets later jobs aggregate before they shuffle by client.
    """

    spark: SparkSession
    data_dir: str
    as_of: object = None
    lake_dir: str | None = None

    def __post_init__(self):
        self._reuse = self.lake_dir is not None
        self._stored: dict[str, DataFrame] = {}

    def _table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._stored:
            if self.lake_dir is None:
                self.lake_dir = new_lake_dir(self.spark)
            if not (self._reuse and sinks.path_exists(self.spark, f"{self.lake_dir}/{name}")):
                return self.replace(name, build())
            self._stored[name] = self.spark.read.parquet(f"{self.lake_dir}/{name}")
        return self._stored[name]

    def replace(self, name: str, table: DataFrame) -> DataFrame:
        """Store ``table`` as ``name`` in place of the previous one and read it back."""
        if self.lake_dir is None:
            self.lake_dir = new_lake_dir(self.spark)
        sinks.write_table(table, f"{self.lake_dir}/{name}", KEYS.get(name))
        self._stored[name] = self.spark.read.parquet(f"{self.lake_dir}/{name}")
        return self._stored[name]

    @property
    def raw_clients(self) -> DataFrame:
        return read_raw_clients(self.spark, self.data_dir)

    @property
    def raw_purchases(self) -> DataFrame:
        return without_withdrawn(read_raw_purchases(self.spark, self.data_dir), self.lake_dir)

    @property
    def landed_files(self) -> DataFrame:
        return read_landed_files(self.spark, self.data_dir)

    @property
    def clients(self) -> DataFrame:
        return self._table(SILVER_TABLES["silver_clients"], lambda: silver.silver_clients(self.raw_clients, self.as_of))

    @property
    def purchases(self) -> DataFrame:
        return self._table(SILVER_TABLES["silver_purchases"],
                           lambda: silver.silver_purchases(self.raw_purchases, self.clients, self.as_of))

    @property
    def client_summary(self) -> DataFrame:
        return self._table("gold/client_summary", lambda: gold.client_summary(self.clients, self.purchases, self.as_of))

    @property
    def product_analytics(self) -> DataFrame:
        return self._table("gold/product_analytics", lambda: gold.product_analytics(self.purchases, self.as_of))

    @property
    def monthly_sales(self) -> DataFrame:
        return self._table("gold/monthly_sales", lambda: gold.monthly_sales(self.purchases, self.as_of))

    @property
    def country_analytics(self) -> DataFrame:
        return self._table("gold/country_analytics",
                           lambda: gold.country_analytics(self.clients, self.purchases, self.as_of))


def silver_clients(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    """Clean the client lines and replace the stored client table."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return lake.replace(SILVER_TABLES["silver_clients"], silver.silver_clients(lake.raw_clients, as_of))


def client_history(spark, data_dir, lake_dir=None) -> DataFrame:
    """Replace the stored table of every version of each client's details."""
    lake = Lake(spark, data_dir, lake_dir=lake_dir)
    return lake.replace(HISTORY_TABLE, silver.client_history(lake.raw_clients))


def silver_purchases(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    """Clean the purchase lines and replace the stored purchase table."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return lake.replace(SILVER_TABLES["silver_purchases"],
                        silver.silver_purchases(lake.raw_purchases, lake.clients, as_of))


def purchase_rejects(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    """Replace the quarantine of purchase lines that cleaning drops."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return lake.replace(REJECTS_TABLE, silver.purchase_rejects(lake.raw_purchases, lake.clients, as_of))


def orphan_purchases(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return silver.orphan_purchases(lake.raw_purchases, lake.clients, as_of)


def client_summary(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    """Build the table from silver and replace the stored one."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return lake.replace("gold/client_summary", gold.client_summary(lake.clients, lake.purchases, as_of))


def product_analytics(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    """Build the table from silver and replace the stored one."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return lake.replace("gold/product_analytics", gold.product_analytics(lake.purchases, as_of))


def monthly_sales(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    """Build the table from silver and replace the stored one."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return lake.replace("gold/monthly_sales", gold.monthly_sales(lake.purchases, as_of))


def country_analytics(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    """Build the table from silver and replace the stored one."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return lake.replace("gold/country_analytics", gold.country_analytics(lake.clients, lake.purchases, as_of))


def withdraw_purchase_file(spark, data_dir, file_name=None, as_of=None, lake_dir=None) -> DataFrame:
    """Take one purchase file (by default the first that landed) out of the stored tables and
    return what that changes per month.

    The file is recorded in the lake, and later refreshes leave it out. Later copies of its
    purchases then count. Stored purchases that the file has no line of stay as they are.
    """
    lake = Lake(spark, data_dir, as_of, lake_dir)
    before = analytics.monthly_totals(lake.purchases)
    before = lake.replace("monthly_totals_before_withdrawal", before)
    if file_name is None:
        named = lake.raw_purchases.filter(F.col("source_file").isNotNull())
        first = named.orderBy(F.col("landed_at").asc_nulls_last(), "source_file").select("source_file").first()
        file_name = first.source_file if first else None
    purchases = lake.purchases
    if file_name is not None:
        purchases = silver.purchases_without_file(purchases, lake.raw_purchases, lake.clients, file_name, as_of)
        spark.createDataFrame([(file_name,)], "source_file string").coalesce(1).write.mode("append").parquet(
            f"{lake.lake_dir}/{WITHDRAWN_TABLE}")
    lake.replace(SILVER_TABLES["silver_purchases"], purchases)
    lake.replace("gold/client_summary", gold.client_summary(lake.clients, lake.purchases, as_of))
    lake.replace("gold/product_analytics", gold.product_analytics(lake.purchases, as_of))
    lake.replace("gold/monthly_sales", gold.monthly_sales(lake.purchases, as_of))
    lake.replace("gold/country_analytics", gold.country_analytics(lake.clients, lake.purchases, as_of))
    return analytics.withdrawal_impact(before, analytics.monthly_totals(lake.purchases))


def global_kpis(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return gold.global_kpis(lake.client_summary, lake.country_analytics, lake.product_analytics)


def list_clients(spark, data_dir, page=1, page_size=20, pays=None, sort_by="montant_total",
                 sort_order="desc", as_of=None, lake_dir=None) -> DataFrame:
    """A page of the client summary. Over a stored lake it comes from a copy sorted by the column,
    made on first use, so that deep pages cost no more than the first."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    if lake_dir is None:
        return serving.list_clients(lake.client_summary, page, page_size, pays, sort_by, sort_order)
    path = f"{lake.lake_dir}/gold/client_pages/{sort_by}-{sort_order}"
    serving.check_page(lake.client_summary, page, page_size, sort_by)
    paged.write_pages(lake.client_summary, path, sort_by, sort_order, "id_client", "pays")
    return serving.client_page(*paged.read_page(spark, path, (page - 1) * page_size, page_size, pays or None), page, page_size)


def top_clients(spark, data_dir, limit=10, by="montant_total", as_of=None, lake_dir=None) -> DataFrame:
    return serving.top_clients(Lake(spark, data_dir, as_of, lake_dir).client_summary, limit, by)


def client_lookup(spark, data_dir, client_id=None, as_of=None, lake_dir=None) -> DataFrame:
    """One client's summary. Without an id, the busiest client of the raw purchase lines
    is looked up (the account whose detail view is opened most)."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    if client_id is None:
        client_id = busiest_client_id(lake.raw_purchases)
    return serving.client_lookup(lake.client_summary, client_id)


def busiest_client_id(raw_purchases: DataFrame) -> int:
    """The non-null client id with the most raw purchase lines (ties: smallest id).

    A distributed count per client followed by a one-row top-1; only that id reaches
    the driver.
    """
    row = (
        raw_purchases.filter(F.col("id_client").isNotNull())
        .groupBy("id_client").count()
        .orderBy(F.col("count").desc(), F.col("id_client").asc())
        .select("id_client").first()
    )
    return int(row[0]) if row is not None else -1


def clients_of_country(spark, data_dir, pays="France", as_of=None, lake_dir=None) -> DataFrame:
    return serving.clients_of_country(Lake(spark, data_dir, as_of, lake_dir).client_summary, pays)


def list_products(spark, data_dir, sort_by="revenu_total", sort_order="desc", as_of=None, lake_dir=None) -> DataFrame:
    return serving.list_products(Lake(spark, data_dir, as_of, lake_dir).product_analytics, sort_by, sort_order)


def top_products(spark, data_dir, limit=5, by="revenu_total", as_of=None, lake_dir=None) -> DataFrame:
    return serving.top_products(Lake(spark, data_dir, as_of, lake_dir).product_analytics, limit, by)


def list_monthly_sales(spark, data_dir, sort_order="asc", as_of=None, lake_dir=None) -> DataFrame:
    return serving.list_monthly_sales(Lake(spark, data_dir, as_of, lake_dir).monthly_sales, sort_order)


def sales_by_country(spark, data_dir, sort_by="revenu_total", sort_order="desc", as_of=None, lake_dir=None) -> DataFrame:
    return serving.sales_by_country(Lake(spark, data_dir, as_of, lake_dir).country_analytics, sort_by, sort_order)


def dashboard_snapshot(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    """Every panel of the shop's dashboard, filled from the stored gold tables."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return serving.dashboard_snapshot(lake.client_summary, lake.product_analytics, lake.monthly_sales,
                                      lake.country_analytics)
