"""Data-quality, audit and analytics jobs over a data folder.

Each takes ``(spark, data_dir)`` plus keyword parameters and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeshop.jobs.tables import Lake, busiest_client_id
from lakeshop.plans import analytics, approximate, quality, reconciliation, silver


def _gold(lake: Lake) -> dict[str, DataFrame]:
    return {
        "client_summary": lake.client_summary,
        "product_analytics": lake.product_analytics,
        "monthly_sales": lake.monthly_sales,
        "country_analytics": lake.country_analytics,
    }


# ---------------------------------------------------------------- quality


def table_row_counts(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return quality.table_row_counts(_gold(Lake(spark, data_dir, as_of, lake_dir)))


def constraint_violations(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return quality.constraint_violations(_gold(Lake(spark, data_dir, as_of, lake_dir)))


def source_file_check(spark, data_dir, skip_validation=False) -> DataFrame:
    """Per input kind, what landed; fails naming every missing kind unless skipped."""
    lake = Lake(spark, data_dir)
    check = quality.source_file_check(lake.landed_files, lake.raw_clients, lake.raw_purchases)
    if not skip_validation:
        quality.require_inputs(check)
    return check


def file_reconciliation(spark, data_dir) -> DataFrame:
    lake = Lake(spark, data_dir)
    return quality.file_reconciliation(lake.landed_files, lake.raw_clients, lake.raw_purchases)


def late_arrivals_by_file(spark, data_dir) -> DataFrame:
    lake = Lake(spark, data_dir)
    return quality.late_arrivals_by_file(lake.landed_files, lake.raw_purchases)


def raw_value_profile(spark, data_dir) -> DataFrame:
    lake = Lake(spark, data_dir)
    return quality.raw_value_profile(lake.raw_clients, lake.raw_purchases)


def email_quality_by_domain(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return quality.email_quality_by_domain(Lake(spark, data_dir, as_of, lake_dir).clients)


def purchases_before_registration(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return quality.purchases_before_registration(lake.clients, lake.purchases)


def conflicting_copies(spark, data_dir) -> DataFrame:
    lake = Lake(spark, data_dir)
    return quality.conflicting_copies(lake.raw_clients, lake.raw_purchases)


def clients_sharing_email(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return quality.clients_sharing_email(Lake(spark, data_dir, as_of, lake_dir).clients)


def amount_outliers(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return quality.amount_outliers(Lake(spark, data_dir, as_of, lake_dir).purchases)


def file_quality_scorecard(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    classified = silver.classify_purchase_lines(lake.raw_purchases, lake.clients, as_of)
    return quality.file_quality_scorecard(lake.landed_files, classified)


def idle_clients(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return quality.idle_clients(lake.clients, lake.purchases, as_of)


def idle_countries(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return quality.idle_countries(Lake(spark, data_dir, as_of, lake_dir).country_analytics)


def country_name_variants(spark, data_dir) -> DataFrame:
    return quality.country_name_variants(Lake(spark, data_dir).raw_clients)


def product_name_variants(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return quality.product_name_variants(silver.classify_purchase_lines(lake.raw_purchases, lake.clients, as_of))


def hot_client_monitor(spark, data_dir) -> DataFrame:
    return quality.hot_client_monitor(Lake(spark, data_dir).raw_purchases)


# ---------------------------------------------------------------- analytics


def new_vs_returning_buyers(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.new_vs_returning_buyers(Lake(spark, data_dir, as_of, lake_dir).purchases)


def registration_cohort_retention(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return analytics.registration_cohort_retention(lake.clients, lake.purchases)


def rfm_scores(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.rfm_scores(Lake(spark, data_dir, as_of, lake_dir).client_summary, as_of)


def repeat_purchase_rate(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.repeat_purchase_rate(Lake(spark, data_dir, as_of, lake_dir).client_summary)


def inter_purchase_gaps(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.inter_purchase_gaps(Lake(spark, data_dir, as_of, lake_dir).purchases)


def product_pairs(spark, data_dir, min_common=20, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.product_pairs(Lake(spark, data_dir, as_of, lake_dir).purchases, min_common)


def dormant_clients(spark, data_dir, days=180, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.dormant_clients(Lake(spark, data_dir, as_of, lake_dir).client_summary, as_of, days)


def revenue_concentration(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.revenue_concentration(Lake(spark, data_dir, as_of, lake_dir).client_summary)


def registration_to_first_purchase(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.registration_to_first_purchase(Lake(spark, data_dir, as_of, lake_dir).client_summary)


def basket_size_histogram(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.basket_size_histogram(Lake(spark, data_dir, as_of, lake_dir).purchases)


def weekday_sales(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.weekday_sales(Lake(spark, data_dir, as_of, lake_dir).purchases)


def hourly_sales(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.hourly_sales(Lake(spark, data_dir, as_of, lake_dir).purchases)


def country_product_revenue(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return analytics.country_product_revenue(lake.clients, lake.purchases)


def country_monthly_sales(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return analytics.country_monthly_sales(lake.clients, lake.purchases)


def product_monthly_sales(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.product_monthly_sales(Lake(spark, data_dir, as_of, lake_dir).purchases)


def top_products_per_country(spark, data_dir, top=3, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return analytics.top_products_per_country(lake.clients, lake.purchases, top)


def client_rank_in_country(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.client_rank_in_country(Lake(spark, data_dir, as_of, lake_dir).client_summary)


def monthly_growth(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.monthly_growth(Lake(spark, data_dir, as_of, lake_dir).monthly_sales)


def cumulative_revenue(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.cumulative_revenue(Lake(spark, data_dir, as_of, lake_dir).purchases)


def rolling_7day_revenue(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.rolling_7day_revenue(Lake(spark, data_dir, as_of, lake_dir).purchases)


def top_product_share_by_month(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return analytics.top_product_share_by_month(lake.purchases, lake.monthly_sales)


def registrations_by_month(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.registrations_by_month(Lake(spark, data_dir, as_of, lake_dir).client_summary)


def client_purchase_history(spark, data_dir, client_id=None, as_of=None, lake_dir=None) -> DataFrame:
    """All clean purchases of one client, newest first; without an id, the busiest
    client of the raw purchase lines."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    if client_id is None:
        client_id = busiest_client_id(lake.raw_purchases)
    return analytics.client_purchase_history(lake.purchases, client_id)


def purchase_sessions(spark, data_dir, gap_minutes=30, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.purchase_sessions(Lake(spark, data_dir, as_of, lake_dir).purchases, gap_minutes)


def hourly_buyers_sliding(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.hourly_buyers_sliding(Lake(spark, data_dir, as_of, lake_dir).purchases)


# ---------------------------------------------------------------- approximate and identity


def approx_buyers_by_month(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return approximate.approx_buyers_by_month(Lake(spark, data_dir, as_of, lake_dir).purchases)


def approx_amount_quantiles(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return approximate.approx_amount_quantiles(Lake(spark, data_dir, as_of, lake_dir).purchases)


def approx_frequent_buyers(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return approximate.approx_frequent_buyers(Lake(spark, data_dir, as_of, lake_dir).purchases)


def sampled_country_revenue(spark, data_dir, fraction=0.01, seed=42, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return approximate.sampled_country_revenue(lake.clients, lake.purchases, fraction, seed)


def client_identity_clusters(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return approximate.client_identity_clusters(Lake(spark, data_dir, as_of, lake_dir).clients)


def purchase_rejects_by_month(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return quality.purchase_rejects_by_month(silver.classify_purchase_lines(lake.raw_purchases, lake.clients, as_of))


def client_lifetime_value(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return analytics.client_lifetime_value(lake.client_summary, lake.purchases, as_of)


def correction_impact(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    lake = Lake(spark, data_dir, as_of, lake_dir)
    latest = silver.silver_purchases(lake.raw_purchases, lake.clients, as_of, latest_copy=True)
    return analytics.correction_impact(lake.purchases, latest)


def next_product(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    return analytics.next_product(Lake(spark, data_dir, as_of, lake_dir).purchases)


# ---------------------------------------------------------------- reconciliation


def gold_reconciliation(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    """What each stored gold table leaves out of the clean purchases, and what stays unexplained."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return reconciliation.gold_reconciliation(lake.clients, lake.purchases, _gold(lake))


def country_at_purchase(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    """Sales per country by where clients were registered when they bought."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return reconciliation.country_at_purchase(lake.clients, lake.purchases, silver.client_history(lake.raw_clients))


def reported_revenue(spark, data_dir, lake_dir=None) -> DataFrame:
    """How each month's revenue grew as late purchases and clients landed."""
    lake = Lake(spark, data_dir, lake_dir=lake_dir)
    return reconciliation.reported_revenue(lake.raw_clients, lake.raw_purchases)


def merged_clients(spark, data_dir, as_of=None, lake_dir=None) -> DataFrame:
    """Store the person behind every client id, and one merged client per person."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    members = approximate.client_identity_clusters(lake.clients).select("id_client", "cluster_id")
    members = lake.replace("client_persons", members)
    return lake.replace("merged_clients", reconciliation.merged_clients(lake.clients, lake.purchases, members))
