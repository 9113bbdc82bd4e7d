"""Analytical views over the silver and gold tables: cohorts, RFM, time series,
country and product cross tables, concentration and sessions.

The fact table is always reduced first (per client, per client and month, per client
and product...) and only the reduced rows are joined or windowed, so the busiest client
never lands in one task with a tenth of the purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.functions.dates import as_of_literal, month_key, months_between_keys
from lakeshop.functions.numeric import (
    exact_mean, floor_days, floor_minutes, hours_between, merged_parts, money, money_parts, money_sum, pct, round2)
from lakeshop.operators.ranking import rank_by_value, row_positions, value_prefix
from lakeshop.operators.relational import deal_out
from lakeshop.operators.sets import rolling_distinct
from lakeshop.session import shared_dir

MONTH = "annee_mois"


def _dated(purchases: DataFrame) -> DataFrame:
    return purchases.filter(F.col("date_achat").isNotNull())


def _money(total: Column) -> Column:
    """round2 of an exact total, 0.0 when there is none."""
    return F.coalesce(round2(total.cast("double")), F.lit(0.0))


def _with_country(per_client: DataFrame, clients: DataFrame) -> DataFrame:
    """Attach the client's country to per-client rows; rows without a country drop."""
    located = clients.filter(F.col("pays").isNotNull()).select("id_client", "pays")
    return per_client.join(located, "id_client")


# ------------------------------------------------------------------ time series


def new_vs_returning_buyers(purchases: DataFrame) -> DataFrame:
    """Per month: buyers, first-time buyers, returning buyers and first-timers' revenue."""
    per_client_month = _dated(purchases).groupBy("id_client", month_key(F.col("date_achat")).alias(MONTH)).agg(
        money_sum(F.col("montant")).alias("_total")
    )
    first = Window.partitionBy("id_client")
    flagged = per_client_month.withColumn("_new", F.col(MONTH) == F.min(MONTH).over(first))
    per_month = flagged.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if("_new").alias("new_buyers"),
        money_sum(F.when(F.col("_new"), F.col("_total"))).alias("_new_total"),
    )
    return per_month.select(
        MONTH,
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("new_buyers").cast("bigint").alias("new_buyers"),
        (F.col("buyers") - F.col("new_buyers")).cast("bigint").alias("returning_buyers"),
        _money(F.col("_new_total")).alias("new_revenue"),
    )


def registration_cohort_retention(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per registration-month cohort and months since registration: active buyers."""
    regs = clients.filter(F.col("date_inscription").isNotNull()).select(
        "id_client", "date_inscription", month_key(F.col("date_inscription")).alias("cohort")
    )
    sizes = regs.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = _dated(purchases).select(
        "id_client", F.date_trunc("month", F.col("date_achat")).alias("_m")
    ).distinct()
    active = (
        months.join(regs, "id_client")
        .select("cohort", "id_client", months_between_keys(F.col("date_inscription"), F.col("_m")).alias("months_after"))
        .groupBy("cohort", "months_after")
        .agg(F.count_distinct("id_client").alias("active_clients"))
    )
    return active.join(sizes, "cohort").select(
        "cohort", "months_after",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active_clients").cast("bigint").alias("active_clients"),
        pct(F.col("active_clients"), F.col("cohort_size")).alias("retention_pct"),
    )


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month change in revenue and buyers; the previous calendar month is
    looked up by key, so a gap month gives nulls."""
    cur = monthly.select(
        MONTH, "revenu_total", "nb_clients_uniques",
        F.date_format(F.add_months(F.to_date(F.concat(F.col(MONTH), F.lit("-01"))), -1), "yyyy-MM").alias("prev_month"),
    )
    prev = monthly.select(
        F.col(MONTH).alias("prev_month"),
        F.col("revenu_total").alias("prev_revenue"),
        F.col("nb_clients_uniques").alias("_prev_buyers"),
    )
    joined = cur.join(prev, "prev_month", "left")
    change = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        round2((F.col("revenu_total") - F.col("prev_revenue")) / F.col("prev_revenue") * F.lit(100.0)),
    )
    return joined.select(
        MONTH, "revenu_total", "prev_month", "prev_revenue",
        change.alias("revenue_change_pct"),
        (F.col("nb_clients_uniques") - F.col("_prev_buyers")).cast("bigint").alias("buyers_change"),
    )


def cumulative_revenue(purchases: DataFrame) -> DataFrame:
    """Per month: revenue and running revenue and purchase count.

    The running sums run over one row per month (a calendar-sized table).
    """
    per_month = _dated(purchases).groupBy(month_key(F.col("date_achat")).alias(MONTH)).agg(
        money_sum(F.col("montant")).alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    running = Window.orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        MONTH,
        round2(F.col("_total").cast("double")).alias("revenu_total"),
        round2(money_sum(F.col("_total"), running)).alias("cumul_revenu"),
        F.sum("_n").over(running).cast("bigint").alias("cumul_ventes"),
    )


def rolling_7day_revenue(purchases: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last purchase day: the day's sales and
    revenue, the trailing seven-day revenue and distinct buyers.

    Distinct buyers over seven days cannot be summed from daily counts; each day's set of
    buyers is built once, and the sets of seven days are merged.
    """
    dated = _dated(purchases).select("id_client", "montant", F.to_date("date_achat").alias("jour"))
    per_day = dated.groupBy("jour").agg(F.count(F.lit(1)).alias("_n"), money_sum(F.col("montant")).alias("_total"))
    span = per_day.agg(F.min("jour").alias("_first"), F.max("jour").alias("_last"))
    calendar = span.select(F.explode(F.sequence("_first", "_last")).alias("jour"))
    days = calendar.join(per_day, "jour", "left")
    trailing = Window.orderBy(F.unix_date("jour")).rangeBetween(-6, 0)
    sums = days.select(
        "jour",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("nb_ventes"),
        _money(F.col("_total")).alias("revenu_jour"),
        _money(money_sum(F.col("_total"), trailing)).alias("revenu_7j"),
    )
    buyers = rolling_distinct(dated, "id_client", "jour", 7).select(F.col("day").alias("jour"), F.col("members").alias("acheteurs_7j"))
    return sums.join(buyers, "jour", "left").select(
        "jour", "nb_ventes", "revenu_jour", "revenu_7j",
        F.coalesce(F.col("acheteurs_7j"), F.lit(0)).cast("bigint").alias("acheteurs_7j"),
    )


def top_product_share_by_month(purchases: DataFrame, monthly: DataFrame) -> DataFrame:
    """How much of each month's revenue its top product brings."""
    per_pair = (
        _dated(purchases).filter(F.col("produit").isNotNull())
        .groupBy(month_key(F.col("date_achat")).alias(MONTH), "produit")
        .agg(money_sum(F.col("montant")).alias("_rev"))
    )
    month_total = _dated(purchases).groupBy(month_key(F.col("date_achat")).alias(MONTH)).agg(
        money_sum(F.col("montant")).alias("_month_total")
    )
    tops = monthly.filter(F.col("top_produit").isNotNull()).select(MONTH, "top_produit")
    top_rev = tops.join(
        per_pair, (tops[MONTH] == per_pair[MONTH]) & (tops["top_produit"] == per_pair["produit"])
    ).select(tops[MONTH], "top_produit", "_rev")
    return top_rev.join(month_total, MONTH).select(
        MONTH, "top_produit",
        round2(F.col("_rev").cast("double")).alias("top_revenue"),
        pct(F.col("_rev"), F.col("_month_total")).alias("top_share_pct"),
    )


# ------------------------------------------------------------------ calendar shapes


BANDS = (("0-10", None, 10), ("10-50", 10, 50), ("50-100", 50, 100),
         ("100-500", 100, 500), ("500-1000", 500, 1000), ("1000+", 1000, None))


def basket_size_histogram(purchases: DataFrame) -> DataFrame:
    """Sales and revenue per amount band, empty bands included.

    One global aggregation with a conditional count and sum per band (partial
    aggregation before the single-row merge), then unpivoted to one row per band.
    """
    m = F.col("montant")
    stats = []
    for label, low, high in BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (m >= low)
        if high is not None:
            cond = cond & (m < high)
        stats.append(F.struct(
            F.lit(label).alias("band"),
            F.count_if(cond).cast("bigint").alias("nb_ventes"),
            _money(money_sum(F.when(cond, m))).alias("revenu_total"),
        ))
    return purchases.agg(F.array(*stats).alias("_bands")).select(F.inline("_bands"))


def weekday_sales(purchases: DataFrame) -> DataFrame:
    return purchases.filter(F.col("jour_semaine").isNotNull()).groupBy("jour_semaine").agg(
        F.count(F.lit(1)).cast("bigint").alias("nb_ventes"),
        _money(money_sum(F.col("montant"))).alias("revenu_total"),
        F.count_distinct("id_client").cast("bigint").alias("nb_clients_uniques"),
    )


def hourly_sales(purchases: DataFrame) -> DataFrame:
    return _dated(purchases).groupBy(F.hour("date_achat").cast("int").alias("heure")).agg(
        F.count(F.lit(1)).cast("bigint").alias("nb_ventes"),
        _money(money_sum(F.col("montant"))).alias("revenu_total"),
    )


# ------------------------------------------------------------------ cross tables


def _per_client(purchases: DataFrame, *keys: Column | str) -> DataFrame:
    """Purchases reduced to one row per (client, keys): count and exact total.

    Few purchases share all keys, so they are dealt out before they are added up. Otherwise each piece of
    the input is added up as well, which drops few rows and takes memory by the size of its files.
    """
    bought = purchases.select("id_client", *keys, "montant")
    keys = bought.columns[:-1]
    return deal_out(bought, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), money_sum(F.col("montant")).alias("_total")
    )


def country_product_revenue(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per (country, product): sales, revenue, buyers and the product's share of the
    country's revenue."""
    per_client = _per_client(purchases.filter(F.col("produit").isNotNull()), "produit")
    per_pair = _with_country(per_client, clients).groupBy("pays", "produit").agg(
        F.sum("_n").alias("_n"), money_sum(F.col("_total")).alias("_total"), F.count(F.lit(1)).alias("_buyers")
    )
    country = Window.partitionBy("pays")
    return per_pair.select(
        "pays", "produit",
        F.col("_n").cast("bigint").alias("nb_ventes"),
        round2(F.col("_total").cast("double")).alias("revenu_total"),
        F.col("_buyers").cast("bigint").alias("nb_clients_uniques"),
        pct(F.col("_total"), money_sum(F.col("_total"), country)).alias("share_of_country_pct"),
    )


def country_monthly_sales(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    per_client = _per_client(_dated(purchases), month_key(F.col("date_achat")).alias(MONTH))
    per_pair = _with_country(per_client, clients).groupBy("pays", MONTH).agg(
        F.sum("_n").alias("_n"), money_sum(F.col("_total")).alias("_total"), F.count(F.lit(1)).alias("_buyers")
    )
    return per_pair.select(
        "pays", MONTH,
        F.col("_n").cast("bigint").alias("nb_ventes"),
        round2(F.col("_total").cast("double")).alias("revenu_total"),
        round2(exact_mean(F.col("_total"), F.col("_n"))).alias("panier_moyen"),
        F.col("_buyers").cast("bigint").alias("nb_clients_uniques"),
    )


def product_monthly_sales(purchases: DataFrame) -> DataFrame:
    per_pair = (
        _dated(purchases).filter(F.col("produit").isNotNull())
        .groupBy("produit", month_key(F.col("date_achat")).alias(MONTH))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            money_sum(F.col("montant")).alias("_total"),
            F.count_distinct("id_client").alias("_buyers"),
        )
    )
    return per_pair.select(
        "produit", MONTH,
        F.col("_n").cast("bigint").alias("nb_ventes"),
        round2(F.col("_total").cast("double")).alias("revenu_total"),
        round2(exact_mean(F.col("_total"), F.col("_n"))).alias("prix_moyen"),
        F.col("_buyers").cast("bigint").alias("nb_clients_uniques"),
    )


def top_products_per_country(clients: DataFrame, purchases: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` products by revenue in each client country (ties: smaller name)."""
    per_client = _per_client(purchases.filter(F.col("produit").isNotNull()), "produit")
    per_pair = _with_country(per_client, clients).groupBy("pays", "produit").agg(money_sum(F.col("_total")).alias("_total"))
    order = Window.partitionBy("pays").orderBy(F.col("_total").desc(), F.col("produit").asc())
    ranked = per_pair.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= top).select(
        "pays", "rank", "produit", round2(F.col("_total").cast("double")).alias("revenu_total")
    )


# ------------------------------------------------------------------ client-level views


def _buyers(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("nb_achats") > 0)


def rfm_scores(summary: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary figures with 1-to-5 scores.

    A score is ``1 + floor(5 * r / n)`` (at most 5) where ``r`` counts the other buyers
    strictly worse on that figure; the counts come from exact distributed ranks.
    """
    base = _buyers(summary).filter(F.col("dernier_achat").isNotNull()).select(
        "id_client",
        floor_days(F.col("dernier_achat"), as_of_literal(as_of)).alias("recency_days"),
        F.col("nb_achats").cast("bigint").alias("frequency"),
        F.col("montant_total").alias("monetary"),
    )
    # Three ranks read the client-level base: materialise it once.
    shared_dir(summary.sparkSession)
    base = base.checkpoint(eager=True)
    n = base.select(F.count(F.lit(1))).scalar()
    r = rank_by_value(base, "recency_days", descending=True).withColumnRenamed("rows_before", "_r")
    f = rank_by_value(r, "frequency").withColumnRenamed("rows_before", "_f")
    m = rank_by_value(f, "monetary").withColumnRenamed("rows_before", "_m")

    def score(c: str) -> Column:
        return F.least(F.lit(5), F.lit(1) + F.floor(F.lit(5) * F.col(c) / n)).cast("int")

    scored = m.select("id_client", "recency_days", "frequency", "monetary",
                      score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"))
    return scored.withColumn("rfm", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"))


def repeat_purchase_rate(summary: DataFrame) -> DataFrame:
    per_country = _buyers(summary).filter(F.col("pays").isNotNull()).groupBy("pays").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("nb_achats") >= 2).alias("repeat_buyers"),
        F.sum("nb_achats").alias("_purchases"),
    )
    return per_country.select(
        "pays",
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("repeat_buyers").cast("bigint").alias("repeat_buyers"),
        pct(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate_pct"),
        round2(F.col("_purchases").cast("double") / F.col("buyers")).alias("avg_purchases"),
    )


def dormant_clients(summary: DataFrame, as_of=None, days: int = 180) -> DataFrame:
    cutoff = as_of_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return summary.filter(F.col("dernier_achat").isNotNull() & (F.col("dernier_achat") < cutoff)).select(
        "id_client", "pays",
        floor_days(F.col("dernier_achat"), as_of_literal(as_of)).alias("days_since_last"),
        "nb_achats", "montant_total",
    )


def revenue_concentration(summary: DataFrame, shares: tuple[int, ...] = (1, 10, 50)) -> DataFrame:
    """Share of revenue brought by the top 1%, 10% and 50% of buyers.

    The top ``k`` buyers by total are found through a prefix over distinct totals
    (descending): a total whose group straddles ``k`` contributes only its first rows,
    and equal totals are interchangeable for the sum.
    """
    shared_dir(summary.sparkSession)
    buyers = _buyers(summary).select("id_client", "montant_total").checkpoint(eager=True)
    prefix = value_prefix(buyers, "montant_total", descending=True)
    n = buyers.select(F.count(F.lit(1))).scalar()
    amount = F.col("montant_total")
    rows = []
    for share in shares:
        k = F.ceil(n * F.lit(share) / F.lit(100))
        take = F.greatest(F.lit(0), F.least(F.col("n"), k - F.col("n_before")))
        rows.append(F.struct(
            F.lit(share).cast("int").alias("top_pct"),
            k.cast("bigint").alias("clients"),
            money_sum(amount * take).alias("_top"),
        ))
    total = buyers.agg(money_sum(F.col("montant_total"))).scalar()
    return prefix.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows")).select(
        "top_pct", "clients", pct(F.col("_top"), total).alias("revenue_share_pct")
    )


def registration_to_first_purchase(summary: DataFrame) -> DataFrame:
    base = summary.filter(F.col("date_inscription").isNotNull() & F.col("premier_achat").isNotNull()).select(
        month_key(F.col("date_inscription")).alias("cohort"),
        floor_days(F.col("date_inscription"), F.col("premier_achat")).alias("_lag"),
    )
    return base.groupBy("cohort").agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.percentile(F.col("_lag"), 0.5).cast("double").alias("median_lag_days"),
        F.count_if(F.col("_lag") < 0).cast("bigint").alias("negative_lag_clients"),
        F.count_if(F.col("_lag") == 0).cast("bigint").alias("same_day_clients"),
    )


def client_rank_in_country(summary: DataFrame) -> DataFrame:
    """Each buyer's spend rank and share inside their country (equal totals share a rank)."""
    shared_dir(summary.sparkSession)
    base = _buyers(summary).filter(F.col("pays").isNotNull()).select(
        "id_client", "pays", "montant_total").checkpoint(eager=True)
    ranked = rank_by_value(base, "montant_total", partition_by=["pays"], descending=True)
    totals = base.groupBy("pays").agg(money_sum(F.col("montant_total")).alias("_country"))
    return ranked.join(totals, "pays").select(
        "id_client", "pays", "montant_total",
        (F.col("rows_before") + 1).cast("int").alias("rank"),
        pct(F.col("montant_total"), F.col("_country")).alias("share_pct"),
    )


def registrations_by_month(summary: DataFrame) -> DataFrame:
    regs = summary.filter(F.col("date_inscription").isNotNull())
    per_group = regs.groupBy(month_key(F.col("date_inscription")).alias(MONTH), "pays").agg(
        F.count(F.lit(1)).alias("new_clients"), F.count_if(F.col("nb_achats") > 0).alias("buyers")
    )
    return per_group.select(
        MONTH, "pays",
        F.col("new_clients").cast("bigint").alias("new_clients"),
        F.col("buyers").cast("bigint").alias("buyers"),
        pct(F.col("buyers"), F.col("new_clients")).alias("buyer_pct"),
    )


def client_purchase_history(purchases: DataFrame, client_id: int) -> DataFrame:
    """All clean purchases of one client, newest first (undated last, then by id).

    A busy client can hold a large share of all purchases, so the numbering is spread
    over time ranges instead of one window task.
    """
    mine = purchases.filter(F.col("id_client") == F.lit(int(client_id))).select(
        "id_achat", "date_achat", "montant", "produit"
    )
    order = [F.col("date_achat").desc_nulls_last(), F.col("id_achat").asc()]
    newest_first = F.coalesce(-F.unix_micros(F.col("date_achat").cast("timestamp")).cast("double"),
                              F.lit(float("inf")))
    ranked = row_positions(mine, order, newest_first)
    return ranked.select(F.col("position").alias("rank"), "id_achat", "date_achat", "montant", "produit")


def inter_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Per client with two or more dated purchases: the number of gaps and their mean,
    minimum and maximum in hours.

    The mean telescopes to (last - first) / (n - 1). Minimum and maximum need the
    consecutive gaps: they are found inside each (client, hour) in parallel, and across
    hours from one first/last row per (client, hour), so a busy client is spread over
    the hours of its history.
    """
    dated = _dated(purchases).select("id_client", "date_achat", F.date_trunc("hour", "date_achat").alias("_day"))
    in_day = Window.partitionBy("id_client", "_day").orderBy("date_achat")
    within = dated.select(
        "id_client",
        hours_between(F.lag("date_achat").over(in_day), F.col("date_achat")).alias("_gap"),
    ).filter(F.col("_gap").isNotNull())
    days = dated.groupBy("id_client", "_day").agg(
        F.min("date_achat").alias("_first"), F.max("date_achat").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    by_day = Window.partitionBy("id_client").orderBy("_day")
    across = days.select(
        "id_client", hours_between(F.lag("_last").over(by_day), F.col("_first")).alias("_gap")
    ).filter(F.col("_gap").isNotNull())
    gaps = within.unionByName(across).groupBy("id_client").agg(
        F.min("_gap").alias("min_gap_hours"), F.max("_gap").alias("max_gap_hours")
    )
    spans = days.groupBy("id_client").agg(
        F.sum("_n").alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last")
    ).filter(F.col("_n") >= 2)
    return spans.join(gaps, "id_client").select(
        "id_client",
        (F.col("_n") - 1).cast("bigint").alias("gaps"),
        (hours_between(F.col("_first"), F.col("_last")) / (F.col("_n") - 1)).alias("mean_gap_hours"),
        "min_gap_hours", "max_gap_hours",
    )


def purchase_sessions(purchases: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per client, shopping sessions: a gap of ``gap_minutes`` or more starts a new one.

    Spark's session windows merge purchases into sessions while sorting by client and
    time; the sort spills, so a busy client does not need to fit in memory.
    """
    dated = _dated(purchases)
    # Spark merges session windows that touch, so a window of exactly ``gap_minutes``
    # would join purchases exactly ``gap_minutes`` apart; one microsecond less keeps
    # "a gap of gap_minutes or more starts a new session".
    gap = f"{int(gap_minutes) * 60 * 1_000_000 - 1} microseconds"
    sessions = dated.groupBy("id_client", F.session_window("date_achat", gap)).agg(
        F.min("date_achat").alias("session_start"),
        F.max("date_achat").alias("session_end"),
        F.count(F.lit(1)).cast("bigint").alias("nb_achats"),
        _money(money_sum(F.col("montant"))).alias("montant_total"),
    )
    return sessions.select("id_client", "session_start", "session_end", "nb_achats", "montant_total")


def hourly_buyers_sliding(purchases: DataFrame, size_minutes: int = 60, slide_minutes: int = 15) -> DataFrame:
    """Distinct buyers, sales and revenue in windows of ``size_minutes`` sliding every
    ``slide_minutes`` (each purchase falls in size/slide windows).

    Windows are numbered by their start. Sales are added up before they are put in each of their
    windows. A client's purchase counts as a buyer in those windows that hold none of the client's
    earlier ones, so no window's clients are gathered. Clients are sorted in blocks of windows, so a
    busy client's purchases are spread over many tasks.
    """
    size, slide = int(size_minutes), int(slide_minutes)
    block = 24 * -(-size // slide)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    last = floor_minutes(epoch, F.col("date_achat"), slide)
    first = floor_minutes(epoch, F.col("date_achat") - F.make_dt_interval(mins=F.lit(size)), slide) + 1
    placed = _dated(purchases).select("id_client", "montant", first.alias("_first"), last.alias("_last"))

    sales = placed.groupBy("_first", "_last").agg(F.count(F.lit(1)).alias("_n"), money_parts(F.col("montant")).alias("_parts"))
    sales = sales.select(F.explode(F.sequence("_first", "_last")).alias("_w"), "_n", "_parts").groupBy("_w").agg(
        F.sum("_n").alias("nb_ventes"), _money(money(merged_parts(F.col("_parts")))).alias("revenu_total"))

    def block_of(window: Column) -> Column:
        return F.floor(window / F.lit(block)).cast("bigint")

    blocks = F.sequence(block_of(F.col("_first")), block_of(F.col("_last")))
    in_block = placed.filter(F.col("id_client").isNotNull()).select("id_client", "_first", "_last", F.explode(blocks).alias("_block"))
    before = F.lag("_last").over(Window.partitionBy("id_client", "_block").orderBy("_last", "_first"))
    new_from = F.greatest(F.col("_first"), F.col("_block") * block, before + 1)  # greatest leaves out nulls
    new_to = F.least(F.col("_last"), F.col("_block") * block + block - 1)
    buyers = in_block.select(new_from.alias("_from"), new_to.alias("_to")).filter("_from <= _to").select(
        F.explode(F.sequence("_from", "_to")).alias("_w")).groupBy("_w").agg(F.count(F.lit(1)).alias("buyers"))

    start = epoch + F.make_dt_interval(mins=(F.col("_w") * slide).cast("int"))
    return sales.join(buyers, "_w", "left").select(
        start.alias("window_start"), (start + F.make_dt_interval(mins=F.lit(size))).alias("window_end"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"), F.col("nb_ventes").cast("bigint").alias("nb_ventes"),
        "revenu_total")


def product_pairs(purchases: DataFrame, min_common: int = 20) -> DataFrame:
    """Pairs of products with at least ``min_common`` common buyers, with support and lift.

    The ``min_common - 1`` clients with the most products can't make a pair common by themselves. Pairs
    are therefore listed from all other clients' products only, and those few clients are added to the
    pairs found. So a client who bought the whole catalogue doesn't bring every pair of it.
    """
    shared_dir(purchases.sparkSession)
    owned = purchases.filter(F.col("produit").isNotNull()).select("id_client", "produit").distinct().checkpoint(eager=True)
    widest = owned.groupBy("id_client").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.col("_n").desc(), "id_client").limit(
        max(int(min_common) - 1, 0)).select("id_client")
    by_widest = owned.join(widest, "id_client").groupBy("produit").agg(F.collect_list("id_client").alias("_widest"))
    products = owned.groupBy("produit").agg(F.count(F.lit(1)).alias("_buyers")).join(by_widest, "produit", "left").select(
        "produit", "_buyers", F.coalesce("_widest", F.array().cast("array<bigint>")).alias("_widest"),
        F.row_number().over(Window.orderBy("produit")).alias("_i"))
    others = owned.join(widest, "id_client", "left_anti").join(products.select("produit", "_i"), "produit")
    pairs = others.select("id_client", F.col("_i").alias("_a")).join(
        others.select("id_client", F.col("_i").alias("_b")), "id_client").filter(F.col("_a") < F.col("_b"))
    common = pairs.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_others"))

    def named(side: str) -> DataFrame:
        return products.select(F.col("_i").alias(f"_{side}"), F.col("produit").alias(f"product_{side}"),
                               F.col("_buyers").alias(f"_n{side}"), F.col("_widest").alias(f"_w{side}"))

    total = owned.select(F.count_distinct("id_client")).scalar()
    common_buyers = F.col("_others") + F.size(F.array_intersect("_wa", "_wb"))
    return common.join(named("a"), "_a").join(named("b"), "_b").withColumn("common_buyers", common_buyers).filter(
        F.col("common_buyers") >= min_common).select(
        "product_a", "product_b",
        F.col("common_buyers").cast("bigint").alias("common_buyers"),
        (F.col("common_buyers") / total).alias("support"),
        (F.col("common_buyers") * total / (F.col("_na") * F.col("_nb"))).alias("lift"),
    )


# ------------------------------------------------------------------ planning ahead


def client_lifetime_value(client_summary: DataFrame, purchases: DataFrame, as_of=None) -> DataFrame:
    """Per client: purchases a year since first seen, and the spend to expect in the next 365
    days at that rate. A client is known since registering or first buying, whichever came
    first; less than a day counts as one. Buyers with neither time have no rate."""
    totals = purchases.groupBy("id_client").agg(money_sum(F.col("montant")).cast("double").alias("_total"))
    since = F.least("date_inscription", "premier_achat")
    days = F.when(since.isNotNull(), F.greatest(floor_days(since, as_of_literal(as_of)), F.lit(1)))

    def per_year(amount: Column) -> Column:
        return F.when(F.col("nb_achats") == 0, F.lit(0.0)).otherwise(amount / days * F.lit(365.0))

    return client_summary.join(totals, "id_client", "left").select(
        "id_client", "nb_achats", "montant_total",
        per_year(F.col("nb_achats")).alias("achats_par_an"), per_year(F.col("_total")).alias("depense_attendue"))


def correction_impact(first: DataFrame, latest: DataFrame) -> DataFrame:
    """Per month, sales and revenue if the latest copy of each re-sent purchase counted
    (``latest``) instead of the first one (``first``)."""
    def per_month(purchases: DataFrame, name: str) -> DataFrame:
        return _dated(purchases).groupBy(month_key(F.col("date_achat")).alias(MONTH)).agg(
            F.count(F.lit(1)).alias(f"ventes_{name}"), money_sum(F.col("montant")).alias(f"_{name}"))

    def total(name: str) -> Column:
        return F.coalesce(F.col(f"_{name}"), F.lit(0))

    both = per_month(first, "first").join(per_month(latest, "latest"), MONTH, "full")
    return both.select(
        MONTH,
        F.coalesce("ventes_first", F.lit(0)).cast("bigint").alias("ventes_first"), _money(total("first")).alias("revenu_first"),
        F.coalesce("ventes_latest", F.lit(0)).cast("bigint").alias("ventes_latest"), _money(total("latest")).alias("revenu_latest"),
        _money(total("latest") - total("first")).alias("ecart"))


def monthly_totals(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue per month; purchases without a time are left out."""
    return _dated(purchases).groupBy(month_key(F.col("date_achat")).alias(MONTH)).agg(
        F.count(F.lit(1)).alias("ventes"), round2(money_sum(F.col("montant"))).alias("revenu"))


def withdrawal_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Monthly totals with a file's purchases (``before``) beside those without (``after``)."""
    both = before.select(MONTH, F.col("ventes").alias("ventes_avant"), F.col("revenu").alias("revenu_avant")).join(
        after.select(MONTH, F.col("ventes").alias("ventes_apres"), F.col("revenu").alias("revenu_apres")), MONTH, "full")
    return both.na.fill(0).select(MONTH, "ventes_avant", "revenu_avant", "ventes_apres", "revenu_apres")


def next_product(purchases: DataFrame) -> DataFrame:
    """Per product and the product bought next by the same client: how often, by how many
    clients, which share of all that follows the product, and after how many days on average.

    Neighbours are found inside each client's months, then across the months' edges, so a busy
    client's purchases are sorted by many tasks.
    """
    row = F.struct(F.col("date_achat").alias("at"), F.col("id_achat").alias("id"), F.col("produit").alias("p"))
    rows = _dated(purchases).filter(F.col("produit").isNotNull()).select(
        "id_client", month_key(F.col("date_achat")).alias(MONTH), row.alias("this"))
    order = [F.col("this.at"), F.col("this.id")]
    inside = rows.withColumn("next", F.lead("this").over(Window.partitionBy("id_client", MONTH).orderBy(*order)))
    edges = rows.groupBy("id_client", MONTH).agg(F.max("this").alias("this"), F.min("this").alias("opens"))
    across = edges.select("id_client", "this", F.lead("opens").over(
        Window.partitionBy("id_client").orderBy(MONTH)).alias("next"))
    steps = inside.select("id_client", "this", "next").unionByName(across).filter(F.col("next").isNotNull())
    per_client = steps.groupBy("id_client", F.col("this.p").alias("produit"), F.col("next.p").alias("next_produit")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.timestamp_diff("MICROSECOND", F.col("this.at"), F.col("next.at")).cast("decimal(38,0)")).alias("_micros"))
    pairs = per_client.groupBy("produit", "next_produit").agg(
        F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("clients"), F.sum("_micros").alias("_micros"))
    return pairs.select(
        "produit", "next_produit", "transitions", "clients",
        (F.col("transitions") / F.sum("transitions").over(Window.partitionBy("produit"))).alias("share"),
        (F.col("_micros").cast("double") / F.col("transitions") / F.lit(86_400e6)).alias("mean_days"))
