"""Why figures of the same purchases differ: between summary tables, over time, and by which of a
client's details is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.functions.dates import month_key
from lakeshop.functions.numeric import merged_parts, money, money_parts, money_sum, pct, round2
from lakeshop.operators.relational import keep_first
from lakeshop.plans.gold import purchases_per_client
from lakeshop.plans.silver import first_purchase_copies
from lakeshop.sources.raw import POSITION

# Count and revenue columns of each summary table.
TOTALS = {
    "client_summary": ("nb_achats", "montant_total"),
    "product_analytics": ("nb_ventes", "revenu_total"),
    "monthly_sales": ("nb_ventes", "revenu_total"),
    "country_analytics": ("nb_achats", "revenu_total"),
}


def _euros(total: Column) -> Column:
    return F.coalesce(round2(total.cast("double")), F.lit(0.0))


def _difference(total: Column, *parts: Column) -> Column:
    """``total`` less all ``parts``, in decimals where they fit, so that half cents stay half cents."""
    exact, plain = total.try_cast("decimal(32,8)"), total
    for part in parts:
        exact, plain = exact - part.try_cast("decimal(32,8)"), plain - part
    return F.coalesce(exact.cast("double"), plain)


def gold_reconciliation(clients: DataFrame, purchases: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """Per summary table: the clean purchases, those it holds, those it leaves out by design and
    what neither explains.

    The purchases are read once, for all tables together; each stored table adds one row of totals.
    """
    unlocated = clients.filter(F.col("pays").isNull()).select("id_client", F.lit(True).alias("_unlocated"))
    left_out = {
        "client_summary": F.lit(False),
        "product_analytics": F.col("produit").isNull(),
        "monthly_sales": F.col("date_achat").isNull(),
        "country_analytics": F.col("_unlocated").isNotNull(),
    }
    sums = [F.count(F.lit(1)).alias("achats_silver"), money_sum(F.col("montant")).alias("_silver")]
    for name, condition in left_out.items():
        sums += [F.count_if(condition).alias(f"{name}_n"), money_sum(F.when(condition, F.col("montant"))).alias(f"{name}_sum")]
    excluded = purchases.join(unlocated, "id_client", "left").agg(*sums).select("achats_silver", "_silver", F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.col(f"{name}_n").alias("achats_exclus"), F.col(f"{name}_sum").alias("_excluded"))
        for name in left_out])))
    held = None
    for name, (count, revenue) in TOTALS.items():
        row = gold[name].agg(F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias("achats_table"),
                             money_sum(F.col(revenue)).alias("_table")).withColumn("table_name", F.lit(name))
        held = row if held is None else held.unionByName(row)
    silver, table, out = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("_silver", "_table", "_excluded"))
    return excluded.join(held, "table_name").select(
        "table_name", "achats_silver", _euros(silver).alias("revenu_silver"), "achats_table", _euros(table).alias("revenu_table"),
        "achats_exclus", _euros(out).alias("revenu_exclus"),
        (F.col("achats_silver") - F.col("achats_table") - F.col("achats_exclus")).alias("achats_ecart"),
        round2(_difference(silver, table, out)).alias("revenu_ecart"))


def country_at_purchase(clients: DataFrame, purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Sales per country by the client's country at the time of buying, beside those by the first
    country on file.

    The times of a client's versions touch without overlap, so a purchase meets exactly one. A
    purchase before the first version, or without a time, counts for the first.
    """
    versions = history.join(clients.select("id_client", F.col("pays").alias("_first")), "id_client").select(
        F.col("id_client").alias("_id"), "version", "valid_from", "valid_to", "pays", "_first")
    bought, first = F.col("date_achat"), F.col("version") == 1
    valid = F.when(bought.isNull(), first).otherwise(
        (first | (F.col("valid_from") <= bought)) & (F.col("valid_to").isNull() | (bought < F.col("valid_to"))))
    both = purchases.join(versions, (F.col("id_client") == F.col("_id")) & valid).groupBy("pays", "_first").agg(
        F.count(F.lit(1)).alias("n"), money_parts(F.col("montant")).alias("parts"))
    views = both.select("n", "parts", F.inline(F.array(
        F.struct(F.lit(True).alias("_then"), F.col("pays").alias("country")),
        F.struct(F.lit(False).alias("_then"), F.col("_first").alias("country")))))

    def figures(then: Column, count: str, revenue: str) -> list[Column]:
        return [F.coalesce(F.sum(F.when(then, F.col("n"))), F.lit(0)).alias(count),
                _euros(money(merged_parts(F.when(then, F.col("parts"))))).alias(revenue)]

    return views.groupBy(F.col("country").alias("pays")).agg(
        *figures(F.col("_then"), "ventes", "revenu"), *figures(~F.col("_then"), "ventes_fiche", "revenu_fiche"))


def reported_revenue(raw_clients: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Per month of sale and month of knowing: what was added then, and what was known by its end.

    A purchase is known once both its line and its client's line have landed. Purchases are summed
    per pair of months first; only those sums are added up over time.
    """
    client_lines = keep_first(raw_clients, "id_client", POSITION).select("id_client", F.col("landed_at").alias("_client_landed"))
    lines = first_purchase_copies(raw_purchases, keep=("landed_at",)).filter(F.col("date_achat").isNotNull())
    known = lines.join(client_lines, "id_client").groupBy(
        month_key(F.col("date_achat")).alias("annee_mois"),
        month_key(F.greatest("landed_at", "_client_landed")).alias("mois_connu"),
    ).agg(F.count(F.lit(1)).alias("ventes_ajoutees"), money_parts(F.col("montant")).alias("_parts"))
    month = Window.partitionBy("annee_mois")
    so_far = month.orderBy("mois_connu").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = known.select(
        "annee_mois", "mois_connu", "ventes_ajoutees", money(F.col("_parts")).alias("_added"),
        F.sum("ventes_ajoutees").over(so_far).alias("ventes_connues"),
        merged_parts(F.col("_parts"), so_far).alias("_known"), merged_parts(F.col("_parts"), month).alias("_all"))
    return summed.select(
        "annee_mois", "mois_connu", "ventes_ajoutees", _euros(F.col("_added")).alias("revenu_ajoute"), "ventes_connues",
        _euros(money(F.col("_known"))).alias("revenu_connu"), pct(money(F.col("_known")), money(F.col("_all"))).alias("part_pct"))


def merged_clients(clients: DataFrame, purchases: DataFrame, members: DataFrame) -> DataFrame:
    """One row per likely person: details from the smallest client id that has them, a valid e-mail
    before others, and the purchases of all the person's ids counted together.

    ``members`` gives the cluster_id of every id_client.
    """
    def first_known(column: str, *before: Column) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.struct(*before, F.col("id_client")))).alias(column)

    persons = clients.join(members, "id_client").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("nb_ids"), first_known("nom"), first_known("email", ~F.col("is_email_valid")),
        first_known("pays"), F.min("date_inscription").alias("date_inscription"))
    bought = purchases.join(members, "id_client").withColumn("id_client", F.col("cluster_id"))
    figures = purchases_per_client(bought).withColumnRenamed("id_client", "cluster_id")
    return persons.join(figures, "cluster_id", "left").select(
        "cluster_id", "nb_ids", "nom", "email", "pays", "date_inscription", F.coalesce("nb_achats", F.lit(0)).alias("nb_achats"),
        _euros(F.col("_total")).alias("montant_total"), "premier_achat", "dernier_achat", "produit_favori")
