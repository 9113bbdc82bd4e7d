"""Spending anomalies: each client's usual purchase amount, and the purchases far from it.

A pattern is the median and the median absolute deviation (MAD) of the log of the amounts,
estimated with mergeable quantile sketches so a very busy client costs a fixed-size summary.
A purchase is flagged when its robust z-score ``0.6745 * (log amount - median) / MAD``
exceeds the threshold.

A client with ``min_purchases`` purchases or more is measured by its own pattern alone. With
fewer, the pattern of the purchase's product makes up for what is missing: a first purchase
says nothing about itself, so it is measured by the product alone, and each further one gives
the client's own pattern more weight. Products with few purchases lean on the pattern of all
purchases in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
GRID = [i / 1000 for i in range(1, 1000)]


def _median(x: Column) -> Column:
    return F.percentile_approx(x, 0.5, ACCURACY)


def _client_patterns(logged: DataFrame) -> DataFrame:
    """Per client a struct ``_client``: number of purchases, median and MAD."""
    key = "id_client"
    centre = logged.groupBy(key).agg(F.count(F.lit(1)).alias("n"), _median(F.col("_x")).alias("median"))
    spread = logged.join(centre, key).groupBy(key).agg(_median(F.abs(F.col("_x") - F.col("median"))).alias("mad"))
    return centre.join(spread, key).select(key, F.struct("n", "median", "mad").alias("_client"))


def _wide_pattern(name: str) -> Column:
    """The same struct as an aggregate for large groups: the MAD comes from 999 quantiles, so no
    task has to see all purchases of a popular product."""
    quantiles, middle = F.percentile_approx("_x", GRID, ACCURACY), len(GRID) // 2
    median = F.get(quantiles, F.lit(middle))
    mad = F.get(F.array_sort(F.transform(quantiles, lambda q: F.abs(q - median))), F.lit(middle))
    return F.struct(F.count(F.lit(1)).alias("n"), median.alias("median"), mad.alias("mad")).alias(name)


def _leaning(own: str, median: Column, mad: Column, min_purchases: int) -> tuple[Column, Column]:
    """Median and MAD of the pattern ``own``, mixed with wider ones while it has few purchases."""
    others = F.greatest(F.coalesce(F.col(own)["n"], F.lit(0)) - 1, F.lit(0))
    weight = F.least(others / F.lit(max(min_purchases - 1, 1)), F.lit(1.0))

    def mix(mine: Column, wider: Column) -> Column:
        return F.when(weight == 1, mine).when(weight == 0, wider).otherwise(weight * mine + (1 - weight) * wider)

    return mix(F.col(own)["median"], median), mix(F.col(own)["mad"], mad)


def spending_anomalies(purchases: DataFrame, threshold: float = 3.5, min_purchases: int = 5) -> DataFrame:
    """Every purchase with its client's usual amount, its score and a flag."""
    logged = purchases.select("id_achat", "id_client", "produit", "montant", F.log(F.col("montant")).alias("_x"))
    overall = logged.select(_wide_pattern("_all")).scalar()
    products = logged.groupBy("produit").agg(_wide_pattern("_product"))
    with_patterns = (logged.join(products, "produit", "left")
                     .join(_client_patterns(logged), "id_client", "left"))
    usual, spread = _leaning("_client", *_leaning("_product", overall["median"], overall["mad"], min_purchases), min_purchases)
    scored = with_patterns.withColumns({"_m": usual, "_mad": spread}).select(
        "id_achat", "id_client", "montant",
        F.round(F.exp(F.col("_m")), 2).alias("usual_amount"),
        F.when(F.col("_mad") > 0, F.lit(0.6745) * (F.col("_x") - F.col("_m")) / F.col("_mad")).alias("score"),
    )
    return scored.withColumn("is_anomaly", F.coalesce(F.abs(F.col("score")) > F.lit(threshold), F.lit(False)))
