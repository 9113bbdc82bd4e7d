"""Seeded synthetic clients, and purchases for a set of client ids.

Every value comes from a hash of (seed, client, purchase index, field), so the same
parameters give the same rows on any cluster layout, and the work is spread over the
client ids like any other Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.functions.dates import as_of_literal
from lakeshop.operators.ranking import row_positions

# The ten products a generated purchase can name.
PRODUCTS = ("Laptop", "Phone", "Tablet", "Headphones", "Monitor", "Keyboard", "Mouse", "Webcam", "Speaker", "Charger")

# The countries a generated client can live in.
COUNTRIES = ("France", "Germany", "Spain", "Italy", "Belgium", "Netherland", "Switzerland", "UK", "Canada")
# Syllables that invented names are put together from.
SYLLABLES = ("ba", "co", "da", "el", "fi", "go", "ha", "is", "jo", "ka", "lu", "mi", "no", "ol", "pe", "ra", "so", "ti")

_SECONDS_PER_YEAR = 365 * 24 * 3600


def _draw(seed: int, field: str, *cols: Column) -> Column:
    """A non-negative pseudo-random integer from the seed, a field name and columns."""
    return F.abs(F.xxhash64(F.lit(int(seed)), F.lit(field), *cols) % F.lit(2**62))


def generate_purchases(client_ids: DataFrame, avg_purchases_per_client: int = 15, seed: int = 42,
                       as_of=None) -> DataFrame:
    """1 to ``2 * avg`` purchases per client id within the 365 days before ``as_of``,
    amounts 10.00 to 500.00 and one of ``PRODUCTS``.

    Clients are numbered in order of their id, and purchases by client and index from 1 up with
    gaps, so purchase ids stay small and unique however large the (distinct) client ids are.
    """
    most = 2 * int(avg_purchases_per_client)
    if most < 1:
        raise ValueError("avg_purchases_per_client must be at least 1")
    ids = client_ids.select(F.col("id_client").cast("bigint").alias("id_client"))
    ids = row_positions(ids, [F.col("id_client")], F.col("id_client"))
    counts = ids.withColumn("_n", (_draw(seed, "count", F.col("id_client")) % most + 1).cast("int"))
    rows = counts.select("id_client", "position", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_i"))
    cents = _draw(seed, "amount", F.col("id_client"), F.col("_i")) % F.lit(49_001) + F.lit(1_000)
    offset = _draw(seed, "time", F.col("id_client"), F.col("_i")) % F.lit(_SECONDS_PER_YEAR)
    product = F.element_at(
        F.array(*[F.lit(p) for p in PRODUCTS]),
        (_draw(seed, "product", F.col("id_client"), F.col("_i")) % F.lit(len(PRODUCTS)) + 1).cast("int"),
    )
    return rows.select(
        ((F.col("position") - 1) * F.lit(most) + F.col("_i") + 1).cast("bigint").alias("id_achat"),
        "id_client",
        (as_of_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), offset.cast("decimal(18,6)")))
        .alias("date_achat"),
        (cents.cast("double") / F.lit(100.0)).alias("montant"),
        product.alias("produit"),
    )


def generate_clients(spark: SparkSession, n_clients: int, seed: int = 42, as_of=None) -> DataFrame:
    """Clients 1 to ``n_clients`` with an invented name, an e-mail address of their own, a
    registration date in the three years before ``as_of`` and one of ``COUNTRIES``."""
    def pick(values: tuple[str, ...], field: str) -> Column:
        at = _draw(seed, field, F.col("id_client")) % F.lit(len(values)) + 1
        return F.element_at(F.array(*map(F.lit, values)), at.cast("int"))

    def name(field: str) -> Column:
        return F.initcap(F.concat(*[pick(SYLLABLES, f"{field}{i}") for i in range(3)]))

    end = as_of_literal(as_of).cast("date")
    start = F.add_months(end, -36)
    day = (_draw(seed, "registered", F.col("id_client")) % (F.date_diff(end, start) + 1)).cast("int")
    people = spark.range(1, int(n_clients) + 1).withColumnRenamed("id", "id_client").withColumns(
        {"first": name("first"), "last": name("last")})
    return people.select(
        "id_client", F.concat_ws(" ", "first", "last").alias("nom"),
        F.lower(F.concat("first", F.lit("."), "last", F.col("id_client").cast("string"), F.lit("@example.com"))).alias("email"),
        F.date_add(start, day).alias("date_inscription"), pick(COUNTRIES, "country").alias("pays"))
