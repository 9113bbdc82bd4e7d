"""Silver tables: one clean row per client and per purchase.

Cleaning order matters and follows the landing order of the lines:

* clients: first copy per ``id_client`` wins; text is normalised, the registration date
  parsed (bad dates become null) and the e-mail flagged. Only duplicates are dropped.
* purchases: (1) first copy per ``id_achat`` wins, even when a later copy would be valid;
  (2) the amount is parsed; (3) rows whose amount is null, zero or negative are dropped;
  (4) the product is normalised; (5) rows whose client is null or unknown (orphans) are
  dropped. Times are parsed but a bad time only nulls the column.

Every purchase line that is not kept has exactly one reject reason, the first check it
failed: ``duplicate``, ``amount`` or ``orphan``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.functions.dates import as_of_literal, weekday_name
from lakeshop.functions.parsing import parse_amount, parse_timestamp
from lakeshop.functions.text import clean_email, clean_name, email_is_valid
from lakeshop.operators.relational import COPY_RANK, deal_out, keep_first, with_copy_rank
from lakeshop.sources.raw import POSITION

SILVER_CLIENT_COLUMNS = (
    "id_client", "nom", "email", "date_inscription", "pays", "is_email_valid", "processed_at",
)
SILVER_PURCHASE_COLUMNS = (
    "id_achat", "id_client", "date_achat", "montant", "produit",
    "annee_achat", "mois_achat", "jour_achat", "jour_semaine", "processed_at",
)

DUPLICATE, AMOUNT, ORPHAN = "duplicate", "amount", "orphan"


def clean_client_columns(raw: DataFrame, as_of=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise one raw client line into the silver client columns (no dedup).

    ``keep`` names raw columns to carry along, such as the landing position.
    """
    email = clean_email(F.col("email"))
    return raw.select(
        F.col("id_client").cast("bigint").alias("id_client"),
        clean_name(F.col("nom")).alias("nom"),
        email.alias("email"),
        parse_timestamp(F.col("date_inscription")).alias("date_inscription"),
        clean_name(F.col("pays")).alias("pays"),
        email_is_valid(email).alias("is_email_valid"),
        as_of_literal(as_of).alias("processed_at"),
        *[F.col(c) for c in keep],
    )


def silver_clients(raw_clients: DataFrame, as_of=None, bounded: bool = False) -> DataFrame:
    """One cleaned row per client id, the first copy by landing position."""
    return clean_client_columns(keep_first(raw_clients, "id_client", POSITION, bounded=bounded), as_of)


def client_history(raw_clients: DataFrame) -> DataFrame:
    """Every version of each client's cleaned details, with the time it was valid.

    A line starts a version if its details differ from those of the client's line before it,
    so copies that cleaning makes equal add none. The first version is the silver client.
    """
    details = ("nom", "email", "date_inscription", "pays")
    in_order = Window.partitionBy("id_client").orderBy(*[F.col(c).asc_nulls_last() for c in POSITION])
    lines = clean_client_columns(raw_clients, keep=POSITION).withColumn("_details", F.struct(*details))
    before = F.lag("_details").over(in_order)
    versions = lines.withColumn("_before", before).filter(~F.col("_before").eqNullSafe(F.col("_details")))
    return versions.select(
        "id_client", F.row_number().over(in_order).cast("int").alias("version"), *details,
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_order).alias("valid_to"))


def clean_purchase_columns(raw: DataFrame, as_of=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse one raw purchase line into the silver purchase columns (no filtering).

    The time is parsed once and the date parts are read from the parsed column.
    ``keep`` names raw columns to carry along, such as the landing position.
    """
    parsed = raw.select(
        F.col("id_achat").cast("bigint").alias("id_achat"),
        F.col("id_client").cast("bigint").alias("id_client"),
        parse_timestamp(F.col("date_achat")).alias("date_achat"),
        parse_amount(F.col("montant")).alias("montant"),
        clean_name(F.col("produit")).alias("produit"),
        *[F.col(c) for c in keep],
    )
    ts = F.col("date_achat")
    return parsed.select(
        "id_achat", "id_client", "date_achat", "montant", "produit",
        F.year(ts).cast("int").alias("annee_achat"),
        F.month(ts).cast("int").alias("mois_achat"),
        F.dayofmonth(ts).cast("int").alias("jour_achat"),
        weekday_name(ts).alias("jour_semaine"),
        as_of_literal(as_of).alias("processed_at"),
        *[F.col(c) for c in keep],
    )


def valid_amount(montant: Column) -> Column:
    """A parsed amount that is present and strictly positive.

    It names the amount once, as a filter on it is run on the raw text and parses that every time.
    """
    return F.coalesce(montant > 0, F.lit(False))


def first_purchase_copies(raw_purchases: DataFrame, as_of=None, keep: tuple[str, ...] = (),
                          latest_copy: bool = False) -> DataFrame:
    """Steps (1) to (4): one copy per purchase id (the first, or the latest if asked for),
    parsed, with a valid amount."""
    copies = keep_first(raw_purchases, "id_achat", POSITION, latest_copy)
    parsed = clean_purchase_columns(copies, as_of, keep)
    return parsed.filter(valid_amount(F.col("montant")))


def known_ids(clients: DataFrame) -> DataFrame:
    """Client ids that purchases are looked up in through hash tables.

    Purchases are not sorted by client for that: those of the busiest client come together, and
    sorting them would take memory by their number.
    """
    return clients.select("id_client").hint("shuffle_hash")


def silver_purchases(raw_purchases: DataFrame, clients: DataFrame, as_of=None, latest_copy: bool = False) -> DataFrame:
    """Clean purchases whose client is a known silver client.

    The client check is a left-semi join on ``id_client``: SQL equality, so a null client
    never matches. AQE splits the hot client's partition once it is large, if ``clients`` is read
    from a stored table.
    """
    valid = first_purchase_copies(raw_purchases, as_of, latest_copy=latest_copy)
    return valid.join(known_ids(clients), "id_client", "left_semi").select(*SILVER_PURCHASE_COLUMNS)


def purchases_without_file(purchases: DataFrame, raw_purchases: DataFrame, clients: DataFrame, file_name: str,
                           as_of=None) -> DataFrame:
    """Clean ``purchases`` as they would be if one file of their raw lines had never landed.

    Only ids that have a line in the file can change, so they alone are cleaned again, from their
    lines in other files.
    """
    inside = F.col("source_file").eqNullSafe(file_name)
    touched = raw_purchases.filter(inside).select(F.col("id_achat").alias("_touched")).distinct()
    is_touched = F.col("id_achat").eqNullSafe(F.col("_touched"))
    again = silver_purchases(raw_purchases.filter(~inside).join(touched, is_touched, "left_semi"), clients, as_of)
    untouched = purchases.join(touched, is_touched, "left_anti").withColumn("processed_at", as_of_literal(as_of))
    return untouched.select(*SILVER_PURCHASE_COLUMNS).unionByName(again)


def orphan_purchases(raw_purchases: DataFrame, clients: DataFrame, as_of=None) -> DataFrame:
    """Purchases that pass steps (1)-(4) but name no known client (null or unknown)."""
    valid = first_purchase_copies(raw_purchases, as_of)
    return valid.join(known_ids(clients), "id_client", "left_anti").select(*SILVER_PURCHASE_COLUMNS)


def classify_purchase_lines(raw_purchases: DataFrame, clients: DataFrame, as_of=None) -> DataFrame:
    """Every raw purchase line with its silver columns, position and ``reason``.

    ``reason`` is null for the line silver keeps, else the first failed check. A line
    loaded twice has one kept copy at most; the other copy is a duplicate.
    """
    ranked = with_copy_rank(deal_out(raw_purchases, "id_achat"), "id_achat", POSITION)
    raw_cols = ("date_achat", "montant", "produit", "source_file", "source_line", "landed_at", COPY_RANK)
    renamed = ranked.select(
        "id_achat", "id_client",
        *[F.col(c).alias(f"raw_{c}") if c in ("date_achat", "montant", "produit") else F.col(c) for c in raw_cols],
    )
    parsed = renamed.select(
        "*",
        parse_timestamp(F.col("raw_date_achat")).alias("date_achat"),
        parse_amount(F.col("raw_montant")).alias("montant"),
        clean_name(F.col("raw_produit")).alias("produit"),
    )
    known = known_ids(clients).select(F.col("id_client").alias("_known_client"), F.lit(True).alias("_known"))
    joined = parsed.join(known, parsed["id_client"] == known["_known_client"], "left")
    reason = (
        F.when(F.col(COPY_RANK) > 1, F.lit(DUPLICATE))
        .when(~valid_amount(F.col("montant")), F.lit(AMOUNT))
        .when(F.col("_known").isNull(), F.lit(ORPHAN))
    )
    ts = F.col("date_achat")
    return joined.withColumn("reason", reason).drop("_known_client", "_known").select(
        "*",
        F.year(ts).cast("int").alias("annee_achat"),
        F.month(ts).cast("int").alias("mois_achat"),
        F.dayofmonth(ts).cast("int").alias("jour_achat"),
        weekday_name(ts).alias("jour_semaine"),
        as_of_literal(as_of).alias("processed_at"),
    )


def kept_purchases(classified: DataFrame) -> DataFrame:
    """The silver purchases among classified lines (the lines with no reject reason)."""
    return classified.filter(F.col("reason").isNull()).select(*SILVER_PURCHASE_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The rejected lines among classified lines, raw text unchanged, with the reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "id_achat", "id_client",
        F.col("raw_date_achat").alias("date_achat"),
        F.col("raw_montant").alias("montant"),
        F.col("raw_produit").alias("produit"),
        "source_file", "source_line", "landed_at", "reason",
    )


def purchase_rejects(raw_purchases: DataFrame, clients: DataFrame, as_of=None) -> DataFrame:
    """Every raw purchase line silver does not keep, raw text unchanged, with its reason."""
    return rejected_lines(classify_purchase_lines(raw_purchases, clients, as_of))
