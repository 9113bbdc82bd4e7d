"""Data-quality checks and audits over the raw, silver and gold tables.

Each check is one distributed aggregation; only counts per file, per column, per key or
per domain come out, never the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.functions.dates import as_of_literal
from lakeshop.functions.numeric import floor_days, hours_between, pct
from lakeshop.functions.parsing import parse_amount, parse_timestamp
from lakeshop.functions.text import NULL_TOKENS, clean_name, email_domain, null_if_token, strip
from lakeshop.operators.relational import keep_first
from lakeshop.sources.raw import POSITION

SERVING_NAMES = {
    "client_summary": "clients_summary",
    "product_analytics": "products_analytics",
    "monthly_sales": "monthly_sales",
    "country_analytics": "country_analytics",
}
GOLD_KEYS = {
    "client_summary": "id_client",
    "product_analytics": "produit",
    "monthly_sales": "annee_mois",
    "country_analytics": "pays",
}
REQUIRED_COLUMNS = {
    "client_summary": ("email", "valeur_client", "nom", "pays", "nb_achats", "montant_total", "montant_moyen"),
    "product_analytics": ("nb_ventes", "revenu_total", "prix_moyen", "nb_clients_uniques", "part_marche_pct"),
    "monthly_sales": ("nb_ventes", "revenu_total", "panier_moyen", "nb_clients_uniques"),
    "country_analytics": (),
}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- gold-level checks


def table_row_counts(gold_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per serving table (``collection``, ``row_count``); an empty table gives 0."""
    return _union_all([
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(SERVING_NAMES[name]).alias("collection"), "row_count")
        for name, df in gold_tables.items()
    ])


def constraint_violations(gold_tables: dict[str, DataFrame]) -> DataFrame:
    """Per (gold table, check): duplicate keys, null keys and nulls in required columns.

    Each table is read once: one aggregation by key counts rows and nulls per key, and a
    one-row aggregate over those counts gives every check. Zero counts are reported too,
    so a clean run lists every check with 0.
    """
    frames = []
    for name, df in gold_tables.items():
        key, required = GOLD_KEYS[name], REQUIRED_COLUMNS[name]
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required],
        )
        checks = [
            ("duplicate_key", F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1))),
            ("null_key", F.sum(F.when(F.col(key).isNull(), F.col("_rows")))),
        ] + [(f"null_{c}", F.sum(f"_null_{c}")) for c in required]
        row = per_key.agg(F.array(*[
            F.struct(F.lit(label).alias("check"), F.coalesce(v, F.lit(0)).cast("bigint").alias("violations"))
            for label, v in checks
        ]).alias("_results"))
        frames.append(row.select(F.lit(name).alias("table_name"), F.inline("_results")))
    return _union_all(frames)


# ---------------------------------------------------------------- landing checks


def lines_per_file(raw_clients: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Per (kind, file): raw rows and distinct line numbers."""
    def per_file(df: DataFrame, kind: str) -> DataFrame:
        return df.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct("source_line").alias("_lines"),
        ).withColumn("kind", F.lit(kind))

    return per_file(raw_clients, "clients").unionByName(per_file(raw_purchases, "achats"))


def landing_report(landed_files: DataFrame, raw_clients: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Per manifest file: lines landed, identical re-loads, declared count check, missing."""
    counts = lines_per_file(raw_clients, raw_purchases)
    joined = landed_files.join(
        counts, (landed_files["file_name"] == counts["source_file"]) & (landed_files["kind"] == counts["kind"]), "left"
    )
    lines = F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name", landed_files["kind"], "landed_at",
        lines.alias("lines_landed"),
        (F.coalesce(F.col("_rows"), F.lit(0)) - lines).cast("bigint").alias("duplicate_loads"),
        "declared_rows",
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == lines).alias("count_matches"),
        (lines == 0).alias("missing"),
    )


def file_reconciliation(landed_files: DataFrame, raw_clients: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Declared versus landed line counts per manifest file: ok, short, long or unverified."""
    report = landing_report(landed_files, raw_clients, raw_purchases)
    diff = F.col("lines_landed") - F.col("declared_rows")
    return report.select(
        "file_name", "kind", "declared_rows", "lines_landed",
        diff.cast("bigint").alias("difference"),
        F.when(F.col("declared_rows").isNull(), F.lit("unverified"))
        .when(diff == 0, F.lit("ok"))
        .when(diff < 0, F.lit("short"))
        .otherwise(F.lit("long")).alias("status"),
        (F.col("lines_landed") == 0).alias("empty"),
    )


EXPECTED_KINDS = ("clients", "achats")


def source_file_check(landed_files: DataFrame, raw_clients: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Per input kind: files listed, files with lines, raw lines and presence."""
    counts = lines_per_file(raw_clients, raw_purchases)
    listed = landed_files.join(
        counts, (landed_files["file_name"] == counts["source_file"]) & (landed_files["kind"] == counts["kind"]), "left"
    ).groupBy(landed_files["kind"].alias("kind")).agg(
        F.count(F.lit(1)).alias("files_listed"),
        F.count("_rows").alias("files_with_lines"),
    )
    lines = counts.groupBy("kind").agg(F.sum("_rows").alias("raw_lines"))
    kinds = landed_files.sparkSession.range(1).select(F.explode(F.array(*[F.lit(k) for k in EXPECTED_KINDS])).alias("kind"))
    return kinds.join(listed, "kind", "left").join(lines, "kind", "left").select(
        "kind",
        F.coalesce("files_listed", F.lit(0)).cast("bigint").alias("files_listed"),
        F.coalesce("files_with_lines", F.lit(0)).cast("bigint").alias("files_with_lines"),
        F.coalesce("raw_lines", F.lit(0)).cast("bigint").alias("raw_lines"),
        (F.coalesce("raw_lines", F.lit(0)) > 0).alias("present"),
    )


class MissingInputError(RuntimeError):
    """Raised before landing when an expected input kind has no landed line."""


def require_inputs(check: DataFrame) -> None:
    """Fail naming every missing input kind (the check has one row per kind)."""
    missing = [r["kind"] for r in check.filter(~F.col("present")).select("kind").collect()]
    if missing:
        raise MissingInputError(f"missing input(s): {', '.join(sorted(missing))}")


def late_arrivals_by_file(landed_files: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Per purchase file: lines whose purchase time is over 48 hours before the landing,
    the worst lateness, and lines dated after the landing."""
    lines = raw_purchases.dropDuplicates(["source_file", "source_line"]).select(
        "source_file", parse_timestamp(F.col("date_achat")).alias("_t")
    )
    files = landed_files.filter(F.col("kind") == "achats").select("file_name", "landed_at")
    joined = files.join(lines, files["file_name"] == lines["source_file"], "left")
    late_limit = F.col("landed_at") - F.expr("INTERVAL 48 HOURS")
    per_file = joined.groupBy("file_name", "landed_at").agg(
        F.count("_t").alias("parsed_lines"),
        F.count_if(F.col("_t") < late_limit).alias("late_lines"),
        F.count_if(F.col("_t") > F.col("landed_at")).alias("future_lines"),
        F.max(hours_between(F.col("_t"), F.col("landed_at"))).alias("max_lateness_hours"),
    )
    return per_file.select(
        "file_name", "landed_at",
        F.col("parsed_lines").cast("bigint").alias("parsed_lines"),
        F.col("late_lines").cast("bigint").alias("late_lines"),
        F.col("future_lines").cast("bigint").alias("future_lines"),
        "max_lateness_hours",
    )


def raw_value_profile(raw_clients: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Per raw text column: nulls, missing tokens, padded cells, unparseable cells and the
    longest value. One aggregation pass per table; the categories are exclusive in that
    order (a padded cell is not also counted as unparseable)."""
    parsers = {"date_inscription": parse_timestamp, "date_achat": parse_timestamp, "montant": parse_amount}

    def profile(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
        stats = []
        for c in columns:
            col = F.col(c)
            token = col.isin(*NULL_TOKENS)
            padded = ~token & (strip(col) != col)
            other = col.isNotNull() & ~token & ~padded
            unparseable = (
                F.count_if(other & parsers[c](col).isNull()) if c in parsers else F.lit(0)
            )
            stats.append(F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.count_if(col.isNull()).cast("bigint").alias("nulls"),
                F.count_if(token).cast("bigint").alias("tokens"),
                F.count_if(padded).cast("bigint").alias("padded"),
                unparseable.cast("bigint").alias("unparseable"),
                F.max(F.length(col)).cast("int").alias("max_length"),
            ).alias(c))
        return df.agg(*stats).select(F.inline(F.array(*[F.col(c) for c in columns])))

    return profile(raw_clients, "raw_clients", ("nom", "email", "date_inscription", "pays")).unionByName(
        profile(raw_purchases, "raw_achats", ("date_achat", "montant", "produit"))
    )


def conflicting_copies(raw_clients: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Ids sent at two or more positions, with how many distinct contents and the kept copy.

    Most ids are on one line only. These lines are left out before copies and contents are counted,
    as counting two kinds of distinct values takes every line three times.
    """
    def conflicts(df: DataFrame, entity: str, key: str, content: tuple[str, ...]) -> DataFrame:
        lines = df.withColumn("_lines", F.count(F.lit(1)).over(Window.partitionBy(key)))
        return (
            lines.filter(F.col("_lines") > 1)
            .groupBy(F.col(key).alias("id"))
            .agg(
                F.count_distinct(F.struct("source_file", "source_line")).alias("copies"),
                F.count_distinct(F.struct(*content)).alias("variants"),
                F.min(F.struct(*POSITION)).alias("_kept"),
            )
            .filter(F.col("copies") >= 2)
            .select(
                F.lit(entity).alias("entity"), "id",
                F.col("copies").cast("bigint").alias("copies"),
                F.col("variants").cast("bigint").alias("variants"),
                F.col("_kept.source_file").alias("kept_file"),
                F.col("_kept.source_line").alias("kept_line"),
            )
        )

    return conflicts(raw_clients, "client", "id_client", ("nom", "email", "date_inscription", "pays")).unionByName(
        conflicts(raw_purchases, "achat", "id_achat", ("id_client", "date_achat", "montant", "produit"))
    )


def hot_client_monitor(raw_purchases: DataFrame) -> DataFrame:
    """Per landed purchase file, the share of lines from the busiest client overall.

    The busiest client is a scalar subquery (top-1 of a distributed count per client),
    so the per-file pass needs no join.
    """
    busiest = (
        raw_purchases.filter(F.col("id_client").isNotNull())
        .groupBy("id_client").agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.min_by("id_client", F.struct((-F.col("_n")).alias("n"), F.col("id_client"))).alias("hot"))
        .scalar()
    )
    per_file = raw_purchases.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("id_client") == busiest).alias("hot_lines"),
    )
    return per_file.select(
        "source_file",
        busiest.cast("bigint").alias("hot_client"),
        F.col("lines").cast("bigint").alias("lines"),
        F.col("hot_lines").cast("bigint").alias("hot_lines"),
        (F.col("hot_lines") / F.col("lines")).alias("hot_share"),
    )


# ---------------------------------------------------------------- silver-level audits


def email_quality_by_domain(clients: DataFrame) -> DataFrame:
    """Valid and invalid cleaned e-mails per domain."""
    per_domain = clients.groupBy(email_domain(F.col("email")).alias("domain")).agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(F.col("is_email_valid")).alias("valid"),
    )
    return per_domain.select(
        "domain",
        F.col("clients").cast("bigint").alias("clients"),
        F.col("valid").cast("bigint").alias("valid"),
        (F.col("clients") - F.col("valid")).cast("bigint").alias("invalid"),
        pct(F.col("valid"), F.col("clients")).alias("valid_pct"),
    )


def purchases_before_registration(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    """Clean purchases dated before their client's registration."""
    regs = clients.filter(F.col("date_inscription").isNotNull()).select("id_client", "date_inscription")
    dated = purchases.filter(F.col("date_achat").isNotNull()).select("id_achat", "id_client", "date_achat")
    return (
        dated.join(regs, "id_client")
        .filter(F.col("date_achat") < F.col("date_inscription"))
        .select(
            "id_achat", "id_client", "date_achat", "date_inscription",
            floor_days(F.col("date_achat"), F.col("date_inscription")).alias("days_early"),
        )
    )


def clients_sharing_email(clients: DataFrame) -> DataFrame:
    """Valid cleaned e-mails held by two or more distinct clients."""
    return (
        clients.filter(F.col("is_email_valid"))
        .groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.min("id_client").alias("first_client"),
            F.max("id_client").alias("last_client"),
            F.count_distinct("pays").alias("countries"),
        )
        .filter(F.col("clients") >= 2)
        .select(
            "email", F.col("clients").cast("bigint").alias("clients"), "first_client", "last_client",
            F.col("countries").cast("bigint").alias("countries"),
        )
    )


def amount_outliers(purchases: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Purchases whose amount lies more than ``threshold`` median absolute deviations from
    the median amount of their product.

    Medians and outlying amounts come from one row per product and amount, so their memory follows the
    number of distinct amounts, not of purchases. Purchases are then looked up by product and amount,
    which spreads a product that sells well over many tasks.
    """
    named = purchases.filter(F.col("produit").isNotNull()).select("id_achat", "produit", "montant")
    amounts = named.groupBy("produit", "montant").agg(F.count(F.lit(1)).alias("_n"))
    medians = amounts.groupBy("produit").agg(F.percentile("montant", 0.5, F.col("_n")).alias("_m"))
    dev = F.col("montant") - F.col("_m")
    with_m = amounts.join(medians, "produit")
    spread = with_m.groupBy("produit").agg(F.percentile(F.abs(dev), 0.5, F.col("_n")).alias("_s"))
    outlying = with_m.join(spread, "produit").filter((F.col("_s") > 0) & (F.abs(dev) > F.lit(threshold) * F.col("_s"))).select(
        "produit", "montant", F.col("_m").alias("median_amount"), (dev / F.col("_s")).alias("score"))
    return named.join(outlying, ["produit", "montant"]).select("id_achat", "produit", "montant", "median_amount", "score")


def file_quality_scorecard(landed_files: DataFrame, classified: DataFrame) -> DataFrame:
    """Per purchase file: lines kept by cleaning and why the others were dropped."""
    per_file = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("reason").isNull()).alias("_kept"),
        F.count_if(F.col("reason") == "duplicate").alias("_dup"),
        F.count_if(F.col("reason") == "amount").alias("_amount"),
        F.count_if(F.col("reason") == "orphan").alias("_orphan"),
        F.count_if(F.col("reason").isNull() & F.col("date_achat").isNull()).alias("_bad_times"),
    )
    files = landed_files.filter(F.col("kind") == "achats").select("file_name")
    joined = files.join(per_file, files["file_name"] == per_file["source_file"], "left")

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return joined.select(
        "file_name",
        n("_lines").alias("lines"), n("_kept").alias("kept"), n("_dup").alias("duplicates"),
        n("_amount").alias("bad_amounts"), n("_orphan").alias("orphans"), n("_bad_times").alias("bad_times"),
        F.when(n("_lines") > 0, pct(n("_kept"), n("_lines"))).alias("kept_pct"),
    )


def idle_clients(clients: DataFrame, purchases: DataFrame, as_of=None) -> DataFrame:
    """Clean clients with no clean purchase."""
    return clients.join(purchases.select("id_client"), "id_client", "left_anti").select(
        "id_client", "nom", "pays", "date_inscription",
        floor_days(F.col("date_inscription"), as_of_literal(as_of)).alias("days_registered"),
    )


def idle_countries(country_table: DataFrame) -> DataFrame:
    """Countries with clean clients but no clean purchase (from the country gold table)."""
    return country_table.filter(F.col("nb_clients_actifs") == 0).select("pays", "nb_clients_total")


def country_name_variants(raw_clients: DataFrame) -> DataFrame:
    """Raw country spellings of the kept client lines and what cleaning made of them."""
    kept = keep_first(raw_clients, "id_client", POSITION)
    raw = null_if_token(F.col("pays"))
    return (
        kept.filter(raw.isNotNull())
        .groupBy(F.col("pays").alias("raw_pays"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("clients"))
        .select("raw_pays", clean_name(F.col("raw_pays")).alias("cleaned"), "clients")
    )


def product_name_variants(classified: DataFrame) -> DataFrame:
    """Raw product spellings of the kept purchase lines and what cleaning made of them."""
    raw = null_if_token(F.col("raw_produit"))
    return (
        classified.filter(F.col("reason").isNull() & raw.isNotNull())
        .groupBy(F.col("raw_produit"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("purchases"))
        .select("raw_produit", clean_name(F.col("raw_produit")).alias("cleaned"), "purchases")
    )


def purchase_rejects_by_month(classified: DataFrame) -> DataFrame:
    """Per landing month and reject reason: rejected purchase lines and their share of the
    month's landed lines, to watch data quality over time."""
    month = F.concat(F.lpad(F.year("landed_at").cast("string"), 4, "0"), F.lit("-"),
                     F.lpad(F.month("landed_at").cast("string"), 2, "0"))
    per_month = classified.groupBy(month.alias("landed_month")).agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.count_if(F.col("reason") == r).alias(f"_{r}") for r in ("duplicate", "amount", "orphan")],
    )
    rows = F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(f"_{r}").cast("bigint").alias("rejected_lines"),
                 pct(F.col(f"_{r}"), F.col("_lines")).alias("share_pct"))
        for r in ("duplicate", "amount", "orphan")
    ])
    return per_month.select("landed_month", F.col("_lines").cast("bigint").alias("landed_lines"), F.inline(rows))
