"""Batch pipeline jobs that write tables: landing, silver and gold refreshes, the full
refresh with its report, publication and exports.

Every job writes under a lake folder. When none is given, a fresh folder is taken under
the cluster's shared folder (``spark.checkpoint.dir``). Tables are replaced only after
they are fully computed, and a re-run on the same input writes the same rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.functions.dates import DEFAULT_AS_OF
from lakeshop.jobs.tables import KEYS, REJECTS_TABLE, SILVER_TABLES, Lake, without_withdrawn
from lakeshop.plans import gold, quality, silver
from lakeshop.session import new_lake_dir, shared_dir
from lakeshop.sources import generator, sinks
from lakeshop.sources.landing import bronze_paths, read_landing_csv
from lakeshop.sources.raw import RAW_CLIENTS_SCHEMA, RAW_PURCHASES_SCHEMA

LOG = logging.getLogger(__name__)
GOLD_TABLES = ("client_summary", "product_analytics", "monthly_sales", "country_analytics")


def _lake_dir(spark: SparkSession, lake_dir: str | None) -> str:
    return lake_dir.rstrip("/") if lake_dir else new_lake_dir(spark)


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ------------------------------------------------------------------ landing


def land(spark: SparkSession, data_dir: str, lake_dir: str, skip_validation: bool = False) -> dict[str, str]:
    """Write the bronze client and purchase tables (every raw line, cells as text).

    Before landing, fails naming every input kind without a landed line unless
    ``skip_validation``. Returns the bronze table paths.
    """
    lake = Lake(spark, data_dir)
    if not skip_validation:
        quality.require_inputs(quality.source_file_check(lake.landed_files, lake.raw_clients, lake.raw_purchases))
    paths = bronze_paths(lake_dir)
    sinks.write_table(lake.raw_clients, paths["clients"])
    sinks.write_table(lake.raw_purchases, paths["achats"])
    return paths


def read_bronze(spark: SparkSession, lake_dir: str) -> tuple[DataFrame, DataFrame]:
    paths = bronze_paths(lake_dir)
    return (_conform(spark.read.parquet(paths["clients"]), RAW_CLIENTS_SCHEMA),
            _conform(spark.read.parquet(paths["achats"]), RAW_PURCHASES_SCHEMA))


def land_raw_files(spark, data_dir, lake_dir=None, skip_validation=False) -> DataFrame:
    """Land every listed file into bronze, then report per manifest file what landed."""
    lake_dir = _lake_dir(spark, lake_dir)
    land(spark, data_dir, lake_dir, skip_validation)
    bronze_clients, bronze_purchases = read_bronze(spark, lake_dir)
    return quality.landing_report(Lake(spark, data_dir).landed_files, bronze_clients, bronze_purchases)


# ------------------------------------------------------------------ silver


def build_silver(spark: SparkSession, raw_clients: DataFrame, raw_purchases: DataFrame, lake_dir: str,
                 as_of=None) -> None:
    """Write silver clients, then silver purchases against the stored clients, then the
    quarantine of rejected purchase lines."""
    sinks.write_table(silver.silver_clients(raw_clients, as_of), f"{lake_dir}/{SILVER_TABLES['silver_clients']}")
    clients = spark.read.parquet(f"{lake_dir}/{SILVER_TABLES['silver_clients']}")
    # Every purchase line is classified once (kept, or the first check it failed) and
    # the two tables are split from that one materialised result.
    shared_dir(spark)
    classified = silver.classify_purchase_lines(raw_purchases, clients, as_of).checkpoint(eager=True)
    sinks.write_table(silver.kept_purchases(classified), f"{lake_dir}/{SILVER_TABLES['silver_purchases']}")
    sinks.write_table(silver.rejected_lines(classified), f"{lake_dir}/{REJECTS_TABLE}")


def silver_report(spark: SparkSession, raw_clients: DataFrame, raw_purchases: DataFrame, lake_dir: str) -> DataFrame:
    """Rows in, out and removed per silver table, from the stored tables."""
    clients = spark.read.parquet(f"{lake_dir}/{SILVER_TABLES['silver_clients']}")
    purchases = spark.read.parquet(f"{lake_dir}/{SILVER_TABLES['silver_purchases']}")
    rejects = spark.read.parquet(f"{lake_dir}/{REJECTS_TABLE}")
    n_raw_clients = raw_clients.select(F.count(F.lit(1))).scalar()
    client_row = clients.agg(F.count(F.lit(1)).alias("rows_out")).select(
        F.lit("silver_clients").alias("table_name"),
        n_raw_clients.cast("bigint").alias("rows_in"),
        F.col("rows_out").cast("bigint").alias("rows_out"),
        (n_raw_clients - F.col("rows_out")).cast("bigint").alias("duplicates_removed"),
        F.lit(0).cast("bigint").alias("bad_amounts"),
        F.lit(0).cast("bigint").alias("orphans_removed"),
    )
    n_raw_purchases = raw_purchases.select(F.count(F.lit(1))).scalar()
    n_kept = purchases.select(F.count(F.lit(1))).scalar()
    purchase_row = rejects.agg(
        F.count_if(F.col("reason") == silver.DUPLICATE).alias("d"),
        F.count_if(F.col("reason") == silver.AMOUNT).alias("a"),
        F.count_if(F.col("reason") == silver.ORPHAN).alias("o"),
    ).select(
        F.lit("silver_purchases").alias("table_name"),
        n_raw_purchases.cast("bigint").alias("rows_in"),
        n_kept.cast("bigint").alias("rows_out"),
        F.col("d").cast("bigint").alias("duplicates_removed"),
        F.col("a").cast("bigint").alias("bad_amounts"),
        F.col("o").cast("bigint").alias("orphans_removed"),
    )
    return client_row.unionByName(purchase_row)


def silver_refresh(spark, data_dir, lake_dir=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the silver tables from the landed lines and report what cleaning removed."""
    lake_dir = _lake_dir(spark, lake_dir)
    lake = Lake(spark, data_dir, as_of, lake_dir)
    build_silver(spark, lake.raw_clients, lake.raw_purchases, lake_dir, as_of)
    return silver_report(spark, lake.raw_clients, lake.raw_purchases, lake_dir)


# ------------------------------------------------------------------ gold


def read_silver(spark: SparkSession, lake_dir: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.parquet(f"{lake_dir}/{SILVER_TABLES['silver_clients']}"),
            spark.read.parquet(f"{lake_dir}/{SILVER_TABLES['silver_purchases']}"))


def build_gold(spark: SparkSession, lake_dir: str, as_of=None, written: set[str] | None = None) -> dict[str, str]:
    """Write the four gold tables from the stored silver tables, adding each to ``written``.

    Each builder reads only the columns it needs from the stored files.
    """
    clients, purchases = read_silver(spark, lake_dir)
    tables = {
        "client_summary": gold.client_summary(clients, purchases, as_of),
        "product_analytics": gold.product_analytics(purchases, as_of),
        "monthly_sales": gold.monthly_sales(purchases, as_of),
        "country_analytics": gold.country_analytics(clients, purchases, as_of),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{lake_dir}/gold/{name}"
        sinks.write_table(df, paths[name], KEYS.get(f"gold/{name}"))
        if written is not None:
            written.add(name)
    return paths


def read_gold(spark: SparkSession, lake_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{lake_dir}/gold/{name}") for name in GOLD_TABLES}


def gold_refresh(spark, data_dir, lake_dir=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the four gold tables from the stored silver tables (building silver first
    when the lake has none) and report their row counts."""
    lake_dir = _lake_dir(spark, lake_dir)
    if not sinks.path_exists(spark, f"{lake_dir}/{SILVER_TABLES['silver_purchases']}"):
        lake = Lake(spark, data_dir, as_of, lake_dir)
        build_silver(spark, lake.raw_clients, lake.raw_purchases, lake_dir, as_of)
    build_gold(spark, lake_dir, as_of)
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in read_gold(spark, lake_dir).items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ full refresh


REPORT_SCHEMA = ("table_name string, rows_in bigint, rows_out bigint, duplicates_removed bigint, "
                 "bad_amounts bigint, orphans_removed bigint, status string")


def full_refresh_report(spark, data_dir, lake_dir=None, as_of=DEFAULT_AS_OF, skip_validation=False) -> DataFrame:
    """Land bronze, build silver (clients before purchases) and gold with one clock, and
    report rows in, out and removed per table. A failed stage stops the later ones and is
    logged with its error; every row then says FAILED, and only finished tables have counts."""
    lake_dir = _lake_dir(spark, lake_dir)
    written: set[str] = set()
    stage = "landing"
    try:
        land(spark, data_dir, lake_dir, skip_validation)
        bronze_clients, bronze_purchases = read_bronze(spark, lake_dir)
        bronze_purchases = without_withdrawn(bronze_purchases, lake_dir)
        stage = "silver"
        build_silver(spark, bronze_clients, bronze_purchases, lake_dir, as_of)
        written |= {"silver_clients", "silver_purchases"}
        stage = "gold"
        build_gold(spark, lake_dir, as_of, written)
    except Exception:
        LOG.exception("refresh of %s failed in stage %s", lake_dir, stage)
    tables = ("silver_clients", "silver_purchases", *GOLD_TABLES)
    status = F.lit("SUCCESS" if written.issuperset(tables) else "FAILED")

    frames = []
    if "silver_clients" in written:
        frames.append(silver_report(spark, bronze_clients, bronze_purchases, lake_dir)
                      .withColumn("status", status))
    for name in GOLD_TABLES:
        if name in written:
            df = spark.read.parquet(f"{lake_dir}/gold/{name}")
            frames.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows_out")).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("rows_in"), "rows_out",
                *[F.lit(None).cast("bigint").alias(c) for c in ("duplicates_removed", "bad_amounts", "orphans_removed")],
                status.alias("status"),
            ))
    failed = [t for t in tables if t not in written]
    if failed:
        frames.append(spark.createDataFrame([(t, None, None, None, None, None, "FAILED") for t in failed],
                                            REPORT_SCHEMA))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def refresh_from_csv(spark, clients_csv, purchases_csv, lake_dir=None, as_of=DEFAULT_AS_OF, root=None,
                     landed=None) -> DataFrame:
    """Land the client and purchase CSV files of two folders in bronze, build the silver and gold
    tables from them and return the stored client summary.

    Fails before anything is written, naming every folder without a file. Copies of an id count
    in the order in which their files landed: by modification time, or by the times in
    ``landed`` (source_file, landed_at), with files named from below ``root``.
    """
    lake_dir = _lake_dir(spark, lake_dir)
    folders = {"clients": clients_csv, "achats": purchases_csv}
    missing = [f"{kind} ({path})" for kind, path in folders.items() if not sinks.has_files(spark, path)]
    if missing:
        raise FileNotFoundError("no CSV file of " + " or ".join(missing))
    for kind, path in folders.items():
        lines = read_landing_csv(spark, path, kind, root)
        if landed is not None:
            known = landed.select("source_file", F.col("landed_at").alias("_known"))
            lines = lines.join(F.broadcast(known), "source_file", "left").withColumn(
                "landed_at", F.coalesce("_known", "landed_at")).select(*lines.columns)
        sinks.write_table(lines, bronze_paths(lake_dir)[kind])
    bronze_clients, bronze_purchases = read_bronze(spark, lake_dir)
    build_silver(spark, bronze_clients, without_withdrawn(bronze_purchases, lake_dir), lake_dir, as_of)
    build_gold(spark, lake_dir, as_of)
    return read_gold(spark, lake_dir)["client_summary"]


# ------------------------------------------------------------------ publish and export


def _gold_tables(spark: SparkSession, data_dir: str, lake_dir: str | None, as_of) -> dict[str, DataFrame]:
    """The stored gold tables; those that ``lake_dir`` lacks are built and stored once."""
    lake = Lake(spark, data_dir, as_of, lake_dir)
    return {name: getattr(lake, name) for name in GOLD_TABLES}


def publish_gold_tables(spark, data_dir, lake_dir=None, serving_dir=None, mode="replace", fmt="parquet",
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the gold tables under their serving names after a key check; one row per
    serving table with the rows loaded or the error. A failing table keeps its previous
    published copy and the others still publish."""
    tables = _gold_tables(spark, data_dir, lake_dir, as_of)
    serving_dir = (serving_dir or f"{_lake_dir(spark, lake_dir)}/serving").rstrip("/")
    results = []
    for name, df in tables.items():
        collection = quality.SERVING_NAMES[name]
        rows, error = sinks.publish_table(df, quality.GOLD_KEYS[name], f"{serving_dir}/{collection}", mode, fmt)
        results.append((collection, rows, error))
    return spark.createDataFrame(results, "collection string, documents_inserted bigint, error string")


def export_gold_documents(spark, data_dir, lake_dir=None, export_dir=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write each gold table as JSON lines with explicit nulls; report documents and null
    fields written per table."""
    tables = _gold_tables(spark, data_dir, lake_dir, as_of)
    export_dir = (export_dir or f"{_lake_dir(spark, lake_dir)}/export_json").rstrip("/")
    results = [(name, *sinks.export_json_documents(df, f"{export_dir}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(results, "table_name string, documents bigint, null_fields bigint")


def export_gold_csv(spark, data_dir, lake_dir=None, export_dir=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write each gold table as UTF-8 CSV with a header; report rows written per table."""
    tables = _gold_tables(spark, data_dir, lake_dir, as_of)
    export_dir = (export_dir or f"{_lake_dir(spark, lake_dir)}/export_csv").rstrip("/")
    results = [(name, sinks.export_csv(df, f"{export_dir}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(results, "table_name string, rows_written bigint")


def generate_purchases(spark, data_dir, avg_purchases_per_client=15, seed=42, as_of=DEFAULT_AS_OF,
                       output_dir=None) -> DataFrame:
    """Synthetic purchases for the client ids of the raw client lines, also written as
    CSV with a header."""
    clients = Lake(spark, data_dir).raw_clients.select("id_client").filter(F.col("id_client").isNotNull()).distinct()
    rows = generator.generate_purchases(clients, avg_purchases_per_client, seed, as_of)
    output_dir = (output_dir or f"{_lake_dir(spark, None)}/generated_achats").rstrip("/")
    sinks.export_csv(rows, output_dir)
    return rows


def generate_clients(spark, data_dir, n_clients=None, seed=42, as_of=DEFAULT_AS_OF, output_dir=None) -> DataFrame:
    """Synthetic clients, as many as the raw lines name unless told otherwise, also written as
    CSV with a header."""
    if n_clients is None:
        n_clients = Lake(spark, data_dir).raw_clients.select("id_client").distinct().count()
    rows = generator.generate_clients(spark, n_clients, seed, as_of)
    sinks.export_csv(rows, (output_dir or f"{_lake_dir(spark, None)}/generated_clients").rstrip("/"))
    return rows


# ------------------------------------------------------------------ incremental merges


def incremental_purchase_merge(spark, data_dir, state_dir=None, files_per_batch=None, as_of=DEFAULT_AS_OF,
                               stop_after=None) -> DataFrame:
    """Merge landed files into the stored silver purchases batch by batch, in landing
    order, resuming after the last merged batch; returns the stored table."""
    from lakeshop.streaming.merge import merge_landed_files

    lake = Lake(spark, data_dir, as_of)
    state_dir = state_dir or new_lake_dir(spark, "incremental")
    merger = merge_landed_files(spark, lake.raw_clients, lake.raw_purchases, lake.landed_files, state_dir,
                                files_per_batch, as_of, stop_after)
    return merger.purchases()


def incremental_client_merge(spark, data_dir, state_dir=None, files_per_batch=None, as_of=DEFAULT_AS_OF,
                             stop_after=None) -> DataFrame:
    """Merge landed client files into the stored silver clients batch by batch; a stored
    id keeps its row. Returns the stored table."""
    from lakeshop.streaming.merge import merge_landed_files

    lake = Lake(spark, data_dir, as_of)
    state_dir = state_dir or new_lake_dir(spark, "incremental-clients")
    merger = merge_landed_files(spark, lake.raw_clients, None, lake.landed_files, state_dir,
                                files_per_batch, as_of, stop_after)
    return merger.clients()


def incremental_gold_refresh(spark, data_dir, state_dir=None, files_per_batch=None, as_of=DEFAULT_AS_OF,
                             stop_after=None) -> DataFrame:
    """Merge newly landed files batch by batch and update the stored gold tables after each one.

    Files merged by an earlier run on the same ``state_dir`` are skipped. Returns one row for each
    row of the gold tables: its key as text, number of purchases, revenue, buyers and product.
    """
    from lakeshop.streaming.gold_state import GoldState
    from lakeshop.streaming.merge import merge_landed_files

    lake = Lake(spark, data_dir, as_of)
    state_dir = state_dir or new_lake_dir(spark, "incremental-gold")
    state = GoldState(spark, state_dir, as_of)
    merge_landed_files(spark, lake.raw_clients, lake.raw_purchases, lake.landed_files, state_dir, files_per_batch, as_of,
                       stop_after, state.update)
    return gold.headline_rows(state.tables())
