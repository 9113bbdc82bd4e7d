"""Readers for the landing-zone tables: raw client lines, raw purchase lines and the
manifest of landed files.

Raw cells are kept as written; only the declared columns are read, so Parquet prunes
the rest and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_CLIENTS = "raw_clients"
RAW_PURCHASES = "raw_achats"
LANDED_FILES = "landed_files"

RAW_CLIENTS_SCHEMA = T.StructType([
    T.StructField("id_client", T.LongType()),
    T.StructField("nom", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("date_inscription", T.StringType()),
    T.StructField("pays", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_line", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

RAW_PURCHASES_SCHEMA = T.StructType([
    T.StructField("id_achat", T.LongType()),
    T.StructField("id_client", T.LongType()),
    T.StructField("date_achat", T.StringType()),
    T.StructField("montant", T.StringType()),
    T.StructField("produit", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_line", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

LANDED_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("declared_rows", T.LongType()),
])

# Order in which lines arrived: file landing time, then file, then line. "First copy"
# always means first in this order, so results never depend on how Spark split files.
POSITION = ("landed_at", "source_file", "source_line")

CLIENT_TEXT_COLUMNS = ("nom", "email", "date_inscription", "pays")
PURCHASE_TEXT_COLUMNS = ("date_achat", "montant", "produit")


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(read_table(spark, data_dir, RAW_CLIENTS), RAW_CLIENTS_SCHEMA)


def read_raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(read_table(spark, data_dir, RAW_PURCHASES), RAW_PURCHASES_SCHEMA)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(read_table(spark, data_dir, LANDED_FILES), LANDED_FILES_SCHEMA)
