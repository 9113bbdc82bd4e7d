"""A small hand-made landing zone with the faults the cleaning must handle.

Every value here is made up for the tests: names, addresses, amounts and file names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeshop.sources.raw import LANDED_FILES_SCHEMA, RAW_CLIENTS_SCHEMA, RAW_PURCHASES_SCHEMA

AS_OF = "2024-12-31 12:00:00"
LANDED = dt.datetime(2024, 6, 1, 8, 0, 0)

CLIENT_LINES = [
    (1, "  anne o'neil ", " Anne@Example.COM ", "2024-01-01", " france"),
    (2, "JEAN-LUC ROY", "jl@example", "2024-12-31", "UK"),
    (1, "Duplicate Row", "dup@example.com", "2023-01-01", "Spain"),
    (3, "mia berg", "", "not-a-date", "FRANCE"),
    (4, "Omar Diaz", "omar@example.org", "2024-06-30", "Canada"),
    (5, "Lee Park", "lee@example.net", "2025-01-01", "NA"),
]

PURCHASE_LINES = [
    (1, 1, "2024-01-15 10:00:00", "100.00", " laptop"),
    (2, 1, "2024-01-20 11:00:00", "50.00", "MOUSE"),
    (2, 1, "2024-01-21 11:00:00", "999.00", "Phone"),
    (3, 2, "2024-01-25 09:30:00", "50.00", "mouse"),
    (4, 2, "2024-02-01 00:00:00", "-5", "Phone"),
    (4, 2, "2024-02-01 00:00:00", "70.00", "Phone"),
    (5, 2, "2024-02-02 08:00:00", "abc", "Phone"),
    (6, 99, "2024-02-03 08:00:00", "20.00", "Phone"),
    (7, 3, "bad", "30.00", "usb2go"),
    (8, 1, "2024-02-29 23:59:59", "10.25", ""),
    (9, 5, "2024-02-10 12:00:00", "40.00", "Laptop"),
    (10, 2, "2024-03-01 00:00:00", "0", "Phone"),
    (11, 2, "2024-03-02 00:00:00", "NaN", "Phone"),
    (12, 98, "2024-03-03 00:00:00", "-1", "Phone"),
]

CLIENT_FILE = "landing/clients/edge_clients.csv"
PURCHASE_FILE = "landing/achats/edge_achats.csv"


def raw_clients(spark: SparkSession) -> DataFrame:
    rows = [(*r, CLIENT_FILE, i + 2, LANDED) for i, r in enumerate(CLIENT_LINES)]
    return spark.createDataFrame(rows, RAW_CLIENTS_SCHEMA)


def raw_purchases(spark: SparkSession) -> DataFrame:
    rows = [(*r, PURCHASE_FILE, i + 2, LANDED) for i, r in enumerate(PURCHASE_LINES)]
    return spark.createDataFrame(rows, RAW_PURCHASES_SCHEMA)


def landed_files(spark: SparkSession) -> DataFrame:
    rows = [
        (CLIENT_FILE, "clients", LANDED, len(CLIENT_LINES)),
        (PURCHASE_FILE, "achats", LANDED, None),
        ("landing/achats/never_arrived.csv", "achats", LANDED, 10),
    ]
    return spark.createDataFrame(rows, LANDED_FILES_SCHEMA)


def write_landing_zone(spark: SparkSession, folder: str) -> str:
    """Write the three tables as ``<folder>/<name>.parquet``, the layout jobs read."""
    raw_clients(spark).write.mode("overwrite").parquet(f"{folder}/raw_clients.parquet")
    raw_purchases(spark).write.mode("overwrite").parquet(f"{folder}/raw_achats.parquet")
    landed_files(spark).write.mode("overwrite").parquet(f"{folder}/landed_files.parquet")
    return folder
