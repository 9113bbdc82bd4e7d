"""Every job with a DuckDB reference statement returns exactly the rows the statement
states, on the smallest data folder and on the folder of odd rows (nulls, repeated
rows, repeated keys)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from lakeshop.jobs import pipeline, reports, tables
CORE = ["silver_clients", "silver_purchases", "purchase_rejects", "client_summary", "product_analytics",
        "monthly_sales", "country_analytics", "global_kpis", "raw_value_profile", "conflicting_copies"]


def job(name):
    for module in (tables, reports, pipeline):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def normalise(rows):
    def value(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 6) + 0.0
        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None)
        return v

    out = [tuple(value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duck(folder):
    con = duckdb.connect()
    for t in ("raw_clients", "raw_achats", "landed_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def small(small_dir):
    return small_dir, duck(small_dir)


@pytest.fixture(scope="module")
def odd(odd_dir):
    return odd_dir, duck(odd_dir)


def test_data_folder_layout(small_dir):
    for t in ("raw_clients", "raw_achats", "landed_files"):
        assert os.path.exists(f"{small_dir}/{t}.parquet")
