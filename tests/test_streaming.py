"""Incremental and streaming maintenance end equal to the batch tables, whatever the
batch split, restarts and replays. The landing files are made up for the test: a
purchase names a client that only lands in a later file, ids are re-sent, one first
copy has a bad amount, and one purchase lands weeks after it happened."""

from __future__ import annotations

import datetime as dt
import os

from lakeshop.plans import gold, silver
from lakeshop.sources.raw import LANDED_FILES_SCHEMA, RAW_CLIENTS_SCHEMA, RAW_PURCHASES_SCHEMA

AS_OF = "2024-12-31 00:00:00"
T = [dt.datetime(2024, 3, d, 8, 0) for d in (1, 2, 20, 21)]

CLIENT_FILES = {
    "c1.csv": (T[0], [(1, "ana lima", "ana@example.com", "2023-01-01", "spain"),
                      (2, "bo ek", "bo@example.com", "2023-02-01", "SWEDEN")]),
    "c2.csv": (T[2], [(5, "cy do", "cy@example.com", "2024-01-01", "Spain"),
                      (1, "Ana Changed", "other@example.com", "2020-01-01", "Peru")]),
}
PURCHASE_FILES = {
    "p1.csv": (T[1], [(10, 1, "2024-02-28 10:00:00", "20.00", "lamp"),
                      (11, 5, "2024-02-29 11:00:00", "30.00", "mug"),
                      (12, 2, "2024-01-02 12:00:00", "-3", "lamp"),
                      (13, 2, "2024-02-29 12:30:00", "12.50", "Mug")]),
    "p2.csv": (T[3], [(10, 1, "2024-03-20 10:00:00", "99.00", "desk"),
                      (12, 2, "2024-03-20 12:00:00", "40.00", "lamp"),
                      (14, 7, "2024-03-20 09:00:00", "5.00", "lamp"),
                      (15, 2, "2024-03-01 09:10:00", "7.25", "mug")]),
}


def raw_tables(spark):
    clients = [(*r, f, i + 2, t) for f, (t, rows) in CLIENT_FILES.items() for i, r in enumerate(rows)]
    purchases = [(*r, f, i + 2, t) for f, (t, rows) in PURCHASE_FILES.items() for i, r in enumerate(rows)]
    files = [(f, "clients", t, len(rows)) for f, (t, rows) in CLIENT_FILES.items()] + [
        (f, "achats", t, len(rows)) for f, (t, rows) in PURCHASE_FILES.items()]
    return (spark.createDataFrame(clients, RAW_CLIENTS_SCHEMA), spark.createDataFrame(purchases, RAW_PURCHASES_SCHEMA),
            spark.createDataFrame(files, LANDED_FILES_SCHEMA))


def batch_tables(spark):
    rc, ra, _ = raw_tables(spark)
    clients = silver.silver_clients(rc, AS_OF)
    return clients, silver.silver_purchases(ra, clients, AS_OF)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_expectations(spark):
    clients, purchases = batch_tables(spark)
    assert sorted(r["id_client"] for r in clients.collect()) == [1, 2, 5]
    assert [r["pays"] for r in clients.filter("id_client = 1").collect()] == ["Spain"]
    # 10 keeps its first copy, 12's first copy is rejected, 14's client never lands
    assert sorted(r["id_achat"] for r in purchases.collect()) == [10, 11, 13, 15]


def write_landing_file(spark, folder, kind, name, df, landed):
    target = f"{folder}/{kind}"
    os.makedirs(target, exist_ok=True)
    tmp = f"{folder}/_tmp_{name}"
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    os.replace(f"{tmp}/{part}", f"{target}/{name}.parquet")
    stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(f"{target}/{name}.parquet", (stamp, stamp))
