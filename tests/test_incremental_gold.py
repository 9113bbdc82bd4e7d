"""Gold tables updated batch by batch against a full rebuild.

All names, amounts and files are made up for the test.
"""

import datetime as dt
import random

import pytest

from lakeshop.jobs import pipeline
from lakeshop.jobs.tables import Lake
from lakeshop.plans import gold
from lakeshop.sources.raw import LANDED_FILES_SCHEMA, RAW_CLIENTS_SCHEMA, RAW_PURCHASES_SCHEMA

AS_OF = "2024-12-31 12:00:00"


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Six files: the first has purchases only, some of clients who land last; later files repeat
    ids, bring purchases of old months and one client who makes most purchases."""
    rng, folder = random.Random(8), str(tmp_path_factory.mktemp("landing"))
    clients, purchases, files = [], [], []
    for number in range(6):
        kind = "clients" if number in (1, 5) else "achats"
        name, landed = f"landing/{kind}/{number}.csv", dt.datetime(2024, 3 + number, 1)
        files.append((name, kind, landed, None))
        for line in range(2, 62):
            if kind == "clients":
                person = rng.randint(1, 20) + (15 if number == 5 else 0)
                clients.append((person, f"name {line}", f"n{line}@example.com", "2023-05-01", rng.choice(["France", "Spain", None]), name, line, landed))
            else:
                person = rng.choice([3, 3, 3, None, *range(1, 40)])
                when = f"2024-{rng.randint(1, 2 + number):02d}-{rng.randint(1, 28):02d}"
                purchases.append((rng.randint(1, 200), person, when if rng.random() < 0.9 else None, f"{rng.randint(-5, 90000) / 100}",
                                  rng.choice(["Mouse", "Phone", "Laptop", None]), name, line, landed))
    for table, rows, schema in (("raw_clients", clients, RAW_CLIENTS_SCHEMA), ("raw_achats", purchases, RAW_PURCHASES_SCHEMA),
                                ("landed_files", files, LANDED_FILES_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.fixture(scope="module")
def rebuilt(spark, landing):
    lake = Lake(spark, landing, AS_OF)
    return {name: getattr(lake, name) for name in pipeline.GOLD_TABLES}


def rows(df):
    return sorted(map(str, df.collect()))


def test_batches_with_a_stop_equal_a_rebuild(spark, landing, rebuilt, scratch_dir):
    pipeline.incremental_gold_refresh(spark, landing, scratch_dir, 1, AS_OF, stop_after=2)
    got = pipeline.incremental_gold_refresh(spark, landing, scratch_dir, 3, AS_OF)  # another size after the stop
    assert rows(got) == rows(gold.headline_rows(rebuilt))
    for name, want in rebuilt.items():
        assert rows(spark.read.parquet(f"{scratch_dir}/gold/{name}").select(*want.columns)) == rows(want)
    again = pipeline.incremental_gold_refresh(spark, landing, scratch_dir, 2, AS_OF)  # all files are known
    assert rows(again) == rows(got)


def test_an_interrupted_batch_is_not_counted_twice(spark, landing, rebuilt, scratch_dir, monkeypatch):
    write, calls = gold.country_rows, []

    def fail_once(*args):
        calls.append(1)
        if len(calls) == 2:
            raise ConnectionError("lost in the last step of the second batch")
        return write(*args)

    monkeypatch.setattr(gold, "country_rows", fail_once)
    with pytest.raises(ConnectionError):
        pipeline.incremental_gold_refresh(spark, landing, scratch_dir, 3, AS_OF)
    got = pipeline.incremental_gold_refresh(spark, landing, scratch_dir, 3, AS_OF)
    assert rows(got) == rows(gold.headline_rows(rebuilt))
