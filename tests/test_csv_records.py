"""CSV records read in many small ranges against Python's csv module."""

import csv
import io
import random

import pytest

from lakeshop.jobs import pipeline, tables
from tests import edge_data as E

NAMES = ["id", "a", "b"]


@pytest.fixture()
def small_ranges(spark):
    """Files cut into ranges of 50 bytes, far shorter than many of the records below."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "50")
    yield
    spark.conf.set(key, before)


def write(path, rows, end, header=NAMES):
    """Rows as CSV; what the csv module reads back, with empty cells as null, is what we expect."""
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end).writerows([header, *rows])
    path.write_bytes(out.getvalue().encode())


def test_refresh_from_csv_equals_the_summary_of_the_raw_lines(spark, tmp_path, small_ranges):
    clients, purchases = E.raw_clients(spark), E.raw_purchases(spark)
    for kind, table in (("clients", clients), ("achats", purchases)):
        (tmp_path / kind).mkdir()
        names = [c for c in table.columns if c not in ("source_file", "source_line", "landed_at")]
        rows = table.orderBy("landed_at", "source_file", "source_line").collect()
        write(tmp_path / kind / "all.csv", [["" if r[n] is None else r[n] for n in names] for r in rows], "\n", names)
    got = pipeline.refresh_from_csv(spark, f"{tmp_path}/clients", f"{tmp_path}/achats", f"{tmp_path}/lake", E.AS_OF)
    want = tables.client_summary(spark, E.write_landing_zone(spark, f"{tmp_path}/raw"), E.AS_OF, f"{tmp_path}/lake2")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_refresh_names_every_missing_input(spark, tmp_path):
    (tmp_path / "clients").mkdir()
    with pytest.raises(FileNotFoundError, match="clients .* or achats"):
        pipeline.refresh_from_csv(spark, f"{tmp_path}/clients", f"{tmp_path}/achats", f"{tmp_path}/lake")
    assert not (tmp_path / "lake").exists()
