"""Lookups, pages and day sets: the right rows, from a small part of what is stored."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeshop.operators.relational import ranked_page
from lakeshop.operators.sets import rolling_distinct
from lakeshop.sources import generator, paged, sinks


def rows_scanned(df):
    """Runs ``df`` and returns how many rows its scan passed on."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.head().metrics().apply("numOutputRows").value()


def test_a_lookup_reads_few_row_groups(spark, scratch_dir):
    hadoop, size = spark.sparkContext._jsc.hadoopConfiguration(), "parquet.block.size"
    hadoop.set(size, "20000")  # many small row groups, as a large table has many large ones
    try:
        table = spark.range(0, 400_000, 2).withColumn("text", F.sha2(F.col("id").cast("string"), 256))
        sinks.write_table(table.repartition(4), f"{scratch_dir}/t", "id")
    finally:
        hadoop.unset(size)
    stored = spark.read.parquet(f"{scratch_dir}/t")
    assert stored.filter("id = 123456").count() == 1
    assert rows_scanned(stored.filter("id = 123456")) <= 20_000
    assert rows_scanned(stored.filter("id = 123457")) == 0  # within the range of every file, but in none


@pytest.mark.parametrize("order", ["desc", "asc"])
def test_pages_tile_the_table(spark, scratch_dir, order):
    rng = random.Random(6)
    rows = [(i, rng.choice([None, 1.0, 2.0, float(i % 90)]), rng.choice(["France", "Spain", None])) for i in range(1000)]
    spark.createDataFrame(rows, "id long, v double, pays string").repartition(3).write.parquet(f"{scratch_dir}/t")
    table, path = spark.read.parquet(f"{scratch_dir}/t"), f"{scratch_dir}/pages"
    paged.write_pages(table, path, "v", order, "id", "pays", rows_per_range=150)
    for value, start in ((None, 0), (None, 140), (None, 985), (None, 5000), ("Spain", 0), ("Spain", 120), ("Peru", 0)):
        matching = table if value is None else table.filter(F.col("pays") == value)
        page, total = paged.read_page(spark, path, start, 40, value)
        got = page.select("rank", "id", total.alias("total")).orderBy("rank").collect()
        want = ranked_page(matching, "v", order, ["id"], start, 40).orderBy("rank").collect()
        assert [(r.rank, r.id) for r in got] == [(r.rank, r.id) for r in want]
        assert {r.total for r in got} <= {matching.count()}
    page, _ = paged.read_page(spark, path, 600, 20)
    assert len({f.split("range=")[1].split("/")[0] for f in page.inputFiles()}) <= 2
    spark.createDataFrame([(1, 5.0, "Spain")], "id long, v double, pays string").write.mode("append").parquet(f"{scratch_dir}/t")
    table = spark.read.parquet(f"{scratch_dir}/t")
    paged.write_pages(table, path, "v", order, "id", "pays")  # the table has changed
    assert paged.read_page(spark, path, 0, 1)[0].select(paged.read_page(spark, path, 0, 1)[1]).first()[0] == 1001


def test_rolling_sets_match_python_sets(spark):
    rng, start = random.Random(7), dt.date(2024, 2, 20)
    seen = [(rng.choice([None, 5, 10**17, *range(70_000, 70_050)]), start + dt.timedelta(days=rng.choice([0, 1, 2, 3, 9, 10, 25]))) for _ in range(300)]
    got = {r.day: r.members for r in rolling_distinct(spark.createDataFrame(seen, "who long, day date"), "who", "day", 7).collect()}
    days = [start + dt.timedelta(days=i) for i in range(26)]
    assert got == {d: len({w for w, day in seen if w is not None and 0 <= (d - day).days < 7}) for d in days}


def test_an_append_may_be_repeated(spark, scratch_dir):
    def table(*rows):
        return spark.createDataFrame(rows, "k long, v double")

    path = f"{scratch_dir}/t"
    assert sinks.publish_table(table((1, 1.0), (2, None)), "k", path) == (2, None)
    assert sinks.publish_table(table((3, 3.0), (4, 4.0)), "k", path, "append") == (2, None)
    assert sinks.publish_table(table((4, 4.0), (3, 3.0)), "k", path, "append") == (0, None)
    assert "published already" in sinks.publish_table(table((4, 5.0), (9, 9.0)), "k", path, "append")[1]
    assert spark.read.parquet(path).count() == 4


def test_purchases_for_very_large_client_ids(spark):
    ids = spark.createDataFrame([(4 * 10**17,), (2**63 - 1,), (-5,)], "id_client long")
    made = generator.generate_purchases(ids, 15).select("id_achat", "id_client").collect()
    assert len({r.id_achat for r in made}) == len(made) and {r.id_client for r in made} == {4 * 10**17, 2**63 - 1, -5}
