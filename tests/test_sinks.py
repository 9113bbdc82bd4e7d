"""Exports and publication: CSV round trip, explicit nulls in documents, key checks
that keep the previous copy, and the landing and refresh jobs on the edge data."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from lakeshop.jobs import pipeline
from lakeshop.plans import gold, silver
from lakeshop.sources import sinks
from tests import edge_data as E


def gold_tables(spark):
    clients = silver.silver_clients(E.raw_clients(spark), E.AS_OF)
    purchases = silver.silver_purchases(E.raw_purchases(spark), clients, E.AS_OF)
    return {
        "client_summary": gold.client_summary(clients, purchases, E.AS_OF),
        "product_analytics": gold.product_analytics(purchases, E.AS_OF),
        "monthly_sales": gold.monthly_sales(purchases, E.AS_OF),
        "country_analytics": gold.country_analytics(clients, purchases, E.AS_OF),
    }


def test_csv_round_trip(spark, scratch_dir):
    for name, df in gold_tables(spark).items():
        path = f"{scratch_dir}/{name}"
        assert sinks.export_csv(df, path) == df.count()
        back = sinks.read_csv(spark, path, df.schema)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, name


def test_csv_quotes_are_doubled(spark, scratch_dir):
    # A made-up name with a quote and a comma.
    df = spark.createDataFrame([(1, 'say "hi", bye')], "id long, text string")
    sinks.export_csv(df, f"{scratch_dir}/q")
    line = spark.read.text(f"{scratch_dir}/q").filter(~F.col("value").startswith("id")).first()[0]
    assert line == '1,"say ""hi"", bye"'


def test_documents_write_explicit_nulls(spark, scratch_dir):
    df = spark.createDataFrame([(1, None, float("nan")), (2, "x", 1.5)], "id long, s string, d double")
    docs, nulls = sinks.export_json_documents(df, f"{scratch_dir}/docs")
    assert (docs, nulls) == (2, 2)
    lines = [json.loads(x["value"]) for x in spark.read.text(f"{scratch_dir}/docs").collect()]
    assert {"id": 1, "s": None, "d": None} in lines and {"id": 2, "s": "x", "d": 1.5} in lines


def test_publish_keeps_previous_copy_on_bad_key(spark, scratch_dir):
    good = spark.createDataFrame([(1, 2.0), (2, float("nan"))], "k long, v double")
    rows, error = sinks.publish_table(good, "k", f"{scratch_dir}/t")
    assert (rows, error) == (2, None)
    published = spark.read.parquet(f"{scratch_dir}/t")
    assert published.filter(F.col("v").isNull()).count() == 1  # NaN published as null
    bad = spark.createDataFrame([(1, 1.0), (1, 3.0), (None, 4.0)], "k long, v double")
    rows, error = sinks.publish_table(bad, "k", f"{scratch_dir}/t")
    assert rows == 0 and "1 repeated" in error and "1 null" in error
    assert sorted(r["k"] for r in spark.read.parquet(f"{scratch_dir}/t").collect()) == [1, 2]
    more = good.withColumn("k", F.col("k") + 2)
    rows, error = sinks.publish_table(more, "k", f"{scratch_dir}/t", mode="append")
    assert rows == 2 and spark.read.parquet(f"{scratch_dir}/t").count() == 4


def test_refresh_jobs_on_edge_data(spark, scratch_dir):
    data = E.write_landing_zone(spark, f"{scratch_dir}/landing")
    lake = f"{scratch_dir}/lake"
    report = {r["table_name"]: tuple(r)[1:] for r in pipeline.silver_refresh(spark, data, lake, E.AS_OF).collect()}
    assert report["silver_clients"] == (6, 5, 1, 0, 0)
    assert report["silver_purchases"] == (14, 6, 2, 5, 1)
    counts = {r["table_name"]: r["row_count"] for r in pipeline.gold_refresh(spark, data, lake, E.AS_OF).collect()}
    assert counts == {"client_summary": 5, "product_analytics": 3, "monthly_sales": 2, "country_analytics": 3}
    # a second run on the same input writes the same tables
    first = spark.read.parquet(f"{lake}/gold/client_summary").collect()
    pipeline.gold_refresh(spark, data, lake, E.AS_OF).collect()
    assert sorted(map(tuple, spark.read.parquet(f"{lake}/gold/client_summary").collect())) == sorted(map(tuple, first))
    full = {r["table_name"]: r["status"] for r in
            pipeline.full_refresh_report(spark, data, f"{scratch_dir}/lake2", E.AS_OF).collect()}
    assert set(full.values()) == {"SUCCESS"} and len(full) == 6
    published = {r["collection"]: (r["documents_inserted"], r["error"]) for r in
                 pipeline.publish_gold_tables(spark, data, lake).collect()}
    assert published["clients_summary"] == (5, None)


def test_landing_fails_naming_missing_inputs(spark, scratch_dir):
    data = E.write_landing_zone(spark, f"{scratch_dir}/landing")
    spark.createDataFrame([], E.raw_purchases(spark).schema).write.mode("overwrite").parquet(f"{data}/raw_achats.parquet")
    try:
        pipeline.land_raw_files(spark, data, f"{scratch_dir}/lake")
    except Exception as exc:
        assert "achats" in str(exc) and "clients" not in str(exc).split(":")[-1]
    else:
        raise AssertionError("landing should fail without purchase lines")
    report = pipeline.land_raw_files(spark, data, f"{scratch_dir}/lake", skip_validation=True)
    assert report.filter("kind = 'achats'").select(F.max("lines_landed")).first()[0] == 0


def test_generated_purchases_follow_their_laws(spark, small_dir):
    rows = pipeline.generate_purchases(spark, small_dir, avg_purchases_per_client=3, seed=7,
                                       as_of="2024-06-30 00:00:00")
    stats = rows.agg(
        F.count("*").alias("n"), F.count_distinct("id_achat").alias("ids"),
        F.min("montant").alias("lo"), F.max("montant").alias("hi"),
        F.min("date_achat").alias("first"), F.max("date_achat").alias("last"),
    ).first()
    assert stats["n"] == stats["ids"]
    assert 10.0 <= stats["lo"] and stats["hi"] <= 500.0
    assert str(stats["first"]) > "2023-07-01" and str(stats["last"]) <= "2024-06-30 00:00:00"
    per_client = rows.groupBy("id_client").count()
    assert per_client.agg(F.min("count"), F.max("count")).first()[:] in [(a, b) for a in (1, 2) for b in range(1, 7)]
    cents = rows.select((F.col("montant") * 100)).collect()
    assert all(math.isclose(c[0], round(c[0])) for c in cents)
    again = pipeline.generate_purchases(spark, small_dir, avg_purchases_per_client=3, seed=7,
                                        as_of="2024-06-30 00:00:00")
    assert again.exceptAll(rows).count() == 0


def test_csv_round_trip_keeps_padding_and_empty_text(spark, scratch_dir):
    # Made-up text values with padding, a tab, a quote and an empty string.
    df = spark.createDataFrame([(1, "  padded  "), (2, "\ttab"), (3, 'a "b"'), (4, None), (5, "")],
                               "id long, text string")
    sinks.export_csv(df, f"{scratch_dir}/pad")
    back = {r["id"]: r["text"] for r in sinks.read_csv(spark, f"{scratch_dir}/pad", df.schema).collect()}
    assert back[1] == "  padded  " and back[2] == "\ttab" and back[3] == 'a "b"'
    assert back[4] is None and back[5] in ("", None)  # empty text and null read back alike


def test_refresh_reports_a_failed_stage(spark, scratch_dir, monkeypatch, caplog):
    data = E.write_landing_zone(spark, f"{scratch_dir}/landing")

    def fail(*args):
        raise ValueError("no months today")

    monkeypatch.setattr(pipeline.gold, "monthly_sales", fail)
    rows = {r["table_name"]: r for r in pipeline.full_refresh_report(spark, data, f"{scratch_dir}/lake", E.AS_OF).collect()}
    assert len(rows) == 6 and {r["status"] for r in rows.values()} == {"FAILED"}
    assert rows["silver_clients"]["rows_out"] > 0 and rows["monthly_sales"]["rows_out"] is None
    assert "no months today" in caplog.text
