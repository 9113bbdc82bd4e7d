"""Exact duplicates against a dictionary of texts, over several batches and sessions of an index."""

import hashlib
import random

from pyspark.sql import functions as F

from lakeshop.llm.exact_index import ExactIndex

SCHEMA = "doc_id long, text string"


def folded(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_batches_match_a_dictionary(spark, scratch_dir):
    rng, seen = random.Random(2), {}
    hot = "Copied Everywhere"
    for batch in range(3):
        rows = [(batch * 1000 + i, rng.choice([hot, hot.upper(), None, "", "É", "é", f"text {rng.randint(0, 300)}"])) for i in range(600)]
        index = ExactIndex(spark, f"{scratch_dir}/index", buckets=4)
        docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
        for _ in range(2):  # a repeated batch gets the same answers
            got = {r.doc_id: r for r in index.judge(docs, f"b{batch}").collect()}
            groups = {}
            for i, text in rows:
                groups.setdefault(folded(text), []).append(i)
            for text, ids in groups.items():
                for i in ids:
                    keep = seen.get(text, max(ids))
                    assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(ids), i == keep)
                    assert bytes(got[i].digest) == hashlib.sha256(text.encode()).digest()
            assert len(got) == len(rows)
        for text, ids in groups.items():
            seen.setdefault(text, max(ids))
        spark.sql(f"DROP TABLE {index.table}")  # as in a new session: the files stay
    assert ExactIndex(spark, f"{scratch_dir}/index", buckets=4).spark.table(index.table).count() == len(seen)


def test_index_is_not_shuffled(spark, scratch_dir):
    index = ExactIndex(spark, f"{scratch_dir}/index", buckets=4)
    index.judge(spark.createDataFrame([(1, "a")], SCHEMA), "first").collect()
    known = spark.table(index.table)
    plan = known.groupBy("digest").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_kept_rows_keep_their_columns(spark, scratch_dir):
    rows = [(None, "x"), (None, "x"), (None, None), (5, "y"), (5, "y"), (6, "long " * 200_000), (7, "LONG " * 200_000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit(1)).withColumn("row_id", F.lit(2))
    index = ExactIndex(spark, f"{scratch_dir}/index", buckets=2)
    kept = index.keep_new(docs, "all")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:4]) for r in kept.collect()) == [(0, ""), (0, "x"), (5, "y"), (7, "LONG")]
    assert index.keep_new(docs, "again").count() == 0 and index.keep_new(docs.limit(0), "empty").count() == 0
