"""Exact duplicates against a lasting index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest, with one partition for
each batch of documents added to it. A batch is anti-joined with it by sort-merge, bucket by
bucket, so the index itself is never shuffled; only the digests that are new are appended.

Texts are equal if they are the same but for the case of A-Z. Of equal texts in a batch the row
with the largest id stays, unless an earlier batch holds the text: then none stays.

* null text: treated as an empty one; null id: smaller than any other id;
* repeated rows: one of them stays; an empty batch adds nothing;
* very long texts only pass through the hash function, they are never shuffled;
* a batch that is added again (after a failure, say) gets the same answers and is stored once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.llm.columns import lower_ascii, numbered, stored
from lakeshop.sources.sinks import path_exists

# Texts with more than this share of a batch's rows number at most 1 / share.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, A-Z in lower case, as 32 bytes."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256))


class ExactIndex:
    """The digests of all texts added so far, stored under ``path``.

    Size ``buckets`` for the index to come, and keep it: a bucket is read by one task and holds
    32 bytes and an id for each text.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"seen_texts_{hashlib.sha256(path.encode()).hexdigest()[:16]}"  # its name in this session
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
                  f"PARTITIONED BY (batch) CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
        if path_exists(spark, path):
            spark.sql(f"ALTER TABLE {self.table} RECOVER PARTITIONS")

    def judge(self, docs: DataFrame, batch: str, doc_id: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
        """Add a batch of documents; one row for each: doc_id, keep_id (the id of the equal text
        that stays), group_size (equal texts in the batch), kept, digest and, if named, ``row``.

        ``row`` names a column that numbers the rows; without it, rows are numbered here.
        """
        number = F.col(row) if row else F.monotonically_increasing_id()
        seen = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), number.alias("row"),
                                  text_digest(F.col(text)).alias("digest")), "text-digests")
        groups = stored(seen.groupBy("digest").agg(
            F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size")), "equal-texts")
        known = self.spark.table(self.table).filter(F.col("batch") != batch)
        new = stored(groups.join(known.hint("merge"), "digest", "left_anti"), "new-texts")
        # One task for each bucket, so that a bucket gains one file a batch.
        (new.select("digest", F.col("last.doc_id").alias("keep_id")).repartition(self.buckets, "digest")
         .createOrReplaceTempView(f"{self.table}_batch"))
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (batch = :batch) "
                       f"SELECT digest, keep_id FROM {self.table}_batch", args={"batch": batch})
        self.spark.catalog.dropTempView(f"{self.table}_batch")
        earlier = groups.join(known.hint("merge"), "digest").groupBy("digest").agg(
            F.min("keep_id").alias("keep_id"), F.first("group_size").alias("group_size"))
        answers = new.select("digest", F.col("last.doc_id").alias("keep_id"), F.col("last.row").alias("keep_row"), "group_size")
        answers = stored(answers.unionByName(earlier.withColumn("keep_row", F.lit(None).cast("long"))), "answers")
        return self._answered(seen, answers, row)

    def _answered(self, seen: DataFrame, answers: DataFrame, row: str | None) -> DataFrame:
        """Each document with its text's answer. A text that fills a large part of the batch would
        send all its rows to one task, so such texts, few by their definition, are broadcast."""
        frequent = F.col("group_size") > F.lit(FREQUENT_SHARE) * F.lit(seen.count())
        few = F.broadcast(answers.filter(frequent))
        common = seen.join(few, "digest")
        others = seen.join(few.select("digest"), "digest", "left_anti").join(answers.filter(~frequent), "digest")
        return common.unionByName(others).select(
            "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
            "digest", *([F.col("row").alias(row)] if row else []))

    def keep_new(self, docs: DataFrame, batch: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Add a batch of documents and return those that stay, with all their columns."""
        rows, number = numbered(docs)
        judged = self.judge(rows, batch, doc_id, text, row=number)
        return rows.join(judged.filter("kept").select(number), number, "left_semi").select(*docs.columns)
