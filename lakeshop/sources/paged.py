"""Sorted copies of a table that any page can be read from without sorting or skipping rows.

The copy lies in one folder per range of the sort order. A small index holds the rows of each range
by the value of one filter column. Adding these up tells which ranges a page lies in.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshop.operators.relational import ranked_page, sort_columns
from lakeshop.sources import sinks

ROWS_PER_RANGE = 200_000


def write_pages(df: DataFrame, path: str, by: str, order: str, key: str, filter_by: str, rows_per_range: int = ROWS_PER_RANGE) -> None:
    """Store the stored table ``df`` sorted by ``by`` and ``key``, unless ``path`` holds this state of it."""
    spark, index = df.sparkSession, f"{path}/index"
    source = hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()
    if sinks.path_exists(spark, index) and not spark.read.parquet(index).filter(F.col("source") == source).isEmpty():
        return
    columns = sort_columns(by, order, [key])
    ranges = max(1, -(-df.count() // rows_per_range))
    placed = df.repartitionByRange(ranges, *columns).withColumn("range", F.spark_partition_id())
    rows = f"{path}/rows-{source[:16]}"  # the index goes last and names the rows it belongs to
    placed.sortWithinPartitions("range", *columns).write.mode("overwrite").partitionBy("range").parquet(rows)
    counts = spark.read.schema(placed.schema).parquet(rows).groupBy("range", F.col(filter_by).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    head = spark.createDataFrame([(None, None, 0)], "range int, value string, n long")  # an empty table has an index too
    sinks.write_table(counts.withColumn("value", F.col("value").cast("string")).unionByName(head).withColumns({
        "source": F.lit(source), "rows": F.lit(rows), "by": F.lit(by), "order": F.lit(order), "key": F.lit(key),
        "filter_by": F.lit(filter_by), "schema": F.lit(placed.schema.json())}).coalesce(1), index)


def read_page(spark: SparkSession, path: str, offset: int, limit: int, value: str | None = None) -> tuple[DataFrame, Column]:
    """Rows ``offset + 1`` to ``offset + limit`` of those with the filter value, or of all, with their
    ``rank``; and the number of all such rows."""
    index = spark.read.parquet(f"{path}/index")
    about = index.select("rows", "by", "order", "key", "filter_by", "schema").first()
    counts = index if value is None else index.filter(F.col("value") == value)
    in_order = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ranges = counts.filter(F.col("range").isNotNull()).groupBy("range").agg(F.sum("n").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(in_order), F.lit(0)))
    hits = ranges.filter((F.col("before") < offset + limit) & (F.col("before") + F.col("n") > offset)).collect()
    schema = StructType.fromJson(json.loads(about.schema))
    folders = [f"{about.rows}/range={r.range}" for r in hits]
    rows = spark.read.schema(schema).parquet(*folders) if hits else spark.createDataFrame([], schema)
    if value is not None:
        rows = rows.filter(F.col(about.filter_by) == value)
    skipped = min((r.before for r in hits), default=0)
    page = ranked_page(rows, about.by, about.order, [about.key], offset - skipped if hits else 0, limit)
    return page.withColumn("rank", F.col("rank") + skipped).drop("range"), counts.select(F.coalesce(F.sum("n"), F.lit(0))).scalar()
