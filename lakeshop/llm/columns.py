"""Small column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.session import new_lake_dir
from lakeshop.sources.sinks import remove_own_folder

# Words are runs of anything but ASCII white space.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words of a text, in order, unchanged; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z and nothing else, so that results don't depend on a locale."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a number for every row, and the name of that column. Stored, because
    numbers given anew on each reading could differ."""
    name = free_name(docs, "row_id")
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is, to be
    joined by shuffle. ``df`` is counted, so pass a checkpointed or otherwise cheap one."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


# Lets Spark delete a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder in the cluster's shared one for a table that is needed only inside the block."""
    path = new_lake_dir(spark, purpose)
    try:
        yield path
    finally:
        remove_own_folder(spark, path)


def stored(df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """``df`` written to ``path``, or a new folder in the cluster's shared one, and read back,
    with the disk that its shuffles took given free."""
    spark, path = df.sparkSession, path or new_lake_dir(df.sparkSession, purpose)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)
