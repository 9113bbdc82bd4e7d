"""Exact ranks and prefix sums without a one-task window.

A plain ``rank().over(Window.orderBy(v))`` sends the whole table to one task. Here the
table is first reduced to one row per distinct value (so a value held by a third of
the rows is one row) and checkpointed to the shared checkpoint folder; its distinct
values are cut into ranges at approximate quantiles (at most ``ranges - 1`` numbers
reach the driver), prefix sums run per range in parallel, and a small table of range
totals turns them into global offsets. Results are exact; the quantiles only balance
the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.session import shared_dir

DEFAULT_RANGES = 64


def _cut_points(df: DataFrame, column: str, ranges: int) -> list[float]:
    probs = [i / ranges for i in range(1, ranges)]
    return sorted(set(df.approxQuantile(column, probs, 1.0 / (4 * ranges))))


def _range_index(value: Column, cuts: list[float]) -> Column:
    """Index of the range holding ``value``: the number of cut points at or below it,
    as a balanced tree of comparisons (code-generated, no lookup table)."""
    def tree(lo: int, hi: int) -> Column:
        # number of cut points <= value, knowing it lies in [lo, hi]
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value >= F.lit(cuts[mid - 1]), tree(mid, hi)).otherwise(tree(lo, mid - 1))

    return tree(0, len(cuts))


def _stage(df: DataFrame) -> DataFrame:
    """Materialise a reduced table in the shared checkpoint folder, cutting its lineage
    so the quantile pass and the prefix pass read it instead of recomputing it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def value_prefix(
    df: DataFrame,
    value: str,
    measures: dict[str, Column] | None = None,
    partition_by: Sequence[str] = (),
    descending: bool = False,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """One row per distinct (``partition_by``, ``value``) with, for each measure, its total
    at that value (``<m>``) and over all rows strictly before it (``<m>_before``).

    "Before" is ascending value order, or descending when ``descending``. The value must
    be numeric. ``measures`` maps names to aggregate expressions; ``n`` (row count) is
    always included. Null values are left out.
    """
    parts = list(partition_by)
    aggs = {"n": F.count(F.lit(1)), **(measures or {})}
    key = (-F.col(value)) if descending else F.col(value)
    hist = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*parts, value)
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
        .withColumn("_key", key.cast("double"))
    )
    hist = _stage(hist)
    hist = hist.withColumn("_range", _range_index(F.col("_key"), _cut_points(hist, "_key", ranges)))

    inside = Window.partitionBy(*parts, "_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    local = hist.select(
        *parts, value, "_range", *aggs,
        *[F.coalesce(F.sum(m).over(inside), F.lit(0)).alias(f"_{m}_local") for m in aggs],
    )
    earlier = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        hist.groupBy(*parts, "_range")
        .agg(*[F.sum(m).alias(f"_{m}_range") for m in aggs])
        .select(*parts, "_range", *[
            F.coalesce(F.sum(f"_{m}_range").over(earlier), F.lit(0)).alias(f"_{m}_offset") for m in aggs
        ])
    )
    joined = local.join(offsets, [*parts, "_range"])
    return joined.select(
        *parts, value, *aggs,
        *[(F.col(f"_{m}_offset") + F.col(f"_{m}_local")).alias(f"{m}_before") for m in aggs],
    )


def rank_by_value(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str] = (),
    descending: bool = False,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """``df`` plus ``rows_before``: rows of the same partition with a strictly smaller
    value (strictly larger when ``descending``). ``rows_before + 1`` is SQL ``rank()``.

    Rows with a null value get null.
    """
    prefix = value_prefix(df, value, None, partition_by, descending, ranges).select(
        *partition_by, value, F.col("n_before").alias("rows_before")
    )
    return df.join(prefix, [*partition_by, value], "left")


def row_positions(
    df: DataFrame,
    order: Sequence[Column],
    range_value: Column,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """``df`` plus a 1-based ``position`` in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) and ``range_value`` a
    double that never decreases along it; it only decides which range a row falls in.
    """
    staged = _stage(df.withColumn("_key", range_value.cast("double")))
    staged = staged.withColumn("_range", _range_index(F.col("_key"), _cut_points(staged, "_key", ranges)))
    inside = Window.partitionBy("_range").orderBy(*order)
    local = staged.withColumn("_local", F.row_number().over(inside))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return local.join(offsets, "_range").withColumn(
        "position", (F.col("_offset") + F.col("_local")).cast("bigint")
    ).drop("_key", "_range", "_local", "_offset")
