"""Generic relational operators: ordered dedup, arg-max per group, sorting with a
stable tie-break, pages and top-k.

They take column names and know nothing about the retail tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPY_RANK = "_copy_rank"

# Sorting this many rows takes a task a few hundred MB.
ROWS_PER_TASK = 1_000_000


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Deal a whole table out by key, before its rows are sorted by it.

    A large table gets parts of about ``ROWS_PER_TASK`` rows, whatever ``spark.sql.shuffle.partitions``
    says, so that the memory of a task doesn't grow with the table. Their number is given to Spark, as it
    would otherwise put parts together by their size, which for narrow rows makes many millions.
    """
    parts = df.count() // ROWS_PER_TASK + 1
    if parts == 1:
        return df.repartition(*keys)
    session = df.sparkSession
    busy = min(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(max(parts, busy), *keys)


def with_copy_rank(df: DataFrame, key: str | Sequence[str], order: Sequence[str], from_last: bool = False) -> DataFrame:
    """Add ``_copy_rank``: 1 for the first row of each key by ``order``, 2, 3... after, or
    counted backwards from the last row.

    The window is partitioned by the key, so the shuffle spreads by key; keys are unique
    apart from re-sent copies, so no partition gets hot.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(
        *[F.col(c).desc_nulls_first() if from_last else F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(COPY_RANK, F.row_number().over(w))


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[str], last: bool = False,
               bounded: bool = False) -> DataFrame:
    """Keep the first row per key in ``order``, or the ``last`` one.

    Rows are dealt out by key before they are sorted. Otherwise Spark sorts each piece of the input
    as well, which takes memory by the size of its files and drops few rows, as copies are rare.
    Rows of a ``bounded`` number, such as one batch, aren't counted for that.
    """
    keys = [key] if isinstance(key, str) else list(key)
    dealt = df.repartition(*keys) if bounded else deal_out(df, *keys)
    return with_copy_rank(dealt, key, order, last).filter(F.col(COPY_RANK) == 1).drop(COPY_RANK)


def arg_max_label(label: Column, weight: Column) -> Column:
    """Aggregate: the label with the largest weight, ties to the smallest label.

    Null labels must be filtered out beforehand.
    """
    return F.min_by(label, F.struct((-weight).alias("w"), label.alias("l")))


def sort_columns(by: str, order: str, key: Sequence[str]) -> list[Column]:
    """Sort on ``by`` in direction ``order`` ('asc' or 'desc') with nulls lowest,
    then on the table key ascending so ties have one fixed order."""
    if order not in ("asc", "desc"):
        raise ValueError(f"sort order must be 'asc' or 'desc', not {order!r}")
    primary = F.col(by).asc_nulls_first() if order == "asc" else F.col(by).desc_nulls_last()
    return [primary] + [F.col(k).asc_nulls_first() for k in key if k != by]


def check_columns(df: DataFrame, *names: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; available: {df.columns}")


def ranked_page(
    df: DataFrame,
    by: str,
    order: str,
    key: Sequence[str],
    offset: int,
    limit: int | None,
) -> DataFrame:
    """Rows at positions ``offset+1 .. offset+limit`` of the sorted table, with ``rank``.

    With a limit this plans as ``TakeOrderedAndProject`` (a per-partition top-k, then a
    merge of at most ``offset + limit`` rows per partition), so the table is never sorted
    or gathered as a whole. The position inside the page is numbered on the page only.
    """
    check_columns(df, by, *key)
    cols = sort_columns(by, order, key)
    ordered = df.orderBy(*cols)
    if offset:
        ordered = ordered.offset(offset)
    if limit is not None:
        ordered = ordered.limit(limit)
    w = Window.orderBy(*cols)
    return ordered.withColumn("rank", (F.row_number().over(w) + F.lit(offset)).cast("bigint"))


def rank_all(df: DataFrame, by: str, order: str, key: Sequence[str]) -> DataFrame:
    """Every row with its 1-based ``rank`` in the sorted table.

    Meant for tables whose size is bounded by a catalogue (products, countries,
    months): the numbering runs in one task.
    """
    check_columns(df, by, *key)
    w = Window.orderBy(*sort_columns(by, order, key))
    return df.withColumn("rank", F.row_number().over(w).cast("bigint"))
