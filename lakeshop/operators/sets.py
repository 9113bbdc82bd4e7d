"""Exact sets of ids as bitmaps, which merge where counts of distinct ids can't be added up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.operators.ranking import row_positions


def rolling_distinct(df: DataFrame, member: str, day: str, days: int) -> DataFrame:
    """``day`` and ``members``: for every calendar day from the first to the last, the distinct
    non-null members of that day and the ``days - 1`` days before it.

    Members are numbered without gaps, so that a bitmap of four kilobytes holds 32,768 of them. A
    day's bitmaps are built once and then merged over the window, in one task per block of members.
    """
    seen = df.select(F.col(member).alias("member"), F.col(day).alias("day")).filter(
        F.col("member").isNotNull() & F.col("day").isNotNull()).distinct()
    numbers = row_positions(seen.select("member").distinct(), [F.col("member")], F.col("member"))
    daily = seen.join(numbers, "member").groupBy("day", F.bitmap_bucket_number("position").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("members"))
    first, last = (seen.select(f("day")).scalar() for f in (F.min, F.max))
    every_day = daily.select("block").distinct().select("block", F.explode(F.sequence(first, last)).alias("day"))
    recent = Window.partitionBy("block").orderBy("day").rowsBetween(1 - days, 0)
    merged = every_day.join(daily, ["block", "day"], "left").select("day", F.bitmap_or_agg("members").over(recent).alias("members"))
    return merged.groupBy("day").agg(F.sum(F.bitmap_count("members")).alias("members"))
