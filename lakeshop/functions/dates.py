"""Calendar helpers over ``timestamp_ntz`` columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-01-01 00:00:00"


def as_of_literal(as_of: str | dt.datetime | None = None) -> Column:
    """The run's clock as a ``timestamp_ntz`` literal; one value per run."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def month_key(ts: Column) -> Column:
    """Calendar month as ``yyyy-MM`` (built from the date parts, cheaper than formatting)."""
    return F.concat(F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.month(ts).cast("string"), 2, "0"))


# English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, e.g. ``Monday`` (a lookup, cheaper than formatting)."""
    return F.when(ts.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(ts)))


def months_between_keys(start: Column, end: Column) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")
