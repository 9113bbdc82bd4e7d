"""Tolerant parsers: bad text becomes null and the row stays.

Spark 4 runs in ANSI mode, where a plain ``to_timestamp`` or ``cast`` throws on bad
input, so both parsers validate the text first and use ``try_`` functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshop.functions.text import strip

# year-month-day, optionally a space and hour:minute:second; one or two digits per
# field, four for the year.
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?\z"

# A plain decimal number with an optional sign and exponent.
AMOUNT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_timestamp(c: Column) -> Column:
    """Parse ``yyyy-M-d`` or ``yyyy-M-d H:m:s`` into ``timestamp_ntz``.

    The whole text must match and form a real time (no 31 February, no hour 24,
    no second 60); anything else gives null. Missing tokens never have this shape.
    """
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_amount(c: Column) -> Column:
    """Parse a stripped decimal number into a finite double; anything else is null.

    The pattern guard matters: Spark would otherwise read ``5d`` as 5.0 and accept
    ``NaN`` and ``Infinity``. It also keeps missing tokens out.
    """
    text = strip(c)
    value = text.try_cast("double")
    return F.when(text.rlike(AMOUNT_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)
