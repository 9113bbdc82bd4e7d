"""Money arithmetic: exact sums, half-to-even rounding, guarded ratios, elapsed days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer sums: 38 digits hold a billion addends of up to 29 digits each.
_WHOLE = "decimal(38,0)"
# Fractions below 1 with 22 places, which hold every digit of an amount from 0.00001 up.
_FRACTION = "decimal(37,22)"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def round2(x: Column) -> Column:
    """Round to cents: ``x * 100`` to the nearest integer, halves to even, then / 100."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def _sizes(c: Column) -> dict[str, Column]:
    """An amount of at least 0, exact to its last written digit, as addends of whole numbers by
    size; those that it has no part in are null.

    Nearly all amounts are whole cents below 10^13, and only these take the first one.
    """
    cents = F.rint(c * 100)
    plain = (cents / 100 == c) & (c < 1e13)
    middle, high = ~plain & (c < 1e26), (c >= 1e26) & (c < 1e38)
    # 38 digits reach from 10^5 down to 22 places, or from 10^26 down to 12.
    fine, coarse = c.cast("decimal(38,22)"), c.cast("decimal(38,12)")
    small = c < 1e5
    return {
        "cents": F.when(plain, cents.cast("bigint")).cast(_WHOLE),
        "units": F.when(middle, F.when(small, F.floor(fine).cast(_WHOLE)).otherwise(F.floor(coarse).cast(_WHOLE))),
        "fraction": F.when(middle, F.when(small, (fine % 1).cast(_FRACTION)).otherwise((coarse % 1).cast(_FRACTION))),
        # The last nine digits of such an amount are zeros.
        "billions": F.when(high, F.regexp_replace(c.cast(_WHOLE).cast("string"), "0{9}$", "").cast(_WHOLE)),
        "beyond": F.when(c >= 1e38, c),
    }


_SIZES = ("cents", "units", "fraction", "billions", "beyond")


def _summed(addends: dict[str, Column], over=None) -> Column:
    sums = {name: F.sum(addend) for name, addend in addends.items()}
    if over is not None:
        sums = {name: total.over(over) for name, total in sums.items()}
    types = {"fraction": _FRACTION, "beyond": "double"}
    return F.struct(*[sums[name].cast(types.get(name, _WHOLE)).alias(name) for name in _SIZES])


def money_parts(c: Column, over=None) -> Column:
    """Aggregate: the sum of a double column of amounts in a form that can be stored and merged.

    ``over`` names a window to sum over instead of a group."""
    return _summed(_sizes(c), over)


def merged_parts(parts: Column, over=None) -> Column:
    """Aggregate: the sum of several ``money_parts``."""
    return _summed({name: parts[name] for name in _SIZES}, over)


def money(parts: Column) -> Column:
    """The double nearest to the exact sum that ``money_parts`` holds; null if it added nothing.

    Amounts from 10^38 up are the exception, as they are added as doubles."""
    cents, units, fraction, billions, beyond = (parts[name] for name in _SIZES)
    only_cents = units.isNull() & billions.isNull() & beyond.isNull()
    loose = F.coalesce(cents, F.lit(0)).cast(_WHOLE)
    rest = (F.coalesce(fraction, F.lit(0)).cast(_FRACTION)
            + F.concat(F.lit("0."), F.lpad((loose % 100).cast("string"), 2, "0")).cast(_FRACTION))
    whole = (F.coalesce(units, F.lit(0)).cast(_WHOLE) + F.floor(loose * F.lit("0.01").cast("decimal(2,2)")) + F.floor(rest)).cast(_WHOLE)
    digits = F.lpad(whole.cast("string"), 40, "0")
    billion = F.coalesce(billions, F.lit(0)).cast(_WHOLE) + F.substring(digits, 1, 31).cast(_WHOLE)
    # Text of any length is read as the nearest double.
    written = F.concat(billion.cast("string"), F.substring(digits, 32, 9), F.lit("."),
                       F.substring(F.concat(F.lit("0"), ((rest % 1) + 1).cast("decimal(23,22)").cast("string")), 4, 22))
    return (F.when(only_cents, (cents * F.lit("0.01").cast("decimal(2,2)")).cast("double"))
            .otherwise(written.cast("double") + F.coalesce(beyond, F.lit(0.0))))


def money_sum(c: Column, over=None) -> Column:
    """Aggregate: exact sum of a double column of amounts of at least 0, as the nearest double,
    whatever their size and order; null if all are null."""
    return money(money_parts(c, over))


def as_double(c: Column) -> Column:
    return c.cast("double")


def exact_mean(total: Column, count: Column) -> Column:
    """Exact total over a count; null when the count is 0."""
    return F.when(count > 0, total.cast("double") / count)


def nonzero(c: Column) -> Column:
    """The value with 0 replaced by 1, used as a divisor that must not be zero."""
    return F.when(c == 0, F.lit(1)).otherwise(c)


def pct(part: Column, whole: Column) -> Column:
    """round2(part / whole * 100); null when the whole is 0 or null."""
    return round2(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0))


def _floor_div(micros: Column, unit: int) -> Column:
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (minus 12 hours is -1)."""
    return _floor_div(micros_between(start, end), _MICROS_PER_DAY)


def floor_minutes(start: Column, end: Column, step: int) -> Column:
    """Whole steps of ``step`` minutes from ``start`` to ``end``, rounded down."""
    return _floor_div(micros_between(start, end), step * _MICROS_PER_MINUTE)


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end).cast("double") / F.lit(float(_MICROS_PER_HOUR))
