"""Column-level expressions used by every table builder."""

from lakeshop.functions.dates import DEFAULT_AS_OF, as_of_literal, month_key, weekday_name
from lakeshop.functions.numeric import floor_days, hours_between, money_sum, pct, round2
from lakeshop.functions.parsing import parse_amount, parse_timestamp
from lakeshop.functions.text import (
    NULL_TOKENS,
    clean_email,
    clean_name,
    email_is_valid,
    null_if_token,
    strip,
    title_case,
)

__all__ = [
    "DEFAULT_AS_OF", "NULL_TOKENS", "as_of_literal", "clean_email", "clean_name",
    "email_is_valid", "floor_days", "hours_between", "money_sum", "month_key",
    "null_if_token", "parse_amount", "parse_timestamp", "pct", "round2", "strip",
    "title_case", "weekday_name",
]
