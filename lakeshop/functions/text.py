"""Text cleaning expressions: missing-value tokens, Unicode strip, title case, e-mail checks.

Every helper maps a ``Column`` to a ``Column`` built from native Spark functions, so the
cleaning stays inside the JVM and runs once per row wherever the data already sits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values read as missing, exactly as written (no trimming, case-sensitive).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The 29 Unicode whitespace characters stripped from both ends of a value
# (tab, line feed, vertical tab, form feed, carriage return, the four information
# separators, space, next line, no-break space, ogham space, the eleven spaces
# U+2000..U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space).
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A value is split right after every character that is not cased (not lower, upper
# or title case); each piece then starts a new word for title casing.
# The upper-case letter U+1D400 is named so that Java looks back by whole characters above U+FFFF, not by halves.
_AFTER_UNCASED = "(?<=[^\\p{IsLowercase}\\p{IsUppercase}\\p{IsTitlecase}\U0001d400])"

_CASED_AND_SPACES = r"^[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase} ]*$"

# Accepted shape of a cleaned e-mail address.
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$"


def null_if_token(c: Column) -> Column:
    """Null when the cell is null or exactly one of ``NULL_TOKENS``; the cell otherwise."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (not only the ASCII space)."""
    return F.btrim(c, F.lit(WHITESPACE))


def title_case(c: Column) -> Column:
    """Title-case like Python's ``str.title``.

    A letter directly after a cased letter becomes lower case and every other letter
    title case, so ``o'neil`` gives ``O'Neil``, ``usb2go`` gives ``Usb2Go`` and ``UK``
    gives ``Uk``. No Unicode normalisation happens: a combining accent is uncased, so
    the letter after it starts a new word.
    """
    pieces = F.split(c, _AFTER_UNCASED, -1)
    general = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    # With only cased letters and spaces, words are the space-separated runs, which is
    # exactly what initcap capitalises: skip the split for those values.
    return F.when(c.rlike(_CASED_AND_SPACES), F.initcap(c)).otherwise(general)


def clean_name(c: Column) -> Column:
    """Missing tokens to null, then strip and title-case (names, countries, products)."""
    return title_case(strip(null_if_token(c)))


def clean_email(c: Column) -> Column:
    """Missing tokens to null, then lower-case and strip."""
    return strip(F.lower(null_if_token(c)))


def email_is_valid(cleaned: Column) -> Column:
    """True when the cleaned address fully matches ``EMAIL_PATTERN``; null counts as false."""
    return F.coalesce(cleaned.rlike(EMAIL_PATTERN), F.lit(False))


def email_domain(cleaned: Column) -> Column:
    """Text after the last ``@``; ``(none)`` without an ``@`` and ``(null)`` for null."""
    return (
        F.when(cleaned.isNull(), F.lit("(null)"))
        .when(~cleaned.contains("@"), F.lit("(none)"))
        .otherwise(F.substring_index(cleaned, "@", -1))
    )
