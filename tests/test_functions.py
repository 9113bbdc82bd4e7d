"""Cleaning expressions against plain Python on generated text and numbers."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal, localcontext

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeshop.functions import numeric, parsing, text
from lakeshop.functions.numeric import merged_parts, money, money_parts, money_sum
from lakeshop.operators.relational import keep_first

# Letters, marks, digits, punctuation and some of the whitespace characters strip removes
# (tab, line feed, ideographic, no-break and thin spaces).
ALPHABET = st.characters(
    whitelist_categories=("Lu", "Ll", "Lt", "Lm", "Lo", "Mn", "Nd", "Pd", "Po", "Zs"),
    whitelist_characters="\t\n\u3000\u00a0\u2009'-",
)


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_clean_name_matches_python(spark, values):
    got = run(spark, values, text.clean_name)
    expected = [None if v in text.NULL_TOKENS else v.strip().title() for v in values]
    assert got == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_clean_email_matches_python(spark, values):
    got = run(spark, values, text.clean_email)
    expected = [None if v in text.NULL_TOKENS else v.lower().strip() for v in values]
    assert got == expected


def test_title_case_of_characters_above_ffff(spark):
    values = ["\U0001d400A0", "\U0001f600abc", "a\U0001f600bC d1e"]
    assert run(spark, values, text.title_case) == [v.title() for v in values]


def test_title_case_examples(spark):
    # "e" + combining acute is uncased, so the letter after the accent starts a word.
    values = ["o'neil", "usb2go", "UK", " france ", "jean-luc", "\u00e9tienne", "e\u0301tienne", "\u01c6emal", None]
    assert run(spark, values, text.clean_name) == [
        "O'Neil", "Usb2Go", "Uk", "France", "Jean-Luc", "\u00c9tienne", "E\u0301Tienne", "\u01c5emal", None,
    ]


def test_email_validity(spark):
    # Made-up addresses for the test.
    values = ["a.b+c@shop-1.example.org", "no-at.example.com", "two@@example.com", "x@nodot", "é@example.com", None]
    got = run(spark, values, lambda c: text.email_is_valid(text.clean_email(c)))
    assert got == [True, False, False, False, False, False]


AMOUNT = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def py_amount(v):
    if v is None or v in text.NULL_TOKENS:
        return None
    s = v.strip()
    if not s.isascii() or not AMOUNT.fullmatch(s):
        return None
    x = float(s)
    return x if math.isfinite(x) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.from_regex(r"\A[ ]?[+-]?\d{1,4}(\.\d{0,3})?([eE][+-]?\d{1,3})?[ ]?\Z"),
    st.sampled_from(["abc", "NaN", "inf", "1,5", "€5", "5d", "1e999", ".5", "5.", "", "NA", "-0"]),
), min_size=1, max_size=40))
def test_parse_amount_matches_python(spark, values):
    assert run(spark, values, parsing.parse_amount) == [py_amount(v) for v in values]


def test_parse_timestamp(spark):
    values = ["2023-3-7", "2024-02-29 1:2:3", "2023-02-29", "2023-02-31", "2024-01-01 24:00:00",
              "2024-01-01 23:59:60", "07/03/2023", "2024-01-01T10:00:00", " 2024-01-01", "not-a-date", "NA", None]
    assert run(spark, values, parsing.parse_timestamp) == [
        dt.datetime(2023, 3, 7), dt.datetime(2024, 2, 29, 1, 2, 3), None, None, None, None, None, None, None,
        None, None, None,
    ]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**7, max_value=10**7), min_size=1, max_size=50))
def test_round2_is_half_even_on_cents(spark, thousandths):
    values = [i / 1000 for i in thousandths]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(numeric.round2(F.col("v"))).collect()]
    assert got == [float(np.rint(v * 100) / 100) for v in values]


@pytest.mark.parametrize("start,end,days", [
    ("2024-01-02 00:00:00", "2024-01-01 12:00:00", -1),
    ("2024-01-01 18:00:00", "2024-01-02 12:00:00", 0),
    ("2023-12-31 00:00:00", "2024-12-31 00:00:00", 366),
])
def test_floor_days(spark, start, end, days):
    df = spark.createDataFrame([(start, end)], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert df.select(numeric.floor_days(F.col("a"), F.col("b"))).first()[0] == days


def test_line_breaks_after_a_time_give_null(spark):
    values = ["2024-01-05\n", "2024-01-05\u2028", "2024-01-05 1:2:3\n", "2024-01-05\r\n"]
    assert run(spark, values, parsing.parse_timestamp) == [None] * 4


def test_money_sums_are_exact_at_any_size(spark):
    """Against Python's exact decimals, also when sums are merged or run over a window."""
    groups = {
        "sizes": [1e33, 1e14, 4e-7], "tiny": [4e-7] * 20_000, "cents": [0.1] * 10 + [0.005] * 3 + [99999999.99],
        "digits": [2.9999999999999996, 99999.99999999999, 1e26, 9999999999999.99, 123456789.123456789], "huge": [3e37] * 4 + [0.01],
        "mixed": [10.0 ** e / 7 for e in range(-8, 34)],
    }
    with localcontext() as context:
        context.prec = 400
        want = {k: float(sum(Decimal(repr(v)) for v in vs)) for k, vs in groups.items()}
    df = spark.createDataFrame([(k, v, i % 3) for k, vs in groups.items() for i, v in enumerate(vs)] + [("none", None, 0)],
                               "k string, v double, part int").repartition(3)
    assert {r.k: r.s for r in df.groupBy("k").agg(money_sum(F.col("v")).alias("s")).collect()} == {**want, "none": None}
    parts = df.groupBy("k", "part").agg(money_parts(F.col("v")).alias("p"))
    assert {r.k: r.s for r in parts.groupBy("k").agg(money(merged_parts(F.col("p"))).alias("s")).collect()} == {**want, "none": None}
    over = df.select("k", money_sum(F.col("v"), Window.partitionBy("k")).alias("s")).distinct()
    assert {r.k: r.s for r in over.collect()} == {**want, "none": None}


def test_first_copies_are_sorted_once_and_by_key(spark, capsys):
    rows = spark.createDataFrame([(1, 5, "b"), (1, 4, "a"), (2, 9, "c"), (None, 2, "e"), (None, 1, "d")], "id int, at int, v string")
    first = keep_first(rows, "id", ["at"])
    capsys.readouterr()
    first.explain()
    assert capsys.readouterr().out.count("Sort [") == 1  # the input's own pieces aren't sorted
    assert {(r["id"], r["v"]) for r in first.collect()} == {(1, "a"), (2, "c"), (None, "d")}
