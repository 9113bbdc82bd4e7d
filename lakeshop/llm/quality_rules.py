"""Quality rules: a table of thresholds compiled into one projection.

A rule bounds one measure of the text (length, symbols, stop words, repeated lines).
All rules become column expressions evaluated in the scan's own stage: no user function,
no shuffle, nothing that depends on other documents.

* null text: counts as empty, fails the length rule;
* repeated rows: each is judged alike;
* very long text: cost grows as n log n of its words;
* extra columns: kept, also where their names are those used here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.columns import free_name, let, split_words

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it on was with be as by this are at from "
    "der die das und den von zu sich mit des ist nicht ein eine auf für "
    "le la les de et un une du que en dans pour qui est par sur au pas "
    "el los las y del se por con no su para es"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie in [low, high]; None leaves that side open."""

    measure: str
    low: float | None = None
    high: float | None = None


DEFAULT_RULES = (
    Rule("n_words", low=50),
    Rule("repeat_share", high=0.5),
    Rule("mean_word_chars", low=2, high=12),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.06),
    Rule("dup_line_share", high=0.5),
)


def _repeat_words(words: Column) -> Column:
    """Words covered by a three-word window that the text holds twice or more.

    Windows are compared by a 64-bit hash. Only texts with a repeated hash pay for the
    sort that brings equal windows together and gives their positions.
    """
    starts = F.when(F.size(words) >= 3, F.slice(words, F.lit(1), F.size(words) - 2)).otherwise(
        F.array().cast("array<string>"))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda p: F.filter(
            p, lambda x, i: F.coalesce(x["h"] == F.get(p, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(p, i + 1)["h"], F.lit(False))))
        places = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            F.size(F.array_distinct(places)))

    hashes = F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return let(hashes, covered)


def measures_of(words: Column, text: Column) -> Column:
    """All counts and ratios of a text and its words, as one struct."""
    w, t = words, F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.octet_length(t) - F.octet_length(F.regexp_replace(t, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )

    def ratios(c: Column) -> Column:
        n = F.greatest(c["n_words"], F.lit(1))
        return F.struct(
            *[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols")],
            c["lines"]["n_dup_lines"].alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            (c["n_repeat_words"] / n).alias("repeat_share"),
            (c["word_chars"] / n).alias("mean_word_chars"),
            (c["n_symbols"] / n).alias("symbols_per_word"),
            (c["n_stop_words"] / n).alias("stop_word_share"),
            (c["lines"]["n_dup_lines"] / F.greatest(c["lines"]["n_lines"], F.lit(1))).alias("dup_line_share"),
        )

    return let(counts, ratios)


def measure(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one added struct column of counts and ratios, and that column's name."""
    words, name = free_name(docs, "words_of_text"), free_name(docs, "measures")
    split = docs.withColumn(words, split_words(F.col(text)))
    return split.withColumn(name, measures_of(F.col(words), F.col(text))).drop(words), name


def failed_rules(measures: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """The measures that break their rule, as an array of names; empty for a good text."""
    broken = []
    for rule in rules:
        value, outside = measures[rule.measure], F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        broken.append(F.when(outside, F.lit(rule.measure)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """The rows of ``docs`` that break no rule, with the columns of ``docs``."""
    # One expression that names each part once: a filter on added columns would be pushed below
    # them and repeat their expressions for every rule.
    good = let(split_words(F.col(text)), lambda w: let(
        measures_of(w, F.col(text)), lambda m: F.size(failed_rules(m, rules)) == 0))
    return docs.filter(good)
