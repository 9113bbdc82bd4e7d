"""Quality counts against a plain Python count of the same text."""

import re
from collections import Counter

from pyspark.sql import functions as F

from lakeshop.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the cat and the dog of that house in a garden was with it for "
# Invented texts: blank, repeated, symbol-laden, odd white space and very long.
TEXTS = [None, "", " \n\t", "one", "a b c a b c", "a a a a", "x y\u00a0z\x0b w\r\nx y\u00a0z\x0b w\n\n", "# * $ % & | < >",
         PROSE * 4, " ".join(f"w{i} the" for i in range(60)), "\n".join(["same line here"] * 30), "é" * 5 + " \U0001f600 b",
         " ".join(f"word{i % 7919} and" for i in range(30_000))]


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    covered = {j for i, t in enumerate(triples) if often[t] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    measured, name = rules.measure(docs)
    m = F.col(name)
    got = {r[0]: tuple(r[1:]) for r in measured.select(
        "doc_id", m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]).collect()}
    assert got == {i: counts(t) for i, t in enumerate(TEXTS)}


def test_keeps_prose_and_rejects_junk_with_clashing_columns(spark):
    prose = " ".join(f"the w{i} of v{i} and" for i in range(30))
    rows = [(1, prose, "x"), (1, prose, "x"), (2, prose.replace(" ", "### "), None), (3, None, None), (None, "short", "y"),
            (4, "list | " * 80, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, measures string").withColumn("words_of_text", F.lit(1))
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert [(r.doc_id, r.measures) for r in kept.collect()] == [(1, "x"), (1, "x")]
    assert rules.keep_good(docs.limit(0)).count() == 0


def test_rules_need_no_user_function_and_no_shuffle(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = rules.keep_good(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
