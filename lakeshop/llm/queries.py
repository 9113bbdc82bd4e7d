"""Each text operator applied to the whole of its table in a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.llm import (decontaminate, fill_in_middle, host_reputation, importance, katz_model, mixing, page_text,
                          quality_rules, repeated_bytes, repeated_words, simhash_trie, token_store)
from lakeshop.llm.exact_index import ExactIndex
from lakeshop.session import new_lake_dir, shared_dir
from lakeshop.sources.raw import read_table

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured, name = quality_rules.measure(docs)
    m, failed = F.col(name), F.col("failed_rules")
    measured = measured.withColumn("failed_rules", quality_rules.failed_rules(m))
    base = F.array_contains(failed, "n_words") | F.array_contains(failed, "repeat_share")
    return measured.select(
        "doc_id", *[m[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base.alias("base_failed"), (F.size(failed) == 0).alias("kept"), "failed_rules")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, else by its host's reputation.

    A page's path ends in the number of the document taken from it; that document's labels
    (low quality or toxic) are the page's outcome.
    """
    shared_dir(spark)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("labelled"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    number = F.regexp_extract(host_reputation.url_path(F.col("url")), r"([0-9]{1,18})[^0-9/]*/?$", 1)
    outcomes = pages.select(host_reputation.url_host(F.col("url")).alias("host"),
                            number.try_cast("long").alias("labelled")).join(labels, "labelled")
    judged = host_reputation.judge_urls(pages, outcomes, URL_RULES)
    return judged.select("page_id", "url_verdict.host", "url_verdict.path", "url_verdict.rule",
                         "url_verdict.verdict", "url_verdict.bad_rate_bound")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of weighted sources takes."""
    shared_dir(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed, name = mixing.mix(docs)
    return mixed.select("doc_id", *[F.col(name)[k].alias(k) for k in ("size", "source_size", "target", "taken")])


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_trie.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to a new folder and read every document back."""
    spark = docs.sparkSession
    path = new_lake_dir(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(docs, path, tokenizer)
    return token_store.read_tokens(spark, path, with_ids=False)


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return encode_documents(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return decontaminate.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def remove_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier documents."""
    return repeated_words.remove_repeated_words(read_table(spark, data_dir, "documents")).drop("kept_text")


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    return repeated_bytes.remove_repeated_bytes(read_table(spark, data_dir, "documents")).drop("kept")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model that a seventh of them is held out from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model, scores = katz_model.train_and_score(docs, ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, by a model fitted on pages that mark theirs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract(pages, page_text.train(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and checksums of every document's fill-in-the-middle text and of the text rebuilt from it."""
    out, name = fill_in_middle.rearrange(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    fim = F.col(name)
    return out.select("doc_id", fim.n.alias("n"), fim.form.alias("form"), fim.prefix_chars.alias("prefix_chars"),
                      fim.middle_chars.alias("middle_chars"), F.sha2(fim.text, 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restore(fim.text, fim.form), 256).alias("restored_sha256"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal text that stays, by a new index of all documents."""
    index = ExactIndex(spark, new_lake_dir(spark, "seen-texts"))
    judged = index.judge(read_table(spark, data_dir, "documents"), "documents")
    return judged.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's kind of text, and the twentieth drawn by it."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
