"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

1. Every source gets a target: its weight's share of the mix, at most ``max_repeats``
   times its own size; what capped sources leave is shared again by weight.
2. Sources are cut into shards of a bounded number of documents. The mix is a whole
   number of blocks of ``block_words`` words; each block goes to the shard with the highest
   quotient target / (2 * blocks won + 1).
3. Inside a shard, documents are put in a seeded order and laid end to end. A shard that
   won k of n blocks takes all its blocks k // n times and the first k % n once more.

Only sizes are shuffled for the plan. One source may hold most rows: it has as many more
shards. There are never more than ``MAX_SHARDS`` shards beyond one per source.

* null text: size 0, nothing taken; null source: a source of its own, last in order;
* repeated rows: each is a document of its own;
* no words at all: all targets are 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.llm.columns import WORD_BREAK, free_name, small_side, split_words

MAX_SHARDS = 10_000
SHARD_DOCS = 2_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Per source: source, source_size, docs and target.

    ``sizes`` has source, source_size and docs, one row a source. Weights go round over the
    sources in code-point order, null last.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    # Fill the sources with the least room per weight first. ``level`` is words per weight
    # once all sources before a row are full; it rises while sources fill and then falls.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    unfilled = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (caps.withColumn("level", left / unfilled)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "docs", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def apportion(shards: DataFrame, block_words: int, max_repeats: float) -> DataFrame:
    """Add ``blocks``, the shard's Sainte-Laguë quota, to rows of shard_size and claim.

    ``claim`` is the shard's part of the target in words. The divisor that gives the quotas
    differs from ``block_words`` by at most shards / (2 * blocks), so only quotients that near
    the cut compete; all higher ones have won.
    """
    everything = Window.partitionBy()
    seats = F.greatest(F.round(F.sum("claim").over(everything) / block_words), F.lit(1.0))
    margin = F.col("fair") * F.count(F.lit(1)).over(everything) / (2 * F.col("seats")) + 1
    limit = F.ceil(F.ceil(F.col("shard_size") / block_words) * float(max_repeats))
    bounds = (shards.withColumn("fair", F.col("claim") / block_words).withColumn("seats", seats)
              .withColumn("sure", F.greatest(F.floor(F.col("fair") - margin), F.lit(0)))
              .withColumn("most", F.least(F.ceil(F.col("fair") + margin), limit))
              .withColumn("open", F.col("seats") - F.sum("sure").over(everything)))
    rivals = bounds.filter(F.col("most") > F.col("sure")).select(
        "source", "shard", "open", "claim", F.explode(F.sequence("sure", F.col("most") - 1)).alias("seat"))
    ranked = rivals.withColumn("place", F.row_number().over(Window.orderBy(
        (F.col("claim") / (2 * F.col("seat") + 1)).desc(), F.col("source").asc_nulls_last(), "shard", "seat")))
    won = (ranked.filter((F.col("place") <= F.col("open")) & (F.col("claim") > 0))
           .groupBy(F.col("source").alias("won_source"), F.col("shard").alias("won_shard"))
           .agg(F.count(F.lit(1)).alias("won")))
    same = F.col("source").eqNullSafe(F.col("won_source")) & (F.col("shard") == F.col("won_shard"))
    return bounds.join(won, same, "left").select(
        *shards.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).cast("long").alias("blocks"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2,
        block_words: int = 64, seed: int = 7, doc_id: str = "doc_id", source: str = "source",
        text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one added struct column (size, source_size, target, taken), and its name.

    ``taken`` is how many words the mix takes from the document, repeats counted: whole
    copies, then its first words. The same input and seed give the same mix.
    """
    name = free_name(docs, "mix")
    size = F.size(split_words(F.col(text))).cast("long")
    draw = F.xxhash64(F.lit(seed), F.col(doc_id))
    sized = docs.select(F.col(source).cast("string").alias("source"), size.alias("size"), draw.alias("draw")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    per_shard = F.greatest(F.lit(float(SHARD_DOCS)), F.sum("docs").over(Window.partitionBy()) / MAX_SHARDS)
    sources = (source_targets(sizes, weights, share, max_repeats)
               .withColumn("shards", F.ceil(F.col("docs") / per_shard))
               .withColumnRenamed("source", "of_source").drop("docs").checkpoint())
    sources = small_side(sources)
    shard = F.pmod(F.col("draw"), F.col("shards"))
    shards = (sized.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
              .groupBy("source", shard.alias("shard"))
              .agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"),
                   F.first("target").alias("target"))
              .withColumn("claim", F.coalesce(
                  F.col("target") * F.col("shard_size") / F.nullif("source_size", F.lit(0)), F.lit(0.0))))
    quotas = small_side(apportion(shards, block_words, max_repeats).select(
        F.col("source").alias("of_source"), F.col("shard").alias("of_shard"),
        "shard_size", "source_size", "target", "blocks").checkpoint(), MAX_SHARDS * 10)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col(source).cast("string").alias("source"), size.alias("size"), draw.alias("draw"))
    rows = rows.join(sources.select(F.col("of_source").alias("s"), "shards"), F.col("source").eqNullSafe(F.col("s")))
    rows = rows.withColumn("shard", shard).join(
        quotas, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("shard") == F.col("of_shard")))
    laid = Window.partitionBy("source", "shard").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(laid), F.lit(0))
    n_blocks = F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1))
    once_more = F.least(F.greatest((F.col("blocks") % n_blocks) * block_words - F.col("start"), F.lit(0)), F.col("size"))
    taken = F.floor(F.col("blocks") / n_blocks) * F.col("size") + once_more
    return rows.withColumn("start", start).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns],
        F.struct("size", "source_size", "target", taken.cast("long").alias("taken")).alias(name)), name


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each whole copy taken, and one
    with a document's first words where only part of it is taken."""
    mixed, name = mix(docs, text=text, **options)
    m = F.col(name)
    copies = F.when(m["size"] > 0, F.floor(m["taken"] / m["size"])).otherwise(F.lit(0))
    rest = F.when(m["size"] > 0, m["taken"] % m["size"]).otherwise(F.lit(0)).cast("int")
    words = F.concat(F.array_repeat(F.lit(-1), copies.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(
        F.array().cast("array<int>")))
    part = free_name(mixed, "part")
    spaced = F.regexp_extract_all(F.col(text), F.lit(f"(?:{WORD_BREAK})?[^\\x20\\x09-\\x0D]+"), F.lit(0))
    cut = F.when(F.col(part) < 0, F.col(text)).otherwise(
        F.array_join(F.slice(spaced, F.lit(1), F.greatest(F.col(part), F.lit(0))), ""))
    return mixed.withColumn(part, F.explode(words)).withColumn(text, cut).select(*docs.columns)
