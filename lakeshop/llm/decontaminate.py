"""Benchmark decontamination: documents that hold an item of a benchmark, in whole or nearly.

1. Windows: a document is cut into windows of an item's size wherever it shares a five-word
   shingle with an item of that size, aligned as in the item. A window with no such shingle
   has similarity 0, so nothing is lost by not looking at it.
2. Every distinct window gets a SimHash of its shingles, counted as often as they occur.
3. Windows and items of the same size meet if their fingerprints agree in one of
   ``radius + 1`` blocks, which holds for every pair within ``radius`` differing bits.
4. Pairs within the radius are verified: shared shingles over all shingles, counted as often
   as they occur, must reach ``similarity``.

Fingerprints of windows with similarity 0.8 differ in about 10 bits, with a standard
deviation of 3, so the default radius of 19 passes all but a few in ten thousand.

All steps are column expressions and equi-joins. The benchmark's shingles are broadcast only
up to a checked number of rows.

* an item of one to four words has no shingle: it is found where a document holds exactly its words;
* null or blank text, on either side: never a match;
* letter case (A-Z) and white space don't count;
* repeated rows: same document, same matches; null ids are kept as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.columns import let, lower_ascii, numbered, small_side, split_words
from lakeshop.session import shared_dir

SHINGLE = 5


def _shingles(words: Column, make) -> Column:
    """``make`` of every run of five words; empty for fewer words."""
    heads = F.when(F.size(words) >= SHINGLE, F.slice(words, F.lit(1), F.size(words) - (SHINGLE - 1))).otherwise(
        F.array().cast("array<string>"))
    return F.transform(heads, lambda w, i: make(w, *[F.get(words, i + k) for k in range(1, SHINGLE)]))


def _simhash(hashes: Column) -> Column:
    """64 bits, each set if more than half of the hashes have it."""
    def bit(b: int) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, F.lit(b)) == 1))
        mask = 1 << b if b < 63 else -(1 << 63)
        return F.when(2 * ones > F.size(hashes), F.lit(mask).cast("long")).otherwise(F.lit(0).cast("long"))

    value = bit(0)
    for b in range(1, 64):
        value = value.bitwiseOR(bit(b))
    return value


def _blocks(fingerprint: Column, radius: int) -> Column:
    """(block number, its bits) for ``radius + 1`` blocks that make up the 64 bits."""
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(
        F.lit((1 << (b - a)) - 1).cast("long")).alias("bits")) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def _similarity(a: Column, b: Column) -> Column:
    """Shared over all shingles, counted as often as they occur."""
    def count(shingles: Column, x: Column) -> Column:
        return F.size(F.filter(shingles, lambda y: y == x))

    once = (F.size(F.array_distinct(a)) == F.size(a)) | (F.size(F.array_distinct(b)) == F.size(b))
    often = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
    shared = F.when(once, F.size(F.array_intersect(a, b))).otherwise(often)
    return let(shared, lambda n: n / (F.size(a) + F.size(b) - n))


def _fingerprinted(texts: DataFrame) -> DataFrame:
    """Add shingles and their SimHash to rows with ``words_text``."""
    words = F.split("words_text", " ")
    shingled = texts.withColumn("shingles", _shingles(words, lambda *w: F.concat_ws(" ", *w)))
    return shingled.withColumn("fingerprint", let(F.transform("shingles", lambda s: F.xxhash64(s)), _simhash))


def _short_items(words: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents hold items that are shorter than a shingle, as whole sequences of words."""
    lengths = sorted(r[0] for r in items.select("n_words").distinct().collect())  # four at most

    def runs(n: int) -> Column:
        heads = F.slice("words", F.lit(1), F.greatest(F.size("words") - (n - 1), F.lit(0)))
        return F.transform(heads, lambda w, i: F.struct(
            i.alias("first_word"), F.concat_ws(" ", w, *[F.get("words", i + k) for k in range(1, n)]).alias("words_text")))

    return words.select("doc_id", F.inline(F.flatten(F.array(*map(runs, lengths))))).join(small_side(items), "words_text").groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"), F.first("n_words").alias("n_words"), F.lit(1.0).alias("similarity"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 19,
                    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                    item_text: str = "text") -> DataFrame:
    """doc_id, item_id, first_word (place of the best window, from 0), n_words and similarity:
    one row for each document and item that it holds."""
    shared_dir(docs.sparkSession)
    every = (benchmark.select(F.col(item_id).alias("item_id"), split_words(lower_ascii(F.col(item_text))).alias("words"))
             .filter(F.size("words") > 0)
             .select("item_id", F.size("words").alias("n_words"), F.array_join("words", " ").alias("words_text"))
             .distinct().checkpoint())
    items, short = every.filter(F.col("n_words") >= SHINGLE), every.filter(F.col("n_words") < SHINGLE)
    places = small_side(items.select(
        "n_words", F.posexplode(_shingles(F.split("words_text", " "), F.xxhash64)).alias("offset", "hash")).distinct().checkpoint())

    words = docs.select(F.col(doc_id).alias("doc_id"), split_words(lower_ascii(F.col(text))).alias("words"))
    hashed = words.select("doc_id", "words", F.posexplode(_shingles(F.col("words"), F.xxhash64)).alias("place", "hash"))
    start = F.col("place") - F.col("offset")
    first = F.greatest(start, F.lit(0))
    windows = (hashed.join(places, "hash")
               .select("doc_id", "n_words", first.alias("first_word"),
                       F.array_join(F.slice("words", first + 1, start + F.col("n_words") - first), " ").alias("words_text"))
               .distinct().checkpoint())

    texts = _fingerprinted(windows.select("n_words", "words_text").distinct())
    signed = _fingerprinted(items).select("item_id", "n_words", F.col("shingles").alias("item_shingles"),
                                          F.col("fingerprint").alias("item_fingerprint"))
    text_blocks = texts.select("*", F.inline(_blocks(F.col("fingerprint"), radius)))
    item_blocks = small_side(signed.select("*", F.inline(_blocks(F.col("item_fingerprint"), radius))).checkpoint())
    # A pair may agree in many blocks: it counts at the first of them.
    differ = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    agreeing = F.filter(_blocks(differ, radius), lambda x: x["bits"] == 0)
    pairs = (text_blocks.join(item_blocks, ["n_words", "block", "bits"])
             .filter((F.bit_count(differ) <= radius) & (F.get(agreeing, F.lit(0))["block"] == F.col("block")))
             .withColumn("similarity", _similarity(F.col("shingles"), F.col("item_shingles")))
             .filter(F.col("similarity") >= similarity)
             .select("n_words", "words_text", "item_id", "similarity"))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place"), "n_words"))
    found = (windows.join(pairs, ["n_words", "words_text"]).groupBy("doc_id", "item_id").agg(best.alias("best"))
             .select("doc_id", "item_id", (-F.col("best.place")).alias("first_word"), "best.n_words", "best.similarity"))
    return found if short.isEmpty() else found.unionByName(_short_items(words, short))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, whatever their ids."""
    rows, row_id = numbered(docs)
    leaked = benchmark_leaks(rows, benchmark, doc_id=row_id, **options).select(F.col("doc_id").alias(row_id)).distinct()
    return rows.join(leaked, row_id, "left_anti").select(*docs.columns)
