"""Which windows of a fixed length occur earlier in a corpus, without shuffling every window.

Used by the word-level and the byte-level removal of repeated passages. A text is an array of
tokens (word hashes or bytes). Every window is assigned to one anchor inside it, chosen by
content alone, so equal windows have equal anchors. Neighbouring windows with the same anchor
form a segment, and segments are compared instead of windows:

1. per segment, a hash of all its tokens and a hash of the anchor with what every window of
   the segment holds beside it are shuffled (some 1/9 of the words, 1/25 of the bytes);
2. a segment that equals an earlier one is repeated as a whole;
3. where segments share only the second hash, a repeated passage begins or ends: just those
   segments are cut into windows, which are compared one by one.

Copies of a segment inside one batch are settled there, so a passage that a third of all
documents hold reaches the shuffle once per batch. Hashes are polynomials over prefixes, two
with different bases, 128 bits for each comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.llm.columns import stored

BATCH_TOKENS = 2_000_000
POSITION_BITS = np.uint64(40)
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so they have inverses modulo 2**64
NO_ANCHOR = np.uint64(2**24 - 1)
SPAN_BITS = 14


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of the bits of uint64 numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(b: int) -> np.ndarray:
        return np.multiply.accumulate(np.r_[np.uint64(1), np.full((1 << bits) - 1, b, np.uint64)])

    return powers(base), powers(pow(base, -1, 1 << 64))


class PrefixHash:
    """Hash of any range of tokens from sums over prefixes."""

    def __init__(self, tokens: np.ndarray, base: int):
        powers, self.inverse = _powers(base, max(1, int(len(tokens)).bit_length()))
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * powers[:len(tokens)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def _nearest_minimum(scores: np.ndarray, width: int) -> np.ndarray:
    """For each i, the place of the least of scores[i:i + width], the first of equals."""
    least = (scores >> np.uint64(40) << POSITION_BITS) | np.arange(len(scores), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    return least


def segments(tokens: np.ndarray, ends: np.ndarray, window: int, gram: int, scores: np.ndarray):
    """Segments of all windows of the texts laid end to end in ``tokens`` (uint64).

    ``scores`` ranks anchors of ``gram`` tokens; those with the highest value are none.
    Returns start, number of windows, whole hash, core hash.
    """
    n = len(tokens) - window + 1
    if n <= 0:
        return [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2
    least = _nearest_minimum(scores, window - gram + 1)[:n]
    at = np.arange(n)
    anchor = (least & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
    anchor = np.where(least >> POSITION_BITS == NO_ANCHOR, at, anchor)
    text_end = np.repeat(ends, np.diff(ends, prepend=0))[:n]
    inside = at + window <= text_end
    middle = (window - gram) // 2
    early = anchor - at > middle  # the window starts well before its anchor
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (early[1:] != early[:-1]) | (inside[1:] != inside[:-1])]
    start = np.flatnonzero(new)
    count = np.diff(np.r_[start, n])
    keep = inside[start]
    start, count = start[keep], count[keep]
    a, left = anchor[start], early[start]
    core_start, core_end = np.where(left, a - middle - 1, a), np.where(left, a + gram, a + window - middle)
    core = PrefixHash(tokens, BASES[1]).of(core_start, core_end) + left.astype(np.uint64)
    whole = PrefixHash(tokens, BASES[0]).of(start, start + count + window - 1)
    return start, count, scramble(whole + scramble(((a - start) * 4096 + count).astype(np.uint64))), core


def _first_of_equals(keys: tuple[np.ndarray, ...], doc: np.ndarray, place: np.ndarray, within: bool) -> np.ndarray:
    """Which rows come after another with the same keys, in a smaller document or, if
    ``within``, also earlier in the same one."""
    order = np.lexsort((place, doc, *keys))
    new = np.r_[True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)] if len(order) else np.zeros(0, bool)
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
    later = np.zeros(len(order), bool)
    later[order] = (doc[head] < doc[order]) | (within & (doc[head] == doc[order]) & (place[head] < place[order]))
    return later


def _batches(batches: Iterator[pa.RecordBatch], tokenize: Callable, spans: bool) -> Iterator[tuple]:
    """Document ids with text keys, spans, tokens and text ends, for limited numbers of tokens at a time."""
    ids, parts, places, size = [], [], [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            ids.append((row[0].as_py(), row[1].as_py()))
            parts.append(tokenize(row[2].as_py()))
            places.append(row[3].as_py() if spans else None)
            size += len(parts[-1])
            if size >= BATCH_TOKENS:
                yield np.array(ids, np.int64), places, np.concatenate(parts), np.cumsum([len(p) for p in parts])
                ids, parts, places, size = [], [], [], 0
    if ids:
        yield np.array(ids, np.int64), places, np.concatenate(parts), np.cumsum([len(p) for p in parts])


def _rows(core: np.ndarray, whole: np.ndarray, ids: np.ndarray, place: np.ndarray, n: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    """Rows to shuffle, with place, n and repeated packed into one number to keep them short."""
    span = (place << SPAN_BITS) | (n.astype(np.int64) << 1) | repeated
    return pa.RecordBatch.from_pydict({"core": core.view(np.int64), "whole": whole.view(np.int64), "doc": ids[:, 0], "key": ids[:, 1], "span": span})


def repeated_spans(docs: DataFrame, window: int, gram: int, tokenize: Callable, score: Callable, within: bool) -> DataFrame:
    """``docs`` with spans (array of place, n): the windows place .. place + n - 1 of the
    document occur earlier; null if none does. ``docs`` has just doc (long, not null) and text.

    ``tokenize`` gives a text's tokens as uint64, ``score`` their anchors' ranks. ``within``:
    an earlier place in the same document counts too.

    Ids may be shared: a row's spans depend on its id and text alone, so they are gathered by the
    id and a hash of the text.
    """
    docs = docs.select("doc", F.xxhash64("text").alias("key"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, tokens, ends in _batches(batches, tokenize, False):
            start, count, whole, core = segments(tokens, ends, window, gram, score(tokens))
            text = np.searchsorted(ends, start, side="right")
            own, place = ids[text], start - np.r_[0, ends][text]
            repeated = _first_of_equals((whole, core), own[:, 0], place, within)
            # Settled segments have no more to meet: their key only spreads them.
            core = np.where(repeated, scramble(start.astype(np.uint64) + whole), core)
            yield _rows(core=core, whole=whole, ids=own, place=place, n=count, repeated=repeated)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, spans, tokens, ends in _batches(batches, tokenize, True):
            begin = np.r_[0, ends[:-1]]
            starts = np.array([b + s["place"] for b, ss in zip(begin, spans) for s in ss], np.int64)
            counts = np.array([s["n"] for ss in spans for s in ss], np.int64)
            at = np.repeat(starts, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            text = np.searchsorted(ends, at, side="right")
            one, two = (PrefixHash(tokens, b).of(at, at + window) for b in BASES)
            own, place = ids[text], at - begin[text]
            repeated = _first_of_equals((one, two), own[:, 0], place, within)
            one = np.where(repeated, scramble(at.astype(np.uint64) + one), one)
            yield _rows(core=one, whole=two, ids=own, place=place, n=np.ones_like(at), repeated=repeated)

    columns = "core long, whole long, doc long, key long, span long"
    same, group = Window.partitionBy("core", "whole").orderBy("doc", "span"), Window.partitionBy("core")

    def later(rows: DataFrame) -> DataFrame:
        # Nothing is computed below the window, so only the five columns are shuffled.
        place, n = F.shiftright("span", SPAN_BITS), F.shiftright("span", 1).bitwiseAND(F.lit((1 << (SPAN_BITS - 1)) - 1))
        firsts = rows.select("*", F.first("doc").over(same).alias("first_doc"), F.first("span").over(same).alias("first_span"))
        after = (F.col("first_doc") < F.col("doc")) | (
            F.lit(within) & (F.col("first_doc") == F.col("doc")) & (F.shiftright("first_span", SPAN_BITS) < place))
        return firsts.select("core", "whole", "doc", "key", place.alias("place"), n.cast("int").alias("n"),
                             ((F.col("span").bitwiseAND(F.lit(1)) == 1) | after).alias("repeated"))

    found = stored(later(docs.mapInArrow(cut, columns))
             .withColumn("mixed", F.min("whole").over(group) != F.max("whole").over(group))
             .filter(F.col("repeated") | F.col("mixed"))
             .groupBy("doc", "key").agg(  # sets, as copies under one id bring the same spans
                 F.collect_set(F.when(F.col("repeated"), F.struct("place", "n"))).alias("spans"),
                 F.collect_set(F.when(~F.col("repeated"), F.struct("place", "n"))).alias("open")), "repeats")
    # Both joins with the texts take the same columns by the same key, so that Spark shuffles
    # the texts once and reuses them.
    borders = docs.join(found.filter(F.size("open") > 0).select("doc", "key", "open"), ["doc", "key"]).select("doc", "key", "text", "open")
    single = later(borders.mapInArrow(compare, columns)).filter("repeated").groupBy("doc", "key").agg(
        F.collect_set(F.struct("place", "n")).alias("more"))
    none = F.array().cast("array<struct<place:bigint,n:int>>")
    spans = found.select("doc", "key", "spans").join(single, ["doc", "key"], "left").select(
        "doc", "key", F.concat("spans", F.coalesce("more", none)).alias("spans")).filter(F.size("spans") > 0)
    return docs.join(spans, ["doc", "key"], "left")


def covered(n_tokens: int, spans: list[dict] | None, window: int) -> np.ndarray:
    """Which tokens lie in one of the windows that start in ``spans``."""
    change = np.zeros(n_tokens + 1, np.int64)
    if spans:
        place, n = (np.array([s[k] for s in spans], np.int64) for k in ("place", "n"))
        np.add.at(change, place, 1)
        np.add.at(change, np.minimum(place + n + window - 1, n_tokens), -1)
    return np.cumsum(change[:-1]) > 0
