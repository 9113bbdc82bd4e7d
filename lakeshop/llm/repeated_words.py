"""Removal of repeated word passages by recompression.

Recompression names runs of equal words, then pairs of neighbouring names, so that equal
passages get equal names inside whatever surrounds them. Names are hashes of what they stand
for: every task gives the same name without a table of names to agree on. A window of
``window`` words is then known by the pair in it whose name ranks first, and windows are
compared through those shared names (see :mod:`lakeshop.llm.repeats`).

A word is removed if a window over it also starts in a document with a smaller doc_id.

* null text: no words; null doc_id: comes before all others;
* rows with the same doc_id: neither comes before the other, so neither removes from the other;
* texts shorter than a window are kept whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.repeats import covered, repeated_spans, scramble
from lakeshop.session import shared_dir

FIRST = -(2**63)


def word_tokens(text: str | None) -> np.ndarray:
    """A 64-bit hash per word."""
    words = (text or "").encode().split()  # bytes: splits at ASCII white space only
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def pair_names(words: np.ndarray) -> np.ndarray:
    """Rank of the pair that starts at each word; the highest value where none starts.

    A run of equal words is one name. Each name is a left or a right one by a bit of its
    hash, and a left name followed by a right one makes a pair.
    """
    none = np.uint64(2**64 - 1)
    following = np.r_[words[1:], words[-1:]]
    side = (scramble(words) & np.uint64(1)).astype(bool)
    pair = ~side & np.r_[side[1:], False] & (words != following)
    return np.where(pair, scramble(words * np.uint64(3) + scramble(following)) >> np.uint64(1), none)


def remove_repeated_words(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (words joined by a space) of every document,
    with kept_sha256, the SHA-256 of kept_text."""
    shared_dir(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(FIRST)).alias("doc"), F.col(text).alias("text"))
    found = repeated_spans(rows, window, 2, word_tokens, pair_names, within=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, value, repeated in zip(*(c.to_pylist() for c in batch.columns)):
                words = (value or "").encode().split()
                gone = covered(len(words), repeated, window)
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if repeated else b" ".join(words)
                out.append((doc, len(words), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out) if out else [[]] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return found.select(F.nullif("doc", F.lit(FIRST)).alias("doc_id"), "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
