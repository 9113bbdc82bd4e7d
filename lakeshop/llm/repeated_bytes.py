"""Removal of repeated byte passages.

Texts are UTF-8 bytes. Every string of ``window`` bytes that also starts earlier, in a
document with a smaller doc_id or before in the same one, is removed, with all bytes that it
covers. Strings are compared by polynomial prefix hashes (see :mod:`lakeshop.llm.repeats`);
only strings whose surroundings are shared are compared one by one.

* null text: no bytes; null doc_id: comes before all others;
* rows with the same doc_id: equal places in them don't count as earlier;
* texts shorter than a window are kept whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.repeated_words import FIRST
from lakeshop.llm.repeats import covered, repeated_spans, scramble
from lakeshop.session import shared_dir

GRAM = 8
_BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))


def byte_tokens(text: str | None) -> np.ndarray:
    """A fixed 64-bit number per byte."""
    return _BYTE_VALUES[np.frombuffer((text or "").encode(), np.uint8)]


def gram_ranks(tokens: np.ndarray) -> np.ndarray:
    """Rank of the eight bytes that start at each place."""
    mixed = tokens
    for step in (1, 2, 4):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + np.r_[mixed[step:], mixed[:step]]
    return scramble(mixed) >> np.uint64(1)


def remove_repeated_bytes(docs: DataFrame, window: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (binary: the
    remaining bytes may cut a character) and kept_sha256 of every document."""
    shared_dir(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(FIRST)).alias("doc"), F.col(text).alias("text"))
    found = repeated_spans(rows, window, GRAM, byte_tokens, gram_ranks, within=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, value, repeated in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer((value or "").encode(), np.uint8)
                gone = covered(len(data), repeated, window)
                kept = data[~gone].tobytes()
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((doc, len(data), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return found.select(F.nullif("doc", F.lit(FIRST)).alias("doc_id"), "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
