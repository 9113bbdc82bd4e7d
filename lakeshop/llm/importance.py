"""Importance resampling: draw the documents whose word runs are typical of a target text.

Every run of one to three words falls into one of ``BUCKETS`` buckets by the CRC-32 of its bytes.
A bucket's gain is the logarithm of its share in the target over its share in all documents. A
document's weight is the sum of its runs' gains; with Gumbel noise from a hash of its id added,
the highest scores are a draw without replacement, in proportion to the exponential of the weight.

Tasks work on many texts at once. Different runs are grouped by their length into matrices of
bytes, one run a column, and a whole row of bytes goes through the CRC table in one step.

* null or empty text: no runs, weight 0, not drawn; no target text: all its buckets are empty;
* null id: hashed like an id without digits; ties and repeated rows: the smaller id is drawn first;
* a very long text is worked on whole and takes about 50 bytes for each of its bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.columns import stored
from lakeshop.operators.ranking import row_positions

BUCKETS = 10_000
LONGEST_RUN = 3
PIECE_BYTES = 4_000_000
# Lengths that fewer runs have than this are hashed run by run; a matrix wouldn't pay.
FEW = 8

# A byte's step in CRC-32: eight divisions by the (bit-reversed) polynomial.
CRC_STEPS = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_STEPS = np.where(CRC_STEPS & 1, CRC_STEPS >> 1 ^ np.uint32(0xEDB88320), CRC_STEPS >> 1)

# Letters and digits, A-Z in lower case; every other ASCII byte is a gap between words.
FOLDED = np.array([b if chr(b).isalnum() or b > 127 else 32 for b in range(256)], np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += 32


def crc32_of_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of every slice of ``data``, slices of equal length together."""
    out = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    borders = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for low, high in zip(borders, borders[1:]):
        group = order[low:high]
        length = int(lengths[group[0]])
        if len(group) < FEW:
            out[group] = [zlib.crc32(data[s:s + length]) for s in starts[group].tolist()]
            continue
        matrix = data[starts[group] + np.arange(length)[:, None]]
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = CRC_STEPS[(crc & 0xFF) ^ column] ^ crc >> 8
        out[group] = ~crc
    return out


def _distinct(values: pa.Array | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value the number of its kind, and for every kind the place of one such value."""
    codes = pc.dictionary_encode(pa.array(values) if isinstance(values, np.ndarray) else values).indices.to_numpy()
    places = np.empty(int(codes.max(initial=-1)) + 1, np.int64)
    places[codes] = np.arange(len(codes))
    return codes.astype(np.int64), places


def text_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words and of runs of every text, and the buckets of all runs, text by text."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    data = FOLDED[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    inside = data != 32
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    text_of = np.searchsorted(np.cumsum(sizes), starts, side="right")
    # One gap after each word is kept, so runs are slices with single spaces.
    keep = inside | np.concatenate(([False], inside[:-1]))
    data = data[keep]
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(ends)]
    n_words = np.bincount(text_of, minlength=len(texts))
    if not len(ends):
        return n_words, n_words, np.empty(0, np.uint16)

    # A run is known by the number of the run one word shorter and that of its last word.
    offsets = pa.py_buffer(np.concatenate((starts, [len(data)])))
    words, _ = _distinct(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)]))
    runs, found, owners = words, [], []
    for more in range(LONGEST_RUN):
        if more:
            runs = runs[:-1] * (words.max() + 1) + words[more:]
        codes, places = _distinct(runs)
        crc = crc32_of_slices(data, starts[places], ends[places + more] - starts[places])
        whole = text_of[more:] == text_of[:len(text_of) - more]
        found.append((crc % BUCKETS).astype(np.uint16)[codes][whole])
        owners.append(text_of[more:][whole])
        runs = codes
        if len(runs) < 2:
            break
    owner = np.concatenate(owners)
    return n_words, np.bincount(owner, minlength=len(texts)), np.concatenate(found)[np.argsort(owner, kind="stable")]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id and text to doc_id, n_words, n_features and buckets (16 bits each)."""
    def piece(ids: list, texts: list[bytes]) -> pa.RecordBatch:
        n_words, n_runs, buckets = text_buckets(texts)
        ends = np.cumsum(n_runs)
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()), "n_words": n_words.astype(np.int64), "n_features": n_runs.astype(np.int64),
            "buckets": pa.array([buckets[b - n:b].tobytes() for b, n in zip(ends, n_runs)], pa.binary())})

    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            size += len(texts[-1])
            if size >= PIECE_BYTES:
                yield piece(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield piece(ids, texts)


def hashed_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_features and the bucket of every word run of each document."""
    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(
        _hashed, "doc_id long, n_words long, n_features long, buckets binary")


def bucket_counts(runs: DataFrame) -> np.ndarray:
    """How many runs fall into each bucket; ``BUCKETS`` numbers reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), np.uint16), minlength=BUCKETS)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": hit, "n": total[hit]})

    counts = np.zeros(BUCKETS)
    for row in runs.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; ``percent`` of those with
    ``min_words`` words are drawn and have a rank, from 1 for the highest score."""
    runs = stored(hashed_runs(docs, doc_id, text), "word-runs")
    s = bucket_counts(runs)
    t = bucket_counts(hashed_runs(target.withColumn("_id", F.lit(0)), "_id", target_text))
    gains = np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)

    @F.arrow_udf("long")
    def weight(buckets: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(b.as_buffer(), np.uint16)].sum()) for b in buckets], pa.int64())

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    weighted = stored(runs.select("doc_id", "n_words", "n_features", weight("buckets").alias("weight")).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "weights")
    enough = weighted.filter(F.col("n_words") >= min_words)
    drawn = enough.count() * percent // 100
    ranked = row_positions(enough, [F.col("score").desc(), F.col("doc_id").asc()], -F.col("score"))
    ranked = ranked.withColumn("rank", F.when(F.col("position") <= drawn, F.col("position")))
    return ranked.unionByName(weighted.filter(F.col("n_words") < min_words), allowMissingColumns=True).select(
        "doc_id", "n_features", "weight", "score", "rank")
