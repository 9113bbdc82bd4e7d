"""A two-word Katz backoff model: trained, stored as tables and applied bucket by bucket.

Counts of word pairs are discounted by Good-Turing estimates. What that leaves of a context's
probability goes to the words never seen after it, in proportion to their single-word
probability; the context's backoff weight is scaled so that everything adds up to one. Single
words are discounted likewise, which leaves a share for one stand-in for all unknown words.
Counts above ``GT_COUNTS`` give up as much as the last of those, so that every context keeps
something for new words.

Words are numbered from the most to the least frequent. A word's count then follows from its
number by a short list of steps: N tokens have at most sqrt(2 N) different counts. Documents are
handled in blocks of about ``BLOCK_TOKENS`` tokens. A block sends each different pair once, in
sorted and compressed arrays, to the bucket that keeps the pair's context, and gets back the
pair's count, or the context's backoff weight if there is none. Pairs of a context too frequent for one bucket are spread over all of them.

* null or blank text: the end mark alone; every row is scored by itself, whatever its doc_id;
* very long text: a block of its own; ties in count: numbered by hash;
* unknown context: single-word probability; no training text: every score is 0; no rows: none;
* columns other than doc_id and text are not read.

Word numbers have 32 bits, so training stops with an error beyond 4 billion different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.columns import lower_ascii, short_lived_folder, split_words, stored

GT_COUNTS = 5
BLOCK_TOKENS = 1 << 20
BUCKET_TOKENS = 1 << 21
END = "\n>"  # no word holds a line break
START_ID, UNKNOWN_ID = 2**32 - 2, 2**32 - 1
_WORD_BITS = np.uint64(32)


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, with bytes of equal weight side by side."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _losses(n: dict[int, int]) -> np.ndarray:
    """What each count up to ``GT_COUNTS`` loses, from the number of items with each count:
    r - (r + 1) * n[r + 1] / n[r] where that lies between 0 and r, else n[1] / (n[1] + 2 * n[2])."""
    plain = n[1] / (n[1] + 2 * n[2]) if n.get(1) and n.get(2) else 0.5
    losses = [0.0]
    for r in range(1, GT_COUNTS + 1):
        loss = r - (r + 1) * n.get(r + 1, 0) / n[r] if n.get(r) else plain
        losses.append(loss if 0 < loss < r else plain)
    return np.array(losses)


@dataclass(frozen=True)
class Singles:
    """Counts and probabilities of single words by their numbers, in steps of equal count:
    the words below ``ends[i]`` and not below the step before have ``counts[i]``. Pairs are
    dealt to buckets for about ``bucket_tokens`` training tokens each."""

    ends: np.ndarray
    counts: np.ndarray
    tokens: int
    bucket_tokens: int

    @property
    def vocabulary(self) -> int:
        return int(self.ends[-1]) if len(self.ends) else 0

    @property
    def p(self) -> np.ndarray:
        """Probability of a word of each step, then that of the stand-in for unknown words."""
        sizes = np.diff(self.ends, prepend=0)
        lost = _losses(dict(zip(self.counts.tolist(), sizes.tolist())))[np.minimum(self.counts, GT_COUNTS)]
        seen = (self.counts - lost) / max(self.tokens, 1)
        return np.append(seen, (sizes * lost).sum() / self.tokens if self.tokens else 1.0)

    def step(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, words, "right")

    @property
    def buckets(self) -> int:
        return -(-self.tokens // self.bucket_tokens) or 1

    def bucket(self, keys: np.ndarray) -> np.ndarray:
        """Where pairs are kept: by context, or by the whole pair if the context is frequent."""
        context = keys >> _WORD_BITS
        mixed = np.where(self.is_frequent(context), keys, context) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> _WORD_BITS) % np.uint64(self.buckets)).astype(np.int64)

    def is_frequent(self, context: np.ndarray) -> np.ndarray:
        """Contexts with more pairs than a bucket should hold, fewer than there are buckets, and
        the start of a text."""
        steps = int((self.counts > self.bucket_tokens).sum())
        return (context < (self.ends[steps - 1] if steps else 0)) | (context == START_ID)


@dataclass(frozen=True)
class KatzModel:
    """``words`` (word, id), ``pairs`` (bucket, keys, counts: one row of sorted arrays a bucket),
    the single words' steps, what pair counts lose, and the frequent contexts with their weights."""

    words: DataFrame
    pairs: DataFrame
    singles: Singles
    losses: np.ndarray
    frequent: np.ndarray  # rows of context, count, log10 weight; sorted

    @property
    def tokens(self) -> int:
        return self.singles.tokens


def _cut_blocks(batches: Iterator[pa.RecordBatch], block_tokens: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, words = batch.column("doc_id"), batch.column("words")
        learn = batch.column("learn").to_numpy(zero_copy_only=False)
        offsets, hashes = words.offsets.to_numpy(), words.values.to_numpy()
        firsts = np.flatnonzero(np.diff((offsets[:-1] - offsets[0]) // block_tokens, prepend=-1))
        for first, last in zip(firsts, [*firsts[1:], len(ids)]):
            distinct, places = np.unique(hashes[offsets[first]:offsets[last]], return_inverse=True)
            part = pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), ids.slice(first, last - first))
            yield pa.RecordBatch.from_arrays(
                [part, *(pa.array([_pack(a)], pa.binary()) for a in (
                    np.diff(offsets[first:last + 1]), learn[first:last], distinct, places.astype(np.uint32)))],
                ["doc_ids", "sizes", "learn", "words", "places"])


def text_blocks(docs: DataFrame, path: str, learn: Column | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks of documents, stored at ``path``: their ids, sizes in tokens, whether to ``learn``
    from them (by default all), different words (64-bit hashes) and the place of each token's
    word among those."""
    words = F.array_append(split_words(lower_ascii(F.col("text"))), F.lit(END))
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    hashed = docs.select("doc_id", learn.alias("learn"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    blocks = hashed.mapInArrow(
        lambda batches: _cut_blocks(batches, block_tokens),
        f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, "
        "sizes binary, learn binary, words binary, places binary")
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "katz-blocks", path)


def _learned(row: dict) -> np.ndarray:
    """Whether each token of a block is to be learned from."""
    return np.repeat(_unpack(row["learn"], np.bool_), _unpack(row["sizes"], np.int32))


def _block_words(batches):
    for batch in batches:
        for row in batch.to_pylist():
            words = _unpack(row["words"], np.int64)
            counts = np.bincount(_unpack(row["places"], np.uint32)[_learned(row)], minlength=len(words))
            yield pa.RecordBatch.from_pydict({"block": np.full(len(words), row["block"]), "word": words,
                                              "place": np.arange(len(words)), "count": counts})


def block_words(blocks: DataFrame) -> DataFrame:
    """Each different word of each block, with the number of times it is learned from there."""
    return blocks.drop("doc_ids").mapInArrow(_block_words, "block long, word long, place long, count long")


def numbered_tokens(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Blocks with the number of every token's word in ``words``."""
    def number(block: pa.Table, found: pa.Table) -> pa.Table:
        distinct = np.full(len(_unpack(block["words"][0].as_py(), np.int64)), UNKNOWN_ID, np.uint32)
        distinct[found["place"].to_numpy()] = found["id"].to_numpy()
        tokens = distinct[_unpack(block["places"][0].as_py(), np.uint32)]
        return block.select(["block", "doc_ids", "sizes", "learn"]).append_column("tokens", pa.array([_pack(tokens)], pa.binary()))

    found = block_words(blocks).join(words, "word").select("block", "place", "id")
    schema = f"block long, doc_ids {blocks.schema['doc_ids'].dataType.simpleString()}, sizes binary, learn binary, tokens binary"
    numbered = blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(number, schema)
    return stored(numbered, "katz-tokens")


def _pair_keys(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's pairs, context in the upper half, with its tokens and document sizes."""
    tokens, sizes = _unpack(row["tokens"], np.uint32), _unpack(row["sizes"], np.int32)
    contexts = np.roll(tokens, 1).astype(np.uint64)
    contexts[np.cumsum(sizes) - sizes] = START_ID
    return contexts << _WORD_BITS | tokens, tokens, sizes


def _by_bucket(tokens: DataFrame, singles: Singles, counted: bool) -> DataFrame:
    """Each block's different pairs, one row for each bucket: all of them, or with their counts
    those that are learned from."""
    def spread(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys = _pair_keys(row)[0]
                keys, counts = np.unique(keys[_learned(row)] if counted else keys, return_counts=True)
                buckets = singles.bucket(keys)
                parts = [(b, buckets == b) for b in np.unique(buckets)]
                columns = {"bucket": pa.array([b for b, _ in parts], pa.int64()),
                           "block": pa.array([row["block"]] * len(parts), pa.int64()),
                           "keys": pa.array([_pack_sorted(keys[at]) for _, at in parts], pa.binary())}
                if counted:
                    columns["counts"] = pa.array([_pack(counts[at]) for _, at in parts], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return tokens.drop("doc_ids").mapInArrow(
        spread, "bucket long, block long, keys binary" + (", counts binary" if counted else ""))


def _merge_pairs(rows: pa.Table) -> pa.Table:
    keys = np.concatenate([_unpack_sorted(k) for k in rows["keys"].to_pylist()])
    counts = np.concatenate([_unpack(c, np.int64) for c in rows["counts"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.add.reduceat(counts, firsts)
    return pa.table({"bucket": rows["bucket"][:1], "keys": pa.array([_pack_sorted(keys[firsts])], pa.binary()),
                     "counts": pa.array([_pack(counts)], pa.binary()),
                     "n": pa.array([np.bincount(counts[counts <= GT_COUNTS + 1], minlength=GT_COUNTS + 2).tolist()], pa.list_(pa.int64()))})


def _context_sums(keys, counts, singles: Singles, losses) -> tuple[np.ndarray, ...]:
    """Per context: where its pairs start, their count, what they give up and the single-word
    probability of their words."""
    firsts = np.flatnonzero(np.diff(keys >> _WORD_BITS, prepend=np.uint64(UNKNOWN_ID)))
    given_up, single = losses[np.minimum(counts, GT_COUNTS)], singles.p[singles.step(keys & np.uint64(UNKNOWN_ID))]
    return firsts, *(np.add.reduceat(a, firsts) for a in (counts, given_up, single))


def _log_weight(count, given_up, seen, unknown: float):
    return np.log10(given_up / count / np.maximum(1 - seen, unknown))


def _frequent_contexts(pairs: DataFrame, singles: Singles, losses: np.ndarray) -> np.ndarray:
    """Count and backoff weight of the contexts whose pairs lie in several buckets."""
    def sums(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = _unpack_sorted(row["keys"]), _unpack(row["counts"], np.int64)
                at = singles.is_frequent(keys >> _WORD_BITS)
                if at.any():
                    firsts, *found = _context_sums(keys[at], counts[at], singles, losses)
                    yield pa.RecordBatch.from_pydict(dict(zip(
                        ("context", "count", "given_up", "seen"), ((keys[at][firsts] >> _WORD_BITS).astype(np.int64), *found))))

    found = pairs.select("keys", "counts").mapInArrow(sums, "context long, count long, given_up double, seen double")
    rows = found.groupBy("context").agg(F.sum("count"), F.sum("given_up"), F.sum("seen")).orderBy("context").collect()
    if not rows:
        return np.zeros((3, 0))
    context, count, given_up, seen = np.array(rows, dtype=float).T
    return np.stack([context, count, _log_weight(count, given_up, seen, singles.p[-1])])


def _number_words(counts: DataFrame, bucket_tokens: int) -> tuple[DataFrame, Singles]:
    """Words numbered by falling count, without gaps, and the steps of their counts."""
    ranked = stored(counts.orderBy(F.desc("count"), "word").withColumn("rank", F.monotonically_increasing_id()), "katz-words")
    part = F.shiftright("rank", 33)
    sizes = {r.part: r.n for r in ranked.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before = np.cumsum([0] + [sizes.get(p, 0) for p in range(max(sizes, default=-1) + 1)]).tolist()
    if before[-1] >= START_ID:
        raise ValueError(f"{before[-1]} different words; word numbers have 32 bits")
    number = F.get(F.array(*map(F.lit, before)).cast("array<long>"), part.cast("int")) + F.col("rank").bitwiseAND(2**33 - 1)
    steps = ranked.groupBy("count").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("count")).collect()
    each, words = (np.array([r[i] for r in steps], np.int64) for i in (0, 1))
    return ranked.select("word", number.alias("id")), Singles(np.cumsum(words), each, int((each * words).sum()), bucket_tokens)


def _train(blocks: DataFrame, bucket_tokens: int) -> tuple[KatzModel, DataFrame]:
    """The model, and the numbered tokens of all blocks."""
    counts = block_words(blocks).groupBy("word").agg(F.sum("count").alias("count")).filter("count > 0")
    words, singles = _number_words(counts, bucket_tokens)
    tokens = numbered_tokens(blocks, words)
    pairs = stored(_by_bucket(tokens, singles, counted=True).groupBy("bucket").applyInArrow(
        _merge_pairs, "bucket long, keys binary, counts binary, n array<long>"), "katz-pairs")
    sums = pairs.agg(*[F.sum(F.get("n", F.lit(r))) for r in range(1, GT_COUNTS + 2)]).first()
    losses = _losses({r: n or 0 for r, n in enumerate(sums, 1)})
    return KatzModel(words, pairs.drop("n"), singles, losses, _frequent_contexts(pairs, singles, losses)), tokens


def train(docs: DataFrame, bucket_tokens: int = BUCKET_TOKENS) -> KatzModel:
    """Fit the model on doc_id and text of all ``docs`` and store its tables."""
    with short_lived_folder(docs.sparkSession, "katz-blocks") as path:
        return _train(text_blocks(docs, path), bucket_tokens)[0]


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score (single words, one added to each count) and score
    (log10 probability of the text) of every row."""
    with short_lived_folder(docs.sparkSession, "katz-blocks") as path:
        return _score(numbered_tokens(text_blocks(docs, path), model.words), model)


def train_and_score(docs: DataFrame, learn: Column) -> tuple[KatzModel, DataFrame]:
    """The model of the documents to ``learn`` from and the scores of all ``docs``, whose texts
    are cut into words only once."""
    with short_lived_folder(docs.sparkSession, "katz-blocks") as path:
        model, tokens = _train(text_blocks(docs, path, learn), BUCKET_TOKENS)
    return model, _score(tokens, model)


def _log_weights(context: np.ndarray, keys: np.ndarray, counts: np.ndarray, singles: Singles, losses: np.ndarray,
                 frequent: np.ndarray) -> np.ndarray:
    """log10 backoff weight of each context, from a bucket's pairs; 0 for one never seen."""
    contexts, _, weights = frequent
    at = np.isin(keys >> _WORD_BITS, context) & ~singles.is_frequent(keys >> _WORD_BITS)
    if at.any():
        firsts, *sums = _context_sums(keys[at], counts[at], singles, losses)
        contexts = np.append(contexts, keys[at][firsts] >> _WORD_BITS)
        weights = np.append(weights, _log_weight(*sums, singles.p[-1]))
    if not len(contexts):
        return np.zeros(len(context))
    order = np.argsort(contexts)
    place = order[np.minimum(np.searchsorted(contexts, context, sorter=order), len(order) - 1)]
    return np.where(contexts[place] == context, weights[place], 0.0)


def _score(tokens: DataFrame, model: KatzModel) -> DataFrame:
    singles, losses, frequent = model.singles, model.losses, model.frequent

    def answer(asked: pa.Table, kept: pa.Table) -> pa.Table:
        keys, counts = np.zeros(1, np.uint64), np.zeros(1, np.int64)  # no pair has the key 0 and the count 0
        if len(kept):
            keys, counts = _unpack_sorted(kept["keys"][0].as_py()), _unpack(kept["counts"][0].as_py(), np.int64)
        found, new = [], []
        for row in asked["keys"]:
            pairs = _unpack_sorted(row.as_py())
            at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
            found.append(np.where(keys[at] == pairs, counts[at], 0))
            new.append(pairs[found[-1] == 0] >> _WORD_BITS)
        weights = np.zeros(0)
        if new:
            weights = _log_weights(np.concatenate(new), keys[counts > 0], counts[counts > 0], singles, losses, frequent)
        parts = np.split(weights, np.cumsum([len(n) for n in new])[:-1])
        return asked.select(["block", "bucket"]).append_column(
            "counts", pa.array([_pack(f) for f in found], pa.binary())).append_column(
            "weights", pa.array([_pack(w) for w, _ in zip(parts, new)], pa.binary()))

    def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys, words, sizes = _pair_keys({name: block[name][0].as_py() for name in ("tokens", "sizes")})
        distinct, places = np.unique(keys, return_inverse=True)
        buckets, r, weights = singles.bucket(distinct), np.zeros(len(distinct), np.int64), np.zeros(len(distinct))
        for row in answers.to_pylist():
            at = np.flatnonzero(buckets == row["bucket"])
            r[at] = _unpack(row["counts"], np.int64)
            weights[at[r[at] == 0]] = _unpack(row["weights"], np.float64)
        # A context is followed by something as often as it occurs; the start, once a text.
        counts, context = np.append(singles.counts, 0), distinct >> _WORD_BITS
        total = np.where(context == START_ID, frequent[1][frequent[0] == START_ID].sum(), counts[singles.step(context)])
        logs = weights + np.log10(singles.p)[singles.step(distinct & np.uint64(UNKNOWN_ID))]
        seen = r > 0
        logs[seen] = np.log10((r[seen] - losses[np.minimum(r[seen], GT_COUNTS)]) / total[seen])
        counts = counts[singles.step(words)]
        base = np.log10((counts + 1) / (singles.tokens + singles.vocabulary + 1))
        firsts = np.cumsum(sizes) - sizes
        return pa.table({"doc_id": block["doc_ids"].combine_chunks().flatten(), "n_tokens": sizes.astype(np.int64),
                         "n_known": np.add.reduceat((counts > 0).astype(np.int64), firsts),
                         "base_score": np.add.reduceat(base, firsts), "score": np.add.reduceat(logs[places], firsts)})

    answers = _by_bucket(tokens, singles, counted=False).groupBy("bucket").cogroup(model.pairs.groupBy("bucket")).applyInArrow(
        answer, "block long, bucket long, counts binary, weights binary")
    id_type = tokens.schema["doc_ids"].dataType.elementType.simpleString()
    return tokens.drop("learn").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")
