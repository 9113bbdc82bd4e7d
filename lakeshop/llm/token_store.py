"""Token files: documents as token ids, compressed one by one with a shared dictionary.

``write_tokens`` encodes documents in order of doc_id and writes, through Spark's Parquet
writer (so a retried task leaves no partial file, and any store that Spark writes to will do):

* ``dictionary``: one row (hash, dictionary, id_bytes), a zstandard dictionary trained on the
  serialized ids of short documents, which gain the most from it;
* ``shards``: rows of about ``SHARD_BYTES``: ``frames`` holds one zstandard frame per document,
  back to back; ``doc_ids``, ``n_tokens`` and ``offsets`` say what lies where; ``part`` and
  ``before`` (ids in front of the row in its part) give each document's place in the whole.

``read_tokens`` gives every document with its ids, ``read_document`` decompresses one.

* null or empty text: only the end id; null doc_id: comes first;
* repeated rows: written as often as they occur;
* a very long text is a frame of its own row.
"""

from __future__ import annotations

import hashlib
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshop.llm.columns import small_side

SHARD_BYTES = 4_000_000
CACHE_WORDS, CACHE_CHARS = 400_000, 48
# Longer runs of punctuation stay with their word; that only makes for more different words.
LONGEST_ENDING = 8
LAST_LATIN = "\u024f"
PROBES = ["word", "\u00e9lan", "stra\u00dfe", "q"]
# Byte-level vocabularies spell printable bytes as themselves, the others as letters from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
PUNCTUATION, LETTER = 1, 2
BYTE_KINDS = np.array([PUNCTUATION if chr(b) in string.punctuation else LETTER if b < 128 and chr(b).isalnum() else 0
                       for b in range(256)], np.uint8)
DICTIONARY_BYTES = 32_768
# The dictionary is fitted on so many documents of at most so many characters.
SAMPLE_DOCS, SAMPLE_CHARS = 500, 4_096

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts as bytes of ids, remembering the ids of words.

    The tokenizer must never join characters across ASCII white space, nor a letter or digit
    with the punctuation after it, and must ignore the case of A-Z, as is so for lower-case
    vocabularies with word ends. A text's ids are then those of its words in a row. Texts are cut
    and put together as arrays; only their distinct words are handled one by one.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        last_id = max(self.tokenizer.get_vocab().values(), default=0)
        self.id_bytes = 2 if last_id < 1 << 16 else 4
        self.written = [i.to_bytes(self.id_bytes, "little") for i in range(last_id + 1)]
        self.known: dict[str, bytes] = {}
        # Lower-case words of letters can go straight to the model, if it spells bytes as these do.
        self.direct = False
        self.direct = self._ids(PROBES) == {w: self._model_ids(w) for w in PROBES}

    def encode(self, texts: list[bytes], end_id: int) -> list[bytes]:
        """The ids of every text, each text with the end id behind it."""
        words, codes, text_of = _distinct_words(texts)
        new = [w for w in words if w not in self.known]
        self.known.update(self._ids(new))
        runs = [self.known[w] for w in words]
        room = CACHE_WORDS - len(self.known) + len(new)
        for i, word in enumerate(new):  # long words and those beyond the memory's size are forgotten
            if i >= room or len(word) > CACHE_CHARS:
                del self.known[word]

        sizes = np.fromiter(map(len, runs), np.int64, len(runs)) // self.id_bytes
        ids = np.frombuffer(b"".join(runs), f"<u{self.id_bytes}")
        # Each word of the texts copies the run of its distinct word.
        size, first = sizes[codes], (np.cumsum(sizes) - sizes)[codes]
        ends = np.cumsum(size)
        ids = ids[np.repeat(first - ends + size, size) + np.arange(size.sum())]
        borders = np.concatenate(([0], np.cumsum(np.bincount(text_of, size, len(texts))))).astype(np.int64).tolist()
        data, end, width = ids.tobytes(), np.array([end_id], f"<u{self.id_bytes}").tobytes(), self.id_bytes
        return [data[a * width:b * width] + end for a, b in zip(borders, borders[1:])]

    def _model_ids(self, word: str) -> bytes:
        spelt = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return b"".join([self.written[t.id] for t in self.tokenizer.model.tokenize(spelt)])

    def _ids(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word, as the tokenizer gives them."""
        found, others = {}, words
        if self.direct:
            others = []
            for word in words:
                if word.isalpha() and word.islower() and (word.isascii() or max(word) <= LAST_LATIN):
                    found[word] = self._model_ids(word)
                else:
                    others.append(word)
        coded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        found.update((w, np.array(c.ids, f"<u{self.id_bytes}").tobytes()) for w, c in zip(others, coded))
        return found


def _distinct_words(texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of the texts; for every word in them, its place among these and its text.

    Words are cut before the punctuation they end in, and those in ASCII are put in lower case, but
    for words with a ``|``, which special tokens are made of.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    white = (data == 32) | (data - np.uint8(9) < 5)  # unsigned: 9 to 13
    heads = ~white & np.concatenate(([True], white[:-1]))
    text_of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), np.flatnonzero(heads), side="right")
    data, heads = data[~white], heads[~white]
    starts = np.flatnonzero(heads)
    if not len(starts):
        return [], np.empty(0, np.int64), text_of
    ends = np.append(starts[1:], len(data))

    kind = BYTE_KINDS[data]
    barred = np.logical_or.reduceat(data == ord("|"), starts)
    last = ends - 1
    for _ in range(LONGEST_ENDING):
        at_end = np.flatnonzero((kind[last] == PUNCTUATION) & (last > starts))
        if not len(at_end):
            break
        last[at_end] -= 1
    # Two bytes from C3 to C8 on are a Latin letter, but for the signs of multiplication and division.
    lead, byte = data[last - 1], data[last]
    latin = (byte > 127) & (lead >= 0xC3) & (lead <= 0xC8) & ~((lead == 0xC3) & ((byte == 0x97) | (byte == 0xB7)))
    cut = ~barred & (last < ends - 1) & ((kind[last] == LETTER) | latin)
    ascii_only = np.ones(len(starts), bool) if data.max() < 128 else ~np.logical_or.reduceat(data > 127, starts)
    data = np.where((data - np.uint8(65) < 26) & np.repeat(ascii_only & ~barred, ends - starts), data | 32, data)
    heads[last[cut] + 1] = True
    text_of = np.repeat(text_of, 1 + cut)
    offsets = np.append(np.flatnonzero(heads), len(data))
    words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
    return words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy(), text_of


def encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that tasks share its memory of words."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int) -> bytes:
    """A zstandard dictionary from a fixed draw of short documents."""
    short = docs.filter(F.length("text").between(1, SAMPLE_CHARS))
    sample = [r.text.encode() for r in short.orderBy(F.xxhash64("doc_id", "text"), "text").limit(SAMPLE_DOCS).select("text").collect()]
    ids = encoder(tokenizer_path).encode(sample, end_id)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:  # too few or too short samples: their bytes serve as they are
        return b"".join(ids)[-DICTIONARY_BYTES:]


def _pieces(batches: Iterator[pa.RecordBatch], limit: int = 4_000_000) -> Iterator[tuple[list, list]]:
    """Ids and texts of documents, in groups of limited size."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc.as_py())
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            size += len(texts[-1])
            if size >= limit:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Write the token files of ``docs`` to the new folder ``path``."""
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    dictionary = train_dictionary(docs, tokenizer_path, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, before = TaskContext.get().partitionId(), 0

        def shard(rows: list[tuple]) -> pa.RecordBatch:
            frames = [f for *_, f in rows]
            offsets = np.cumsum([0, *map(len, frames)])
            return pa.RecordBatch.from_pydict({
                "part": [part], "before": [before], "dictionary": [digest], "doc_ids": [[r[0] for r in rows]],
                "n_tokens": [[r[1] for r in rows]], "offsets": [offsets.tolist()], "frames": [b"".join(frames)]}, schema)

        rows, size = [], 0
        for ids, texts in _pieces(batches):
            for doc, data in zip(ids, words.encode(texts, end_id)):
                rows.append((doc, len(data) // words.id_bytes, pack.compress(data)))
                size += len(data)
                if size >= SHARD_BYTES:
                    yield shard(rows)
                    before += size // words.id_bytes
                    rows, size = [], 0
        if rows:
            yield shard(rows)

    many = pa.list_(pa.int64())
    schema = pa.schema({"part": pa.int32(), "before": pa.int64(), "dictionary": pa.string(), "doc_ids": many,
                        "n_tokens": many, "offsets": many, "frames": pa.binary()})
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(encode, "part int, before long, dictionary string, doc_ids array<long>, "
                                        "n_tokens array<long>, offsets array<long>, frames binary")
    shards.write.option("compression", "uncompressed").parquet(f"{path}/shards")
    row = [(digest, bytearray(dictionary), encoder(tokenizer_path).id_bytes)]
    spark.createDataFrame(row, "hash string, dictionary binary, id_bytes int").coalesce(1).write.parquet(f"{path}/dictionary")


def _unpacker(spark: SparkSession, path: str) -> tuple[str, bytes, int]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(row.dictionary).hexdigest() != row.hash:
        raise ValueError(f"the dictionary in {path} doesn't have its hash")
    return row.hash, bytes(row.dictionary), row.id_bytes


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens, ids_crc32 (of the ids as 32-bit
    little-endian numbers) and, unless left out, the ids themselves."""
    digest, dictionary, id_bytes = _unpacker(spark, path)
    shards = spark.read.parquet(f"{path}/shards")
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    sums = shards.groupBy("part").agg(F.sum(total).alias("ids")).checkpoint()
    # One row per written part, that is per task of the writing job.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("in_front")).checkpoint()
    placed = shards.join(small_side(starts), "part").select(
        (F.col("in_front") + F.col("before")).alias("start"), "dictionary", "doc_ids", "n_tokens", "offsets", "frames")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                start, made_with, docs, counts, offsets, frames = (c[row].as_py() for c in batch.columns)
                if made_with != digest:
                    raise ValueError(f"a shard was written with dictionary {made_with}, not {digest}")
                ids = [np.frombuffer(unpack.decompress(frames[a:b]), f"<u{id_bytes}").astype("<u4")
                       for a, b in zip(offsets, offsets[1:])]
                out = {"doc_id": pa.array(docs, pa.int64()), "start": pa.array(start + np.cumsum([0, *counts[:-1]])),
                       "n_tokens": pa.array(counts, pa.int64()), "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64())}
                if with_ids:
                    out["ids"] = pa.array([x.view("<i4") for x in ids], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(out)

    columns = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return placed.mapInArrow(decode, columns)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, from its frame alone; None if there is no such document."""
    _, dictionary, id_bytes = _unpacker(spark, path)
    at = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    begin, end = F.element_at("offsets", at), F.element_at("offsets", at + 1)
    row = (spark.read.parquet(f"{path}/shards").filter(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
           .select(F.substring("frames", (begin + 1).cast("int"), (end - begin).cast("int")).alias("frame")).first())
    if row is None:
        return None
    frame = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress(bytes(row.frame))
    return np.frombuffer(frame, f"<u{id_bytes}").tolist()
