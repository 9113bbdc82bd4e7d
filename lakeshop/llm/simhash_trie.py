"""Near-duplicate documents by SimHash and a self-join of the fingerprints' binary trie.

Documents with the same fingerprint are one node from the start, so a group of copies of
any size costs one fingerprint. Three differing bits or fewer leave one of four 16-bit parts
untouched: for each part, the fingerprints that agree in it form a subtree of the trie that
starts with that part, and the subtrees are dealt over the cluster. Inside a subtree, pairs of trie nodes are walked down together, adding up differing
bits; a pair is dropped as soon as it has more than the allowed number. A subtree with very
many fingerprints is cut into cells, and every pair of cells is walked in a task of its own.

A task returns a spanning forest of the links that it found, never all pairs; connected
components of those edges give the groups.

* null or blank text: fingerprint 0, linked like any other;
* null doc_id: never a group's name unless the whole group has none;
* repeated rows: same fingerprint, same group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.columns import numbered
from lakeshop.operators.graph import connected_components
from lakeshop.session import shared_dir

PARTS, PART_BITS = 4, 16
CELL_ROWS = 20_000
BATCH_ROWS = 200_000
LEAF_PAIRS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash: a bit is set if more than half of the shingles' hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z, only ASCII space
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i:i + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                 row_id: str | None = None) -> DataFrame:
    """doc_id and fingerprint (bigint, the 64 bits as a signed number), one row per document;
    also row_id if that column is named."""
    ids = {"doc_id": doc_id} | ({"row_id": row_id} if row_id else {})

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(len(ids))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))], [*ids, "fingerprint"])

    return docs.select(*[F.col(c).cast("long").alias(k) for k, c in ids.items()], F.col(text).alias("text")).mapInArrow(
        apply, ", ".join(f"{k} long" for k in [*ids, "fingerprint"]))


def _roots(parent: np.ndarray, i: np.ndarray) -> np.ndarray:
    while True:
        up = parent[i]
        if np.array_equal(up, i):
            return i
        i = up


def _link(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union of a[k] and b[k] for all k; parents always have the smaller index."""
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
        parent[a] = b


def trie_links(codes: np.ndarray, shared_bits: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the links among sorted distinct ``codes`` (uint64).

    Only codes that agree in their first ``shared_bits`` bits are compared. A trie node is a
    range of the sorted codes. Returns the two ends of each edge.
    """
    n = len(codes)
    parent = np.arange(n)
    heads = codes >> np.uint64(64 - shared_bits)
    low = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]]) if n else np.zeros(0, np.int64)
    high = np.r_[low[1:], n] if n else low
    stack = [(shared_bits, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while stack:
        depth, pairs = stack.pop()
        small = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= LEAF_PAIRS
        if depth == 64:
            small[:] = True
        a, a_end, b, b_end, _ = pairs[:, small]
        width = b_end - b
        count = (a_end - a) * width
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        width = np.repeat(width, count)
        i, j = np.repeat(a, count) + at // np.maximum(width, 1), np.repeat(b, count) + at % np.maximum(width, 1)
        near = (i < j) & (np.bitwise_count(codes[i] ^ codes[j]) <= distance)
        _link(parent, i[near], j[near])
        a, a_end, b, b_end, errors = pairs[:, ~small]
        if not len(a):
            continue
        bit = np.uint64(1) << np.uint64(63 - depth)
        above = ~((bit << np.uint64(1)) - np.uint64(1)) if depth else np.uint64(0)
        a_cut = np.searchsorted(codes, (codes[a] & above) | bit)
        b_cut = np.searchsorted(codes, (codes[b] & above) | bit)
        itself = a == b
        children = np.concatenate([
            np.stack([a, a_cut, b, b_cut, errors]), np.stack([a_cut, a_end, b_cut, b_end, errors]),
            np.stack([a, a_cut, b_cut, b_end, errors + 1]),
            np.stack([a_cut, a_end, b, b_cut, errors + 1])[:, ~itself]], axis=1)
        children = children[:, (children[4] <= distance) & (children[0] < children[1]) & (children[2] < children[3])]
        for k in range(0, children.shape[1], 500_000):
            stack.append((depth + 1, children[:, k:k + 500_000]))
    root = _roots(parent, np.arange(n))
    far = np.flatnonzero(root != np.arange(n))
    return codes[far], codes[root[far]]


def _rotate(codes: np.ndarray, part: int) -> np.ndarray:
    shift = np.uint64(part * PART_BITS % 64)
    return codes if not part else (codes << shift) | (codes >> (np.uint64(64) - shift))


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges u, v that connect distinct fingerprints with at most ``distance`` differing bits.

    ``prints`` has a column fingerprint, without repeats. ``distance`` is at most 3, as four
    parts are cut.
    """
    if distance >= PARTS:
        raise ValueError(f"distance must be below {PARTS}")
    parts = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    head = F.expr(f"(shiftrightunsigned(fingerprint, 64 - {PART_BITS} * (part + 1)) & {2 ** PART_BITS - 1})")
    keyed = parts.withColumn("head", head)
    crowded = (keyed.groupBy("part", "head").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CELL_ROWS)
               .select("part", "head", F.ceil(F.col("n") / CELL_ROWS).cast("int").alias("cells")))
    cells = F.coalesce("cells", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), cells)
    other = F.explode(F.sequence(F.lit(0), cells - 1))
    # A crowded subtree: every fingerprint goes to the pairs of its cell with each cell.
    spread = (keyed.join(crowded, ["part", "head"], "left").withColumn("own", own).withColumn("other", other)
              .select("part", "head", "fingerprint", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    dealt = spread.repartition("part", "head", "low", "high").sortWithinPartitions("part", "low", "high", "head")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            found = []
            for (part, _, _), group in rows.groupby(["part", "low", "high"], sort=False):
                codes = np.sort(_rotate(group["fingerprint"].to_numpy(np.int64).view(np.uint64), part))
                u, v = trie_links(codes, PART_BITS, distance)
                found.append(pd.DataFrame({"u": _rotate(u, (PARTS - part) % PARTS).view(np.int64),
                                           "v": _rotate(v, (PARTS - part) % PARTS).view(np.int64)}))
            return pd.concat(found) if found else pd.DataFrame({"u": [], "v": []}, dtype=np.int64)

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BATCH_ROWS:  # keep the last subtree, which may go on
                rows = pd.concat(waiting, ignore_index=True)
                keys = rows[["part", "low", "high", "head"]].to_numpy()
                whole = int(np.flatnonzero((keys != keys[-1]).any(axis=1)).max(initial=-1)) + 1
                yield links(rows[:whole])
                waiting = [rows[whole:]]
        if waiting:
            yield links(pd.concat(waiting, ignore_index=True))

    return dealt.mapInPandas(walk, "u long, v long")


def _components(prints: DataFrame, first: Column, distance: int) -> DataFrame:
    """component, fingerprint and the smallest ``first`` of every distinct fingerprint."""
    nodes = prints.groupBy("fingerprint").agg(F.min(first).alias("first")).checkpoint()
    edges = fingerprint_links(nodes.select("fingerprint"), distance).distinct().checkpoint()
    linked = edges.select(F.col("u").alias("id")).union(edges.select("v"))
    groups = connected_components(linked, edges).withColumnRenamed("id", "fingerprint")
    return nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()


def near_duplicates(docs: DataFrame, distance: int = 3, shingle_words: int = 3, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """doc_id, fingerprint and component_id (smallest doc_id of the group) of every document."""
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, doc_id, text, shingle_words).checkpoint()
    named = _components(prints, F.col("doc_id"), distance)
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = named.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, distance: int = 3, shingle_words: int = 3, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id, one
    without an id only where the whole group has none."""
    rows, row_id = numbered(docs)
    prints = fingerprints(rows, doc_id, text, shingle_words, row_id).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    firsts = _components(prints, first, distance).groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(firsts.select(F.col("first.row_id").alias(row_id)), row_id, "left_semi").select(*docs.columns)
