"""Near duplicates by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint holds, for each of 64 bits, whether over half of a text's word
shingles have the bit set in their hash. Texts whose fingerprints differ in
at most ``max_distance`` bits belong together, directly or through others.

Finding the links: fingerprints are cut into ``max_distance + 2`` blocks; two
that link agree in two blocks at least, so each is dealt out once per pair of
blocks and compared with those that share it. Such a group is sorted by Gray
rank, which puts similar bit patterns side by side, and covered by a tree:
an upper node keeps the bits that all below it share. Two nodes whose shared
bits already differ too much are dropped with everything below them, and so
are nodes that earlier links have joined into one component. A group of many
near copies therefore yields one link per member, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import connected_components
from ledgerline.llm.documents import checkpointed, field, id_key, pick_rows, read_documents

BITS = 64
_SEED = 42
_FANOUT = 8
#: Node pairs that are expanded at once: bounds the memory of a comparison.
_CHUNK = 1 << 15
#: Fingerprints that are gathered before complete groups are compared.
_ROWS = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) text; zero if it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], _SEED) for a, b in zip(starts, ends[width - 1 :].tolist())], np.uint64
    )
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, print) per row of ``docs``; the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))], schema.names
            )

    schema = T.StructType([field(docs, "doc_id")]).add("text_hash", "long").add("print", "long")
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(compute, schema)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each pattern in the Gray code, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unites the components of linked positions; a label is a position of its component."""
    while True:
        one, two = labels[a], labels[b]
        apart = one != two
        if not apart.any():
            return
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(labels, np.maximum(one, two), np.minimum(one, two))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels[:] = further


class GrayIndex:
    """Tree over fingerprints in Gray order, one root for each group of equal ``keys``."""

    def __init__(self, keys: np.ndarray, prints: np.ndarray):
        order = np.lexsort((gray_rank(prints), keys))
        self.prints, keys = prints[order], keys[order]
        self.keys = keys
        n = len(keys)
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        place = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
        #: Per level: where each node's fingerprints and children begin, the bits set in all and in any.
        self.starts, self.children = [np.arange(n + 1)], [np.empty(0, np.int64)]
        self.every, self.some = [self.prints], [self.prints]
        width = 1
        while width <= place.max():
            width *= _FANOUT
            starts = np.flatnonzero(place % width == 0)
            begin = np.searchsorted(self.starts[-1], starts)
            self.children.append(np.append(begin, len(self.every[-1])))
            self.starts.append(np.append(starts, n))
            self.every.append(np.bitwise_and.reduceat(self.every[-1], begin))
            self.some.append(np.bitwise_or.reduceat(self.some[-1], begin))

    def _apart(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bits in which everything under ``a`` differs from everything under ``b``."""
        every, some = self.every[level], self.some[level]
        return np.bitwise_count((every[a] & ~some[b]) | (every[b] & ~some[a]))

    def components(self, max_distance: int) -> np.ndarray:
        """For each fingerprint (in index order) the position that stands for its component."""
        labels = np.arange(len(self.prints))
        a = labels[:-1][self.keys[1:] == self.keys[:-1]]
        near = np.bitwise_count(self.prints[a] ^ self.prints[a + 1]) <= max_distance
        _join(labels, a[near], a[near] + 1)
        top = len(self.every) - 1
        roots = np.arange(len(self.every[top]))
        work = [(top, roots, roots)]
        whole = self._whole(labels)
        while work:
            level, a, b = work.pop()
            if len(a) > _CHUNK:
                work += [(level, a[i : i + _CHUNK], b[i : i + _CHUNK]) for i in range(0, len(a), _CHUNK)]
                continue
            joined = (whole[level][a] >= 0) & (whole[level][a] == whole[level][b])
            a, b = a[~joined], b[~joined]
            if level == 0:
                _join(labels, a, b)
                whole = self._whole(labels) if len(a) else whole
                continue
            below = self.children[level]
            found = []
            for i in range(_FANOUT):
                for j in range(_FANOUT):
                    x, y = below[a] + i, below[b] + j
                    real = (x < below[a + 1]) & (y < below[b + 1]) & ((a != b) | (x <= y))
                    x, y = x[real], y[real]
                    if level == 1:
                        x, y = x[x != y], y[x != y]
                    close = self._apart(level - 1, x, y) <= max_distance
                    found.append((x[close], y[close]))
            work.append((level - 1, np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])))
        return labels

    def _whole(self, labels: np.ndarray) -> list[np.ndarray]:
        """Per level and node: the component if all its fingerprints share one, else -1."""
        result = []
        for starts in self.starts:
            low, high = np.minimum.reduceat(labels, starts[:-1]), np.maximum.reduceat(labels, starts[:-1])
            result.append(np.where(low == high, low, -1))
        return result


def _link_groups(max_distance: int):
    """Links within each group of equal keys: every fingerprint to the one that stands for its component."""

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        same = keys[1:] == keys[:-1]
        shared = np.concatenate(([False], same)) | np.concatenate((same, [False]))
        a = b = np.empty(0, np.uint64)
        if shared.any():
            index = GrayIndex(keys[shared], prints[shared])
            labels = index.components(max_distance)
            moved = labels != np.arange(len(labels))
            a, b = index.prints[moved], index.prints[labels[moved]]
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0
        for batch in batches:
            held.append((batch.column("key").to_numpy(), batch.column("print").to_numpy().view(np.uint64)))
            rows += batch.num_rows
            if rows >= _ROWS:
                keys, prints = (np.concatenate(x) for x in zip(*held))
                whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
                if whole:
                    yield links(keys[:whole], prints[:whole])
                held, rows = [(keys[whole:], prints[whole:])], 0
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return compare


def _block_keys(value: Column, max_distance: int) -> Column:
    """A key for each pair of blocks: the pair's number and the bits of both."""
    blocks = max_distance + 2
    cuts = [BITS * i // blocks for i in range(blocks + 1)]

    def bits(i: int) -> Column:
        return F.shiftrightunsigned(value, cuts[i]).bitwiseAND(F.lit((1 << (cuts[i + 1] - cuts[i])) - 1))

    return F.array(*[
        F.xxhash64(F.lit(n), bits(i), bits(j)) for n, (i, j) in enumerate(combinations(range(blocks), 2))
    ])


def link_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """(node, component) for distinct fingerprints within ``max_distance`` bits of each other,
    directly or through others; fingerprints that link to none have no row."""
    dealt = (
        prints.select("print", F.explode(_block_keys(F.col("print"), max_distance)).alias("key"))
        .repartition("key").sortWithinPartitions("key")
    )
    return connected_components(dealt.mapInArrow(_link_groups(max_distance), "a long, b long"))


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, print, its component and the smallest doc_id there."""
    rows = checkpointed(with_fingerprints(docs, shingle_words))
    firsts = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    linked = link_fingerprints(firsts.select("print"), max_distance)
    grouped = firsts.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    verdicts = checkpointed(grouped.join(named, "component").select("print", "component", "component_id"))
    return rows.join(verdicts, "print")


def find_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (hex) and component_id, the smallest
    doc_id of all documents that can be reached over linked fingerprints.

    A text without words (null or empty too) has fingerprint zero and links like
    any other. A null doc_id never names a component that has another.
    """
    return _grouped(docs, shingle_words, max_distance).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with its own columns.

    Of rows that repeat that id, one stays.
    """
    rows = _grouped(docs, shingle_words, max_distance)
    first = F.min("text_hash").alias("_text")
    kept = (
        rows.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("component", id_key(F.col("doc_id")).alias("_id")).agg(first)
    )
    return pick_rows(docs, kept, _id=id_key(F.col("doc_id")), _text=F.xxhash64("text"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, three-word shingles, three bits."""
    return find_near_duplicates(read_documents(spark, folder))
