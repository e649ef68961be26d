"""Language-model scores by Katz backoff over sequences of up to three words.

A word's probability after the two before it comes from how often the three occur together
in the training texts, discounted by smoothed Good-Turing. The mass set free goes to words
never seen there, by their probability after one word less, with a weight that makes all
probabilities sum to one; and so on down to the single word.

The counts grow with the corpus, so no task and no broadcast holds them. Texts
are packed into blocks of some million words. A block asks for each distinct
sequence once, shortest first; the questions are dealt out by hash to buckets, each of
which holds one part of the count tables, and the answers go back to the
blocks. A very frequent word is thus one question per block, never one row per
occurrence. An answer also tells whether other blocks have the sequence. If not, no
longer one that holds it can be elsewhere either, and the block counts those by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.documents import field, in_fold, read_documents
from ledgerline.session import setting
from ledgerline.sources.storage import stored

#: Words after which a block is full, and distinct keys for each bucket of a count table.
_BLOCK_WORDS = 1 << 20
_BUCKET_KEYS = 1 << 21
#: Counts up to this one are discounted.
_DISCOUNTED = 5
#: Stand for the end of a text and for what comes before its first word.
_END, _START = (xxhash.xxh3_64_intdigest(mark) for mark in (b" end", b" start"))
#: Bits of an answer below the count: the block adds the sequence to its context's sums; other blocks
#: have it too; a held-out text has it. Texts learnt from never back off, since all their sequences are known.
_OWNED, _SHARED, _HELD_OUT = 1, 2, 4
#: Parts in which blocks are scored and their questions for weights answered, so that only one part at
#: a time is shuffled beside the stored tables.
_PARTS = 4


def discounts(kinds: np.ndarray) -> np.ndarray:
    """Good-Turing discount factor of the counts 0 to 5, from how many items have each count up to 6.

    How many items have a count r is first smoothed to a power of r, since copies in a corpus
    make some counts too frequent. Where they don't fall fast enough for any discount (in
    corpora of a few texts), half a count is taken off.
    """
    r = np.arange(1, _DISCOUNTED + 1)
    known = np.flatnonzero(kinds[1 : _DISCOUNTED + 2]) + 1
    slope = 0.0
    if len(known) > 1:
        before = np.append(0, known[:-1])
        after = np.append(known[1:], 2 * known[-1] - before[-1])
        slope = np.polyfit(np.log(known), np.log(2 * kinds[known] / (after - before)), 1)[0]
    if slope >= -1:
        return np.append(1.0, 1 - 0.5 / r)
    rest = (_DISCOUNTED + 1.0) ** (slope + 1)
    return np.append(1.0, ((1 + 1 / r) ** (slope + 1) - rest) / (1 - rest))


def _squeeze(values: np.ndarray) -> bytes:
    """``values`` in few bytes: their lowest bytes first, then the next ones, which are mostly zero."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _expand(data: bytes, kind: type) -> np.ndarray:
    count, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], count * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


def _short_keys(keys: np.ndarray) -> bytes:
    """The lower 48 bits of each key: a bucket holds some million keys that agree in the upper ones."""
    return keys.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _read_keys(rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all rows, and where each row's begin and the last end."""
    data = [np.frombuffer(row.as_buffer(), np.uint8) for row in rows]
    keys = np.zeros((sum(map(len, data)) // 6, 8), np.uint8)
    keys[:, :6] = np.concatenate(data).reshape(-1, 6)
    return keys.view(np.uint64).ravel(), np.cumsum([0, *(len(d) // 6 for d in data)])


class Level:
    """The distinct sequences of one length in a block."""

    def __init__(self, keys: np.ndarray, where: np.ndarray, gram: np.ndarray, context: np.ndarray, shorter: np.ndarray):
        self.keys = keys
        #: Positions at which such a sequence ends, and the number of the sequence for every position.
        self.where, self.gram = where, gram
        #: Numbers, among the sequences one word shorter, of each without its last and without its first word.
        self.context, self.shorter = context, shorter
        self.total = self.owned = self.shared = self.held_out = np.empty(0)

    def counts(self, among: np.ndarray) -> np.ndarray:
        """How often each sequence ends at one of the positions that ``among`` marks."""
        return np.bincount(self.gram[self.where[among[self.where]]], minlength=len(self.keys))


class Block:
    """The texts of one block, each between a start and an end, as sequences of up to ``order`` words."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, held_out: np.ndarray, order: int):
        spans = lengths + 2
        starts = np.cumsum(spans) - spans
        self.text = np.repeat(np.arange(len(lengths), dtype=np.int32), spans)
        self.texts, self.learns = len(lengths), ~held_out[self.text]
        depth = np.arange(len(self.text)) - starts[self.text]
        gram = np.full(len(self.text), len(words), np.int32)
        gram[starts] = len(words) + 1
        inner = depth > 0
        inner[starts + spans - 1] = False
        gram[inner] = tokens
        none = np.empty(0, np.int64)
        self.levels = [Level(np.append(words, np.array([_END, _START], np.uint64)), np.flatnonzero(depth > 0).astype(np.int32), gram, none, none)]
        for before in range(1, order):
            lower, where = self.levels[-1], np.flatnonzero(depth >= before).astype(np.int32)
            size = len(lower.keys)
            both, found = np.unique(lower.gram[where - 1].astype(np.int64) * size + lower.gram[where], return_inverse=True)
            context, shorter = np.divmod(both, size)
            gram = np.full(len(self.text), -1, np.int32)
            gram[where] = found
            mixed = (lower.keys[context] ^ (lower.keys[context] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
            keys = (mixed + lower.keys[shorter]) * np.uint64(0xBF58476D1CE4E5B9)
            self.levels.append(Level(keys, where, gram, context.astype(np.int32), shorter.astype(np.int32)))

    def asked(self, n: int) -> np.ndarray:
        """The sequences of level ``n`` that other blocks may have too."""
        if n == 0:
            return np.arange(len(self.levels[0].keys))
        level, lower = self.levels[n], self.levels[n - 1]
        return np.flatnonzero(lower.shared[level.context] & lower.shared[level.shorter])

    def take_totals(self, answers: dict[tuple[int, int], np.ndarray], levels: int, buckets: int) -> None:
        """Sets the counts over all training texts for the first ``levels`` levels."""
        for n, level in enumerate(self.levels[:levels]):
            level.total = level.counts(self.learns)
            level.owned, level.shared = np.ones(len(level.keys), bool), np.zeros(len(level.keys), bool)
            level.held_out = np.zeros(len(level.keys), bool)
            asked = self.asked(n)
            for bucket, at in _deal(level.keys[asked], buckets):
                answer = answers[n, bucket]
                level.total[asked[at]] = answer >> 3
                level.owned[asked[at]] = answer & _OWNED > 0
                level.shared[asked[at]] = answer & _SHARED > 0
                level.held_out[asked[at]] = answer & _HELD_OUT > 0
            if n == 0:
                level.total[-1], level.held_out[-1] = level.total[-2], level.held_out[-2]  # every text that ends has started


def _pack(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, held_out, text) as blocks, stored once: every later step sees the same ones."""

    def block(number: int, rows: list[tuple], words: dict[bytes, int], tokens: list[np.ndarray]) -> pa.RecordBatch:
        ids, held, lengths = zip(*rows)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        packed = _squeeze(np.concatenate(tokens))
        columns = [pa.array([number]), pa.array([ids], schema_ids), pa.array([held]), pa.array([lengths], pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays([*columns, pa.array([hashes.view(np.int64)]), pa.array([packed])], schema.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        rows, words, tokens, size = [], {}, [], 0
        for batch in batches:
            for doc_id, held, text in zip(*(batch.column(c) for c in ("doc_id", "held_out", "text"))):
                own = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
                tokens.append(np.fromiter((words.setdefault(w, len(words)) for w in own), np.int32, len(own)))
                rows.append((doc_id.as_py(), held.as_py(), len(own)))
                size += len(own) + 1
                if size >= _BLOCK_WORDS:
                    yield block(number, rows, words, tokens)
                    number, rows, words, tokens, size = number + 1, [], {}, [], 0
        if rows:
            yield block(number, rows, words, tokens)

    ids = T.ArrayType(docs.schema["doc_id"].dataType)
    schema = (
        T.StructType().add("block", "long").add("ids", ids).add("held_out", T.ArrayType(T.BooleanType()))
        .add("lengths", T.ArrayType(T.IntegerType())).add("words", T.ArrayType(T.LongType())).add("tokens", "binary")
    )
    schema_ids = docs.select(F.array("doc_id")).limit(0).toArrow().schema.field(0).type
    return stored(docs.mapInArrow(pack, schema))


def _unpack(row: dict, order: int, answered: int, buckets: int) -> Block:
    lengths = np.array(row["lengths"].as_py(), np.int64)
    tokens = _expand(row["tokens"].as_py(), np.int32)
    words = row["words"].values.to_numpy().view(np.uint64)
    block = Block(words, tokens, lengths, np.array(row["held_out"].as_py(), bool), order)
    if answered:
        answers = {(a["level"].as_py(), a["bucket"].as_py()): _expand(a["totals"].as_py(), np.int64) for a in row["answers"].values}
        block.take_totals(answers, answered, buckets)
    return block


def _each(work: Callable[[dict], Iterator[pa.RecordBatch]]) -> Callable:
    """``work`` for one row after the other: what one block takes is free again before the next."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield from work(row)

    return apply


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _deal(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket and the positions of its keys; the same for the same keys."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    for b, start, end in zip(found.tolist(), starts, [*starts[1:], len(order)]):
        yield b, order[start:end]


def _table(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


_ASK = "block long, level int, bucket int, keys binary, counts binary, alone array<long>"


def _summary(totals: np.ndarray) -> np.ndarray:
    """How many sequences have the counts 0 to 6 and more, and the sum of all counts."""
    return np.append(np.bincount(np.minimum(totals, _DISCOUNTED + 2), minlength=_DISCOUNTED + 3), totals.sum()).astype(np.int64)


def _ask_counts(n: int, buckets: int) -> Callable:
    """Questions for the counts of level ``n``. One row of each block also sums up the sequences that it alone has."""
    schema = pa.schema([
        ("block", pa.int64()), ("level", pa.int32()), ("bucket", pa.int32()),
        ("keys", pa.binary()), ("counts", pa.binary()), ("alone", pa.list_(pa.int64())),
    ])

    def ask(row: dict) -> Iterator[pa.RecordBatch]:
        block, number = _unpack(row, n + 1, n, buckets), row["block"].as_py()
        keys, counts, asked = block.levels[n].keys, block.levels[n].counts(block.learns), block.asked(n)
        held_out = block.levels[n].counts(~block.learns) > 0
        alone = _summary(np.delete(counts, asked))
        home = number % buckets
        for bucket, at in ({home: np.empty(0, np.int64)} | dict(_deal(keys[asked], buckets))).items():
            yield _table({
                "block": [number], "level": [n], "bucket": [bucket], "keys": [_short_keys(keys[asked[at]])],
                "counts": [_squeeze((counts << 1 | held_out)[asked[at]].astype(np.int32))], "alone": [alone if bucket == home else None],
            }, schema)

    return _each(ask)


_ANSWER = "block long, level int, bucket int, totals binary, summary array<long>"


def _answer_counts(asked: pa.Table) -> pa.Table:
    """The total of every key, to each block that asked, with the bits of ``_OWNED`` (for one
    block a key) and ``_SHARED``. A row without a block sums up the bucket."""
    keys, starts = _read_keys(asked["keys"])
    counts = np.concatenate([_expand(row.as_py(), np.int32) for row in asked["counts"]])
    _, first, same, blocks = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    total = np.bincount(same, weights=counts >> 1, minlength=len(first)).astype(np.int64)
    held_out = np.bincount(same, weights=counts & 1, minlength=len(first)) > 0
    answers = (total << 3 | np.where(blocks > 1, _SHARED, 0) | np.where(held_out, _HELD_OUT, 0))[same]
    answers[first] |= _OWNED
    alone = asked["alone"].combine_chunks().flatten().to_numpy().reshape(-1, _DISCOUNTED + 4).sum(0)
    totals = [_squeeze(answers[a:b]) for a, b in zip(starts, starts[1:])]
    n = asked.num_rows
    return pa.table({
        "block": pa.chunked_array([*asked["block"].chunks, pa.array([None], pa.int64())]),
        "level": pa.array([asked["level"][0].as_py()] * (n + 1), pa.int32()),
        "bucket": pa.array([asked["bucket"][0].as_py()] * (n + 1), pa.int32()),
        "totals": pa.array([*totals, None], pa.binary()),
        "summary": pa.array([*[None] * n, _summary(total) + alone], pa.list_(pa.int64())),
    })


class _Model:
    """The sums over the whole training corpus that the formulas need, from each level's summary."""

    def __init__(self, levels: list[np.ndarray]):
        words = levels[0]
        self.tokens, self.kinds = int(words[-1]), int(words[1:-1].sum())
        self.factors = [discounts(level[:-1]) for level in levels]
        left = sum(r * words[r] * (1 - self.factors[0][r]) for r in range(1, _DISCOUNTED + 1))
        #: Probability that stands for all words the training texts lack.
        self.unknown = (left + 1) / (self.tokens + 1)

    def probabilities(self, levels: list[Level]) -> list[np.ndarray]:
        """Each level's probabilities of the last word by the sequence's own count, 0 for longer ones never seen."""
        found = []
        for n, level in enumerate(levels):
            factors = np.where(level.total <= _DISCOUNTED, self.factors[n][np.minimum(level.total, _DISCOUNTED)], 1.0)
            before = levels[n - 1].total[level.context] if n else self.tokens
            found.append(level.total * factors / (before + 1))
        found[0][levels[0].total == 0] = self.unknown
        return found


def _log_weight(seen: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Backoff weight of contexts whose seen words have these probabilities in all, with the context and with one word less."""
    return np.log10(np.maximum(1 - seen, 1e-12) / np.maximum(1 - lower, 1e-12))


_SCORES = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
_SCORED = (
    "block long, n_tokens array<long>, n_known array<long>, base_score array<double>, score array<double>, bucket int, "
    "keys binary, seen binary, lower binary, after binary, texts binary"
)
_WEIGHTS = "block long, texts array<int>, weights array<double>"


def _score_blocks(model: _Model, buckets: int) -> Callable:
    """Rows of two sorts: the scores of a block's texts without the backoff weights of shared contexts, and questions
    for these weights (bucket is set): what each context has used up, and which texts back off after it."""
    schema = pa.schema([
        ("block", pa.int64()), ("n_tokens", pa.list_(pa.int64())), ("n_known", pa.list_(pa.int64())),
        ("base_score", pa.list_(pa.float64())), ("score", pa.list_(pa.float64())), ("bucket", pa.int32()),
        *((name, pa.binary()) for name in ("keys", "seen", "lower", "after", "texts")),
    ])
    order = len(model.factors)

    def score(row: dict) -> Iterator[pa.RecordBatch]:
        block, number = _unpack(row, order, order, buckets), row["block"].as_py()
        chances = model.probabilities(block.levels)
        value, still = np.zeros(len(block.text)), np.ones(len(block.text), bool)
        for n in range(order - 1, 0, -1):
            level, lower = block.levels[n], block.levels[n - 1]
            at = level.where[still[level.where]]
            seen = level.total[level.gram[at]] > 0
            value[at[seen]] += np.log10(chances[n][level.gram[at[seen]]])
            still[at[seen]] = False
            backs = at[~seen]
            context = level.context[level.gram[backs]]
            known = lower.total[context] > 0
            backs, context = backs[known], context[known]

            own, size = np.flatnonzero(level.owned & (level.total > 0)), len(lower.keys)
            used = np.bincount(level.context[own], weights=chances[n][own], minlength=size)
            below = np.bincount(level.context[own], weights=chances[n - 1][level.shorter[own]], minlength=size)
            alone = ~lower.shared[context]
            value[backs[alone]] += _log_weight(used, below)[context[alone]]

            backs, context = backs[~alone], context[~alone]
            backs = backs[np.argsort(context, kind="stable")]
            times = np.bincount(context, minlength=size)
            starts = np.cumsum(times) - times
            asked = np.flatnonzero(lower.shared & lower.held_out & ((used > 0) | (times > 0)))
            for bucket, at in _deal(lower.keys[asked], buckets):
                at = asked[at]
                reach = np.repeat(starts[at] - np.cumsum(times[at]) + times[at], times[at]) + np.arange(times[at].sum())
                yield _table({
                    "block": [number], "bucket": [bucket], "keys": [_short_keys(lower.keys[at])],
                    "seen": [_squeeze(used[at])], "lower": [_squeeze(below[at])],
                    "after": [_squeeze(times[at].astype(np.int32))], "texts": [_squeeze(block.text[backs[reach]])],
                    **dict.fromkeys(_SCORES, [None]),
                }, schema)
        words, at = block.levels[0], block.levels[0].where
        single = at[still[at]]
        value[single] += np.log10(chances[0][words.gram[single]])
        base = np.log10((words.total + 1) / (model.tokens + model.kinds + 1))[words.gram[at]]
        sums = [np.bincount(block.text[at], weights=w, minlength=block.texts) for w in (np.ones(len(at)), words.total[words.gram[at]] > 0, base, value[at])]
        yield _table({
            "block": [number], "n_tokens": [sums[0].astype(np.int64)], "n_known": [sums[1].astype(np.int64)],
            "base_score": [sums[2]], "score": [sums[3]],
            **dict.fromkeys(("bucket", "keys", "seen", "lower", "after", "texts"), [None]),
        }, schema)

    return _each(score)


def _answer_weights(asked: pa.Table) -> pa.Table:
    """Sum of the logarithms of the backoff weights that each text of each block needs."""
    kinds = {"seen": np.float64, "lower": np.float64, "after": np.int32, "texts": np.int32}
    rows = {name: [_expand(row.as_py(), kind) for row in asked[name]] for name, kind in kinds.items()}
    flat = {name: np.concatenate(values) for name, values in rows.items()}
    _, same = np.unique(_read_keys(asked["keys"])[0], return_inverse=True)
    seen, lower = (np.bincount(same, weights=flat[name]) for name in ("seen", "lower"))
    each = np.repeat(_log_weight(seen, lower)[same], flat["after"])
    block = np.repeat(np.arange(asked.num_rows), [len(texts) for texts in rows["texts"]])
    texts, of = np.unique(block << 32 | flat["texts"], return_inverse=True)
    offsets = pa.array(np.searchsorted(texts >> 32, np.arange(asked.num_rows + 1)).astype(np.int32))
    sums = np.bincount(of, weights=each, minlength=len(texts)).astype(np.float64)
    return pa.table({
        "block": asked["block"],
        "texts": pa.ListArray.from_arrays(offsets, pa.array((texts & 0xFFFFFFFF).astype(np.int32))),
        "weights": pa.ListArray.from_arrays(offsets, pa.array(sums)),
    })


def _add_weights(schema: T.StructType) -> Callable:
    """One row per text, with its backoff weights in the score."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            scores = row["score"].values.to_numpy().copy()
            for part in row["parts"].as_py() or ():
                scores[part["texts"]] += part["weights"]
            columns = [row[name].values for name in ("ids", "held_out", "n_tokens", "n_known", "base_score")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores)], schema.names)

    return add


def _with_answers(blocks: DataFrame, answers: list[DataFrame]) -> DataFrame:
    """``blocks`` with the counts that they have been told so far."""
    told = answers[0]
    for more in answers[1:]:
        told = told.unionByName(more)
    per_block = told.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("level", "bucket", "totals")).alias("answers"))
    return blocks.join(per_block, "block")


def score_texts(docs: DataFrame, order: int = 3) -> DataFrame:
    """``docs`` (doc_id, held_out, text), one row each: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score (single words, one added to each count) and score, both log10 of the text's probability.

    ``order`` is the length of the longest sequences counted. Tokens are the words, A-Z
    lower-cased, and one end; a null text is an end alone.
    Only texts that are not held out are learnt from. Words that these lack share
    one probability.
    """
    # Spark drops the shuffled rows of each stored table once it is written: the counts take more room than the texts.
    with setting(docs.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        blocks = _pack(docs)
        words = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x + 1))).first()[0] or 0
        buckets = int(words // _BUCKET_KEYS) + 1
        answers, sums = [], []
        places = [F.coalesce(F.sum(F.col("summary")[i]), F.lit(0)) for i in range(_DISCOUNTED + 4)]
        for n in range(order):
            asking = _with_answers(blocks, answers) if answers else blocks
            asked = asking.mapInArrow(_ask_counts(n, buckets), _ASK)
            answers.append(stored(asked.groupBy("bucket").applyInArrow(_answer_counts, _ANSWER)))
            sums.append(np.array(answers[-1].where("block is null").agg(*places).first(), np.int64))
        model = _Model(sums)
        part = F.pmod(F.hash("block"), F.lit(_PARTS))
        scored = reduce(DataFrame.unionByName, [
            stored(_with_answers(blocks.where(part == i), answers).mapInArrow(_score_blocks(model, buckets), _SCORED))
            for i in range(_PARTS)
        ])
        asked = scored.where("bucket is not null").select("block", "bucket", "keys", "seen", "lower", "after", "texts")
        part = F.pmod("bucket", F.lit(_PARTS))
        parts = reduce(DataFrame.unionByName, [
            stored(asked.where(part == i).groupBy("bucket").applyInArrow(_answer_weights, _WEIGHTS)) for i in range(_PARTS)
        ])
    parts = parts.groupBy("block").agg(F.collect_list(F.struct("texts", "weights")).alias("parts"))
    result = T.StructType([field(docs, "doc_id")]).add("held_out", "boolean")
    for name, kind in _SCORES.items():
        result = result.add(name, kind)
    whole = scored.where("bucket is null").select("block", *_SCORES).join(blocks.select("block", "ids", "held_out"), "block")
    return whole.join(parts, "block", "left").mapInArrow(_add_weights(result), result).withColumn(
        "train_tokens", F.lit(model.tokens).cast("long")
    )


def run_backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of all but the held-out ones."""
    docs = read_documents(spark, folder)
    return score_texts(docs.select("doc_id", in_fold(F.col("doc_id"), 7, 2).alias("held_out"), "text"))
