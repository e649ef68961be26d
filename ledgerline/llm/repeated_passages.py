"""Removal of long byte strings that occur more than once in a corpus.

Every 400-byte string is known by its rarest part: the smallest hash of the
128-byte strings in it. Neighbouring start positions share that anchor, so a
text falls into a few runs of starts, and equal strings always lie in runs of
equal anchors. Runs whose anchor occurs once are unique. Runs that have an
exact copy are repeated as a whole. Only the rest is looked at byte by byte:

* the runs of an anchor go to a shard, which sorts their suffixes
  (Larsson-Sadakane: groups of equal prefixes are refined by the order of the
  suffixes behind them) and reads off common prefixes in text order (Kasai);
* an anchor with very many runs is spread over several shards, and what a
  shard leaves open is found in the others' sorted strings by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.documents import field, id_key, read_documents
from ledgerline.sources.storage import stored

LENGTH = 400
_PART = 128
_WINDOW = LENGTH - _PART + 1
#: Runs of one anchor that a shard takes before the anchor is spread further.
_SHARD_RUNS = 2000


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def _part_hashes(data: bytes) -> np.ndarray:
    """A hash of the 128 bytes from every position on, put together from halves."""
    n = len(data) - 7
    values = np.ndarray((n,), "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    done = 8
    while done < _PART:
        values = (values[:-done] ^ (values[:-done] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + values[done:]
        done *= 2
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(29))


def anchored_runs(data: bytes) -> list[tuple[int, int, int, int, bool]]:
    """Runs of start positions with one anchor: (anchor, first, last, hash of the run's bytes, recurs).

    ``recurs`` tells that the anchor occurs twice within reach, so that the run may repeat itself.
    """
    if len(data) < LENGTH:
        return []
    hashes = _part_hashes(data)
    anchors = _slide(hashes, _WINDOW, np.minimum)
    cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    first, last = np.append(0, cuts), np.append(cuts, len(anchors)) - 1
    edge = np.zeros(_WINDOW - 1, np.uint64)
    chosen = np.flatnonzero(hashes == _slide(np.concatenate((edge, anchors, edge)), _WINDOW, np.maximum))
    near = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (np.diff(chosen) <= _WINDOW)
    recurring = set(hashes[chosen[1:][near]].tolist())
    view, digest = memoryview(data), xxhash.xxh3_64_intdigest
    return [
        (a, p, q, digest(view[p : q + LENGTH]), a in recurring)
        for a, p, q in zip(anchors[first].tolist(), first.tolist(), last.tolist())
    ]


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, rows = batch.column("id").to_pylist(), batch.column("text_hash").to_pylist(), []
        for doc, text_hash, text in zip(ids, texts, batch.column("text")):
            rows += [(doc, text_hash, *run) for run in anchored_runs((text.as_py() or "").encode("utf-8", "surrogatepass"))]
        if rows:
            doc, text_hash, anchor, first, last, copy, recurs = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(text_hash), _signed(anchor), pa.array(first, pa.int32()), pa.array(last, pa.int32()), _signed(copy), pa.array(recurs)],
                ["id", "text_hash", "anchor", "first", "last", "copy", "recurs"],
            )


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` (bytes) in the order of their suffixes.

    Larsson-Sadakane: suffixes start sorted by 8 bytes; then only groups that are
    still equal are sorted again, by the rank of the suffix that follows, and the
    compared length doubles each time.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(7, np.uint8))).tobytes()
    keys = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    rank = np.zeros(n + 1, np.int64)  # the end of the data sorts first

    def regroup(slots: np.ndarray, differs: np.ndarray) -> np.ndarray:
        """Ranks the suffixes in ``slots`` by their group's first slot; returns the slots of groups of several."""
        starts = np.flatnonzero(np.concatenate(([True], differs)))
        sizes = np.diff(np.append(starts, len(slots)))
        rank[order[slots]] = np.repeat(slots[starts], sizes) + 1
        return slots[np.repeat(sizes > 1, sizes)]

    sorted_keys = keys[order]
    open_ = regroup(np.arange(n), sorted_keys[1:] != sorted_keys[:-1]) if n else np.empty(0, np.int64)
    compared = 8
    while len(open_):
        held = order[open_]
        own, behind = rank[held], rank[np.minimum(held + compared, n)]
        sorting = np.lexsort((behind, own))
        order[open_] = held[sorting]
        own, behind = own[sorting], behind[sorting]
        open_ = regroup(open_, (own[1:] != own[:-1]) | (behind[1:] != behind[:-1]))
        compared *= 2
    return order


def _common_length(data: bytes, a: int, b: int, known: int, most: int) -> int:
    """Length of the common prefix of two suffixes, of which ``known`` bytes are known to agree."""
    step = 64
    while known < most and step:
        if known + step <= most and data[a + known : a + known + step] == data[b + known : b + known + step]:
            known, step = known + step, step * 2
        else:
            step //= 2
    return known


def repeated_starts(runs: list[bytes]) -> list[np.ndarray]:
    """For each run's bytes, which of its start positions begin a string that begins elsewhere in ``runs`` too."""
    data = b"".join(runs)
    ends = np.cumsum([len(r) for r in runs])
    limit = np.repeat(ends, [len(r) for r in runs])
    starts = limit - np.arange(len(data)) >= LENGTH
    order = suffix_array(np.frombuffer(data, np.uint8))
    order = order[starts[order]]
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    found = np.zeros(len(data), bool)
    common = 0
    # Kasai: one byte on, a suffix shares at most one byte less with the one sorted before it.
    for at, other in zip(np.flatnonzero(starts).tolist(), before[starts].tolist()):
        common -= 1
        if common < LENGTH:
            if other < 0 or data[at : at + LENGTH] != data[other : other + LENGTH]:
                common = 0
                continue
            common = _common_length(data, at, other, LENGTH, int(min(limit[at] - at, limit[other] - other)))
        found[at] = found[other] = True
    return [found[e - len(r) : e - LENGTH + 1] for e, r in zip(ends.tolist(), runs)]


def _spans(flags: np.ndarray, offset: int) -> list[tuple[int, int]]:
    """First and last position of every row of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return [(offset + int(a), offset + int(b) - 1) for a, b in edges.reshape(-1, 2)]


_FOUND = (
    "id string, text_hash long, first int, last int, slice int, digests array<long>, checks array<long>, "
    "ids array<string>, texts array<long>, starts array<int>"
)
_FOUND_SCHEMA = pa.schema([
    ("id", pa.string()), ("text_hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("slice", pa.int32()),
    ("digests", pa.list_(pa.int64())), ("checks", pa.list_(pa.int64())), ("ids", pa.list_(pa.string())),
    ("texts", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())),
])


def _search_shard(shard: pa.Table) -> pa.Table:
    """Repeated starts of a shard as spans. Of anchors that have more shards, every distinct
    string goes on as a digest, in sorted slices by its first byte; its start goes with it while that is still open."""
    out: list[tuple] = []
    strings: dict[int, tuple] = {}
    rows = shard.to_pylist()
    for row, found in zip(rows, repeated_starts([r["bytes"] for r in rows])):
        out += [(row["id"], row["text_hash"], a, b, *[None] * 6) for a, b in _spans(found, row["first"])]
        if row["shards"] > 1:
            view = memoryview(row["bytes"])
            for i, known in enumerate(found.tolist()):
                place = (None, None, None) if known else (row["id"], row["text_hash"], row["first"] + i)
                strings[xxhash.xxh3_128_intdigest(view[i : i + LENGTH])] = place
    slices: dict[int, list[int]] = {}
    for whole in sorted(strings):
        slices.setdefault(whole >> 120, []).append(whole)
    for part, wholes in slices.items():
        ids, texts, starts = zip(*(strings[w] for w in wholes))
        out.append((*[None] * 4, part, [(w >> 64) - (1 << 63) for w in wholes], [(w & (1 << 64) - 1) - (1 << 63) for w in wholes], ids, texts, starts))
    return pa.table([pa.array(c, f.type) for c, f in zip(list(zip(*out)) or [[]] * len(_FOUND_SCHEMA), _FOUND_SCHEMA)], schema=_FOUND_SCHEMA)


def _search_slices(part: pa.Table) -> pa.Table:
    """Spans of the open starts of each shard whose string another shard has: found by binary search in its sorted strings."""
    lists = {name: [row.values for row in part[name]] for name in ("digests", "checks", "ids", "texts", "starts")}
    sorted_digests = [d.to_numpy() for d in lists["digests"]]
    merged = np.concatenate(sorted_digests)
    checks = np.concatenate([c.to_numpy() for c in lists["checks"]])
    order = np.lexsort((checks, merged))
    merged, checks = merged[order], checks[order]
    open_: dict[tuple[str, int], list[int]] = {}
    for n, digests in enumerate(sorted_digests):
        low, high = np.searchsorted(merged, digests, "left"), np.searchsorted(merged, digests, "right")
        own = lists["checks"][n].to_numpy()
        for i in np.flatnonzero(high - low > 1).tolist():
            start = lists["starts"][n][i].as_py()
            if start is not None and np.count_nonzero(checks[low[i] : high[i]] == own[i]) > 1:
                open_.setdefault((lists["ids"][n][i].as_py(), lists["texts"][n][i].as_py()), []).append(start)
    out = []
    for (doc, text_hash), starts in open_.items():
        flags = np.zeros(max(starts) - min(starts) + 1, bool)
        flags[np.array(starts) - min(starts)] = True
        out += [(doc, text_hash, a, b) for a, b in _spans(flags, min(starts))]
    schema = pa.schema(list(_FOUND_SCHEMA)[:4])
    return pa.table([pa.array(c, f.type) for c, f in zip(list(zip(*out)) or [[]] * 4, schema)], schema=schema)


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted runs of each text."""
    for batch in batches:
        rows = []
        for doc, text_hash, text, runs in zip(*(batch.column(c) for c in ("id", "text_hash", "text", "runs"))):
            data = text.as_py().encode("utf-8", "surrogatepass")
            for run in runs.as_py():
                rows.append((doc.as_py(), text_hash.as_py(), run["shard"], run["shards"], run["first"], run["last"], data[run["first"] : run["last"] + LENGTH]))
        if rows:
            types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["id", "text_hash", "shard", "shards", "first", "last", "bytes"]
            )


def _judge_runs(runs: DataFrame) -> DataFrame:
    """Per anchor and distinct run: whether the run has an exact copy, whether it must be
    searched, how many distinct runs the anchor has, and one place where the run stands."""
    place = F.struct("id", "text_hash", "first", "last")
    kinds = runs.groupBy("anchor", "copy").agg(
        F.count(F.lit(1)).alias("copies"), F.min(place).alias("place"), F.bool_or("recurs").alias("recurs")
    )
    anchors = kinds.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest"), F.bool_or("recurs").alias("any_recurs")
    )
    search = (F.col("fewest") == 1) & ((F.col("kinds") > 1) | F.col("any_recurs"))
    return (
        kinds.join(anchors, "anchor")
        .select("anchor", "copy", (F.col("copies") > 1).alias("whole"), search.alias("search"), "kinds", "place")
        .where("whole or search")
    )


def find_repeats(docs: DataFrame) -> DataFrame:
    """(id, text_hash, spans): for every text that has any, the spans of positions at which
    a 400-byte string starts that starts elsewhere too, in this or another row of ``docs``."""
    texts = docs.select(id_key(F.col("doc_id")).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    runs = stored(
        texts.mapInArrow(
            _list_runs, "id string, text_hash long, anchor long, first int, last int, copy long, recurs boolean"
        )
    )
    judged = stored(_judge_runs(runs))
    whole = runs.join(judged.where("whole").select("anchor", "copy"), ["anchor", "copy"]).select("id", "text_hash", "first", "last")

    wanted = judged.where("search")
    buckets = max(1, wanted.count() // _SHARD_RUNS)
    shards = F.ceil(F.col("kinds") / _SHARD_RUNS).cast("int")
    shard = F.pmod(F.xxhash64("anchor", F.pmod("copy", shards)), F.lit(buckets))
    places = wanted.select("place.id", "place.text_hash", F.struct(
        shard.alias("shard"), shards.alias("shards"), "place.first", "place.last"
    ).alias("run"))
    per_text = places.groupBy("id", "text_hash").agg(F.collect_list("run").alias("runs"))
    cut = texts.join(per_text, ["id", "text_hash"]).mapInArrow(
        _cut_runs, "id string, text_hash long, shard long, shards int, first int, last int, bytes binary"
    )
    found = stored(cut.groupBy("shard").applyInArrow(_search_shard, _FOUND))
    across = found.where("slice is not null").select("slice", "digests", "checks", "ids", "texts", "starts").groupBy(
        "slice"
    ).applyInArrow(_search_slices, "id string, text_hash long, first int, last int")
    within = found.where("slice is null").select("id", "text_hash", "first", "last")
    spans = whole.unionByName(within).unionByName(across)
    return spans.groupBy("id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def cut_spans(data: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int]:
    """``data`` without the strings that start within ``spans``, and the number of pieces cut out."""
    kept, at, pieces = [], 0, 0
    end = -1
    for span in sorted(spans, key=lambda s: s["first"]):
        if span["first"] > end:
            kept.append(data[at : span["first"]])
            pieces += 1
        end = max(end, span["last"] + LENGTH)
        at = end
    kept.append(data[at:])
    return b"".join(kept), pieces


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the text that is left.

    A byte goes if any 400-byte string that covers it starts anywhere else too;
    the first occurrence goes like all others. A null text counts as empty. What
    is left may break a character, so it comes as bytes.
    """
    texts = docs.select("doc_id", id_key(F.col("doc_id")).alias("id"), F.xxhash64("text").alias("text_hash"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                kept, pieces = cut_spans(data, spans.as_py() or [])
                rows.append((len(data), len(data) - len(kept), pieces, hashlib.sha256(kept).hexdigest(), kept))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], schema.names)

    schema = (
        T.StructType([field(docs, "doc_id")]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
        .add("kept_sha256", "string").add("kept", "binary")
    )
    return texts.join(find_repeats(docs), ["id", "text_hash"], "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return remove_repeats(read_documents(spark, folder)).drop("kept")
