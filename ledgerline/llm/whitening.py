"""Whitening of embeddings: principal components with unit variance, without rounding on the way.

Entries become whole numbers (``scale`` steps to a unit, rounded down). Every
different vector counts once, so copies don't bend the statistics. The products
of all pairs of dimensions are summed bit by bit: each dimension's values,
shifted so that none is negative, are laid out as bit planes across the rows,
64 rows to a word. Two planes multiply by one AND per word, and counting the
set bits adds the products up. Weighted by the planes' places these counts give
exact sums. They are centred as whole numbers, and only the centred matrix is
rounded for its eigenvectors. A mean far larger than the spread costs no accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.documents import checkpointed
from ledgerline.session import configure
from ledgerline.sources.tables import read_table

SCALE = 256
#: Vectors whose bit planes are in memory at once.
_BLOCK = 1 << 13
#: Exact sums travel as three 64-bit numbers of this many bits each (the highest keeps the sign).
_LIMB = 42
_INTEGERS = [np.dtype(f"<i{size}") for size in (1, 2, 4, 8)]


def whole_numbers(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, length, values): the usable vectors of a list column, in one flat array.

    A vector is usable if it is not null, not empty and holds finite numbers only.
    Values beyond 64 bits are set to the nearest 64-bit number.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    usable = lengths > 0
    usable[owner[~np.isfinite(values)]] = False
    scaled = np.floor(values[usable[owner]] * scale)
    whole = np.clip(scaled, -(2.0**63), np.nextafter(2.0**63, 0)).astype(np.int64)
    rows = np.flatnonzero(usable)
    return rows, lengths[rows], whole


def pack(vector: np.ndarray) -> bytes:
    """The vector in the fewest bytes: one for the width of its numbers, then the numbers.
    Equal vectors give equal bytes."""
    low, high = int(vector.min()), int(vector.max())
    code = next(i for i, t in enumerate(_INTEGERS) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return bytes([code]) + vector.astype(_INTEGERS[code]).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, _INTEGERS[packed[0]], offset=1).astype(np.int64)


def cross_products(block: np.ndarray) -> np.ndarray:
    """The exact matrix ``block.T @ block`` as Python integers, from bit planes."""
    low = block.min(axis=0)
    shifted = (block - low).view(np.uint64)  # differences of 64-bit numbers fit into 64 unsigned bits
    bits = max(1, int(shifted.max()).bit_length())
    rows, dimensions = block.shape
    words = -(-rows // 64)
    planes = np.zeros((bits, dimensions, words * 8), np.uint8)
    for bit in range(bits):
        plane = np.packbits((shifted >> np.uint64(bit)).astype(np.uint8) & 1, axis=0)
        planes[bit, :, : len(plane)] = plane.T
    planes = planes.view(np.uint64)
    total = np.zeros((dimensions, dimensions), object)
    for place in range(2 * bits - 1):
        counts = np.zeros((dimensions, dimensions), np.int64)
        for a in range(max(0, place - bits + 1), min(bits, place + 1)):
            for i in range(dimensions):
                counts[i] += np.bitwise_count(planes[a, i] & planes[place - a]).sum(axis=1, dtype=np.int64)
        total += counts.astype(object) << place
    ones = np.array([sum(column.tolist()) for column in shifted.T], object)
    shift = low.astype(object)
    return total + np.outer(ones, shift) + np.outer(shift, ones) + rows * np.outer(shift, shift)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: the upper half of the scatter matrix. A column of ones in front of
    the dimensions makes the row count and the sums part of it."""
    total, waiting, size = 0, [], 0

    def add():
        block = np.vstack(waiting)
        return total + cross_products(np.hstack([np.ones((len(block), 1), np.int64), block]))

    for batch in batches:
        waiting += [unpack(packed) for packed in batch.column(0).to_pylist()]
        while len(waiting) >= _BLOCK:
            rest, waiting = waiting[_BLOCK:], waiting[:_BLOCK]
            total, waiting = add(), rest
    if waiting:
        total = add()
    if not isinstance(total, int):
        rows, columns = np.triu_indices(len(total))
        sums = [int(total[i, j]) for i, j in zip(rows, columns)]
        mask = (1 << _LIMB) - 1
        limbs = [[s & mask for s in sums], [s >> _LIMB & mask for s in sums], [s >> 2 * _LIMB for s in sums]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), *[pa.array(x, pa.int64()) for x in limbs]],
            ["i", "j", "low", "middle", "high"],
        )


class Whitening:
    """The fitted statistics: ``n`` vectors, their ``sums``, and the components."""

    def __init__(self, scatter: np.ndarray, components: int):
        """``scatter`` holds exact products, with the row count and the sums in its first row."""
        self.n = int(scatter[0, 0]) if len(scatter) else 0
        self.sums = [int(s) for s in scatter[0, 1:]] if self.n else []
        sums = np.array(self.sums, object)
        centred = self.n * scatter[1:, 1:] - np.outer(sums, sums) if self.n else np.zeros((0, 0), object)
        square = self.n * self.n
        covariance = np.array([[int(v) / square for v in row] for row in centred], np.float64).reshape(centred.shape)
        values, vectors = np.linalg.eigh(covariance) if len(covariance) else (np.zeros(0), np.zeros((0, 0)))
        order = np.argsort(-values, kind="stable")[:components]
        # Rounding leaves directions without any variance slightly off zero.
        least = values.max(initial=0) * len(values) * np.finfo(np.float64).eps
        order = order[values[order] > least]
        self.variances, self.axes = values[order], vectors[:, order]
        self.explained = self.variances / np.trace(covariance) if len(order) else self.variances

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector, one column per component."""
        base = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((vectors - base).astype(np.float64) - rest) @ self.axes / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Per vector, the sum over dimensions of (n * x - sum) squared, exactly."""
        base = np.array([s // self.n for s in self.sums], np.int64)
        rest = [s % self.n for s in self.sums]
        away = vectors - base
        if np.abs(away).max(initial=0) < 2**24 and self.n < 2**32 and len(rest) < 2**7:
            squares, mixed = (away**2).sum(axis=1), (away * np.array(rest, np.int64)).sum(axis=1)
        else:
            away = vectors.astype(object) - base.astype(object)
            squares, mixed = (away**2).sum(axis=1), (away * np.array(rest, object)).sum(axis=1)
        tail = sum(r * r for r in rest)
        return [self.n * (self.n * int(s) - 2 * int(m)) + tail for s, m in zip(squares, mixed)]


def packed_vectors(embeddings: DataFrame, vector: str, scale: int, *keep: Column) -> DataFrame:
    """The ``keep`` columns, ``packed`` and ``size`` of every row with a usable vector."""
    kept = embeddings.select(*keep)
    names = kept.columns

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, values = whole_numbers(batch.column("_vector"), scale)
            packed = [pack(v) for v in np.split(values, np.cumsum(lengths)[:-1])] if len(rows) else []
            columns = [batch.column(c).take(pa.array(rows)) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(packed, pa.binary()), pa.array(lengths, pa.int32())], [*names, "packed", "size"]
            )

    rows = embeddings.select(*keep, F.col(vector).cast("array<double>").alias("_vector"))
    return rows.mapInArrow(convert, kept.schema.add("packed", "binary").add("size", "integer"))


def fit_whitening(distinct: DataFrame, components: int) -> Whitening:
    """Fits to the ``packed`` vectors of ``distinct``, all of one length. The driver
    receives one sum per pair of dimensions."""
    sums = (
        distinct.select("packed").mapInArrow(_scatter, "i int, j int, low long, middle long, high long")
        .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("low", "middle", "high")])
        .collect()
    )
    size = 1 + max((r["j"] for r in sums), default=-1)
    scatter = np.zeros((size, size), object)
    for r in sums:
        scatter[r["i"], r["j"]] = scatter[r["j"], r["i"]] = (
            r["low"] + (r["middle"] << _LIMB) + (r["high"] << 2 * _LIMB)
        )
    return Whitening(scatter, components)


def _whitened(rows: DataFrame, model: Whitening, *keep: str) -> DataFrame:
    """The ``keep`` columns, ``deviation`` (null beyond 38 digits) and ``whitened`` (one number per component)."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.vstack([unpack(p) for p in batch.column("packed").to_pylist()])
            exact = [str(d) if d < 10**38 else None for d in model.deviations(vectors)]
            columns = [batch.column(c) for c in keep]
            columns += [pa.array(exact, pa.string()), pa.array(list(model.whiten(vectors)), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "deviation", "whitened"])

    schema = rows.select(*keep).schema.add("deviation", "string").add("whitened", T.ArrayType(T.DoubleType()))
    return rows.select(*keep, "packed").mapInArrow(convert, schema).withColumn(
        "deviation", F.col("deviation").cast("decimal(38,0)")
    )


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured on the vectors."""
    count = len(model.variances)
    if not count:
        return 0.0
    values = _whitened(distinct, model).select(*[F.col("whitened")[i].alias(f"w{i}") for i in range(count)])
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    found = values.agg(*[F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first()
    return float(max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs)))


def whiten_embeddings(
    embeddings: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", components: int = 4, scale: int = SCALE
) -> DataFrame:
    """One row per usable vector and component: vec_id, component (from 1, by falling variance),
    n, deviation, whitened, explained, identity_error.

    Vectors that are null or empty, or hold a null or an infinite or undefined number,
    are left out. So are vectors of another length than most (of the greater length on a
    tie): they lie in another space. Repeated rows give repeated results but count once in
    the fit; a null id stays null. There are fewer components where the vectors span fewer
    dimensions, none for a single vector or an empty table. Ties between equal variances
    leave the directions open, but they are the same for all rows.
    """
    rows = packed_vectors(embeddings, vector, scale, F.col(vec_id).alias("vec_id"))
    different = checkpointed(rows.select("packed", "size").distinct())
    size = different.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    different = different.where(F.col("size") == (size["size"] if size else 0))
    model = fit_whitening(different, components)
    error = identity_error(different, model)
    found = _whitened(rows.where(F.col("size") == len(model.sums)), model, "vec_id")
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return found.select(
        "vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained")))
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("col.whitened").alias("whitened"),
        F.col("col.explained").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The deviation as a 64-bit number, null where it is larger."""
    found = whiten_embeddings(read_table(configure(spark), folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
