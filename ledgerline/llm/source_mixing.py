"""Mixing sources to target weights by subset-sum budget fitting.

Each source gets a budget of words. Whole copies of the source fill it as far
as they go; what remains is met by choosing documents so that their lengths
add up to it. The choice needs only the number of documents of each exact
length: a share of every length is taken first, larger lengths fill up most
of the rest, and a bounded-knapsack dynamic programme over the free documents
closes the gap. Which documents of a length are taken follows a seeded hash.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.documents import WORD, checkpointed, id_key, read_documents, with_row
from ledgerline.operators.ordering import number_rows

#: Documents of one length are ranked within this many slices of the hash, so
#: that a length with very many documents is never sorted in one task.
_SLICES = 1024
#: Words left open for the dynamic programme beside two of the longest documents.
_OPEN_WORDS = 1 << 15


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``sizes`` (one row per source: _source, source, source_size) with each source's target.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes. A target stops at ``most`` times its source's size;
    the excess goes to the others by weight until none is above.
    """
    numbered = number_rows(sizes, [F.col("source").isNull(), F.col("source")], "_nth")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_nth") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = checkpointed(
        numbered.select("_source", "source_size", weight.cast("double").alias("weight"), (F.col("source_size") * most).alias("cap"))
    )
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, None
    while True:  # each pass fixes at least one more source at its cap
        capped = F.col("cap") <= F.col("weight") * per_weight
        held, free, count = weighed.agg(
            F.sum(F.when(capped, F.col("cap")).otherwise(0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))), F.sum(capped.cast("long"))
        ).first()
        if count == full or not free:
            break
        per_weight, full = (total - held) / free, count
    return weighed.select("_source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * per_weight).alias("target"))


def _reachable(items: list[tuple[int, int]], budget: int) -> dict[int, int]:
    """Bounded knapsack: how many of each length (length, available) sum to the most within ``budget``.

    Bit s of a number tells whether the sum s can be reached; counts are split
    into powers of two so that each length costs few steps.
    """
    steps, reached, limit = [], 1, (1 << (budget + 1)) - 1
    for length, available in items:
        part = 1
        while available and length * part <= budget:
            part = min(part, available)
            wider = (reached | reached << length * part) & limit
            if wider != reached:
                steps.append((length, part, reached))
                reached = wider
            available -= part
            part *= 2
        if reached >> budget & 1:
            break
    left, chosen = reached.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> left & 1:
            left -= length * part
            chosen[length] = chosen.get(length, 0) + part
    return chosen


def choose_counts(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that the lengths sum to ``budget``
    or as near below it as the lengths allow. ``counts`` holds the documents per length."""
    total = sum(length * n for length, n in counts.items())
    if budget >= total:
        return dict(counts)
    open_words = _OPEN_WORDS + 2 * max(counts)
    settled = max(0, budget - open_words)
    taken = {length: n * settled // total for length, n in counts.items() if length}
    left = budget - sum(length * n for length, n in taken.items())
    for length in sorted(taken, reverse=True):
        more = min(counts[length] - taken[length], max(0, left - open_words) // length)
        taken[length] += more
        left -= length * more
    free = [(length, counts[length] - n) for length, n in sorted(taken.items()) if length <= left and counts[length] > n]
    for length, more in _reachable(free, left).items():
        taken[length] += more
    return taken


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    target, total = float(lengths["target"].iloc[0]), int(lengths["source_size"].iloc[0])
    copies = int(target // total) if total else 0
    counts = dict(zip(lengths["size"].tolist(), lengths["n"].tolist()))
    chosen = choose_counts(counts, round(target - copies * total))
    return lengths.assign(copies=copies, extra=[chosen.get(size, 0) for size in lengths["size"]])[
        ["_source", "size", "source_size", "target", "copies", "extra"]
    ]


def plan_mix(measured: DataFrame, seed: int = 42) -> DataFrame:
    """``measured`` (doc_id, source, size and any other columns, one row per document) with
    source_size, target and ``times``, how often the mix takes the document.

    The largest task fits one source from its counts by length, not its documents.
    """
    order = F.xxhash64(F.lit(seed), *[c for c in ("doc_id", "_tie") if c in measured.columns])
    ranked = (
        measured.withColumn("_source", id_key(F.col("source"))).withColumn("_order", order)
        .withColumn("_slice", F.pmod(F.shiftright("_order", 20), F.lit(_SLICES)))
    )
    slices = checkpointed(
        ranked.groupBy("_source", "size", "_slice").agg(F.first("source").alias("source"), F.count(F.lit(1)).alias("n"))
    )
    targets = source_targets(
        slices.groupBy("_source").agg(F.first("source").alias("source"), F.sum(F.col("size") * F.col("n")).alias("source_size"))
    )
    lengths = slices.groupBy("_source", "size").agg(F.sum("n").alias("n")).join(targets, "_source")
    fitted = lengths.groupBy("_source").applyInPandas(
        _fit_source, "_source string, size long, source_size long, target double, copies long, extra long"
    )
    before = Window.partitionBy("_source", "size").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    taken_before = F.coalesce(F.sum("n").over(before), F.lit(0))
    quotas = checkpointed(
        slices.select("_source", "size", "_slice", taken_before.alias("_before")).join(fitted, ["_source", "size"])
        .withColumn("_quota", F.col("extra") - F.col("_before")).drop("extra", "_before")
    )
    keys = ["_source", "size", "_slice"]
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("_order"))
    placed = ranked.withColumn("_nth", nth).join(quotas, keys)
    times = (F.col("copies") + (F.col("_nth") <= F.col("_quota")).cast("long")).alias("times")
    return placed.select(*measured.columns, "source_size", "target", times)


def mix_report(docs: DataFrame, seed: int = 42) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target and the words taken.

    A null text has size 0; a null source is a source of its own, the last.
    Documents without a word are never taken. Reruns choose the same documents.
    """
    measured = checkpointed(docs.select("doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size")))
    return plan_mix(measured, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )


def mix_sources(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    measured = with_row(
        docs, "doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("_tie")
    )
    taken = plan_mix(measured, seed).where("times > 0 and size > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("row.*")


def run_source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to the weights 1, 2, 3 over their sources."""
    return mix_report(read_documents(spark, folder))
