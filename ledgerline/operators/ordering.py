"""Operators that depend on a global row order, without a one-partition window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one
task. These operators instead range-partition the rows on the ordering
key, work inside each partition in parallel, and combine per-partition
summaries (one small row per partition, a bounded number) to carry counts
or maxima across partition boundaries.

Range boundaries come from a sample whose seed depends on the plan, so two
executions of the same range exchange may split rows differently. The
partitioned rows are therefore checkpointed once (to the shared checkpoint
folder, so a lost executor does not change them) and both the summaries
and the rows are read from that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_folder

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _materialize(df: DataFrame) -> DataFrame:
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def _order_cols(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def number_rows(
    df: DataFrame, order_by: list[str | Column], column: str = "row_no", partitions: int | None = None
) -> DataFrame:
    """Adds ``column`` = 1, 2, 3 ... following ``order_by`` over the whole frame.

    The ordering should be total (unique keys); the result then does not
    depend on how the input is split. Partitions are fixed in number so that
    the per-partition counts and the numbered rows see the same partitions.
    """
    keys = _order_cols(order_by)
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = _materialize(
        ranged.withColumn("_row_id", F.monotonically_increasing_id()).select(
            "*",
            F.shiftright(F.col("_row_id"), _POSITION_BITS).alias("_part"),
            F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
        )
    )
    sizes = tagged.groupBy("_part").agg((F.max("_pos") + 1).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    # ``offsets`` has one row per partition: a size bounded by ``n``.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(column, F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_row_id", "_part", "_pos", "_offset")
    )


def prior_maximum(
    df: DataFrame, order_by: str, value: str, column: str, partitions: int | None = None
) -> DataFrame:
    """Adds ``column`` = max of ``value`` over all rows with a smaller ``order_by``
    (null for the first row). ``order_by`` must be unique."""
    n = _partitions(df, partitions)
    tagged = _materialize(df.repartitionByRange(n, order_by).withColumn("_part", F.spark_partition_id()))
    part_max = tagged.groupBy("_part").agg(F.max(value).alias("_part_max"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("_part", F.max("_part_max").over(earlier_parts).alias("_carried"))
    earlier_rows = Window.partitionBy("_part").orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.max(value).over(earlier_rows))
    # ``carried`` has one row per partition: a size bounded by ``n``.
    return (
        local.join(F.broadcast(carried), "_part")
        .withColumn(column, F.greatest(F.col("_local"), F.col("_carried")))
        .drop("_part", "_local", "_carried")
    )


def number_within_groups(
    df: DataFrame, group: str, order_by: str, column: str, partitions: int | None = None
) -> DataFrame:
    """Adds ``column`` = 1, 2, 3 ... within each ``group`` following ``order_by``
    (unique within a group).

    A window partitioned by the group would put a whole group in one task.
    Here rows are range-partitioned on (group, order_by), so a large group
    spreads over many partitions; each partition counts the run of every
    group it holds, and a group's offsets are summed over the partitions
    before it.
    """
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, group, order_by).sortWithinPartitions(group, order_by)
    tagged = _materialize(
        ranged.withColumn("_row_id", F.monotonically_increasing_id()).select(
            "*",
            F.shiftright(F.col("_row_id"), _POSITION_BITS).alias("_part"),
            F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
        )
    )
    runs = tagged.groupBy("_part", group).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_size"))
    # A group's runs number at most ``n``: one per partition it spans.
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "_part", group, "_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(offsets, ["_part", group])
        .withColumn(column, (F.col("_offset") + F.col("_pos") - F.col("_start") + F.lit(1)).cast("int"))
        .drop("_row_id", "_part", "_pos", "_start", "_offset")
    )
