"""The counted facts every report shares.

Raw extracts carry redelivered rows. The rules:

* orders: one row per ``order_id`` (repeated rows are exact copies);
* lines: one row per ``order_item_id`` (exact copies), and among lines that
  share ``(order_id, line_no)`` only the smallest ``order_item_id`` counts
  (later ids are re-sends).

Both rules are aggregations, not windows: copies and re-sends collapse in
a partial aggregate on each map task before anything is shuffled, so even
a group of copies holding a large share of all rows never lands whole in
one task. The lines cross the network once, keyed by (order_id, line_no);
per-order figures are then aggregated partially again, so what is shuffled
by order_id is one small row per order and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.amounts import QUANTITY_TOTAL, TOTAL, line_amount


def unique_orders(order_headers: DataFrame, condition: Column | None = None) -> DataFrame:
    """One row per order_id. ``condition`` is applied first, so it reaches the scan
    (copies are identical, so filtering before deduplication is the same result)."""
    frame = order_headers if condition is None else order_headers.filter(condition)
    return frame.dropDuplicates(["order_id"])


def counted_lines(order_items: DataFrame) -> DataFrame:
    """Lines that count: per (order_id, line_no) the row with the smallest order_item_id.

    Each column is taken with ``min_by`` on order_item_id, so the values come
    from that one row (exact copies are identical) and the aggregate stays a
    partial hash aggregate.
    """
    values = [c for c in ("product_id", "quantity", "unit_price") if c in order_items.columns]
    return order_items.groupBy("order_id", "line_no").agg(
        F.min("order_item_id").alias("order_item_id"),
        *[F.min_by(c, "order_item_id").alias(c) for c in values],
    ).select("order_item_id", "order_id", "line_no", *values)


def distinct_lines(order_items: DataFrame) -> DataFrame:
    """Every distinct order_item_id (exact copies collapse), re-sends kept."""
    return order_items.dropDuplicates(["order_item_id"])


def order_line_stats(lines: DataFrame) -> DataFrame:
    """Per order_id: item_count, null_amount_lines, total_amount, total_quantity.

    total_amount and total_quantity are null when no line has a value.
    """
    amount = line_amount()
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_if(amount.isNull()).alias("null_amount_lines"),
        F.sum(amount).cast(TOTAL).alias("total_amount"),
        F.sum("quantity").cast(QUANTITY_TOTAL).alias("total_quantity"),
    )


def orders_with_stats(orders: DataFrame, stats: DataFrame) -> DataFrame:
    """Orders left-joined to their line statistics; an order without lines has
    item_count 0 and null totals."""
    joined = orders.join(stats, "order_id", "left")
    return joined.withColumn("item_count", F.coalesce(F.col("item_count"), F.lit(0).cast("bigint"))).withColumn(
        "null_amount_lines", F.coalesce(F.col("null_amount_lines"), F.lit(0).cast("bigint"))
    )
