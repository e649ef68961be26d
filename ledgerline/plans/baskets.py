"""Which products are ordered together.

An order is a basket of distinct products. Pairs are formed within a basket
only, each once and with the smaller product first, and are counted partially
on every task before they are shuffled, so a product on a large share of all
orders never gathers its orders in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.reports import line_facts
from ledgerline.sources.tables import Tables


def products_ordered_together(t: Tables, partners: int = 10) -> DataFrame:
    """For each product the ``partners`` products that share the most orders with it.

    Ties go to the smaller product id. ``share`` is the part of the product's
    orders that hold the partner too. A product always ordered alone has no row.
    """
    baskets = line_facts(t).select("order_id", "product_id").distinct()
    others = baskets.withColumnRenamed("product_id", "partner_id")
    pairs = (
        baskets.join(others, "order_id").where("product_id < partner_id")
        .groupBy("product_id", "partner_id").agg(F.count(F.lit(1)).alias("shared_orders"))
    )
    both_ways = F.inline(F.array(
        F.struct("product_id", "partner_id", "shared_orders"),
        F.struct(F.col("partner_id").alias("product_id"), F.col("product_id").alias("partner_id"), "shared_orders"),
    ))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "partner_id"))
    nearest = pairs.select(both_ways).withColumn("position", rank).where(F.col("position") <= partners)
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    return nearest.join(orders, "product_id").select(
        "product_id", "partner_id", "position", "shared_orders", "product_orders",
        (F.col("shared_orders") / F.col("product_orders")).alias("share"),
    )


def run_products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    return products_ordered_together(Tables(spark, folder))
