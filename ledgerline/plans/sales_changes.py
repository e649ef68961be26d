"""Why figures moved: changed order lines, and what drives a change in sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import WIDE_TOTAL, line_amount, zero
from ledgerline.operators.canonical import unique_orders
from ledgerline.operators.changes import compare_extracts
from ledgerline.plans.reports import lines_with_orders
from ledgerline.sources.tables import Tables


def changed_lines(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Order lines that differ between two extracts, with their amounts in both."""
    changes = compare_extracts(earlier, later, ["order_id", "line_no"], ["product_id", "quantity", "unit_price"])
    return changes.select(
        "order_id", "line_no", "change", "changed_columns",
        *[line_amount(F.col(f"{side}.quantity"), F.col(f"{side}.unit_price")).alias(f"amount_{side}") for side in ("before", "after")],
    )


def sales_change_drivers(t: Tables, year: int) -> DataFrame:
    """Each company's sales of the year before and of ``year``, and what makes up the difference.

    Products sold in one of the years only are new or dropped. For every other product, the
    change in quantity at the old average price is the volume effect, and the rest is the
    price effect; a product whose old quantities add up to 0 has a price effect alone.
    Lines without a quantity or price don't count.
    """
    orders = unique_orders(
        t.order_headers.select("order_id", "department_id", "ordered_at"), F.year("ordered_at").isin(year - 1, year)
    )
    placed = orders.join(t.departments.select("department_id", "company_id"), "department_id").select(
        "order_id", "company_id", (F.year("ordered_at") == year).alias("_later")
    )
    lines = lines_with_orders(t, placed).where("quantity is not null and unit_price is not null")
    figures = []
    for side, within in (("0", ~F.col("_later")), ("1", F.col("_later"))):
        figures += [
            F.count_if(within).alias(f"n{side}"),
            F.sum(F.when(within, F.col("quantity"))).alias(f"q{side}"),
            F.coalesce(F.sum(F.when(within, line_amount())), zero(WIDE_TOTAL)).cast(WIDE_TOTAL).alias(f"s{side}"),
        ]
    products = lines.groupBy("company_id", "product_id").agg(*figures)
    both = (F.col("n0") > 0) & (F.col("n1") > 0)
    q0, q1, s0 = (F.col(c).cast("double") for c in ("q0", "q1", "s0"))
    volume = F.when(both & (F.col("q0") != 0), (q1 - q0) * s0 / F.nullif(q0, F.lit(0.0))).otherwise(0.0)
    price = F.when(both, (F.col("s1") - F.col("s0")).cast("double") - F.col("_volume")).otherwise(0.0)

    def total(amount):
        return F.coalesce(F.sum(amount), zero(WIDE_TOTAL)).cast(WIDE_TOTAL)

    return products.withColumn("_volume", volume).withColumn("_price", price).groupBy("company_id").agg(
        total("s0").alias("sales_before"),
        total("s1").alias("sales_after"),
        total(F.when(F.col("n0") == 0, F.col("s1"))).alias("new_products"),
        total(F.when(F.col("n1") == 0, -F.col("s0"))).alias("dropped_products"),
        F.sum("_volume").alias("volume_effect"),
        F.sum("_price").alias("price_effect"),
    )


def run_sales_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return sales_change_drivers(Tables(spark, folder), 2025)
