"""Sales analytics over counted orders and lines.

Per-order figures (line counts, totals), sales by company, region,
category, employee and status, price deviations and sales of inactive
products. Unless a report says otherwise its range covers whole days,
start <= ordered_at < end + 1 day (UTC).

Aggregations run after a single shuffle of the lines on ``order_id``;
where a report groups lines by a skewed key (one product carries about a
tenth of all lines) the lines are pre-aggregated on that key before the
dimension join, so the hot key is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import QUANTITY_TOTAL, TOTAL, WIDE_TOTAL, line_amount, zero
from ledgerline.functions.periods import as_date, month_label, whole_days
from ledgerline.model import ORDER_STATUSES
from ledgerline.operators.canonical import order_line_stats, orders_with_stats, unique_orders
from ledgerline.operators.hierarchy import join_company, join_org
from ledgerline.plans.reports import DEFAULT_END, DEFAULT_START, line_facts, order_facts, lines_with_orders
from ledgerline.sources.tables import Tables


def order_line_counts(t: Tables) -> DataFrame:
    """Per order: counted lines (0 when none) and how many lack a quantity or price."""
    facts = orders_with_stats(
        unique_orders(t.order_headers.select("order_id")), order_line_stats(line_facts(t))
    )
    return facts.select("order_id", "item_count", "null_amount_lines")


def order_totals(t: Tables) -> DataFrame:
    """Per order: exact total of line amounts and of quantities (null when no value)."""
    facts = orders_with_stats(
        unique_orders(t.order_headers.select("order_id")), order_line_stats(line_facts(t))
    )
    return facts.select(
        "order_id",
        F.col("total_amount").cast(TOTAL).alias("total_amount"),
        F.col("total_quantity").cast(QUANTITY_TOTAL).alias("total_quantity"),
    )


def _sum_zero(col, dtype=TOTAL):
    return F.coalesce(F.sum(col), zero(dtype)).cast(dtype)


def company_month_status_sales(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per company and month, one sales column per usual status, ``other`` for
    every other spelling, and the total. Status must match exactly."""
    facts = order_facts(t, whole_days("ordered_at", as_date(start), as_date(end)))
    joined = join_company(facts, t.departments, t.companies)
    status = F.col("status")
    columns = [
        _sum_zero(F.when(status == F.lit(s), F.col("total_amount"))).alias(s) for s in ORDER_STATUSES
    ]
    other = _sum_zero(F.when(~status.isin(*ORDER_STATUSES), F.col("total_amount"))).alias("other")
    return joined.groupBy("company_id", month_label("ordered_at").alias("month")).agg(
        *columns, other, _sum_zero(F.col("total_amount")).alias("total")
    )


def region_month_sales(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per region and month: orders, counted lines and sales."""
    facts = order_facts(t, whole_days("ordered_at", as_date(start), as_date(end)))
    joined = join_org(facts, t.departments, t.companies, t.regions)
    return joined.groupBy("region_name", month_label("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_count").cast("bigint").alias("lines"),
        _sum_zero(F.col("total_amount")).alias("sales"),
    )


def category_month_sales(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per product category and month: lines, quantity and sales."""
    orders = unique_orders(
        t.order_headers.select("order_id", "ordered_at"), whole_days("ordered_at", as_date(start), as_date(end))
    )
    lines = lines_with_orders(t, orders)
    monthly = lines.groupBy("product_id", month_label("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum(line_amount()).alias("sales"),
    )
    cats = t.product_categories.select("product_category_id", F.col("name").alias("category_name"))
    named = monthly.join(t.products.select("product_id", "product_category_id"), "product_id").join(
        cats, "product_category_id"
    )
    return named.groupBy("category_name", "month").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast(QUANTITY_TOTAL).alias("quantity"),
        F.sum("sales").cast(TOTAL).alias("sales"),
    )


def employee_month_sales(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per department, assigned employee (null: unassigned) and month: orders and sales."""
    facts = order_facts(t, whole_days("ordered_at", as_date(start), as_date(end)))
    joined = facts.join(t.departments.select("department_id"), "department_id")
    return joined.groupBy(
        "department_id", "assigned_employee_id", month_label("ordered_at").alias("month")
    ).agg(F.count(F.lit(1)).alias("orders"), _sum_zero(F.col("total_amount")).alias("sales"))


def price_deviation_by_product(t: Tables) -> DataFrame:
    """How often and by how much line prices depart from each product's list price.

    Lines are first reduced to one row per (product, line price), which
    collapses a hot product to a handful of rows before the join.
    """
    priced = line_facts(t).filter(F.col("unit_price").isNotNull())
    per_price = priced.groupBy("product_id", "unit_price").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("qty")
    )
    joined = per_price.join(
        t.products.select("product_id", F.col("unit_price").alias("list_price")), "product_id"
    )
    diff = (F.col("unit_price") - F.col("list_price")).cast("decimal(13,2)")
    return joined.groupBy("product_id").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("unit_price") != F.col("list_price"), F.col("n")).otherwise(0)).cast("bigint").alias(
            "deviating_lines"
        ),
        F.min(diff).alias("min_diff"),
        F.max(diff).alias("max_diff"),
        F.coalesce(F.sum(diff * F.col("qty")), zero(WIDE_TOTAL)).cast(WIDE_TOTAL).alias("revenue_gap"),
    )


def inactive_product_sales(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per inactive product and month: counted lines and their sales."""
    orders = unique_orders(
        t.order_headers.select("order_id", "ordered_at"), whole_days("ordered_at", as_date(start), as_date(end))
    )
    inactive = t.products.filter(~F.col("is_active")).select("product_id")
    lines = lines_with_orders(t, orders).join(inactive, "product_id")
    return lines.groupBy("product_id", month_label("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).cast(TOTAL).alias("sales")
    )


def run_order_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return order_line_counts(Tables(spark, folder))


def run_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return order_totals(Tables(spark, folder))


def run_company_month_status_sales(spark: SparkSession, folder: str) -> DataFrame:
    return company_month_status_sales(Tables(spark, folder))


def run_region_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    return region_month_sales(Tables(spark, folder))


def run_category_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    return category_month_sales(Tables(spark, folder))


def run_employee_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    return employee_month_sales(Tables(spark, folder))


def run_price_deviation_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return price_deviation_by_product(Tables(spark, folder))


def run_inactive_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return inactive_product_sales(Tables(spark, folder))
