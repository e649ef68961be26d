"""Order-level selections: date modes, enrichment, assignees, lookups.

The three date modes (closed, whole days, month-extended) are kept as
separate named selections because the reports disagree on what an end
date covers; each is a pushed-down timestamp filter on the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import TOTAL, line_amount
from ledgerline.functions.periods import as_date, closed_range, month_extended, month_label, whole_days
from ledgerline.model import ORDER_STATUSES
from ledgerline.operators.canonical import (
    counted_lines,
    order_line_stats,
    orders_with_stats,
    unique_orders,
)
from ledgerline.operators.hierarchy import (
    join_org,
    join_products,
    left_join_nullable,
)
from ledgerline.operators.ordering import prior_maximum
from ledgerline.plans.reports import DEFAULT_END, DEFAULT_START, line_facts
from ledgerline.sources.tables import Tables

ORDER_COLUMNS = ["order_id", "department_id", "assigned_employee_id", "ordered_at", "status"]


def orders_closed_range(t: Tables, start="2024-01-01", end="2024-03-31") -> DataFrame:
    """Orders with start <= ordered_at <= end (end is its own midnight)."""
    return unique_orders(t.order_headers, closed_range("ordered_at", start, end)).select(*ORDER_COLUMNS)


def orders_whole_days(t: Tables, start="2024-01-01", end="2024-03-31") -> DataFrame:
    """Orders on any day from start through the whole end day."""
    return unique_orders(t.order_headers, whole_days("ordered_at", start, end)).select(*ORDER_COLUMNS)


def orders_month_extended(t: Tables, start="2024-01-15", end="2024-01-31") -> DataFrame:
    """Orders from start up to one calendar month after end (day clamped)."""
    return unique_orders(t.order_headers, month_extended("ordered_at", start, end)).select(*ORDER_COLUMNS)


def orders_enriched(t: Tables) -> DataFrame:
    """Every order with its department, company and region resolved by id."""
    org = join_org(unique_orders(t.order_headers), t.departments, t.companies, t.regions)
    return org.select(
        "order_id",
        "ordered_at",
        "status",
        "department_id",
        "department_name",
        "company_id",
        "company_name",
        "region_id",
        "region_name",
    )


def lines_enriched(t: Tables) -> DataFrame:
    """Every counted line with its order time, product, category and exact amount."""
    orders = unique_orders(t.order_headers.select("order_id", "ordered_at"))
    lines = line_facts(t).join(orders, "order_id")
    named = join_products(lines, t.products, t.product_categories)
    return named.select(
        "order_item_id",
        "order_id",
        "line_no",
        "ordered_at",
        "product_id",
        "product_name",
        "category_name",
        "quantity",
        "unit_price",
        "list_price",
        "is_active",
        line_amount().alias("line_amount"),
    )


def orders_with_assignee(t: Tables) -> DataFrame:
    """Every order with its assignee's name; 'unassigned', 'unknown' or 'assigned'."""
    orders = unique_orders(t.order_headers.select("order_id", "assigned_employee_id"))
    names = t.employees.select(
        "employee_id", F.col("name").alias("employee_name"), F.lit(True).alias("_known")
    )
    joined = left_join_nullable(orders, names, "assigned_employee_id", "employee_id")
    assignment = (
        F.when(F.col("assigned_employee_id").isNull(), F.lit("unassigned"))
        .when(F.col("_known").isNull(), F.lit("unknown"))
        .otherwise(F.lit("assigned"))
    )
    return joined.select("order_id", "assigned_employee_id", "employee_name", assignment.alias("assignment"))


def orders_without_lines(t: Tables) -> DataFrame:
    """Orders that no order line names."""
    orders = unique_orders(t.order_headers.select("order_id", "ordered_at", "status"))
    return orders.join(t.order_items.select("order_id"), "order_id", "left_anti")


def lookup_order(t: Tables, order_id: int = 1) -> DataFrame:
    """Zero or one order by id, with its line count and total."""
    key = F.col("order_id") == F.lit(order_id).cast("bigint")
    orders = unique_orders(t.order_headers, key)
    stats = order_line_stats(counted_lines(t.order_items.filter(key)))
    return orders_with_stats(orders, stats).select(
        *ORDER_COLUMNS, "item_count", F.col("total_amount").cast(TOTAL).alias("total_amount")
    )


def region_orders(t: Tables, region: str = "Greywater", start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Orders of the region with exactly this name, in a closed range."""
    regions = t.regions.filter(F.col("name") == F.lit(region))
    orders = unique_orders(
        t.order_headers.select("order_id", "department_id", "ordered_at"),
        closed_range("ordered_at", as_date(start), as_date(end)),
    )
    return join_org(orders, t.departments, t.companies, regions).select("order_id", "company_id", "ordered_at")


def status_mix_by_month(t: Tables) -> DataFrame:
    """Orders per month and stored status spelling, with the normalised spelling
    and whether the stored one is exactly a usual status."""
    orders = unique_orders(t.order_headers.select("order_id", "ordered_at", "status"))
    counted = orders.groupBy(month_label("ordered_at").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    normalized = F.lower(F.regexp_replace(F.col("status"), r"^\s+|\s+$", ""))
    return counted.select(
        "month",
        "status",
        "orders",
        normalized.alias("normalized"),
        (normalized.isin(*ORDER_STATUSES) & (normalized == F.col("status"))).alias("usual"),
    )


def backdated_orders(t: Tables, threshold_hours: int = 24) -> DataFrame:
    """Orders placed more than ``threshold_hours`` before the latest order time
    among orders that arrived earlier (smaller order_id)."""
    orders = unique_orders(t.order_headers.select("order_id", "ordered_at"))
    marked = prior_maximum(orders, "order_id", "ordered_at", "high_water")
    lag_hours = (F.unix_micros("high_water") - F.unix_micros("ordered_at")).cast("double") / F.lit(3_600_000_000.0)
    return (
        marked.filter(F.col("ordered_at") < F.col("high_water") - F.expr(f"INTERVAL {int(threshold_hours)} HOURS"))
        .select("order_id", "ordered_at", "high_water", lag_hours.alias("lag_hours"))
    )


def run_orders_closed_range(spark: SparkSession, folder: str) -> DataFrame:
    return orders_closed_range(Tables(spark, folder))


def run_orders_whole_days(spark: SparkSession, folder: str) -> DataFrame:
    return orders_whole_days(Tables(spark, folder))


def run_orders_month_extended(spark: SparkSession, folder: str) -> DataFrame:
    return orders_month_extended(Tables(spark, folder))


def run_orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return orders_enriched(Tables(spark, folder))


def run_lines_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return lines_enriched(Tables(spark, folder))


def run_orders_with_assignee(spark: SparkSession, folder: str) -> DataFrame:
    return orders_with_assignee(Tables(spark, folder))


def run_orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    return orders_without_lines(Tables(spark, folder))


def run_lookup_order(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_order(Tables(spark, folder))


def run_region_orders(spark: SparkSession, folder: str) -> DataFrame:
    return region_orders(Tables(spark, folder))


def run_status_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return status_mix_by_month(Tables(spark, folder))


def run_backdated_orders(spark: SparkSession, folder: str) -> DataFrame:
    return backdated_orders(Tables(spark, folder))
