"""The end-to-end sales reports.

* ``order_summary``: one row per order in a closed range, with organisation
  names, line count and exact total (null total when an order has no line).
* ``order_summary_whole_days``: the same over whole days, the date as text,
  empty employee names and zero totals instead of nulls.
* ``order_details_by_region``: every counted line of one region's orders.
* ``monthly_company_sales``: sales per calendar month and company name,
  reading from start up to one month past the end date.
* ``sales_pivot_calendar``: company by calendar month, cells summed, gaps 0.
* ``sales_pivot_from_long``: the monthly report reshaped onto calendar
  months, rows in order of first appearance, the last value of a cell winning.

Each builder takes a :class:`~ledgerline.Tables` and typed parameters and
returns a lazy, sorted DataFrame; ``run_*`` functions take a session and a
folder of tables and use the example range 2024-01-01 to 2024-12-31.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import TOTAL, WIDE_TOTAL, zero
from ledgerline.functions.periods import (
    as_date,
    calendar_months,
    closed_range,
    day_label,
    month_extended,
    month_label,
    whole_days,
)
from ledgerline.functions.text import name_order
from ledgerline.operators.canonical import (
    counted_lines,
    order_line_stats,
    orders_with_stats,
    unique_orders,
)
from ledgerline.operators.hierarchy import (
    join_company,
    join_org,
    join_products,
    with_assignee_name,
)
from ledgerline.operators.ordering import number_rows
from ledgerline.sources.tables import Tables

DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-12-31"
DEFAULT_REGION = "Aldmere"

SUMMARY_COLUMNS = [
    "order_id",
    "ordered_at",
    "status",
    "region_name",
    "company_name",
    "department_name",
    "employee_name",
    "item_count",
    "total_amount",
]
DETAIL_COLUMNS = [
    "company_name",
    "department_name",
    "category_name",
    "ordered_at",
    "product_name",
    "quantity",
    "unit_price",
    "line_amount",
]


def line_facts(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Counted lines, of the given orders only if there are any given.

    The lines meet the orders before they are counted: that moves each line once,
    by order_id, and everything per order or order line that follows stays in place.
    """
    lines = t.order_items.select("order_item_id", "order_id", "line_no", "product_id", "quantity", "unit_price")
    if orders is not None:
        lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    return counted_lines(lines)


def lines_with_orders(t: Tables, orders: DataFrame) -> DataFrame:
    """Counted lines with the columns of their orders (one row per order_id).

    Lines and orders are joined once, before lines are counted. The order's columns are
    keys of that count beside (order_id, line_no): they follow from the order, so they
    split no group, and the rows stay where the join put them.
    """
    lines = t.order_items.select("order_item_id", "order_id", "line_no", "product_id", "quantity", "unit_price")
    values = ["product_id", "quantity", "unit_price"]
    return lines.join(orders, "order_id").groupBy("line_no", *orders.columns).agg(
        *[F.min_by(c, "order_item_id").alias(c) for c in values]
    )


def order_facts(t: Tables, condition: Column | None = None) -> DataFrame:
    """Unique orders (optionally filtered first) with their line statistics."""
    orders = unique_orders(t.order_headers, condition)
    lines = line_facts(t, None if condition is None else orders)
    return orders_with_stats(orders, order_line_stats(lines))


def _joined_before(t: Tables, name: str, condition: Column | None) -> DataFrame | None:
    """Rows that :mod:`ledgerline.plans.prepared` has stored, in the range asked for."""
    rows = t.given(name)
    return rows if rows is None or condition is None else rows.where(condition)


def company_orders(t: Tables, condition: Column | None) -> DataFrame:
    """Orders with their line statistics, department and company."""
    rows = _joined_before(t, "company_orders", condition)
    return join_company(order_facts(t, condition), t.departments, t.companies) if rows is None else rows


def summary_rows(t: Tables, condition: Column | None) -> DataFrame:
    rows = _joined_before(t, "summary_rows", condition)
    if rows is not None:
        return rows
    facts = order_facts(t, condition)
    org = join_org(facts, t.departments, t.companies, t.regions)
    return with_assignee_name(org, t.employees)


def order_summary(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per order with start <= ordered_at <= end (closed; dates are midnights)."""
    rows = summary_rows(t, closed_range("ordered_at", as_date(start), as_date(end)))
    return rows.select(
        *SUMMARY_COLUMNS[:-1], F.col("total_amount").cast(TOTAL).alias("total_amount")
    ).orderBy("ordered_at", "order_id")


def order_summary_whole_days(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Orders on any day from start through the whole end day; date as text,
    '' for no employee and 0 for no priced line."""
    rows = summary_rows(t, whole_days("ordered_at", as_date(start), as_date(end)))
    return rows.orderBy("ordered_at", "order_id").select(
        "order_id",
        day_label("ordered_at").alias("ordered_date"),
        "status",
        "region_name",
        "company_name",
        "department_name",
        F.coalesce(F.col("employee_name"), F.lit("")).alias("employee_name"),
        "item_count",
        F.coalesce(F.col("total_amount"), zero(TOTAL)).cast(TOTAL).alias("total_amount"),
    )


def detail_rows(t: Tables, regions: DataFrame, condition: Column | None) -> DataFrame:
    """Counted lines of the orders that meet ``condition`` and whose region is in ``regions``,
    with organisation, product and category names; unsorted."""
    orders = unique_orders(t.order_headers, condition)
    org = join_org(orders, t.departments, t.companies, regions)
    named = org.select("order_id", "ordered_at", "region_name", "company_name", "department_name")
    return join_products(lines_with_orders(t, named), t.products, t.product_categories).withColumn(
        "line_amount", (F.col("quantity") * F.col("unit_price")).cast("decimal(25,4)")
    )


DETAIL_SORT_KEYS = ["company_name", "department_name", "category_name", "ordered_at", "product_name", "order_id", "line_no"]


def detail_order(collation: str | None = None) -> list[Column]:
    """Ascending with nulls last, as the source database sorts (a department name may be null)."""
    return [name_order(c, collation if c.endswith("_name") else None) for c in DETAIL_SORT_KEYS]


def order_details_by_region(
    t: Tables, region=DEFAULT_REGION, start=DEFAULT_START, end=DEFAULT_END, collation: str | None = None
) -> DataFrame:
    """Every counted line of the named region's orders in a closed range.

    The region name matches exactly (case and spaces matter) and is bound as
    a value. Rows sort by company, department, category, time and product,
    ties broken by order and line number; names by ``collation`` if given.
    """
    in_range = closed_range("ordered_at", as_date(start), as_date(end))
    rows = _joined_before(t, "detail_rows", (F.col("region_name") == F.lit(region)) & in_range)
    if rows is None:
        rows = detail_rows(t, t.regions.filter(F.col("name") == F.lit(region)), in_range)
    return rows.orderBy(*detail_order(collation)).select(*DETAIL_COLUMNS)


def monthly_company_sales(
    t: Tables, start=DEFAULT_START, end=DEFAULT_END, collation: str | None = None
) -> DataFrame:
    """(month, company_name, sales) for every pair with an order in
    start <= ordered_at < end + 1 month; companies sharing a name merge. Names
    sort by ``collation`` if given."""
    joined = company_orders(t, month_extended("ordered_at", as_date(start), as_date(end)))
    return (
        joined.groupBy(month_label("ordered_at").alias("month"), "company_name")
        .agg(F.coalesce(F.sum("total_amount"), zero(WIDE_TOTAL)).cast(TOTAL).alias("sales"))
        .orderBy("month", name_order("company_name", collation))
    )


def company_month_long(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """(company_id, company_name, month, sales) over the month-extended range."""
    joined = company_orders(t, month_extended("ordered_at", as_date(start), as_date(end)))
    return joined.groupBy("company_id", "company_name", month_label("ordered_at").alias("month")).agg(
        F.coalesce(F.sum("total_amount"), zero(WIDE_TOTAL)).cast(WIDE_TOTAL).alias("sales")
    )


def pivot_months(long: DataFrame, keys: list[str], months: list[str], value: Column) -> DataFrame:
    """Pivot ``long`` (one row per key and month) onto the given month columns.

    Groups with no row in any of the months still get a row; empty cells
    are 0. The month list is passed in, so Spark needs no job to discover it.
    """
    wide = long.groupBy(*keys).pivot("month", months).agg(value)
    return wide.fillna(0, subset=months) if months else wide


def sales_pivot_calendar(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Company by every calendar month from start's to end's, cells summed.

    Orders are read month-extended, so a company whose only orders fall in
    the month after ``end`` gets an all-zero row. Rows sort by name, then id.
    """
    months = calendar_months(as_date(start), as_date(end))
    long = company_month_long(t, start, end)
    wide = pivot_months(long, ["company_id", "company_name"], months, F.sum("sales"))
    return wide.select(
        "company_id", "company_name", *[F.col(f"`{m}`").cast(WIDE_TOTAL).alias(m) for m in months]
    ).orderBy("company_name", "company_id")


def company_month_dense(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The calendar pivot in long form: every company of the pivot by every month."""
    months = calendar_months(as_date(start), as_date(end))
    wide = sales_pivot_calendar(t, start, end)
    if not months:
        return wide.select(
            "company_id", "company_name", F.lit(None).cast("string").alias("month"), zero(WIDE_TOTAL).alias("sales")
        ).limit(0)
    return wide.unpivot(["company_id", "company_name"], months, "month", "sales").select(
        "company_id", "company_name", "month", F.col("sales").cast(WIDE_TOTAL).alias("sales")
    )


def company_total_sales(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per company (id and name): months with orders, the total over the
    calendar months of the range, and the total of the extra month after it."""
    months = calendar_months(as_date(start), as_date(end))
    long = company_month_long(t, start, end)
    in_range = F.col("month").isin(months) if months else F.lit(False)
    return long.groupBy("company_id", "company_name").agg(
        F.count_distinct("month").alias("months_with_orders"),
        F.coalesce(F.sum(F.when(in_range, F.col("sales"))), zero(WIDE_TOTAL)).cast(WIDE_TOTAL).alias("total"),
        F.coalesce(F.sum(F.when(~in_range, F.col("sales"))), zero(WIDE_TOTAL)).cast(WIDE_TOTAL).alias(
            "extra_month_total"
        ),
    )


def sales_pivot_from_long(long: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Reshape (month, company_name, sales) rows onto calendar months.

    Rows follow the order in which companies first appear in ``long``'s
    (month, company_name) order, i.e. by ``first_month`` then name; when a
    cell is given twice the later row wins; months outside the calendar
    range get no column, though their companies keep a row.
    """
    months = calendar_months(as_date(start), as_date(end))
    position = F.struct("month", "company_name")
    wide = pivot_months(long, ["company_name"], months, F.max_by("sales", position))
    first = long.groupBy("company_name").agg(F.min("month").alias("first_month"))
    return (
        wide.join(first, "company_name")
        .select("first_month", "company_name", *[F.col(f"`{m}`").cast(TOTAL).alias(m) for m in months])
        .orderBy("first_month", "company_name")
    )


def sales_with_subtotals(t: Tables, start=DEFAULT_START, end=DEFAULT_END, collation: str = "UNICODE") -> DataFrame:
    """Orders and sales per department over whole days, a subtotal after each company and each
    region, and the total last, numbered as printed. Names sort by ``collation``, equal ones by id.
    No order, no row."""
    facts = order_facts(t, whole_days("ordered_at", as_date(start), as_date(end)))
    levels = ["region", "company", "department"]
    keyed = join_org(facts, t.departments, t.companies, t.regions).select(
        *[F.struct(F.col(f"{x}_id").alias("id"), F.col(f"{x}_name").alias("name")).alias(x) for x in levels], "total_amount"
    )
    rows = keyed.rollup(*levels).agg(
        F.grouping_id().alias("above"),  # 0 for a department, 1, 3 and 7 for what is above it
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), zero(WIDE_TOTAL)).cast(WIDE_TOTAL).alias("sales"),
    )
    order = []
    for level, group in zip(levels, (7, 3, 1)):
        order += [F.col("above") >= group, name_order(f"{level}.name", collation), F.col(f"{level}.id")]
    level = F.when(F.col("above") == 0, "department").when(F.col("above") == 1, "company").when(F.col("above") == 3, "region")
    return number_rows(rows, order, "line_no").select(
        F.col("line_no").cast("int").alias("line_no"),
        F.coalesce(level, F.lit("total")).alias("level"),
        *[F.col(f"{x}.id").alias(f"{x}_id") for x in levels],
        F.when(F.col("above") == 0, F.col("department.name")).when(F.col("above") == 1, F.col("company.name"))
        .otherwise(F.col("region.name")).alias("name"),
        "orders", "sales",
    )


def run_sales_report_with_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return sales_with_subtotals(Tables(spark, folder))


def run_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return order_summary(Tables(spark, folder))


def run_order_summary_whole_days(spark: SparkSession, folder: str) -> DataFrame:
    return order_summary_whole_days(Tables(spark, folder))


def run_order_details_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return order_details_by_region(Tables(spark, folder))


def run_monthly_company_sales(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_company_sales(Tables(spark, folder))


def run_sales_pivot_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return sales_pivot_calendar(Tables(spark, folder))


def run_sales_pivot_from_long(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_pivot_from_long(monthly_company_sales(t))


def run_company_month_dense(spark: SparkSession, folder: str) -> DataFrame:
    return company_month_dense(Tables(spark, folder))


def run_company_total_sales(spark: SparkSession, folder: str) -> DataFrame:
    return company_total_sales(Tables(spark, folder))
