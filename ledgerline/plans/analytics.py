"""Reconciliation, approximate statistics and forecasting over the sales facts.

* ``region_detail_reconciliation``: per region, the regional detail report's
  total against the order summary's, and the lines that explain the gap
  (lines whose product or category is missing count in one but not the other).
* ``approx_distinct_products``: distinct products per company and month
  from mergeable HyperLogLog sketches (exact for small groups).
* ``approx_order_total_quantiles``: median and 90th percentile of order
  totals per company from mergeable quantile summaries.
* ``monthly_sales_forecast``: next month's sales per company from its
  monthly history (least-squares trend and a three-month average).
* ``monthly_sales_restatement``: how far late orders changed a month's sales.
* ``uploaded_sales_reconciliation``: uploaded monthly figures against booked sales.

All of these aggregate partially before any shuffle, so a company holding
a large share of orders is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import TOTAL, WIDE_TOTAL, line_amount, zero
from ledgerline.functions.periods import as_date, closed_range, month_label
from ledgerline.functions.text import trim_spaces
from ledgerline.operators.canonical import distinct_lines, order_line_stats, orders_with_stats, unique_orders
from ledgerline.operators.hierarchy import join_company, join_org
from ledgerline.operators.ordering import prior_maximum
from ledgerline.plans.reports import DEFAULT_END, DEFAULT_START, line_facts, order_facts, lines_with_orders
from ledgerline.plans.uploads import typed_upload_rows
from ledgerline.sources.tables import Tables

# HyperLogLog sketch size: 2^14 registers, about 0.8% relative error; the
# sketch counts exactly while it holds few distinct values.
SKETCH_LG_K = 14
# Quantile summary accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10000


def region_detail_reconciliation(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per region name: details total, summary total, their difference, and the
    counted lines of the region's orders whose product or category is missing."""
    orders = unique_orders(
        t.order_headers.select("order_id", "department_id", "ordered_at"),
        closed_range("ordered_at", as_date(start), as_date(end)),
    )
    org = join_org(orders, t.departments, t.companies, t.regions).select("order_id", "region_name")
    products = t.products.select("product_id", "product_category_id")
    categories = t.product_categories.select("product_category_id", F.lit(True).alias("_named"))
    named = products.join(categories, "product_category_id").select("product_id", "_named")
    # Lines are reduced to one row per (region, product) before the product
    # join, so a product on a large share of lines adds no join skew.
    per_product = (
        lines_with_orders(t, org)
        .groupBy("region_name", "product_id")
        .agg(F.sum(line_amount()).alias("_amount"), F.count(F.lit(1)).alias("_lines"))
    )
    lines = per_product.join(named, "product_id", "left")
    per_region = lines.groupBy("region_name").agg(
        F.sum(F.when(F.col("_named"), F.col("_amount"))).alias("_details"),
        F.sum("_amount").alias("_summary"),
        F.sum(F.when(F.col("_named").isNull(), F.col("_lines")).otherwise(0)).cast("bigint").alias("_unnamed"),
    )
    regions = t.regions.select(F.col("name").alias("region_name")).distinct()
    joined = regions.join(per_region, "region_name", "left")
    details = F.coalesce(F.col("_details"), zero(WIDE_TOTAL)).cast(WIDE_TOTAL)
    summary = F.coalesce(F.col("_summary"), zero(WIDE_TOTAL)).cast(WIDE_TOTAL)
    return joined.select(
        "region_name",
        details.alias("details_total"),
        summary.alias("summary_total"),
        (summary - details).cast(WIDE_TOTAL).alias("difference"),
        F.coalesce(F.col("_unnamed"), F.lit(0).cast("bigint")).alias("lines_without_product"),
    )


def approx_distinct_products(t: Tables) -> DataFrame:
    """Per company and month: approximate distinct products and exact distinct lines."""
    orders = unique_orders(t.order_headers.select("order_id", "department_id", "ordered_at"))
    companies = t.departments.select("department_id", "company_id")
    keyed = orders.join(companies, "department_id").select(
        "order_id", "company_id", month_label("ordered_at").alias("month")
    )
    lines = distinct_lines(t.order_items.select("order_id", "order_item_id", "product_id")).join(keyed, "order_id")
    return lines.groupBy("company_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", SKETCH_LG_K)).alias("products"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_order_total_quantiles(t: Tables) -> DataFrame:
    """Per company: orders with a priced line, and approximate p50 and p90 of their totals."""
    orders = unique_orders(t.order_headers.select("order_id", "department_id"))
    totals = order_line_stats(line_facts(t)).filter(F.col("total_amount").isNotNull())
    priced = orders.join(totals, "order_id").join(t.departments.select("department_id", "company_id"), "department_id")
    priced = priced.select("company_id", "total_amount", F.col("total_amount").cast("double").alias("_double"))
    marks = priced.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("_double", F.array(F.lit(0.5), F.lit(0.9)), QUANTILE_ACCURACY).alias("_marks"),
    )
    # The summaries hold doubles; the exact total is one that has the found double.
    exact = [F.min(F.when(F.col("_double") == F.col("_marks")[i], F.col("total_amount"))) for i in range(2)]
    return priced.join(marks, "company_id").groupBy("company_id", "orders").agg(
        exact[0].cast(TOTAL).alias("p50"), exact[1].cast(TOTAL).alias("p90")
    )


def monthly_history(t: Tables) -> DataFrame:
    """(company_id, month, month_index, sales) for every company month with an order."""
    orders = unique_orders(t.order_headers.select("order_id", "department_id", "ordered_at"))
    stats = order_line_stats(line_facts(t)).select("order_id", "total_amount")
    joined = orders.join(stats, "order_id", "left").join(
        t.departments.select("department_id", "company_id"), "department_id"
    )
    monthly = joined.groupBy("company_id", month_label("ordered_at").alias("month")).agg(
        F.coalesce(F.sum("total_amount"), zero(WIDE_TOTAL)).cast(WIDE_TOTAL).alias("sales")
    )
    index = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1
    return monthly.withColumn("month_index", index)


def forecast_next_month(history: DataFrame) -> DataFrame:
    """Per company: two forecasts for the month after the last month of ``history``.

    A company's history runs from its first month with an order to that last
    month, the same for all; months without orders count as 0.
    ``trend_forecast`` extends a least-squares line; ``average_forecast`` is
    the mean of the last three months (of all, if there are fewer). Both are
    aggregates, so each company's history is reduced where it lies.
    """
    first = history.groupBy("company_id").agg(F.min("month_index").alias("first_index"))
    last = history.agg(F.max("month_index")).scalar()
    placed = history.join(first, "company_id").withColumn("last_index", last)
    n = (F.col("last_index") - F.col("first_index") + 1).cast("double")
    x = (F.col("month_index") - F.col("first_index") + 1).cast("double")
    y = F.col("sales").cast("double")
    sums = placed.groupBy("company_id", "first_index", "last_index").agg(
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(F.when(F.col("month_index") > F.col("last_index") - 3, y).otherwise(0.0)).alias("last3"),
        F.count(F.lit(1)).alias("months_observed"),
    )
    # x runs 1..n; months without orders contribute y = 0.
    sx, sxx = n * (n + 1) / 2, n * (n + 1) * (2 * n + 1) / 6
    slope = F.when(n > 1, (n * F.col("sxy") - sx * F.col("sy")) / (n * sxx - sx * sx)).otherwise(0.0)
    trend = (F.col("sy") - slope * sx) / n + slope * (n + 1)
    next_index = F.col("last_index") + 1
    next_month = F.format_string("%04d-%02d", F.floor(next_index / 12).cast("int"), (next_index % 12 + 1).cast("int"))
    return sums.select(
        "company_id",
        next_month.alias("next_month"),
        "months_observed",
        F.greatest(trend, F.lit(0.0)).cast("decimal(38,2)").alias("trend_forecast"),
        (F.col("last3") / F.least(n, F.lit(3.0))).cast("decimal(38,2)").alias("average_forecast"),
    )


def monthly_sales_forecast(t: Tables) -> DataFrame:
    return forecast_next_month(monthly_history(t))


def monthly_sales_restatement(t: Tables) -> DataFrame:
    """Per company and month: sales of orders that arrived in time, and of late ones.

    Orders arrive by ascending order_id. One is late if an order of a later
    month, of any company, arrived before it.
    """
    orders = unique_orders(t.order_headers.select("order_id", "department_id", "ordered_at"))
    marked = prior_maximum(orders, "order_id", "ordered_at", "_latest")
    month = month_label("ordered_at")
    late = F.coalesce(F.trunc("_latest", "month") > F.trunc("ordered_at", "month"), F.lit(False))
    arrived = marked.select("order_id", "department_id", month.alias("month"), late.alias("_late"))
    facts = orders_with_stats(arrived, order_line_stats(line_facts(t)))
    placed = facts.join(t.departments.select("department_id", "company_id"), "department_id")

    def sales(amount) -> Column:
        return F.coalesce(F.sum(amount), zero(TOTAL)).cast(TOTAL)

    return placed.groupBy("company_id", "month").agg(
        F.count_if("_late").alias("late_orders"),
        sales(F.when(F.col("_late"), F.col("total_amount"))).alias("late_sales"),
        sales(F.when(~F.col("_late"), F.col("total_amount"))).alias("on_time_sales"),
        sales("total_amount").alias("final_sales"),
    )


def uploaded_sales_reconciliation(t: Tables) -> DataFrame:
    """Per upload, month and company: the uploaded figure, the booked sales and their difference.

    Where an upload repeats a month and company, its last line counts. Names
    compare without outer spaces, and companies that share one add up. A known
    company without sales in the month has booked 0; for an unknown one the
    booked sales and the difference are null.
    """
    loaded, _ = typed_upload_rows(t.csv_uploads)
    uploaded = loaded.groupBy("upload_id", "month", "company").agg(F.max_by("amount", "line_no").alias("uploaded_amount"))
    companies = t.companies.withColumn("name", trim_spaces("name"))
    known = companies.select(F.col("name").alias("company"), F.lit(True).alias("_known")).distinct()
    booked = (
        join_company(order_facts(t), t.departments, companies)
        .groupBy(F.trunc("ordered_at", "month").alias("month"), F.col("company_name").alias("company"))
        .agg(F.sum("total_amount").alias("_booked"))
    )
    amount = F.when(F.col("_known"), F.coalesce(F.col("_booked"), zero(TOTAL))).cast(TOTAL)
    return uploaded.join(known, "company", "left").join(booked, ["month", "company"], "left").select(
        "upload_id", "month", "company", "uploaded_amount",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_company"),
        amount.alias("booked_amount"),
        (F.col("uploaded_amount") - amount).cast(WIDE_TOTAL).alias("difference"),
    )


def run_region_detail_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return region_detail_reconciliation(Tables(spark, folder))


def run_approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_products(Tables(spark, folder))


def run_approx_order_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_order_total_quantiles(Tables(spark, folder))


def run_monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_sales_forecast(Tables(spark, folder))


def run_monthly_sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_sales_restatement(Tables(spark, folder))


def run_uploaded_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return uploaded_sales_reconciliation(Tables(spark, folder))
