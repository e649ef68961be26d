"""A company-by-month sales table kept current by merging recomputed months.

Each batch of new orders touches some calendar months. Only those months
are recomputed, from every order and line loaded so far, and written with
dynamic partition overwrite: the table is partitioned by month, so a
touched month's rows are replaced (changed keys updated, new keys added)
and every other month is left as it is. Rerunning a batch rewrites the
same months with the same rows, so a rerun after a stop leaves the table
as one run would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import TOTAL, WIDE_TOTAL, zero
from ledgerline.functions.periods import UTC, month_label
from ledgerline.operators.canonical import counted_lines, order_line_stats, orders_with_stats, unique_orders
from ledgerline.operators.hierarchy import join_company
from ledgerline.session import run_folder
from ledgerline.sources.tables import Tables

TABLE_SCHEMA = "company_name string, sales decimal(35,4), month string"


def monthly_sales_for_months(
    orders: DataFrame, lines: DataFrame, departments: DataFrame, companies: DataFrame, months: DataFrame
) -> DataFrame:
    """(month, company_name, sales) for the given months, from all orders and lines."""
    kept = unique_orders(orders).withColumn("month", month_label("ordered_at")).join(months, "month", "left_semi")
    touched = lines.join(kept.select("order_id"), "order_id", "left_semi")
    facts = orders_with_stats(kept, order_line_stats(counted_lines(touched)))
    joined = join_company(facts, departments, companies)
    return joined.groupBy("month", "company_name").agg(
        F.coalesce(F.sum("total_amount"), zero(WIDE_TOTAL)).cast(TOTAL).alias("sales")
    )


def merge_batch(
    target: str, new_orders: DataFrame, orders: DataFrame, lines: DataFrame, departments: DataFrame, companies: DataFrame
) -> None:
    """Recompute the months ``new_orders`` touch and replace them in ``target``."""
    months = new_orders.select(month_label("ordered_at").alias("month")).distinct()
    rows = monthly_sales_for_months(orders, lines, departments, companies, months)
    (
        rows.select("company_name", "sales", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(target)
    )


def read_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(target).select("month", "company_name", "sales")


def load_in_two_batches(t: Tables, target: str, split: dt.datetime) -> DataFrame:
    """Orders before ``split`` first, then the later ones; lines are all delivered."""
    headers = t.order_headers
    early = headers.filter(F.col("ordered_at") < F.lit(split))
    late = headers.filter(F.col("ordered_at") >= F.lit(split))
    lines = t.order_items
    merge_batch(target, early, early, lines, t.departments, t.companies)
    merge_batch(target, late, headers, lines, t.departments, t.companies)
    return read_table(t.spark, target)


def run_monthly_sales_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return load_in_two_batches(t, run_folder(spark, "monthly_sales"), dt.datetime(2025, 1, 1, tzinfo=UTC))
