"""The backlog run: every request answered once, stops and failures survived; jobs at the same time."""

import os

import pytest

from ledgerline import Tables
from ledgerline.plans import  reports
from ledgerline.session import run_folder
from ledgerline.sources.by_order import forget_by_order, store_by_order


class Stopped(BaseException):
    """Stands for a program that is ended from outside."""


def small(spark, folder):
    """A few requests made up for the test: two that can't run, one unknown report, one that is done."""
    t = Tables(spark, folder)
    rows = [
        (1, "order_summary", "2024-01-01", "2024-02-01", None), (2, "order_summary_job", " 2024-01-01", "2024-01-09", None),
        (3, "order_details_by_region", "2024-01-01", "2024-06-30", " Aldmere "), (4, "monthly_company_sales", "2024-03-01", "2024-03-31", None),
        (5, "sales_pivot_calendar", "2024-03-01", "2024-05-31", None), (6, "order_summary", "2024/01/01", "2024-02-01", None),
        (7, "weather", "2024-01-01", "2024-02-01", None), (8, "order_summary", "1990-01-01", "1990-02-01", None),
        (9, "order_summary", "2024-01-01", "2024-02-01", None),
    ]
    requests = spark.createDataFrame(rows, "request_id long, report string, start_date string, end_date string, region string")
    done = t.report_jobs.limit(0).unionByName(
        spark.createDataFrame([(50, 1, 9, "running"), (50, 2, 9, "completed"), (51, 1, 1, "completed"), (51, 2, 1, "failed")],
                              "job_id long, seq int, request_id long, status string"),
        allowMissingColumns=True,
    )
    return t.with_table("report_requests", requests).with_table("report_jobs", done)


def test_orders_stored_by_order_join_without_a_shuffle(spark, sf001):
    t = Tables(spark, sf001)
    stored = store_by_order(t, "test_by_order", run_folder(spark, "test-by-order"))
    try:
        report = reports.order_summary(stored)
        expected = reports.order_summary(t)
        assert report.collect() == expected.collect()

        def shuffles(df):
            return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("hashpartitioning(order_id")

        assert shuffles(expected) > 0 and shuffles(report) == 0
    finally:
        forget_by_order(t, "test_by_order")
