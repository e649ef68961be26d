"""Approximate statistics within their stated error; forecasts against a
plain least-squares fit."""

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import numpy as np

from conftest import duck, odd_dir
from ledgerline import Tables
from ledgerline.plans import analytics

CANONICAL = """
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_item_id) AS rn
                     FROM order_items) WHERE rn = 1)
"""


def test_distinct_products_within_error(spark, sf001):
    got = {(r["company_id"], r["month"]): (r["products"], r["lines"]) for r in analytics.run_approx_distinct_products(spark, sf001).collect()}
    want = duck(sf001).execute("""
        WITH o AS (SELECT DISTINCT * FROM order_headers)
        SELECT d.company_id, strftime(timezone('UTC', o.ordered_at), '%Y-%m') AS month,
               count(DISTINCT i.product_id), count(DISTINCT i.order_item_id)
        FROM order_items i JOIN o ON o.order_id = i.order_id JOIN departments d ON d.department_id = o.department_id
        GROUP BY 1, 2""").fetchall()
    assert len(got) == len(want)
    within = 0
    for company, month, products, lines in want:
        est, n = got[(company, month)]
        assert n == lines
        if products <= 100:
            assert est == products
        err = abs(est - products) / products
        assert err <= 0.15
        within += err <= 0.05
    assert within >= 0.95 * len(want)


def test_quantiles_are_order_totals_of_the_right_rank(spark):
    for folder in [odd_dir()]:
        rows = analytics.run_approx_order_total_quantiles(spark, folder).collect()
        totals = duck(folder).execute(CANONICAL + """
            SELECT d.company_id, sum(l.quantity * l.unit_price) AS total
            FROM o JOIN departments d ON d.department_id = o.department_id JOIN l ON l.order_id = o.order_id
            GROUP BY o.order_id, d.company_id HAVING count(l.quantity * l.unit_price) > 0""").fetchall()
        by_company = {}
        for company, total in totals:
            by_company.setdefault(company, []).append(total)
        assert len(rows) == len(by_company)
        for r in rows:
            values = sorted(by_company[r["company_id"]])
            n = len(values)
            assert r["orders"] == n
            for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
                target = math.ceil(q * n)
                slack = max(1, int(0.01 * n))
                ranks = [i + 1 for i, v in enumerate(values) if v == got]
                assert ranks and any(abs(rank - target) <= slack for rank in ranks)


def test_forecast_matches_least_squares(spark, sf001):
    t = Tables(spark, sf001)
    history = analytics.monthly_history(t).collect()
    forecast = {r["company_id"]: r for r in analytics.monthly_sales_forecast(t).collect()}
    series = {}
    for r in history:
        series.setdefault(r["company_id"], {})[r["month_index"]] = float(r["sales"])
    last = max(r["month_index"] for r in history)
    for company, months in series.items():
        ys = np.array([months.get(m, 0.0) for m in range(min(months), last + 1)])
        slope, intercept = np.polyfit(np.arange(len(ys), dtype=float), ys, 1)
        want = max(intercept + slope * len(ys), 0.0)
        assert abs(float(forecast[company]["trend_forecast"]) - want) <= max(1.0, 1e-6 * abs(want))
        assert abs(float(forecast[company]["average_forecast"]) - ys[-3:].mean()) <= 0.01


def test_forecast_of_inactive_and_new_companies(spark):
    # Made-up histories: company 1 stopped early, company 2 has three months, company 3 one.
    month = 2024 * 12
    rows = [(1, month, 90.0), (1, month + 1, 90.0), (2, month + 9, 10.0), (2, month + 10, 20.0), (2, month + 11, 30.0), (3, month + 11, 7.0)]
    history = spark.createDataFrame(rows, "company_id long, month_index int, sales double")
    found = {r["company_id"]: r for r in analytics.forecast_next_month(history).collect()}
    assert {r["next_month"] for r in found.values()} == {"2025-01"}
    assert found[1]["average_forecast"] == 0 and found[1]["trend_forecast"] == 0
    assert (found[2]["trend_forecast"], found[2]["average_forecast"]) == (40, 20)
    assert found[3]["trend_forecast"] == found[3]["average_forecast"] == 7


def test_uploaded_figures_against_booked_sales(spark, tmp_path):
    """All rows are made up for this test."""
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    day = datetime(2024, 3, 5, tzinfo=timezone.utc)
    table("csv_uploads", [(1, i, line) for i, line in enumerate(
        ["month,company,amount", "2024-03,Elm ,1.00", "2024-03,Elm,25.00", "2024-04,Elm,3.00", "2024-03,Oak,4.00", "2024-03,elm,x"], 1
    )], "upload_id long, line_no int, line string")
    table("companies", [(1, " Elm", 1), (2, "Elm", 1)], "company_id long, name string, region_id long")
    table("departments", [(1, 1, "A"), (2, 2, "A")], "department_id long, company_id long, name string")
    table("order_headers", [(1, 1, None, day, "new"), (1, 1, None, day, "new"), (2, 2, None, day, "void")],
          "order_id long, department_id long, assigned_employee_id long, ordered_at timestamp, status string")
    table("order_items", [(1, 1, 1, 1, Decimal(2), Decimal(5)), (2, 1, 1, 1, Decimal(9), Decimal(9)), (3, 2, 1, 1, Decimal(1), Decimal(7))],
          "order_item_id long, order_id long, line_no int, product_id long, quantity decimal(12,2), unit_price decimal(12,2)")
    got = analytics.run_uploaded_sales_reconciliation(spark, str(tmp_path)).orderBy("month", "company").collect()
    assert [tuple(r) for r in got] == [
        (1, date(2024, 3, 1), "Elm", Decimal(25), True, Decimal(17), Decimal(8)),
        (1, date(2024, 3, 1), "Oak", Decimal(4), False, None, None),
        (1, date(2024, 4, 1), "Elm", Decimal(3), True, Decimal(0), Decimal(3)),
    ]
