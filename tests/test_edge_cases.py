"""Hand-built tables (all made up for the test) that separate the date modes,
null and zero totals, exact amounts, the extra month and the pivot variants."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline import Tables
from ledgerline.plans import reports

UTC = dt.timezone.utc


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    tables = {
        "regions": ([(1, "East"), (2, "West"), (3, "North")], "region_id long, name string"),
        "companies": (
            [
                (1, 1, "Zeta", "100", "c", "a"),
                (2, 1, 'Acme, "Ltd"', "100", "c", "a"),
                (3, 2, "Late", "100", "c", "a"),
                (4, 2, "Idle", "100", "c", "a"),
            ],
            "company_id long, region_id long, name string, postal_code string, city string, address_line string",
        ),
        "departments": ([(i, i, "Sales") for i in range(1, 5)], "department_id long, company_id long, name string"),
        "employees": ([(1, 1, "Kim", None), (2, 2, "Kim", None)], "employee_id long, department_id long, name string, email string"),
        "product_categories": ([(1, "Parts")], "product_category_id long, name string"),
        "products": (
            [(1, 1, "Bolt", Decimal("9.99"), True), (2, 1, "Nut", Decimal("1.00"), False)],
            "product_id long, product_category_id long, name string, unit_price decimal(12,2), is_active boolean",
        ),
        "order_headers": (
            [
                (1, 1, 1, ts(2024, 1, 1), "confirmed"),
                (2, 1, None, ts(2024, 1, 15), "draft"),
                (3, 2, 2, ts(2024, 3, 31), "cancelled"),
                (4, 2, None, ts(2024, 3, 31, 10), "shipped"),
                (5, 3, None, ts(2024, 4, 29, 23, 59, 59), "delivered"),
                (6, 3, None, ts(2024, 4, 30), "delivered"),
                (7, 1, 1, ts(2023, 12, 31, 23, 59, 59), "delivered"),
                (1, 1, 1, ts(2024, 1, 1), "confirmed"),
            ],
            "order_id long, department_id long, assigned_employee_id long, ordered_at timestamp, status string",
        ),
        "order_items": (
            [
                (11, 1, 1, 1, Decimal("2"), Decimal("10")),
                (12, 1, 2, 2, Decimal("0.25"), Decimal("0.33")),
                (31, 3, 1, 1, Decimal("3"), Decimal("10")),
                (41, 4, 1, 1, Decimal("4"), Decimal("10")),
                (51, 5, 1, 1, Decimal("5"), Decimal("10")),
                (61, 6, 1, 1, Decimal("6"), Decimal("10")),
                (71, 7, 1, 1, Decimal("7"), Decimal("10")),
                (99, 1, 1, 1, Decimal("50"), Decimal("10")),
                (11, 1, 1, 1, Decimal("2"), Decimal("10")),
            ],
            "order_item_id long, order_id long, line_no int, product_id long, quantity decimal(12,2), unit_price decimal(12,2)",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return Tables(spark, str(folder))


def test_closed_range_summary(edge):
    rows = reports.order_summary(edge, "2024-01-01", "2024-03-31").collect()
    got = [(r["order_id"], r["item_count"], r["total_amount"]) for r in rows]
    assert got == [(1, 2, Decimal("20.0825")), (2, 0, None), (3, 1, Decimal("30.0000"))]
    assert rows[1]["employee_name"] is None


def test_whole_days_summary(edge):
    rows = reports.order_summary_whole_days(edge, "2024-01-01", "2024-03-31").collect()
    got = [(r["order_id"], r["item_count"], r["total_amount"], r["employee_name"]) for r in rows]
    assert got == [
        (1, 2, Decimal("20.0825"), "Kim"),
        (2, 0, Decimal("0"), ""),
        (3, 1, Decimal("30"), "Kim"),
        (4, 1, Decimal("40"), ""),
    ]


def test_regional_details(edge):
    rows = reports.order_details_by_region(edge, "East", "2024-01-01", "2024-03-31").collect()
    assert [(r["company_name"], r["line_amount"]) for r in rows] == [
        ('Acme, "Ltd"', Decimal("30")),
        ("Zeta", Decimal("20")),
        ("Zeta", Decimal("0.0825")),
    ]


def test_monthly_sales_reads_into_the_next_month(edge):
    rows = reports.monthly_company_sales(edge, "2024-01-01", "2024-03-31").collect()
    assert [(r["month"], r["company_name"], r["sales"]) for r in rows] == [
        ("2024-01", "Zeta", Decimal("20.0825")),
        ("2024-03", 'Acme, "Ltd"', Decimal("70")),
        ("2024-04", "Late", Decimal("50")),
    ]


def test_calendar_pivot_keeps_extra_month_company_as_zero_row(edge):
    rows = reports.sales_pivot_calendar(edge, "2024-01-01", "2024-03-31").collect()
    got = {r["company_name"]: (r["2024-01"], r["2024-02"], r["2024-03"]) for r in rows}
    assert got == {
        'Acme, "Ltd"': (0, 0, 70),
        "Late": (0, 0, 0),
        "Zeta": (Decimal("20.0825"), 0, 0),
    }
    assert [r["company_name"] for r in rows] == ['Acme, "Ltd"', "Late", "Zeta"]


def test_first_seen_pivot_order(edge):
    monthly = reports.monthly_company_sales(edge, "2024-01-01", "2024-03-31")
    rows = reports.sales_pivot_from_long(monthly, "2024-01-01", "2024-03-31").collect()
    assert [r["company_name"] for r in rows] == ["Zeta", 'Acme, "Ltd"', "Late"]


def test_reversed_range_has_no_month_columns(edge):
    wide = reports.sales_pivot_calendar(edge, "2024-03-01", "2024-01-31")
    assert wide.columns == ["company_id", "company_name"]
    assert reports.company_month_dense(edge, "2024-03-01", "2024-01-31").count() == 0


def test_year_end_and_mid_month_start(edge):
    wide = reports.sales_pivot_calendar(edge, "2023-12-15", "2024-01-20")
    assert wide.columns == ["company_id", "company_name", "2023-12", "2024-01"]
    got = {r["company_name"]: (r["2023-12"], r["2024-01"]) for r in wide.collect()}
    assert got["Zeta"] == (Decimal("70"), Decimal("20.0825"))
