"""Physical plan properties that matter at scale, checked on the small tables."""

import contextlib
import io
import re

import pytest

from ledgerline.plans import analytics, orders, reports, sales


def plan_text(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()


FACT_QUERIES = {
    "order_summary": reports.run_order_summary,
    "order_summary_whole_days": reports.run_order_summary_whole_days,
    "order_details_by_region": reports.run_order_details_by_region,
    "monthly_company_sales": reports.run_monthly_company_sales,
    "sales_pivot_calendar": reports.run_sales_pivot_calendar,
    "region_month_sales": sales.run_region_month_sales,
    "category_month_sales": sales.run_category_month_sales,
    "price_deviation_by_product": sales.run_price_deviation_by_product,
    "lines_enriched": orders.run_lines_enriched,
    "approx_distinct_products": analytics.run_approx_distinct_products,
    "region_detail_reconciliation": analytics.run_region_detail_reconciliation,
}


@pytest.mark.parametrize("name", sorted(FACT_QUERIES))
def test_no_python_and_no_single_partition(spark, sf0001, name):
    text = plan_text(FACT_QUERIES[name](spark, sf0001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", text)
    assert "SinglePartition" not in text


@pytest.mark.parametrize(
    "name", ["order_summary", "order_summary_whole_days", "monthly_company_sales", "order_details_by_region"]
)
def test_date_bounds_reach_the_scan(spark, sf0001, name):
    text = plan_text(FACT_QUERIES[name](spark, sf0001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "ordered_at" in line]
    assert pushed and "GreaterThanOrEqual(ordered_at" in pushed[0]


def test_lines_cross_the_network_once_after_collapsing_copies(spark, sf0001):
    text = plan_text(reports.run_order_summary(spark, sf0001), mode="simple")
    physical = text.split("== Physical Plan ==")[-1]
    line_scans = [line for line in physical.splitlines() if "FileScan parquet" in line and "line_no" in line]
    assert len(line_scans) == 1
    line_exchanges = re.findall(r"Exchange hashpartitioning\(order_id#\d+L, line_no#\d+, \d+\)", physical)
    assert len(line_exchanges) == 1
    assert "partial_min_by" in physical
    assert "Union" not in physical


def test_region_name_is_pushed_down(spark, sf0001):
    text = plan_text(reports.run_order_details_by_region(spark, sf0001))
    assert "EqualTo(name,Aldmere)" in text
