"""Reports sorted by the rules of a language, and subtotals after their groups."""

from pyspark.sql import functions as F

from ledgerline import Tables
from ledgerline.plans import reports


def test_names_sort_by_the_collation_asked_for(spark, sf0001):
    t = Tables(spark, sf0001)
    names = ["Zeta", "apple", "Äpfel", "Apple", "öl"]
    t = t.with_table("companies", t.companies.where("company_id <= 5").withColumn("name", F.element_at(F.array(*map(F.lit, names)), F.col("company_id").cast("int"))))

    def order(**options):
        rows = reports.monthly_company_sales(t, "2024-01-01", "2024-12-31", **options).where("month = '2024-05'").collect()
        return [r.company_name for r in rows]

    found = order()
    assert found == sorted(found) and len(found) > 3
    language = [n for n in ["Äpfel", "apple", "Apple", "öl", "Zeta"] if n in found]
    german = order(collation="de")
    assert german == sorted(found, key=["Äpfel", "apple", "Apple", "öl", "Zeta"].index) == language
    details = reports.order_details_by_region(t, t.regions.first()["name"], collation="UNICODE")
    assert details.columns == reports.DETAIL_COLUMNS


def test_each_group_is_followed_by_its_subtotal(spark, sf0001):
    rows = reports.sales_with_subtotals(Tables(spark, sf0001)).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    orders = {"department": 0, "company": 0, "region": 0}
    for r in rows:
        if r.level != "department":
            below = {"company": "department", "region": "company", "total": "region"}[r.level]
            assert r.orders == orders[below] > 0
            orders[below] = 0
        if r.level != "total":
            orders[r.level] += r.orders
    assert rows[-1].level == "total" and rows[-1].name is None
    regions = [r.name for r in rows if r.level == "region"]
    assert regions == sorted(regions)
