"""Merged masters: nothing refers to a merged row, no order is lost, a second run is empty."""

from conftest import odd_dir
from ledgerline import Tables
from ledgerline.model import MODEL_TABLES
from ledgerline.plans import masters
from ledgerline.session import run_folder
from ledgerline.sources.storage import current_tables


def test_duplicates_merge_level_by_level(spark):
    t = Tables(spark, odd_dir())
    # Two regions, companies, departments and employees entered twice, made up for the test.
    added = {
        "regions": [(901, "X"), (902, "X"), (903, None), (904, None)],
        "companies": [(901, 901, "C", "1", None, None), (902, 902, "C", "2", None, None), (903, 902, "c", "2", None, None)],
        "departments": [(901, 901, "D"), (902, 902, "D"), (903, 903, "D")],
        "employees": [(901, 901, "E", None), (902, 902, "E", "e"), (903, 902, "F", None)],
        "order_headers": [(10**9, 902, 902, None, "draft"), (10**9 + 1, 903, None, None, "draft")],
    }
    for spec in MODEL_TABLES:
        if spec.name in added:
            t = t.with_table(spec.name, spark.createDataFrame(added[spec.name], spec.schema))
    target = run_folder(spark, "test-masters")
    found = {tuple(r) for r in masters.merge_duplicate_masters(t, target).collect() if r.table_name not in ("products", "product_categories")}
    assert found == {("regions", 902, 901, 2), ("companies", 902, 901, 1), ("departments", 902, 901, 3), ("employees", 902, 901, 1)}
    after = current_tables(spark, target)
    assert {tuple(r)[:3] for r in after.order_headers.collect()} == {(10**9, 901, 901), (10**9 + 1, 903, None)}
    assert {tuple(r)[:3] for r in after.employees.collect()} == {(901, 901, "E"), (903, 901, "F")}
    assert after.order_items.count() == t.order_items.count()
    assert masters.merge_duplicate_masters(after, run_folder(spark, "test-masters")).count() == 0
