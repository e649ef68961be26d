import math
import random

import pytest

from conftest import duck, odd_dir
from ledgerline.operators.changes import apply_changes, compare_extracts
from ledgerline.plans import reference_sql
from ledgerline.plans.sales_changes import run_sales_change_drivers


@pytest.mark.parametrize("odd", [False, True])
def test_sales_drivers_match_sql_and_make_up_the_change(spark, sf001, odd):
    folder = odd_dir() if odd else sf001
    found = {r.company_id: r for r in run_sales_change_drivers(spark, folder).collect()}
    expected = duck(folder).execute(reference_sql("sales_change_drivers")).fetchall()
    assert len(found) == len(expected) > 0
    for company, *figures in expected:
        row = found[company]
        assert list(row[1:5]) == figures[:4]
        scale = float(abs(row.sales_before) + abs(row.sales_after)) + 1
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9 * scale) for a, b in zip(row[5:], figures[4:]))
        parts = float(row.new_products + row.dropped_products) + row.volume_effect + row.price_effect
        assert math.isclose(parts, float(row.sales_after - row.sales_before), abs_tol=1e-9 * scale)


def test_changes_applied_to_the_earlier_extract_give_the_later(spark):
    rng = random.Random(4)
    make = lambda: {k: (rng.choice([None, 1, 2]), rng.choice([None, "x", "y"])) for k in range(400) if rng.random() < 0.8}
    before, after = make(), make()
    frame = lambda rows: spark.createDataFrame([(k, *v) for k, v in rows.items()], "k int, a int, b string")
    changes = compare_extracts(frame(before), frame(after), ["k"], ["a", "b"])
    found = {r.k: (r.change, r.changed_columns) for r in changes.collect()}
    expected = {k: ("added", []) for k in after.keys() - before.keys()} | {k: ("removed", []) for k in before.keys() - after.keys()}
    for k in before.keys() & after.keys():
        if before[k] != after[k]:
            expected[k] = ("changed", [c for c, x, y in zip("ab", before[k], after[k]) if x != y])
    assert found == expected
    assert {r.k: (r.a, r.b) for r in apply_changes(frame(before), changes, ["k"]).collect()} == after
