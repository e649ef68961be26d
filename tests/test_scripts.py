"""SQL scripts of several statements: values, temporary results and endings."""

import pytest

from ledgerline import Tables
from ledgerline.plans.templates import run_script


def temporary(spark):
    return {view.name for view in spark.catalog.listTables() if view.isTemporary}


def test_temporary_results_last_until_the_script_ends(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    target = tmp_path / "out.csv"
    before = temporary(spark)
    spark.range(3).createOrReplaceTempView("kept")  # the script's own view of that name is another one
    script = """
        CREATE TEMPORARY VIEW kept AS SELECT region_id, name FROM regions WHERE name <> :name; -- a ; in a comment
        CREATE TEMPORARY VIEW counted AS SELECT count(*) AS n, ';' AS mark FROM kept;
        SELECT n, mark, :name AS name FROM counted;
    """
    rows = run_script(t, script, {"name": "x';"}, str(target), {"n": "number"}).collect()
    assert [tuple(r) for r in rows] == [(t.regions.count(), ";", "x';")]
    assert target.read_text() == f"number,mark,name\n{t.regions.count()},;,x';\n"
    assert temporary(spark) == before | {"kept"} and spark.table("kept").count() == 3

    for bad, params in [
        ("CREATE TEMPORARY VIEW a AS SELECT 1 AS x; SELECT y FROM a;", {}),  # fails when analysed
        ("CREATE TEMPORARY VIEW a AS SELECT 'q' AS x; SELECT CAST(x AS INT) FROM a;", {}),  # fails when run
        ("CREATE TEMPORARY VIEW a AS SELECT 1 AS x; SELECT x, :missing FROM a;", {}),
    ]:
        with pytest.raises(Exception):
            run_script(t, bad, params, str(target))
        assert target.read_text().startswith("number,mark,name\n")
        assert temporary(spark) == before | {"kept"}
    spark.catalog.dropTempView("kept")


def test_nothing_runs_when_a_value_is_missing(spark, sf0001, tmp_path):
    table = f"made_{tmp_path.name.replace('-', '_')}"
    script = f"CREATE TABLE {table} USING parquet LOCATION '{tmp_path}/t' AS SELECT 1 AS x; SELECT :missing AS y;"
    with pytest.raises(Exception, match="missing"):
        run_script(Tables(spark, sf0001), script, {}, str(tmp_path / "out.csv"))
    assert not spark.catalog.tableExists(table)
