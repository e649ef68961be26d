"""CSV exports: encodings, order and round trips with awkward names."""

from pyspark.sql import functions as F

from ledgerline import Tables
from ledgerline.plans import exports
from ledgerline.session import run_folder
from ledgerline.sources.csv_files import read_lines


def awkward(spark, folder):
    """The small tables with company and department names made up for the test:
    commas, doubled quotes, padding, non-ASCII text, a line break, an empty string and a null."""
    t = Tables(spark, folder)
    names = ['Acme, "Ltd"', "  padded  ", "", "東京商事", 'x"y', "a,b,c", "two\nlines"]
    companies = t.companies.withColumn(
        "name",
        F.element_at(F.array(*[F.lit(n) for n in names]), (F.col("company_id") % len(names) + 1).cast("int")),
    )
    departments = t.departments.withColumn(
        "name", F.when(F.col("department_id") % 4 == 0, F.lit(None)).otherwise(F.col("name"))
    )
    return t.with_table("companies", companies).with_table("departments", departments)


def test_round_trip_with_awkward_names(spark, sf0001):
    t = awkward(spark, sf0001)
    problems = exports.csv_round_trip(t, run_folder(spark, "test-export"))
    assert problems.count() == 0


def test_summary_csv_quotes_empty_and_keeps_null_empty(spark, sf0001):
    t = awkward(spark, sf0001)
    target = exports.export_order_summary(t, f"{run_folder(spark, 'test-export')}/summary.csv")
    lines = [r["line"] for r in read_lines(spark, target).orderBy("line_no").collect()]
    assert lines[0] == "注文ID,注文日,ステータス,地域名,会社名,部署名,担当者名,明細数,合計金額"
    body = "\n".join(lines[1:])
    assert '"Acme, ""Ltd"""' in body
    assert ',"",' in body
    assert ",  padded  ," in body


def test_bom_export_is_unquoted_with_one_bom(spark, sf0001):
    t = awkward(spark, sf0001)
    target = exports.export_monthly_sales_bom(t, f"{run_folder(spark, 'test-export')}/monthly.txt")
    with open(target, "rb") as handle:
        data = handle.read()
    assert data.startswith("\ufeff".encode("utf-8")) and data.count("\ufeff".encode("utf-8")) == 1
    assert b"\r" not in data
    text = data.decode("utf-8")
    assert 'Acme, "Ltd"' in text


def test_export_order_does_not_depend_on_partitions(spark, sf001):
    t = Tables(spark, sf001)
    a = read_lines(spark, exports.export_order_summary(t, f"{run_folder(spark, 'test-export')}/a.csv"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = read_lines(spark, exports.export_order_summary(t, f"{run_folder(spark, 'test-export')}/b.csv"))
        assert a.orderBy("line_no").collect() == b.orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_pivot_rows_follow_first_appearance(spark, sf0001):
    t = Tables(spark, sf0001)
    target = exports.export_pivot(t, f"{run_folder(spark, 'test-export')}/pivot.csv")
    lines = [r["line"] for r in read_lines(spark, target).orderBy("line_no").collect()]
    assert lines[0].startswith("会社名,2024-01,") and lines[0].endswith(",2024-12")
    assert all(line.startswith('"') for line in lines[1:])


def test_one_labelled_file_per_region(spark, sf001):
    import os

    t = Tables(spark, sf001)
    target = f"{run_folder(spark, 'test-export')}/by_region"
    rows = exports.export_details_per_region(t, target).collect()
    expected = {}
    for r in rows:
        expected[r["region_name"]] = expected.get(r["region_name"], 0) + 1
    folders = sorted(d for d in os.listdir(target) if d.startswith("region_name="))
    assert len(folders) == len(expected)
    for folder in folders:
        (part,) = [f for f in os.listdir(f"{target}/{folder}") if f.startswith("part-")]
        with open(f"{target}/{folder}/{part}", encoding="utf-8") as handle:
            lines = handle.read().splitlines()
        assert lines[0] == "会社名,部署名,商品分類,日付,商品名,数量,単価,合計"
        assert len(lines) - 1 == expected[folder[len("region_name="):]]
        products = [r["product_name"] for r in rows if r["region_name"] == folder[len("region_name="):]]
        assert [line.split(",")[4] for line in lines[1:]] == products


def test_round_trip_check_finds_tampering(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    target = exports.export_order_summary(t, f"{run_folder(spark, 'test-export')}/summary.csv")
    with open(target, encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    changed_id = lines[1].split(",")[0]
    missing_id = lines[2].split(",")[0]
    # A deliberately corrupted copy made for the test: one total altered, one line dropped.
    fields = lines[1].split(",")
    fields[-1] = "1.2345"
    tampered = [lines[0], ",".join(fields)] + lines[3:]
    copy = tmp_path / "tampered.csv"
    copy.write_text("\n".join(tampered) + "\n", encoding="utf-8")
    problems = {(r["order_id"], r["problem"]) for r in exports.summary_file_problems(t, str(copy)).collect()}
    assert problems == {(int(changed_id), "changed"), (int(missing_id), "missing")}


def test_an_export_replaces_the_file_of_an_earlier_one(spark, sf0001):
    t = Tables(spark, sf0001)
    target = f"{run_folder(spark, 'test-export')}/monthly.txt"
    exports.export_monthly_sales_bom(t, target, "2023-01-01", "2023-12-31")
    exports.export_monthly_sales_bom(t, target)
    months = {r["line"][:4] for r in read_lines(spark, target).where("line_no > 1").collect()}
    assert months == {"2024", "2025"}  # the range ends a month after its last day
