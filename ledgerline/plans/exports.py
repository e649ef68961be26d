"""Spreadsheet-friendly CSV exports of the reports.

Every export sorts globally, writes ordered parts from the executors and
joins them into one named file (:mod:`ledgerline.sources.csv_files`). The
header carries display labels. Encodings differ on purpose:

* quoted CSV: a field with a comma, quote or line break is quoted with
  inner quotes doubled; the order summary also writes '' as ``""`` and
  null as an empty field, so reading back restores both;
* BOM text: a byte-order mark, then fields joined by commas unquoted
  (a chosen mode: a name containing a comma yields extra fields);
* pivot: the company label always quoted, numbers bare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import TOTAL
from ledgerline.functions.periods import as_date, calendar_months, closed_range
from ledgerline.functions.text import always_quoted, bare, csv_quote, join_fields, timestamp_text
from ledgerline.model import DETAIL_LABELS, MONTHLY_LABELS, PIVOT_KEY_LABEL, SUMMARY_LABELS
from ledgerline.plans.reports import (
    DEFAULT_END,
    DEFAULT_START,
    DETAIL_COLUMNS,
    SUMMARY_COLUMNS,
    detail_order,
    detail_rows,
    monthly_company_sales,
    sales_pivot_from_long,
    summary_rows,
)
from ledgerline.session import run_folder, setting, shared_folder
from ledgerline.sources.csv_files import (
    as_file_lines,
    bom_header,
    ordered_lines,
    read_table_file,
    write_single_file,
)
from ledgerline.sources.tables import Tables


def _labels(columns: list[str], labels: dict[str, str]) -> str:
    return ",".join(labels[c] for c in columns)


def summary_csv_lines(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The closed-range order summary as quoted CSV lines under a labelled header."""
    rows = summary_rows(t, closed_range("ordered_at", as_date(start), as_date(end)))
    values: list[Column] = [
        csv_quote("order_id"),
        csv_quote(timestamp_text("ordered_at")),
        *[csv_quote(c) for c in ["status", "region_name", "company_name", "department_name", "employee_name"]],
        csv_quote("item_count"),
        csv_quote(F.col("total_amount").cast(TOTAL)),
    ]
    return ordered_lines(
        rows, join_fields(values), [F.col("ordered_at"), F.col("order_id")], _labels(SUMMARY_COLUMNS, SUMMARY_LABELS)
    )


def export_order_summary(t: Tables, target: str, start=DEFAULT_START, end=DEFAULT_END) -> str:
    """Write the order summary as one CSV file at ``target`` (replaced if present)."""
    return write_single_file(summary_csv_lines(t, start, end), target, run_folder(t.spark, "staging"))


def monthly_lines(t: Tables, start, end, bom: bool) -> DataFrame:
    rows = monthly_company_sales(t, start, end)
    header_text = _labels(["month", "company_name", "sales"], MONTHLY_LABELS)
    if bom:
        line = join_fields([bare("month"), bare("company_name"), bare("sales")])
        header_text = bom_header(header_text.split(","))
    else:
        line = join_fields([csv_quote("month", False), csv_quote("company_name", False), csv_quote("sales", False)])
    return ordered_lines(rows, line, [F.col("month"), F.col("company_name")], header_text)


def monthly_file_name(start, end) -> str:
    return f"sales_by_company_and_month_{as_date(start).isoformat()}_{as_date(end).isoformat()}.csv"


def export_monthly_sales(t: Tables, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> str:
    """Write monthly company sales as CSV named after its range, inside ``folder``."""
    target = f"{folder.rstrip('/')}/{monthly_file_name(start, end)}"
    return write_single_file(monthly_lines(t, start, end, bom=False), target, run_folder(t.spark, "staging"))


def export_monthly_sales_bom(t: Tables, target: str, start=DEFAULT_START, end=DEFAULT_END) -> str:
    """Write monthly company sales as UTF-8 text behind a BOM, fields unquoted."""
    return write_single_file(monthly_lines(t, start, end, bom=True), target, run_folder(t.spark, "staging"))


def pivot_lines(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The first-seen-order pivot as CSV: company always quoted, numbers bare."""
    months = calendar_months(as_date(start), as_date(end))
    wide = sales_pivot_from_long(monthly_company_sales(t, start, end), start, end)
    line = join_fields([always_quoted("company_name"), *[bare(F.col(f"`{m}`")) for m in months]])
    header = ",".join([PIVOT_KEY_LABEL, *months])
    return ordered_lines(wide, line, [F.col("first_month"), F.col("company_name")], header)


def export_pivot(t: Tables, target: str, start=DEFAULT_START, end=DEFAULT_END) -> str:
    return write_single_file(pivot_lines(t, start, end), target, run_folder(t.spark, "staging"))


def export_details_per_region(t: Tables, target: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One labelled CSV per region under ``target/region_name=<name>/``; returns
    the rows of all regions, region first, each region in the report's order.

    The report is sorted by all tasks, once, into the checkpoint folder. One task
    then copies the lines, as a region's rows make up one file; it holds few at a
    time. A region without rows has no file.
    """
    shared_folder(t.spark)
    in_range = closed_range("ordered_at", as_date(start), as_date(end))
    rows = detail_rows(t, t.regions, in_range).select("region_name", F.lit(1).alias("_head"), "order_id", "line_no", *DETAIL_COLUMNS)
    line = join_fields(
        [
            csv_quote(timestamp_text(c), False) if c == "ordered_at" else csv_quote(c, False)
            for c in DETAIL_COLUMNS
        ]
    )
    heads = t.regions.select(F.col("name").alias("region_name")).distinct().withColumn("_head", F.lit(0))
    ordered = (
        heads.unionByName(rows, allowMissingColumns=True)
        .orderBy("region_name", "_head", *detail_order())
        .checkpoint(eager=True)
    )
    body = ordered.where("_head = 1")
    found = body.select(F.col("region_name").alias("_found")).distinct()
    value = F.when(F.col("_head") == 0, F.lit(_labels(DETAIL_COLUMNS, DETAIL_LABELS))).otherwise(line)
    lines = ordered.join(F.broadcast(found), F.col("region_name").eqNullSafe(F.col("_found")), "left_semi")
    # With a writer open for each region, Spark takes the lines as they come and does not sort them again.
    with setting(t.spark, "spark.sql.maxConcurrentOutputFileWriters", str(found.count() + 1)):
        (
            lines.select("region_name", value.alias("value")).coalesce(1)
            .write.mode("overwrite")
            .option("lineSep", "\n")
            .partitionBy("region_name")
            .text(target)
        )
    return body.select("region_name", *DETAIL_COLUMNS)


def import_order_summary(spark: SparkSession, path: str) -> DataFrame:
    """Load an exported order summary back, typed: times to the microsecond, totals exactly,
    names as they were, line breaks included. A value of the wrong type is an error."""
    raw = read_table_file(spark, path, SUMMARY_COLUMNS)
    return raw.select(
        F.col("order_id").cast("bigint"),
        F.to_timestamp(F.regexp_replace("ordered_at", r"\+00$", "Z")).alias("ordered_at"),
        "status", "region_name", "company_name", "department_name", "employee_name",
        F.col("item_count").cast("bigint"),
        F.col("total_amount").cast(TOTAL),
    )


def csv_round_trip(t: Tables, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Write the order summary as CSV, read it back by position with its types,
    and list every order_id that is missing, extra or changed."""
    target = export_order_summary(t, f"{folder.rstrip('/')}/order_summary.csv", start, end)
    return summary_file_problems(t, target, start, end)


def summary_file_problems(t: Tables, target: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Compare an order summary CSV file with the report: (order_id, problem)
    for rows missing from the file, extra in it, or changed."""
    original = summary_rows(t, closed_range("ordered_at", as_date(start), as_date(end))).select(
        *SUMMARY_COLUMNS[:-1], F.col("total_amount").cast(TOTAL)
    )
    back = import_order_summary(t.spark, target)
    a = original.select(*[F.col(c).alias(f"a_{c}") for c in SUMMARY_COLUMNS])
    b = back.select(*[F.col(c).alias(f"b_{c}") for c in SUMMARY_COLUMNS])
    joined = a.join(b, F.col("a_order_id") == F.col("b_order_id"), "full")
    same = None
    for c in SUMMARY_COLUMNS:
        cond = F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        same = cond if same is None else same & cond
    problem = (
        F.when(F.col("b_order_id").isNull(), F.lit("missing"))
        .when(F.col("a_order_id").isNull(), F.lit("extra"))
        .when(~same, F.lit("changed"))
    )
    return joined.select(
        F.coalesce("a_order_id", "b_order_id").alias("order_id"), problem.alias("problem")
    ).filter(F.col("problem").isNotNull())


def _written(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Write ``lines`` as the one file ``target``; return them as the file holds them."""
    write_single_file(lines, target, run_folder(spark, "staging"))
    return as_file_lines(lines)


def run_order_summary_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _written(spark, summary_csv_lines(t), f"{run_folder(spark, 'exports')}/order_summary.csv")


def run_monthly_sales_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    target = f"{run_folder(spark, 'exports')}/{monthly_file_name(DEFAULT_START, DEFAULT_END)}"
    return _written(spark, monthly_lines(t, DEFAULT_START, DEFAULT_END, bom=False), target)


def run_csv_export_bom_unquoted(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    target = f"{run_folder(spark, 'exports')}/monthly_sales_bom.txt"
    return _written(spark, monthly_lines(t, DEFAULT_START, DEFAULT_END, bom=True), target)


def run_pivot_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _written(spark, pivot_lines(t), f"{run_folder(spark, 'exports')}/sales_pivot.csv")


def run_order_details_per_region_export(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return export_details_per_region(t, f"{run_folder(spark, 'exports')}/order_details_by_region")


def run_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return csv_round_trip(Tables(spark, folder), run_folder(spark, "exports"))
