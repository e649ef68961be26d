"""User-written SQL templates run on Spark SQL, and SQL-callable reports.

A template is a plain ``SELECT`` with ``:name`` markers. Values are passed
as named arguments to ``spark.sql``, so they are bound as typed values and
never become query text: a quote or a space inside a value is data. Spark
checks every marker when it analyses the query, so a missing parameter is
an error before anything runs or is written.

Templates see the raw tables under their own names and three views of the
counted facts: ``counted_orders`` (one row per order), ``counted_lines``
(re-sends dropped) and ``order_line_stats`` (per-order line count and
exact total).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import csv_quote, join_fields, timestamp_text
from ledgerline.model import DETAIL_LABELS, SUMMARY_LABELS
from ledgerline.operators.canonical import order_line_stats
from ledgerline.plans.reports import DEFAULT_END, DEFAULT_REGION, DEFAULT_START, line_facts
from ledgerline.session import configure, run_folder, shared_folder
from ledgerline.sources.csv_files import as_file_lines, ordered_lines, write_single_file
from ledgerline.sources.tables import Tables

_TEMPLATES = Path(__file__).resolve().parent / "templates"

RAW_TABLES = (
    "regions",
    "companies",
    "departments",
    "employees",
    "product_categories",
    "products",
    "order_headers",
    "order_items",
)


def template(name: str) -> str:
    """The text of a bundled template."""
    return (_TEMPLATES / f"{name}.sql").read_text(encoding="utf-8")


def parse_parameters(lines: list[str]) -> dict[str, str]:
    """``key=value`` lines to a dict: blank lines and ``#`` comments skipped,
    keys and values trimmed, the value kept whole (spaces inside included)."""
    params = {}
    for raw in lines:
        line = raw.strip()
        if not line or line.startswith("#"):
            continue
        key, sep, value = line.partition("=")
        if not sep:
            raise ValueError(f"not a key=value line: {raw!r}")
        params[key.strip()] = value.strip()
    return params


def register_views(t: Tables, suffix: str = "") -> list[str]:
    """Expose the tables and the counted-fact views to SQL in this session; returns the names.

    Copies of an order are exact, so distinct rows are distinct orders, and
    filters of a query on any column reach the scan.
    """
    lines = line_facts(t)
    views = {name: t.table(name) for name in RAW_TABLES} | {
        "counted_orders": t.order_headers.distinct(),
        "counted_lines": lines,
        "order_line_stats": order_line_stats(lines),
    }
    for name, frame in views.items():
        frame.createOrReplaceTempView(name + suffix)
    return list(views)


def run_template(t: Tables, sql: str, params: dict[str, object]) -> DataFrame:
    """Run ``sql`` with ``params`` bound to its ``:name`` markers. The views last
    only until the query is analysed, so they never shadow another folder's."""
    names = register_views(t)
    try:
        return t.spark.sql(sql, args=dict(params))
    finally:
        for name in names:
            t.spark.catalog.dropTempView(name)


def run_script(t: Tables, script: str, params: Mapping[str, object], target: str, labels: dict[str, str] | None = None) -> DataFrame:
    """Run a script of several statements, each ended by ``;``, and write the rows of the last
    one as the CSV file ``target``, replacing it. Returns those rows.

    ``CREATE TEMPORARY VIEW`` keeps a result for the statements after it. The script runs in a
    session of its own, so its temporary results meet no one else's, and they are dropped when it
    ends, also by an error. Values are bound to ``:name`` markers anywhere in the script; if one is
    missing, nothing runs. A failing statement ends the script and leaves the file as it was.
    """
    shared_folder(t.spark)
    session = configure(t.spark.newSession())
    own = Tables(session, t.folder)
    register_views(own)
    try:
        rows = session.sql(f"BEGIN\n{script}\nEND", args=dict(params))
        rows = rows.checkpoint(eager=True)  # the file and the caller read this copy
        write_single_file(result_csv_lines(rows, labels), target, run_folder(t.spark, "staging"))
        return rows
    finally:
        for view in session.catalog.listTables():
            if view.isTemporary:
                session.catalog.dropTempView(view.name)


def csv_line_for(df: DataFrame, quote_empty: bool = False):
    """One CSV line per row: timestamps as ``yyyy-MM-dd HH:mm:ss+00``, other
    values as text, quoted only where needed."""
    values = []
    for field in df.schema.fields:
        kind = field.dataType.typeName()
        col = timestamp_text(field.name) if kind == "timestamp" else field.name
        values.append(csv_quote(col, quote_empty=quote_empty))
    return join_fields(values)


def result_csv_lines(result: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """A template's rows, in the template's order, as numbered CSV lines under
    a header of display labels (or column names)."""
    # Ids follow the template's own ORDER BY: partitions of a sorted result are in order.
    numbered = result.withColumn("_row", F.monotonically_increasing_id())
    header = ",".join((labels or {}).get(c, c) for c in result.columns)
    return ordered_lines(numbered, csv_line_for(result), [numbered["_row"]], header)


def export_template_csv(
    t: Tables, sql: str, params: dict[str, object], target: str, labels: dict[str, str] | None = None
) -> str:
    """Run a template and write its rows as one CSV file at ``target``."""
    lines = result_csv_lines(run_template(t, sql, params), labels)
    return write_single_file(lines, target, run_folder(t.spark, "staging"))


def register_summary_function(t: Tables) -> str:
    """(Re)register ``order_summary_whole_days(start_date DATE, end_date DATE)``
    as a SQL table function; registering again replaces it.

    The function reads views of its own folder, which no other call changes."""
    suffix = "_" + hashlib.sha256(t.folder.encode()).hexdigest()[:16]
    names = register_views(t, suffix)
    sql = re.sub(rf"\b(FROM|JOIN) ({'|'.join(names)})\b", rf"\1 \2{suffix}", template("order_summary_whole_days_function"))
    t.spark.sql(sql)
    return "order_summary_whole_days"


def call_summary_function(t: Tables, start: object = DEFAULT_START, end: object = DEFAULT_END) -> DataFrame:
    """Call the registered function from SQL with the two dates as typed arguments."""
    name = register_summary_function(t)
    return t.spark.sql(
        f"SELECT * FROM {name}(CAST(:start AS DATE), CAST(:end AS DATE)) ORDER BY order_id",
        args={"start": start, "end": end},
    )


def run_sql_template_run(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    params = {"start_date": DEFAULT_START, "end_date": DEFAULT_END}
    target = f"{run_folder(spark, 'templates')}/order_summary.csv"
    shared_folder(spark)
    rows = run_template(t, template("order_summary"), params).checkpoint(eager=True)  # the file and the caller read this copy
    write_single_file(result_csv_lines(rows, SUMMARY_LABELS), target, run_folder(spark, "staging"))
    return rows


def run_sql_script_run(spark: SparkSession, folder: str) -> DataFrame:
    target = f"{run_folder(spark, 'templates')}/company_shares.csv"
    params = {"start": DEFAULT_START, "end": DEFAULT_END}
    return run_script(Tables(spark, folder), template("company_shares"), params, target)


def run_order_details_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    params = {"region": DEFAULT_REGION, "start_date": DEFAULT_START, "end_date": DEFAULT_END}
    target = f"{run_folder(spark, 'exports')}/order_details_by_region.csv"
    lines = result_csv_lines(run_template(t, template("order_details_by_region"), params), DETAIL_LABELS)
    write_single_file(lines, target, run_folder(spark, "staging"))
    return as_file_lines(lines)


def run_order_summary_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    return call_summary_function(Tables(spark, folder))
