"""Uploaded spreadsheet CSV files, stored one line per row.

Each upload is one long CSV file (month, company, amount) kept as
``csv_uploads(upload_id, line_no, line)``. Reading one follows the
spreadsheet importer: drop a byte-order mark before line 1 and every
carriage return, skip empty and space-only lines, take the first remaining
line as the header and split fields by the CSV quoting rules
(:func:`ledgerline.functions.text.csv_fields`). Everything is a column
expression or a window within one upload, so uploads are read in parallel.

From the data rows come the per-upload pivot (months and companies in
first-seen order, last duplicate winning), typed loading with quarantine,
and the helpers the pivot is built from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_line, csv_fields, csv_quote, is_blank, strip_bom, strip_cr, trim_spaces
from ledgerline.model import PIVOT_KEY_LABEL
from ledgerline.operators.ordering import number_rows, number_within_groups
from ledgerline.session import run_folder, shared_folder
from ledgerline.sources.tables import Tables
from ledgerline.streaming.sources import path_exists


def uploads_from_files(spark: SparkSession, path: str) -> DataFrame:
    """CSV files under ``path`` as (upload_id, line_no, line) rows, so the same
    queries read files as read the uploads table. Each file is one upload,
    numbered by file path; lines keep their order within the file."""
    raw = spark.read.option("lineSep", "\n").text(path)
    at = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    tagged = raw.select(F.col("_metadata.file_path").alias("_file"), F.col("value").alias("line"), at.alias("_at"))
    numbered = number_rows(tagged, ["_at"], "_n")
    firsts = numbered.groupBy("_file").agg(F.min("_n").alias("_first"))
    files = number_rows(firsts, ["_file"], "upload_id")
    return numbered.join(files, "_file").select(
        F.col("upload_id").cast("bigint"),
        (F.col("_n") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def cleaned_lines(csv_uploads: DataFrame) -> DataFrame:
    """Every raw line: BOM (leading, any line) and carriage returns removed, spaces trimmed."""
    cleaned = trim_spaces(strip_cr(strip_bom("line")))
    return csv_uploads.select("upload_id", "line_no", cleaned.alias("cleaned"), (cleaned == F.lit("")).alias("is_blank"))


def parsed_lines(csv_uploads: DataFrame) -> DataFrame:
    """Every raw line split into fields (BOM dropped on line 1, CRs removed)."""
    text = clean_line("line", F.col("line_no") == F.lit(1))
    fields = csv_fields(text)
    return csv_uploads.select("upload_id", "line_no", fields.alias("fields")).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def content_lines(csv_uploads: DataFrame) -> DataFrame:
    """Non-blank lines of each upload, numbered within it: ``position`` 1 is the header.

    Numbering and the header lookup are distributed, so one very large
    upload is still spread over many tasks.
    """
    text = clean_line("line", F.col("line_no") == F.lit(1))
    kept = (
        csv_uploads.select("upload_id", "line_no", text.alias("text"))
        .filter(~is_blank("text"))
        .withColumn("fields", csv_fields("text"))
    )
    numbered = number_within_groups(kept, "upload_id", "line_no", "position")
    headers = kept.groupBy("upload_id").agg(F.min_by("fields", "line_no").alias("header"))
    return numbered.join(headers, "upload_id").select("upload_id", "line_no", "text", "fields", "position", "header")


GRID_COLUMNS = ["upload_id", "row_no", "line_no", "header", "fields"]


def data_rows(csv_uploads: DataFrame) -> DataFrame:
    """(upload_id, row_no, line_no, header, fields, text) for every data line."""
    lines = content_lines(csv_uploads)
    return lines.filter(F.col("position") > 1).select(
        "upload_id",
        (F.col("position") - 1).cast("int").alias("row_no"),
        "line_no",
        "header",
        "fields",
        "text",
    )


def empty_uploads(csv_uploads: DataFrame) -> DataFrame:
    """Uploads with no non-blank line: (upload_id, error)."""
    text = clean_line("line", F.col("line_no") == F.lit(1))
    per_upload = csv_uploads.groupBy("upload_id").agg(F.count_if(~is_blank(text)).alias("content_lines"))
    return per_upload.filter(F.col("content_lines") == 0).select(
        "upload_id", F.lit("upload has no content").alias("error")
    )


@dataclass
class ImportResult:
    rows: DataFrame
    errors: DataFrame


def csv_import_uploads(t: Tables) -> ImportResult:
    """The text grid of every upload, and the uploads that are errors (no content)."""
    return ImportResult(data_rows(t.csv_uploads).select(*GRID_COLUMNS), empty_uploads(t.csv_uploads))


def _field(fields: str | Column, index: int) -> Column:
    c = F.col(fields) if isinstance(fields, str) else fields
    return F.get(c, index)


def csv_ragged_rows(t: Tables) -> DataFrame:
    """Data rows cut or padded to the header's width; first three columns shown."""
    rows = data_rows(t.csv_uploads)
    width = F.size("header")
    cut = F.slice("fields", 1, width)
    padded = F.concat(cut, F.array_repeat(F.lit(""), F.greatest(width - F.size(cut), F.lit(0))))
    columns = [
        F.when(F.lit(i + 1) <= width, _field(padded, i)).alias(f"c{i + 1}") for i in range(3)
    ]
    return rows.select(
        "upload_id", "row_no", *columns, (F.size("fields") != width).alias("ragged")
    )


def upload_month_labels(t: Tables) -> DataFrame:
    """Month field split into integer year and month and rebuilt as ``yyyy-MM``."""
    rows = data_rows(t.csv_uploads)
    raw = trim_spaces(_field("fields", 0))
    parts = r"^([0-9]+)-([0-9]+)$"
    year = F.regexp_extract(raw, parts, 1).try_cast("int")
    month = F.regexp_extract(raw, parts, 2).try_cast("int")
    valid = raw.rlike(parts) & month.between(1, 12) & year.isNotNull()
    year_v = F.when(valid, year)
    month_v = F.when(valid, month)
    return rows.select(
        "upload_id",
        "row_no",
        raw.alias("raw"),
        year_v.alias("year"),
        month_v.alias("month"),
        F.when(valid, F.format_string("%04d-%02d", year, month)).alias("label"),
    )


def keyed_rows(csv_uploads: DataFrame) -> DataFrame:
    """Data rows as (upload_id, line_no, month, company, amount): month and
    company trimmed, amount the third field as text ('' when missing)."""
    rows = data_rows(csv_uploads)
    return rows.select(
        "upload_id",
        "line_no",
        trim_spaces(F.coalesce(_field("fields", 0), F.lit(""))).alias("month"),
        trim_spaces(F.coalesce(_field("fields", 1), F.lit(""))).alias("company"),
        F.coalesce(_field("fields", 2), F.lit("")).alias("amount"),
    )


def upload_last_value_per_key(t: Tables) -> DataFrame:
    """Per upload, company and month: the amount of the last line giving the pair."""
    rows = keyed_rows(t.csv_uploads)
    return rows.groupBy("upload_id", "company", "month").agg(
        F.max_by("amount", "line_no").alias("amount"), F.count(F.lit(1)).alias("occurrences")
    )


def first_seen(rows: DataFrame, key: str, position: str) -> DataFrame:
    """Distinct ``key`` values per upload in order of first appearance:
    (upload_id, key, first_line, ``position``).

    The window holds one row per distinct value in an upload (companies or
    months), bounded by those dimensions rather than by the upload's size.
    """
    firsts = rows.groupBy("upload_id", key).agg(F.min("line_no").alias("first_line"))
    order = Window.partitionBy("upload_id").orderBy("first_line")
    return firsts.withColumn(position, F.row_number().over(order).cast("int"))


def upload_companies_first_seen(t: Tables) -> DataFrame:
    """Distinct companies of each upload in first-seen order."""
    return first_seen(keyed_rows(t.csv_uploads), "company", "ordinal").select(
        "upload_id", "company", "first_line", "ordinal"
    )


def sales_pivot_observed(t: Tables) -> DataFrame:
    """Each upload pivoted on the months and companies it contains, in long form.

    One row per (upload, company, month) of the upload's own axes; the cell
    is the amount of the pair's last line, '0' where the pair never occurs.
    The grid is the product of an upload's observed axes, both bounded by
    that upload's line count.
    """
    rows = keyed_rows(t.csv_uploads)
    companies = first_seen(rows, "company", "company_pos").select("upload_id", "company", "company_pos")
    months = first_seen(rows, "month", "month_pos").select("upload_id", "month", "month_pos")
    cells = rows.groupBy("upload_id", "company", "month").agg(F.max_by("amount", "line_no").alias("amount"))
    grid = companies.join(months, "upload_id")
    return grid.join(cells, ["upload_id", "company", "month"], "left").select(
        "upload_id",
        "company_pos",
        "company",
        "month_pos",
        "month",
        F.coalesce(F.col("amount"), F.lit("0")).alias("amount"),
    )


def pivot_from_uploads_wide(t: Tables) -> DataFrame:
    """Every upload's own wide pivot, one row per company of the upload.

    ``months`` holds the upload's observed months in first-seen order (its
    column header) and ``amounts`` the company's cells aligned with it;
    rows follow first-seen company order (``company_pos``). Arrays hold one
    upload's months, bounded by its line count.
    """
    long = sales_pivot_observed(t)
    by_position = F.array_sort(F.collect_list(F.struct("month_pos", "month", "amount")))
    rows = long.groupBy("upload_id", "company_pos", "company").agg(by_position.alias("_cells"))
    return rows.select(
        "upload_id",
        "company_pos",
        "company",
        F.transform("_cells", lambda c: c["month"]).alias("months"),
        F.transform("_cells", lambda c: c["amount"]).alias("amounts"),
    )


def write_upload_pivots(t: Tables, target: str) -> DataFrame:
    """Write each upload's pivot as its own CSV text under ``<target>/upload_id=<id>/``:
    a header line (company label, then months), then one line per company.
    Returns the pivots as ``pivot_from_uploads_wide`` does, computed once."""
    shared_folder(t.spark)
    wide = pivot_from_uploads_wide(t).checkpoint(eager=True)
    header = wide.filter(F.col("company_pos") == 1).select(
        "upload_id",
        F.lit(0).alias("company_pos"),
        F.concat_ws(",", F.lit(PIVOT_KEY_LABEL), F.concat_ws(",", F.transform("months", lambda m: csv_quote(m)))).alias("value"),
    )
    body = wide.select(
        "upload_id",
        "company_pos",
        F.concat_ws(",", csv_quote("company"), F.concat_ws(",", F.transform("amounts", lambda a: csv_quote(a)))).alias("value"),
    )
    # One global sort: a large upload spans several tasks, whose ordered parts
    # together form its file; the header (position 0) sorts first.
    (
        header.unionByName(body)
        .orderBy("upload_id", "company_pos")
        .drop("company_pos")
        .write.mode("overwrite")
        .partitionBy("upload_id")
        .text(target)
    )
    return wide


TYPED_COLUMNS = ["upload_id", "line_no", "month", "company", "amount"]


def typed_upload_rows(csv_uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split data rows into (loaded, quarantined).

    A row loads if it has three fields or more, a trimmed ``yyyy-MM`` month
    (month 01..12), a non-empty trimmed company, and a trimmed amount that is
    a decimal number fitting ``decimal(12,2)`` exactly. Quarantined rows keep
    their line and the first rule they broke.
    """
    rows = data_rows(csv_uploads)
    month_text = trim_spaces(_field("fields", 0))
    company = trim_spaces(_field("fields", 1))
    amount_text = trim_spaces(_field("fields", 2))
    month_ok = month_text.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    number_ok = amount_text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    amount = amount_text.try_cast("decimal(12,2)")
    exact = amount.isNotNull() & ~amount_text.rlike(r"\.[0-9]{2}[0-9]*[1-9]")
    reason = (
        F.when(F.size("fields") < 3, F.lit("too_few_fields"))
        .when(~month_ok, F.lit("bad_month"))
        .when(company == F.lit(""), F.lit("empty_company"))
        .when(~(number_ok & exact), F.lit("bad_amount"))
    )
    checked = rows.select(
        "upload_id",
        "line_no",
        "fields",
        "text",
        F.when(month_ok, F.to_date(F.concat(month_text, F.lit("-01")))).alias("month"),
        company.alias("company"),
        F.when(number_ok & exact, amount).alias("amount"),
        reason.alias("reason"),
    )
    loaded = checked.filter(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    quarantined = checked.filter(F.col("reason").isNotNull()).select(
        "upload_id", "line_no", F.col("text").alias("line"), "reason"
    )
    return loaded, quarantined


def _append_new(rows: DataFrame, path: str) -> None:
    """Append the lines that ``path`` does not hold yet."""
    if path_exists(rows.sparkSession, path):
        key = ["upload_id", "line_no"]
        rows = rows.join(rows.sparkSession.read.parquet(path).select(*key), key, "left_anti")
    rows.write.mode("append").parquet(path)


def load_upload_rows(t: Tables, target: str) -> DataFrame:
    """Append the loaded rows to ``<target>/rows`` and the failures to
    ``<target>/quarantine``; returns the loaded rows as written. Lines loaded
    before are passed over, so a repeated load adds nothing."""
    loaded, quarantined = typed_upload_rows(t.csv_uploads)
    _append_new(loaded, f"{target}/rows")
    _append_new(quarantined, f"{target}/quarantine")
    return t.spark.read.parquet(f"{target}/rows")


def run_csv_parse_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_lines(Tables(spark, folder).csv_uploads)


def run_clean_upload_text(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_lines(Tables(spark, folder).csv_uploads)


def run_csv_import_uploads(spark: SparkSession, folder: str) -> DataFrame:
    result = csv_import_uploads(Tables(spark, folder))
    result.errors.write.mode("overwrite").parquet(f"{run_folder(spark, 'uploads')}/errors")
    return result.rows


def run_csv_ragged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return csv_ragged_rows(Tables(spark, folder))


def run_upload_month_labels(spark: SparkSession, folder: str) -> DataFrame:
    return upload_month_labels(Tables(spark, folder))


def run_upload_last_value_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return upload_last_value_per_key(Tables(spark, folder))


def run_upload_companies_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return upload_companies_first_seen(Tables(spark, folder))


def run_sales_pivot_observed(spark: SparkSession, folder: str) -> DataFrame:
    return sales_pivot_observed(Tables(spark, folder))


def run_upload_rows_typed(spark: SparkSession, folder: str) -> DataFrame:
    return load_upload_rows(Tables(spark, folder), run_folder(spark, "upload_rows_typed"))


def run_pivot_from_uploads_wide(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return write_upload_pivots(t, f"{run_folder(spark, 'upload_pivots')}/pivots")
