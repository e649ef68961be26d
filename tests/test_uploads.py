"""Upload queries against a plain-Python reading of the same files."""

import csv
import datetime as dt
import decimal
import re

import pandas as pd
import pytest

from conftest import norm_rows, odd_dir, sort_key
from ledgerline import Tables
from ledgerline.plans import uploads
from ledgerline.session import run_folder

BOM = "\ufeff"


def split_fields(line):
    """Expected fields of a line: commas inside quotes are put back, then the csv module reads each field."""
    fields = []
    for piece in line.split(","):
        if fields and fields[-1].count('"') % 2:
            fields[-1] += "," + piece
        else:
            fields.append(piece)
    return [re.sub(r'".*"', lambda quoted: next(csv.reader([quoted[0]]))[0], f) for f in fields]


def read_uploads(folder):
    frame = pd.read_parquet(f"{folder}/csv_uploads.parquet")
    files = {}
    for row in frame.sort_values(["upload_id", "line_no"]).itertuples():
        files.setdefault(int(row.upload_id), []).append((int(row.line_no), row.line))
    return files


def data_lines(lines):
    kept = []
    for line_no, line in lines:
        text = line.replace("\r", "")
        if line_no == 1 and text.startswith(BOM):
            text = text[1:]
        if text.strip(" "):
            kept.append((line_no, split_fields(text), text))
    if not kept:
        return None, []
    return kept[0][1], kept[1:]


def folders(sf001):
    return [sf001, odd_dir()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001):
    return sf001 if request.param == "sf0.01" else odd_dir()


def test_field_splitting_cases(spark):
    # Lines made up for the test: quoting, doubled quotes, padding and ragged rows.
    cases = {
        "": [""], ",": ["", ""], "a,": ["a", ""], "a,b": ["a", "b"], '"x,y",z': ["x,y", "z"], '"a""b"': ['a"b'],
        '""': [""], ' "p, q"  ,1': [" p, q  ", "1"], '"open,still': ["open,still"], "a,,b": ["a", "", "b"],
        'ab"c,d"e': ["abc,de"], "x" * 1_000_000 + ",1": ["x" * 1_000_000, "1"], '"' + '""' * 100_000 + '",2': ['"' * 100_000, "2"],
    }
    frame = spark.createDataFrame([(c,) for c in cases], "line string")
    from ledgerline.functions.text import csv_fields

    got = [r[0] for r in frame.select(csv_fields("line")).collect()]
    assert got == list(cases.values())


def test_csv_parse_lines(spark, folder):
    want = []
    for upload, lines in read_uploads(folder).items():
        for line_no, line in lines:
            text = line.replace("\r", "")
            if line_no == 1 and text.startswith(BOM):
                text = text[1:]
            fields = split_fields(text)
            want.append((upload, line_no, fields, len(fields)))
    got = uploads.run_csv_parse_lines(spark, folder).collect()
    assert sorted(norm_rows(got), key=sort_key) == sorted(norm_rows(want), key=sort_key)


def test_clean_upload_text(spark, folder):
    want = []
    for upload, lines in read_uploads(folder).items():
        for line_no, line in lines:
            text = line[1:] if line.startswith(BOM) else line
            text = text.replace("\r", "").strip(" ")
            want.append((upload, line_no, text, text == ""))
    got = uploads.run_clean_upload_text(spark, folder).collect()
    assert sorted(norm_rows(got), key=sort_key) == sorted(norm_rows(want), key=sort_key)


def test_csv_import_and_ragged(spark, folder):
    grid, ragged = [], []
    for upload, lines in read_uploads(folder).items():
        header, rows = data_lines(lines)
        for row_no, (line_no, fields, _) in enumerate(rows, start=1):
            grid.append((upload, row_no, line_no, header, fields))
            w = len(header)
            cut = (fields[:w] + [""] * w)[:w]
            cols = [cut[i] if i < w else None for i in range(3)]
            ragged.append((upload, row_no, *cols, len(fields) != w))
    got = uploads.run_csv_import_uploads(spark, folder).collect()
    assert sorted(norm_rows(got), key=sort_key) == sorted(norm_rows(grid), key=sort_key)
    got = uploads.run_csv_ragged_rows(spark, folder).collect()
    assert sorted(norm_rows(got), key=sort_key) == sorted(norm_rows(ragged), key=sort_key)


def keyed(folder):
    out = []
    for upload, lines in read_uploads(folder).items():
        _, rows = data_lines(lines)
        for line_no, fields, text in rows:
            month = (fields[0] if len(fields) > 0 else "").strip(" ")
            company = (fields[1] if len(fields) > 1 else "").strip(" ")
            amount = fields[2] if len(fields) > 2 else ""
            out.append((upload, line_no, month, company, amount, fields))
    return out


def test_month_labels(spark, folder):
    want = []
    for upload, lines in read_uploads(folder).items():
        _, rows = data_lines(lines)
        for row_no, (line_no, fields, _) in enumerate(rows, start=1):
            raw = fields[0].strip(" ")
            m = re.fullmatch(r"([0-9]+)-([0-9]+)", raw)
            y = mo = label = None
            if m and 1 <= int(m.group(2)) <= 12:
                y, mo = int(m.group(1)), int(m.group(2))
                label = f"{y:04d}-{mo:02d}"
            want.append((upload, row_no, raw, y, mo, label))
    got = uploads.run_upload_month_labels(spark, folder).collect()
    assert sorted(norm_rows(got), key=sort_key) == sorted(norm_rows(want), key=sort_key)


def test_last_value_first_seen_and_observed_pivot(spark, folder):
    rows = keyed(folder)
    last, count, companies, months = {}, {}, {}, {}
    for upload, line_no, month, company, amount, _ in rows:
        last[(upload, company, month)] = amount
        count[(upload, company, month)] = count.get((upload, company, month), 0) + 1
        companies.setdefault(upload, {}).setdefault(company, line_no)
        months.setdefault(upload, {}).setdefault(month, line_no)
    want_last = [(u, c, m, a, count[(u, c, m)]) for (u, c, m), a in last.items()]
    got = uploads.run_upload_last_value_per_key(spark, folder).collect()
    assert sorted(norm_rows(got), key=sort_key) == sorted(norm_rows(want_last), key=sort_key)

    want_first = [
        (u, c, first, pos) for u, cs in companies.items() for pos, (c, first) in enumerate(cs.items(), start=1)
    ]
    got = uploads.run_upload_companies_first_seen(spark, folder).collect()
    assert sorted(norm_rows(got), key=sort_key) == sorted(norm_rows(want_first), key=sort_key)

    want_grid = []
    for u, cs in companies.items():
        for cpos, c in enumerate(cs, start=1):
            for mpos, m in enumerate(months[u], start=1):
                want_grid.append((u, cpos, c, mpos, m, last.get((u, c, m), "0")))
    got = uploads.run_sales_pivot_observed(spark, folder).collect()
    assert sorted(norm_rows(got), key=sort_key) == sorted(norm_rows(want_grid), key=sort_key)

    wide = uploads.run_pivot_from_uploads_wide(spark, folder).collect()
    assert len(wide) == sum(len(cs) for cs in companies.values())
    for r in wide:
        assert r["months"] == list(months[r["upload_id"]])
        assert r["amounts"] == [last.get((r["upload_id"], r["company"], m), "0") for m in r["months"]]


def test_typed_rows_and_quarantine(spark, folder):
    want = []
    for upload, line_no, month, company, amount, fields in keyed(folder):
        if len(fields) < 3 or not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month) or not company:
            continue
        text = fields[2].strip(" ")
        try:
            value = decimal.Decimal(text)
        except decimal.InvalidOperation:
            continue
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
            continue
        if value != value.quantize(decimal.Decimal("0.01")) or abs(value) >= decimal.Decimal(10) ** 10:
            continue
        want.append((upload, line_no, dt.date(int(month[:4]), int(month[5:]), 1), company, value))
    t = Tables(spark, folder)
    loaded, quarantined = uploads.typed_upload_rows(t.csv_uploads)
    assert sorted(norm_rows(loaded.collect()), key=sort_key) == sorted(norm_rows(want), key=sort_key)
    total = uploads.data_rows(t.csv_uploads).count()
    assert loaded.count() + quarantined.count() == total


def test_files_read_as_uploads(spark, tmp_path):
    # Two small CSV files made up for the test: a BOM, CRLF endings, a blank line.
    (tmp_path / "a.csv").write_bytes("\ufeffmonth,company,amount\r\n2024-01,Acme,1.00\r\n\r\n2024-02,Acme,2.00\r\n".encode())
    (tmp_path / "b.csv").write_bytes(b"month,company,amount\n2024-03,\"B, Inc\",3.50\n")
    rows = uploads.uploads_from_files(spark, str(tmp_path))
    grid = uploads.data_rows(rows).orderBy("upload_id", "row_no").collect()
    assert [r["fields"] for r in grid] == [
        ["2024-01", "Acme", "1.00"],
        ["2024-02", "Acme", "2.00"],
        ["2024-03", "B, Inc", "3.50"],
    ]
    assert grid[0]["header"] == ["month", "company", "amount"]


def test_defaults_fill_only_omitted_columns(spark):
    from ledgerline.model import ORDER_ITEMS, PRODUCTS
    from ledgerline.operators.loading import apply_defaults

    products = spark.createDataFrame([(1, 2, "Bolt", None)], "product_id long, product_category_id long, name string, unit_price decimal(12,2)")
    row = apply_defaults(PRODUCTS, products).first()
    assert row["unit_price"] is None and row["is_active"] is True
    lines = spark.createDataFrame([(1, 1, 1, 5)], "order_item_id long, order_id long, line_no int, product_id long")
    row = apply_defaults(ORDER_ITEMS, lines).first()
    assert row["quantity"] == 0 and row["unit_price"] == 0


def test_each_upload_gets_its_own_pivot_file(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    target = str(tmp_path / "pivots")
    uploads.write_upload_pivots(t, target)
    wide = uploads.pivot_from_uploads_wide(t).collect()
    by_upload = {}
    for r in wide:
        by_upload.setdefault(r["upload_id"], []).append(r)
    import os

    folders = sorted(d for d in os.listdir(target) if d.startswith("upload_id="))
    assert len(folders) == len(by_upload)
    some = folders[0]
    upload = int(some.split("=")[1])
    lines = []
    for part in sorted(f for f in os.listdir(f"{target}/{some}") if f.startswith("part-")):
        with open(f"{target}/{some}/{part}", encoding="utf-8") as handle:
            lines += handle.read().splitlines()
    months = by_upload[upload][0]["months"]
    assert lines[0] == ",".join(["会社名", *months])
    assert len(lines) == 1 + len(by_upload[upload])


def test_upload_without_content_is_an_error(spark):
    # Lines made up for the test: upload 7 holds only a BOM, spaces and a carriage return.
    rows = spark.createDataFrame(
        [(7, 1, "\ufeff"), (7, 2, "   "), (7, 3, "\r"), (8, 1, "month,company,amount"), (8, 2, "2024-01,A,1")],
        "upload_id long, line_no int, line string",
    )
    assert [r["upload_id"] for r in uploads.empty_uploads(rows).collect()] == [7]
    grid = uploads.data_rows(rows).collect()
    assert [(r["upload_id"], r["row_no"]) for r in grid] == [(8, 1)]


def test_loading_uploads_again_adds_nothing(spark, sf0001):
    t, target = Tables(spark, sf0001), run_folder(spark, "test-load")
    once = uploads.load_upload_rows(t, target).count()
    failed = spark.read.parquet(f"{target}/quarantine").count()
    assert uploads.load_upload_rows(t, target).count() == once > 0
    assert spark.read.parquet(f"{target}/quarantine").count() == failed
