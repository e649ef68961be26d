"""Ordered text and CSV files written by the executors.

A report is sorted with a global sort (range partitions), so part files in
name order hold the rows in report order. The header line (with a
byte-order mark when asked) is one more row that sorts before every data
row, so it lands at the start of the first part and an empty report still
has its header. Executors write the parts in parallel.

A spreadsheet wants one file, so :func:`write_single_file` lets one executor
task copy the sorted partitions one after the other and then renames its part.
Writing one file is sequential by nature, but no task sorts a whole export;
callers that can read a folder of parts may skip the copy.

Reading is parallel even where quoted fields hold line breaks
(:func:`read_records`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import BOM, csv_values
from ledgerline.operators.ordering import number_rows
from ledgerline.session import shared_folder


def _keyed_lines(
    body: DataFrame, line: Column, order_by: list[Column], header: str | None
) -> tuple[DataFrame, list[Column]]:
    """The header (if any) and each body row's ``line`` as ``value``, and the keys that sort them."""
    spark = body.sparkSession
    keyed = body.select(F.lit(1).alias("_head"), *[c.alias(f"_k{i}") for i, c in enumerate(order_by)], line.alias("value"))
    if header is not None:
        head = spark.createDataFrame([(header,)], "value string").select(
            F.lit(0).alias("_head"),
            *[F.lit(None).cast(keyed.schema[f"_k{i}"].dataType).alias(f"_k{i}") for i in range(len(order_by))],
            "value",
        )
        keyed = head.unionByName(keyed)
    return keyed, [F.col("_head")] + [F.col(f"_k{i}").asc_nulls_last() for i in range(len(order_by))]


def ordered_lines(body: DataFrame, line: Column, order_by: list[Column], header: str | None) -> DataFrame:
    """(line_no, value): the header (if any) then each body row's ``line``,
    numbered in ``order_by`` order and physically in that order, partition by
    partition, so writing the parts in name order writes the file in order."""
    keyed, keys = _keyed_lines(body, line, order_by, header)
    return number_rows(keyed, keys, "line_no").select("line_no", "value")


def sorted_lines(body: DataFrame, line: Column, order_by: list[Column], header: str | None) -> DataFrame:
    """The lines of :func:`ordered_lines` without their numbers, for :func:`write_parts`:
    they are not stored on the way."""
    keyed, keys = _keyed_lines(body, line, order_by, header)
    return keyed.orderBy(*keys).select("value")


def write_parts(lines: DataFrame, folder: str) -> None:
    """Write ordered lines (column ``value``) as LF-terminated UTF-8 text parts,
    replacing the folder."""
    lines.select("value").write.mode("overwrite").option("lineSep", "\n").text(folder)


def as_file_lines(lines: DataFrame) -> DataFrame:
    """The (line_no, line) view of ordered lines, as a reader of the file sees them."""
    return lines.select(F.col("line_no").cast("int").alias("line_no"), F.col("value").alias("line"))


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, hpath, hpath.getFileSystem(conf), conf


def part_order(name: str) -> tuple[int, str]:
    """Sorts part files by their number: from part-100000 on it has more digits."""
    return int(name.split("-")[1].split(".")[0]), name


def write_single_file(lines: DataFrame, target: str, staging: str) -> str:
    """Write (line_no, value) lines into the one file ``target`` (replaced if present).

    The lines must lie in order, partition by partition, as :func:`ordered_lines` and
    :func:`read_lines` leave them. One task reads the partitions in turn and copies them.
    ``staging`` is a new folder for this call on the same file system; it is gone afterwards.
    """
    write_parts(lines.coalesce(1), f"{staging}/parts")
    jvm, folder, fs, conf = _hadoop(lines.sparkSession, f"{staging}/parts")
    part = next(s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-"))
    _, file, _, _ = _hadoop(lines.sparkSession, target)
    if file.getParent() is not None:
        fs.mkdirs(file.getParent())
    replace = lines.sparkSession.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(fs.makeQualified(part), fs.makeQualified(file), replace)
    fs.delete(folder, True)
    return target


def _starts_with_bom(spark: SparkSession, path: str) -> bool:
    """Whether the first file (in name order) at ``path`` begins with a UTF-8 BOM.
    Hadoop's line reader drops that mark, so it is looked up in the bytes."""
    jvm, src, fs, _ = _hadoop(spark, path)
    if not fs.exists(src):
        return False
    if fs.getFileStatus(src).isDirectory():
        files = sorted(
            (s.getPath() for s in fs.listStatus(src) if s.getPath().getName().startswith("part-")),
            key=lambda p: part_order(p.getName()),
        )
        if not files:
            return False
        src = files[0]
    stream = fs.open(src)
    try:
        head = [stream.read() for _ in range(3)]
    finally:
        stream.close()
    return head == [0xEF, 0xBB, 0xBF]


_SPLIT = ["part", "file", "split"]


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line, at): ``at`` sorts as the file does. Parts go by their number, since by name
    part-100000 would come before part-20000."""
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).try_cast("long")
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.struct(
            F.coalesce(part, F.lit(-1)).alias("part"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("at"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(at, record): the CSV records of a file or folder of parts, line breaks inside
    quotes included. ``at`` sorts them as in the file.

    A line starts a record if an even number of quotes comes before it. Each split of the
    file counts its quotes; their running sum tells which splits begin inside a field. Only
    records of several lines are put together, so the file is read in parallel, and the
    result does not depend on where it is split. Raises ValueError if the file ends inside
    a quoted field.
    """
    shared_folder(spark)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    # Stored once: a second reading could split the file elsewhere.
    lines = _text_lines(spark, path).select("at", "line", quotes.alias("quotes")).checkpoint(eager=True)
    # One row per split of the file: few, and small.
    splits = lines.groupBy(*[F.col(f"at.{c}").alias(c) for c in _SPLIT]).agg(F.sum("quotes").alias("quotes"))
    if (splits.agg(F.sum("quotes")).first()[0] or 0) % 2:
        raise ValueError(f"{path} ends inside a quoted field")
    in_order = Window.orderBy(*_SPLIT)
    earlier_splits = in_order.rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select(
        F.struct(*_SPLIT).alias("in"),
        F.row_number().over(in_order).cast("long").alias("split_no"),
        F.coalesce(F.sum("quotes").over(earlier_splits), F.lit(0)).cast("long").alias("before"),
    )

    def marked(columns: list[str]) -> DataFrame:
        """``columns`` and ``first_row``: the row of the same split where the line's record starts, -1 if it is in an
        earlier split. A task holds whole splits in order, so it counts along without a shuffle."""
        rows = lines.select(*columns, F.struct(*[f"at.{c}" for c in _SPLIT]).alias("in")).join(F.broadcast(before), "in")
        rows = rows.select(*columns, F.col("at.row").alias("row"), "split_no", "before", F.col("quotes").cast("long").alias("n"))
        return rows.mapInArrow(_record_starts, T.StructType([*rows.schema, T.StructField("first_row", T.LongType())]))

    last = marked(["at", "quotes"]).groupBy("split_no").agg(F.max("first_row").alias("row")).where("row >= 0")
    last = before.join(last, "split_no", "left").select("split_no", F.when(F.col("row") >= 0, F.struct("in.*", "row")).alias("last"))
    carried = last.select("split_no", F.max("last").over(Window.orderBy("split_no").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))

    records = marked(["at", "line", "quotes"])
    whole = (F.col("first_row") == F.col("row")) & (F.col("quotes") % 2 == 0)
    first = F.when(F.col("first_row") >= 0, F.struct(*[f"at.{c}" for c in _SPLIT], F.col("first_row").alias("row"))).otherwise(F.col("carried"))
    joined = (
        records.where(~whole).join(F.broadcast(carried), "split_no")
        .groupBy(first.alias("first")).agg(F.array_sort(F.collect_list(F.struct("at", "line"))).alias("lines"))
        .select(F.col("first").alias("at"), F.array_join("lines.line", "\n").alias("record"))
    )
    return records.where(whole).select("at", F.col("line").alias("record")).unionByName(joined)


def _record_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``first_row`` to lines in file order with their quotes ``n`` and those ``before`` their split."""
    split, quotes, first = None, 0, -1
    for batch in batches:
        row, split_no, before, n = (batch.column(c).to_numpy() for c in ("row", "split_no", "before", "n"))
        found = np.empty(len(row), np.int64)
        ends = [*(np.flatnonzero(np.diff(split_no)) + 1), len(row)] if len(row) else []
        for start, end in zip([0, *ends], ends):
            if split_no[start] != split:
                split, quotes, first = split_no[start], before[start], -1
            so_far = quotes + np.cumsum(n[start:end])
            starts = (so_far - n[start:end]) % 2 == 0
            found[start:end] = np.maximum.accumulate(np.append(first, np.where(starts, row[start:end], -1)))[1:]
            quotes, first = so_far[-1], found[end - 1]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "first_row"])


def read_table_file(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of a CSV file below its header line, as text columns named by position.
    An empty field is null, ``""`` an empty string; missing fields are null."""
    records = read_records(spark, path)
    rows = records.where(F.col("at") > records.agg(F.min("at")).scalar()).select(csv_values("record").alias("values"))
    return rows.select(*[F.get("values", F.lit(i)).alias(c) for i, c in enumerate(columns)])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a text file or folder of parts, in file order.

    Order within a file comes from the split start and the position inside
    the split; numbering is distributed (see :func:`number_rows`). A leading
    byte-order mark is kept on line 1.
    """
    numbered = number_rows(_text_lines(spark, path), ["at"], "line_no")
    line = F.col("line")
    if _starts_with_bom(spark, path):
        line = F.when(F.col("line_no") == 1, F.concat(F.lit(BOM), line)).otherwise(line)
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), line.alias("line"))


def bom_header(labels: list[str]) -> str:
    """A header line behind a UTF-8 byte-order mark."""
    return BOM + ",".join(labels)
