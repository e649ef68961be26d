"""Reading CSV records in parallel and writing single files without a sort."""

import csv
import io
import random
import re

import pytest

from ledgerline import Tables
from ledgerline.plans import exports
from ledgerline.sources.csv_files import read_lines, read_records, read_table_file


@pytest.fixture
def split_bytes(spark):
    """Sets how many bytes of a file a task reads."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]

    def change(size):
        for n in names:
            spark.conf.set(n, str(size))

    yield change
    for n, value in zip(names, before):
        spark.conf.set(n, value)


@pytest.mark.parametrize("size", [60, 1 << 20])
def test_records_do_not_depend_on_the_splits(spark, tmp_path, split_bytes, size):
    rng = random.Random(3)
    # Values made up for the test: quotes, commas, line breaks at both ends, returns, spaces.
    values = ["", "a", "\n", "\n\n", ' "x" ', "a,b", "\nq\n\n", 'say ""', "東京\n商事", "\r\n", "1", " s ", "long " * 30 + "\nend"]
    rows = [[rng.choice(values) for _ in range(3)] for _ in range(60)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows([["h1", "h 2", "h3"], *rows])
    path = tmp_path / "data.csv"
    path.write_bytes(buffer.getvalue().encode())
    split_bytes(size)
    if size == 60:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 20
    records = read_records(spark, str(path)).orderBy("at").collect()
    assert "\n".join(r.record for r in records) + "\n" == buffer.getvalue()
    assert len(records) == 61
    found = read_table_file(spark, str(path), ["x", "y", "z"]).collect()
    assert sorted(map(list, found)) == sorted(rows)


def test_bare_fields_are_null_and_missing_ones_too(spark, tmp_path):
    path = tmp_path / "data.csv"
    path.write_text('a,b,c\n,"",x\n1\n')
    assert sorted(map(tuple, read_table_file(spark, str(path), ["a", "b", "c"]).collect()), key=str) == [
        ("1", None, None), (None, "", "x"),
    ]
    path.write_text("a,b\n")
    assert read_table_file(spark, str(path), ["a", "b"]).count() == 0
    path.write_text("")
    assert read_table_file(spark, str(path), ["a", "b"]).count() == 0
    path.write_text('a,b\n1,"open\n2,3\n')  # the closing quote is missing on purpose
    with pytest.raises(ValueError, match="inside a quoted field"):
        read_records(spark, str(path))


def test_parts_are_read_by_their_number(spark, tmp_path):
    for number in (3, 20000, 100000):
        (tmp_path / f"part-{number:05d}-x.txt").write_text(f"{number}\n")
    assert [r.line for r in read_lines(spark, str(tmp_path)).orderBy("line_no").collect()] == ["3", "20000", "100000"]


def test_one_task_copies_the_file_without_sorting(spark, sf0001):
    lines = exports.summary_csv_lines(Tables(spark, sf0001)).coalesce(1)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce 1" in plan
    # The only exchange is the broadcast of one offset per partition.
    main = re.split("BroadcastExchange", plan)[0]
    assert "Sort" not in main and "Exchange" not in main


def test_lines_are_not_shuffled_to_find_the_records(spark, tmp_path):
    path = tmp_path / "data.csv"
    path.write_text('a,b\n1,"x\ny"\n2,z\n')
    records = read_records(spark, str(path))
    assert [r.record for r in records.orderBy("at").collect()] == ["a,b", '1,"x\ny"', "2,z"]
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [sum(quotes" not in plan.split("Union")[-1].split("Join")[0]
    whole = records.where("record = '2,z'")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(part" not in whole
