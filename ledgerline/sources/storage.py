"""Small file operations that happen as a whole or not at all.

Ledger entries, claimed job ids and the list of current tables are small files on
shared storage, written by the program that runs the reports. Readers find the old
content or the new one, never a part, and of several programs that claim the same
name exactly one succeeds.
"""

from __future__ import annotations

import json
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import run_folder
from ledgerline.sources.tables import Tables


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read from there. It is kept as Parquet,
    which takes far less room than a checkpoint."""
    path = run_folder(df.sparkSession, "tables")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """(path, file system) of Spark's own file access."""
    plain = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = plain.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(plain), fs


def _mounted(path) -> str | None:
    """The path in the machine's own file tree, if it is there."""
    uri = path.toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return fs.exists(found)


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it was there already."""
    found, fs = hadoop_path(spark, path)
    fs.mkdirs(found.getParent())
    mounted = _mounted(found)
    try:
        if mounted:
            os.close(os.open(mounted, os.O_CREAT | os.O_EXCL))
        else:
            fs.create(found, False).close()
    except FileExistsError:
        return False
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder its final name, which replaces a file of that name."""
    old, fs = hadoop_path(spark, source)
    new, _ = hadoop_path(spark, target)
    fs.mkdirs(new.getParent())
    if _mounted(old):
        os.replace(_mounted(old), _mounted(new))
        return
    context = spark.sparkContext
    options = context._gateway.new_array(context._jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = context._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = context._jvm.org.apache.hadoop.fs.FileContext
    files.getFileContext(fs.getUri(), context._jsc.hadoopConfiguration()).rename(old, new, options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a hidden name and rename it."""
    folder, _, name = path.rpartition("/")
    hidden = f"{folder}/.{name}.{uuid.uuid4().hex}"
    found, fs = hadoop_path(spark, hidden)
    fs.mkdirs(found.getParent())
    data = text.encode("utf-8")
    if _mounted(found):
        with open(_mounted(found), "wb") as handle:
            handle.write(data)
    else:
        out = fs.create(found, False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    rename(spark, hidden, path)


def read_text(spark: SparkSession, path: str) -> str:
    found, _ = hadoop_path(spark, path)
    if _mounted(found):
        with open(_mounted(found), encoding="utf-8") as handle:
            return handle.read()
    return spark.read.option("wholetext", True).text(path).first()[0]


def publish_tables(spark: SparkSession, target: str, tables: dict[str, str]) -> None:
    """Point readers of ``target`` to new versions of the named tables, all at once.

    Tables that are not named keep their version. The old versions stay, so a reader who
    has begun with them can finish. One program at a time may publish to a target.
    """
    known = current_versions(spark, target)
    write_text(spark, f"{target.rstrip('/')}/CURRENT", json.dumps(known | tables, indent=1, sort_keys=True))


def current_versions(spark: SparkSession, target: str) -> dict[str, str]:
    """The path of each table version that readers of ``target`` should use; empty before the first."""
    pointer = f"{target.rstrip('/')}/CURRENT"
    return json.loads(read_text(spark, pointer)) if exists(spark, pointer) else {}


def current_tables(spark: SparkSession, target: str) -> Tables:
    """The tables that readers of ``target`` should use."""
    versions = current_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no loaded version under {target}")
    found = Tables(spark, target)
    for name, path in versions.items():
        found = found.with_table(name, spark.read.parquet(path))
    return found
