"""Extracting tables or query results from a relational database in parallel.

A table is read in ``partitions`` key ranges, one JDBC connection per
range, so executors pull rows side by side instead of one stream through a
single client. The bounds come from the database itself (a pushed-down
``min``/``max`` query), and they only shape the ranges: rows outside them
still land in the first or last range, so nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, source: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    """(min, max) of ``key`` in ``source`` (a table name or a parenthesised query)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row[0] or 0), int(row[1] or 0)


def extract(
    spark: SparkSession,
    url: str,
    source: str,
    key: str,
    partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Rows of ``source`` read in ``partitions`` parallel ranges of the integer ``key``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, source, key, props)
    return spark.read.jdbc(
        url,
        source,
        column=key,
        lowerBound=lo,
        upperBound=max(hi, lo + 1),
        numPartitions=max(1, partitions),
        properties=props,
    )


def extract_query(
    spark: SparkSession, url: str, query: str, key: str, partitions: int, properties: dict[str, str] | None = None
) -> DataFrame:
    """A query result read in parallel ranges of ``key`` (a column of its output)."""
    return extract(spark, url, f"({query}) extracted", key, partitions, properties)
