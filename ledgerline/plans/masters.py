"""Merging master records that were entered twice.

Two companies of one name, or two employees of one name in a department, are one
thing entered twice. A reload keeps only the first of them and rejects whatever
refers to the others, orders included. This job repairs the tables first: the row
with the smallest id stays, and every reference moves to it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.model import MODEL_TABLES, TableSpec
from ledgerline.operators.hierarchy import left_join_nullable
from ledgerline.session import run_folder, shared_folder
from ledgerline.sources.storage import publish_tables
from ledgerline.sources.tables import Tables

MASTERS = ("regions", "companies", "departments", "employees", "product_categories", "products")


def _moved(spec: TableSpec, rows: DataFrame, merged: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with references to merged masters moved to the ones that stay."""
    for key in spec.foreign_keys:
        if key.parent in merged:
            ids = merged[key.parent].select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
            rows = left_join_nullable(rows, ids, key.column, "_old", spread=spec.id_column).withColumn(
                key.column, F.coalesce("_new", key.column)
            ).drop("_new")
    return rows


def _same(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """(old_id, new_id) of the rows that share their unique key with a smaller id."""
    (key,) = spec.unique_keys
    known = rows.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    first = known.groupBy(*key).agg(F.min(spec.id_column).alias("new_id"))
    return known.join(first, list(key)).where(F.col(spec.id_column) > F.col("new_id")).select(
        F.col(spec.id_column).alias("old_id"), "new_id"
    ).distinct()


def _references(t: Tables, parent: str, merged: DataFrame) -> DataFrame:
    """(old_id, moved): per merged id, the distinct rows that hold it, as delivered."""
    found = [
        t.table(spec.name).select(*spec.columns)
        .join(merged.select(F.col("old_id").alias(key.column)), key.column, "left_semi")
        .distinct().select(F.col(key.column).alias("old_id"))
        for spec in MODEL_TABLES for key in spec.foreign_keys if key.parent == parent
    ]
    return reduce(DataFrame.unionByName, found).groupBy("old_id").agg(F.count("*").alias("moved"))


def merge_duplicate_masters(t: Tables, target: str) -> DataFrame:
    """Write all model tables with masters merged and references moved, and switch readers of
    ``target`` to them at once. Returns (table_name, old_id, new_id, moved_references) per merged row.

    Parents come first, so departments are compared under the company that stays, and
    employees under their department. Names compare exactly; a null name equals nothing. No
    order or order line is lost. Running it on its own result merges nothing.
    """
    shared_folder(t.spark)
    version = f"{target.rstrip('/')}/versions/{uuid.uuid4().hex}"
    merged: dict[str, DataFrame] = {}
    report = []
    for spec in MODEL_TABLES:
        rows = _moved(spec, t.table(spec.name).select(*spec.columns), merged)
        if spec.name in MASTERS:
            rows = rows.checkpoint(eager=True)
            merged[spec.name] = _same(spec, rows).checkpoint(eager=True)
            gone = merged[spec.name].select(F.col("old_id").alias(spec.id_column))
            rows = rows.join(gone, spec.id_column, "left_anti")
            report.append(
                merged[spec.name].join(_references(t, spec.name, merged[spec.name]), "old_id", "left").select(
                    F.lit(spec.name).alias("table_name"), "old_id", "new_id",
                    F.coalesce("moved", F.lit(0)).alias("moved_references"),
                )
            )
        rows.select(*spec.columns).write.parquet(f"{version}/{spec.name}.parquet")
    publish_tables(t.spark, target, {spec.name: f"{version}/{spec.name}.parquet" for spec in MODEL_TABLES})
    return reduce(DataFrame.unionByName, report)


def run_merge_duplicate_masters(spark: SparkSession, folder: str) -> DataFrame:
    return merge_duplicate_masters(Tables(spark, folder), run_folder(spark, "masters"))
