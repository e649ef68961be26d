"""Declared data rules as DataFrame checks that return the violating rows.

Parquet tables enforce no constraints, so each rule of the model (required
columns, unique keys, foreign keys, the assignee's department, allowed
values) is a join or an aggregation over the raw rows. Exact repeated rows
count once everywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.model import MODEL_TABLES, TableSpec


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_violations(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """(table_name, row_id, column_name) for each required column that is null."""
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required])
    return (
        rows.select(F.col(spec.id_column).cast("bigint").alias("row_id"), F.explode(flagged).alias("column_name"))
        .filter(F.col("column_name").isNotNull())
        .select(F.lit(spec.name).alias("table_name"), "row_id", "column_name")
        .distinct()
    )


def key_sets(spec: TableSpec) -> list[tuple[str, ...]]:
    """The table's primary key and its unique keys."""
    return [(spec.id_column,), *spec.unique_keys]


def duplicate_keys(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """(table_name, key_columns, key_values, row_count) for key values held by
    two or more distinct rows; keys with a null part are not compared."""
    distinct_rows = rows.distinct()
    keyed = F.array(
        *[
            F.when(
                reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]),
                F.struct(
                    F.lit(",".join(key)).alias("key_columns"),
                    F.array(*[F.col(c).cast("string") for c in key]).alias("key_values"),
                ),
            )
            for key in key_sets(spec)
        ]
    )
    exploded = distinct_rows.select(F.explode(keyed).alias("k")).filter(F.col("k").isNotNull()).select("k.*")
    return (
        exploded.groupBy("key_columns", "key_values")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit(spec.name).alias("table_name"), "key_columns", "key_values", "row_count")
    )


def orphans(spec: TableSpec, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """(child_table, child_column, child_id, missing_value) for non-null foreign
    keys that name no parent row.

    The distinct values of the key are checked against the parent first; only
    the child rows holding a missing value are then picked out, so the child
    table is never shuffled on a (possibly skewed) key against its parent.
    """
    frames = []
    for fk in spec.foreign_keys:
        parent_ids = parents[fk.parent].select(F.col(fk.parent_column).cast("bigint").alias("_value")).distinct()
        child = rows.select(
            F.col(spec.id_column).cast("bigint").alias("child_id"), F.col(fk.column).cast("bigint").alias("_value")
        ).filter(F.col("_value").isNotNull())
        missing_values = child.select("_value").distinct().join(parent_ids, "_value", "left_anti")
        missing = child.join(missing_values, "_value", "left_semi")
        frames.append(
            missing.select(
                F.lit(spec.name).alias("child_table"),
                F.lit(fk.column).alias("child_column"),
                "child_id",
                F.col("_value").alias("missing_value"),
            ).distinct()
        )
    return _union(frames)


def assignee_outside_department(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders whose non-null assignee is not an employee of the order's department."""
    assigned = orders.select("order_id", "department_id", "assigned_employee_id").filter(
        F.col("assigned_employee_id").isNotNull()
    ).distinct()
    staff = employees.select(
        F.col("employee_id").alias("assigned_employee_id"), F.col("department_id").alias("employee_department_id")
    ).distinct()
    joined = assigned.join(staff, "assigned_employee_id", "left")
    in_department = F.max(
        F.coalesce(F.col("employee_department_id") == F.col("department_id"), F.lit(False))
    )
    return (
        joined.groupBy("order_id", "department_id", "assigned_employee_id")
        .agg(in_department.alias("_ok"), F.max("employee_department_id").alias("employee_department_id"))
        .filter(~F.col("_ok"))
        .select("order_id", "department_id", "assigned_employee_id", "employee_department_id")
    )


def all_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([null_violations(spec, tables[spec.name]) for spec in MODEL_TABLES])


def all_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(spec, tables[spec.name]) for spec in MODEL_TABLES])


def all_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([orphans(spec, tables[spec.name], tables) for spec in MODEL_TABLES if spec.foreign_keys])
