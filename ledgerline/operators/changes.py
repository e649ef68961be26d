"""What changed between two extracts of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_extracts(earlier: DataFrame, later: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Every row that was added, removed or changed.

    ``key`` names a row and is never null nor repeated in an extract; only ``columns`` are compared, and null
    equals null. Returns the key, ``change`` ('added', 'removed', 'changed'),
    ``changed_columns`` (in the order of ``columns``, empty unless changed), and the
    values as structs ``before`` and ``after``, null where the row is absent.
    """
    before = earlier.select(*key, F.struct(*columns).alias("before"))
    after = later.select(*key, F.struct(*columns).alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in columns
    ]))
    return (
        before.join(after, key, "full").where(~F.col("before").eqNullSafe(F.col("after")))
        .withColumn("change", change)
        .withColumn("changed_columns", F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")))
        .select(*key, "change", "changed_columns", "before", "after")
    )


def apply_changes(earlier: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """The later extract (key and compared columns) from the earlier one and the changes between them."""
    unchanged = earlier.join(changes, key, "left_anti")
    current = changes.where(F.col("after").isNotNull()).select(*key, "after.*")
    return unchanged.select(*current.columns).unionByName(current)
