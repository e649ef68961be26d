"""Orders and lines stored so that they join without moving.

Both tables are dealt into the same number of buckets by ``order_id``. Joining lines to
their orders, counting them and dropping copies then read one bucket each, and no report
shuffles the lines, the largest table there is. Worth it where several reports follow.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.sources.tables import Tables


def store_by_order(t: Tables, name: str, folder: str, buckets: int | None = None) -> Tables:
    """Write ``order_headers`` and ``order_items`` in buckets under ``folder``, listed in the
    catalog as ``<name>_order_headers`` and ``<name>_order_items``, and return tables that
    read them. ``buckets`` is the number of shuffle partitions unless given; at scale a
    bucket of lines should be 128 to 256 MB."""
    count = buckets or int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    stored = t
    for table in ("order_headers", "order_items"):
        (
            t.table(table).repartition(count, F.col("order_id"))  # one file for each bucket
            .write.format("parquet").mode("overwrite").option("path", f"{folder}/{table}")
            .bucketBy(count, "order_id").sortBy("order_id").saveAsTable(f"{name}_{table}")
        )
        stored = stored.with_table(table, t.spark.table(f"{name}_{table}"))
    return stored


def forget_by_order(t: Tables, name: str) -> None:
    """Take the two tables off the catalog. Their files stay."""
    for table in ("order_headers", "order_items"):
        t.spark.sql(f"DROP TABLE IF EXISTS {name}_{table}")
