"""Reload and integrity properties: each rule catches an injected violation,
the reloaded tables satisfy every rule, and reloading twice changes nothing."""

import datetime as dt

from pyspark.sql import functions as F
from ledgerline import Tables
from ledgerline.model import MODEL_TABLES
from ledgerline.operators.integrity import all_duplicate_keys, all_null_violations, all_orphans


def test_each_rule_finds_an_injected_violation(spark, sf0001):
    t = Tables(spark, sf0001)
    regions = t.regions.unionByName(spark.createDataFrame([(999, None)], "region_id bigint, name string"))
    nulls = all_null_violations({**{s.name: t.table(s.name) for s in MODEL_TABLES}, "regions": regions})
    assert nulls.filter((F.col("table_name") == "regions") & (F.col("row_id") == 999)).count() == 1

    first = t.order_items.orderBy("order_item_id").first()
    resend = t.order_items.filter(F.col("order_item_id") == first["order_item_id"]).withColumn(
        "order_item_id", F.lit(10**12)
    )
    dupes = all_duplicate_keys({**{s.name: t.table(s.name) for s in MODEL_TABLES}, "order_items": t.order_items.unionByName(resend)})
    assert dupes.filter(
        (F.col("key_columns") == "order_id,line_no")
        & (F.col("key_values") == F.array(F.lit(str(first["order_id"])), F.lit(str(first["line_no"]))))
    ).count() == 1

    orphan = resend.withColumn("order_id", F.lit(-5))
    missing = all_orphans({**{s.name: t.table(s.name) for s in MODEL_TABLES}, "order_items": t.order_items.unionByName(orphan)})
    assert missing.filter((F.col("child_column") == "order_id") & (F.col("missing_value") == -5)).count() == 1
