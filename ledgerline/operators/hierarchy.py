"""Joins through the organisation and product hierarchies.

All joins are by id; names never join (department and employee names
repeat). Dimension joins are plain equi-joins: Spark broadcasts a side only
when its measured size is under the broadcast threshold, and otherwise
sort-merges, splitting skewed partitions at run time.

The assignee join salts a nullable key: about a fifth of orders are
unassigned, and a null key in a shuffled join would all land in one
partition. Null keys are replaced by a key that can never match, spread by
another column of the row, so the rows pass through one join evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def departments_named(departments: DataFrame) -> DataFrame:
    return departments.select("department_id", "company_id", F.col("name").alias("department_name"))


def companies_named(companies: DataFrame) -> DataFrame:
    return companies.select("company_id", "region_id", F.col("name").alias("company_name"))


def regions_named(regions: DataFrame) -> DataFrame:
    return regions.select("region_id", F.col("name").alias("region_name"))


def join_company(orders: DataFrame, departments: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner joins order -> department -> company (adds department_name,
    company_id, region_id, company_name)."""
    return orders.join(departments_named(departments), "department_id").join(
        companies_named(companies), "company_id"
    )


def join_org(orders: DataFrame, departments: DataFrame, companies: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner joins order -> department -> company -> region; broken chains drop out."""
    return join_company(orders, departments, companies).join(regions_named(regions), "region_id")


def left_join_nullable(facts: DataFrame, dim: DataFrame, key: str, dim_key: str, spread: str = "order_id") -> DataFrame:
    """Left join on a nullable key without a null-key hot spot.

    ``dim`` must be unique in ``dim_key``; its other columns come back null
    for unmatched and null-keyed rows. The join key is (is_null, value): a
    null key becomes (true, ``spread``), which no dimension row carries.
    """
    extra = [c for c in dim.columns if c != dim_key]
    fact_key = F.when(F.col(key).isNull(), F.struct(F.lit(True).alias("n"), F.col(spread).cast("bigint").alias("v"))).otherwise(
        F.struct(F.lit(False).alias("n"), F.col(key).cast("bigint").alias("v"))
    )
    dim_side = dim.select(
        F.struct(F.lit(False).alias("n"), F.col(dim_key).cast("bigint").alias("v")).alias("_join_key"), *extra
    )
    joined = facts.withColumn("_join_key", fact_key).join(dim_side, "_join_key", "left")
    return joined.drop("_join_key")


def with_assignee_name(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Adds employee_name of the employee whose id is assigned_employee_id
    (any department); null if unassigned or unknown."""
    names = employees.select("employee_id", F.col("name").alias("employee_name"))
    return left_join_nullable(orders, names, "assigned_employee_id", "employee_id")


def join_products(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner joins line -> product -> category (adds product_name, list_price,
    is_active, product_category_id, category_name)."""
    prods = products.select(
        "product_id",
        "product_category_id",
        F.col("name").alias("product_name"),
        F.col("unit_price").alias("list_price"),
        "is_active",
    )
    cats = categories.select("product_category_id", F.col("name").alias("category_name"))
    return lines.join(prods, "product_id").join(cats, "product_category_id")
