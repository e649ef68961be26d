"""The order-reporting data model: tables, keys, rules and display labels.

Nine tables describe an organisation (regions, companies, departments,
employees), a product catalogue (categories, products) and sales (order
headers and their lines); a ledger records report jobs. The declared rules
(required columns, unique keys, foreign keys) are data, so the integrity
checks and the loader work from this one description.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    description: str
    nullable: tuple[str, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Values for columns an insert leaves out: a literal, or "now" for the current time.
    defaults: tuple[tuple[str, object], ...] = ()

    @property
    def id_column(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]


def _f(name: str, dtype: T.DataType, comment: str) -> T.StructField:
    return T.StructField(name, dtype, True, {"comment": comment})


MONEY = T.DecimalType(12, 2)

REGIONS = TableSpec(
    "regions",
    T.StructType([
        _f("region_id", T.LongType(), "Region id"),
        _f("name", T.StringType(), "Region name"),
    ]),
    "Sales regions",
    unique_keys=(("name",),),
)
COMPANIES = TableSpec(
    "companies",
    T.StructType([
        _f("company_id", T.LongType(), "Company id"),
        _f("region_id", T.LongType(), "Region the company belongs to"),
        _f("name", T.StringType(), "Company name"),
        _f("postal_code", T.StringType(), "Postal code"),
        _f("city", T.StringType(), "City"),
        _f("address_line", T.StringType(), "Street address"),
    ]),
    "Customer companies",
    unique_keys=(("name",),),
    foreign_keys=(ForeignKey("region_id", "regions", "region_id"),),
)
DEPARTMENTS = TableSpec(
    "departments",
    T.StructType([
        _f("department_id", T.LongType(), "Department id"),
        _f("company_id", T.LongType(), "Company the department belongs to"),
        _f("name", T.StringType(), "Department name"),
    ]),
    "Departments of companies",
    unique_keys=(("company_id", "name"),),
    foreign_keys=(ForeignKey("company_id", "companies", "company_id"),),
)
EMPLOYEES = TableSpec(
    "employees",
    T.StructType([
        _f("employee_id", T.LongType(), "Employee id"),
        _f("department_id", T.LongType(), "Department the employee works in"),
        _f("name", T.StringType(), "Employee name"),
        _f("email", T.StringType(), "E-mail address"),
    ]),
    "Employees who handle orders",
    nullable=("email",),
    unique_keys=(("department_id", "name"),),
    foreign_keys=(ForeignKey("department_id", "departments", "department_id"),),
)
PRODUCT_CATEGORIES = TableSpec(
    "product_categories",
    T.StructType([
        _f("product_category_id", T.LongType(), "Category id"),
        _f("name", T.StringType(), "Category name"),
    ]),
    "Product categories",
    unique_keys=(("name",),),
)
PRODUCTS = TableSpec(
    "products",
    T.StructType([
        _f("product_id", T.LongType(), "Product id"),
        _f("product_category_id", T.LongType(), "Category of the product"),
        _f("name", T.StringType(), "Product name"),
        _f("unit_price", MONEY, "List price"),
        _f("is_active", T.BooleanType(), "Whether the product is on sale"),
    ]),
    "Products",
    unique_keys=(("name",),),
    defaults=(("unit_price", 0), ("is_active", True)),
    foreign_keys=(ForeignKey("product_category_id", "product_categories", "product_category_id"),),
)
ORDER_HEADERS = TableSpec(
    "order_headers",
    T.StructType([
        _f("order_id", T.LongType(), "Order id"),
        _f("department_id", T.LongType(), "Ordering department"),
        _f("assigned_employee_id", T.LongType(), "Employee handling the order"),
        _f("ordered_at", T.TimestampType(), "Time the order was placed"),
        _f("status", T.StringType(), "Order status"),
    ]),
    "Orders",
    nullable=("assigned_employee_id",),
    defaults=(("ordered_at", "now"), ("status", "draft")),
    foreign_keys=(
        ForeignKey("department_id", "departments", "department_id"),
        ForeignKey("assigned_employee_id", "employees", "employee_id"),
    ),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    T.StructType([
        _f("order_item_id", T.LongType(), "Order line id"),
        _f("order_id", T.LongType(), "Order the line belongs to"),
        _f("line_no", T.IntegerType(), "Line number within the order"),
        _f("product_id", T.LongType(), "Product on the line"),
        _f("quantity", MONEY, "Quantity"),
        _f("unit_price", MONEY, "Price on the line"),
    ]),
    "Order lines",
    unique_keys=(("order_id", "line_no"),),
    defaults=(("quantity", 0), ("unit_price", 0)),
    foreign_keys=(
        ForeignKey("order_id", "order_headers", "order_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
)

# Parents come before children, the order in which tables load.
MODEL_TABLES: tuple[TableSpec, ...] = (
    REGIONS,
    COMPANIES,
    DEPARTMENTS,
    EMPLOYEES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    ORDER_HEADERS,
    ORDER_ITEMS,
)
TABLES_BY_NAME = {t.name: t for t in MODEL_TABLES}

# Job states a ledger row may carry.
JOB_STATUSES = ("pending", "running", "completed", "failed")

# The five usual order statuses.
ORDER_STATUSES = ("draft", "confirmed", "shipped", "delivered", "cancelled")

# Display labels (Japanese) used in CSV headers, by report column.
SUMMARY_LABELS = {
    "order_id": "注文ID",
    "ordered_at": "注文日",
    "ordered_date": "注文日",
    "status": "ステータス",
    "region_name": "地域名",
    "company_name": "会社名",
    "department_name": "部署名",
    "employee_name": "担当者名",
    "item_count": "明細数",
    "total_amount": "合計金額",
}
DETAIL_LABELS = {
    "company_name": "会社名",
    "department_name": "部署名",
    "category_name": "商品分類",
    "ordered_at": "日付",
    "product_name": "商品名",
    "quantity": "数量",
    "unit_price": "単価",
    "line_amount": "合計",
}
MONTHLY_LABELS = {
    "month": "月",
    "company_name": "会社名",
    "sales": "売上金額",
}
PIVOT_KEY_LABEL = "会社名"
