"""Declared schemas of the retail tables and the logs the health reports read.

Each table has one ``TableSpec``: its columns in order with Spark types, the
key column, the defaults an insert applies to omitted columns, and the
constraints of the source schema (not-null, unique, text length limits).
Parquet cannot enforce these, so the jobs in ``operators.constraints`` check
them before a write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_length: int | None = None
    # "now" means the insert time; any other value is a literal default.
    default: object | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[Column, ...]
    unique: tuple[str, ...] = field(default=())

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


NOW = "now"

CUSTOMERS = TableSpec(
    "customers",
    "customer_id",
    (
        Column("customer_id", T.LongType(), not_null=True),
        Column("customer_name", T.StringType(), not_null=True, max_length=255),
        Column("email", T.StringType(), not_null=True, max_length=255),
        Column("phone", T.StringType(), max_length=50),
        Column("address", T.StringType()),
        Column("city", T.StringType(), max_length=100),
        Column("state", T.StringType(), max_length=50),
        Column("zip_code", T.StringType(), max_length=20),
        Column("country", T.StringType(), max_length=100, default="USA"),
        Column("created_at", TS, default=NOW),
        Column("updated_at", TS, default=NOW),
    ),
    unique=("email",),
)

PRODUCTS = TableSpec(
    "products",
    "product_id",
    (
        Column("product_id", T.LongType(), not_null=True),
        Column("product_name", T.StringType(), not_null=True, max_length=255),
        Column("category", T.StringType(), max_length=100),
        Column("price", MONEY, not_null=True),
        Column("stock_quantity", T.IntegerType(), default=0),
        Column("description", T.StringType()),
        Column("sku", T.StringType(), max_length=50),
        Column("created_at", TS, default=NOW),
        Column("updated_at", TS, default=NOW),
    ),
    unique=("sku",),
)

ORDERS = TableSpec(
    "customer_orders",
    "order_id",
    (
        Column("order_id", T.LongType(), not_null=True),
        Column("customer_id", T.LongType(), not_null=True),
        Column("order_date", TS, default=NOW),
        Column("status", T.StringType(), max_length=50, default="pending"),
        Column("total_amount", MONEY),
        Column("shipping_address", T.StringType()),
        Column("billing_address", T.StringType()),
        Column("payment_method", T.StringType(), max_length=50),
        Column("shipping_method", T.StringType(), max_length=50),
        Column("notes", T.StringType()),
        Column("created_at", TS, default=NOW),
        Column("updated_at", TS, default=NOW),
    ),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    "order_item_id",
    (
        Column("order_item_id", T.LongType(), not_null=True),
        Column("order_id", T.LongType(), not_null=True),
        Column("product_id", T.LongType(), not_null=True),
        Column("quantity", T.IntegerType(), not_null=True),
        Column("unit_price", MONEY, not_null=True),
        Column("discount", PERCENT, default=0),
    ),
)

AUDIT_LOG = TableSpec(
    "audit_log",
    "audit_id",
    (
        Column("audit_id", T.LongType(), not_null=True),
        Column("table_name", T.StringType(), max_length=100),
        Column("operation", T.StringType(), max_length=50),
        Column("user_name", T.StringType(), max_length=100),
        Column("timestamp", TS, default=NOW),
        # JSON documents, kept as compact JSON text.
        Column("old_data", T.StringType()),
        Column("new_data", T.StringType()),
    ),
)

STATEMENT_LOG = TableSpec(
    "statement_log",
    "exec_id",
    (
        Column("exec_id", T.LongType(), not_null=True),
        Column("started_at", TS, not_null=True),
        Column("user_name", T.StringType(), not_null=True),
        Column("query", T.StringType()),
        Column("exec_ms", T.DoubleType()),
        Column("rows_returned", T.LongType()),
    ),
)

DB_OBJECTS = TableSpec(
    "db_objects",
    "object_id",
    (
        Column("object_id", T.LongType(), not_null=True),
        Column("table_name", T.StringType(), not_null=True),
        Column("object_name", T.StringType(), not_null=True),
        Column("object_kind", T.StringType(), not_null=True),
        Column("size_bytes", T.LongType()),
    ),
)

OBJECT_SCANS = TableSpec(
    "object_scans",
    "scan_id",
    (
        Column("scan_id", T.LongType(), not_null=True),
        Column("scanned_at", TS, not_null=True),
        Column("table_name", T.StringType(), not_null=True),
        Column("object_name", T.StringType()),
        Column("rows_read", T.LongType(), not_null=True),
    ),
)

TABLE_FILES = TableSpec(
    "table_files",
    "file_id",
    (
        Column("file_id", T.LongType(), not_null=True),
        Column("file_path", T.StringType(), not_null=True),
        Column("size_bytes", T.LongType(), not_null=True),
        Column("modified_at", TS, not_null=True),
    ),
)

SUPPLY_TERMS = TableSpec(
    "supply_terms",
    "product_id",
    (
        Column("product_id", T.LongType(), not_null=True),
        Column("supplier_name", T.StringType()),
        Column("lead_time_days", T.IntegerType()),
        Column("updated_at", TS, not_null=True),
    ),
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        CUSTOMERS,
        PRODUCTS,
        ORDERS,
        ORDER_ITEMS,
        AUDIT_LOG,
        STATEMENT_LOG,
        DB_OBJECTS,
        OBJECT_SCANS,
        TABLE_FILES,
        SUPPLY_TERMS,
    )
}

# The four tables of the retail database proper, in load order.
RETAIL_TABLES = ("customers", "products", "customer_orders", "order_items")
