"""A star schema for reporting: customer, product and date dimensions around all order lines.

Every dimension has an unknown member with key -1. Lines whose order, customer,
product or date is missing point to it, so a join of the facts to any dimension keeps
each line exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.money import net_amount, round_cents
from ridgeline.functions.text import SPACES
from ridgeline.session import warehouse_root
from ridgeline.sources.exports import Exports
from ridgeline.sources.versioned import write_and_read_back

UNKNOWN = -1


def _date_key(day: Column) -> Column:
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def _with_unknown(members: DataFrame, key: str) -> DataFrame:
    """``members`` plus one row that has only a key."""
    unknown = members.sparkSession.range(1).select(
        *[F.lit(UNKNOWN if f.name == key else None).cast(f.dataType).alias(f.name) for f in members.schema]
    )
    return members.filter(F.col(key) != UNKNOWN).unionByName(unknown)


def _label(name: str) -> Column:
    text = F.lower(F.btrim(name, F.lit(SPACES)))
    return F.when(text != "", text).alias(name)


def customer_dimension(customers: DataFrame) -> DataFrame:
    members = customers.select(
        F.col("customer_id").alias("customer_key"), "customer_name", F.initcap(_label("city")).alias("city"),
        F.upper(_label("state")).alias("state"), F.to_date("created_at").alias("customer_since"),
    )
    return _with_unknown(members, "customer_key")


def product_dimension(products: DataFrame) -> DataFrame:
    members = products.select(
        F.col("product_id").alias("product_key"), "product_name", _label("category"), F.col("price").alias("list_price"), "sku"
    )
    return _with_unknown(members, "product_key")


def date_dimension(orders: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order date, without gaps."""
    span = orders.agg(F.min(F.to_date("order_date")).alias("first"), F.max(F.to_date("order_date")).alias("last"))
    days = span.filter(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("day"))
    members = days.select(
        _date_key(F.col("day")).alias("date_key"), "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
        F.month("day").alias("month"), F.weekofyear("day").alias("iso_week"), (F.weekday("day") + 1).alias("iso_weekday"),
    )
    return _with_unknown(members, "date_key")


def order_line_facts(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order line, keyed to the dimensions. Amounts are rounded per line."""
    known_customers = customers.select("customer_id", F.col("customer_id").alias("customer_key"))
    known_products = products.select("product_id", F.col("product_id").alias("product_key"))
    headers = orders.join(known_customers, "customer_id", "left").select(
        "order_id", "customer_key", _date_key(F.to_date("order_date")).alias("date_key"),
        F.lower(F.btrim("status", F.lit(SPACES))).alias("status"),
    )
    unknown = F.lit(UNKNOWN)
    gross = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    net = net_amount(F.col("quantity"), F.col("unit_price"), F.coalesce("discount", F.lit(0).cast("decimal(5,2)")))
    return items.join(headers, "order_id", "left").join(known_products, "product_id", "left").select(
        "order_item_id", "order_id",
        *[F.coalesce(key, unknown).alias(key) for key in ("customer_key", "product_key", "date_key")],
        "status", "quantity", round_cents(gross).alias("gross_amount"), round_cents(net).alias("net_amount"),
    )


def build_sales_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """Commit the dimensions, then the facts, below ``<warehouse>/mart``; returns the facts."""
    ex, folder = Exports(spark, root), f"{warehouse_root(spark)}/mart"
    write_and_read_back(customer_dimension(ex.customers), f"{folder}/customers")
    write_and_read_back(product_dimension(ex.products), f"{folder}/products")
    write_and_read_back(date_dimension(ex.raw("customer_orders")), f"{folder}/dates")
    orders = ex.order_cols("customer_id", "order_date", "status")
    items = ex.item_cols("order_id", "product_id", "quantity", "unit_price", "discount")
    return write_and_read_back(order_line_facts(ex.customers, ex.products, orders, items), f"{folder}/order_lines")


ORDER_LINE_FACTS_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM customer_orders), i AS (SELECT DISTINCT * FROM order_items)
SELECT i.order_item_id, i.order_id, coalesce(c.customer_id, -1) AS customer_key, coalesce(p.product_id, -1) AS product_key,
  coalesce(strftime(o.order_date, '%Y%m%d')::INT, -1) AS date_key, lower(trim(o.status)) AS status, i.quantity,
  round(i.quantity * i.unit_price, 2)::DECIMAL(20,2) AS gross_amount,
  round(i.quantity * i.unit_price * (1 - coalesce(i.discount, 0) * 0.01), 2)::DECIMAL(20,2) AS net_amount
FROM i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON i.product_id = p.product_id
"""
