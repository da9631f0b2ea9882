"""Bulk changes as pure functions from one table version to the next.

Three building blocks cover every change: ``update_where`` rewrites columns
of matching rows (all new values see the old row, as one SQL ``UPDATE``
does), ``delete_where`` drops matching rows and keeps rows whose predicate is
unknown, and ``insert_select`` appends rows derived from a query, with keys
assigned after the current largest key and omitted columns taking their
defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.money import net_amount, round_cents
from ridgeline.operators.keys import positions
from ridgeline.schemas import NOW, TableSpec


def update_where(table: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    hit = F.coalesce(predicate, F.lit(False))
    return table.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    return table.filter(~F.coalesce(predicate, F.lit(False)))


def with_defaults(rows: DataFrame, spec: TableSpec, now: str | dt.datetime) -> DataFrame:
    """Complete ``rows`` to the full schema: a missing column takes its default
    (``now`` for timestamp defaults) or null; a present null stays null."""
    now_lit = F.lit(now).cast("timestamp_ntz")
    cols = []
    for c in spec.columns:
        if c.name in rows.columns:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.default == NOW:
            cols.append(now_lit.alias(c.name))
        elif c.default is not None:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return rows.select(*cols)


def next_key(table: DataFrame, key: str) -> int:
    """One above the largest key (1 for an empty table); a single scalar."""
    top = table.agg(F.max(key)).collect()[0][0]
    return int(top) + 1 if top is not None else 1


def insert_select(
    table: DataFrame, rows: DataFrame, spec: TableSpec, now: str | dt.datetime, order_by: list[Column]
) -> DataFrame:
    """Append ``rows`` with keys from one above the current largest, in ``order_by``."""
    start = next_key(table, spec.key)
    keyed = positions(rows, order_by, "_pos").withColumn(spec.key, F.col("_pos") + F.lit(start - 1)).drop("_pos")
    return table.unionByName(with_defaults(keyed, spec, now))


# ------------------------------------------------------------------ the changes


def recompute_order_totals(orders: DataFrame, items: DataFrame, max_id: int | None = None) -> DataFrame:
    """Totals of all orders, or of those up to ``max_id``, become the discounted sum
    of their lines (lines with unknown discount left out, 0.00 with no counted
    line), rounded once. A total that does not fit ``decimal(10,2)`` fails the job."""
    covered = F.lit(True) if max_id is None else F.col("order_id") <= max_id
    counted = items.filter(covered).filter(F.col("discount").isNotNull())
    sums = counted.groupBy("order_id").agg(
        F.sum(net_amount(F.col("quantity"), F.col("unit_price"), F.col("discount"))).alias("_sum")
    )
    new_total = round_cents(F.coalesce(F.col("_sum"), F.lit(0)), 38).cast("decimal(10,2)")
    joined = orders.join(sums, "order_id", "left")
    return update_where(joined, covered, {"total_amount": new_total}).select(*orders.columns)


def clone_orders(orders: DataFrame, spec: TableSpec, now, note: str, max_id: int = 10000) -> DataFrame:
    copies = orders.filter(F.col("order_id") <= max_id).select(
        F.col("order_id").alias("_src"), "customer_id", "order_date", "total_amount",
        F.lit("deleted").alias("status"), F.lit(note).alias("notes"),
    )
    return insert_select(orders, copies, spec, now, [F.col("_src").asc()])


def delete_orders_by_note(orders: DataFrame, note: str) -> DataFrame:
    return delete_where(orders, F.col("notes") == F.lit(note))


def clone_customers(customers: DataFrame, spec: TableSpec, now, max_id: int = 2500) -> DataFrame:
    copies = customers.filter(F.col("customer_id") <= max_id).select(
        F.col("customer_id").alias("_src"),
        F.concat("customer_name", F.lit("_dup")).alias("customer_name"),
        F.concat(F.lit("dup_"), "email").alias("email"),
        "phone", "address", "city", "state", "zip_code",
    )
    return insert_select(customers, copies, spec, now, [F.col("_src").asc()])


def delete_customers_like(customers: DataFrame, pattern: str = "%_dup") -> DataFrame:
    """``_`` and ``%`` are wildcards; there is no escape character."""
    return delete_where(customers, F.col("customer_name").like(pattern.replace("\\", "\\\\")))


def extend_customer_addresses(customers: DataFrame, suffix: str, max_id: int = 1000) -> DataFrame:
    return update_where(
        customers, F.col("customer_id") <= max_id,
        {"address": F.concat(F.col("address"), F.lit(" - "), F.lit(suffix))},
    )


def set_order_addresses(orders: DataFrame, shipping: str, billing: str, max_id: int = 5000) -> DataFrame:
    return update_where(
        orders, F.col("order_id") <= max_id,
        {"shipping_address": F.lit(shipping), "billing_address": F.lit(billing)},
    )
