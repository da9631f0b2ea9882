"""Bulk changes of the retail tables in a row, each on what the last one left."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import mutate
from ridgeline.operators.constraints import ConstraintViolation, require_valid
from ridgeline.plans.common import DEFAULT_NOW
from ridgeline.plans.tables import ADDRESS_SUFFIX, BILLING_TEXT, SHIPPING_TEXT, load_retail_tables
from ridgeline.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from ridgeline.session import warehouse_root
from ridgeline.sources import versioned

_ALL_IDS = 2**63 - 1


def run_bulk_changes(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Apply all bulk changes to the current tables in ``folder``.

    Each change reads its table's current version and commits the next one. If
    the result broke a constraint, the change is refused: nothing is written and
    the table stays as it was. Customers are copied twice, as happens when a
    job is repeated after a lost reply; the second time is refused, because
    emails would repeat.

    Returns per change: step, table_name, applied, rows_changed (added, deleted
    or covered by the update), rows_after, amount_after (sum of order totals).
    """
    items = versioned.read_latest(spark, f"{folder}/{ORDER_ITEMS.name}", ORDER_ITEMS.struct)
    note = f"copied in bulk {uuid.uuid4().hex}"  # no stored order has it
    # Table, whether the change updates rows in place, and the change itself.
    changes = [
        (ORDERS, True, lambda t: mutate.recompute_order_totals(t, items, _ALL_IDS)),
        (ORDERS, False, lambda t: mutate.clone_orders(t, ORDERS, now, note, _ALL_IDS)),
        (ORDERS, False, lambda t: mutate.delete_orders_by_note(t, note)),
        (CUSTOMERS, False, lambda t: mutate.clone_customers(t, CUSTOMERS, now, _ALL_IDS)),
        (CUSTOMERS, False, lambda t: mutate.clone_customers(t, CUSTOMERS, now, _ALL_IDS)),
        (CUSTOMERS, False, lambda t: mutate.delete_customers_like(t, "%_dup")),
        (CUSTOMERS, True, lambda t: mutate.extend_customer_addresses(t, ADDRESS_SUFFIX, _ALL_IDS)),
        (ORDERS, True, lambda t: mutate.set_order_addresses(t, SHIPPING_TEXT, BILLING_TEXT, _ALL_IDS)),
    ]
    done = []
    for step, (spec, in_place, change) in enumerate(changes, 1):
        path = f"{folder}/{spec.name}"
        before = versioned.read_latest(spark, path, spec.struct)
        try:
            versioned.write_version(change(before), path, check=lambda written: require_valid(written, spec))
            applied = True
        except ConstraintViolation:
            applied = False
        after = versioned.read_latest(spark, path, spec.struct)
        rows, amount = after.agg(
            F.count(F.lit(1)), F.sum("total_amount") if spec is ORDERS else F.lit(None).cast("decimal(20,2)")
        ).first()
        changed = 0 if not applied else rows if in_place else abs(rows - before.count())
        done.append((step, spec.name, applied, changed, rows, amount))
    return spark.createDataFrame(
        done, "step int, table_name string, applied boolean, rows_changed long, rows_after long, amount_after decimal(20,2)"
    )


def run_bulk_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the exports into curated tables and apply all bulk changes there."""
    load_retail_tables(spark, root)
    return run_bulk_changes(spark, f"{warehouse_root(spark)}/curated")
