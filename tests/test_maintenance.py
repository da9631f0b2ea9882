"""Bulk changes in a row: each builds on the last, and breaches are refused."""

import pytest
from pyspark.sql import functions as F

from ridgeline.plans.maintenance import run_bulk_changes_job
from ridgeline.plans.tables import ADDRESS_SUFFIX, BILLING_TEXT, SHIPPING_TEXT
from ridgeline.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from ridgeline.sources import versioned
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_changes_build_on_each_other(spark, fresh_warehouse, sf):
    steps = run_bulk_changes_job(spark, data_dir(sf)).orderBy("step").collect()
    folder = f"{fresh_warehouse}/curated"
    loaded = {
        s.name: spark.read.parquet(versioned.committed_versions(spark, f"{folder}/{s.name}")[0]) for s in (CUSTOMERS, ORDERS, ORDER_ITEMS)
    }
    n_orders, n_customers = loaded["customer_orders"].count(), loaded["customers"].count()
    dups = loaded["customers"].filter("endswith(customer_name, 'dup') and length(customer_name) > 3").count()

    assert [s["applied"] for s in steps] == [True] * 4 + [False] + [True] * 3
    assert [s["rows_after"] for s in steps] == [
        n_orders, 2 * n_orders, n_orders, 2 * n_customers, 2 * n_customers,
        n_customers - dups, n_customers - dups, n_orders,
    ]
    assert [s["rows_changed"] for s in steps] == [
        n_orders, n_orders, n_orders, n_customers, 0, n_customers + dups, n_customers - dups, n_orders,
    ]
    assert steps[1]["amount_after"] == 2 * steps[0]["amount_after"] and steps[3]["amount_after"] is None

    # One version from the load and one for each applied change.
    assert len(versioned.committed_versions(spark, f"{folder}/customers")) == 4
    assert len(versioned.committed_versions(spark, f"{folder}/customer_orders")) == 5
    orders = versioned.read_latest(spark, f"{folder}/customer_orders", ORDERS.struct)
    assert orders.filter((F.col("shipping_address") != SHIPPING_TEXT) | (F.col("billing_address") != BILLING_TEXT)).isEmpty()
    customers = versioned.read_latest(spark, f"{folder}/customers", CUSTOMERS.struct)
    assert customers.filter(~F.endswith("address", F.lit(ADDRESS_SUFFIX))).isEmpty()
