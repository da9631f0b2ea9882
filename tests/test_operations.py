"""Database build, nightly run, stored summary refresh and published views."""

import os

from ridgeline.plans import operations as ops
from ridgeline.plans import sales
from ridgeline.schemas import ORDER_ITEMS, ORDERS
from ridgeline.sources import versioned
from ridgeline.sources.exports import Exports
from tests.conftest import data_dir


def test_build_database_ends_with_the_generated_sizes(spark, fresh_warehouse):
    out = {r[0]: (r[1], r[2]) for r in ops.build_retail_database(spark, 200, 20, 800, 2000).collect()}
    assert out["customers"][0] == 200 and out["customer_orders"][0] == 800
    assert out["order_items"][0] == 2000 and out["products"][0] == 20
    assert out["customer_orders"][1] == 3 and out["customers"][1] == 3 and out["products"][1] == 2


def test_build_database_derives_every_order_total(spark, fresh_warehouse):
    ops.build_retail_database(spark, 50, 10, 200, 600)
    orders, items = (versioned.read_latest(spark, f"{fresh_warehouse}/{t.name}", t.struct) for t in (ORDERS, ORDER_ITEMS))
    assert orders.count() == 200 and sales.order_total_reconciliation(orders, items).count() == 0


def test_exports_without_supply_terms_give_the_other_reports(spark, tmp_path):
    for table in ("customers", "products", "customer_orders", "order_items"):
        os.symlink(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), tmp_path / f"{table}.parquet")
    found = ops.nightly_reports(Exports(spark, str(tmp_path)), "2027-01-01")
    assert "product_restock_alerts" not in found and len(found) > 30
