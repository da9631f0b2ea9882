"""Sales-mix and line-item reports against the same results stated in SQL."""

import pytest

from ridgeline.plans import sales as s
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (s.category_monthly_sales_job, s.CATEGORY_MONTHLY_SALES_SQL),
    (s.monthly_status_mix_job, s.MONTHLY_STATUS_MIX_SQL),
    (s.payment_shipping_mix_job, s.PAYMENT_SHIPPING_MIX_SQL),
    (s.stock_coverage_job, s.STOCK_COVERAGE_SQL),
    (s.price_deviation_job, s.PRICE_DEVIATION_SQL),
    (s.discount_impact_job, s.DISCOUNT_IMPACT_SQL),
    (s.basket_size_distribution_job, s.BASKET_SIZE_DISTRIBUTION_SQL),
    (s.product_pair_affinity_job, s.PRODUCT_PAIR_AFFINITY_SQL),
    (s.order_total_reconciliation_job, s.ORDER_TOTAL_RECONCILIATION_SQL),
    (s.orphan_references_job, s.ORPHAN_REFERENCES_SQL),
    (s.late_arrival_report_job, s.LATE_ARRIVAL_REPORT_SQL),
    (s.product_return_rates_job, s.PRODUCT_RETURN_RATES_SQL),
    (s.product_restock_alerts_job, s.PRODUCT_RESTOCK_ALERTS_SQL),
    (s.shipping_method_delay_job, s.SHIPPING_METHOD_DELAY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_report_matches_sql(spark, sf, job, sql):
    root = data_dir(sf)
    assert_same(job(spark, root), sql, root)


def test_pairs_are_found_at_a_low_threshold(spark):
    root = data_dir("sf0.01")
    got = s.product_pair_affinity(s.Exports(spark, root).items, min_orders=2)
    sql = s.PRODUCT_PAIR_AFFINITY_SQL.replace(">= 20", ">= 2")
    assert got.count() > 0
    assert_same(got, sql, root)


def test_returns_are_counted_apart_from_sales(spark):
    # Made-up lines: a sale, a return of the same product and an undated order.
    orders = spark.createDataFrame(
        [(1, "2024-05-03 10:00:00"), (2, "2024-05-20 00:00:00"), (3, None)], "order_id long, order_date string"
    ).selectExpr("order_id", "cast(order_date as timestamp_ntz) order_date")
    items = spark.createDataFrame(
        [(1, 7, 4), (2, 7, -1), (2, 8, 0), (3, 7, 5)], "order_id long, product_id long, quantity int"
    )
    got = {r["product_id"]: (r["units_sold"], r["units_returned"], r["return_rate"])
           for r in s.product_return_rates(orders, items).collect()}
    assert got == {7: (4, 1, 0.25), 8: (0, 0, None)}
