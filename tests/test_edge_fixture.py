"""Hand-made tables covering namesakes, ties, nulls, orphans and half cents.

The rows are made up for the test; expected values follow from the report
definitions with as_of = 2024-06-30.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ridgeline.operators import mutate
from ridgeline.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

AS_OF = "2024-06-30"


def d(s):
    return dt.datetime.fromisoformat(s)


def money(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def fx(spark):
    now = d("2024-06-30 12:00:00")

    def table(spec, rows, given):
        df = spark.createDataFrame(rows, ", ".join(f"{c} {spec.column(c).dtype.simpleString()}" for c in given))
        return mutate.with_defaults(df, spec, now)

    customers = table(CUSTOMERS, [(1, "Acme"), (2, "Acme"), (3, "Birch"), (4, "Cedar"), (5, "Xdup")],
                      ["customer_id", "customer_name"])
    products = table(PRODUCTS, [(1, "Rope", "Climbing", money("5.00")), (2, "Tent", "Camping", money("90.00")),
                                (3, "Map", "Hiking", money("3.00"))],
                     ["product_id", "product_name", "category", "price"])
    orders = table(ORDERS, [
        (1, 1, d("2021-07-01"), "shipped", money("100.00")),
        (2, 1, d("2024-04-01"), "completed", money("200.00")),
        (3, 1, d("2024-06-10"), "completed", money("300.00")),
        (4, 1, d("2024-06-10"), "cancelled", money("200.00")),
        (5, 2, d("2024-06-15"), "completed", money("50.00")),
        (6, 4, d("2024-06-20"), "completed", None),
        (7, 99, d("2024-06-30"), "completed", money("80.00")),
    ], ["order_id", "customer_id", "order_date", "status", "total_amount"])
    items = table(ORDER_ITEMS, [
        (1, 3, 1, 2, money("10.00"), money("0.00")),
        (2, 3, 2, 1, money("0.05"), money("50.00")),
        (3, 5, 1, 3, money("10.00"), money("10.00")),
        (4, 7, 1, 1, money("10.00"), money("0.00")),
        (5, 98, 2, 9, money("1.00"), money("0.00")),
    ], ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount"])
    return customers, products, orders, items


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_changes(fx):
    c, p, o, i = fx
    totals = {r["order_id"]: r["total_amount"] for r in mutate.recompute_order_totals(o, i, 5).collect()}
    assert totals == {1: Decimal("0.00"), 2: Decimal("0.00"), 3: Decimal("20.03"), 4: Decimal("0.00"),
                      5: Decimal("27.00"), 6: None, 7: Decimal("80.00")}
    assert mutate.delete_orders_by_note(o, "anything").count() == 7
    assert rows(mutate.delete_customers_like(c), "customer_id") == [(1,), (2,), (3,), (4,)]


def test_time_measures_do_not_depend_on_the_session_zone(spark):
    from pyspark.sql import functions as F

    from ridgeline.functions.dates import days_between, hour_start, instant_to_ntz, ntz_to_instant

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on this day does not exist in New York; zone-less values must not move.
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS t, timestamp_ntz'2024-11-03 01:59:00' AS u")
        r = df.select(
            instant_to_ntz(ntz_to_instant("t")).alias("back"),
            hour_start("t").alias("hour"),
            days_between(F.col("t"), F.col("u")).alias("days"),
        ).collect()[0]
        assert r["back"] == d("2024-03-10 02:30:00") and r["hour"] == d("2024-03-10 02:00:00")
        assert abs(r["days"] - (237 + (23 * 60 + 29) / 1440)) < 1e-9
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
