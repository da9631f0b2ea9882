"""Merging duplicate customers and publishing them without personal data."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import records
from ridgeline.sources.exports import Exports
from ridgeline.sources.versioned import committed_versions, latest_path
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merge_matches_sql_and_loses_no_order(spark, fresh_warehouse, sf):
    root = data_dir(sf)
    assert_same(records.merge_duplicate_customers_job(spark, root), records.MERGE_DUPLICATE_CUSTOMERS_SQL, root)
    ex, folder = Exports(spark, root), f"{fresh_warehouse}/merged"
    orders = spark.read.parquet(latest_path(spark, f"{folder}/customer_orders"))
    ids = {r.customer_id: r.surviving_id for r in spark.read.parquet(latest_path(spark, f"{folder}/customer_ids")).collect()}
    assert ids.keys() == {r.customer_id for r in ex.customers.select("customer_id").collect()}
    assert any(old != new for old, new in ids.items())
    before = {r.order_id: r.customer_id for r in ex.orders.select("order_id", "customer_id").collect()}
    after = {r.order_id: r.customer_id for r in orders.select("order_id", "customer_id").collect()}
    assert after == {order: ids.get(customer, customer) for order, customer in before.items()}

    records.merge_duplicate_customers_job(spark, root)
    for table in ("customer_ids", "customer_orders", "customers"):
        first, second = (spark.read.parquet(p) for p in committed_versions(spark, f"{folder}/{table}"))
        assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_each_field_survives_on_its_own(spark):
    # Made-up records of one person; the last change knows no phone.
    rows = [
        (5, "Ann", " A@x.org ", "1", "2024-01-01", "2024-02-01"),
        (3, "Anna", "dup_a@x.org", "2", "2024-01-05", "2024-03-01"),
        (9, "Anne", "\ta@X.org", None, "2024-04-01", None),
        (4, "Bob", "dup_dup_a@x.org", None, "2024-01-01", None),
        (1, "No key", "dup_", None, "2024-01-01", None),
        (2, "No key", None, None, "2024-01-01", None),
    ]
    customers = spark.createDataFrame(
        rows, "customer_id long, customer_name string, email string, phone string, created_at string, updated_at string"
    ).withColumns({c: F.lit(None).cast("string") for c in ("address", "city", "state", "zip_code", "country")})
    got = {r.customer_id: r for r in records.merge_customers(customers, records.surviving_ids(customers)).collect()}
    assert got.keys() == {1, 2, 3, 4}
    merged = got[3]
    assert (merged.customer_name, merged.email, merged.phone, merged.merged_records) == ("Anne", "\ta@X.org", "2", 3)
    assert (merged.created_at, merged.updated_at) == ("2024-01-01", "2024-03-01")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_nobody_stands_out_and_no_secret_is_stored(spark, fresh_warehouse, sf):
    ex, secret = Exports(spark, data_dir(sf)), "made up for the test"
    masked = records.masked_customer_export_job(spark, data_dir(sf), secret).collect()
    tokens = [r.customer_token for r in masked]
    assert len(set(tokens)) == len(tokens)
    pairs = Counter((r.state, r.signup_year) for r in masked)
    assert min(pairs.values()) >= 5 and len(pairs) > 5

    customers = ex.customers.collect()
    clean = [((c.state or "").strip().upper() or None, c.created_at.year) for c in customers]
    held = Counter(clean)
    want = Counter(pair if held[pair] >= 5 else (None, None) for pair in clean)
    if want[None, None] < 5:
        del want[None, None]
    assert pairs == want

    sold = spark.read.parquet(latest_path(spark, f"{fresh_warehouse}/masked/customer_orders"))
    assert set(sold.columns) == {"customer_token", "order_date", "status", "total_amount", "payment_method", "shipping_method"}
    counts = {r.customer_token: r["count"] for r in sold.groupBy("customer_token").count().collect()}
    assert counts == {r.customer_token: r.order_count for r in masked if r.order_count}
    again, _ = records.masked_customer_export(ex.customers, ex.orders, secret)
    other, _ = records.masked_customer_export(ex.customers, ex.orders, "another")
    assert {r.customer_token for r in again.collect()} == set(tokens)
    assert not {r.customer_token for r in other.collect()} & set(tokens)
    plan = again._jdf.queryExecution().toString()
    assert secret not in plan and secret.encode().hex() not in plan
    for folder, _, files in os.walk(f"{fresh_warehouse}/masked"):
        for file in files:
            with open(os.path.join(folder, file), "rb") as stored:
                assert secret.encode() not in stored.read()


def test_a_few_hidden_customers_are_left_out(spark):
    rows = [(i, "ca ", "2024-01-01") for i in range(6)] + [(10 + i, f"S{i}", "2024-01-01") for i in range(3)]
    customers = spark.createDataFrame(rows, "customer_id long, state string, created_at string").withColumn(
        "created_at", F.col("created_at").cast("timestamp_ntz")
    )
    assert {tuple(r) for r in records.published_groups(customers, 5).collect()} == {(i, "CA", 2024) for i in range(6)}
    assert records.published_groups(customers, 3).filter("state IS NULL AND signup_year IS NULL").count() == 3
