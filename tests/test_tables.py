"""Table management and bulk changes: SQL checks, round trips and refusals."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import mutate
from ridgeline.operators.constraints import ConstraintViolation
from ridgeline.plans import sales
from ridgeline.plans import tables as t
from ridgeline.schemas import CUSTOMERS, ORDERS
from ridgeline.sources import versioned
from ridgeline.sources.exports import Exports
from tests.conftest import data_dir
from tests.oracle import assert_same

def same_rows(a, b):
    key = lambda r: tuple((v is None, str(v)) for v in r)
    return sorted(a.collect(), key=key) == sorted(b.collect(), key=key)


CASES = [
    (t.assign_keys_job, t.ASSIGN_KEYS_SQL),
    (t.constraint_violations_job, t.CONSTRAINT_VIOLATIONS_SQL),
    (t.load_retail_tables, t.LOAD_RETAIL_TABLES_SQL),
    (t.recompute_order_totals_job, t.RECOMPUTE_ORDER_TOTALS_SQL),
    (t.clone_orders_job, t.CLONE_ORDERS_SQL),
    (t.delete_orders_by_note_job, t.DELETE_ORDERS_BY_NOTE_SQL),
    (t.clone_customers_job, t.CLONE_CUSTOMERS_SQL),
    (t.delete_customers_like_job, t.DELETE_CUSTOMERS_LIKE_SQL),
    (t.extend_customer_addresses_job, t.EXTEND_CUSTOMER_ADDRESSES_SQL),
    (t.set_order_addresses_job, t.SET_ORDER_ADDRESSES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_table_job_matches_sql(spark, fresh_warehouse, sf, job, sql):
    root = data_dir(sf)
    assert_same(job(spark, root), sql, root)


def test_clone_then_delete_restores_orders(spark):
    ex = Exports(spark, data_dir("sf0.01"))
    orders = ex.orders
    cloned = mutate.clone_orders(orders, ORDERS, t.DEFAULT_NOW, "made-up marker", max_id=10**9)
    assert cloned.count() == 2 * orders.count()
    back = mutate.delete_orders_by_note(cloned, "made-up marker")
    assert same_rows(back, orders)


def test_clone_then_delete_like_restores_clean_customers(spark):
    customers = Exports(spark, data_dir("sf0.01")).customers
    clean = customers.filter(~F.col("customer_name").like("%_dup"))
    cloned = mutate.clone_customers(clean, CUSTOMERS, t.DEFAULT_NOW, max_id=10**9)
    back = mutate.delete_customers_like(cloned)
    assert same_rows(back, clean)


def test_recompute_is_idempotent_and_reconciles(spark):
    ex = Exports(spark, data_dir("sf0.01"))
    once = mutate.recompute_order_totals(ex.orders, ex.items, max_id=10**12)
    twice = mutate.recompute_order_totals(once, ex.items, max_id=10**12)
    assert same_rows(once, twice)
    assert sales.order_total_reconciliation(once, ex.items).count() == 0


def test_recompute_covers_all_orders_unless_limited(spark):
    orders = spark.createDataFrame([(1, "9.00"), (10**12, "9.00")], "order_id long, total_amount string")
    orders = orders.withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)"))
    items = spark.createDataFrame([(1, 1), (10**12, 2)], "order_id long, quantity int").withColumns(
        {"unit_price": F.lit("2.50").cast("decimal(10,2)"), "discount": F.lit("0").cast("decimal(5,2)")}
    )
    totals = lambda *limit: {r[0]: str(r[1]) for r in mutate.recompute_order_totals(orders, items, *limit).collect()}
    assert totals() == {1: "2.50", 10**12: "5.00"}
    assert totals(1) == {1: "2.50", 10**12: "9.00"}


def test_like_treats_underscore_as_any_character(spark):
    rows = [(1, "Xdup"), (2, "A_dup"), (3, "Xdup "), (4, None), (5, "dup")]
    df = spark.createDataFrame(rows, "customer_id long, customer_name string")
    kept = sorted(r[0] for r in mutate.delete_customers_like(df).collect())
    assert kept == [3, 4, 5]


def test_append_fills_defaults_and_refuses_breaches(spark):
    target = Exports(spark, data_dir("sf0.001")).raw("customer_orders")
    rows = spark.createDataFrame([(10**9, 5, None)], "order_id long, customer_id long, notes string")
    out = t.append_with_defaults(target, rows, ORDERS, "2030-01-01 00:00:00")
    new = out.filter("order_id = 1000000000").collect()[0]
    assert new["status"] == "pending" and str(new["order_date"]) == "2030-01-01 00:00:00" and new["notes"] is None
    with pytest.raises(ConstraintViolation):
        t.append_with_defaults(target, spark.createDataFrame([(10**9 + 1, None)], "order_id long, customer_id long"), ORDERS)
    existing = target.agg(F.min("order_id")).collect()[0][0]
    with pytest.raises(ConstraintViolation):
        t.append_with_defaults(target, spark.createDataFrame([(existing, 1)], "order_id long, customer_id long"), ORDERS)


def test_create_table_modes(spark, fresh_warehouse):
    root = data_dir("sf0.001")
    path = os.path.join(fresh_warehouse, "customers")
    assert t.create_table(spark, path, CUSTOMERS, "if_absent").collect()[0][0] == 0
    t.commit(spark, "customers", Exports(spark, root).customers)
    assert t.create_table(spark, path, CUSTOMERS, "if_absent").collect()[0][0] == 240
    assert t.create_table(spark, path, CUSTOMERS, "replace").collect()[0][0] == 0


def test_assign_keys_has_no_gaps(spark):
    keyed = t.assign_keys_job(spark, data_dir("sf0.01"))
    stats = keyed.agg(F.min("order_id"), F.max("order_id"), F.count_distinct("order_id"), F.count("*")).collect()[0]
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_writers_at_once_each_commit_a_whole_version(spark, fresh_warehouse):
    path = f"{fresh_warehouse}/shared"
    tables = [spark.range(200).selectExpr("id", f"{writer} as writer") for writer in range(6)]
    with ThreadPoolExecutor(len(tables)) as pool:
        written = list(pool.map(lambda df: versioned.write_version(df, path), tables))
    assert sorted(versioned.committed_versions(spark, path)) == sorted(set(written))
    for writer, version in enumerate(written):
        assert [tuple(r) for r in spark.read.parquet(version).groupBy("writer").count().collect()] == [(writer, 200)]
    assert versioned.latest_path(spark, path) in written


def test_a_refused_version_is_never_seen(spark, fresh_warehouse):
    path = f"{fresh_warehouse}/guarded"
    first = versioned.write_version(spark.range(3), path)

    def refuse(rows):
        assert rows.count() == 5 and versioned.latest_path(spark, path) == first
        raise ConstraintViolation("too many rows")

    with pytest.raises(ConstraintViolation):
        versioned.write_version(spark.range(5), path, check=refuse)
    assert versioned.committed_versions(spark, path) == [first] and os.listdir(path) == [os.path.basename(first)]
