"""Archiving, expiry and version comparison against SQL, plus reruns and odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import compare, retention
from ridgeline.schemas import ORDER_ITEMS, ORDERS
from ridgeline.sources import versioned
from ridgeline.sources.exports import Exports, export_key
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (retention.expire_personal_data_job, retention.EXPIRE_PERSONAL_DATA_SQL),
    (retention.expired_storage_files_job, retention.EXPIRED_STORAGE_FILES_SQL),
    (compare.audit_change_differences, compare.COMPARE_TABLE_VERSIONS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, fresh_warehouse, sf, job, sql):
    root = data_dir(sf)
    assert_same(job(spark, root), sql, root)


def test_archive_takes_each_order_once(spark, fresh_warehouse):
    root = data_dir("sf0.01")
    folder = f"{fresh_warehouse}/retention-{export_key(root)}"
    ex = Exports(spark, root)

    def places():
        for spec, all_rows in ((ORDERS, ex.orders), (ORDER_ITEMS, ex.items)):
            live = versioned.read_latest(spark, f"{folder}/{spec.name}", spec.struct)
            archive = spark.read.parquet(f"{folder}/archive/{spec.name}").select(*spec.names)
            both = live.unionByName(archive)
            assert both.count() == all_rows.count() and both.exceptAll(all_rows.select(*spec.names)).isEmpty()
            yield len(versioned.committed_versions(spark, f"{folder}/{spec.name}")), archive.count()

    assert_same(retention.archive_old_orders_job(spark, root), retention.ARCHIVE_OLD_ORDERS_SQL, root)
    first = list(places())
    assert_same(retention.archive_old_orders_job(spark, root), retention.ARCHIVE_OLD_ORDERS_SQL, root)
    assert list(places()) == first  # nothing moved, so nothing was written
    later = retention.archive_old_orders_job(spark, root, "2028-01-01")
    assert_same(later, retention.ARCHIVE_OLD_ORDERS_SQL.replace("2024-01-01", "2025-01-01"), root)
    assert all(after > before for (_, before), (_, after) in zip(first, places()))

    # A run that stopped before it took archived rows out of the live table.
    versions = versioned.committed_versions(spark, f"{folder}/{ORDERS.name}")
    versioned.write_version(spark.read.parquet(versions[0]), f"{folder}/{ORDERS.name}")
    retention.archive_old_orders_job(spark, root, "2028-01-01")
    list(places())


def test_payloads_of_expired_customers_keep_their_id(spark):
    # Made-up events; customer 1 is expired.
    rows = [
        (1, " Customers", '{"id": 1, "phone": "5"}', '{"id": 2, "phone": "5"}'),
        (2, "customers", '{"id": 1, "pho', None),
        (3, "products", '{"id": 1, "x": 2}', '{"id": 1, "pho'),
        (4, "customers", "[1]", '{"phone": "5"}'),
    ]
    audit = spark.createDataFrame(rows, "audit_id long, table_name string, old_data string, new_data string")
    expired = spark.createDataFrame([(1,)], "customer_id long")
    once = retention.forget_in_audit(audit, expired)
    want = [(*rows[0][:2], '{"id": 1}', rows[0][3]), (*rows[1][:2], None, None), rows[2], rows[3]]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, retention.forget_in_audit(once, expired).collect())) == want


def test_differences_of_odd_values(spark):
    when = dt.datetime(2024, 1, 2, 3, 4, 5, 120000)
    old = spark.createDataFrame([(1, "a", None, when), (2, "b", 1, when), (3, "c", 1, when)], "k long, t string, n int, at timestamp_ntz")
    new = spark.createDataFrame([(1, None, 1, "a"), (1 + 1, None, 1, "b "), (4, None, 1, "d")], "k long, extra string, n int, t string")
    got = {tuple(r) for r in compare.compare_table_versions(old, new.withColumn("n", F.col("n").cast("decimal(5,2)")), "k").collect()}
    text = "2024-01-02 03:04:05.12"
    assert got == {
        (1, "n", None, "1.00"), (1, "at", text, None), (2, "t", "b", "b "), (2, "n", "1", "1.00"), (2, "at", text, None),
        (3, "k", "3", None), (4, "k", None, "4"),
    }
    assert compare.compare_table_versions(old, old, "k").isEmpty()
