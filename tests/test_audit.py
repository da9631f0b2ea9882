"""Audit-log validation, merges and activity against SQL and hand-made events."""

import pytest

from ridgeline.plans import audit as a
from ridgeline.sources.exports import Exports
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "fn,sql",
    [
        (lambda ex: a.audit_event_quarantine(ex.audit), a.AUDIT_EVENT_QUARANTINE_SQL),
        (lambda ex: a.apply_audit_changes(ex.orders, ex.audit), a.APPLY_AUDIT_CHANGES_SQL),
        (lambda ex: a.apply_customer_changes(ex.customers, ex.audit), a.APPLY_CUSTOMER_CHANGES_SQL),
        (lambda ex: a.audit_activity_hourly(ex.raw("audit_log")), a.AUDIT_ACTIVITY_HOURLY_SQL),
    ],
    ids=["quarantine", "orders", "customers", "hourly"],
)
def test_audit_jobs_match_sql(spark, sf, fn, sql):
    root = data_dir(sf)
    assert_same(fn(Exports(spark, root)), sql, root)


def test_merge_rules_on_hand_made_events(spark):
    orders = spark.createDataFrame(
        [
            (1, "pending", "10.00", "2024-01-01 00:00:00"),
            (2, "pending", "20.00", "2024-01-01 00:00:00"),
            (3, "pending", "30.00", "2024-01-01 00:00:00"),
            (4, "pending", "40.00", "2024-01-01 00:00:00"),
        ],
        "order_id long, status string, total_amount string, updated_at string",
    ).selectExpr("order_id", "status", "cast(total_amount as decimal(10,2)) total_amount",
                 "cast(updated_at as timestamp_ntz) updated_at")
    # Made-up events: a late update that must lose, a JSON null, a truncated payload and a delete.
    events = spark.createDataFrame(
        [
            (10, " Customer_Orders ", "update", "2024-02-01 00:00:00", None, '{"id": 1, "status": "shipped"}'),
            (11, "customer_orders", "UPDATE", "2024-01-15 00:00:00", None, '{"id": 1, "status": "late"}'),
            (12, "customer_orders", "UPDATE", "2024-02-01 00:00:00", None, '{"id": 2, "total_amount": null}'),
            (13, "customer_orders", "UPDATE", "2024-03-01 00:00:00", None, '{"id": 3, "status": "oops'),
            (14, "customer_orders", "DELETE", "2024-02-01 00:00:00", '{"id": 4}', None),
            (15, "customer_orders", "INSERT", "2024-02-01 00:00:00", None, '{"id": 99, "status": "x"}'),
        ],
        "audit_id long, table_name string, operation string, timestamp string, old_data string, new_data string",
    ).selectExpr("audit_id", "table_name", "operation", "'u' user_name",
                 "cast(timestamp as timestamp_ntz) timestamp", "old_data", "new_data")
    got = {r["order_id"]: r for r in a.apply_audit_changes(orders, events).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["status"] == "shipped" and str(got[1]["updated_at"]) == "2024-02-01 00:00:00"
    assert got[2]["total_amount"] is None and got[2]["status"] == "pending"
    assert got[3]["status"] == "pending"
    reasons = {r["audit_id"]: r["reason"] for r in a.audit_event_quarantine(events).collect()}
    assert reasons == {13: "bad_payload"}


def test_apply_job_writes_versions_and_rerun_is_stable(spark, fresh_warehouse):
    root = data_dir("sf0.001")
    first = a.apply_audit_changes_job(spark, root).orderBy("order_id").collect()
    second = a.apply_audit_changes_job(spark, root).orderBy("order_id").collect()
    assert first == second
    import os
    versions = sorted(os.listdir(os.path.join(fresh_warehouse, "customer_orders")))
    assert [v.partition("-")[0] for v in versions] == ["version=0001", "version=0002"]
    assert os.path.isdir(os.path.join(fresh_warehouse, "audit_quarantine_customer_orders"))


def test_events_with_a_misspelt_table_name_are_set_aside(spark):
    # Made-up events: a misspelt table, a missing one, another table's bad payload and a usable event.
    events = spark.createDataFrame(
        [
            (1, "custmer_orders", "UPDATE", '{"id": 1}'),
            (2, None, "UPDATE", '{"id": 1}'),
            (3, "products", "UPDATE", "{"),
            (4, "customer_orders", "UPDATE", '{"id": 1} x'),
            (5, "customer_orders", "UPDATE", '{"id": 1}'),
        ],
        "audit_id long, table_name string, operation string, new_data string",
    ).selectExpr("*", "'u' user_name", "timestamp_ntz'2024-02-01 00:00:00' timestamp", "cast(null as string) old_data")
    got = {r["audit_id"]: r["reason"] for r in a.set_aside(a.with_checks(events), "customer_orders").collect()}
    assert got == {1: "unknown_table", 2: "unknown_table", 4: "bad_payload"}
