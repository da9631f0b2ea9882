"""The audit log as a change feed: validation, merge into tables, activity.

An event is applicable to a table when its normalized table name matches, its
operation is INSERT, UPDATE or DELETE, it has a timestamp and its payload
(``new_data`` for INSERT/UPDATE, ``old_data`` for DELETE) is a JSON object with
an integer ``id``. Per row key the latest applicable event wins (latest
timestamp, ties to the larger ``audit_id``); it is found with one
``max(struct(...))`` aggregation per key, which Spark combines map-side, so a
much-changed row never gathers its events in one place.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.dates import hour_start
from ridgeline.functions.payload import has_key, id_of, keys, parsed, value_of
from ridgeline.functions.text import normalized
from ridgeline.schemas import CUSTOMERS, ORDERS
from ridgeline.session import warehouse_root
from ridgeline.sources.exports import Exports
from ridgeline.sources.versioned import write_and_read_back

KNOWN_TABLES = ("customers", "products", "customer_orders")
CHANGES = ("INSERT", "UPDATE", "DELETE")


def _op() -> Column:
    return F.upper(F.trim("operation"))


def _payload() -> Column:
    return F.when(_op() == "DELETE", F.col("old_data")).otherwise(F.col("new_data"))


def with_checks(audit: DataFrame) -> DataFrame:
    """Adds ``table_key``, ``op``, ``payload``, the parsed payload ``_v`` and its
    ``_keys``, ``row_id`` and the first failing ``reason``. Each payload is
    parsed once; later steps read the parsed columns."""
    base = audit.select(
        "*",
        normalized("table_name").alias("table_key"),
        _op().alias("op"),
        _payload().alias("payload"),
    )
    base = base.withColumns({"_v": parsed(F.col("payload")), "_keys": keys(F.col("payload"))})
    rid = id_of(F.col("_v"), F.col("_keys"))
    base = base.withColumn("row_id", rid)
    table_key, op = F.col("table_key"), F.col("op")
    reason = (
        F.when(op == "SELECT", F.lit(None))
        .when(table_key.isNull() | ~table_key.isin(*KNOWN_TABLES), F.lit("unknown_table"))
        .when(op.isNull() | ~op.isin(*CHANGES), F.lit("unknown_operation"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(F.col("row_id").isNull(), F.lit("bad_payload"))
    )
    return base.withColumn("reason", reason.cast("string"))


def audit_event_quarantine(audit: DataFrame) -> DataFrame:
    """Events that cannot be applied, each with the first reason it fails."""
    return with_checks(audit).filter(F.col("reason").isNotNull()).select("audit_id", "reason")


def audit_event_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_event_quarantine(Exports(spark, root).audit)


AUDIT_EVENT_QUARANTINE_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_log),
b AS (SELECT audit_id, lower(trim(table_name)) AS t, upper(trim(operation)) AS op, timestamp,
        CASE WHEN upper(trim(operation)) = 'DELETE' THEN old_data ELSE new_data END AS p FROM a),
c AS (SELECT *, CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' AND json_type(p, '$.id') IN ('BIGINT', 'UBIGINT')
        THEN 1 ELSE 0 END AS ok FROM b)
SELECT audit_id, CASE WHEN t IS NULL OR t NOT IN ('customers', 'products', 'customer_orders') THEN 'unknown_table'
  WHEN op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_operation'
  WHEN timestamp IS NULL THEN 'null_timestamp' ELSE 'bad_payload' END AS reason
FROM c WHERE op IS DISTINCT FROM 'SELECT' AND (t IS NULL OR t NOT IN ('customers', 'products', 'customer_orders')
  OR op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE') OR timestamp IS NULL OR ok = 0)
"""


def latest_changes(audit: DataFrame, table: str, fields: dict[str, str], checked: bool = False) -> DataFrame:
    """Per row id of ``table``: the winning applicable event, with each field's
    presence flag and value. Columns: row_id, op, event_ts, has_<f>, <f>.
    ``checked`` says the events already carry the columns of ``with_checks``."""
    checked = (audit if checked else with_checks(audit)).filter(
        (F.col("table_key") == table) & F.col("reason").isNull() & F.col("op").isin(*CHANGES)
    )
    carried = [F.col("timestamp"), F.col("audit_id"), F.col("op")]
    for name, dtype in fields.items():
        carried += [has_key(F.col("_keys"), name).alias(f"has_{name}"), value_of(F.col("_v"), name, dtype).alias(name)]
    best = checked.groupBy("row_id").agg(F.max(F.struct(*carried)).alias("_e"))
    out = [F.col("row_id"), F.col("_e.op").alias("op"), F.col("_e.timestamp").alias("event_ts")]
    for name in fields:
        out += [F.col(f"_e.has_{name}").alias(f"has_{name}"), F.col(f"_e.{name}").alias(name)]
    return best.select(*out)


def merge_changes(base: DataFrame, key: str, changes: DataFrame, fields: list[str]) -> DataFrame:
    """Apply the winning change per key: DELETE removes, INSERT/UPDATE set the
    present fields and ``updated_at``. Keys without events are unchanged."""
    incoming = changes.select(
        F.col("row_id").alias(key),
        "op",
        "event_ts",
        *[F.col(f"has_{f}") for f in fields],
        *[F.col(f).alias(f"_new_{f}") for f in fields],
    )
    joined = base.join(incoming, key, "left")
    kept = joined.filter(F.col("op").isNull() | (F.col("op") != "DELETE"))
    updates = {f: F.when(F.col(f"has_{f}") & F.col("op").isNotNull(), F.col(f"_new_{f}")).otherwise(F.col(f)) for f in fields}
    updates["updated_at"] = F.when(F.col("op").isNotNull(), F.col("event_ts")).otherwise(F.col("updated_at"))
    return kept.withColumns(updates).select(*base.columns)


ORDER_FIELDS = {"status": "string", "total_amount": "decimal(10,2)"}
CUSTOMER_FIELDS = {"city": "string", "phone": "string"}


def apply_audit_changes(orders: DataFrame, audit: DataFrame) -> DataFrame:
    return merge_changes(orders, "order_id", latest_changes(audit, "customer_orders", ORDER_FIELDS), list(ORDER_FIELDS))


def apply_customer_changes(customers: DataFrame, audit: DataFrame) -> DataFrame:
    return merge_changes(customers, "customer_id", latest_changes(audit, "customers", CUSTOMER_FIELDS), list(CUSTOMER_FIELDS))


def set_aside(checked: DataFrame, table: str) -> DataFrame:
    """The unusable events that may have been meant for ``table``: its own, and
    those whose table name is missing or unknown, as with a misspelt one."""
    return checked.filter(
        F.col("reason").isNotNull() & ((F.col("reason") == "unknown_table") | (F.col("table_key") == table))
    ).select("audit_id", "table_name", "operation", "timestamp", "reason")


def _publish(spark: SparkSession, table: str, base: DataFrame, key: str, audit: DataFrame, fields: dict) -> DataFrame:
    """Commit the quarantine and the merged table from one pass of event checks.

    The checked events feed both outputs, so they are kept (memory, then disk)
    for the two writes instead of parsing every payload twice.
    """
    wh = warehouse_root(spark)
    checked = with_checks(audit).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_and_read_back(set_aside(checked, table), f"{wh}/audit_quarantine_{table}")
        merged = merge_changes(base, key, latest_changes(checked, table, fields, checked=True), list(fields))
        return write_and_read_back(merged, f"{wh}/{table}")
    finally:
        checked.unpersist()


def apply_audit_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge order changes, write the new orders version and the quarantine."""
    ex = Exports(spark, root)
    return _publish(spark, ORDERS.name, ex.orders, "order_id", ex.audit, ORDER_FIELDS)


def apply_customer_changes_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return _publish(spark, CUSTOMERS.name, ex.customers, "customer_id", ex.audit, CUSTOMER_FIELDS)


def _merge_sql(table: str, key: str, f1: str, t1: str, f2: str, t2: str, base: str) -> str:
    return f"""
WITH a AS (SELECT DISTINCT * FROM audit_log),
b AS (SELECT audit_id, timestamp, upper(trim(operation)) AS op,
        CASE WHEN upper(trim(operation)) = 'DELETE' THEN old_data ELSE new_data END AS p FROM a
      WHERE lower(trim(table_name)) = '{table}' AND upper(trim(operation)) IN ('INSERT', 'UPDATE', 'DELETE')
        AND timestamp IS NOT NULL),
e AS (SELECT *, (p::JSON ->> '$.id')::BIGINT AS rid FROM b
      WHERE json_valid(p) AND json_type(p) = 'OBJECT' AND json_type(p, '$.id') IN ('BIGINT', 'UBIGINT')),
w AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY rid ORDER BY timestamp DESC, audit_id DESC) = 1),
base AS ({base})
SELECT base.* REPLACE (
  CASE WHEN w.op IS NOT NULL AND json_exists(w.p, '$.{f1}') THEN (w.p::JSON ->> '$.{f1}')::{t1} ELSE base.{f1} END AS {f1},
  CASE WHEN w.op IS NOT NULL AND json_exists(w.p, '$.{f2}') THEN (w.p::JSON ->> '$.{f2}')::{t2} ELSE base.{f2} END AS {f2},
  CASE WHEN w.op IS NOT NULL THEN w.timestamp ELSE base.updated_at END AS updated_at)
FROM base LEFT JOIN w ON base.{key} = w.rid WHERE w.op IS DISTINCT FROM 'DELETE'
"""


APPLY_AUDIT_CHANGES_SQL = _merge_sql(
    "customer_orders", "order_id", "status", "VARCHAR", "total_amount", "DECIMAL(10,2)",
    "SELECT DISTINCT * FROM customer_orders",
)
APPLY_CUSTOMER_CHANGES_SQL = _merge_sql(
    "customers", "customer_id", "city", "VARCHAR", "phone", "VARCHAR", "SELECT * FROM customers"
)


def audit_activity_hourly(audit: DataFrame) -> DataFrame:
    """Logged operations per hour, table and operation, with distinct users."""
    return (
        audit.filter(F.col("timestamp").isNotNull())
        .groupBy(
            hour_start("timestamp").alias("hour"),
            normalized("table_name").alias("table_name"),
            F.upper(F.trim("operation")).alias("operation"),
        )
        .agg(F.count_distinct("audit_id").alias("events"), F.count_distinct("user_name").alias("users"))
    )


def audit_activity_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_activity_hourly(Exports(spark, root).raw("audit_log"))


AUDIT_ACTIVITY_HOURLY_SQL = """
SELECT date_trunc('hour', timestamp) AS hour, lower(trim(table_name)) AS table_name,
  upper(trim(operation)) AS operation, count(DISTINCT audit_id)::BIGINT AS events,
  count(DISTINCT user_name)::BIGINT AS users
FROM audit_log WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
"""
