"""Keeping live data small and personal data no longer than needed.

Old orders move to an archive, customers inactive for years lose their personal data,
and a storage listing tells which files no reader needs any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.dates import as_date, cutoff, month_start
from ridgeline.functions.payload import id_of, is_json, keys, parsed
from ridgeline.functions.text import normalized
from ridgeline.plans.common import DEFAULT_AS_OF
from ridgeline.schemas import AUDIT_LOG, CUSTOMERS, ORDER_ITEMS, ORDERS, TableSpec
from ridgeline.session import warehouse_root
from ridgeline.sources import versioned
from ridgeline.sources.exports import Exports, export_key


def years_before(as_of: str, years: int) -> Column:
    """Midnight of the same day so many years before ``as_of``."""
    return F.add_months(F.lit(as_date(as_of)), -12 * years).cast("timestamp_ntz")


# -------------------------------------------------------------- archive_old_orders

MONTH = "archive_month"


def _archived(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    path = f"{folder}/archive/{spec.name}"
    schema = T.StructType([*spec.struct.fields, T.StructField(MONTH, T.DateType())])
    return spark.read.schema(schema).parquet(path) if versioned.exists(spark, path) else spark.createDataFrame([], schema)


def _move(spark: SparkSession, folder: str, spec: TableSpec, old: DataFrame) -> None:
    """Add the rows of ``old`` that aren't in the archive yet to their months, then take
    all archived rows out of the live table.

    Nothing is lost if this stops in between: a row is then in both places, and the next
    run adds it to neither and removes it from the live table.
    """
    live = versioned.read_latest(spark, f"{folder}/{spec.name}", spec.struct)
    new = old.join(_archived(spark, folder, spec).select(spec.key), spec.key, "left_anti")
    if new.isEmpty() and old.isEmpty():
        return
    new.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(f"{folder}/archive/{spec.name}")
    left = live.join(_archived(spark, folder, spec).select(spec.key), spec.key, "left_anti")
    versioned.write_version(left, f"{folder}/{spec.name}")


def archive_old_orders(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, years: int = 3) -> DataFrame:
    """Move orders from before ``as_of`` less ``years``, with their lines, out of the
    live tables in ``folder`` into monthly partitions of ``<folder>/archive``.

    Undated orders and lines of unknown orders stay live. A run with nothing to move
    writes nothing. Returns per archived month its orders, lines and total amount.
    """
    orders = versioned.read_latest(spark, f"{folder}/{ORDERS.name}", ORDERS.struct)
    old = orders.filter(F.col("order_date") < years_before(as_of, years))
    _move(spark, folder, ORDERS, old.withColumn(MONTH, month_start("order_date").cast("date")))
    archived = _archived(spark, folder, ORDERS)
    items = versioned.read_latest(spark, f"{folder}/{ORDER_ITEMS.name}", ORDER_ITEMS.struct)
    _move(spark, folder, ORDER_ITEMS, items.join(archived.select("order_id", MONTH), "order_id").select(*ORDER_ITEMS.names, MONTH))
    per_month = archived.groupBy(MONTH).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"))
    lines = _archived(spark, folder, ORDER_ITEMS).groupBy(MONTH).agg(F.count(F.lit(1)).alias("item_lines"))
    return per_month.join(lines, MONTH, "left").select(
        F.col(MONTH).cast("timestamp_ntz").alias(MONTH), "orders", F.coalesce("item_lines", F.lit(0)).alias("item_lines"), "total_amount"
    )


def archive_old_orders_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, years: int = 3) -> DataFrame:
    """Archive the orders of an export, whose live tables are created at the first run."""
    ex, folder = Exports(spark, root), f"{warehouse_root(spark)}/retention-{export_key(root)}"
    for spec, rows in ((ORDERS, ex.orders), (ORDER_ITEMS, ex.items)):
        if versioned.latest_path(spark, f"{folder}/{spec.name}") is None:
            versioned.write_version(rows, f"{folder}/{spec.name}")
    return archive_old_orders(spark, folder, as_of, years)


ARCHIVE_OLD_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), i AS (SELECT DISTINCT * FROM order_items),
n AS (SELECT order_id, count(*) AS n FROM i GROUP BY 1)
SELECT date_trunc('month', order_date)::TIMESTAMP AS archive_month, count(*) AS orders, coalesce(sum(n), 0)::BIGINT AS item_lines,
  sum(total_amount)::DECIMAL(20,2) AS total_amount
FROM o LEFT JOIN n USING (order_id) WHERE order_date < TIMESTAMP '2024-01-01' GROUP BY 1
"""

# ------------------------------------------------------------ expire_personal_data


def expired_customers(customers: DataFrame, orders: DataFrame, as_of: str, years: int) -> DataFrame:
    """Ids of customers who signed up and last ordered before ``as_of`` less ``years``."""
    active = orders.groupBy("customer_id").agg(F.max(F.coalesce("order_date", "created_at")).alias("last_order"))
    last = F.greatest("created_at", "last_order")
    return customers.join(active, "customer_id", "left").filter(last < years_before(as_of, years)).select("customer_id")


def forget_customers(customers: DataFrame, expired: DataFrame) -> DataFrame:
    gone, number = F.col("expired"), F.col("customer_id").cast("string")
    values = {
        "customer_name": F.concat(F.lit("Customer "), number),
        "email": F.concat(F.lit("customer"), number, F.lit("@example.com")),
        **{name: F.lit(None) for name in ("phone", "address", "city", "zip_code")},
    }
    marked = customers.join(expired.withColumn("expired", F.lit(True)), "customer_id", "left")
    return marked.withColumns({c: F.when(gone, v).otherwise(F.col(c)) for c, v in values.items()}).select(*customers.columns)


def forget_in_orders(orders: DataFrame, expired: DataFrame) -> DataFrame:
    marked = orders.join(expired.withColumn("expired", F.lit(True)), "customer_id", "left")
    texts = ("shipping_address", "billing_address", "notes")
    return marked.withColumns({c: F.when(F.col("expired").isNull(), F.col(c)) for c in texts}).select(*orders.columns)


def forget_in_audit(audit: DataFrame, expired: DataFrame) -> DataFrame:
    """Payloads about expired customers keep only the id. Broken ones on customers are
    emptied, as they may be anyone's."""
    on_customers = F.coalesce(normalized("table_name") == CUSTOMERS.name, F.lit(False))
    for name in ("old_data", "new_data"):
        payload = F.col(name)
        about = F.when(on_customers, id_of(parsed(payload), keys(payload)))
        marked = audit.withColumn("about", about).join(expired.select(F.col("customer_id").alias("gone")), F.col("about") == F.col("gone"), "left")
        only_id = F.concat(F.lit('{"id": '), F.col("gone").cast("string"), F.lit("}"))
        clean = F.when(F.col("gone").isNotNull(), only_id).when(~on_customers | is_json(payload), payload)
        audit = marked.withColumn(name, clean).select(*audit.columns)
    return audit


def expire_personal_data_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, years: int = 3) -> DataFrame:
    """Commit customers, orders and audit log without the personal data of expired
    customers below ``<warehouse>/without_expired``. All rows stay."""
    ex, folder = Exports(spark, root), f"{warehouse_root(spark)}/without_expired"
    expired = versioned.write_and_read_back(expired_customers(ex.customers, ex.orders, as_of, years), f"{folder}/expired_customers")
    versioned.write_version(forget_in_audit(ex.audit, expired), f"{folder}/{AUDIT_LOG.name}")
    versioned.write_version(forget_in_orders(ex.orders, expired), f"{folder}/{ORDERS.name}")
    return versioned.write_and_read_back(forget_customers(ex.customers, expired), f"{folder}/{CUSTOMERS.name}")


EXPIRE_PERSONAL_DATA_SQL = """
WITH a AS (SELECT customer_id FROM customers WHERE created_at >= TIMESTAMP '2024-01-01'
           UNION SELECT customer_id FROM customer_orders WHERE coalesce(order_date, created_at) >= TIMESTAMP '2024-01-01')
SELECT * FROM customers WHERE customer_id IN (FROM a)
UNION ALL SELECT * REPLACE ('Customer ' || customer_id AS customer_name, 'customer' || customer_id || '@example.com' AS email,
  NULL AS phone, NULL AS address, NULL AS city, NULL AS zip_code) FROM customers WHERE customer_id NOT IN (FROM a)
"""

# ----------------------------------------------------------- expired_storage_files


def expired_storage_files(files: DataFrame, as_of: str = DEFAULT_AS_OF, keep: int = 2, days: int = 7) -> DataFrame:
    """Files untouched for ``days`` that can be deleted: temporary ones, and those of
    versions other than each table's ``keep`` newest complete ones.

    A version is complete once it has its ``_SUCCESS`` marker. Tables without a complete
    version lose nothing, as their only data may still be wanted.
    """
    part = r"^warehouse/([^/]+)/version=([0-9]+)/(.+)$"
    placed = files.select(
        "*", *[F.nullif(F.regexp_extract("file_path", part, i), F.lit("")).alias(name) for i, name in enumerate(("table", "number", "rest"), 1)]
    ).withColumn("number", F.col("number").cast("decimal(38,0)"))
    complete = placed.filter(F.col("rest") == "_SUCCESS").select("table", "number").distinct()
    newest = complete.select("table", "number", F.row_number().over(Window.partitionBy("table").orderBy(F.col("number").desc())).alias("age"))
    tables = complete.select("table").distinct().withColumn("has_complete", F.lit(True))
    known = placed.join(newest, ["table", "number"], "left").join(tables, "table", "left")
    reason = (
        F.when(F.startswith("file_path", F.lit("tmp/")), "temporary")
        .when(F.col("age") > keep, "old")
        .when(F.col("has_complete") & F.col("age").isNull(), "unfinished")
    )
    return known.filter(F.col("modified_at") < cutoff(as_of, days)).select(
        "file_id", "file_path", "size_bytes", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def expired_storage_files_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return expired_storage_files(Exports(spark, root).files, as_of)


EXPIRED_STORAGE_FILES_SQL = r"""
WITH f AS (SELECT DISTINCT * FROM table_files),
p AS (SELECT *, split_part(file_path, '/', 2) AS t, regexp_extract(file_path, '^warehouse/[^/]+/version=([0-9]+)/.', 1) AS v FROM f),
c AS (SELECT t, v::HUGEINT AS v, row_number() OVER (PARTITION BY t ORDER BY v::HUGEINT DESC) AS age
      FROM (SELECT DISTINCT t, v::HUGEINT AS v FROM p WHERE v <> '' AND file_path LIKE '%/\_SUCCESS' ESCAPE '\' AND length(file_path) - length(replace(file_path, '/', '')) = 3))
SELECT file_id, file_path, size_bytes, CASE WHEN file_path LIKE 'tmp/%' THEN 'temporary' WHEN c.age > 2 THEN 'old' ELSE 'unfinished' END AS reason
FROM p LEFT JOIN c ON p.t = c.t AND TRY_CAST(p.v AS HUGEINT) = c.v
WHERE modified_at < TIMESTAMP '2026-12-25' AND (file_path LIKE 'tmp/%' OR (p.v <> '' AND p.t IN (SELECT t FROM c) AND coalesce(c.age, 99) > 2))
"""
