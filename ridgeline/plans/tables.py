"""Table management and bulk changes, each committed as a new table version.

Jobs read the export, compute the next version with the pure functions of
``operators.mutate`` and commit it under the warehouse root (see
``sources.versioned``); they return the rows read back from the commit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import mutate
from ridgeline.operators.constraints import ConstraintViolation, constraint_violations, first_breach
from ridgeline.operators.keys import positions
from ridgeline.plans.common import DEFAULT_NOW
from ridgeline.schemas import CUSTOMERS, ORDERS, RETAIL_TABLES, SPECS, TableSpec
from ridgeline.session import warehouse_root
from ridgeline.sources import versioned
from ridgeline.sources.exports import Exports, distinct_records

# Fixed texts the churn jobs write: the marker note on copied orders and the
# padding appended to addresses.
CLONE_NOTE = "DELETED ROW FOR BLOAT"
# The marker the order exports carry on superseded copies.
REMOVAL_NOTE = "superseded copy - remove"
ADDRESS_SUFFIX = "Extra data for size. " * 3
SHIPPING_TEXT = "Shipping address padding. " * 3
BILLING_TEXT = "Billing address padding. " * 3


def table_dir(spark: SparkSession, table: str) -> str:
    return f"{warehouse_root(spark)}/{table}"


def commit(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    return versioned.write_and_read_back(df, table_dir(spark, table))


# ------------------------------------------------------------------ create_table


def create_table(spark: SparkSession, path: str, spec: TableSpec, mode: str = "replace") -> DataFrame:
    """Create an empty table: ``replace`` commits an empty version, ``if_absent``
    does so only when no version exists. Returns the read-back row count."""
    if mode not in ("replace", "if_absent"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "replace" or versioned.latest_path(spark, path) is None:
        versioned.write_version(spark.createDataFrame([], spec.struct), path)
    current = versioned.read_latest(spark, path, spec.struct)
    return current.agg(F.count(F.lit(1)).alias("row_count"))


def create_table_job(spark: SparkSession, root: str, table: str = "customer_orders", mode: str = "replace") -> DataFrame:
    Exports(spark, root).raw(table).schema  # the export must be readable under the declared schema
    return create_table(spark, table_dir(spark, table), SPECS[table], mode)


# ---------------------------------------------------------- append_with_defaults


def new_row_violations(target: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Breaches the completed new rows would add: not-null and length on the
    rows themselves, key and unique clashes with the target or each other."""
    own = rows.select(first_breach(spec).alias("constraint_name")).filter(F.col("constraint_name").isNotNull())
    clashes = []
    for col in (spec.key, *spec.unique):
        name = f"{spec.key}_primary_key" if col == spec.key else f"{col}_unique"
        new_vals = rows.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        old_vals = target.select(col).filter(F.col(col).isNotNull()).distinct().withColumn("_old", F.lit(1))
        hit = new_vals.join(old_vals, col, "left").filter((F.col("_n") > 1) | F.col("_old").isNotNull())
        clashes.append(hit.select(F.lit(name).alias("constraint_name")))
    if rows.filter(F.col(spec.key).isNull()).limit(1).count():
        clashes.append(rows.sparkSession.createDataFrame([(f"{spec.key}_primary_key",)], "constraint_name string"))
    out = own
    for c in clashes:
        out = out.unionByName(c)
    return out.groupBy("constraint_name").count()


def append_with_defaults(target: DataFrame, rows: DataFrame, spec: TableSpec, now: str = DEFAULT_NOW) -> DataFrame:
    """The target (repeats once) plus ``rows`` completed with defaults; raises
    ``ConstraintViolation`` when a new row breaks a constraint."""
    base = distinct_records(target, spec.key)
    complete = mutate.with_defaults(rows, spec, now)
    bad = new_row_violations(base, complete, spec).collect()
    if bad:
        detail = ", ".join(f"{r['constraint_name']}={r['count']}" for r in bad)
        raise ConstraintViolation(f"refusing to append to {spec.name}: {detail}")
    return base.unionByName(complete)


def append_rows_job(spark: SparkSession, root: str, table: str, rows: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Append ``rows`` to the exported ``table`` and commit the result as a new version."""
    spec = SPECS[table]
    out = append_with_defaults(Exports(spark, root).raw(table), rows, spec, now)
    return commit(spark, table, out)


# ------------------------------------------------------------------- assign_keys


def assign_keys(rows: DataFrame, key: str, start: int, order_by: list[str]) -> DataFrame:
    """Keys start, start+1, ... in ascending ``order_by`` (nulls first); rows equal
    in those columns are ordered by all remaining columns, so ties are stable."""
    rest = [c for c in rows.columns if c not in order_by and c != key]
    order = [F.col(c).asc_nulls_first() for c in [*order_by, *rest]]
    keyed = positions(rows.drop(key) if key in rows.columns else rows, order, "_pos")
    cols = [c if c != key else (F.col("_pos") + F.lit(start - 1)).alias(key) for c in rows.columns]
    if key not in rows.columns:
        cols.append((F.col("_pos") + F.lit(start - 1)).alias(key))
    return keyed.select(*cols)


def assign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Re-key the stored orders from 1 in arrival order (created_at, then customer)."""
    return assign_keys(Exports(spark, root).raw("customer_orders"), "order_id", 1, ["created_at", "customer_id"])


ASSIGN_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY created_at ASC NULLS FIRST, customer_id ASC NULLS FIRST,
    order_date ASC NULLS FIRST, status ASC NULLS FIRST, total_amount ASC NULLS FIRST, shipping_address ASC NULLS FIRST,
    billing_address ASC NULLS FIRST, payment_method ASC NULLS FIRST, shipping_method ASC NULLS FIRST,
    notes ASC NULLS FIRST, updated_at ASC NULLS FIRST)::BIGINT AS order_id,
  customer_id, order_date, status, total_amount, shipping_address, billing_address, payment_method,
  shipping_method, notes, created_at, updated_at
FROM customer_orders
"""

# --------------------------------------------------------- constraint_violations


def constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    out = None
    for name in RETAIL_TABLES:
        one = constraint_violations(ex.raw(name), SPECS[name])
        out = one if out is None else out.unionByName(one)
    return out


def _constraint_sql() -> str:
    parts = []
    for name in RETAIL_TABLES:
        spec = SPECS[name]
        src = name
        checks = [(f"{spec.key}_primary_key", f"count(*) - count(DISTINCT {spec.key})")]
        checks += [(f"{c.name}_not_null", f"count(*) - count({c.name})") for c in spec.columns if c.not_null and c.name != spec.key]
        checks += [(f"{u}_unique", f"count({u}) - count(DISTINCT {u})") for u in spec.unique]
        checks += [(f"{c.name}_length", f"count(*) FILTER (WHERE length({c.name}) > {c.max_length})") for c in spec.columns if c.max_length]
        for cname, expr in checks:
            parts.append(f"SELECT '{name}' AS table_name, '{cname}' AS constraint_name, ({expr})::BIGINT AS violations FROM {src}")
    return "\nUNION ALL ".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()

# ------------------------------------------------------------- load_retail_tables


def with_breaches(table: DataFrame, spec: TableSpec) -> DataFrame:
    """The distinct rows of a raw table with ``breached``, the constraint that
    keeps a row out of the curated table (null for good rows). Of rows sharing a
    unique value, the one with the smallest key is good."""
    checked = table.distinct().withColumn("breached", first_breach(spec))
    for u in spec.unique:
        holders = checked.filter(F.col("breached").isNull() & F.col(u).isNotNull()).groupBy(u).agg(
            F.min(spec.key).alias("_holder")
        )
        checked = checked.join(holders, u, "left").withColumn(
            "breached",
            F.when(
                F.col("breached").isNull() & F.col("_holder").isNotNull() & (F.col(spec.key) > F.col("_holder")),
                F.lit(f"{u}_unique"),
            ).otherwise(F.col("breached")),
        ).drop("_holder")
    return checked.select(*spec.names, "breached")


def load_retail_tables(spark: SparkSession, root: str, concurrent_tables: int = 4) -> DataFrame:
    """Read the four raw exports under their declared schemas, drop exact
    repeats, quarantine rows breaking source constraints and commit one curated
    table and one quarantine table per input. Tables load side by side. The
    checked rows of a table are kept for its two writes, so repeats are dropped
    once."""
    ex = Exports(spark, root)
    wh = warehouse_root(spark)

    def load(name: str):
        spec = SPECS[name]
        raw = ex.raw(name)
        checked = with_breaches(raw, spec).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = checked.filter(F.col("breached").isNull()).drop("breached")
            written = versioned.write_and_read_back(good, f"{wh}/curated/{name}").count()
            bad = checked.filter(F.col("breached").isNotNull())
            quarantined = versioned.write_and_read_back(bad, f"{wh}/quarantine/{name}").count()
        finally:
            checked.unpersist()
        rows_read = raw.count()
        return name, rows_read, rows_read - written - quarantined, quarantined, written

    with ThreadPoolExecutor(max_workers=max(1, concurrent_tables)) as pool:
        summaries = list(pool.map(load, RETAIL_TABLES))
    return spark.createDataFrame(
        summaries, "table_name string, rows_read long, repeats_dropped long, rows_quarantined long, rows_written long"
    )


def _load_sql() -> str:
    parts = []
    for name in RETAIL_TABLES:
        spec = SPECS[name]
        conds = [f"{c.name} IS NULL" for c in spec.columns if c.not_null and c.name != spec.key]
        conds += [f"length({c.name}) > {c.max_length}" for c in spec.columns if c.max_length]
        bad = "coalesce(" + " OR ".join(conds) + ", FALSE)"
        uniq = ""
        for u in spec.unique:
            uniq += (
                f" OR ({u} IS NOT NULL AND {spec.key} > (SELECT min(g.{spec.key}) FROM ok g WHERE g.{u} = d.{u}))"
            )
        parts.append(
            f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS rows_read,
  ((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))::BIGINT AS repeats_dropped,
  q.n::BIGINT AS rows_quarantined, ((SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) - q.n)::BIGINT AS rows_written
FROM (WITH d0 AS (SELECT DISTINCT * FROM {name}), ok AS (SELECT * FROM d0 WHERE NOT ({bad}))
      SELECT count(*) AS n FROM d0 d WHERE ({bad}){uniq}) q"""
        )
    return "\nUNION ALL ".join(parts)


LOAD_RETAIL_TABLES_SQL = _load_sql()

# ------------------------------------------------------------------ the changes


def recompute_order_totals_job(spark: SparkSession, root: str, max_id: int | None = None) -> DataFrame:
    ex = Exports(spark, root)
    return commit(spark, ORDERS.name, mutate.recompute_order_totals(ex.orders, ex.items, max_id))


RECOMPUTE_ORDER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), oi AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, sum(quantity * unit_price * (1 - discount * 0.01)) AS t FROM oi
      WHERE discount IS NOT NULL GROUP BY 1)
SELECT o.* REPLACE (round(coalesce(s.t, 0), 2)::DECIMAL(10,2) AS total_amount)
FROM o LEFT JOIN s ON o.order_id = s.order_id
"""


def clone_orders_job(
    spark: SparkSession, root: str, max_id: int = 10000, note: str = CLONE_NOTE, now: str = DEFAULT_NOW
) -> DataFrame:
    return commit(spark, ORDERS.name, mutate.clone_orders(Exports(spark, root).orders, ORDERS, now, note, max_id))


CLONE_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), m AS (SELECT max(order_id) AS m FROM o)
SELECT * FROM o
UNION ALL
SELECT m.m + row_number() OVER (ORDER BY o.order_id), o.customer_id, o.order_date, 'deleted', o.total_amount,
  NULL, NULL, NULL, NULL, 'DELETED ROW FOR BLOAT', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00'
FROM o, m WHERE o.order_id <= 10000
"""


def delete_orders_by_note_job(spark: SparkSession, root: str, note: str = REMOVAL_NOTE) -> DataFrame:
    return commit(spark, ORDERS.name, mutate.delete_orders_by_note(Exports(spark, root).orders, note))


DELETE_ORDERS_BY_NOTE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM customer_orders) WHERE notes IS DISTINCT FROM 'superseded copy - remove'
"""


def clone_customers_job(spark: SparkSession, root: str, max_id: int = 2500, now: str = DEFAULT_NOW) -> DataFrame:
    return commit(spark, CUSTOMERS.name, mutate.clone_customers(Exports(spark, root).customers, CUSTOMERS, now, max_id))


CLONE_CUSTOMERS_SQL = """
WITH m AS (SELECT max(customer_id) AS m FROM customers)
SELECT * FROM customers
UNION ALL
SELECT m.m + row_number() OVER (ORDER BY c.customer_id), c.customer_name || '_dup', 'dup_' || c.email, c.phone,
  c.address, c.city, c.state, c.zip_code, 'USA', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00'
FROM customers c, m WHERE c.customer_id <= 2500
"""


def delete_customers_like_job(spark: SparkSession, root: str, pattern: str = "%_dup") -> DataFrame:
    return commit(spark, CUSTOMERS.name, mutate.delete_customers_like(Exports(spark, root).customers, pattern))


DELETE_CUSTOMERS_LIKE_SQL = """
SELECT * FROM customers WHERE customer_name IS NULL OR NOT (customer_name LIKE '%_dup')
"""


def extend_customer_addresses_job(
    spark: SparkSession, root: str, suffix: str = ADDRESS_SUFFIX, max_id: int = 1000
) -> DataFrame:
    out = mutate.extend_customer_addresses(Exports(spark, root).customers, suffix, max_id)
    return commit(spark, CUSTOMERS.name, out)


EXTEND_CUSTOMER_ADDRESSES_SQL = f"""
SELECT * REPLACE (CASE WHEN customer_id <= 1000 THEN address || ' - ' || '{ADDRESS_SUFFIX}' ELSE address END AS address)
FROM customers
"""


def set_order_addresses_job(
    spark: SparkSession, root: str, shipping: str = SHIPPING_TEXT, billing: str = BILLING_TEXT, max_id: int = 5000
) -> DataFrame:
    out = mutate.set_order_addresses(Exports(spark, root).orders, shipping, billing, max_id)
    return commit(spark, ORDERS.name, out)


SET_ORDER_ADDRESSES_SQL = f"""
SELECT * REPLACE (
  CASE WHEN order_id <= 5000 THEN '{SHIPPING_TEXT}' ELSE shipping_address END AS shipping_address,
  CASE WHEN order_id <= 5000 THEN '{BILLING_TEXT}' ELSE billing_address END AS billing_address)
FROM (SELECT DISTINCT * FROM customer_orders)
"""

