"""Histories: which status each order had when, and how long customers take to order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.dates import as_date
from ridgeline.functions.payload import has_key, value_of
from ridgeline.operators.ordered import nearest_known
from ridgeline.plans.audit import CHANGES, with_checks
from ridgeline.plans.common import DEFAULT_AS_OF
from ridgeline.schemas import ORDERS
from ridgeline.session import warehouse_root
from ridgeline.sources.exports import Exports
from ridgeline.sources.versioned import write_and_read_back

# ----------------------------------------------------------- order_status_history


def order_status_history(audit: DataFrame) -> DataFrame:
    """The periods in which each order kept one status, from the events on orders.

    An event without a status in its payload leaves the status as it is. After a
    deletion an order has no period until it is inserted or updated again, and then no
    status until an event names one. Only the order of timestamps matters; of events
    with the same one, that with the largest audit_id counts.
    """
    events = with_checks(audit).filter(
        (F.col("table_key") == ORDERS.name) & F.col("reason").isNull() & F.col("op").isin(*CHANGES)
    )
    event = F.struct(
        "audit_id", (F.col("op") != "DELETE").alias("exists"), has_key(F.col("_keys"), "status").alias("told"),
        value_of(F.col("_v"), "status", "string").alias("status"),
    )
    steps = events.groupBy(F.col("row_id").alias("order_id"), F.col("timestamp").alias("valid_from")).agg(
        F.max(event).alias("e")
    )
    # What an event says about the status: a value, or after a deletion, nothing.
    says = F.when(~F.col("e.exists") | F.col("e.told"), F.struct(F.when(F.col("e.exists"), F.col("e.status")).alias("status")))
    steps = nearest_known(steps.withColumn("says", says), "order_id", "valid_from", "says", "said")
    state = F.struct(F.col("e.exists").alias("exists"), F.coalesce("says", "said")["status"].alias("status"))
    steps = nearest_known(steps.select("order_id", "valid_from", state.alias("state")), "order_id", "valid_from", "state", "before")
    changes = steps.filter(~F.col("state").eqNullSafe(F.col("before"))).select(
        "order_id", "valid_from", "state", F.col("valid_from").alias("at")
    )
    return nearest_known(changes, "order_id", "valid_from", "at", "valid_to", later=True).filter("state.exists").select(
        "order_id", "valid_from", "valid_to", F.col("state.status").alias("status")
    )


def order_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Commit the history as ``<warehouse>/order_status_history``."""
    return write_and_read_back(order_status_history(Exports(spark, root).audit), f"{warehouse_root(spark)}/order_status_history")


ORDER_STATUS_HISTORY_SQL = """
WITH a AS (SELECT audit_id, timestamp AS ts, upper(trim(operation)) AS op,
        CASE WHEN upper(trim(operation)) = 'DELETE' THEN old_data ELSE new_data END AS p FROM (SELECT DISTINCT * FROM audit_log)
      WHERE lower(trim(table_name)) = 'customer_orders' AND upper(trim(operation)) IN ('INSERT', 'UPDATE', 'DELETE')
        AND timestamp IS NOT NULL),
e AS (SELECT *, (p::JSON ->> '$.id')::BIGINT AS order_id, op = 'DELETE' AS gone,
        op <> 'DELETE' AND json_exists(p, '$.status') AS told, p::JSON ->> '$.status' AS status FROM a
      WHERE json_valid(p) AND json_type(p) = 'OBJECT' AND json_type(p, '$.id') IN ('BIGINT', 'UBIGINT')
      QUALIFY row_number() OVER (PARTITION BY order_id, ts ORDER BY audit_id DESC) = 1),
-- An order's events in runs that each begin with a deletion or a stated status.
r AS (SELECT *, sum((gone OR told)::INT) OVER (PARTITION BY order_id ORDER BY ts) AS run FROM e),
s AS (SELECT *, max(CASE WHEN told THEN status END) OVER (PARTITION BY order_id, run) AS now FROM r),
c AS (SELECT *, lag(gone) OVER w AS gone_before, lag(now) OVER w AS before, lag(ts) OVER w AS ts_before
      FROM s WINDOW w AS (PARTITION BY order_id ORDER BY ts)),
d AS (SELECT *, lead(ts) OVER (PARTITION BY order_id ORDER BY ts) AS valid_to FROM c
      WHERE ts_before IS NULL OR gone <> gone_before OR now IS DISTINCT FROM before)
SELECT order_id, ts AS valid_from, valid_to, now AS status FROM d WHERE NOT gone
"""

# -------------------------------------------------------------- time_to_next_order


def time_to_next_order(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Survival curve of the days until a customer orders again (Kaplan-Meier).

    Waits still open on ``as_of`` count as waiting for as long as they lasted, but
    never as reordered, so customers who haven't come back yet don't drop out of the
    curve. A customer has one row per day here, however many orders they place.
    """
    until = as_date(as_of)
    days = orders.select("customer_id", F.to_date("order_date").alias("day")).filter(F.col("day") < F.lit(until)).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    waits = days.withColumn("following", following).select(
        F.datediff(F.coalesce("following", F.lit(until)), "day").alias("days"), F.col("following").isNotNull().alias("ended")
    )
    lengths = waits.groupBy("days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("reordered"))
    # From here on there is one row per length in days.
    longer = Window.orderBy(F.col("days").desc())
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = lengths.withColumn("waiting", F.sum("waits").over(longer)).filter("reordered > 0")
    return curve.select(
        "days", "waiting", "reordered", F.product(1 - F.col("reordered") / F.col("waiting")).over(shorter).alias("share_waiting")
    )


def time_to_next_order_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    # Copies of an order fall on the same day, so they need not be removed.
    return time_to_next_order(Exports(spark, root).raw("customer_orders"), as_of)


TIME_TO_NEXT_ORDER_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date::DATE AS day FROM customer_orders WHERE order_date < DATE '2027-01-01'),
w AS (SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS nxt FROM d),
n AS (SELECT (coalesce(nxt, DATE '2027-01-01') - day)::INT AS days, nxt IS NOT NULL AS ended FROM w),
c AS (SELECT e.days, (SELECT count(*) FROM n WHERE n.days >= e.days) AS waiting, e.reordered
      FROM (SELECT days, count(*) AS reordered FROM n WHERE ended GROUP BY 1) e)
SELECT days, waiting, reordered, product(1 - reordered / waiting) OVER (ORDER BY days) AS share_waiting FROM c
"""
