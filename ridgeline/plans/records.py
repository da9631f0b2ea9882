"""Customer records as a whole: merging duplicates, and publishing without personal data."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.money import money_sum
from ridgeline.functions.text import SPACES
from ridgeline.operators.spread import join_spread
from ridgeline.schemas import CUSTOMERS, ORDERS
from ridgeline.session import warehouse_root
from ridgeline.sources.exports import Exports
from ridgeline.sources.versioned import write_and_read_back, write_version

# ------------------------------------------------------ merge_duplicate_customers

# Each of these takes its surviving value from whichever record has one.
MERGED_FIELDS = ("customer_name", "email", "phone", "address", "city", "state", "zip_code", "country")


def merge_key(email: Column) -> Column:
    """What records of one customer have in common: the email without case, white
    space around it and the mark of a copy job. Null where nothing is left."""
    key = F.regexp_replace(F.lower(F.btrim(email, F.lit(SPACES))), "^dup_", "")
    return F.when(key != "", key)


def surviving_ids(customers: DataFrame) -> DataFrame:
    """The record that each customer record is merged into: customer_id, surviving_id.

    The smallest id of those with one key survives; a record without a key is its own.
    """
    keyed = customers.select("customer_id", merge_key(F.col("email")).alias("merge_key"))
    groups = keyed.filter(F.col("merge_key").isNotNull()).groupBy("merge_key").agg(
        F.min("customer_id").alias("surviving_id"), F.count(F.lit(1)).alias("records")
    )
    shared = join_spread(keyed, groups, "merge_key", "records", "customer_id").select("customer_id", "surviving_id")
    alone = keyed.filter(F.col("merge_key").isNull()).select("customer_id", F.col("customer_id").alias("surviving_id"))
    return shared.unionByName(alone)


def merge_customers(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per surviving customer, with the number of records merged into it.

    Every field on its own keeps the value of the record that changed last and has
    one. These are aggregates that combine before the shuffle, so many records under
    one email never meet in one place.
    """
    changed = F.coalesce("updated_at", "created_at")

    def latest(name: str) -> Column:
        versions = F.when(F.col(name).isNotNull(), F.struct(changed, F.col("customer_id"), F.col(name).alias("value")))
        return F.max(versions)["value"].alias(name)

    return (
        customers.join(ids, "customer_id")
        .groupBy("surviving_id")
        .agg(
            *[latest(name) for name in MERGED_FIELDS],
            F.min("created_at").alias("created_at"),
            F.max("updated_at").alias("updated_at"),
            F.count(F.lit(1)).alias("merged_records"),
        )
        .withColumnRenamed("surviving_id", "customer_id")
    )


def point_to_survivors(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """``orders`` with the ids of merged records replaced; all others stay as they are."""
    moved = ids.filter(F.col("customer_id") != F.col("surviving_id"))
    return orders.join(moved, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("surviving_id", "customer_id")
    ).select(*orders.columns)


def merge_duplicate_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge customers by email, and commit the map from old to surviving ids, the
    orders under their surviving customers, and the merged customers.

    The tables are committed in this order below ``<warehouse>/merged``. Each is built
    from the committed ones before it, so a failed run can be repeated as a whole.
    """
    ex, folder = Exports(spark, root), f"{warehouse_root(spark)}/merged"
    ids = write_and_read_back(surviving_ids(ex.customers), f"{folder}/customer_ids")
    orders = write_and_read_back(point_to_survivors(ex.orders, ids), f"{folder}/{ORDERS.name}")
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    merged = merge_customers(ex.customers, ids).join(counts, "customer_id", "left").select(
        *CUSTOMERS.names, "merged_records", F.coalesce("order_count", F.lit(0)).alias("order_count")
    )
    return write_and_read_back(merged, f"{folder}/{CUSTOMERS.name}")


def _latest_sql(name: str) -> str:
    return f"(SELECT r.{name} FROM r WHERE r.g = k.g AND r.{name} IS NOT NULL ORDER BY r.c DESC, r.customer_id DESC LIMIT 1) AS {name}"


MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH e AS (SELECT *, regexp_replace(lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '^dup_', '') AS k,
             coalesce(updated_at, created_at) AS c FROM customers),
r AS (SELECT *, CASE WHEN k <> '' THEN min(customer_id) OVER (PARTITION BY k) ELSE customer_id END AS g FROM e),
o AS (SELECT r.g, count(*) AS n FROM (SELECT DISTINCT * FROM customer_orders) s JOIN r USING (customer_id) GROUP BY 1)
SELECT k.g AS customer_id, {", ".join(map(_latest_sql, MERGED_FIELDS))},
  k.created_at, k.updated_at, k.n AS merged_records, coalesce(o.n, 0) AS order_count
FROM (SELECT g, min(created_at) AS created_at, max(updated_at) AS updated_at, count(*) AS n FROM r GROUP BY g) k
LEFT JOIN o ON o.g = k.g
"""

# --------------------------------------------------------- masked_customer_export


def customer_tokens(customer_id: Column, secret: str) -> Column:
    """A token for each id that cannot be computed without ``secret`` (HMAC-SHA256).

    This is a Python function because Spark would show the secret: literals of a
    built-in expression stand in plans and event logs, a function's variables don't.
    """
    key = secret.encode()

    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.digest(key, str(i).encode(), "sha256").hex())

    return F.pandas_udf(token, "string")(customer_id)


def published_groups(customers: DataFrame, k: int) -> DataFrame:
    """customer_id, state and signup_year of the customers who can be published.

    Where fewer than ``k`` customers share a state and year, these are hidden. If the
    customers without either are then fewer than ``k``, they are left out.
    """
    state = F.upper(F.btrim("state", F.lit(SPACES)))
    known = customers.select(
        "customer_id", F.when(state != "", state).alias("state"), F.year("created_at").alias("signup_year")
    ).withColumn("pair", F.struct("state", "signup_year"))
    pairs = known.groupBy("pair").agg(F.count(F.lit(1)).alias("members"))
    pairs = pairs.withColumn("hidden", (F.col("members") < k) | (F.col("pair.state").isNull() & F.col("pair.signup_year").isNull()))
    too_few = (pairs.filter("hidden").agg(F.sum("members")).first()[0] or 0) < k
    grouped = join_spread(known.select("customer_id", "pair"), pairs, "pair", "members", "customer_id")
    return grouped.filter(~F.col("hidden") | F.lit(not too_few)).select(
        "customer_id", *[F.when(~F.col("hidden"), F.col(f"pair.{c}")).alias(c) for c in ("state", "signup_year")]
    )


def masked_customer_export(
    customers: DataFrame, orders: DataFrame, secret: str, k: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Customers and orders under tokens in place of ids, without personal data.

    Rows are sorted by token, because the order of a stored table could tell whose
    rows they are.
    """
    published = published_groups(customers, k)
    spent = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), money_sum("total_amount").alias("total_spent")
    )
    per_customer = published.join(spent, "customer_id", "left").withColumn("order_count", F.coalesce("order_count", F.lit(0)))
    token = customer_tokens(F.col("customer_id"), secret).alias("customer_token")
    masked = per_customer.select(token, "state", "signup_year", "order_count", "total_spent")
    buyers = per_customer.filter("order_count > 0").select("customer_id", "order_count", token)
    sold = join_spread(orders, buyers, "customer_id", "order_count", "order_id").select(
        "customer_token", "order_date", "status", "total_amount", "payment_method", "shipping_method"
    )
    return masked.orderBy("customer_token"), sold.orderBy("customer_token", "order_date")


def masked_customer_export_job(spark: SparkSession, root: str, secret: str | None = None, k: int = 5) -> DataFrame:
    """Commit the masked customers and their orders below ``<warehouse>/masked``.

    Give the same ``secret`` to get the same tokens in every run. Without one, a new
    secret is drawn and forgotten, and the tokens match those of no other run.
    """
    ex, folder = Exports(spark, root), f"{warehouse_root(spark)}/masked"
    masked, sold = masked_customer_export(ex.customers, ex.orders, secret or secrets.token_hex(32), k)
    write_version(sold, f"{folder}/{ORDERS.name}")
    return write_and_read_back(masked, f"{folder}/{CUSTOMERS.name}")
