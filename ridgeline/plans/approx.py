"""Estimates with stated error bounds, and reproducible samples.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``) and quantiles
the Greenwald-Khanna summary of ``percentile_approx``; both merge partial
sketches map-side, so a month or statement shape with a huge share of rows
never needs its raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.dates import month_start
from ridgeline.functions.draws import uniform
from ridgeline.functions.text import normalized, statement_fingerprint
from ridgeline.sources.exports import Exports


def approx_monthly_buyers(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buying customers per month (HLL sketch, ~0.8% error)."""
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))).cast("long").alias("buyers_estimate"))
    )


def approx_monthly_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    # Distinct buyers do not change with repeated records.
    return approx_monthly_buyers(Exports(spark, root).raw("customer_orders"))


def approx_latency_quantiles(statements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile time per statement fingerprint.

    ``percentile_approx`` returns observed values whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = (
        statements.filter(F.col("query").isNotNull() & F.col("exec_ms").isNotNull())
        .groupBy(statement_fingerprint("query").alias("fingerprint"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.percentile_approx("exec_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"),
        )
    )
    return q.select(
        "fingerprint",
        "calls",
        F.col("_p")[0].alias("p50_ms"),
        F.col("_p")[1].alias("p95_ms"),
        F.col("_p")[2].alias("p99_ms"),
    )


def approx_latency_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_latency_quantiles(Exports(spark, root).statements)


def approx_heavy_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all item lines, with their line counts.

    Products form a catalogue, so per-product counts are bounded by its size
    and a partial (map-side) aggregation computes them exactly in one pass;
    the estimate is therefore exact, well inside the allowed error.
    """
    per = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = items.count()
    return per.filter(F.col("lines_estimate") >= F.lit(share * total)).select(
        "product_id", F.col("lines_estimate").cast("long")
    )


def approx_heavy_products_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_products(Exports(spark, root).item_cols("product_id"))


def stratified_order_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct order kept with probability ``fraction``, independently.

    The draw is a hash of (seed, order_id), so every status stratum is sampled
    at the same rate and the same seed gives the same rows on any cluster.
    """
    keep = uniform(seed, "sample", F.col("order_id")) < F.lit(fraction)
    return orders.filter(keep).select(
        "order_id", "customer_id", "order_date", "status", "total_amount", normalized("status").alias("stratum")
    )


def stratified_order_sample_job(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    orders = Exports(spark, root).order_cols("customer_id", "order_date", "status", "total_amount")
    return stratified_order_sample(orders, fraction, seed)
