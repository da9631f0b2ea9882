"""Identity resolution, value segments and a seasonal revenue forecast.

Segments and the forecast use Spark ML, which trains on distributed
DataFrames; nothing is collected except the model's few coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.dates import days_between, month_start, whole_days
from ridgeline.functions.text import email_key, is_completed
from ridgeline.operators.components import min_label_components
from ridgeline.plans.common import DEFAULT_AS_OF
from ridgeline.session import checkpoint_root
from ridgeline.sources.exports import Exports

# ------------------------------------------------------- customer_identity_links

MIN_PHONE_DIGITS = 7


def identity_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) pairs: the normalized email and the phone's digits."""
    email = F.regexp_replace(email_key("email"), r"^dup_", "")
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    by_email = customers.filter(F.col("email").isNotNull()).select(
        "customer_id", F.concat(F.lit("e:"), email).alias("key")
    )
    by_phone = customers.filter(F.length(digits) >= MIN_PHONE_DIGITS).select(
        "customer_id", F.concat(F.lit("p:"), digits).alias("key")
    )
    return by_email.unionByName(by_phone)


def customer_identity_links(customers: DataFrame) -> DataFrame:
    """Group customers that share a normalized email or phone, transitively;
    each group is labelled by its smallest customer id."""
    labels = min_label_components(
        customers.select("customer_id"), identity_keys(customers), "customer_id", "key"
    ).withColumnRenamed("component", "cluster_id")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def customer_identity_links_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_identity_links(Exports(spark, root).customers)


# ------------------------------------------------------- customer_value_segments

SEGMENT_FEATURES = ["recency_days", "frequency", "monetary", "span_days"]


def customer_features(customers: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency, completed spend and activity span per customer."""
    stats = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.min("order_date").alias("_first"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.when(is_completed("status"), F.col("total_amount"))).alias("_spend"),
    )
    return (
        customers.select("customer_id")
        .join(stats, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(whole_days(F.col("_last"), as_of), F.lit(10_000)).cast("double").alias("recency_days"),
            F.coalesce("frequency", F.lit(0)).cast("double").alias("frequency"),
            F.coalesce(F.col("_spend").cast("double"), F.lit(0.0)).alias("monetary"),
            F.coalesce(days_between(F.col("_first"), F.col("_last")), F.lit(0.0)).alias("span_days"),
        )
    )


def customer_value_segments(
    customers: DataFrame, orders: DataFrame, k: int = 4, seed: int = 42, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """K-means segments over standardized recency, frequency, spend and span.

    Segments are numbered 1..k by ascending mean spend of their members, so
    segment k holds the most valuable customers whatever the clustering's
    internal numbering.
    """
    # K-means passes over the features once per iteration; checkpointing them
    # keeps the iterations from re-aggregating the orders each time.
    checkpoint_root(customers.sparkSession)
    feats = customer_features(customers, orders, as_of).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(feats)
    scored = model.transform(feats)
    # One row per cluster: rank clusters by mean spend.
    rank = scored.groupBy("_cluster").agg(F.avg("monetary").alias("_m")).withColumn(
        "segment", F.row_number().over(Window.orderBy("_m", "_cluster"))
    )
    return scored.join(F.broadcast(rank.select("_cluster", "segment")), "_cluster").select(
        "customer_id", F.col("segment").cast("int"), *SEGMENT_FEATURES
    )


def customer_value_segments_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    orders = ex.order_cols("customer_id", "order_date", "status", "total_amount")
    return customer_value_segments(ex.customers, orders)


# ------------------------------------------------------- monthly_revenue_forecast


def monthly_completed_revenue(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(is_completed("status") & F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("revenue"))
    )


def monthly_revenue_forecast(orders: DataFrame, horizon: int = 12) -> DataFrame:
    """Revenue of the next ``horizon`` months: a linear trend plus one effect per
    calendar month, fitted by least squares on the monthly history."""
    history = monthly_completed_revenue(orders)
    spark = orders.sparkSession
    # Two scalars: the first and last month of the history.
    first, last = history.agg(F.min("month"), F.max("month")).collect()[0]

    def with_features(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "t": F.months_between("month", F.lit(str(first)).cast("timestamp_ntz")).cast("double"),
                "moy": (F.month("month") - 1).cast("double"),
            }
        )

    assemble = Pipeline(
        stages=[
            OneHotEncoder(inputCol="moy", outputCol="_moy", dropLast=True, handleInvalid="keep"),
            VectorAssembler(inputCols=["t", "_moy"], outputCol="_features"),
            LinearRegression(featuresCol="_features", labelCol="revenue", predictionCol="forecast_revenue"),
        ]
    )
    model = assemble.fit(with_features(history))
    future = spark.range(1, horizon + 1).select(
        F.add_months(F.lit(str(last)).cast("timestamp_ntz").cast("date"), F.col("id").cast("int"))
        .cast("timestamp_ntz")
        .alias("month")
    )
    return model.transform(with_features(future)).select("month", "forecast_revenue")


def monthly_revenue_forecast_job(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    orders = Exports(spark, root).order_cols("order_date", "status", "total_amount")
    return monthly_revenue_forecast(orders, horizon)
