"""Operational entry points: building the database, the nightly report run,
the stored sales summary and the views published to SQL callers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ridgeline.operators import mutate
from ridgeline.plans import customers as cust
from ridgeline.plans import generate, reports, sales
from ridgeline.plans.common import DEFAULT_AS_OF, DEFAULT_NOW
from ridgeline.plans.tables import (
    ADDRESS_SUFFIX,
    BILLING_TEXT,
    CLONE_NOTE,
    SHIPPING_TEXT,
    create_table,
)
from ridgeline.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ridgeline.session import checkpoint_root, warehouse_root
from ridgeline.sources import versioned
from ridgeline.sources.exports import Exports, export_path
from ridgeline.streaming.jobs import SALES_SUMMARY_SCHEMA
from ridgeline.streaming.runner import run_key

# ------------------------------------------------------------ refresh_sales_summary


def refresh_sales_summary(orders: DataFrame, path: str, refresh: bool = False) -> DataFrame:
    """The stored monthly sales summary: computed and committed when absent or
    when ``refresh`` is set, otherwise returned unchanged even if orders changed.
    A refresh commits a new version, so readers switch atomically."""
    spark = orders.sparkSession
    if refresh or versioned.latest_path(spark, path) is None:
        summary = reports.sales_summary(orders)
        typed = summary.select(*[summary[f.name].cast(f.dataType).alias(f.name) for f in SALES_SUMMARY_SCHEMA.fields])
        versioned.write_version(typed, path)
    return versioned.read_latest(spark, path, SALES_SUMMARY_SCHEMA)


def refresh_sales_summary_job(spark: SparkSession, root: str, refresh: bool = False) -> DataFrame:
    path = f"{warehouse_root(spark)}/sales_summary-{run_key(root)}"
    orders = Exports(spark, root).order_cols("order_date", "status", "total_amount")
    return refresh_sales_summary(orders, path, refresh)


# ------------------------------------------------------------- publish_report_views

VIEW_NAMES = ("customers", "products", "customer_orders", "order_items")


def publish_report_views(spark: SparkSession, ex: Exports, as_of: str = DEFAULT_AS_OF) -> list[str]:
    """Register the tables (distinct records) and three reports as temporary
    views, plus the recent-spend report as a SQL table function with a
    defaulted argument. Returns the registered names."""
    ex.customers.createOrReplaceTempView("customers")
    ex.products.createOrReplaceTempView("products")
    ex.orders.createOrReplaceTempView("customer_orders")
    ex.items.createOrReplaceTempView("order_items")
    reports.order_analysis(ex.orders, ex.items, ex.customers).createOrReplaceTempView("order_analysis")
    reports.customer_summary(ex.customers, ex.orders).createOrReplaceTempView("customer_summary")
    reports.customer_order_patterns(ex.customers, ex.orders).createOrReplaceTempView("customer_order_patterns")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION recent_customer_report(days_back INT DEFAULT 90)
        RETURNS TABLE (customer_name STRING, total_orders BIGINT, total_spent DECIMAL(20,2),
                       avg_order DOUBLE, last_order TIMESTAMP_NTZ)
        RETURN
          SELECT c.customer_name, count(*), CAST(sum(o.total_amount) AS DECIMAL(20,2)),
                 CAST(sum(o.total_amount) AS DOUBLE) / count(o.total_amount), max(o.order_date)
          FROM customers c JOIN customer_orders o ON c.customer_id = o.customer_id
          WHERE lower(trim(o.status)) = 'completed'
            AND o.order_date > CAST(date_sub(DATE'{as_of}', days_back) AS TIMESTAMP_NTZ)
          GROUP BY c.customer_name
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION active_repeat_customers()
        RETURNS TABLE (customer_name STRING, order_count BIGINT, total_spent DECIMAL(20,2))
        RETURN
          SELECT c.customer_name, sum(s.n), CAST(sum(s.total) AS DECIMAL(20,2))
          FROM customers c JOIN (
            SELECT customer_id, count(*) AS n, sum(total_amount) AS total, max(order_date) AS last_order
            FROM customer_orders GROUP BY customer_id) s ON c.customer_id = s.customer_id
          WHERE s.n > 3 AND s.last_order > CAST(date_sub(DATE'{as_of}', 30) AS TIMESTAMP_NTZ)
          GROUP BY c.customer_name
        """
    )
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION customer_lifetime_value(cust_id BIGINT)
        RETURNS DOUBLE
        RETURN SELECT coalesce(CAST(sum(total_amount) AS DOUBLE)
            + CAST(sum(total_amount) AS DOUBLE) / count(total_amount)
              * (count(*) / greatest(1, coalesce(timestampdiff(YEAR, min(order_date), max(order_date)), 1))) * 2, 0.0)
          FROM customer_orders WHERE customer_id = cust_id
        """
    )
    return [
        *VIEW_NAMES, "order_analysis", "customer_summary", "customer_order_patterns",
        "recent_customer_report", "active_repeat_customers", "customer_lifetime_value",
    ]


def publish_report_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the views and answer through SQL: rows visible in each one."""
    publish_report_views(spark, Exports(spark, root))
    parts = [f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in (
        *VIEW_NAMES, "order_analysis", "customer_summary", "customer_order_patterns")]
    parts.append("SELECT 'recent_customer_report' AS view_name, count(*) AS row_count FROM recent_customer_report()")
    parts.append("SELECT 'active_repeat_customers' AS view_name, count(*) AS row_count FROM active_repeat_customers()")
    return spark.sql(" UNION ALL ".join(parts))


# --------------------------------------------------------------- nightly_report_run


def nightly_reports(ex: Exports, as_of: str) -> dict[str, DataFrame]:
    """Every customer, product and sales report for one reporting date.

    The distinct order and line projections every report reads are
    checkpointed once, so the run deduplicates each table once instead of once
    per report, and a lost executor does not send the run back to the raw files.
    Exports without supply terms give no restock alerts.
    """
    checkpoint_root(ex.spark)
    c, p = ex.customers, ex.products
    o = ex.order_cols("customer_id", "order_date", "status", "total_amount").checkpoint(eager=True)
    i = ex.item_cols("order_id", "product_id", "quantity", "unit_price", "discount").checkpoint(eager=True)
    found = {
        "table_counts": reports.table_counts(ex.raw("customers"), ex.raw("customer_orders"), ex.raw("products")),
        "orders_per_customer": reports.orders_per_customer(c, o),
        "monthly_revenue": reports.monthly_revenue(o, as_of),
        "frequent_high_value_customers": reports.frequent_high_value_customers(c, o),
        "top_products": reports.top_products(p, i, o, as_of),
        "orders_above_customer_avg": reports.orders_above_customer_avg(ex.orders),
        "customer_report": reports.customer_report(c, o, as_of),
        "active_repeat_customers": reports.active_repeat_customers(c, o, as_of),
        "order_analysis": reports.order_analysis(o, i, c),
        "customer_summary": reports.customer_summary(c, o),
        "customer_lifetime_value": reports.customer_lifetime_value(c, o),
        "sales_summary": reports.sales_summary(o),
        "customer_order_patterns": reports.customer_order_patterns(c, o),
        "category_monthly_sales": sales.category_monthly_sales(p, o, i),
        "stock_coverage": sales.stock_coverage(p, o, i, as_of),
        "customer_360": cust.customer_360(c, p, o, i, as_of),
        "customer_rfm_scores": cust.customer_rfm_scores(o, as_of),
        "duplicate_emails": cust.duplicate_emails(c),
        "inter_order_gaps": cust.inter_order_gaps(o),
        "running_customer_spend": cust.running_customer_spend(o),
        "cohort_retention": cust.cohort_retention(o),
        "top_customers_by_state": cust.top_customers_by_state(c, o),
        "order_amount_outliers": cust.order_amount_outliers(ex.orders),
        "repeat_buyer_share": cust.repeat_buyer_share(o),
        "customer_churn_flags": cust.customer_churn_flags(o, as_of),
        "monthly_status_mix": sales.monthly_status_mix(o),
        "payment_shipping_mix": sales.payment_shipping_mix(ex.orders),
        "price_deviation": sales.price_deviation(p, i),
        "discount_impact": sales.discount_impact(i),
        "basket_size_distribution": sales.basket_size_distribution(i),
        "product_pair_affinity": sales.product_pair_affinity(i),
        "order_total_reconciliation": sales.order_total_reconciliation(o, i),
        "orphan_references": sales.orphan_references(c, p, o, i),
        "late_arrival_report": sales.late_arrival_report(ex.orders),
        "product_return_rates": sales.product_return_rates(o, i),
        "shipping_method_delay": sales.shipping_method_delay(ex.orders),
    }
    if versioned.exists(ex.spark, export_path(ex.root, "supply_terms")):
        found["product_restock_alerts"] = sales.product_restock_alerts(p, o, i, ex.raw("supply_terms"), as_of)
    return found


def nightly_report_run(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, concurrent_reports: int = 4
) -> DataFrame:
    """Run every report for ``as_of`` and commit each to its own folder
    (``<warehouse>/reports/as_of=<date>/<report>``). Returns one row per report.

    Reports are independent, so up to ``concurrent_reports`` of them are
    submitted at once from separate threads; Spark schedules their stages
    side by side, which keeps a large cluster busy while one report's last
    stage drains.
    """
    ex = Exports(spark, root)
    base = f"{warehouse_root(spark)}/reports/as_of={as_of}"

    def run(item):
        name, df = item
        path = versioned.write_version(df, f"{base}/{name}")
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        done = list(pool.map(run, nightly_reports(ex, as_of).items()))
    return spark.createDataFrame(done, "report string, row_count long, path string")


# ----------------------------------------------------------- build_retail_database


def build_retail_database(
    spark: SparkSession,
    n_customers: int = 5000,
    n_products: int = 100,
    n_orders: int = 20000,
    n_items: int = 50000,
    seed: int = 42,
    now: str = DEFAULT_NOW,
) -> DataFrame:
    """Create the four tables, fill them with generated rows, derive all order
    totals, run the copy-and-delete churn and the address updates, and commit the
    final version of each table.

    Order churn touches the first half of the orders, customer churn half of
    the customers, and the address updates a quarter of the orders and a fifth
    of the customers. Returns per table the rows and versions committed.
    """
    wh = warehouse_root(spark)
    specs = {"customers": CUSTOMERS, "products": PRODUCTS, "customer_orders": ORDERS, "order_items": ORDER_ITEMS}
    for name, spec in specs.items():
        create_table(spark, f"{wh}/{name}", spec, "replace")
    customers = generate.generate_customers(spark, seed, now, n_customers)
    products = generate.generate_products(spark, seed, now, n_products)
    orders = generate.generate_orders(spark, seed, now, n_orders, n_customers)
    items = generate.generate_order_items(spark, seed, n_items, n_orders, n_products)
    items = versioned.write_and_read_back(items, f"{wh}/order_items")
    products = versioned.write_and_read_back(products, f"{wh}/products")
    orders = versioned.write_and_read_back(orders, f"{wh}/customer_orders")
    customers = versioned.write_and_read_back(customers, f"{wh}/customers")

    # The churn changes the data only through its net effect, so each table's
    # chain of changes is committed once, as its final version.
    half_orders, half_customers = n_orders // 2, n_customers // 2
    orders = mutate.recompute_order_totals(orders, items)
    orders = mutate.clone_orders(orders, ORDERS, now, CLONE_NOTE, half_orders)
    orders = mutate.delete_orders_by_note(orders, CLONE_NOTE)
    orders = mutate.set_order_addresses(orders, SHIPPING_TEXT, BILLING_TEXT, n_orders // 4)
    versioned.write_version(orders, f"{wh}/customer_orders")
    customers = mutate.clone_customers(customers, CUSTOMERS, now, half_customers)
    customers = mutate.delete_customers_like(customers)
    customers = mutate.extend_customer_addresses(customers, ADDRESS_SUFFIX, n_customers // 5)
    versioned.write_version(customers, f"{wh}/customers")
    out = []
    for name in specs:
        versions = versioned.committed_versions(spark, f"{wh}/{name}")
        rows = spark.read.parquet(versions[-1]).count()
        out.append((name, rows, len(versions)))
    return spark.createDataFrame(out, "table_name string, row_count long, versions int")


def build_retail_database_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Build a database as large as the given exports (same row counts per table)."""
    ex = Exports(spark, root)
    sizes = {
        "customers": ex.customers.count(),
        "products": ex.products.count(),
        "customer_orders": ex.orders.count(),
        "order_items": ex.items.count(),
    }
    return build_retail_database(
        spark,
        n_customers=max(sizes["customers"], 1),
        n_products=max(sizes["products"], 1),
        n_orders=max(sizes["customer_orders"], 1),
        n_items=max(sizes["order_items"], 1),
        seed=seed,
    )

