"""Product, line-item and sales-mix reports.

Line-level work is aggregated as early as possible: lines are reduced per
order or per (product, price) before any join with the catalogue, so the hot
product that sits on a tenth of all lines is collapsed by map-side partial
aggregation instead of being joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.dates import days_between, in_last_days, month_start
from ridgeline.functions.money import exact_mean, money_sum, net_amount, round_cents
from ridgeline.functions.text import normalized
from ridgeline.operators.keys import positions
from ridgeline.plans.common import DEFAULT_AS_OF
from ridgeline.sources.exports import Exports


def _net(discount_default_zero: bool = True):
    d = F.col("discount")
    if discount_default_zero:
        d = F.coalesce(d, F.lit(0).cast("decimal(5,2)"))
    return net_amount(F.col("quantity"), F.col("unit_price"), d)


# ------------------------------------------------------- category_monthly_sales


def category_monthly_sales(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units, net revenue, orders and buyers per month and category for
    completed and shipped orders."""
    sold = orders.filter(
        normalized("status").isin("completed", "shipped") & F.col("order_date").isNotNull()
    ).select("order_id", "customer_id", month_start("order_date").alias("month"))
    cats = products.select("product_id", normalized("category").alias("category"))
    return (
        items.select("order_id", "product_id", "quantity", _net().alias("_net"))
        .join(sold, "order_id")
        .join(cats, "product_id")
        .groupBy("month", "category")
        .agg(
            F.sum("quantity").cast("long").alias("units"),
            round_cents(F.sum("_net")).alias("net_revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )


def category_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    orders = ex.order_cols("customer_id", "order_date", "status")
    items = ex.item_cols("order_id", "product_id", "quantity", "unit_price", "discount")
    return category_monthly_sales(ex.products, orders, items)


CATEGORY_MONTHLY_SALES_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), oi AS (SELECT DISTINCT * FROM order_items)
SELECT date_trunc('month', o.order_date) AS month, lower(trim(p.category)) AS category,
  sum(oi.quantity)::BIGINT AS units,
  round(sum(oi.quantity * oi.unit_price * (1 - coalesce(oi.discount, 0) * 0.01)), 2)::DECIMAL(20,2) AS net_revenue,
  count(DISTINCT o.order_id)::BIGINT AS orders, count(DISTINCT o.customer_id)::BIGINT AS buyers
FROM oi JOIN o ON oi.order_id = o.order_id JOIN products p ON p.product_id = oi.product_id
WHERE lower(trim(o.status)) IN ('completed', 'shipped') AND o.order_date IS NOT NULL
GROUP BY 1, 2
"""

# ------------------------------------------------------------ monthly_status_mix


def monthly_status_mix(orders: DataFrame) -> DataFrame:
    """Orders per month and normalized status, with the status's share of the month."""
    counts = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"), normalized("status").alias("status"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    # One row per (month, status): the month window is tiny.
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy("month")))


def monthly_status_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_status_mix(Exports(spark, root).order_cols("order_date", "status"))


MONTHLY_STATUS_MIX_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE order_date IS NOT NULL),
c AS (SELECT date_trunc('month', order_date) AS month, lower(trim(status)) AS status, count(*)::BIGINT AS orders
      FROM o GROUP BY 1, 2)
SELECT month, status, orders, orders::DOUBLE / sum(orders) OVER (PARTITION BY month) AS share FROM c
"""

# ---------------------------------------------------------- payment_shipping_mix


def payment_shipping_mix(orders: DataFrame) -> DataFrame:
    return orders.groupBy("payment_method", "shipping_method").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("total_amount").alias("total_amount"),
        exact_mean("total_amount").alias("avg_amount"),
    )


def payment_shipping_mix_job(spark: SparkSession, root: str) -> DataFrame:
    orders = Exports(spark, root).order_cols("payment_method", "shipping_method", "total_amount")
    return payment_shipping_mix(orders)


PAYMENT_SHIPPING_MIX_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders)
SELECT payment_method, shipping_method, count(*)::BIGINT AS orders,
  sum(total_amount)::DECIMAL(20,2) AS total_amount, sum(total_amount)::DOUBLE / count(total_amount) AS avg_amount
FROM o GROUP BY 1, 2
"""

# ---------------------------------------------------------------- stock_coverage


def stock_coverage(
    products: DataFrame, orders: DataFrame, items: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Stock on hand, units sold in the last ``days`` days and days of cover."""
    recent = orders.filter(in_last_days("order_date", as_of, days)).select("order_id")
    sold = (
        items.select("order_id", "product_id", "quantity")
        .join(recent, "order_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("units_sold"))
    )
    rate = F.col("units_sold") / F.lit(float(days))
    return (
        products.select("product_id", "stock_quantity")
        .join(sold, "product_id", "left")
        .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("long"))
        .withColumn("daily_rate", rate)
        .withColumn(
            "days_of_cover",
            F.when(F.col("stock_quantity").isNotNull() & (F.col("daily_rate") > 0), F.col("stock_quantity") / F.col("daily_rate")),
        )
    )


def stock_coverage_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    ex = Exports(spark, root)
    items = ex.item_cols("order_id", "product_id", "quantity")
    return stock_coverage(ex.products, ex.order_cols("order_date"), items, as_of, days)


STOCK_COVERAGE_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), oi AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT oi.product_id, sum(oi.quantity) AS units FROM oi JOIN o ON oi.order_id = o.order_id
      WHERE o.order_date > TIMESTAMP '2027-01-01' - INTERVAL 30 DAY GROUP BY 1)
SELECT p.product_id, p.stock_quantity, coalesce(s.units, 0)::BIGINT AS units_sold,
  coalesce(s.units, 0) / 30.0 AS daily_rate,
  CASE WHEN p.stock_quantity IS NOT NULL AND coalesce(s.units, 0) > 0
       THEN p.stock_quantity / (coalesce(s.units, 0) / 30.0) END AS days_of_cover
FROM products p LEFT JOIN s ON p.product_id = s.product_id
"""

# --------------------------------------------------------------- price_deviation


def price_deviation(products: DataFrame, items: DataFrame) -> DataFrame:
    """List price against charged unit prices, per product with lines.

    Lines are first counted per (product, unit price); the catalogue join and
    the per-line ratios then work on distinct prices only.
    """
    per_price = items.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_price.join(products.select("product_id", "price"), "product_id")
    ratio = F.when(F.col("price") != 0, (F.col("unit_price") / F.col("price")).cast("double"))
    return joined.groupBy("product_id").agg(
        F.first("price").alias("list_price"),
        F.sum("_n").cast("long").alias("lines"),
        (F.sum(F.col("unit_price") * F.col("_n")).cast("double") / F.sum("_n")).alias("avg_unit_price"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.sum(F.when(F.col("unit_price") < F.col("price"), F.col("_n")).otherwise(0)).cast("long").alias("below_list_lines"),
        (F.sum(ratio * F.col("_n")) / F.sum(F.when(ratio.isNotNull(), F.col("_n")))).alias("avg_ratio"),
    )


def price_deviation_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return price_deviation(ex.products, ex.item_cols("product_id", "unit_price"))


PRICE_DEVIATION_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_items)
SELECT p.product_id, p.price AS list_price, count(*)::BIGINT AS lines,
  sum(oi.unit_price)::DOUBLE / count(*) AS avg_unit_price, min(oi.unit_price) AS min_unit_price,
  max(oi.unit_price) AS max_unit_price, count(*) FILTER (WHERE oi.unit_price < p.price)::BIGINT AS below_list_lines,
  avg(CASE WHEN p.price <> 0 THEN oi.unit_price::DOUBLE / p.price::DOUBLE END) AS avg_ratio
FROM products p JOIN oi ON p.product_id = oi.product_id GROUP BY p.product_id, p.price
"""

# --------------------------------------------------------------- discount_impact


def discount_impact(items: DataFrame) -> DataFrame:
    gross = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    sums = items.groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(gross).alias("_gross"),
        F.sum(_net()).alias("_net"),
    )
    return sums.select(
        "discount",
        "lines",
        "units",
        round_cents(F.col("_gross")).alias("gross"),
        round_cents(F.col("_net")).alias("net"),
        round_cents(F.col("_gross") - F.col("_net")).alias("discount_amount"),
    )


def discount_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return discount_impact(Exports(spark, root).item_cols("quantity", "unit_price", "discount"))


DISCOUNT_IMPACT_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT discount, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
        sum(quantity * unit_price) AS g,
        sum(quantity * unit_price * (1 - coalesce(discount, 0) * 0.01)) AS n
      FROM oi GROUP BY discount)
SELECT discount, lines, units, round(g, 2)::DECIMAL(20,2) AS gross, round(n, 2)::DECIMAL(20,2) AS net,
  round(g - n, 2)::DECIMAL(20,2) AS discount_amount FROM s
"""

# ------------------------------------------------------ basket_size_distribution


def basket_size_distribution(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("basket_size"), F.sum("quantity").alias("_units")
    )
    return baskets.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("_units").cast("double")).alias("avg_units")
    )


def basket_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_size_distribution(Exports(spark, root).item_cols("order_id", "product_id", "quantity"))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_items),
b AS (SELECT order_id, count(DISTINCT product_id)::BIGINT AS basket_size, sum(quantity) AS u FROM oi GROUP BY 1)
SELECT basket_size, count(*)::BIGINT AS orders, avg(u::DOUBLE) AS avg_units FROM b GROUP BY 1
"""

# --------------------------------------------------------- product_pair_affinity


def product_pair_affinity(items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    A pair can only qualify if both products are each in at least
    ``min_orders`` orders, so lines of rarer products are dropped before the
    per-order pairing (the a-priori rule); the pairing itself joins each
    order's distinct products with each other on ``order_id``.
    """
    basket = items.select("order_id", "product_id").distinct()
    # A single number: the orders that have any line.
    n_orders = basket.agg(F.count_distinct("order_id")).collect()[0][0]
    per_product = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders_x"))
    frequent = per_product.filter(F.col("orders_x") >= min_orders)
    kept = basket.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .filter(F.col("orders_together") >= min_orders)
    )
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("orders_x").alias("orders_a"))
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("orders_x").alias("orders_b"))
    return (
        pairs.join(fa, "product_a")
        .join(fb, "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together") / F.col("orders_a")).alias("confidence_a_to_b"),
            (F.col("orders_together") * F.lit(n_orders) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


def product_pair_affinity_job(spark: SparkSession, root: str, min_orders: int = 20) -> DataFrame:
    # Pairs only need distinct (order, product) pairs, so repeated lines need no dedup.
    return product_pair_affinity(Exports(spark, root).raw("order_items"), min_orders)


PRODUCT_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM (SELECT DISTINCT * FROM order_items)),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
px AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
pr AS (SELECT x.product_id AS a, y.product_id AS bb, count(*) AS t FROM b x JOIN b y
       ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT pr.a AS product_a, pr.bb AS product_b, pr.t::BIGINT AS orders_together, pa.c::BIGINT AS orders_a,
  pb.c::BIGINT AS orders_b, pr.t::DOUBLE / pa.c AS confidence_a_to_b, pr.t::DOUBLE * n.n / (pa.c * pb.c) AS lift
FROM pr JOIN px pa ON pa.product_id = pr.a JOIN px pb ON pb.product_id = pr.bb, n
"""

# ---------------------------------------------------- order_total_reconciliation


def item_totals(items: DataFrame) -> DataFrame:
    """Per order with lines: the discounted sum of lines with a known discount,
    rounded once (0.00 when no line counts)."""
    net = F.when(F.col("discount").isNotNull(), _net(False))
    return items.groupBy("order_id").agg(
        round_cents(F.coalesce(F.sum(net), F.lit(0))).alias("item_total")
    )


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    return (
        orders.select("order_id", F.col("total_amount").alias("stored_total"))
        .join(item_totals(items), "order_id")
        .filter(F.col("stored_total").isNull() | (F.col("stored_total") != F.col("item_total")))
        .select(
            "order_id",
            "stored_total",
            "item_total",
            (F.col("stored_total") - F.col("item_total")).cast("decimal(21,2)").alias("difference"),
        )
    )


def order_total_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    items = ex.item_cols("order_id", "quantity", "unit_price", "discount")
    return order_total_reconciliation(ex.order_cols("total_amount"), items)


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), oi AS (SELECT DISTINCT * FROM order_items),
t AS (SELECT order_id, round(coalesce(sum(CASE WHEN discount IS NOT NULL
        THEN quantity * unit_price * (1 - discount * 0.01) END), 0), 2)::DECIMAL(20,2) AS item_total
      FROM oi GROUP BY 1)
SELECT o.order_id, o.total_amount AS stored_total, t.item_total,
  (o.total_amount - t.item_total)::DECIMAL(21,2) AS difference
FROM o JOIN t ON o.order_id = t.order_id
WHERE o.total_amount IS NULL OR o.total_amount <> t.item_total
"""

# ------------------------------------------------------------- orphan_references


def orphan_references(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rows whose customer, order or product reference matches no parent key.

    Children are first counted per reference value, so the anti-join works on
    distinct references rather than on every child row.
    """

    def one(child: DataFrame, ref: str, parent: DataFrame, pkey: str, relation: str) -> DataFrame:
        per_ref = child.groupBy(ref).agg(F.count(F.lit(1)).alias("_n"))
        keys = parent.select(F.col(pkey).alias(ref)).distinct().withColumn("_found", F.lit(True))
        flagged = per_ref.join(keys, ref, "left")
        orphan = F.col("_found").isNull()
        return flagged.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.when(orphan & F.col(ref).isNotNull(), 1)).cast("long").alias("missing_ids"),
        ).select(F.lit(relation).alias("relation"), "total_rows", "orphan_rows", "missing_ids")

    return (
        one(orders, "customer_id", customers, "customer_id", "customer_orders.customer_id")
        .unionByName(one(items, "order_id", orders, "order_id", "order_items.order_id"))
        .unionByName(one(items, "product_id", products, "product_id", "order_items.product_id"))
    )


def orphan_references_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    items = ex.item_cols("order_id", "product_id")
    return orphan_references(ex.customers, ex.products, ex.order_cols("customer_id"), items)


ORPHAN_REFERENCES_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), oi AS (SELECT DISTINCT * FROM order_items)
SELECT 'customer_orders.customer_id' AS relation, count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
                   OR customer_id IS NULL)::BIGINT AS orphan_rows,
  count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers
                   WHERE customer_id IS NOT NULL))::BIGINT AS missing_ids FROM o
UNION ALL
SELECT 'order_items.order_id', count(*)::BIGINT,
  count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM o) OR order_id IS NULL)::BIGINT,
  count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM o))::BIGINT FROM oi
UNION ALL
SELECT 'order_items.product_id', count(*)::BIGINT,
  count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products) OR product_id IS NULL)::BIGINT,
  count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products))::BIGINT FROM oi
"""

# ------------------------------------------------------------ late_arrival_report


def late_arrival_report(orders: DataFrame, threshold_days: float = 7) -> DataFrame:
    delay = days_between(F.col("order_date"), F.col("created_at"))
    return (
        orders.filter(F.col("order_date").isNotNull())
        .select(month_start("order_date").alias("month"), delay.alias("_delay"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("_delay") > F.lit(float(threshold_days)), 1)).alias("late_orders"),
            F.max("_delay").alias("max_delay_days"),
        )
        .select("month", "orders", "late_orders", (F.col("late_orders") / F.col("orders")).alias("late_share"), "max_delay_days")
    )


def late_arrival_report_job(spark: SparkSession, root: str, threshold_days: float = 7) -> DataFrame:
    return late_arrival_report(Exports(spark, root).order_cols("order_date", "created_at"), threshold_days)


LATE_ARRIVAL_REPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE order_date IS NOT NULL),
d AS (SELECT date_trunc('month', order_date) AS month,
        (epoch_us(created_at) - epoch_us(order_date)) / 86400000000.0 AS delay FROM o)
SELECT month, count(*)::BIGINT AS orders, count(*) FILTER (WHERE delay > 7)::BIGINT AS late_orders,
  (count(*) FILTER (WHERE delay > 7))::DOUBLE / count(*) AS late_share, max(delay)::DOUBLE AS max_delay_days
FROM d GROUP BY 1
"""

# ------------------------------------------------------------ product_return_rates


def product_return_rates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units sold and units returned (lines with negative quantity) per product
    and order month, with the returned share of the sold units.

    Lines count when their order exists and has a date; lines are reduced per
    (order, product) before the join with the orders, which keeps the hot
    product's lines from meeting the join one by one.
    """
    per_line = items.groupBy("order_id", "product_id").agg(
        F.sum(F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(0)).alias("_sold"),
        F.sum(F.when(F.col("quantity") < 0, -F.col("quantity")).otherwise(0)).alias("_returned"),
    )
    dated = orders.filter(F.col("order_date").isNotNull()).select("order_id", month_start("order_date").alias("month"))
    return (
        per_line.join(dated, "order_id")
        .groupBy("product_id", "month")
        .agg(F.sum("_sold").cast("long").alias("units_sold"), F.sum("_returned").cast("long").alias("units_returned"))
        .withColumn(
            "return_rate",
            F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold")),
        )
    )


def product_return_rates_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    items = ex.item_cols("order_id", "product_id", "quantity")
    return product_return_rates(ex.order_cols("order_date"), items)


PRODUCT_RETURN_RATES_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE order_date IS NOT NULL),
oi AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT oi.product_id, date_trunc('month', o.order_date) AS month,
        sum(CASE WHEN oi.quantity > 0 THEN oi.quantity ELSE 0 END)::BIGINT AS units_sold,
        sum(CASE WHEN oi.quantity < 0 THEN -oi.quantity ELSE 0 END)::BIGINT AS units_returned
      FROM oi JOIN o ON oi.order_id = o.order_id GROUP BY 1, 2)
SELECT product_id, month, units_sold, units_returned,
  CASE WHEN units_sold > 0 THEN units_returned::DOUBLE / units_sold END AS return_rate FROM r
"""

# ---------------------------------------------------------- product_restock_alerts


def product_restock_alerts(
    products: DataFrame, orders: DataFrame, items: DataFrame, terms: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Products that would sell out before their supplier delivers, with the
    fewest units that close the gap at the rate of the last ``days`` days."""
    lacking = F.col("units_sold") * F.col("lead_time_days") - F.col("stock_quantity").cast("long") * F.lit(days)
    return (
        stock_coverage(products, orders, items, as_of, days)
        .join(terms.select("product_id", "supplier_name", "lead_time_days"), "product_id")
        .filter((F.col("units_sold") > 0) & (lacking > 0))
        .select(
            "product_id", "supplier_name", "stock_quantity", "units_sold", "days_of_cover", "lead_time_days",
            F.ceil(lacking / F.lit(days)).alias("units_to_reorder"),
        )
    )


def product_restock_alerts_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    ex = Exports(spark, root)
    items = ex.item_cols("order_id", "product_id", "quantity")
    return product_restock_alerts(ex.products, ex.order_cols("order_date"), items, ex.raw("supply_terms"), as_of, days)


PRODUCT_RESTOCK_ALERTS_SQL = f"""
SELECT c.product_id, t.supplier_name, c.stock_quantity, c.units_sold, c.days_of_cover, t.lead_time_days,
  ceil((c.units_sold * t.lead_time_days - c.stock_quantity * 30) / 30.0)::BIGINT AS units_to_reorder
FROM ({STOCK_COVERAGE_SQL}) c JOIN supply_terms t ON c.product_id = t.product_id
WHERE c.units_sold > 0 AND c.stock_quantity * 30 < c.units_sold * t.lead_time_days
"""

# ----------------------------------------------------------- shipping_method_delay


def shipping_method_delay(orders: DataFrame) -> DataFrame:
    """Days from the order date to the order's arrival, per shipping method.

    For an exact median, orders are numbered by method and delay and the middle
    ones looked up, so no task has to hold all delays of a method.
    """
    delay = days_between(F.col("order_date"), F.col("created_at"))
    numbered = positions(
        orders.filter(F.col("order_date").isNotNull()).select("shipping_method", delay.alias("_delay"), "order_id"),
        [F.col("shipping_method"), F.col("_delay"), F.col("order_id")], "_at",  # equal delays may span tasks
    )
    totals = numbered.groupBy(F.col("shipping_method").alias("_method")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("_delay").alias("avg_delay_days"),
        F.max("_delay").alias("max_delay_days"),
        F.min("_at").alias("_first"),
    )
    twice = (F.col("_at") - F.col("_first")) * 2
    return (
        numbered.join(totals, F.col("shipping_method").eqNullSafe(F.col("_method")))
        .filter(twice.between(F.col("orders") - 2, F.col("orders")))
        .groupBy("shipping_method", "orders", "avg_delay_days", "max_delay_days")
        .agg(F.avg("_delay").alias("median_delay_days"))
        .select("shipping_method", "orders", "avg_delay_days", "median_delay_days", "max_delay_days")
    )


def shipping_method_delay_job(spark: SparkSession, root: str) -> DataFrame:
    return shipping_method_delay(Exports(spark, root).order_cols("order_date", "created_at", "shipping_method"))


SHIPPING_METHOD_DELAY_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE order_date IS NOT NULL),
d AS (SELECT shipping_method, (epoch_us(created_at) - epoch_us(order_date)) / 86400000000.0 AS delay FROM o)
SELECT shipping_method, count(*)::BIGINT AS orders, avg(delay)::DOUBLE AS avg_delay_days,
  median(delay)::DOUBLE AS median_delay_days, max(delay)::DOUBLE AS max_delay_days
FROM d GROUP BY 1
"""
