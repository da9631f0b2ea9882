"""What is bought together: product recommendations and rules that complete a basket."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.keys import top_k_per_group
from ridgeline.operators.spread import join_spread
from ridgeline.session import checkpoint_root
from ridgeline.sources.exports import Exports

# A task sums up the companions of about this many bought products, which fit in its memory.
PART_BOUGHT = 100_000

# --------------------------------------------------------- product_recommendations


def companions(baskets: DataFrame, k: int = 20) -> DataFrame:
    """For each product, the ``k`` products that share the most orders with it.

    ``baskets`` holds distinct (order_id, product_id) pairs. Returns product_id,
    companion and strength, the number of shared orders.
    """
    # An order's record is its product list, repeated for parts of a very large order,
    # so pairs are made in as many tasks as the order needs.
    orders = baskets.groupBy("order_id").agg(F.collect_list("product_id").alias("products"), F.count(F.lit(1)).alias("size"))
    pairs = (
        join_spread(baskets, orders.filter("size > 1"), "order_id", "size", "product_id", part_rows=1000)
        .select("product_id", F.explode("products").alias("companion"))
        .filter(F.col("product_id") < F.col("companion"))
    )
    # Each pair is counted once and then serves both of its products.
    shared = pairs.groupBy("product_id", "companion").agg(F.count(F.lit(1)).alias("strength"))
    both = F.array(F.struct("product_id", "companion"), F.struct(F.col("companion").alias("product_id"), F.col("product_id").alias("companion")))
    shared = shared.select(F.inline(both), "strength")
    best = top_k_per_group(shared, ["product_id"], [F.col("strength").desc(), F.col("companion")], k, "companion")
    return best.drop("rank")


def product_recommendations(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame, n: int = 5
) -> DataFrame:
    """The ``n`` products most often ordered together with what a customer has bought.

    A candidate's score adds up its strength over all bought products that it is a
    companion of; bought products are no candidates. Companions travel as one list per
    product, so those of a product that most customers have are joined in parts. The
    lists are only taken apart where all those of a customer have come together.
    """
    baskets = items.join(products.select("product_id"), "product_id", "left_semi").select("order_id", "product_id").distinct()
    buyers = orders.select("order_id", "customer_id").distinct().join(customers.select("customer_id"), "customer_id", "left_semi")
    checkpoint_root(items.sparkSession)
    bought = baskets.join(buyers, "order_id").select("customer_id", "product_id").distinct().checkpoint(eager=True)
    lists = companions(baskets).groupBy("product_id").agg(F.collect_list(F.struct("companion", "strength")).alias("found"))
    # Two plain arrays take less room than one of pairs. The product itself comes first, with
    # strength 0, which marks it as bought; one without companions is nobody's companion either.
    lists = lists.select(
        "product_id",
        F.concat(F.array("product_id"), F.col("found.companion")).alias("companions"),
        F.concat(F.array(F.lit(0).cast("long")), F.col("found.strength")).alias("strengths"),
    )
    holders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("holders"))
    parts = max(items.sparkSession.sparkContext.defaultParallelism, bought.count() // PART_BOUGHT + 1)
    scores = (
        join_spread(bought, lists.join(holders, "product_id"), "product_id", "holders", "customer_id")
        .select("customer_id", "companions", "strengths")
        .repartition(parts, "customer_id")
        .select("customer_id", F.inline(F.arrays_zip("companions", "strengths")))
        .groupBy("customer_id", F.col("companions").alias("product_id"))
        .agg(F.sum("strengths").alias("score"), F.min("strengths").alias("least"))
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id"))
    return scores.filter("least > 0").withColumn("rank", rank).filter(F.col("rank") <= n).select(
        "customer_id", "rank", "product_id", "score"
    )


def product_recommendations_job(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    ex = Exports(spark, root)
    return product_recommendations(ex.customers, ex.products, ex.raw("customer_orders"), ex.raw("order_items"), n)


PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IN (SELECT product_id FROM products)),
c AS (SELECT x.product_id AS p, y.product_id AS q, count(*) AS strength FROM b x JOIN b y
      ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY p ORDER BY count(*) DESC, q) <= 20),
h AS (SELECT DISTINCT o.customer_id, b.product_id FROM customer_orders o JOIN b USING (order_id)
      WHERE o.customer_id IN (SELECT customer_id FROM customers)),
s AS (SELECT h.customer_id, c.q AS product_id, sum(c.strength)::BIGINT AS score FROM h JOIN c ON c.p = h.product_id GROUP BY 1, 2)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INT AS rank, product_id, score
FROM s ANTI JOIN h USING (customer_id, product_id) QUALIFY rank <= 5
"""

# -------------------------------------------------------------------- basket_rules


def basket_rules(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Which product completes a basket, for all sets of three or more products that at
    least ``min_orders`` orders hold.

    Sets grow by one product at a time. Two frequent sets of an order that differ only in
    their last product make a larger one, and those that enough orders hold go on. Products
    stand in sets from rare to common, so a product that most orders hold makes few sets.
    """
    checkpoint_root(items.sparkSession)
    lines = items.select("order_id", "product_id").distinct()
    total = max(lines.select("order_id").distinct().count(), 1)
    products = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") >= min_orders)
    products = products.checkpoint(eager=True)
    # A set in an order: its products but the last, the last one, and how many orders hold that one.
    sets = join_spread(lines, products, "product_id", "held", "order_id").select(
        "order_id", F.array().cast("array<bigint>").alias("first"), F.col("product_id").alias("last"), "held"
    )
    levels = []
    while True:
        larger = larger_sets(sets)
        frequent = larger.groupBy("products").agg(F.count(F.lit(1)).alias("together"))
        frequent = frequent.filter(F.col("together") >= min_orders).checkpoint(eager=True)
        levels.append(frequent)
        if frequent.isEmpty():
            break
        sets = join_spread(larger, frequent, "products", "together", "order_id").select(
            "order_id", F.expr("slice(products, 1, size(products) - 1)").alias("first"),
            F.element_at("products", -1).alias("last"), "held",
        ).checkpoint(eager=True)
    found = reduce(DataFrame.unionByName, levels)
    parts = found.select(F.array_sort("products").alias("basket"), F.col("together").alias("with_basket"))
    return (
        found.filter(F.size("products") > 2)
        .select("products", F.explode("products").alias("then_product"), F.col("together").alias("orders_together"))
        .withColumn("basket", F.array_sort(F.array_remove("products", F.col("then_product"))))
        .join(parts, "basket")
        .join(products.withColumnRenamed("product_id", "then_product"), "then_product")
        .withColumn("confidence", F.col("orders_together") / F.col("with_basket"))
        .select("basket", "then_product", "orders_together", "confidence", (F.col("confidence") / (F.col("held") / total)).alias("lift"))
    )


def larger_sets(sets: DataFrame) -> DataFrame:
    """All sets that two sets of one order make which differ only in their last product."""
    ends = sets.groupBy("order_id", "first").agg(F.array_sort(F.collect_list(F.struct("held", "last"))).alias("ends"))
    return (
        ends.filter(F.size("ends") > 1)
        .select("order_id", "first", "ends", F.posexplode("ends").alias("at", "one"))
        .select("order_id", "first", "one", F.explode(F.expr("slice(ends, at + 2, size(ends))")).alias("two"))
        .select("order_id", F.concat("first", F.array("one.last", "two.last")).alias("products"), "two.held")
    )


def basket_rules_job(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    return basket_rules(Exports(spark, root).raw("order_items").select("order_id", "product_id"), min_orders)
