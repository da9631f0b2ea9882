"""Histories, recommendations, the sales mart and server load against SQL and brute force."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from ridgeline.operators.spread import join_spread
from ridgeline.plans import baskets, history, mart, workload
from ridgeline.schemas import AUDIT_LOG
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (history.order_status_history_job, history.ORDER_STATUS_HISTORY_SQL),
    (history.time_to_next_order_job, history.TIME_TO_NEXT_ORDER_SQL),
    (baskets.product_recommendations_job, baskets.PRODUCT_RECOMMENDATIONS_SQL),
    (mart.build_sales_mart_job, mart.ORDER_LINE_FACTS_SQL),
    (workload.statement_concurrency_job, workload.STATEMENT_CONCURRENCY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, fresh_warehouse, sf, job, sql):
    root = data_dir(sf)
    assert_same(job(spark, root), sql, root)


def test_status_periods_of_made_up_events(spark):
    def event(i, day, op, payload, table="customer_orders"):
        new = None if op == "DELETE" else payload
        return i, table, op, "u", f"2024-01-{day:02} 10:00:00", payload if op == "DELETE" else None, new

    rows = [
        event(1, 1, "INSERT", '{"id": 7, "status": "new"}'),
        event(2, 2, "UPDATE", '{"id": 7, "total_amount": 5}'),
        event(3, 3, "UPDATE", '{"id": 7, "status": "new"}'),
        event(4, 4, "UPDATE", '{"id": 7, "status": null}'),
        event(5, 5, "UPDATE", '{"id": 7, "status": "lost"}'),
        event(6, 5, "UPDATE", '{"id": 7, "status": "sent"}'),  # same time, larger id
        event(7, 6, "DELETE", '{"id": 7}'),
        event(8, 7, "DELETE", '{"id": 7}'),
        event(9, 8, "UPDATE", '{"id": 7}'),
        event(10, 9, "UPDATE", '{"id": 7, "status": "back"}'),
        event(11, 3, "DELETE", '{"id": 8}'),
        event(12, 4, "UPDATE", '{"id": 7, "status": "x"}', "products"),
        event(13, 4, "UPDATE", '{"id": 7, "status": '),
    ]
    names = ", ".join(f"{n} {'long' if n == 'audit_id' else 'string'}" for n in AUDIT_LOG.names)
    want = [(1, 4, "new"), (4, 5, None), (5, 6, "sent"), (8, 9, None), (9, None, "back")]
    for seed in range(3):
        shuffled = random.Random(seed).sample(rows, len(rows))
        log = spark.createDataFrame(shuffled, names).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
        got = history.order_status_history(log).orderBy("valid_from").collect()
        assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.status) for r in got] == want
        assert {r.order_id for r in got} == {7}


def test_open_waits_stay_in_the_curve(spark):
    # Made-up orders: customer 1 returns after 2 and 3 days, 2 after 3 days; nobody after that.
    days = [(1, 1), (1, 1), (1, 3), (1, 6), (2, 1), (2, 4), (3, 5), (3, 20), (3, None)]
    orders = spark.createDataFrame(
        [(c, d and f"2024-03-{d:02} 09:00:00") for c, d in days], "customer_id long, order_date string"
    ).withColumn("order_date", F.col("order_date").cast("timestamp_ntz"))
    got = [tuple(r) for r in history.time_to_next_order(orders, "2024-03-10").orderBy("days").collect()]
    # Waits end after 2, 3 and 3 days; those of 4, 6 and 5 days are open.
    assert [r[:3] for r in got] == [(2, 6, 1), (3, 5, 2)]
    assert [r[3] for r in got] == pytest.approx([5 / 6, 5 / 6 * 3 / 5])


def test_rules_equal_all_sets_counted(spark):
    draw = random.Random(3)
    orders = {o: set(draw.sample(range(1, 9), draw.randrange(1, 6))) for o in range(30)}
    items = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in [*ps, min(ps)]], "order_id long, product_id long")

    def held(products):
        return sum(set(products) <= ps for ps in orders.values())

    want = {}
    for size in range(3, 6):
        for whole in itertools.combinations(range(1, 9), size):
            if held(whole) >= 2:
                for then in whole:
                    rest = tuple(p for p in whole if p != then)
                    confidence = held(whole) / held(rest)
                    want[rest, then] = (held(whole), confidence, confidence * 30 / held([then]))
    got = {(tuple(r.basket), r.then_product): (r.orders_together, r.confidence, r.lift) for r in baskets.basket_rules(items).collect()}
    assert len(want) > 50 and got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key]) for key in want)
    assert baskets.basket_rules(items.limit(0)).count() == 0


def test_common_products_start_no_sets(spark):
    # Product 0 is in all 50 orders, each with two products of its own.
    lines = [(o, p, held) for o in range(50) for p, held in ((0, 50), (2 * o + 1, 1), (2 * o + 2, 1))]
    one = spark.createDataFrame(lines, "order_id long, last long, held long").withColumn("first", F.array().cast("array<bigint>"))
    pairs = baskets.larger_sets(one)
    assert pairs.count() == 150 and pairs.filter("products[0] = 0").count() == 0
    split = pairs.selectExpr("order_id", "slice(products, 1, 1) as first", "products[1] as last", "held")
    assert sorted(r.products for r in baskets.larger_sets(split).collect()) == [[2 * o + 1, 2 * o + 2, 0] for o in range(50)]


def test_companions_reach_a_customer_as_lists(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    products = spark.createDataFrame([(p,) for p in range(1, 5)], "product_id long")
    orders = spark.createDataFrame([(1, 1), (2, 2), (2, 2), (3, 9)], "order_id long, customer_id long")
    items = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3), (3, 1), (3, 3), (4, 4), (4, 9)], "order_id long, product_id long")
    found = baskets.product_recommendations(customers, products, orders, items)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3, 2), (2, 1, 1, 2)]
    # The plan is printed from its end: lists are taken apart after the last shuffle.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Exchange")


def test_facts_keep_each_line_once_in_every_dimension(spark, fresh_warehouse):
    from ridgeline.sources.versioned import latest_path

    facts = mart.build_sales_mart_job(spark, data_dir("odd"))
    lines = facts.count()
    for name, key in (("customers", "customer_key"), ("products", "product_key"), ("dates", "date_key")):
        members = spark.read.parquet(latest_path(spark, f"{fresh_warehouse}/mart/{name}"))
        assert members.filter(f"{key} = -1").count() == 1
        assert facts.join(members, key).count() == lines


def test_long_statements_count_in_every_minute(spark):
    log = spark.createDataFrame(
        [("2024-01-01 00:00:30", 150_000.0), ("2024-01-01 00:01:00", 30_000.0), ("2024-01-01 00:01:30", 1.0),
         ("2024-01-01 00:05:00", 0.0004), ("2024-01-01 00:05:10", None), ("2024-01-01 00:05:20", float("nan"))],
        "started_at string, exec_ms double",
    ).withColumn("started_at", F.col("started_at").cast("timestamp_ntz"))
    got = [(r.minute.minute, r.peak_running, round(r.avg_running, 6)) for r in workload.statement_concurrency(log).orderBy("minute").collect()]
    assert got == [(0, 1, 0.5), (1, 2, round(1.5 + 0.001 / 60, 6)), (2, 1, 1.0)]


def test_large_keys_are_joined_in_parts(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 700, 1, id) as k")
    records = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("top"))
    spread = join_spread(rows, records, "k", "n", "id", part_rows=50)
    assert sorted(map(tuple, spread.select("id", "k", "n", "top").collect())) == sorted(
        map(tuple, rows.join(records, "k").select("id", "k", "n", "top").collect())
    )
