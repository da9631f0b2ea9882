"""Estimates within their bounds, samples, identity groups, segments and forecast."""

import math

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import approx, modeling
from ridgeline.sources.exports import Exports
from tests.conftest import data_dir
from tests.oracle import duckdb_result


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_monthly_buyers_within_error(spark, sf):
    root = data_dir(sf)
    got = {r["month"]: r["buyers_estimate"] for r in approx.approx_monthly_buyers_job(spark, root).collect()}
    exact = duckdb_result(
        "SELECT date_trunc('month', order_date) AS m, count(DISTINCT customer_id) AS n FROM customer_orders "
        "WHERE order_date IS NOT NULL GROUP BY 1", root)
    want = {r.m.to_pydatetime(): r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    for m, n in want.items():
        assert got[m] == n if n < 20 else abs(got[m] - n) <= 0.05 * n


def test_latency_quantiles_are_observed_values_of_the_right_rank(spark):
    root = data_dir("sf0.01")
    st = Exports(spark, root).statements.filter("query is not null and exec_ms is not null")
    from ridgeline.functions.text import statement_fingerprint

    values = {}
    for r in st.select(statement_fingerprint("query").alias("f"), "exec_ms").collect():
        values.setdefault(r["f"], []).append(r["exec_ms"])
    for r in approx.approx_latency_quantiles_job(spark, root).collect():
        vals = sorted(values[r["fingerprint"]])
        n = len(vals)
        assert r["calls"] == n and r["p50_ms"] <= r["p95_ms"] <= r["p99_ms"]
        for q, v in [(0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_products_bounds(spark):
    root = data_dir("sf0.01")
    items = Exports(spark, root).items
    total = items.count()
    exact = {r[0]: r[1] for r in items.groupBy("product_id").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_heavy_products_job(spark, root).collect()}
    for p, n in exact.items():
        if n >= 0.01 * total:
            assert p in got and abs(got[p] - n) <= 0.005 * total
        if n < 0.005 * total:
            assert p not in got


def test_stratified_sample_is_reproducible_and_balanced(spark):
    root = data_dir("sf0.1")
    a = approx.stratified_order_sample_job(spark, root)
    b = approx.stratified_order_sample_job(spark, root)
    assert sorted(a.collect()) == sorted(b.collect())
    orders = Exports(spark, root).orders
    sizes = {r[0]: r[1] for r in orders.groupBy(F.lower(F.trim("status"))).count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("stratum").count().collect()}
    for s, n in sizes.items():
        k = kept.get(s, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def _brute_force_links(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, email, phone in rows:
        parent.setdefault(cid, cid)
        keys = []
        if email is not None:
            e = email.strip().lower()
            keys.append("e:" + (e[4:] if e.startswith("dup_") else e))
        digits = "".join(ch for ch in (phone or "") if ch.isdigit())
        if len(digits) >= 7:
            keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_identity_links_match_union_find(spark, sf):
    customers = Exports(spark, data_dir(sf)).customers
    want = _brute_force_links([(r[0], r[1], r[2]) for r in customers.select("customer_id", "email", "phone").collect()])
    got = {r[0]: (r[1], r[2]) for r in modeling.customer_identity_links(customers).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_identity_links_follow_chains(spark):
    # Made-up customers: 1-2 share an email, 2-3 a phone, 3-4 an email; 5 is alone.
    rows = [
        (4, "c@x.org", "111"), (1, "A@x.org ", None), (2, "dup_a@x.org", "555-123-4567"),
        (3, "c@x.org", "(555) 1234567"), (5, None, "555-1234"),
    ]
    df = spark.createDataFrame(rows, "customer_id long, email string, phone string")
    got = {r[0]: (r[1], r[2]) for r in modeling.customer_identity_links(df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1)}


def test_segments_cover_every_customer(spark):
    ex = Exports(spark, data_dir("sf0.01"))
    seg = modeling.customer_value_segments(ex.customers, ex.orders)
    assert seg.count() == ex.customers.count()
    means = {r[0]: r[1] for r in seg.groupBy("segment").agg(F.avg("monetary")).collect()}
    assert sorted(means) == [1, 2, 3, 4]
    assert [means[k] for k in sorted(means)] == sorted(means.values())


def test_forecast_has_the_next_twelve_months(spark):
    fc = modeling.monthly_revenue_forecast_job(spark, data_dir("sf0.01")).orderBy("month").collect()
    assert len(fc) == 12 and str(fc[0]["month"]) == "2027-01-01 00:00:00"
    assert all(r["forecast_revenue"] is not None and math.isfinite(r["forecast_revenue"]) for r in fc)


def test_forecast_beats_held_out_bounds(spark):
    """Train on orders before 2026, forecast 2026, compare with what happened."""
    orders = Exports(spark, data_dir("sf0.1")).order_cols("order_date", "status", "total_amount")
    train = orders.filter(F.col("order_date") < F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    forecast = {r["month"]: r["forecast_revenue"] for r in modeling.monthly_revenue_forecast(train, 12).collect()}
    actual = {r["month"]: r["revenue"] for r in modeling.monthly_completed_revenue(orders).collect()}
    months = [m for m in forecast if m in actual]
    assert len(months) == 12
    mape = sum(abs(forecast[m] - actual[m]) / actual[m] for m in months) / len(months)
    same_month_last_year = sum(
        abs(actual[m.replace(year=m.year - 1)] - actual[m]) / actual[m] for m in months
    ) / len(months)
    assert mape < 0.10
    assert mape <= 1.25 * same_month_last_year


def test_identity_links_settle_on_a_long_chain(spark):
    # Made-up customers: i and i+1 share an email when i is even, a phone when i is odd.
    rows = []
    for i in range(40, 0, -1):
        email = f"c{i - (i % 2)}@x.org"
        phone = f"555-000-{(i + 1) - ((i + 1) % 2):04d}"
        rows.append((i, email, phone))
    df = spark.createDataFrame(rows, "customer_id long, email string, phone string")
    got = {r[0]: (r[1], r[2]) for r in modeling.customer_identity_links(df).collect()}
    want = _brute_force_links(rows)
    assert got == want and set(got.values()) == {(1, 40)}
