"""Columns that logged statements test, on made-up statements with a hand-made answer."""

import pytest

from ridgeline.plans import workload
from tests.conftest import data_dir

COLUMNS = {
    "customers": ["customer_id", "customer_name", "email", "state"],
    "customer_orders": ["order_id", "customer_id", "order_date", "status", "total_amount"],
}

STATEMENTS = {
    "select * from customer_orders where status = ? and order_date > date ?": "o.order_date o.status",
    "update customer_orders set status = ? where order_id = ?": "o.order_id",
    "select status = ? from customer_orders group by status having total_amount > ?": "",
    "select * from customers c left join customer_orders as o on c.customer_id = o.customer_id limit ? and state = ?":
        "c.customer_id o.customer_id",
    "select * from customer_orders o1 where total_amount > (select avg(total_amount) from customer_orders o2"
    " where o2.customer_id = o1.customer_id) and status is not null": "o.customer_id o.status o.total_amount",
    # The inner query stands before the outer one's tables.
    "select (select count(*) from customer_orders where customer_id = c.customer_id and state like ?) from customers c":
        "c.customer_id c.state o.customer_id",
    "select * from customers where lower(email) = ? or state not in (?, ?) or ? <> customer_name": "c.customer_name c.state",
    "select * from customers where (email between ? and ?) order by state = ?": "c.email",
    "delete from customer_orders using customers where customers.customer_id=customer_orders.customer_id": "c.customer_id o.customer_id",
    "select * from customers, customer_orders o where o.status = ? union select * from customers where state = ?": "c.state o.status",
    "select * from (select status from customer_orders where total_amount >= ?) o where o.status = ?": "o.total_amount",
    "with customers as (select * from customers where state = ?) select * from customers where email = ?": "c.state",
    'select * from public."customers" where "email" = ? and extract(year from created_at) = ?': "c.email",
    "select * from customers where email = ? and (state = 'open": "c.email c.state",
    "select * from customers where email = ? /* state = ?": "c.email",
    "select * from pg_stat_activity where state = ?": "",
    "select state::text = ? from customers where state::email = ?": "",
    "insert into customers values (?) on conflict (email) do update set state = ?": "",
    "select * from customers where state is distinct from ? and email = ?": "c.email c.state",
    "select count(*) filter (where state = ?) from customers": "c.state",
    ")) where ( and": "",
    "": "",
}


@pytest.mark.parametrize("statement", STATEMENTS)
def test_tested_columns(statement):
    got = " ".join(sorted(f"{'c' if t == 'customers' else 'o'}.{c}" for t, c in workload.tested_columns(statement, COLUMNS)))
    assert got == STATEMENTS[statement]


def test_candidates_count_each_statement_once(spark):
    log = spark.createDataFrame(
        [("SELECT * FROM customers WHERE state = 'a' OR State = 'b -- c'", 2.0), ("select * from customers -- email = 1\nwhere STATE='x'", 3.5),
         ("select * from customers where customer_id = 3 and email = 'x'", None), (None, 9.0), ("", 1.0)],
        "query string, exec_ms double",
    )
    got = {tuple(r) for r in workload.index_candidates(log, COLUMNS).collect()}
    assert got == {("customers", "state", 2, 5.5), ("customers", "email", 1, None)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_candidates_of_the_log(spark, sf):
    """The log holds few shapes, so plain patterns find the statements of a column."""
    root = data_dir(sf)
    got = {(r.table_name, r.column_name): r.statements for r in workload.index_candidates_job(spark, root).collect()}
    log = spark.read.parquet(f"{root}/statement_log.parquet")
    patterns = {
        ("products", "sku"): r"(?i)where\s+sku\s*=",
        ("order_items", "order_id"): r"(?i)where\s+order_id\s+in\b",
        ("order_items", "product_id"): r"(?i)\bon\s+p\.product_id\s*=\s*oi\.product_id",
        ("customer_orders", "customer_id"): r"(?i)from\s+customer_orders\s+where\s+customer_id\s*=|o2\.customer_id\s*=|=\s*o\.customer_id",
        ("customer_orders", "order_date"): r"(?i)(where|and)\s+order_date\s*>",
        ("customer_orders", "status"): r"(?i)where\s+status\s*=",
        ("customer_orders", "total_amount"): r"(?i)where\s+total_amount\s*>",
        ("customer_orders", "notes"): r"(?i)where\s+notes\s*=",
    }
    assert got == {key: log.filter(log["query"].rlike(pattern)).count() for key, pattern in patterns.items()}
