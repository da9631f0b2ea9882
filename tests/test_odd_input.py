"""Input that must not be misread: long literals, broken JSON, backslashes, missing columns.
All of it is made up for these tests."""

import pytest
from pyspark.sql import functions as F

from ridgeline.functions.payload import keys
from ridgeline.functions.text import statement_fingerprint
from ridgeline.operators.mutate import delete_customers_like
from ridgeline.schemas import SPECS
from ridgeline.sources.exports import read_export


def test_fingerprints_of_long_and_short_literals(spark):
    texts = ["select '" + "x" * 100_000 + "'", "select '" + "a''" * 50_000 + "'", "select .5", "select 5.", "select 0.5"]
    rows = spark.createDataFrame([(t,) for t in texts], "q string").select(statement_fingerprint("q").alias("f")).collect()
    assert {r.f for r in rows} == {"select ?"}


def test_text_behind_a_json_object_makes_it_invalid(spark):
    payloads = ['{"id": 1}', '{"id": 1} x', '{"id": 1}, "more": {}', '{"id": ', "[1]", None]
    rows = spark.createDataFrame([(p,) for p in payloads], "p string").select(keys(F.col("p")).alias("k")).collect()
    assert [r.k for r in rows] == [["id"], None, None, None, None, None]


def test_a_backslash_in_a_pattern_stands_for_itself(spark):
    names = spark.createDataFrame([("A_dup",), ("A\\Xdup",)], "customer_name string")
    assert [r[0] for r in delete_customers_like(names, "%\\_dup").collect()] == ["A_dup"]


def test_an_export_without_a_declared_column_fails(spark, tmp_path):
    orders = spark.createDataFrame([], SPECS["customer_orders"].struct).drop("total_amount")
    orders.write.parquet(f"{tmp_path}/customer_orders.parquet")
    with pytest.raises(ValueError, match="total_amount"):
        read_export(spark, str(tmp_path), "customer_orders")
