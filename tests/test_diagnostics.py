"""Storage and workload health reports against the same results stated in SQL."""

import pytest
from pyspark.sql import functions as F

from ridgeline.functions.text import size_pretty, statement_fingerprint
from ridgeline.plans import diagnostics as d
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (d.dataset_size_job, d.DATASET_SIZE_SQL, False),
    (d.table_sizes_job, d.TABLE_SIZES_SQL, True),
    (d.dead_row_ratio_job, d.DEAD_ROW_RATIO_SQL, False),
    (d.slowest_queries_job, d.SLOWEST_QUERIES_SQL, True),
    (d.least_used_objects_job, d.LEAST_USED_OBJECTS_SQL, True),
    (d.column_profile_job, d.COLUMN_PROFILE_SQL, False),
    (d.statement_fingerprints_job, d.STATEMENT_FINGERPRINTS_SQL, False),
    (d.statement_slowdowns_job, d.STATEMENT_SLOWDOWNS_SQL, False),
    (d.table_version_growth_job, d.TABLE_VERSION_GROWTH_SQL, False),
    (d.table_health_job, d.TABLE_HEALTH_SQL, True),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[x[0].__name__ for x in CASES])
def test_diagnostic_matches_sql(spark, sf, job, sql, ordered):
    root = data_dir(sf)
    assert_same(job(spark, root), sql, root, ordered=ordered)


def test_size_pretty_follows_the_halving_rule(spark):
    sizes = [0, 10239, 10240, 10485247, 10485248, 1610612736, 20 * 1024**4, 30 * 1024**5, None]
    want = ["0 bytes", "10239 bytes", "10 kB", "10239 kB", "10 MB", "1536 MB", "20 TB", "30720 TB", None]
    df = spark.createDataFrame([(s,) for s in sizes], "b long")
    got = [r[0] for r in df.select(size_pretty("b")).collect()]
    assert got == want


def test_fingerprint_removes_literals_comments_and_formatting(spark):
    rows = [
        ("SELECT * FROM t WHERE id = 42;",),
        ("select *  from T where ID = 7 ;",),
        ("/* app */ SELECT * FROM t WHERE id = 3.5",),
        ("SELECT name FROM t2 WHERE s = 'it''s' AND x IN (1, 2)",),
        ("SELECT '/*', price, '*/' FROM t",),
        ("SELECT /* it's */ a /* isn't */, 'b'/**/ FROM t",),
    ]
    df = spark.createDataFrame(rows, "q string")
    got = [r[0] for r in df.select(statement_fingerprint("q")).collect()]
    assert got == [
        "select * from t where id = ?",
        "select * from t where id = ?",
        "select * from t where id = ?",
        "select name from t2 where s = ? and x in (?, ?)",
        "select ?, price, ? from t",
        "select a , ? from t",
    ]


def test_approx_profile_is_close_to_exact(spark):
    root = data_dir("sf0.01")
    exact = {r["column_name"]: r for r in d.column_profile_job(spark, root).collect()}
    approx = d.approx_column_profile_job(spark, root).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["column_name"]]
        assert (r["rows"], r["nulls"], r["min_value"], r["max_value"]) == (e["rows"], e["nulls"], e["min_value"], e["max_value"])
        if e["distinct_values"] < 20:
            assert r["distinct_estimate"] == e["distinct_values"]
        else:
            assert abs(r["distinct_estimate"] - e["distinct_values"]) <= 0.05 * e["distinct_values"]


def test_dataset_size_from_storage_reads_only_lengths(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(b"x" * 5000)
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "b.bin").write_bytes(b"y" * 6000)
    row = d.dataset_size_from_storage(spark, str(tmp_path)).collect()[0]
    assert row["total_bytes"] == 11000 and row["size_pretty"] == "11 kB"


def test_table_sizes_from_storage(spark, tmp_path):
    wh = tmp_path / "warehouse"
    (wh / "orders" / "version=0001").mkdir(parents=True)
    (wh / "orders" / "version=0001" / "part-0.parquet").write_bytes(b"x" * 20000)
    (wh / "customers").mkdir()
    (wh / "customers" / "a.parquet").write_bytes(b"y" * 300)
    rows = [tuple(r) for r in d.table_sizes_from_storage(spark, str(wh)).collect()]
    assert rows == [("orders", 20000, 1, "20 kB"), ("customers", 300, 1, "300 bytes")]
