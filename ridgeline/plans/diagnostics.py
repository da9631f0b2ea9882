"""Storage and workload health reports.

A database server reads these from its own counters. Here they run over
plain tables a data team already has: a storage listing (``table_files``),
the catalogue of storage objects and their scans, the statement log and the
audit log of row changes. Every report is one or two aggregations; none
collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from ridgeline.functions.dates import cutoff
from ridgeline.functions.text import normalized, size_pretty, statement_fingerprint
from ridgeline.plans.common import DEFAULT_AS_OF
from ridgeline.sources.exports import Exports

TABLE_PREFIX = r"^warehouse/([^/]+)/"
DATA_FILE = r"^warehouse/([^/]+)/version=([0-9]+)/([^/]+)\.parquet$"

# ------------------------------------------------------------------ dataset_size


def dataset_size(files: DataFrame) -> DataFrame:
    """Total bytes of every listed file, markers and side files included."""
    total = files.agg(F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes"))
    return total.select("total_bytes", size_pretty("total_bytes").alias("size_pretty"))


def dataset_size_job(spark: SparkSession, root: str) -> DataFrame:
    return dataset_size(Exports(spark, root).files)


def dataset_size_from_storage(spark: SparkSession, path: str) -> DataFrame:
    """The same measure over a live folder, from file lengths alone (no content is read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return dataset_size(files.select(F.col("length").alias("size_bytes")))


DATASET_SIZE_SQL = """
WITH f AS (SELECT DISTINCT * FROM table_files),
t AS (SELECT coalesce(sum(size_bytes), 0)::BIGINT AS b FROM f)
SELECT b AS total_bytes, CASE WHEN b < 10240 THEN b || ' bytes'
  WHEN b // 512 < 20479 THEN ((b // 512 + 1) // 2) || ' kB'
  WHEN b // 524288 < 20479 THEN ((b // 524288 + 1) // 2) || ' MB'
  WHEN b // 536870912 < 20479 THEN ((b // 536870912 + 1) // 2) || ' GB'
  ELSE ((b // 549755813888 + 1) // 2) || ' TB' END AS size_pretty FROM t
"""

# ------------------------------------------------------------------- table_sizes


def table_sizes(files: DataFrame) -> DataFrame:
    """Bytes and files per table folder (``warehouse/<table>/``), largest first."""
    return (
        files.filter(F.col("file_path").rlike(TABLE_PREFIX))
        .groupBy(F.regexp_extract("file_path", TABLE_PREFIX, 1).alias("table_name"))
        .agg(F.sum("size_bytes").cast("long").alias("total_bytes"), F.count(F.lit(1)).alias("file_count"))
        .select("table_name", "total_bytes", "file_count", size_pretty("total_bytes").alias("size_pretty"))
        .orderBy(F.col("total_bytes").desc(), F.col("table_name"))
    )


def table_sizes_from_storage(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and files per table folder of a live warehouse root, from file
    lengths alone; paths are made relative to the root's parent, so they read
    ``warehouse/<table>/...`` for a root named ``warehouse``."""
    base = root.rstrip("/")
    parent = base.rsplit("/", 1)[0] if "/" in base else ""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    rel = F.regexp_replace(F.regexp_replace("path", r"^file:", ""), "^" + parent.replace(".", r"\.") + "/", "")
    return table_sizes(files.select(rel.alias("file_path"), F.col("length").alias("size_bytes")))


def table_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return table_sizes(Exports(spark, root).files)


_PRETTY_SQL = """CASE WHEN {b} < 10240 THEN {b} || ' bytes'
  WHEN {b} // 512 < 20479 THEN (({b} // 512 + 1) // 2) || ' kB'
  WHEN {b} // 524288 < 20479 THEN (({b} // 524288 + 1) // 2) || ' MB'
  WHEN {b} // 536870912 < 20479 THEN (({b} // 536870912 + 1) // 2) || ' GB'
  ELSE (({b} // 549755813888 + 1) // 2) || ' TB' END"""

TABLE_SIZES_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM table_files WHERE regexp_matches(file_path, '^warehouse/[^/]+/')),
t AS (SELECT regexp_extract(file_path, '^warehouse/([^/]+)/', 1) AS table_name,
        sum(size_bytes)::BIGINT AS total_bytes, count(*)::BIGINT AS file_count FROM f GROUP BY 1)
SELECT table_name, total_bytes, file_count, {_PRETTY_SQL.format(b='total_bytes')} AS size_pretty
FROM t ORDER BY total_bytes DESC, table_name
"""

# ---------------------------------------------------------------- dead_row_ratio

HEALTH_TABLES = (("customers", "customer_id"), ("products", "product_id"), ("customer_orders", "order_id"))


def dead_row_ratio(tables: dict[str, DataFrame], audit: DataFrame) -> DataFrame:
    """Live rows, dead row versions (logged updates and deletes) and their ratio."""
    dead = (
        audit.filter(F.upper(F.trim("operation")).isin("UPDATE", "DELETE"))
        .groupBy(normalized("table_name").alias("table_name"))
        .agg(F.count_distinct("audit_id").alias("dead_rows"))
    )
    live = None
    for name, key in HEALTH_TABLES:
        one = tables[name].agg(F.count_distinct(key).alias("live_rows")).select(
            F.lit(name).alias("table_name"), "live_rows"
        )
        live = one if live is None else live.unionByName(one)
    pct = F.when(
        F.col("live_rows") > 0,
        F.round(F.lit(100).cast("decimal(5,0)") * F.col("dead_rows").cast("decimal(20,0)") / F.col("live_rows").cast("decimal(20,0)"), 2),
    ).otherwise(F.lit(0))
    return live.join(dead, "table_name", "left").select(
        "table_name",
        F.col("live_rows").cast("long"),
        F.coalesce("dead_rows", F.lit(0)).cast("long").alias("dead_rows"),
        pct.cast("decimal(20,2)").alias("dead_percentage"),
    )


def dead_row_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    tables = {name: ex.raw(name) for name, _ in HEALTH_TABLES}
    return dead_row_ratio(tables, ex.raw("audit_log"))


_DEAD_SQL = """
l AS (SELECT 'customers' AS table_name, count(DISTINCT customer_id) AS live FROM customers
      UNION ALL SELECT 'products', count(DISTINCT product_id) FROM products
      UNION ALL SELECT 'customer_orders', count(DISTINCT order_id) FROM customer_orders),
d AS (SELECT lower(trim(table_name)) AS table_name, count(DISTINCT audit_id) AS dead FROM audit_log
      WHERE upper(trim(operation)) IN ('UPDATE', 'DELETE') GROUP BY 1),
r AS (SELECT l.table_name, l.live::BIGINT AS live_rows, coalesce(d.dead, 0)::BIGINT AS dead_rows,
        (CASE WHEN l.live > 0 THEN round(100 * coalesce(d.dead, 0)::DECIMAL(20,0) / l.live::DECIMAL(20,0), 2)
         ELSE 0 END)::DECIMAL(20,2) AS dead_percentage
      FROM l LEFT JOIN d ON l.table_name = d.table_name)
"""

DEAD_ROW_RATIO_SQL = "WITH " + _DEAD_SQL + "SELECT * FROM r"

# --------------------------------------------------------------- slowest_queries


def slowest_queries(statements: DataFrame, exclude: str = "%pg_stat%", k: int = 5) -> DataFrame:
    """The ``k`` statements with the highest mean time, with a 60-character preview."""
    per = (
        statements.filter(F.col("query").isNotNull() & ~F.col("query").like(exclude))
        .groupBy("query")
        .agg(F.count(F.lit(1)).alias("calls"), F.avg("exec_ms").alias("_mean"), F.sum("exec_ms").alias("_total"))
    )
    return (
        per.orderBy(F.col("_mean").desc_nulls_last(), F.col("query"))
        .limit(k)
        .select(
            F.substring("query", 1, 60).alias("query_preview"),
            "calls",
            F.round("_mean", 2).alias("avg_ms"),
            F.round("_total", 2).alias("total_ms"),
        )
    )


def slowest_queries_job(spark: SparkSession, root: str, exclude: str = "%pg_stat%", k: int = 5) -> DataFrame:
    return slowest_queries(Exports(spark, root).statements, exclude, k)


SLOWEST_QUERIES_SQL = """
WITH s AS (SELECT query, count(*)::BIGINT AS calls, avg(exec_ms) AS m, sum(exec_ms) AS t FROM statement_log
           WHERE query IS NOT NULL AND query NOT LIKE '%pg_stat%' GROUP BY query)
SELECT substr(query, 1, 60) AS query_preview, calls, round(m, 2) AS avg_ms, round(t, 2) AS total_ms
FROM s ORDER BY m DESC NULLS LAST, query LIMIT 5
"""

# ------------------------------------------------------------ least_used_objects


def least_used_objects(objects: DataFrame, scans: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` least-scanned catalogued objects, never-scanned ones included."""
    counts = (
        scans.filter(F.col("object_name").isNotNull())
        .groupBy("table_name", "object_name")
        .agg(F.count_distinct("scan_id").alias("scans"))
    )
    return (
        objects.join(counts, ["table_name", "object_name"], "left")
        .withColumn("scans", F.coalesce("scans", F.lit(0)).cast("long"))
        .orderBy(F.col("scans"), F.col("table_name"), F.col("object_name"))
        .limit(k)
        .select("table_name", "object_name", "object_kind", "scans", size_pretty("size_bytes").alias("object_size"))
    )


def least_used_objects_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    ex = Exports(spark, root)
    return least_used_objects(ex.objects, ex.scans, k)


LEAST_USED_OBJECTS_SQL = f"""
WITH c AS (SELECT table_name, object_name, count(DISTINCT scan_id) AS n FROM object_scans
           WHERE object_name IS NOT NULL GROUP BY 1, 2)
SELECT o.table_name, o.object_name, o.object_kind, coalesce(c.n, 0)::BIGINT AS scans,
  {_PRETTY_SQL.format(b='o.size_bytes')} AS object_size
FROM db_objects o LEFT JOIN c ON o.table_name = c.table_name AND o.object_name = c.object_name
ORDER BY scans, o.table_name, o.object_name LIMIT 10
"""

# ---------------------------------------------------------------- column_profile


def _stack(wide: DataFrame, cols: list[str], fields: list[str], keep: list[str] = ()) -> DataFrame:
    """Turn one wide row of per-column measures into one row per column."""
    pairs = ", ".join(f"'{c}', " + ", ".join(f"`{c}__{f}`" for f in fields) for c in cols)
    return wide.selectExpr(*keep, f"stack({len(cols)}, {pairs}) AS (column_name, {', '.join(fields)})")


def _profile(df: DataFrame, distinct: DataFrame) -> DataFrame:
    """Counts, min and max in one typed aggregate, joined to ``distinct``, which
    holds the distinct values of every column (column_name, d)."""
    cols = df.columns
    typed = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            x
            for c in cols
            for x in (F.count(c).alias(f"{c}__n"), F.min(c).cast("string").alias(f"{c}__mn"), F.max(c).cast("string").alias(f"{c}__mx"))
        ],
    )
    # Both sides hold one row per column of the table.
    measures = _stack(typed, cols, ["n", "mn", "mx"], ["_rows"]).join(distinct, "column_name")
    return measures.select(
        "column_name",
        F.col("_rows").cast("long").alias("rows"),
        (F.col("_rows") - F.col("n")).cast("long").alias("nulls"),
        F.col("d").cast("long").alias("_d"),
        F.col("mn").alias("min_value"),
        F.col("mx").alias("max_value"),
    )


def column_profile(table: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct values, minimum and maximum of every column.

    Each column's distinct values are counted by an aggregate of its own, whose
    scan reads that column alone. Counting them all in one aggregate would
    repeat every row once per column.
    """
    counts = [table.agg(F.lit(c).alias("column_name"), F.count_distinct(c).alias("d")) for c in table.columns]
    return _profile(table, reduce(DataFrame.unionByName, counts)).withColumnRenamed("_d", "distinct_values").select(
        "column_name", "rows", "nulls", "distinct_values", "min_value", "max_value"
    )


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(Exports(spark, root).raw("customer_orders"))


def sketch_distinct(col: Column, dtype: T.DataType, lg_k: int = 14) -> Column:
    """Distinct non-null values estimated with a DataSketches HLL sketch.

    With ``lg_k = 14`` the relative standard error is about 0.8%; small sets are
    kept as exact coupon lists, so small counts come out exact. Types the
    sketch does not take are hashed through their text form, which is
    one-to-one for numbers with a fixed scale and for timestamps.
    """
    if not isinstance(dtype, (T.LongType, T.IntegerType, T.StringType, T.BinaryType)):
        col = col.cast("string")
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0))


def approx_column_profile(table: DataFrame, lg_k: int = 14) -> DataFrame:
    """As ``column_profile`` but with distinct values estimated by HLL sketches."""
    types = {f.name: f.dataType for f in table.schema.fields}
    sketches = table.agg(*[sketch_distinct(F.col(c), types[c], lg_k).alias(f"{c}__d") for c in table.columns])
    return _profile(table, _stack(sketches, table.columns, ["d"])).withColumnRenamed(
        "_d", "distinct_estimate"
    ).select("column_name", "rows", "nulls", "distinct_estimate", "min_value", "max_value")


def approx_column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_column_profile(Exports(spark, root).raw("customer_orders"))


def _profile_sql(distinct: str) -> str:
    cols = [
        "order_id", "customer_id", "order_date", "status", "total_amount", "shipping_address",
        "billing_address", "payment_method", "shipping_method", "notes", "created_at", "updated_at",
    ]
    parts = [
        f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, (count(*) - count({c}))::BIGINT AS nulls, "
        f"count(DISTINCT {c})::BIGINT AS {distinct}, min({c})::VARCHAR AS min_value, max({c})::VARCHAR AS max_value "
        f"FROM customer_orders"
        for c in cols
    ]
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile_sql("distinct_values")

# -------------------------------------------------------- statement_fingerprints


def statement_fingerprints(statements: DataFrame) -> DataFrame:
    """Statements grouped by normalized shape (literals and formatting removed)."""
    return (
        statements.filter(F.col("query").isNotNull())
        .withColumn("fingerprint", statement_fingerprint("query"))
        .groupBy("fingerprint")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct("query").alias("distinct_texts"),
            F.sum("exec_ms").alias("total_ms"),
            F.avg("exec_ms").alias("mean_ms"),
            F.max("exec_ms").alias("max_ms"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )


def statement_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    return statement_fingerprints(Exports(spark, root).statements)


FINGERPRINT_SQL = r"""regexp_replace(trim(regexp_replace(lower(regexp_replace(regexp_replace(
  regexp_replace(' ' || query, '/\*(.|\n)*?\*/', ' ', 'g'), '''([^'']|'''')*''', '?', 'g'),
  '([^A-Za-z0-9_])[0-9]+(\.[0-9]+)?', '\1?', 'g')), '\s+', ' ', 'g')), '\s*;$', '')"""

STATEMENT_FINGERPRINTS_SQL = f"""
SELECT {FINGERPRINT_SQL} AS fingerprint, count(*)::BIGINT AS calls, count(DISTINCT query)::BIGINT AS distinct_texts,
  sum(exec_ms) AS total_ms, avg(exec_ms) AS mean_ms, max(exec_ms) AS max_ms,
  min(started_at) AS first_seen, max(started_at) AS last_seen
FROM statement_log WHERE query IS NOT NULL GROUP BY 1
"""

# ----------------------------------------------------------- statement_slowdowns


def statement_slowdowns(statements: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Mean time of each statement shape in the last ``days`` days before
    ``as_of`` against all time before, and what the difference costs."""
    recent = F.col("started_at") >= cutoff(as_of, days)
    return (
        statements.filter(F.col("query").isNotNull() & F.col("exec_ms").isNotNull() & (F.col("started_at") < cutoff(as_of, 0)))
        .groupBy(statement_fingerprint("query").alias("fingerprint"))
        .agg(
            F.count_if(recent).alias("recent_calls"),
            F.count_if(~recent).alias("earlier_calls"),
            F.avg(F.when(recent, F.col("exec_ms"))).alias("recent_mean_ms"),
            F.avg(F.when(~recent, F.col("exec_ms"))).alias("earlier_mean_ms"),
        )
        .filter((F.col("recent_calls") > 0) & (F.col("earlier_calls") > 0))
        .withColumn("slowdown", F.try_divide("recent_mean_ms", "earlier_mean_ms"))
        .withColumn("extra_ms", F.col("recent_calls") * (F.col("recent_mean_ms") - F.col("earlier_mean_ms")))
    )


def statement_slowdowns_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return statement_slowdowns(Exports(spark, root).statements, as_of, days)


STATEMENT_SLOWDOWNS_SQL = f"""
WITH s AS (SELECT {FINGERPRINT_SQL} AS fingerprint, exec_ms, started_at >= TIMESTAMP '2026-12-25' AS recent
           FROM statement_log WHERE query IS NOT NULL AND exec_ms IS NOT NULL AND started_at < TIMESTAMP '2027-01-01'),
m AS (SELECT fingerprint, (count(*) FILTER (WHERE recent))::BIGINT AS recent_calls,
        (count(*) FILTER (WHERE NOT recent))::BIGINT AS earlier_calls,
        avg(exec_ms) FILTER (WHERE recent) AS recent_mean_ms, avg(exec_ms) FILTER (WHERE NOT recent) AS earlier_mean_ms
      FROM s GROUP BY 1)
SELECT *, recent_mean_ms / nullif(earlier_mean_ms, 0) AS slowdown,
  recent_calls * (recent_mean_ms - earlier_mean_ms) AS extra_ms
FROM m WHERE recent_calls > 0 AND earlier_calls > 0
"""

# --------------------------------------------------------- table_version_growth


def table_version_growth(files: DataFrame) -> DataFrame:
    """Data files and bytes per table version, with the change from the previous version."""
    data = files.filter(F.col("file_path").rlike(DATA_FILE)).withColumn(
        "_name", F.regexp_extract("file_path", DATA_FILE, 3)
    ).filter(~F.col("_name").startswith(".") & ~F.col("_name").startswith("_"))
    per = data.groupBy(
        F.regexp_extract("file_path", DATA_FILE, 1).alias("table_name"),
        F.regexp_extract("file_path", DATA_FILE, 2).cast("int").alias("version"),
    ).agg(F.count(F.lit(1)).alias("data_files"), F.sum("size_bytes").cast("long").alias("data_bytes"))
    # One row per table version: the per-table window is small.
    prev = F.lag("data_bytes").over(Window.partitionBy("table_name").orderBy("version"))
    return per.withColumn("bytes_change", F.col("data_bytes") - prev)


def table_version_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return table_version_growth(Exports(spark, root).files)


TABLE_VERSION_GROWTH_SQL = r"""
WITH f AS (SELECT DISTINCT * FROM table_files
           WHERE regexp_matches(file_path, '^warehouse/[^/]+/version=[0-9]+/[^/]+\.parquet$')
             AND NOT regexp_matches(file_path, '/[._][^/]*$')),
p AS (SELECT regexp_extract(file_path, '^warehouse/([^/]+)/', 1) AS table_name,
        regexp_extract(file_path, 'version=([0-9]+)/', 1)::INTEGER AS version,
        count(*)::BIGINT AS data_files, sum(size_bytes)::BIGINT AS data_bytes FROM f GROUP BY 1, 2)
SELECT table_name, version, data_files, data_bytes,
  data_bytes - lag(data_bytes) OVER (PARTITION BY table_name ORDER BY version) AS bytes_change FROM p
"""

# ------------------------------------------------------------------ table_health


def table_health(files: DataFrame, tables: dict[str, DataFrame], audit: DataFrame) -> DataFrame:
    """Per retail table: storage bytes, live rows and dead row versions, largest first."""
    sizes = table_sizes(files).select("table_name", "total_bytes")
    return (
        dead_row_ratio(tables, audit)
        .join(sizes, "table_name", "left")
        .withColumn("total_bytes", F.coalesce("total_bytes", F.lit(0)).cast("long"))
        .select(
            "table_name",
            "total_bytes",
            size_pretty("total_bytes").alias("size_pretty"),
            "live_rows",
            "dead_rows",
            "dead_percentage",
        )
        .orderBy(F.col("total_bytes").desc(), F.col("table_name"))
    )


def table_health_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    tables = {name: ex.raw(name) for name, _ in HEALTH_TABLES}
    return table_health(ex.files, tables, ex.raw("audit_log"))


TABLE_HEALTH_SQL = (
    "WITH "
    + _DEAD_SQL
    + f""",
f AS (SELECT DISTINCT * FROM table_files WHERE regexp_matches(file_path, '^warehouse/[^/]+/')),
s AS (SELECT regexp_extract(file_path, '^warehouse/([^/]+)/', 1) AS table_name, sum(size_bytes) AS b FROM f GROUP BY 1),
h AS (SELECT r.table_name, coalesce(s.b, 0)::BIGINT AS total_bytes, r.live_rows, r.dead_rows, r.dead_percentage
      FROM r LEFT JOIN s ON r.table_name = s.table_name)
SELECT table_name, total_bytes, {_PRETTY_SQL.format(b='total_bytes')} AS size_pretty, live_rows, dead_rows,
  dead_percentage FROM h ORDER BY total_bytes DESC, table_name
"""
)
