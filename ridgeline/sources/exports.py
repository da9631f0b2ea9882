"""Reading the raw exports.

An export folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Every table is read under its declared schema, never an
inferred one, so a file whose columns cannot be read as the declared types
fails the job instead of leaking wrong types into reports.

Repeated records: an export may deliver a record twice. For the keyed tables
the copies share their key and are identical, so one row per key is the same
as one row per distinct (key, columns) projection. ``Exports.records`` takes
that projection first and deduplicates it with ``distinct()``: only the
columns a report needs are shuffled, the dedup is a hash aggregation with a
map-side partial step, and every branch of a report that reads the same
projection shares one exchange (Spark reuses identical sub-plans).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ridgeline.schemas import SPECS, TableSpec


def export_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def export_key(root: str) -> str:
    """A short name for an export folder, to tell apart what jobs keep for each."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def scan_table(spark: SparkSession, path: str, spec: TableSpec, checked: bool = False) -> DataFrame:
    """Read a Parquet table under its declared schema (columns in spec order).
    A file without one of the declared columns fails; it would read as nulls.
    ``checked`` says that this was ruled out before."""
    missing = () if checked else set(spec.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks columns {sorted(missing)}")
    return spark.read.schema(spec.struct).parquet(path).select(*spec.names)


def read_export(spark: SparkSession, root: str, table: str) -> DataFrame:
    return scan_table(spark, export_path(root, table), SPECS[table])


def distinct_records(df: DataFrame, key: str) -> DataFrame:
    """One row per key; copies of a record are identical, so any copy will do."""
    return df.dropDuplicates([key])


class Exports:
    """Lazy access to an export folder: raw tables and their distinct records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._checked: set[str] = set()

    def raw(self, table: str) -> DataFrame:
        rows = scan_table(self.spark, export_path(self.root, table), SPECS[table], table in self._checked)
        self._checked.add(table)
        return rows

    def distinct(self, table: str) -> DataFrame:
        return distinct_records(self.raw(table), SPECS[table].key)

    def records(self, table: str, *cols: str) -> DataFrame:
        """Distinct records of ``table`` restricted to ``cols`` (key always kept)."""
        key = SPECS[table].key
        wanted = [key, *[c for c in cols if c != key]] if cols else SPECS[table].names
        return self.raw(table).select(*wanted).distinct()

    def order_cols(self, *cols: str) -> DataFrame:
        return self.records("customer_orders", *cols)

    def item_cols(self, *cols: str) -> DataFrame:
        return self.records("order_items", *cols)

    @property
    def customers(self) -> DataFrame:
        # Customers and products are promised to hold each key once.
        return self.raw("customers")

    @property
    def products(self) -> DataFrame:
        return self.raw("products")

    @property
    def orders(self) -> DataFrame:
        return self.distinct("customer_orders")

    @property
    def items(self) -> DataFrame:
        return self.distinct("order_items")

    @property
    def audit(self) -> DataFrame:
        return self.distinct("audit_log")

    @property
    def statements(self) -> DataFrame:
        return self.raw("statement_log")

    @property
    def objects(self) -> DataFrame:
        return self.raw("db_objects")

    @property
    def scans(self) -> DataFrame:
        return self.distinct("object_scans")

    @property
    def files(self) -> DataFrame:
        return self.distinct("table_files")
