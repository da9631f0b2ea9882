"""What changed between two versions of a table, cell by cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.plans.audit import APPLY_AUDIT_CHANGES_SQL, apply_audit_changes
from ridgeline.schemas import ORDERS
from ridgeline.sources.exports import Exports


def compare_table_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key and column whose values differ, both given as text.

    Columns are matched by name, and one that only a single version has is null in the
    other. A key that only one version holds gives one row, for the key column itself.
    Versions meet once, in a join by key, and only cells that differ leave it.
    """
    names = [key, *dict.fromkeys(c for c in (*old.columns, *new.columns) if c != key)]

    def cells(table: DataFrame, side: str) -> DataFrame:
        texts = [(F.col(c) if c in table.columns else F.lit(None)).cast("string").alias(c) for c in names]
        return table.select(key, F.struct(*texts).alias(side))

    def cell(name: str):
        return F.struct(
            F.lit(name).alias("column_name"), F.col("old")[name].alias("old_value"), F.col("new")[name].alias("new_value")
        )

    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.filter(F.array(*map(cell, names)), lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    differing = F.when(in_both, changed).otherwise(F.array(cell(key)))
    return cells(old, "old").join(cells(new, "new"), key, "full").select(key, F.inline(differing))


def audit_change_differences(spark: SparkSession, root: str) -> DataFrame:
    """What applying the audit log would change in the orders table."""
    ex = Exports(spark, root)
    return compare_table_versions(ex.orders, apply_audit_changes(ex.orders, ex.audit), ORDERS.key)


COMPARE_TABLE_VERSIONS_SQL = f"""
WITH old AS (SELECT DISTINCT * FROM customer_orders), new AS ({APPLY_AUDIT_CHANGES_SQL})
SELECT order_id, 'order_id' AS column_name, order_id::VARCHAR AS old_value, NULL AS new_value FROM old ANTI JOIN new USING (order_id)
""" + "".join(
    f"UNION ALL SELECT old.order_id, '{c}', old.{c}::VARCHAR, new.{c}::VARCHAR FROM old JOIN new USING (order_id) "
    f"WHERE old.{c} IS DISTINCT FROM new.{c}\n"
    for c in ORDERS.names
)
