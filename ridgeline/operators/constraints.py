"""Source-schema constraints checked in Spark.

Parquet stores no primary keys, unique or not-null constraints, so they are
counted with one aggregation pass per table, and writes that must respect
them are refused when any count is non-zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.schemas import TableSpec


class ConstraintViolation(ValueError):
    """Raised instead of writing a table that breaks its declared constraints."""


def constraint_names(spec: TableSpec) -> list[str]:
    names = [f"{spec.key}_primary_key"]
    names += [f"{c.name}_not_null" for c in spec.columns if c.not_null and c.name != spec.key]
    names += [f"{u}_unique" for u in spec.unique]
    names += [f"{c.name}_length" for c in spec.columns if c.max_length]
    return names


def _checks(spec: TableSpec) -> list[tuple[str, Column]]:
    checks = [(f"{spec.key}_primary_key", F.count(F.lit(1)) - F.count_distinct(spec.key))]
    for c in spec.columns:
        if c.not_null and c.name != spec.key:
            checks.append((f"{c.name}_not_null", F.count(F.lit(1)) - F.count(c.name)))
    for u in spec.unique:
        checks.append((f"{u}_unique", F.count(u) - F.count_distinct(u)))
    for c in spec.columns:
        if c.max_length:
            checks.append((f"{c.name}_length", F.count_if(F.char_length(c.name) > c.max_length)))
    return checks


def constraint_violations(table: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per declared constraint with its violation count (zeros included)."""
    checks = _checks(spec)
    wide = table.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
    pairs = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(checks))
    return wide.selectExpr(f"stack({len(checks)}, {pairs}) AS (constraint_name, violations)").select(
        F.lit(spec.name).alias("table_name"), "constraint_name", F.col("violations").cast("long")
    )


def require_valid(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``table`` unchanged if it breaks no constraint; raise otherwise."""
    bad = constraint_violations(table, spec).filter(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['constraint_name']}={r['violations']}" for r in bad)
        raise ConstraintViolation(f"refusing to write {spec.name}: {detail}")
    return table


def first_breach(spec: TableSpec) -> Column:
    """Per row: the first not-null or length constraint it breaks, else null."""
    expr = None
    for c in spec.columns:
        if c.not_null and c.name != spec.key:
            cond, name = F.col(c.name).isNull(), f"{c.name}_not_null"
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    for c in spec.columns:
        if c.max_length:
            cond, name = F.char_length(c.name) > c.max_length, f"{c.name}_length"
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")
