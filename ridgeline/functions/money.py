"""Money arithmetic kept exact.

Amounts stay ``decimal`` through every sum. Means are the exact decimal sum,
cast to double, divided by the count of values; Spark's decimal ``avg`` rounds
to six places first, which makes it differ from a double mean in the last
digits. Rounding of decimals in Spark is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column as ``decimal(20,2)``; null when no values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("decimal(20,2)")


def exact_mean(col: Column | str) -> Column:
    """Mean of non-null values: exact sum as double over the count of values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("double") / F.count(c)


def net_amount(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity × unit_price × (1 − discount/100), exact in decimal."""
    return quantity.cast("decimal(10,0)") * unit_price * (F.lit(1).cast("decimal(3,0)") - discount / F.lit(100).cast("decimal(3,0)"))


def round_cents(col: Column, precision: int = 20) -> Column:
    """Round once to 2 places, halves away from zero."""
    return F.round(col, 2).cast(f"decimal({precision},2)")
