"""Joining rows to one record per key when single keys hold very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is spread over several tasks.
PART_ROWS = 1_000_000


def join_spread(
    rows: DataFrame, records: DataFrame, key: str, members: str, by: str, part_rows: int = PART_ROWS
) -> DataFrame:
    """Inner join of ``rows`` to the one record that ``records`` has per ``key``.

    ``members`` is the column of ``records`` with the key's row count, and ``by`` a
    column of ``rows`` that differs inside a key. A key with more than ``part_rows``
    rows is dealt to parts of that size, and its record repeated once for each part;
    all other rows are joined as they are. A trillion rows have at most a million
    such keys, so their list, two numbers for each, can be broadcast.
    """
    parts = F.ceil(F.col(members) / F.lit(part_rows)).cast("int")
    large = records.filter(F.col(members) > part_rows).select(key, parts.alias("_parts"))
    dealt = rows.join(F.broadcast(large), key, "left").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64(by), F.col("_parts")).cast("int"), F.lit(0))
    )
    repeated = records.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return dealt.drop("_parts").join(repeated, [key, "_part"]).drop("_part")
