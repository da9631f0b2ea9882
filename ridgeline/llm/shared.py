"""Plan pieces that several corpus operators share.

``stored`` cuts lineage with a reliable checkpoint. ``rank_in_groups`` numbers
rows inside groups of any size without a task that holds a whole group.
``join_groups`` joins rows to their group's record when a few groups hold a
large share of all rows. ``slices`` keeps the memory of Python steps low.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.session import checkpoint_root

#: A group above this share of all rows is spread over several tasks.
HOT_SHARE = 1 / 1000

#: What separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Python steps work through their batches in slices of about this many bytes.
_SLICE_BYTES = 2_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stored(df: DataFrame) -> DataFrame:
    """The same rows, read back from the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def slices(batches: Iterator[pa.RecordBatch], size: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``size`` bytes at most."""
    for batch in batches:
        step = max(1, int(len(batch) * size / max(batch.nbytes, 1)))
        for at in range(0, len(batch), step):
            yield batch.slice(at, step)
        release_memory()


def release_memory() -> None:
    """Give back what Arrow keeps for later use. Spark's Python workers live on after
    a task, and would hold it while other steps need the memory."""
    pa.default_memory_pool().release_unused()


def rank_in_groups(df: DataFrame, groups: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's position in its group, from 0 without gaps.

    Rows are range-partitioned by group and order, so a large group spans many
    partitions. A row's position is its index in the partition, less the index
    of the group's first row there, plus the group's rows in earlier
    partitions. The sorted rows are stored first: numbers then stay the same
    when a lost executor makes Spark compute a partition again.
    """
    sorted_rows = stored(
        df.orderBy(*[F.col(g).asc_nulls_last() for g in groups], *order).withColumn("_at", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright("_at", 33))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sorted_rows.groupBy("_part", *groups)
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select(
            F.col("_part").alias("_start_part"),
            *[F.col(g).alias(f"_start_{g}") for g in groups],
            (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        )
    )
    same = F.col("_part") == F.col("_start_part")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_start_{g}"))
    return sorted_rows.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, members: str, spread: str) -> DataFrame:
    """Inner join of ``rows`` to the one record that ``groups`` has per ``key``.

    ``members`` is the column of ``groups`` with the group's row count and
    ``spread`` a column of ``rows`` that differs inside a group. A group with
    more than ``HOT_SHARE`` of all rows is cut into parts of that size, and its
    record repeated once for each part. At most ``1 / HOT_SHARE`` groups can be
    that large, so their list is small enough to broadcast at any scale.
    """
    limit = max(1, int((groups.agg(F.sum(members)).first()[0] or 0) * HOT_SHARE))
    parts = F.ceil(F.col(members) / F.lit(limit)).cast("int")
    large = groups.filter(F.col(members) > limit).select(key, parts.alias("_parts"))
    split = rows.join(F.broadcast(large), key, "left").withColumn(
        "_salt", F.coalesce(F.pmod(F.xxhash64(spread), F.col("_parts")).cast("int"), F.lit(0))
    )
    last = F.when(F.col(members) > limit, parts - 1).otherwise(0)
    repeated = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), last)))
    return split.drop("_parts").join(repeated, [key, "_salt"]).drop("_salt")


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Mark narrow, stored rows for a broadcast join when there are at most ``rows``."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
