"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, with one row for
every distinct text seen so far. New documents are reduced to one candidate for
each digest, digests already in the index are removed with an anti-join that
reads the index bucket by bucket without moving it, and the rest is appended.

Texts are equal when they are identical without blanks, tabs and line breaks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.shared import BLANKS, join_groups, read_table, stored


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space; a null text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "").cast("binary"), 256)


def open_index(spark: SparkSession, table: str, buckets: int | None = None, path: str | None = None) -> str:
    """Make the index table known to the session, creating it when absent.

    Give ``path`` (with the same ``buckets`` each time) to keep an index that
    later sessions open again. ``buckets`` defaults to the session's shuffle
    partitions, so that an append writes one file for each bucket.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    where = f"LOCATION '{path}'" if path else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT, group_size BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS {where}"
    )
    return table


def add_documents(docs: DataFrame, table: str) -> DataFrame:
    """Enter ``docs`` (doc_id, text) in the index and tell which rows stay.

    Output, one row for each row of ``docs``: doc_id, text_sha256, keep_id,
    group_size, kept. Of equal texts in ``docs`` the one with the most
    characters stays, then the one with the smallest doc_id; a null doc_id
    comes last. A text that an earlier call entered keeps that call's document.
    group_size counts the rows with the text in the call that entered it.
    """
    spark = docs.sparkSession
    marks = stored(
        docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("chars"), text_digest(F.col("text")).alias("digest"))
    )
    best = F.min(F.struct(-F.col("chars"), F.isnull("doc_id"), F.col("doc_id").alias("doc_id")))
    groups = marks.groupBy("digest").agg(best["doc_id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    new = stored(groups.join(spark.table(table), "digest", "left_anti"))
    new.repartition("digest").write.insertInto(table)
    known = spark.table(table)
    return join_groups(marks, known, "digest", "group_size", "doc_id").select(
        "doc_id", F.col("digest").alias("text_sha256"), "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )


def drop_copies(docs: DataFrame, table: str) -> DataFrame:
    """Rows of ``docs`` that stay after ``add_documents``, with all columns. A
    row delivered twice, with the same doc_id and text, stays once."""
    kept = add_documents(docs.select("doc_id", "text"), table).filter("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest")
    ).distinct()
    # A row travels as one column, so its columns may have any names.
    marked = docs.select(F.struct("*").alias("doc"), "doc_id", text_digest(F.col("text")).alias("text_digest"))
    same = (F.col("text_digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return marked.join(kept, same).dropDuplicates(["doc_id", "text_digest"]).select("doc.*")


def corpus_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stands for its text, from a new index."""
    table = open_index(spark, f"digest_index_{uuid.uuid4().hex}")
    return add_documents(read_table(spark, root, "documents").select("doc_id", "text"), table)
