"""Mix the sources of a corpus to target weights by systematic sampling.

Every source gets a target number of words. Its documents then have the same
expected number of copies, target over source size. The expected copies are
summed up along the source's documents, one random offset is added, and a
document is emitted once for each whole number that its share of the sum
crosses. Documents are ordered by size, so that every size is drawn at the same
rate and the words taken stay within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.shared import WORD, rank_in_groups, read_table, stored

#: Expected copies are summed in fixed point: exact, and the same on every run.
_BITS = 24


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_repeat: float = 2.0
) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size).

    Sources in order of their name, null last, take the ``weights`` in turn,
    over and over, and divide ``share`` times all words by them. No target
    exceeds ``max_repeat`` times its source; what is cut off goes to the other
    sources by weight. So a target is the smaller of the cap and the source's
    weight times one common level. Going through the sources by cap per weight,
    the level that the rest would get rises while caps bind and falls after, so
    the largest of these is the common one. The windows without a partition
    hold one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier, whole = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    later = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    return (
        sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("_level", left / F.sum("_weight").over(later))
        .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(whole)))
        .drop("_weight", "_cap", "_level")
    )


def plan_mix(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, source and text. Output: doc_id, source, fingerprint
    (of the text), repeats, size (words), source_size, target, copies, with one
    row per distinct document. Rows that repeat a doc_id with the same source
    and text count as one document with ``repeats`` rows, each taken equally
    often. A null text has no words; a null source is a source of its own.
    ``targets`` goes to ``source_targets``.
    """
    units = stored(
        docs.select(
            "doc_id", "source", F.xxhash64("text").alias("fingerprint"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
        .groupBy("doc_id", "source", "fingerprint")
        .agg(F.first("size").alias("size"), F.count(F.lit(1)).alias("repeats"))
    )
    sources = source_targets(
        units.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("source_size")), **targets
    ).withColumnRenamed("source", "_source")
    ranked = rank_in_groups(
        units, ["source"], [F.col("size"), F.xxhash64(F.lit(seed), "doc_id", "fingerprint"), F.col("doc_id")], "_rank"
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    step = F.floor(rate * F.lit(1 << _BITS))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << _BITS))
    crossed = F.shiftright((F.col("_rank") + 1) * step + offset, _BITS) - F.shiftright(F.col("_rank") * step + offset, _BITS)
    return (
        ranked.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", crossed)
        .drop("_rank", "_source")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each repeated as often as the mix
    takes it and left out when it takes none. Columns stay as they are."""
    taken = plan_mix(docs, **options).filter("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("fingerprint").alias("_print"),
        F.col("copies").cast("int").alias("_copies"),
    )
    same = (
        F.xxhash64("doc.text") == F.col("_print")
    ) & F.col("doc.doc_id").eqNullSafe(F.col("_id")) & F.col("doc.source").eqNullSafe(F.col("_source"))
    # A row travels as one column, so its columns may have any names.
    return (
        docs.select(F.struct("*").alias("doc")).join(taken, same)
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("doc.*")
    )


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document of the corpus."""
    plan = plan_mix(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    each = F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))
    return plan.withColumn("_each", each).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
