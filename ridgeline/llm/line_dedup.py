"""Find lines that repeat an earlier line, exactly or with a few edits.

Two lines within k edits share at least one of k + 1 segments of the shorter
one, as k edits cannot touch them all. Every distinct line enters its segments
in an index, and looks up the substrings of its own that could be a segment of
a line up to k characters shorter; only shifts that k edits allow are tried.
Lines that meet in the index are compared by a banded edit distance.

A line is first compared to the earliest line it meets. Only lines that this
does not settle are compared to the others, so many variants of one line cost
one comparison each instead of one for each pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.shared import broadcast_if_small, read_table, stored


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no from 0, line and its hash, without blank lines."""
    return (
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("hash", F.xxhash64("line"))
    )


def segment_keys(line: Column, size: Column, edits: int) -> Column:
    """Hashes under which a line meets every line within ``edits`` edits.

    Segment i of a line with n characters spans i * n / (edits + 1) to
    (i + 1) * n / (edits + 1). A line looks for segment i of a partner ``less``
    characters shorter at the shifts that leave enough edits on both sides.
    """
    keys = []
    for less in range(edits + 1):
        length = size - less
        for i in range(edits + 1):
            start, after = F.floor(length * i / (edits + 1)), F.floor(length * (i + 1) / (edits + 1))
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                part = line.substr((start + shift + 1).cast("int"), (after - start).cast("int"))
                keys.append(F.xxhash64(F.lit(i), length, part))
    return F.array_distinct(F.array(*keys))


def _verified(pairs: DataFrame, first: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Hashes of lines (``hash``) within ``edits`` edits of their ``other`` line.

    Texts are taken from the place where a line first stands, as a common line
    stands in very many."""
    wanted = stored(first.join(pairs.select("hash").union(pairs.select("other")).distinct(), "hash").select("hash", "first.*"))
    texts = stored(
        lines.alias("l").join(
            broadcast_if_small(wanted).alias("w"),
            (F.col("l.hash") == F.col("w.hash")) & (F.col("l.line_no") == F.col("w.line_no"))
            & F.col("l.doc_id").eqNullSafe(F.col("w.doc_id")),
        ).groupBy("l.hash").agg(F.first("line").alias("line"))
    )
    return (
        pairs.join(texts, "hash").join(texts.select(F.col("hash").alias("other"), F.col("line").alias("_line")), "other")
        .filter(F.levenshtein("line", "_line", edits) >= 0).select("hash").distinct()
    )


def repeated_lines(docs: DataFrame, edits: int = 2, least_chars: int = 20) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) that repeat an earlier line.

    Output: doc_id, line_no (from 0). Earlier means a smaller doc_id, null last,
    then a smaller line_no. Lines of ``least_chars`` or more characters repeat a
    line within ``edits`` edits, shorter ones only an equal line. Blank lines
    never count, and null texts have no lines. Rows that repeat a doc_id with
    the same text share their lines' places, so none repeats the other.
    """
    lines = _lines(docs)
    place = F.struct(F.isnull("doc_id").alias("none"), "doc_id", "line_no")
    places = lines.select("doc_id", "line_no", "hash")
    first = stored(places.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")))
    size = F.char_length("line")
    met = (
        lines.select("hash", "line").distinct().filter(size >= least_chars)
        .select("hash", F.explode(segment_keys(F.col("line"), size, edits)).alias("key"))
        .withColumn("lines", F.count(F.lit(1)).over(Window.partitionBy("key")))
        .filter("lines > 1").drop("lines")
    )
    met = stored(met.join(first.drop("times"), "hash"))
    earliest = met.groupBy("key").agg(F.min(F.struct("first", "hash")).alias("best"))
    pairs = stored(
        met.join(earliest, "key").filter(F.col("hash") != F.col("best.hash"))
        .select("hash", F.col("best.hash").alias("other")).distinct()
    )
    settled = stored(_verified(pairs, first, lines, edits))
    open_ = met.join(settled, "hash", "left_anti")
    earlier = met.select("key", F.col("hash").alias("other"), F.col("first").alias("other_first"))
    rest = stored(
        open_.join(earlier, "key").filter("other_first < first").select("hash", "other").distinct().join(pairs, ["hash", "other"], "left_anti")
    )
    near = stored(settled.union(_verified(rest, first, lines, edits)))
    known = stored(
        first.join(near.withColumn("near", F.lit(True)), "hash", "left").filter("times > 1 or near")
        .select("hash", F.when(~F.coalesce("near", F.lit(False)), F.col("first")).alias("stays"))
    )
    return (
        places.join(broadcast_if_small(known), "hash")
        .filter(~place.eqNullSafe(F.col("stays"))).select("doc_id", "line_no")
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with repeated lines removed from the texts; all rows stay."""
    repeats = repeated_lines(docs.select("doc_id", "text"), **options).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set("line_no").alias("_repeats")
    )
    text = F.col("doc.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_repeats", i)), "\n")
    # A row travels as one column, so its columns may have any names.
    joined = docs.select(F.struct("*").alias("doc")).join(repeats, F.col("doc.doc_id").eqNullSafe(F.col("_id")), "left")
    cleaned = F.when(F.col("_repeats").isNull(), text).otherwise(kept)
    return joined.select(F.col("doc").withField("text", cleaned).alias("doc")).select("doc.*")


def corpus_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the numbers of its lines that repeat earlier ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    repeats = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("repeated_lines"))
    sizes = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return sizes.join(repeats, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("repeated_lines", F.array().cast("array<int>")).alias("repeated_lines")
    )
