"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their sets of shingles have a Jaccard similarity of at
least the threshold. With all sets sorted in one global order, such documents
share a shingle in their prefixes, the first ``size - threshold * size + 1``
shingles. Frequent shingles come last in that order, so that a passage found in
many documents hardly brings any together.

Documents with the same prefix and size form one group, and only groups meet in
the join. A pair goes on only if enough shingles follow the shared one in both
sets to reach the threshold. Each group is first compared to the smallest one it
meets for a shingle. This joins most near copies, however many there are. What is
left, pairs of groups not yet connected, is expanded to members.

Texts are compared in full, but only where a short record of both sets allows a
link: it tells for each bucket of shingles, two to four for every shingle,
whether the number in it is odd. Sets whose records differ in h buckets differ in
at least h shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ridgeline.llm.graph import components
from ridgeline.llm.shared import broadcast_if_small, join_groups, read_table, release_memory, slices, stored

#: Shingles are counted in so many slots, a block of them in one place.
_SLOTS = 1 << 24
_BLOCK = 1 << 14

#: Random numbers for the bytes of a word, 0 for white space.
_BYTES = np.random.default_rng(8).integers(0, 1 << 64, 256, np.uint64)
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
#: A byte counts by its place: times this base to the power of the place.
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, from 0 on."""
    up, down = np.full(length, _BASE, np.uint64), np.full(length, _UNBASE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_BASE)
    return hashes ^ (hashes >> np.uint64(32))


def _word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process. A-Z count as lower case.

    One running sum over the text gives every word's hash as a difference,
    divided by the power at which the word begins.
    """
    values = _BYTES[np.frombuffer(b" %b " % text.encode("utf-8", "surrogatepass").lower(), np.uint8)]
    edges = np.flatnonzero(np.diff(values != 0))
    # Table sizes are powers of two, so texts of like length share one.
    up, down = _powers(max(1 << 16, 1 << len(values).bit_length()))
    sums = np.cumsum(values * up[: len(values)], dtype=np.uint64)[edges]
    return _mixed((sums[1::2] - sums[::2]) * down[edges[::2]])


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles of a text.

    A shorter text is one shingle, one without words none.
    """
    hashes = _word_hashes(text or "")
    if not len(hashes):
        return np.empty(0, np.int64)
    width = min(width, len(hashes))
    found = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        found *= np.uint64(_UNBASE)
        found += hashes[i : len(hashes) - width + 1 + i]
    found = np.sort(_mixed(found).view(np.int64))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def _commonness(docs: DataFrame, width: int) -> np.ndarray:
    """For each slot of shingles, how far it lies above the usual number of documents.

    A passage that documents share lifts its slots above the others at any number
    of documents. Slots only order the shingles and never decide a link.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(shingles(t.as_py(), width) & (_SLOTS - 1)).astype(np.int32) for t in batch.column(0)]
            slots = np.sort(np.concatenate([*sets, np.empty(0, np.int32)]))
            parts = np.split((slots % _BLOCK).astype("<u2"), np.searchsorted(slots, np.arange(_BLOCK, _SLOTS, _BLOCK)))
            blocks = [i for i, part in enumerate(parts) if len(part)]
            # All high bytes come before all low ones, as the sorted high ones compress well.
            found = [parts[i].view(np.uint8).reshape(-1, 2).T[::-1].tobytes() for i in blocks]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(found, pa.binary())], ["block", "places"])
            release_memory()

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((b.as_py(), found.as_py()) for batch in batches for b, found in zip(*batch.columns, strict=True))
        for block, same in groupby(rows, lambda row: row[0]):
            times = np.zeros(_BLOCK, np.int64)
            for _, found in same:
                high, low = np.frombuffer(found, np.uint8).reshape(2, -1).astype(np.int32)
                times += np.bincount(high * 256 + low, minlength=_BLOCK)
            above = np.maximum(times - times.mean(), 0) / np.sqrt(times.mean() + 1)
            level = np.minimum(12 * np.log2(1 + above), 255).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"block": [block], "level": [level.tobytes()]})

    rows = (
        docs.select("text").mapInArrow(places, "block long, places binary").repartition("block").sortWithinPartitions("block")
        .mapInArrow(levels, "block long, level binary").toArrow()
    )
    found = np.zeros((_SLOTS // _BLOCK, _BLOCK), np.uint8)
    for block, level in zip(rows.column("block").to_pylist(), rows.column("level"), strict=True):
        found[block] = np.frombuffer(level.as_buffer(), np.uint8)
    return found.reshape(-1)


def _enough(common: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with ``sizes`` shingles in total and ``common`` ones in both link."""
    return common * (100 + percent) >= sizes * percent


def _parity(found: np.ndarray) -> np.ndarray:
    """One bit for each bucket of shingles: whether it holds an odd number."""
    buckets = max(64, 1 << (2 * len(found)).bit_length())
    return np.packbits((np.bincount(found & (buckets - 1), minlength=buckets) & 1).astype(bool)).view(np.int64)


def _folded(parity: Column, other: Column) -> Column:
    """A record with twice the buckets of ``other`` brought to the same buckets."""
    half = F.size(other)
    halves = F.zip_with(F.slice(parity, 1, half), F.slice(parity, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(parity) > half, halves).otherwise(parity)


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose parities leave room for a link. Their
    sizes must be near enough for one, so that one folding makes records alike."""
    first, second = (
        classes.select(F.col("class_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab"
    )
    one, two = F.col("parity_a"), F.col("parity_b")
    bits = F.zip_with(_folded(one, two), _folded(two, one), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    sizes = F.col("n_a") + F.col("n_b")
    common = (sizes - F.aggregate(bits, F.lit(0), lambda total, x: total + x)) / 2
    return stored(pairs.join(first, "a").join(second, "b").filter(_enough(common, sizes, percent)).select("a", "b"))


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose texts are similar enough."""
    wanted = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted, 500_000), "doc_id")
    firsts = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    seconds = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, np.empty(0, np.int64)
        for batch in slices(batches):
            linked = []
            for a, text_a, text_b in zip(batch.column(0), batch.column(2), batch.column(3), strict=True):
                if a != last:
                    last, last_set = a, shingles(text_a.as_py(), width)
                other = shingles(text_b.as_py(), width)
                both = len(np.intersect1d(last_set, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(last_set) + len(other) - both))
            yield batch.select([0, 1]).filter(pc.equal(pa.array(linked, pa.bool_()), True))

    return stored(
        pairs.join(seconds, "b").join(firsts, "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of near-duplicate documents among ``docs`` (doc_id, text).

    Output, one row for each row of ``docs`` with a doc_id: doc_id, n_shingles,
    component_id, the smallest doc_id reachable by links. A link needs
    ``100 * intersection >= percent * union``. Null texts and those without
    words have no shingles and link with nothing. Rows that repeat a doc_id
    must repeat its text too; rows without doc_id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    common = _commonness(docs, width)
    release_memory()

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = shingles(text.as_py(), width)
                length = len(found) - (percent * len(found) + 99) // 100 + 1 if len(found) else 0
                prefix = found[np.lexsort((found, common[found & (_SLOTS - 1)]))][:length]
                rows.append((doc_id, len(found), _digest(found), _digest(prefix), prefix, _parity(found)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2, strict=True)],
                ["doc_id", "n_shingles", "whole", "prefix_hash", "prefix", "parity"],
            )

    kinds = "doc_id long, n_shingles long, whole long, prefix_hash long, prefix array<long>, parity array<long>"
    sets = stored(docs.mapInArrow(prefixes, kinds))
    # Equal sets are one class and equal prefixes of one size one group, each known by its smallest doc_id.
    narrow = sets.drop("prefix", "parity")
    classes = stored(
        sets.filter("n_shingles > 0").groupBy("n_shingles", "prefix_hash", "whole")
        .agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("members"), F.first("parity").alias("parity"))
    )
    groups = stored(classes.groupBy("n_shingles", "prefix_hash").agg(F.min("class_id").alias("group_id")))
    grouped = stored(classes.join(groups, ["n_shingles", "prefix_hash"]).select("class_id", "group_id", "n_shingles"))

    leads = groups.select(F.col("group_id").alias("doc_id"))
    postings = (
        sets.select("doc_id", "n_shingles", "prefix").join(broadcast_if_small(leads, 500_000), "doc_id")
        .select(F.posexplode("prefix").alias("at", "shingle"), F.col("doc_id").alias("group_id"), F.col("n_shingles").alias("n"))
        .select("shingle", "group_id", "n", (F.col("n") - F.col("at")).alias("left"))
    )
    met = stored(
        postings.withColumn("least", F.min(F.struct("group_id", "n", "left")).over(Window.partitionBy("shingle")))
        .withColumn("most", F.max("group_id").over(Window.partitionBy("shingle"))).filter("least.group_id < most").drop("most")
    )
    first = stored(
        met.filter("group_id != least.group_id")
        .filter(_enough(F.least("left", "least.left"), F.col("n") + F.col("least.n"), percent))
        .select(F.col("least.group_id").alias("a"), F.col("group_id").alias("b"))
        .union(grouped.filter("class_id != group_id").select("group_id", "class_id")).distinct()
    )
    links = _verified(_possible(first, classes, percent), docs, width, percent)

    joined = components(links)
    labels = stored(
        grouped.join(joined, grouped["class_id"] == joined["node"], "left")
        .select("class_id", "group_id", "n_shingles", F.coalesce("component", "class_id").alias("component"))
    )
    spans = labels.groupBy("group_id").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    spread = met.join(spans, "group_id")
    open_ = stored(
        spread.join(spread.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).filter("l < h"), "shingle")
        .select("shingle", "group_id", "n", "left", "low", "high")
    )
    # The smaller set of a pair must hold the shingle early enough for its own size, which thins out common passages.
    other = open_.filter(_enough(F.col("left"), 2 * F.col("n"), percent)).select(
        "shingle", F.col("group_id").alias("other_id"), F.col("n").alias("m"), F.col("left").alias("left2"),
        F.col("low").alias("low2"), F.col("high").alias("high2"),
    )
    smaller = F.struct("m", "other_id") < F.struct("n", "group_id")
    apart = F.least("low", "low2") < F.greatest("high", "high2")
    group_pairs = (
        open_.join(other, "shingle").filter(smaller & apart & _enough(F.least("left", "left2"), F.col("n") + F.col("m"), percent))
        .select("group_id", "other_id").distinct()
    )
    inside = spans.filter("low < high").select("group_id", F.col("group_id").alias("other_id"))
    second = labels.select(F.col("group_id").alias("other_id"), F.col("class_id").alias("b"), F.col("component").alias("component_b"))
    rest = (
        group_pairs.union(inside).join(labels, "group_id").join(second, "other_id")
        .filter((F.col("component") != F.col("component_b")) & (F.col("class_id") != F.col("b")))
        .select(F.least("class_id", "b").alias("a"), F.greatest("class_id", "b").alias("b")).distinct().join(first, ["a", "b"], "left_anti")
    )
    rest = _possible(rest, classes, percent)
    if not rest.isEmpty():
        joined = components(links.union(_verified(rest, docs, width, percent)))
    final = stored(
        classes.join(joined, classes["class_id"] == joined["node"], "left")
        .select("whole", F.coalesce("component", "class_id").alias("component_id"), "members")
    )
    full = join_groups(narrow.filter("n_shingles > 0"), final, "whole", "members", "doc_id")
    alone = narrow.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.select("doc_id", "n_shingles", "component_id").union(alone)


def _digest(found: np.ndarray) -> int:
    return xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near duplicates: of each group the smallest doc_id stays.
    Rows without doc_id stay, as nothing is known about them."""
    dropped = near_duplicates(docs, **options).filter("doc_id != component_id").select(F.col("doc_id").alias("_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti")


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
