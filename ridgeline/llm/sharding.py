"""Place documents in shards with a hierarchical weighted hash tree.

Storage is a tree of regions, racks and shards, each shard with a weight. A
document descends the tree: at each level every child draws a number from the
hash of the child's name and the document's key, divided by the child's
weight, and the lowest draw wins. A child is thus chosen in proportion to its
weight, and a document changes its child only when that child or the one it
moves to changed weight. Movement stays inside subtrees whose weights change,
and a shard added as a region of its own takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.shared import rank_in_groups, read_table


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


#: Sixteen equal shards: two regions of two racks with four shards each.
SIXTEEN = tuple(Shard(f"region{i // 8}", f"rack{i // 4}", i) for i in range(16))


def _draw(key: Column, children: dict[str, float]) -> Column:
    """Name of the child with the lowest weighted draw for ``key``."""
    draws = []
    for name, weight in sorted(children.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"] if len(draws) > 1 else F.lit(next(iter(children)))


def place(docs: DataFrame, key: str, shards: Iterable[Shard], name: str = "shard") -> DataFrame:
    """Add ``name``, the number of the shard that holds each row.

    Only ``key`` and ``shards`` decide. Rows with a null key share one shard.
    """
    tree: dict[str, dict[str, dict[str, float]]] = {}
    for s in shards:
        if s.weight > 0:
            tree.setdefault(s.region, {}).setdefault(f"{s.region}/{s.rack}", {})[str(s.number)] = s.weight
    racks = {rack: leaves for region in tree.values() for rack, leaves in region.items()}

    def level(at: str, choices: dict[str, dict[str, float]]) -> Column:
        chosen = None
        for parent, children in choices.items():
            here, draw = F.col(at) == parent, _draw(F.col(key), children)
            chosen = F.when(here, draw) if chosen is None else chosen.when(here, draw)
        return chosen

    total = {r: sum(w for leaves in inner.values() for w in leaves.values()) for r, inner in tree.items()}
    rack_weights = {r: {rack: sum(leaves.values()) for rack, leaves in inner.items()} for r, inner in tree.items()}
    return (
        docs.withColumn("_region", _draw(F.col(key), total))
        .withColumn("_rack", level("_region", rack_weights))
        .withColumn(name, level("_rack", racks).cast("int"))
        .drop("_region", "_rack")
    )


def write_shards(docs: DataFrame, key: str, shards: Iterable[Shard], path: str, files_per_shard: int = 8) -> None:
    """Write every row under ``path/shard=<number>``, each shard in several files."""
    placed = place(docs, key, shards)
    spread = F.pmod(F.xxhash64(key), F.lit(files_per_shard))
    placed.repartition("shard", spread).write.partitionBy("shard").parquet(path)


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among sixteen shards, and its shard once
    a seventeenth is added. A null text has no bytes and checksum 0."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = place(docs, "doc_id", SIXTEEN)
    placed = place(placed, "doc_id", (*SIXTEEN, Shard("region2", "rack4", 16)), "grown_shard")
    ranked = rank_in_groups(placed, ["shard"], [F.col("doc_id"), F.col("text_crc32")], "slot")
    return ranked.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
