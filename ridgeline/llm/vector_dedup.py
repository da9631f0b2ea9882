"""Near-duplicate embeddings through product quantisation.

Vectors of unit length are dealt to coarse lists by their nearest centroid, and
what is left of each, its residual, is stored as one code for every subspace. A
query visits each list that can hold a vector within the wanted distance, and
adds up table entries for the codes there. As every code's error is known, the
sum rules vectors out without missing any; the others are compared by their
exact cosine. Centroids and codes are learned from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.graph import components
from ridgeline.llm.shared import join_groups, read_table, stored

_BLOCK = 500
_CODES = 16


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)


def _centres(rows: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Centroids by k-means; an empty one stays where it is."""
    centres = rows[rng.choice(len(rows), min(count, len(rows)), replace=False)].copy()
    for _ in range(rounds):
        near = _nearest(rows, centres)
        for i in np.unique(near):
            centres[i] = rows[near == i].mean(0)
    return centres


def _unit(column: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in column])
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare_block(items: np.ndarray, queries: np.ndarray, centre: np.ndarray, books: list[np.ndarray], cosine: float) -> np.ndarray:
    """Which queries (rows) link to which items (columns) of one list."""
    reach = np.sqrt(2 - 2 * cosine)
    spans = np.array_split(np.arange(items.shape[1]), len(books))
    left, asked = items - centre, queries - centre
    distance, error = np.zeros((len(queries), len(items))), np.zeros(len(items))
    for span, book in zip(spans, books, strict=True):
        codes = _nearest(left[:, span], book)
        error += ((left[:, span] - book[codes]) ** 2).sum(1)
        table = ((asked[:, span][:, None, :] - book) ** 2).sum(2)
        distance += table[:, codes]
    linked = np.sqrt(distance) <= reach + np.sqrt(error) + 1e-6
    q, i = np.nonzero(linked)
    linked[q, i] = (queries[q] * items[i]).sum(1) >= cosine
    return linked


def near_vectors(vectors: DataFrame, cosine: float = 0.93, sample: int = 10_000, subspaces: int = 8) -> DataFrame:
    """Link vectors of one label with a cosine of at least ``cosine``.

    ``vectors`` has vec_id, embedding and label, all embeddings equally long.
    Output, one row for each of its rows: vec_id, n_links, component_id (the
    smallest vec_id reachable), kept (whether that is the row itself). A row
    without label, and an embedding that is null, empty, all zero or has null
    or non-finite components, links with nothing. ``sample`` distinct vectors
    at most train the index; all are in it.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
    key = F.concat_ws(":", F.xxhash64("label", "embedding"), F.xxhash64("embedding", F.lit(1)))
    marked = vectors.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), key).alias("key"), "label", "embedding")
    rows = stored(marked.select("vec_id", "key"))
    distinct = stored(
        marked.filter("key is not null").groupBy("key")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("members"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    )
    alone = rows.filter("key is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    known = distinct.count()
    if not known:
        return alone
    trained = _unit(distinct.orderBy(F.xxhash64("key"), "key").limit(sample).select("embedding").toPandas()["embedding"])
    rng = np.random.default_rng(4)
    centres = _centres(trained, min(int(np.sqrt(known) / 14) + 1, len(trained) // 40 + 1), rng)
    left = trained - centres[_nearest(trained, centres)]
    books = [_centres(left[:, span], _CODES, rng) for span in np.array_split(np.arange(left.shape[1]), min(subspaces, left.shape[1]))]
    apart = np.sqrt(((centres[:, None] - centres) ** 2).sum(2)) + 1e-12
    reach = np.sqrt(2 - 2 * cosine) + 1e-6

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector's own list, and all lists whose cells come within reach."""
        for frame in frames:
            if len(frame):
                units = _unit(frame["embedding"])
                far = ((units[:, None, :] - centres) ** 2).sum(2) if len(centres) < 64 else (centres**2).sum(1) - 2 * units @ centres.T
                own = far.argmin(1)
                margin = (far - far.min(1, keepdims=True)) / (2 * apart[own])
                margin[np.arange(len(own)), own] = 0
                yield frame[["vec_id", "label", "members", "embedding"]].assign(own=own, lists=[np.flatnonzero(m <= reach) for m in margin])

    label = distinct.schema["label"].dataType.simpleString()
    kind = distinct.schema["embedding"].dataType.simpleString()
    placed = stored(distinct.select("vec_id", "label", "members", "embedding").mapInPandas(
        visits, f"vec_id long, label {label}, members long, embedding {kind}, own long, lists array<long>"
    ))
    # Items and queries of a list meet in blocks, so no task gets a whole list.
    asking = placed.select("vec_id", "label", F.explode("lists").alias("list"))
    blocks = stored(
        asking.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("query_blocks"))
        .join(placed.groupBy("label", F.col("own").alias("list")).agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("item_blocks")), ["label", "list"])
    )
    fields = ["label", "list", "query_block", "item_block", "vec_id", "members", "embedding"]

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    items = placed.withColumn("list", F.col("own")).join(blocks, ["label", "list"]).withColumn("item_block", block("item_blocks")).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))
    ).select(*fields, F.lit(False).alias("asks"))
    queries = placed.withColumn("list", F.explode("lists")).join(blocks, ["label", "list"]).withColumn("query_block", block("query_blocks")).withColumn(
        "item_block", F.explode(F.sequence(F.lit(0), F.col("item_blocks") - 1))
    ).select(*fields, F.lit(True).alias("asks"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        """Links of every query, and edges that connect what is linked here."""
        asks = frame["asks"].to_numpy()
        units, ids = _unit(frame["embedding"]), frame["vec_id"].to_numpy()
        linked = compare_block(units[~asks], units[asks], centres[frame["list"].iloc[0]], books, cosine)
        query, item = ids[asks], ids[~asks]
        counts = (linked & (query[:, None] != item)) @ frame["members"].to_numpy()[~asks]
        root_q, root_i = query.copy(), item.copy()
        while len(query) and len(item):
            low_q = np.minimum(root_q, np.where(linked, root_i, root_q[:, None]).min(1))
            low_i = np.minimum(root_i, np.where(linked, low_q[:, None], root_i).min(0))
            if (low_q == root_q).all() and (low_i == root_i).all():
                break
            root_q, root_i = low_q, low_i
        found = pd.DataFrame({"a": np.r_[query, item], "b": np.r_[root_q, root_i], "links": np.r_[counts, np.zeros(len(item), np.int64)]})
        return found[(found["links"] > 0) | (found["a"] != found["b"])]

    found = stored(items.union(queries).groupBy("label", "list", "query_block", "item_block").applyInPandas(compare, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    joined = components(found.filter("a != b")).withColumnRenamed("node", "vec_id")
    groups = stored(
        distinct.select("vec_id", "key", "members").join(links, "vec_id", "left").join(joined, "vec_id", "left")
        .select("key", "members", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    whole = join_groups(rows.filter("key is not null"), groups, "key", "members", "vec_id")
    return whole.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")).union(alone)


def corpus_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
