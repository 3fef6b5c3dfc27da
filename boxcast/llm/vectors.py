"""Embedding near-duplicates through a pivot-permutation index.

Each vector is described by the reference points (pivots) nearest to it, in
order. An inverted list per pivot holds the vectors that name it. Vectors that
share enough pivots are candidates, and their exact cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxcast.llm.components import smallest_reachable
from boxcast.llm.scratch import written
from boxcast.sources.tables import load

#: Pivots that describe a vector.
NAMED = 10
#: Vectors for each pivot, and the most pivots: what the driver and each worker hold.
VECTORS_PER_PIVOT, MOST_PIVOTS = 64, 2**15
#: Pivots are less similar to each other than links by this much, so a dense group of vectors has few of its own.
APART = 0.2
#: Longer inverted lists are split into blocks of about this size, compared pair by pair.
BLOCK = 1024


def _units(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors are zero beyond their end."""
    width = max(width, max(map(len, vectors), default=0))
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors, strict=True):
        row[: len(v)] = v
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _thinned(pivots: np.ndarray, below: float) -> np.ndarray:
    """Those pivots whose cosine with every one kept before them is less than ``below``."""
    kept = pivots[:0]
    for at in range(0, len(pivots), 256):
        some = pivots[at : at + 256]
        some = some[(some @ kept.T < below).all(axis=1)]
        near, chosen = some @ some.T >= below, np.zeros(len(some), bool)
        for i in range(len(some)):
            chosen[i] = not (near[i] & chosen).any()
        kept = np.concatenate([kept, some[chosen]])
    return kept


def _local_roots(left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the links between rows ``left`` and ``right``."""
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, left, before[right])
        np.minimum.at(root, right, root[left])
        if (root == before).all():
            return root


def _links_of_list(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links within one block, or between two, that belong to this pivot's list."""
    pivot, first, second = rows[["pivot", "first", "second"]].iloc[0]
    left = np.flatnonzero(rows["block"] == first)
    right = np.flatnonzero(rows["block"] == second)
    ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    named, units = np.stack(rows["named"]), _units(rows["vector"])
    names, places = np.unique(named, return_inverse=True)
    links = np.zeros(len(rows), np.int64)
    marks = None
    found = []
    for at in range(0, len(left), 256):
        part = left[at : at + 256]
        near = units[part] @ units[right].T >= least
        if first == second:
            near &= part[:, None] < right
        # A pair that meets in several lists counts in that of its smallest shared pivot only.
        if np.count_nonzero(near) > 64 * len(names):
            # With many links a product of matrices is faster: smaller shared pivots add more to it than all others together.
            if marks is None:
                marks = np.zeros((len(rows), len(names)), np.float32)
                np.put_along_axis(marks, places.reshape(named.shape), np.where(named < pivot, NAMED, 1).astype(np.float32), axis=1)
            shared = marks[part] @ marks[right].T
            a, b = np.nonzero(near & (shared <= NAMED))
            x, y = part[a], right[b]
        else:
            a, b = np.nonzero(near)
            x, y = part[a], right[b]
            shared = (named[x][:, :, None] == named[y][:, None, :]).any(axis=2)
            own = np.where(shared, named[x], MOST_PIVOTS).min(axis=1) == pivot
            x, y = x[own], y[own]
        np.add.at(links, x, copies[y])
        np.add.at(links, y, copies[x])
        if len(x):
            found.append((x, y))
    if not found:
        return pd.DataFrame({"vec_id": ids[:0], "links": links[:0], "near": ids[:0]})
    root = _local_roots(*map(np.concatenate, zip(*found, strict=True)), ids)
    linked = links > 0
    return pd.DataFrame({"vec_id": ids[linked], "links": links[linked], "near": root[linked]})


def link_vectors(vectors: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Key, n_links, component_id and kept of every vector, linked at cosine ``least`` or more.

    Equal vectors are indexed once and count as often as they occur. Pivots are
    a hashed sample of one vector in 64, at most 32,768, without those close to
    another pivot: with many pivots of its own, a dense group's vectors would
    hardly share any. Every vector is indexed. Vectors that are null, empty or
    zero, or hold null or non-finite components, link with nothing; shorter
    vectors are zero beyond their end. Keys must be distinct; other columns are
    ignored.
    """
    spark = vectors.sparkSession
    usable = F.exists(vector, lambda x: x != 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(key).alias("vec_id"), F.when(usable, F.col(vector)).alias("vector"))
    distinct = written(
        rows.filter("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )
    count = distinct.count()
    n_pivots = min(MOST_PIVOTS, max(NAMED, count // VECTORS_PER_PIVOT))
    sample = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(n_pivots).toPandas()["vector"]
    pivots = _thinned(_units(sample).astype(np.float32), least - APART) if len(sample) else np.zeros((1, 1), np.float32)

    def postings(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 2000):
                some = part.iloc[at : at + 2000]
                units = _units(some["vector"], pivots.shape[1]).astype(np.float32)
                near = -(units[:, : pivots.shape[1]] @ pivots.T)
                named = np.argsort(near, axis=1, kind="stable")[:, :NAMED].astype(np.int32)
                yield some.assign(named=list(named))

    named = written(distinct.mapInPandas(postings, "vector array<double>, vec_id long, copies long, named array<int>"), "pivot-lists")
    listed = named.withColumn("pivot", F.explode("named"))
    blocks = listed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    met = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("first"), F.greatest("block", other).alias("second"))))
    # One row per pivot, of which there are at most 32,768.
    compared = listed.join(F.broadcast(blocks), "pivot").withColumn("block", block).withColumn("met", met).select("pivot", "met.first", "met.second", "block", "vec_id", "copies", "named", "vector")
    found = written(
        compared.groupBy("pivot", "first", "second").applyInPandas(lambda rows: _links_of_list(rows, least), "vec_id long, links long, near long"), "vector-links"
    )
    roots = smallest_reachable(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    linked = (
        distinct.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    )
    return (
        rows.join(linked, "vector", "left")
        .select(F.col("vec_id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings at cosine 0.9."""
    return link_vectors(load(spark, folder, "embeddings"))
