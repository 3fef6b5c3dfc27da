"""Sharding by histogram sort.

Shards are ranges of a hashed key. To find boundaries that split the bytes
evenly, every partition counts the exact bytes below a set of candidate keys;
the sums say between which candidates each boundary lies, and the next round
probes only there, until every boundary is close enough. All rows are then
exchanged once, straight to their place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType
from pyspark.sql.window import Window

from boxcast.llm.scratch import written
from boxcast.sources.tables import load

PROBES = 15
LOWEST, HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Cut:
    """A key, with the exact bytes and rows of all smaller keys."""

    key: int
    bytes: int
    rows: int


def shard_key(text: Column, row: Column) -> Column:
    """Equal texts get neighbouring keys; the last 24 bits spread the copies, so a boundary can fall between them."""
    spread = F.xxhash64(row, F.lit("row")).bitwiseAND(F.lit(2**24 - 1))
    return F.shiftleft(F.shiftright(F.xxhash64(text), 24), 24).bitwiseOR(spread)


def _count_below(keys: DataFrame, probes: list[int]) -> list[Cut]:
    """Exact bytes and rows below each probe; only sums per gap between probes reach the driver."""
    edges = np.array(probes, dtype=np.int64)

    def gaps(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for part in parts:
            gap = np.searchsorted(edges, part["key"].to_numpy(), side="right")
            np.add.at(total, gap, part["size"].to_numpy())
            rows += np.bincount(gap, minlength=len(rows))
        full = np.flatnonzero(rows)
        yield pd.DataFrame({"gap": full, "size": total[full], "rows": rows[full]})

    sums = keys.mapInPandas(gaps, "gap long, size long, rows long").groupBy("gap").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows"))
    found = {r["gap"]: (r["size"], r["rows"]) for r in sums.collect()}
    cuts, size, rows = [], 0, 0
    for gap, key in enumerate(probes):
        size, rows = size + found.get(gap, (0, 0))[0], rows + found.get(gap, (0, 0))[1]
        cuts.append(Cut(key, size, rows))
    return cuts


def find_cuts(keys: DataFrame, parts: int, tolerance: float = 0.001) -> list[Cut]:
    """The ``parts - 1`` cuts that split the bytes of (key, size) rows evenly.

    Each lies within ``tolerance`` of a part's bytes from its ideal place, or
    as near to it as a boundary between two keys can.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).head()
    ends = (Cut(LOWEST, 0, 0), Cut(HIGHEST, total[0], total[1]))
    ideal = [total[0] * i / parts for i in range(1, parts)]
    around = [ends] * len(ideal)
    near = lambda i: min(around[i], key=lambda cut: abs(cut.bytes - ideal[i]))
    done = lambda i: (
        abs(near(i).bytes - ideal[i]) <= tolerance * total[0] / parts
        or around[i][1].rows - around[i][0].rows <= 1
        or around[i][1].key - around[i][0].key <= 1
    )
    count = PROBES * parts
    while open_ := [i for i in range(len(ideal)) if not done(i)]:
        probes = {low.key + (high.key - low.key) * k // (count + 1) for low, high in {around[i] for i in open_} for k in range(1, count + 1)}
        cuts = _count_below(keys, sorted(probes))
        sizes = [cut.bytes for cut in cuts]
        for i in open_:
            at = int(np.searchsorted(sizes, ideal[i], side="right"))
            low = max(around[i][0], *cuts[max(0, at - 1) : at], key=lambda cut: cut.key) if at else around[i][0]
            high = min(around[i][1], *cuts[at : at + 1], key=lambda cut: cut.key) if at < len(cuts) else around[i][1]
            around[i] = (low, high)
        count = PROBES
    return [near(i) for i in range(len(ideal))]


def shard_evenly(documents: DataFrame, size: Column, shards: int = 40, key: str = "doc_id", text: str = "text", tolerance: float = 0.001) -> DataFrame:
    """``documents`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the shard, gapless from 0).

    Shards hold nearly equal sums of ``size``. Equal texts stay together
    except where a boundary or a group larger than a shard makes it
    impossible. Only rows equal in both ``key`` and ``text`` can't be told
    apart and share a shard. Null texts and keys hash like any other value,
    an empty table stays empty, and reruns with the same number of shuffle
    partitions give the same shards. Columns that are called shard or slot
    already are replaced.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns if c not in ("shard", "slot")]
    rows = documents.select(F.struct(*columns).alias("document"), size.cast("long").alias("size"), shard_key(F.col(text), F.col(key)).alias("key"))
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = -(-tasks // shards)
    cuts = [Cut(LOWEST, 0, 0), *find_cuts(written(rows.select("key", "size"), "shard-keys"), shards * each, tolerance * each)]
    edges = np.array([c.key for c in cuts[1:]], dtype=np.int64)
    below = np.array([c.rows for c in cuts], dtype=np.int64)

    @F.pandas_udf(StructType().add("part", IntegerType()).add("shard", IntegerType()).add("first", LongType()))
    def place(keys: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(edges, keys.to_numpy(), side="right")
        shard = part // each
        return pd.DataFrame({"part": part, "shard": shard, "first": below[part] - below[shard * each]})

    in_part = Window.partitionBy("place.part").orderBy("key", F.xxhash64("document"))
    placed = rows.withColumn("place", place("key")).withColumn("row", F.row_number().over(in_part))
    return placed.select(
        *[F.col("document")[c].alias(c) for c in documents.columns if c not in ("shard", "slot")],
        F.col("place.shard").alias("shard"),
        (F.col("place.first") + F.col("row") - 1).alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes; its text's checksum is taken where it arrived."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    documents = load(spark, folder, "documents").select("doc_id", "text")
    return shard_evenly(documents, size).select(
        "doc_id",
        size.cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
