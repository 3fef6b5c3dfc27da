"""MinHash near-duplicates with dart signatures.

A document is a set of five-word shingles, each with a weight. Darts fall on
the plane of (shingle, weight, time) at places that depend on their hash only,
so all documents see the same darts. A document catches those that land inside
its shingles' weights; each dart names one coordinate of the signature, and
the earliest dart of a coordinate is kept. Two signatures agree in a
coordinate with the probability of their weighted Jaccard similarity, and the
work grows with shingles plus coordinates instead of their product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxcast.llm.components import smallest_reachable
from boxcast.llm.hashing import Words, hash_words, mixed, slices
from boxcast.llm.scratch import written
from boxcast.sources.tables import load

SHINGLE = 5
BANDS, ROWS = 20, 5
COORDINATES = BANDS * ROWS
#: Darts a document catches on average, enough to fill nearly all coordinates at once.
DARTS = COORDINATES * (np.log(COORDINATES) + 2)
#: Texts of a band's bucket that are compared with as many others at once.
BLOCK = 256
# How many darts fall into a cell of area 1: cumulated Poisson probabilities, as parts of 2**64.
_POISSON = (np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)])) * 2.0**64).clip(max=2.0**64 - 2048).astype(np.uint64)
_NONE = np.uint64(2**64 - 1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle; a text of fewer words is a shingle as a whole."""
    starts, hashes = words.windows(SHINGLE)
    text = np.searchsorted(words.ends, starts, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    whole = words.spans(words.ends[short], words.ends[short + 1])
    order = np.argsort(np.concatenate([text, short]), kind="stable")
    return np.concatenate([text, short])[order], np.concatenate([hashes, whole])[order]


def dart_signatures(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """The earliest dart of each coordinate for every text (rows; texts without shingles get none).

    A text catches darts until a time that fits its total weight; if a
    coordinate is still empty then, it goes on for twice as long.
    """
    signature = np.full((texts, COORDINATES), _NONE)
    total = np.bincount(text, weights, texts)
    until = np.divide(DARTS, total, out=np.zeros(texts), where=total > 0)
    open_ = total > 0
    while open_.any():
        mine = np.flatnonzero(open_[text])
        high, late = np.ceil(weights[mine]).astype(np.int64), np.ceil(until[text[mine]]).astype(np.int64)
        cell = np.repeat(np.arange(len(mine)), high * late)
        place = np.arange(len(cell)) - np.repeat(np.cumsum(high * late) - high * late, high * late)
        level, time = place // late[cell], place % late[cell]
        seed = mixed(shingles[mine][cell] + mixed((level << 32 | time).astype(np.uint64)))
        darts = np.searchsorted(_POISSON, seed, side="right")
        dart = np.repeat(np.arange(len(cell)), darts)
        place = np.arange(len(dart)) - np.repeat(np.cumsum(darts) - darts, darts)
        one = mixed(seed[dart] + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        two = mixed(one)
        owner = mine[cell[dart]]
        time = time[dart] + (two >> np.uint64(32)).astype(np.float64) / 2**32
        level = level[dart] + (two & np.uint64(2**32 - 1)).astype(np.float64) / 2**32
        caught = (level < weights[owner]) & (time < until[text[owner]])
        owner, one, time = owner[caught], one[caught], time[caught]
        # Time in the upper bits makes the smallest value the earliest dart.
        value = (time * 2**24).astype(np.uint64) << np.uint64(22) | one & np.uint64(2**22 - 1)
        np.minimum.at(signature.reshape(-1), text[owner] * COORDINATES + (one >> np.uint64(32)).astype(np.int64) % COORDINATES, value)
        open_ &= (signature == _NONE).any(axis=1)
        until = until * 2
    return signature


def _bands(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each text."""
    rows = mixed(signature.reshape(-1, BANDS, ROWS) + np.arange(ROWS, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    return mixed(np.bitwise_xor.reduce(rows, axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _contents(text: np.ndarray, shingles: np.ndarray, texts: int) -> np.ndarray:
    """One hash for the set of shingles of each text."""
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    content = np.zeros(texts, np.uint64)
    np.add.at(content, text[new], mixed(shingles[new]))
    return content.view(np.int64)


def _signed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, hash of the set of shingles, and bands of each text; texts without words have no bands."""
    for part in parts:
        for rows in slices(part, "text"):
            words = hash_words(rows.column("text"))
            text, shingles = _shingles(words)
            bands = _bands(dart_signatures(text, shingles, np.ones(len(text)), len(rows)))
            ends = np.concatenate([[0], np.cumsum(np.where(words.counts > 0, BANDS, 0))]).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[words.counts > 0].reshape(-1)))
            content = pa.array(_contents(text, shingles, len(rows)))
            yield pa.RecordBatch.from_arrays([rows.column("key"), content, listed], names=["key", "content", "bands"])


def _packed_shingles(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key and distinct shingles of each text, sorted, as 48-bit numbers in bytes."""
    for part in parts:
        for rows in slices(part, "text"):
            text, shingles = _shingles(hash_words(rows.column("text")))
            cuts = np.searchsorted(text, np.arange(1, len(rows)))
            sets = [np.unique(s >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes() for s in np.split(shingles, cuts)]
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(sets, pa.binary())], names=["key", "shingles"])


def _unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``_packed_shingles`` put into bytes."""
    whole = np.zeros((len(data) // 6, 8), np.uint8)
    whole[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return whole.view("<u8")[:, 0]


def _similar(least: float):
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keep = []
            for a, b in zip(part.column("left"), part.column("right"), strict=True):
                x, y = a.as_py(), b.as_py()
                if x == y:
                    keep.append(True)
                elif min(len(x), len(y)) < least * max(len(x), len(y)):
                    keep.append(False)
                else:
                    shared = len(np.intersect1d(_unpacked(x), _unpacked(y), assume_unique=True))
                    keep.append(shared >= least * (len(x) // 6 + len(y) // 6 - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return batches


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) with the smaller key first."""
    return written(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near-copy-pairs")


def _shingle_sets(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Packed shingles of every text that is in a pair."""
    compared = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "key")
    return written(rows.join(compared.hint("merge"), "key", "left_semi").mapInArrow(_packed_shingles, "key long, shingles binary"), "shingle-sets")


def _linked(sets: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Those pairs (a, b) of keys whose texts have the exact similarity ``least`` or more."""
    both = pairs.join(sets.toDF("a", "left").hint("merge"), "a").join(sets.toDF("b", "right").hint("merge"), "b").select("a", "b", "left", "right")
    return both.mapInArrow(_similar(least), "a long, b long")


def _linked_classes(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Pairs (a, b) of classes that a text on one side and a text on the other link."""
    roots, first = rows["root"].to_numpy(), rows["first"].to_numpy()
    one, two = np.flatnonzero(first), np.flatnonzero(~first)
    sizes = rows["shingles"].map(len).to_numpy() // 6
    shingles, column = np.unique(_unpacked(b"".join(rows["shingles"])), return_inverse=True)
    text = np.repeat(np.arange(len(rows)), sizes)
    # Only shingles that occur on both sides can be shared.
    met = (np.bincount(column[first[text]], minlength=len(shingles)) > 0) & (np.bincount(column[~first[text]], minlength=len(shingles)) > 0)
    text, column = text[met[column]], (np.cumsum(met) - 1)[column[met[column]]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    shared = np.zeros((len(one), len(two)))
    for start in range(0, int(met.sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        marks = np.zeros((len(rows), 4096), np.float32)
        marks[text[low:high], column[low:high] - start] = 1
        shared += marks[one] @ marks[two].T
    linked = (shared >= least * (sizes[one][:, None] + sizes[two] - shared)) & (roots[one][:, None] != roots[two])
    a, b = np.nonzero(linked)
    return pd.DataFrame({"a": roots[one[a]], "b": roots[two[b]]}).drop_duplicates()


def _links_across_classes(members: DataFrame, roots: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of classes with a link between two texts that share a band.

    In each band's bucket, every text outside the largest class is compared
    with all texts of other classes, in blocks.
    """
    placed = members.join(roots, F.col("key") == F.col("node"), "left").select("band", "key", F.coalesce("root", "key").alias("root"))
    placed = written(placed, "band-classes")
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("n"))
    mixed_bands = sizes.groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    # The hubs have met all others, which leaves no pair among three texts.
    mixed_bands = mixed_bands.filter("all > most AND all > 3").select(
        "band", "main", F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("ones"), F.ceil(F.col("all") / BLOCK).alias("twos")
    )
    open_ = written(placed.join(mixed_bands, "band"), "mixed-bands")
    own, every = (lambda n: F.pmod(F.xxhash64("key"), F.col(n))), (lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)))
    ones = open_.filter("root != main").select("band", "key", "root", F.lit(True).alias("first"), own("ones").alias("one"), every("twos").alias("two"))
    twos = open_.select("band", "key", "root", F.lit(False).alias("first"), every("ones").alias("one"), own("twos").alias("two"))
    compared = ones.union(twos).join(sets.hint("merge"), "key")
    return compared.groupBy("band", "one", "two").applyInPandas(lambda rows: _linked_classes(rows, least), "a long, b long")


def near_copy_classes(documents: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, class_id (smallest key of its group of near copies) and kept of every document with a key.

    Documents link if they share a band and the exact Jaccard similarity of
    their five-word shingles is ``least`` or more; a class is whatever links
    connect. In each band's bucket all members are first compared with four
    hubs, drawn by different orders, so a group of n copies costs a multiple
    of n. Where a bucket still holds several classes, all pairs of members from
    different classes are compared, so no link is lost.
    Shorter texts are one shingle; null and blank texts are alone in their
    class. Rows with a null key are left out; rows that repeat a key are one
    document with any of its texts; other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("key IS NOT NULL")
    signed = written(rows.mapInArrow(_signed, "key long, content long, bands array<bigint>"), "signatures")
    # Texts with the same shingles are compared once, through their smallest key; equal signatures alone don't make them the same.
    same = written(signed.filter(F.size("bands") > 0).groupBy("content", "bands").agg(F.min("key").alias("first")), "distinct-contents")
    members = same.select(F.col("first").alias("key"), F.explode("bands").alias("band"))
    drawn = [F.min_by("key", F.xxhash64("key", F.lit(i))).alias(f"hub{i}") for i in (1, 2)]
    hubs = members.groupBy("band").agg(F.min("key").alias("hub0"), F.max("key").alias("hub3"), *drawn).filter("hub0 < hub3")
    shared = written(members.join(hubs, "band"), "shared-bands")
    met = shared.select("key", F.explode(F.array_distinct(F.array("hub0", "hub1", "hub2", "hub3"))).alias("hub"))
    copies = signed.join(same, ["content", "bands"]).filter("key != first").select("key", "first")
    pairs = _ordered(met.filter("key != hub").toDF("a", "b"))
    # Every text that shares a band is in one of these pairs, so later comparisons need no other sets.
    sets = _shingle_sets(rows, pairs)
    roots = written(smallest_reachable(_linked(sets, pairs, least).union(copies)), "classes")
    links = written(_links_across_classes(shared.select("key", "band"), roots, sets, least), "late-links")
    if not links.isEmpty():
        roots = written(smallest_reachable(roots.toDF("a", "b").union(links)), "classes")
    found = signed.select("key").distinct().join(roots, F.col("key") == F.col("node"), "left")
    return found.select(F.col("key").alias(key), F.coalesce("root", "key").alias("class_id")).withColumn("kept", F.col(key) == F.col("class_id"))


def drop_near_copies(documents: DataFrame, least: float = 0.8, key: str = "doc_id") -> DataFrame:
    """One document of each group of near copies, columns unchanged; rows without a key stay, repeated keys once."""
    dropped = near_copy_classes(documents, least, key).filter(~F.col("kept")).select(key)
    left = documents.join(dropped.hint("merge"), key, "left_anti").select([F.col(f"`{c}`") for c in documents.columns])
    repeated = written(documents.groupBy(key).count().filter(f"count > 1 AND `{key}` IS NOT NULL").select(key), "repeated-keys")
    if repeated.isEmpty():
        return left
    return left.join(repeated, key, "left_anti").unionByName(left.join(repeated, key, "left_semi").dropDuplicates([key]))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_classes(load(spark, folder, "documents"))
