"""Removal of passages that repeat across documents, found from fixed-block anchors.

Every document is cut into non-overlapping reference blocks of half a window.
Whatever the alignment, a repeated window covers a whole block of its other
copy, so it is enough to index the blocks and to probe them with every rolling
window of the same length. Around each hit, the full windows are matched by
hash; neighbouring matches run together into maximal repeats. Of each repeated
window the document with the smallest key keeps its copy.

Hashes travel packed, one row per bucket and slice of text. A slice settles
repeats within itself and sends each hash once, so even a passage that a third
of all documents share brings a bucket one entry per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxcast.llm.hashing import Words, hash_words, slices
from boxcast.llm.scratch import written
from boxcast.llm.text import words, words_outside
from boxcast.sources.tables import load

#: Bits of a probe's hash beside those of its bucket; a chance match only costs a closer look.
PROBE_BITS = 31

SENT = "bucket int, keys array<bigint>, counts array<int>, values binary, places binary"
SENT_SCHEMA = pa.schema([("bucket", pa.int32()), ("keys", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("values", pa.binary()), ("places", pa.binary())])


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])) if len(sorted_values) else np.zeros(0, int)


def _by_key(keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """Values listed by key."""
    order = np.argsort(keys, kind="stable")
    runs = _runs(keys[order])
    listed = pa.ListArray.from_arrays(pa.array(np.append(runs, len(keys)).astype(np.int32)), pa.array(values[order].astype(np.int64)))
    return pa.table({"key": pa.array(keys[order][runs], pa.int64()), "found": listed})


def _sent(bucket: np.ndarray, keys: np.ndarray, values: np.ndarray, places: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each bucket; entries are grouped by key within it."""
    order = np.lexsort((keys, bucket))
    bucket, keys, values = bucket[order], keys[order], values[order]
    rows = []
    for start, end in zip(runs := _runs(bucket), np.append(runs[1:], len(bucket)), strict=True):
        own = _runs(keys[start:end])
        rows.append(
            {
                "bucket": int(bucket[start]),
                "keys": keys[start:end][own],
                "counts": np.diff(own, append=end - start).astype(np.int32),
                "values": values[start:end].tobytes(),
                "places": None if places is None else places[order][start:end].astype("<u4").tobytes(),
            }
        )
    return pa.RecordBatch.from_pylist(rows, schema=SENT_SCHEMA)


def _received(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, values and places of all rows sent to a bucket."""
    flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy()
    joined = lambda name, kind: np.frombuffer(b"".join(v for v in table.column(name).to_pylist() if v), kind)
    return np.repeat(flat("keys"), flat("counts")), joined("values", kind), joined("places", "<u4")


def _settled(bits: int, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Results that need no other slice; negative buckets pass them on."""
    return _sent(np.full(len(keys), -1 - int(keys[0]) % 2**bits if len(keys) else -1), keys, values.astype("<u8"))


def _probe_ids(of: Words, block: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    starts, hashes = of.windows(block)
    return starts, hashes >> np.uint64(64 - PROBE_BITS - bits)


def _probes(block: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sends every rolling window's hash to its bucket, marked where it is a reference block."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for rows in slices(part, "text"):
                of = hash_words(rows.column("text"))
                starts, ids = _probe_ids(of, block, bits)
                if not len(ids):
                    continue
                text = np.searchsorted(of.ends, starts, side="right") - 1
                anchor = (starts - of.ends[text]) % block == 0
                keys = rows.column("key").to_numpy()[text]
                order = np.argsort(ids, kind="stable")
                ids, keys, anchor = ids[order], keys[order], anchor[order]
                runs = _runs(ids)
                several = np.minimum.reduceat(keys, runs) != np.maximum.reduceat(keys, runs)
                here = np.repeat(several, np.diff(runs, append=len(ids)))
                if here.any():
                    yield _settled(bits, keys[here], ids[here])
                marked = (ids[runs] & np.uint64(2**PROBE_BITS - 1)) << np.uint64(1) | np.logical_or.reduceat(anchor, runs).astype(np.uint64)
                yield _sent((ids[runs] >> np.uint64(PROBE_BITS)).astype(np.int64), keys[runs], marked.astype("<u4"))

    return batches


def _hits(key: tuple, table: pa.Table) -> pa.Table:
    """Probes of a bucket that meet a reference block of another document."""
    if key[0].as_py() < 0:
        keys, ids, _ = _received(table, "<u8")
        return _by_key(keys, ids)
    keys, values, _ = _received(table, "<u4")
    order = np.argsort(values >> 1, kind="stable")
    keys, values = keys[order], values[order]
    runs = _runs(values >> 1)
    met = (np.minimum.reduceat(keys, runs) != np.maximum.reduceat(keys, runs)) & np.logical_or.reduceat(values & 1 == 1, runs)
    met = np.repeat(met, np.diff(runs, append=len(values)))
    return _by_key(keys[met], (values[met] >> 1).astype(np.int64) | key[0].as_py() << PROBE_BITS)


def _later_copies(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by hash and key, and which entries in that order have a smaller key with the same hash."""
    order = np.lexsort((keys, hashes))
    runs = _runs(hashes[order])
    return order, keys[order] > np.repeat(keys[order][runs], np.diff(runs, append=len(order)))


def _windows(window: int, block: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sends the hashes of all full windows around a hit to their buckets."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for rows in slices(part, "text"):
                of = hash_words(rows.column("text"))
                hit = np.zeros(len(of.hashes) + 1, np.int64)
                starts, ids = _probe_ids(of, block, bits)
                hit[starts + 1] = np.isin(ids.astype(np.int64), rows.column("found").flatten().to_numpy())
                hits = np.cumsum(hit)
                starts, hashes = of.windows(window)
                near = hits[starts + window - block + 1] > hits[starts]
                starts, hashes = starts[near], hashes[near]
                if not len(starts):
                    continue
                text = np.searchsorted(of.ends, starts, side="right") - 1
                keys, places = rows.column("key").to_numpy()[text], starts - of.ends[text]
                order, later = _later_copies(hashes, keys)
                if later.any():
                    yield _settled(bits, keys[order[later]], places[order[later]])
                first = order[~later]
                yield _sent((hashes[first] >> np.uint64(64 - bits)).astype(np.int64), keys[first], hashes[first], places[first])

    return batches


def _repeated(key: tuple, table: pa.Table) -> pa.Table:
    """Windows of a bucket that a document with a smaller key has too."""
    keys, values, places = _received(table, "<u8")
    if key[0].as_py() < 0:
        return _by_key(keys, values)
    order, later = _later_copies(values, keys)
    return _by_key(keys[order[later]], places[order[later]])


def _ranges(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins overlapping and touching windows of each document into ranges of words."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            merged = []
            for found in part.column("found"):
                starts = np.unique(found.values.to_numpy())
                new = np.diff(starts) > window
                firsts, lasts = starts[np.append(True, new)], starts[np.append(new, True)] + window
                merged.append([{"start": a, "end": b} for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True)])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(merged, kind)], names=["key", "ranges"])

    return batches


def find_repeats(documents: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ranges of words (from 0, end exclusive) to remove, for each document that has any: columns key, ranges.

    A word goes if a window of ``window`` words that covers it also starts in a
    document with a smaller key. Repeats inside one document stay. Keys must be
    distinct; documents with a null key, null texts and texts shorter than a
    window have nothing to remove and remove nothing.
    """
    block = window // 2
    bits = max(5, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length())
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("key IS NOT NULL")
    listed = F.flatten(F.collect_list("found")).alias("found")
    probed = rows.mapInArrow(_probes(block, bits), SENT).groupBy("bucket").applyInArrow(_hits, "key long, found array<bigint>")
    hits = written(probed.groupBy("key").agg(listed), "anchor-hits")
    around = rows.join(hits.hint("merge"), "key").mapInArrow(_windows(window, block, bits), SENT)
    repeated = around.groupBy("bucket").applyInArrow(_repeated, "key long, found array<bigint>").groupBy("key").agg(listed)
    return written(repeated.mapInArrow(_ranges(window), "key long, ranges array<struct<start:int,end:int>>"), "repeat-ranges")


def without_repeats(documents: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and columns n_words (before) and n_removed.

    The words that stay are joined by one blank; see ``find_repeats`` for what goes.
    Columns that are called n_words or n_removed already are replaced.
    """
    found = find_repeats(documents, window, key, text).toDF("repeat_key", "repeat_ranges").hint("merge")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), F.col(f"`{key}`").alias("key"))
    # Words are split after the join, so only the texts are shuffled.
    split = rows.join(found, F.col("key") == F.col("repeat_key"), "left").withColumn("words", words(F.col("document")[text]))
    gone = F.aggregate("repeat_ranges", F.lit(0), lambda total, r: total + r["end"] - r["start"])
    kept = F.when(F.col("repeat_ranges").isNull(), F.col("words")).otherwise(words_outside(F.col("words"), F.col("repeat_ranges")))
    others = [(F.array_join(kept, " ") if c == text else F.col("document")[c]).alias(c) for c in documents.columns if c not in ("n_words", "n_removed")]
    return split.select(*others, F.size("words").cast("long").alias("n_words"), F.coalesce(gone, F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of every document, with a checksum of the text that stays."""
    documents = load(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
