"""Token-id files in patched frame-of-reference blocks.

A corpus is encoded in key order and stored in segments of whole documents.
Within a segment, every 128 ids form a block: the block's minimum is
subtracted, the differences are packed at a width that fits most of them, and
the upper bits of the few larger ones go to an exception list. Block starts
are indexed, so any range of ids is read without decoding what comes before.

A segment is stored as one row: ``part`` and ``first`` place it in the corpus,
``keys`` and ``lengths`` list its documents, ``ids`` holds the packed ids:
number of ids and of blocks, then one column each for block minimum, width,
exceptions so far, and byte start, then exception positions, exception upper
bits, and packed bits; all little-endian, widths in bits.
"""

from __future__ import annotations

import functools
import os
import string
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boxcast.llm.scratch import new_path
from boxcast.sources.tables import load

BLOCK = 128
SEGMENT_IDS = 2**16
#: Share of a block's ids that its width must fit.
FITTING = 0.9
#: Words whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000


def _widths(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def pack(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned 32-bit) as patched frame-of-reference blocks."""
    blocks = -(-len(ids) // BLOCK)
    rows = np.pad(ids.astype("<u4"), (0, blocks * BLOCK - len(ids)), mode="edge" if len(ids) else "constant").reshape(blocks, BLOCK)
    low = rows.min(axis=1, initial=2**32 - 1)
    rest = rows - low[:, None]
    fitting = int(BLOCK * FITTING) - 1
    width = _widths(np.partition(rest, fitting, axis=1)[:, fitting])
    upper = rest >> width[:, None]
    block, place = np.nonzero(upper)
    starts = np.zeros(blocks + 1, "<u4")
    np.cumsum(width.astype(np.uint32) * (BLOCK // 8), out=starts[1:])
    bits = np.empty(starts[-1], np.uint8)
    for w in np.unique(width[width > 0]):
        at = np.flatnonzero(width == w)
        spread = np.unpackbits(rest[at].view(np.uint8).reshape(len(at), BLOCK, 4), axis=2, bitorder="little", count=int(w))
        packed = np.packbits(spread.reshape(len(at), -1), axis=1, bitorder="little")
        bits[starts[at][:, None] + np.arange(packed.shape[1])] = packed
    patched = np.searchsorted(block, np.arange(blocks + 1)).astype("<u4")
    head = np.array([len(ids), blocks], "<u4")
    return b"".join(x.tobytes() for x in (head, low, width, patched, starts, place.astype(np.uint8), upper[block, place], bits))


def unpack(data: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``end`` of a packed segment; only their blocks are decoded."""
    n, blocks = np.frombuffer(data, "<u4", 2).tolist()
    at = 8

    def column(kind: str, count: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(data, kind, count, at)
        at += values.nbytes
        return values

    low, width, patched, starts = column("<u4", blocks), column("u1", blocks), column("<u4", blocks + 1), column("<u4", blocks + 1)
    place, upper, bits = column("u1", int(patched[-1])), column("<u4", int(patched[-1])), column("u1", int(starts[-1]))
    end = n if end is None else min(end, n)
    first, last = start // BLOCK, -(-end // BLOCK)
    rest = np.zeros((max(0, last - first), BLOCK), "<u4")
    wanted = width[first:last]
    for w in np.unique(wanted[wanted > 0]):
        rows = np.flatnonzero(wanted == w)
        packed = bits[starts[first + rows][:, None] + np.arange(int(w) * BLOCK // 8)]
        spread = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, int(w))
        whole = np.zeros((len(rows), BLOCK, 32), np.uint8)
        whole[:, :, :w] = spread
        rest[rows] = np.packbits(whole, axis=2, bitorder="little").view("<u4")[:, :, 0]
    of = slice(int(patched[first]), int(patched[last])) if last > first else slice(0, 0)
    block = np.repeat(np.arange(first, last), np.diff(patched[first : last + 1])) - first if last > first else np.zeros(0, int)
    rest[block, place[of]] |= upper[of] << wanted[block]
    return (rest + low[first:last, None]).reshape(-1)[start - first * BLOCK : end - first * BLOCK]


def _marks_after_words(model) -> str | None:
    """ASCII marks that the tokenizer always cuts off the end of a word of ASCII letters.

    None if it doesn't take such a word as one piece in lower case.
    """
    added = [token.content for token in model.get_added_tokens_decoder().values()]
    if not model.normalizer or not model.pre_tokenizer or any(content.isalpha() for content in added):
        return None
    pieces = lambda text: [piece for piece, _ in model.pre_tokenizer.pre_tokenize_str(model.normalizer.normalize_str(text))]
    if pieces(string.ascii_letters) != [string.ascii_lowercase * 2]:
        return None
    return "".join(mark for mark in string.punctuation if mark not in "".join(added) and pieces(f"a{mark}") == ["a", mark])


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str):
    """Turns texts into the bytes of their ids, remembering the ids of each word.

    Words are split at blanks and line feeds, where the tokenizer splits too
    and which it drops, so a text's ids are those of its words in a row. New
    words of ASCII letters go straight to the tokenizer's model, which takes a
    third of the time; marks after them are looked up on their own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    whole, known = Tokenizer.from_str(tokenizer), {"": b""}
    model, marks = whole.model, _marks_after_words(whole)

    def encode(texts: list[str | None]) -> list[bytes]:
        if len(known) > REMEMBERED:
            known.clear()
            known[""] = b""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(known)
        stems = {} if marks is None else {word: stem for word in new if (stem := word.rstrip(marks)).isascii() and stem.isalpha()}
        rest = list(new.difference(stems).union({word[len(stem) :] for word, stem in stems.items()}.difference(known)))
        for word, found in zip(rest, whole.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, "<u4").tobytes()
        for word, stem in stems.items():
            ids = [token.id for token in model.tokenize(stem.lower())]
            known[word] = struct.pack(f"<{len(ids)}I", *ids) + known[word[len(stem) :]]
        return [b"".join([known[word] for word in words]) for words in split]

    return encode


SEGMENT = "part int, first long, keys array<bigint>, lengths array<bigint>, ids binary"


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encodes the whole texts of ``documents`` and writes their ids to ``path`` in ascending order of ``key``.

    ``tokenizer`` is the path of a tokenizers file whose pre-tokenizer drops
    white space. Each document's ids end with ``end_id``, so a null or empty
    text is that id alone. Null keys come first, repeated keys next to each
    other; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def segments(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, waiting, size = TaskContext.get().partitionId(), 0, [], 0
        encode = _encoder(model)

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(data for _, data in waiting), "<u4")
            return pa.RecordBatch.from_pylist(
                [{"part": part, "first": first, "keys": [k for k, _ in waiting], "lengths": [len(d) // 4 for _, d in waiting], "ids": pack(ids)}],
                schema=pa.schema([("part", pa.int32()), ("first", pa.int64()), ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())]),
            )

        for batch in parts:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                for found, data in zip(rows.column(0).to_pylist(), encode(rows.column(1).to_pylist()), strict=True):
                    waiting.append((found, data + end))
                    size += len(data) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        first, waiting, size = first + size, [], 0
        if waiting:
            yield segment()

    ordered = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Segments of a token file with ``start``: how many ids of the corpus come before each."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    total = F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)).alias("total")
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each partition that wrote the file.
    parts = segments.groupBy("part").agg(total).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return segments.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("first")).drop("before")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents, then reads each one's place, length and checksum back from the files."""
    path = new_path(spark, "tokens")
    documents = load(spark, folder, "documents")
    write_tokens(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)

    def digests(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                ids, lengths = unpack(row["ids"]), np.array(row["lengths"])
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n : e].astype("<u4").tobytes()) for e, n in zip(ends, lengths, strict=True)]
                columns = [pa.array(row["keys"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_tokens(spark, path).select("keys", "lengths", "ids", "start").mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
