"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer reads a normalised text and writes piece ids. Its states
remember the last piece; the arc that writes the next one has weight 0 if byte
pair encoding would leave the border between the two alone, and infinite
weight if a merge would cross it. Characters that no piece covers pass through
arcs that write their bytes. Composed with a text, exactly one path has finite
weight: the shortest path in the tropical semiring is the model's encoding.

No piece goes on after a blank that follows other characters, so texts are
composed word by word and each worker remembers the words it has seen.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from boxcast.sources.tables import load

BLANK = "▁"
#: Words whose pieces a worker remembers; beyond that it starts afresh.
REMEMBERED = 800_000
NORMAL, BYTE = 1, 6
NEVER = float("inf")


class Transducer:
    """Compiled from the pieces of a byte-pair SentencePiece model: (text, score, type) by id."""

    def __init__(self, pieces: list[tuple[str, float, int]], dummy_prefix: bool) -> None:
        normal = {text: (i, score) for i, (text, score, kind) in enumerate(pieces) if kind == NORMAL}
        if any(BLANK in text.lstrip(BLANK) for text in normal):
            raise ValueError("a piece goes on after a blank, so texts can't be composed word by word")
        self.dummy_prefix = dummy_prefix
        self.ids = {text: i for text, (i, _) in normal.items()}
        self.bytes = {int(text[3:5], 16): i for i, (text, _, kind) in enumerate(pieces) if kind == BYTE}
        written = [bytes([int(t[3:5], 16)]) if kind == BYTE else t.encode() if kind == NORMAL else b"" for t, _, kind in pieces]
        self.sizes_written = np.array([len(w) for w in written])
        self.starts_written = np.cumsum(self.sizes_written) - self.sizes_written
        self.all_written = np.frombuffer(b"".join(written), np.uint8)
        # When merging makes a piece: better scores merge first, characters are there from the start.
        self.made = {text: -1.0 if len(text) == 1 else -score for text, (_, score) in normal.items()}
        parts = {text: self._last_merge(text) for text in self.ids if len(text) > 1}
        self.halves = {text: tuple(two) for text, two in parts.items() if len(two) == 2}
        self.usable = {text for text in self.ids if len(text) == 1 or text in self.halves}
        sizes: dict[str, set[int]] = {}
        for text in self.halves:
            sizes.setdefault(text[:2], {1}).add(len(text))
        #: Lengths of the pieces that start with two characters, longest first.
        self.sizes = {start: sorted(found, reverse=True) for start, found in sizes.items()}
        single = "".join(re.escape(text) for text in self.ids if len(text) == 1)
        self.covered = re.compile(f"([{single}]+)|([^{single}]+)")
        #: Words and borders between pieces met so far.
        self.seen: dict[str, bytes] = {}
        self.borders: dict[tuple[str, str], bool] = {}

    def _last_merge(self, text: str) -> list[str]:
        """The two parts that merging joins last to build a piece; more if it never gets there."""
        parts = list(text)
        while len(parts) > 2:
            joined = [self.made.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
            at = joined.index(min(joined))
            if joined[at] == NEVER:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _finite(self, left: str, right: str) -> bool:
        """Whether the arc from piece to piece has weight 0: no merge ever crosses their border."""
        made, halves = self.made, self.halves
        left_ends = right_ends = NEVER
        while True:
            crossing = made.get(left + right)
            if crossing is not None and crossing < left_ends and crossing <= right_ends:
                return False
            # Go back in time: undo the later of the two last merges.
            if made[left] > made[right]:
                left_ends, left = made[left], halves[left][1]
            elif len(right) > 1:
                right_ends, right = made[right], halves[right][0]
            else:
                return True

    def shortest_path(self, text: str) -> list[str]:
        """The pieces along the only path of finite weight; every character of ``text`` must be a piece.

        States are composed as the search reaches them, longest piece first. A
        position that leads nowhere is closed: no other path gets there.
        """
        sizes, usable, borders = self.sizes, self.usable, self.borders
        end, at, path = len(text), 0, []
        open_ = [True] * (end + 1)
        arcs = [iter(sizes.get(text[:2], (1,)))]
        while at < end:
            for size in arcs[-1]:
                to = at + size
                if to <= end and open_[to]:
                    piece = text[at:to]
                    if piece not in usable:
                        continue
                    if path:
                        border = (path[-1], piece)
                        finite = borders.get(border)
                        if finite is None:
                            finite = borders[border] = self._finite(*border)
                    if not path or finite:
                        path.append(piece)
                        at = to
                        arcs.append(iter(sizes.get(text[at : at + 2], (1,))))
                        break
            else:
                open_[at] = False
                arcs.pop()
                at -= len(path.pop())
        return path

    def _encode_word(self, word: str) -> bytes:
        ids: list[int] = []
        for known, other in self.covered.findall(word):
            ids += [self.ids[p] for p in self.shortest_path(known)] if known else [self.bytes[b] for b in other.encode(errors="replace")]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Piece ids of a whole text, as little-endian 32-bit integers."""
        if not text:
            return b""
        text = (" " if self.dummy_prefix else "") + text
        if "  " in text or BLANK in text or text[0] != " ":
            words = re.findall(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+", text.replace(" ", BLANK))
        else:
            words = [BLANK + word for word in text[1:].split(" ")]
        seen = self.seen
        if len(seen) > REMEMBERED or len(self.borders) > REMEMBERED:
            seen.clear()
            self.borders.clear()
        for word in words:
            if word not in seen:
                seen[word] = self._encode_word(word)
        return b"".join([seen[word] for word in words])

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The UTF-8 bytes that each list of piece ids spells, all lists at once."""
        ids = pieces.flatten().to_numpy()
        sizes = self.sizes_written[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.all_written[np.repeat(self.starts_written[ids] - ends[:-1], sizes) + np.arange(ends[-1])]
        texts = ends[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()].astype(np.int64)
        spelled = pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(texts), pa.py_buffer(data)])
        if self.dummy_prefix:
            spelled = pa.compute.replace_substring_regex(spelled, f"^{BLANK}", "", max_replacements=1)
        return pa.compute.replace_substring(spelled, BLANK, " ")


@functools.lru_cache(maxsize=1)
def compile_model(model: bytes) -> Transducer:
    """The transducer of a SentencePiece model file's content; only plain byte-pair models with byte fallback are taken."""
    from sentencepiece import sentencepiece_model_pb2

    parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
    normaliser, trainer = parsed.normalizer_spec, parsed.trainer_spec
    if trainer.model_type != trainer.BPE or not trainer.byte_fallback or normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces:
        raise ValueError("needs a byte-pair model with byte fallback that leaves characters and blanks as they are")
    return Transducer([(p.piece, p.score, p.type) for p in parsed.pieces], normaliser.add_dummy_prefix)


def _read(model: str) -> bytes:
    with open(model, "rb") as file:
        return file.read()


def encode_pieces(documents: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``documents`` with array column ``pieces``: the ids of each whole text under the model file ``model``.

    Null and empty texts have no pieces; repeated rows are encoded alike.
    """
    content = _read(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compile_model(content)
        for part in parts:
            for start in range(0, len(part), 500):
                rows = part.slice(start, 500)
                found = [transducer.encode(t or "") for t in rows.column(text).to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                pieces = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([*rows.columns, pieces], names=[*rows.schema.names, "pieces"])

    rest = documents.drop("pieces")
    return rest.mapInArrow(batches, StructType([*rest.schema, StructField("pieces", ArrayType(IntegerType()))]))


def restores(documents: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``documents`` with boolean ``restored``: whether decoding ``pieces`` gives ``text`` back (null counts as empty)."""
    content = _read(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compile_model(content)
        for part in parts:
            for start in range(0, len(part), 500):
                rows = part.slice(start, 500)
                texts = rows.column(text).fill_null("").cast(pa.large_binary())
                same = pa.compute.equal(transducer.decode(rows.column("pieces")), texts)
                yield pa.RecordBatch.from_arrays([*rows.columns, same], names=[*rows.schema.names, "restored"])

    return documents.mapInArrow(batches, StructType([*documents.schema, StructField("restored", BooleanType())]))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(load(spark, folder, "documents").select("doc_id", "text"), model)
    return restores(encoded, model).select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "restored")
