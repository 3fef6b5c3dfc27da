"""Hashes of all words and word windows of many texts at once."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Text that is hashed at once, unless a single text is longer.
SLICE_BYTES = 2**21

#: For each byte of UTF-8 text, whether it parts words.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values, scrambled one to one."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@functools.lru_cache(maxsize=4)
def _powers(base: int, log_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    both = []
    for factor in (base, pow(base, -1, 2**64)):
        steps = np.full(2**log_length, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of the values from each start to its end that doesn't depend on the start."""
    power, inverse = _powers(base, int(len(values) + 1).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


@dataclass(frozen=True)
class Words:
    """Word hashes of some texts; those of text i stand from ``ends[i]`` to ``ends[i + 1]``."""

    hashes: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for the words from each start to its end."""
        return _spans(self.hashes, starts, ends, _WORD_STEP)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of every window of ``size`` words within one text, and the window's hash."""
        starts = np.arange(max(0, len(self.hashes) - size + 1))
        last = np.repeat(self.ends[1:], self.counts)[: len(starts)]
        starts = starts[starts + size <= last]
        return starts, self.spans(starts, starts + size)


def hash_words(texts: pa.Array, gaps: np.ndarray = SPACE, lower: bool = False) -> Words:
    """Hashes of the words of each text; null texts have none.

    ``gaps`` says which bytes part words; with ``lower``, A to Z count as a to z.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = gaps[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    word = ~gap[:-1]
    starts = np.flatnonzero(word & (first[:-1] | np.concatenate([[True], gap[:-2]])[: len(data)]))
    ends = np.flatnonzero(word & (first[1:] | gap[1:])) + 1
    return Words(_spans((_BYTES[_LOWER] if lower else _BYTES)[data], starts, ends, _STEP), np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``SLICE_BYTES`` of text, so that memory doesn't grow with the batch."""
    sizes = np.cumsum(pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
        yield batch.slice(start, end - start)
