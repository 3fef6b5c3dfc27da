"""Moments and exact medians of many columns at once.

Partitions return a few numbers for each feature, and Spark adds them up, so
neither the number of rows nor that of distinct values weighs on one task. A
median is selected by counting: every round counts the values between evenly
spaced probes for all features together and goes on with the gap that holds
the middle value, until only one value is left there.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gaps that each round of a selection tells apart.
GAPS = 64


@dataclass(frozen=True)
class Moments:
    """Finite values of a feature: how many, their mean, sum of squared deviations, smallest and largest."""

    count: int = 0
    mean: float = 0.0
    squares: float = 0.0
    low: float | None = None
    high: float | None = None

    def filled(self, value: float, times: int) -> "Moments":
        """As if ``value`` had occurred ``times`` more often."""
        if not times:
            return self
        count = self.count + times
        gap = value - self.mean if self.count else 0.0
        ends = [value, *(v for v in (self.low, self.high) if v is not None)]
        mean = self.mean + gap * times / count if self.count else value
        return Moments(count, mean, self.squares + gap * gap * self.count * times / count, min(ends), max(ends))

    @property
    def deviation(self) -> float:
        """Population standard deviation."""
        return 0.0 if self.low == self.high else (self.squares / self.count) ** 0.5


def packed(df: DataFrame, features: list[str]) -> DataFrame:
    """The features as one array column, which several passes read faster than hundreds of columns."""
    return df.select(F.array(*[F.col(f"`{c}`").cast("double") for c in features]).alias("values"))


def _per_feature(values: DataFrame, size: int, wanted: Iterable[int], rows: Callable[[int, np.ndarray], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``rows(number of the feature, its finite values)`` gives for each batch of each wanted feature."""
    # The functions of this module travel with the task, so workers need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names, wanted = [part.split()[0] for part in schema.split(", ")], list(wanted)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            every = part.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).T
            found = []
            for i in wanted:
                own = every[i][np.isfinite(every[i])]
                if len(own):
                    found += rows(i, own)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=names)

    return values.mapInArrow(batches, schema)


def moments(values: DataFrame, features: list[str]) -> dict[str, Moments]:
    """Moments of the finite values of each of the :func:`packed` features, in one pass."""
    if not features:
        return {}
    # Sums are taken around some value of each feature, so that large values with small deviations keep their digits.
    some = values.head()
    around = [v if v is not None and np.isfinite(v) else 0.0 for v in (some[0] if some else [None] * len(features))]

    def sums(i: int, own: np.ndarray) -> Iterator[tuple]:
        off = own - around[i]
        yield i, len(own), float(off.sum()), float(off @ off), float(own.min()), float(own.max())

    parts = _per_feature(values, len(features), range(len(features)), sums, "feature long, n long, total double, squares double, low double, high double")
    found = parts.groupBy("feature").agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.min("low"), F.max("high")).collect()
    out = {c: Moments() for c in features}
    for i, n, total, squares, low, high in found:
        out[features[i]] = Moments(n, around[i] + total / n, max(0.0, squares - total * total / n), low, high)
    return out


def medians(values: DataFrame, known: dict[str, Moments]) -> dict[str, float | None]:
    """Exact median of each feature's finite values; the mean of the two middle ones for an even count, None without any.

    ``known`` comes from :func:`moments` of the same rows.
    """
    # For each feature and wanted place in order: where the value lies, and its place among the values there.
    open_ = {(i, place): (m.low, m.high, place) for i, m in enumerate(known.values()) if m.count for place in {(m.count - 1) // 2, m.count // 2}}
    found: dict[tuple[int, int], float] = {}
    steps = np.arange(1, GAPS) / GAPS
    while True:
        found |= {target: low for target, (low, high, _) in open_.items() if low == high}
        open_ = {target: at for target, at in open_.items() if target not in found}
        if not open_:
            break
        ranges = sorted({(i, low, high) for (i, _), (low, high, _) in open_.items()})
        of: dict[int, list[tuple[int, float, float]]] = {}
        for number, (i, low, high) in enumerate(ranges):
            of.setdefault(i, []).append((number, low, high))

        def counts(i: int, own: np.ndarray, of: dict = of) -> Iterator[tuple]:
            for number, low, high in of[i]:
                inside = np.sort(own[(own >= low) & (own <= high)])
                # The largest value is a gap of its own, so every round leaves fewer values.
                edges = np.append(low * (1 - steps) + high * steps, high)
                starts = np.append(0, np.searchsorted(inside, edges))
                ends = np.append(starts[1:], len(inside))
                for gap in np.flatnonzero(ends > starts).tolist():
                    yield number, gap, int(ends[gap] - starts[gap]), float(inside[starts[gap]]), float(inside[ends[gap] - 1])

        parts = _per_feature(values, len(known), of, counts, "range long, gap long, n long, low double, high double")
        gaps: dict[int, list[tuple]] = {}
        for row in parts.groupBy("range", "gap").agg(F.sum("n"), F.min("low"), F.max("high")).collect():
            gaps.setdefault(row[0], []).append(tuple(row[1:]))
        number_of = {r: number for number, r in enumerate(ranges)}
        for (i, place), (low, high, rank) in open_.items():
            for _, n, gap_low, gap_high in sorted(gaps[number_of[i, low, high]]):
                if rank < n:
                    open_[i, place] = (gap_low, gap_high, rank)
                    break
                rank -= n
    middle = lambda i, n: (found[i, (n - 1) // 2] + found[i, n // 2]) / 2
    return {c: middle(i, m.count) if m.count else None for i, (c, m) in enumerate(known.items())}
