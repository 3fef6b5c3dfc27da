"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is found the way the runs theorem proves it can be. The suffix tree of
the text and that of its reversal, both grown by Ukkonen's algorithm and toured
once, tell in constant time how far two places of the text agree to the right
and to the left. The longest Lyndon word that starts at each place, for an
order of the words and for the opposite order, is a candidate for a run's root;
extending it both ways by its own length gives the run.

Words of a long enough run stand in short windows that recur in the text, so
trees are only grown over the stretches that such windows cover.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxcast.llm.hashing import Words, hash_words, mixed, slices
from boxcast.llm.text import words, words_outside

FOUND = "struct<runs:array<struct<start:int,length:int,period:int>>,repeats:array<struct<start:int,end:int>>>"


@dataclass
class SuffixTree:
    """Nodes of a suffix tree: where the word sequence on the edge into each begins and ends, and the edges out of it."""

    first: list[int]
    last: list[int]
    edges: dict[int, int]
    letters: int


def suffix_tree(text: list[int], letters: int) -> SuffixTree:
    """Ukkonen's tree of ``text``, whose numbers lie below ``letters`` and whose last one occurs once."""
    size = len(text)
    first, last, link, edges = [0], [0], [0], {}
    node = edge = depth = waiting = 0
    for place, letter in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not depth:
                edge = place
            key = node * letters + text[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(first)
                first.append(place), last.append(size), link.append(0)
                if unlinked:
                    link[unlinked] = node
                unlinked = node
            else:
                start = first[child]
                length = min(last[child], place + 1) - start
                if depth >= length:
                    edge, depth, node = edge + length, depth - length, child
                    continue
                if text[start + depth] == letter:
                    depth += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                middle = len(first)
                first.append(start), last.append(start + depth), link.append(0)
                edges[key] = middle
                edges[middle * letters + letter] = middle + 1
                first.append(place), last.append(size), link.append(0)
                first[child] = start + depth
                edges[middle * letters + text[start + depth]] = child
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth -= 1
                edge = place - waiting + 1
    return SuffixTree(first, last, edges, letters)


def tour(tree: SuffixTree) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in alphabetical order, and how deep the lowest common ancestor of each and the one before it lies."""
    keys = np.fromiter(tree.edges, np.int64, len(tree.edges))
    parents, letters = np.divmod(keys, tree.letters)
    order = np.lexsort((-letters, parents))
    children = np.fromiter(tree.edges.values(), np.int64, len(keys))[order].tolist()
    begins = np.searchsorted(parents[order], np.arange(len(tree.first) + 1)).tolist()
    first, last = tree.first, tree.last
    suffixes, shared, low = [], [], 0
    stack = [(child, 0) for child in children[: begins[1]]]
    while stack:
        node, depth = stack.pop()
        low = min(low, depth)
        begin, end = begins[node], begins[node + 1]
        if begin == end:
            suffixes.append(first[node] - depth)
            shared.append(low)
            low = depth
        else:
            depth += last[node] - first[node]
            stack += [(child, depth) for child in children[begin:end]]
    return np.array(suffixes), np.array(shared)


class Agreement:
    """How many words two suffixes of a text have in common, in constant time for each pair."""

    def __init__(self, text: np.ndarray) -> None:
        letters = int(text.max()) + 2
        suffixes, shared = tour(suffix_tree([*(text + 1).tolist(), 0], letters))
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.lowest = [shared.astype(np.int32)]
        while 2 ** len(self.lowest) <= len(shared):
            below, half = self.lowest[-1], 2 ** (len(self.lowest) - 1)
            self.lowest.append(np.minimum(below[:-half], below[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words of suffixes ``a`` and ``b``, which differ; the suffix at the text's end is empty."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - 2**k])
        return found


def _next_smaller(values: list[int]) -> np.ndarray:
    """For each place, the next one with a smaller value, or the end."""
    found, open_ = [len(values)] * len(values), []
    for place, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = place
        open_.append(place)
    return np.array(found)


def find_runs(text: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of the numbers in ``text``, by start and period."""
    size = len(text)
    after, before = Agreement(text), Agreement(text[::-1])
    rank = after.rank[:size]
    end, end_opposite = _next_smaller(rank.tolist()), _next_smaller((-rank).tolist())
    # In the opposite order the text's end is the largest letter, so no root reaches it.
    inside = np.flatnonzero(end_opposite < size)
    start, end = np.append(np.arange(size), inside), np.append(end, end_opposite[inside])
    short = (end - start) * min_periods <= size
    start, end = start[short], end[short]
    left, period = before(size - start, size - end), end - start
    length = left + period + after(start, end)
    long = length >= np.maximum(min_length, min_periods * period)
    found = np.unique(np.stack([start - left, period, length], axis=1)[long], axis=0)
    return found[:, [0, 2, 1]]


def _stretches(of: Words, min_length: int, min_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the word windows that recur in their own text lie side by side for ``min_length`` words or more.

    All windows of this size inside a run recur one period before or after.
    """
    starts, hashes = of.windows(size := min_length - 2 * min_length // min_periods + 1)
    text = np.searchsorted(of.ends, starts, side="right")
    hashes = hashes ^ mixed(text.astype(np.uint64))
    order = np.argsort(hashes)
    equal = np.diff(hashes[order]) == 0
    recurs = np.zeros(len(starts), bool)
    recurs[order[1:][equal]] = recurs[order[:-1][equal]] = True
    starts, text = starts[recurs], text[recurs]
    new = (np.diff(starts) > size) | (np.diff(text) > 0)
    begins, ends = starts[np.append(True, new)[: len(starts)]], starts[np.append(new, True)[: len(starts)]] + size
    long = ends - begins >= min_length
    return begins[long], ends[long]


def _repeats(runs: np.ndarray) -> list[dict[str, int]]:
    """Ranges of words that some run holds after its first period."""
    merged: list[dict[str, int]] = []
    for start, end in sorted(zip((runs[:, 0] + runs[:, 2]).tolist(), (runs[:, 0] + runs[:, 1]).tolist(), strict=True)):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def periodic_runs(text: Column, min_length: int = 24, min_periods: int = 3) -> Column:
    """The periodic runs of each text, as a struct of ``runs`` and ``repeats``.

    A run is a stretch of at least ``min_length`` consecutive words in which
    words ``period`` apart are equal, for the smallest such period, which fits
    in ``min_periods`` times or more, and which no neighbouring word extends.
    ``runs`` lists start (a word number from 0), length and period by start and
    period; ``repeats`` are the ranges of words (end exclusive) that runs hold
    after their first period. Null, empty and short texts have none. Rows
    are independent, so repeated rows get the same runs.
    """

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows: list[dict[str, list]] = [{"runs": [], "repeats": []} for _ in range(len(texts))]
        done = 0
        for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            of = hash_words(part.column("text"))
            runs: dict[int, list[np.ndarray]] = {}
            for begin, end in zip(*_stretches(of, min_length, min_periods), strict=True):
                row = int(np.searchsorted(of.ends, begin, side="right")) - 1
                numbers = np.unique(of.hashes[begin:end], return_inverse=True)[1]
                runs.setdefault(row, []).append(find_runs(numbers, min_length, min_periods) + [begin - of.ends[row], 0, 0])
            for row, own in runs.items():
                own = np.concatenate(own)
                rows[done + row] = {
                    "runs": [dict(zip(("start", "length", "period"), run, strict=True)) for run in own.tolist()],
                    "repeats": _repeats(own),
                }
            done += len(part)
        kind = pa.struct([(name, pa.list_(pa.struct([(f, pa.int32()) for f in fields]))) for name, fields in
                          (("runs", ("start", "length", "period")), ("repeats", ("start", "end")))])
        return pa.array(rows, kind)

    return found(text)


def collapsed(text: Column, found: Column) -> Column:
    """``text`` with one period left of every run, its words joined by one blank; ``found`` comes from ``periodic_runs``."""
    return F.array_join(words_outside(words(text), found["repeats"]), " ")


def run_digests(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its number of runs, its most repetitive run, and checksums of all runs and of the collapsed text.

    The most repetitive run has the greatest length / period; of equal ones,
    the one that starts first, then the one with the smallest period.
    """
    found = documents.select(F.col(key), F.col(text).alias("text"), periodic_runs(F.col(text)).alias("found"))
    runs = F.col("found.runs")
    best = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"])))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        key,
        F.size(runs).cast("long").alias("n_runs"),
        *[F.col(f"best.{name}").cast("long").alias(name) for name in ("start", "length", "period")],
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2(collapsed(F.col("text"), F.col("found")), 256).alias("collapsed_sha256"),
    )
