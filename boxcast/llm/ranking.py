"""Ranked lexical search: the best documents for each of a set of queries.

A document's score is the sum of the impacts of the query's terms in it. Every
posting list keeps a sparse table of range maxima, so the largest impact of a
term within any interval of documents is known at once, and the sum of these
over the query's terms bounds every score in the interval. The search takes the
interval with the highest bound first, scores the document that holds its
largest impact, and splits the interval there, until no bound left can reach
the results.

Documents are searched where they lie, in blocks with a bounded number of
postings; only the best few of each block travel. Queries are taken in blocks
too, so their terms always fit into a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from boxcast.llm.hashing import hash_words, slices
from boxcast.llm.scratch import written
from boxcast.sources.tables import load

#: Bytes that part terms: ASCII characters other than letters and digits.
TERM_GAPS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: Distinct terms in a block of queries, and postings searched at once.
BLOCK_TERMS, BLOCK_POSTINGS = 2**20, 2**20
#: Intervals split at once; the search looks at no more than so many in vain.
WIDTH = 32


@dataclass
class Queries:
    """A block of queries: their keys, and their distinct terms as places in ``terms``, which is sorted."""

    keys: list[Any]
    terms: np.ndarray
    own: list[np.ndarray]


def query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """The queries in blocks of bounded size; those without a term are left out."""

    def block(keys: list[Any], own: list[np.ndarray]) -> Queries:
        terms = np.unique(np.concatenate(own))
        return Queries(keys, terms, [np.searchsorted(terms, o) for o in own])

    keys, own, size = [], [], 0
    for row in queries.select(key, text).toLocalIterator():
        found = np.unique(hash_words(pa.array([row[1]], pa.string()), TERM_GAPS, lower=True).hashes)
        if size and size + len(found) > BLOCK_TERMS:
            yield block(keys, own)
            keys, own, size = [], [], 0
        if len(found):
            keys.append(row[0]), own.append(found)
            size += len(found)
    if keys:
        yield block(keys, own)


def _matches(documents: DataFrame, terms: np.ndarray, key: str, text: str) -> DataFrame:
    """Columns doc, size, terms and counts: for each document with a term, all its terms and those among ``terms``."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for rows in slices(part, "text"):
                of = hash_words(rows.column("text"), TERM_GAPS, lower=True)
                place = np.searchsorted(terms, of.hashes)
                known = np.flatnonzero(terms[np.minimum(place, len(terms) - 1)] == of.hashes)
                row = np.searchsorted(of.ends, known, side="right") - 1
                pairs, counts = np.unique(row * len(terms) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(rows) + 1) * len(terms)).astype(np.int32))
                listed = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (pairs % len(terms), counts)]
                found = pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(of.counts), *listed], names=["doc", "size", "terms", "counts"])
                yield found.filter(pa.array(of.counts > 0))

    rows = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(batches, "doc long, size long, terms array<int>, counts array<int>")


class Postings:
    """Posting lists of a block of documents with the impact of every posting, ready for range maxima."""

    def __init__(self, row: np.ndarray, term: np.ndarray, impact: np.ndarray, rows: int, terms: int) -> None:
        self.rows = rows
        self.places = term.astype(np.int64) * rows + row
        order = np.argsort(self.places)
        self.places, self.impact = self.places[order], np.append(impact[order], 0)
        self.ends = np.searchsorted(self.places, np.arange(terms + 1) * rows)
        highest, longest = np.arange(len(order), dtype=np.int32), int(np.diff(self.ends).max(initial=1))
        levels = [highest]
        while 2 ** len(levels) <= longest:
            half = 2 ** (len(levels) - 1)
            a, b = levels[-1], np.append(levels[-1][half:], levels[-1][-half:])
            levels.append(np.where(self.impact[a] >= self.impact[b], a, b))
        self.highest = np.stack(levels)

    def _peaks(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting with the largest impact in each range; one without impact for empty ranges."""
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        last = len(self.impact) - 2
        a = self.highest[level, np.minimum(start, last)]
        b = self.highest[level, np.clip(end - (1 << level), 0, last)]
        return np.where(end > start, np.where(self.impact[a] >= self.impact[b], a, b), last + 1)

    def best(self, terms: np.ndarray, k: int, found: list[tuple[int, int]], number: np.ndarray) -> list[tuple[int, int]]:
        """``found`` (pairs of negative score and document number, in order) with this block's documents, cut to the best ``k``.

        ``number`` ranks the block's documents among equal scores, and rises.
        """
        starts, ends = self.ends[terms][None], self.ends[terms + 1][None]
        first = np.zeros(1, np.int64)
        peaks = self._peaks(starts, ends)
        while True:
            bound = self.impact[peaks].sum(axis=1)
            open_ = bound > 0
            if len(found) == k:
                score, last = -found[-1][0], found[-1][1]
                open_ &= (bound > score) | ((bound == score) & (number[np.minimum(first, self.rows - 1)] < last))
            if not open_.any():
                return found
            order = np.flatnonzero(open_)
            order = order[np.argsort(-bound[order], kind="stable")]
            now, later = order[:WIDTH], order[WIDTH:]
            # The document with the largest single impact parts the interval.
            own = peaks[now]
            top = own[np.arange(len(now)), np.argmax(self.impact[own], axis=1)]
            row = self.places[top] % self.rows
            wanted = terms * self.rows + row[:, None]
            middle = np.searchsorted(self.places, wanted)
            holds = self.places[np.minimum(middle, len(self.places) - 1)] == wanted
            scores = np.where(holds, self.impact[middle], 0).sum(axis=1)
            found = sorted([*found, *zip((-scores).tolist(), number[row].tolist(), strict=True)])[:k]
            new_starts, new_ends = np.concatenate([starts[now], middle + holds]), np.concatenate([middle, ends[now]])
            starts, ends = np.concatenate([starts[later], new_starts]), np.concatenate([ends[later], new_ends])
            first = np.concatenate([first[later], first[now], row + 1])
            peaks = np.concatenate([peaks[later], self._peaks(new_starts, new_ends)])


def _search(matches: DataFrame, queries: Queries, weights: np.ndarray, documents: int, total: int, k: int) -> DataFrame:
    """The best ``k`` documents of every task for each query: columns query (its place in the block), doc, score."""

    def block(table: pa.Table, found: list[list]) -> None:
        table = table.sort_by("doc")
        size, ends = table.column("size").to_numpy(), np.cumsum([0, *pa.compute.list_value_length(table.column("terms")).to_numpy()])
        row = np.repeat(np.arange(len(table)), np.diff(ends))
        flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy().astype(np.int64)
        term, count = flat("terms"), flat("counts")
        if not len(term):
            return
        length = 100 - 90 + 90 * size * documents // total
        postings = Postings(row, term, weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row])), len(table), len(weights))
        number = table.column("doc").to_numpy()
        for i, own in enumerate(queries.own):
            found[i] = postings.best(own, k, found[i], number)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple[int, int]]] = [[] for _ in queries.own]
        held, size = [], 0
        for part in parts:
            held.append(part)
            size += len(part.column("terms").flatten())
            if size >= BLOCK_POSTINGS:
                block(pa.Table.from_batches(held), found)
                held, size = [], 0
        if held:
            block(pa.Table.from_batches(held), found)
        rows = [(i, doc, -score) for i, own in enumerate(found) for score, doc in own]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["query", "doc", "score"])

    return matches.mapInArrow(batches, "query long, doc long, score long")


def best_documents(
    documents: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each query: the query's key, rank (from 1), the document's key and its score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to
    Z lower-cased. A term weighs more the fewer documents hold it; its impact
    grows with its count in a document and falls with the document's length
    relative to the mean. Only scores above 0 count; equal scores go by
    ascending document key, which must be a whole number. Null and empty texts
    hold no terms and match nothing; a null document key is never returned;
    repeated documents take ranks of their own, and each row of ``queries`` is
    answered by itself, so repeated rows repeat their results.
    """
    spark = documents.sparkSession
    id_type = queries.schema[query_key].dataType
    schema = f"query long, `{query_key}` {id_type.simpleString()}"
    results = None
    for block in query_blocks(queries, query_key, query_text):
        matches = written(_matches(documents.filter(F.col(key).isNotNull()), block.terms, key, text), "term-matches")
        n, total = matches.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).head()
        weights = np.zeros(len(block.terms), np.int64)
        for term, held in matches.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * held + 1)))
        found = _search(matches, block, weights, n, total, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(block.keys)), pa.int64()), query_key: pa.array(block.keys, to_arrow_type(id_type))}), schema)
        part = ranked.join(names, "query").select(query_key, "rank", F.col("doc").alias(key), "score")
        results = part if results is None else results.union(part)
    if results is None:
        return spark.createDataFrame([], f"`{query_key}` {id_type.simpleString()}, rank int, `{key}` long, score long")
    return results


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return best_documents(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
