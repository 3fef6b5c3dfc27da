"""Ranked search against scoring every document."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest

from boxcast.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_best(documents, query, k):
    held = {doc: collections.Counter(terms_of(text)) for doc, text in documents if terms_of(text)}
    n, total = len(held), sum(sum(c.values()) for c in held.values())
    scores = []
    for doc, counts in held.items():
        m, score = 10 + 90 * sum(counts.values()) * n // total, 0
        for term in set(terms_of(query)):
            df = sum(term in c for c in held.values())
            if counts[term]:
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += w * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
        if score > 0:
            scores.append((-score, doc))
    return [(rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("postings", [50, 2**20])
def test_best_documents_equal_full_scoring(spark, monkeypatch, postings):
    monkeypatch.setattr(ranking, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(ranking, "BLOCK_TERMS", 12)
    draw = np.random.default_rng(5)
    words = ["the", "The", "ÉA", "éa", "x1", *(f"w{i}" for i in range(40))]
    weights = 1 / np.arange(1, len(words) + 1)
    text = lambda size: "-".join(draw.choice(words, size, p=weights / weights.sum()))
    documents = [(i * 5 % 301, text(int(draw.integers(1, 60)))) for i in range(300)]
    documents += [(1000 + i, "same copy w30 w31") for i in range(40)] + [(2000, None), (2001, ""), (2002, " .!"), (2003, "the " * 5000)]
    queries = [(f"q{i}", text(8)) for i in range(12)] + [("copies", "copy SAME w30"), ("none", "nowhere"), ("null", None), ("blank", "?")]
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    found = collections.defaultdict(list)
    for r in ranking.best_documents(table, spark.createDataFrame(queries, "item_id string, text string"), k=5).collect():
        found[r.item_id].append((r["rank"], r.doc_id, r.score))
    assert {q: sorted(rows) for q, rows in found.items()} == {q: rows for q, t in queries if (rows := plain_best(documents, t, 5))}


def test_empty_tables_give_no_results(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranking.best_documents(documents.limit(0), queries).count() == 0
    assert ranking.best_documents(documents, queries.limit(0)).count() == 0
