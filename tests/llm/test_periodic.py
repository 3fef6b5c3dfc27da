"""Periodic runs against a brute-force search."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxcast.llm.periodic import Agreement, collapsed, find_runs, periodic_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, min_length=24, min_periods=3):
    """Every maximal stretch, tried period by period; a stretch with a smaller period is left to that one."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(min_length, min_periods * period) and not any(
                    s <= start and start + length <= s + n for (s, n), p in found.items() if period % p == 0
                ):
                    found[start, length] = period
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_agreement_equals_word_by_word_comparison():
    text = np.random.default_rng(0).integers(0, 2, 200)
    agree = Agreement(text)
    a, b = np.triu_indices(201, 1)
    plain = [next((k for k in range(201) if max(i, j) + k == 200 or text[i + k] != text[j + k])) for i, j in zip(a, b, strict=True)]
    assert agree(a, b).tolist() == plain


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_equal_brute_force(letters):
    draw = np.random.default_rng(letters)
    for size in (1, 2, 7, 30, 120):
        for _ in range(15):
            text = draw.integers(0, letters, size)
            assert [tuple(r) for r in find_runs(text, 4, 2).tolist()] == plain_runs(text.tolist(), 4, 2)


def test_runs_and_collapsed_texts_of_documents(spark):
    draw = np.random.default_rng(3)
    texts = [None, "", " \t\n", "a " * 23, "a " * 24, "x y " * 40 + "x", "a b c\n" * 8 + "d " * 30 + "a b c " * 9, "é\x0b" * 50]
    for _ in range(60):
        parts = [" ".join(draw.choice(list("abcde"), draw.integers(1, 12))) + " " for _ in range(6)]
        texts.append("".join(p * int(draw.integers(1, 9)) for p in parts))
    texts.append(" ".join(f"w{i % 997}" for i in range(4000)))
    table = spark.createDataFrame([*enumerate(texts), *enumerate(texts[:9])], "doc_id long, text string").withColumn("runs", F.lit("own"))
    digests = {r.doc_id: r for r in run_digests(table).collect()}
    for row in table.select("doc_id", "text", periodic_runs(F.col("text")).alias("f")).withColumn("left", collapsed(F.col("text"), F.col("f"))).collect():
        words = WORD.findall(row.text or "")
        expected = plain_runs(words)
        assert [tuple(r) for r in row.f.runs] == expected
        assert row.left == plain_collapse(words, expected)
        got = digests[row.doc_id]
        best = min(expected, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (got.n_runs, got.start, got.length, got.period) == (len(expected), *best)
        assert got.exponent_milli == (1000 * best[1] // best[2] if expected else None)
        assert got.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in expected).encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(row.left.encode()).hexdigest()
    assert run_digests(table.limit(0)).count() == 0
