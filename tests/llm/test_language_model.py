"""The word pair model against one counted and smoothed in plain Python."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxcast.llm import language_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens_of(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(text or "")] + [None]


def plain_scores(rows):
    """Per text: tokens, known tokens, base score and score."""
    learnt = [tokens_of(text) for _, text, training in rows if training]
    pairs = collections.Counter(p for t in learnt for p in zip([None, *t], t))
    single = collections.Counter(w for t in learnt for w in t)
    follows = collections.Counter(b for _, b in pairs)
    amount = lambda counts: [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    cut, cut_word = language_model.discounts(amount(pairs)), language_model.discounts(amount(follows))
    total = sum(single.values())

    def chance(a, b):
        rest = sum(cut_word[min(c, 3)] for c in follows.values()) / len(pairs)
        alone = max(follows[b] - cut_word[min(follows[b], 3)], 0) / len(pairs) + rest / (len(follows) + 1)
        if not single[a]:
            return alone
        back = sum(cut[min(c, 3)] for (first, _), c in pairs.items() if first == a) / single[a]
        return max(pairs[a, b] - cut[min(pairs[a, b], 3)], 0) / single[a] + back * alone

    # A known word's chances, with those of one word never seen, add up to 1.
    assert sum(chance(None, b) for b in [*follows, "never seen"]) == pytest.approx(1)
    for key, text, training in rows:
        t = tokens_of(text)
        base = sum(math.log10((single[w] + 0.5) / (total + 0.5 * (len(single) + 1))) for w in t)
        yield key, (not training, len(t), sum(single[w] > 0 for w in t), total), (base, sum(math.log10(chance(*p)) for p in zip([None, *t], t)))


@pytest.mark.parametrize("part_tokens", [60, 2**22])
def test_scores_equal_plain_python(spark, monkeypatch, part_tokens):
    monkeypatch.setattr(language_model, "PART_TOKENS", part_tokens)
    draw = np.random.default_rng(1)
    words = ["the", "The", "É", "é", *(f"w{i}" for i in range(30))]
    weights = 1 / np.arange(1, len(words) + 1)
    rows = [(i, " ".join(draw.choice(words, draw.integers(1, 30), p=weights / weights.sum())), i % 5 != 1) for i in range(60)]
    rows += [(100, None, True), (101, "", False), (102, "the the\tthe \n" * 30, True), (103, "unseen words only", False), (103, "unseen words only", False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(3)
    found = sorted((r.doc_id, r) for r in language_model.score_texts(table, F.col("training")).collect())
    for (key, counts, scores), (doc, r) in zip(plain_scores(rows), found, strict=True):
        assert (doc, (r.held_out, r.n_tokens, r.n_known, r.train_tokens)) == (key, counts)
        assert (r.base_score, r.score) == pytest.approx(scores)


def test_empty_tables_and_missing_training_texts(spark):
    table = spark.createDataFrame([("a", "some text")], "doc_id string, text string")
    assert language_model.score_texts(table.limit(0), F.lit(True)).count() == 0
    row = language_model.score_texts(table, F.lit(None).cast("boolean")).head()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (True, 3, 0, 0, 0, 0)
