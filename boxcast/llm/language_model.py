"""Texts scored with an interpolated modified Kneser-Ney model of word pairs, counted over the whole corpus.

The vocabulary and the pairs of a large corpus fit into no single worker, so
neither the counts nor the model ever stand in one place:

1. Documents are packed into blocks of word numbers, each block with its own
   sorted word hashes.
2. Every block sends its distinct pairs, with their counts in training texts,
   to the parts that ranges of pairs belong to. A part merges them into sorted
   hash arrays, keeps these in a file that the worker maps into memory, and
   looks up the counts of all pairs that each block asked for.
3. In the same way, parts by word add up what is known of each word: how many
   words it follows, how often it occurs, how many words follow it.
4. Each block scores its documents from the answers.

A word that takes a large share of the corpus has its pairs spread over several
parts.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxcast.llm.hashing import hash_words, mixed, slices
from boxcast.llm.scratch import written
from boxcast.sources.tables import load

#: Text bytes in a block of documents, and tokens whose pairs one part holds.
BLOCK_BYTES, PART_TOKENS = 3 * 2**21, 2**21
#: A word with more than this share of a block's tokens may have its pairs spread.
COMMON = 1 / 512
#: Word hashes keep their upper six bytes.
WORD_BITS = np.uint64(2**64 - 2**16)
#: Stands before the first word of a text and after its last one.
END = np.uint64(0x0DDBA11 << 32)
#: What is known of a word: words it follows, occurrences, and words that follow it once, twice and more often.
FACTS = 5

SENT = "part int, block long, place long, before binary, sizes binary, after binary, counts binary"
ANSWERS = "part int, block long, place long, words binary, numbers binary, totals array<long>"
SCORES = "held_out boolean, n_tokens long, n_known long, base_score double, score double"
SENT_NAMES = [column.split()[0] for column in SENT.split(", ")]
ANSWER_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("place", pa.int64()), ("words", pa.binary()), ("numbers", pa.binary()), ("totals", pa.list_(pa.int64()))])


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, mostly small or repeated, compressed behind their count."""
    return len(values).to_bytes(8, "little") + pa.compress(values.astype(np.int64).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), codec="zstd"), np.int64)


def _six_bytes(words: np.ndarray) -> bytes:
    return words.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _words(data: bytes) -> np.ndarray:
    full = np.zeros((len(data) // 6, 8), np.uint8)
    full[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return full.view(np.uint64).ravel()


def _mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in a nameless scratch file mapped into memory; it goes when the array or the worker does."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r")


def _rows(parts: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, as each can hold a whole block."""
    return (part.slice(i, 1).to_pylist()[0] for part in parts for i in range(len(part)))


def _changes(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _blocks(documents: DataFrame) -> DataFrame:
    """Blocks of tokens from columns doc, text and training."""

    def block(number: int, held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        rows, hashes, counts = zip(*held, strict=True)
        counts = np.concatenate(counts)
        words, tokens, often = np.unique(np.insert(np.concatenate(hashes), np.cumsum(counts), END), return_inverse=True, return_counts=True)
        common = np.flatnonzero(often > COMMON * len(tokens))
        listed = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        column = lambda name: listed(pa.concat_arrays([r.column(name) for r in rows]))
        row = {
            "docs": column("doc"),
            "training": column("training"),
            "block": pa.array([TaskContext.get().partitionId() << 32 | number]),
            "ends": listed(pa.array(np.cumsum(counts + 1))),
            "words": pa.array([_six_bytes(words)]),
            "tokens": pa.array([_packed(tokens)]),
            "common": listed(pa.StructArray.from_arrays([pa.array(words[common].view(np.int64)), pa.array(often[common])], ["word", "count"])),
        }
        return pa.RecordBatch.from_arrays(list(row.values()), names=list(row))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        for part in parts:
            for rows in slices(part, "text") if len(part) else ():
                of = hash_words(rows.column("text"), lower=True)
                held.append((rows.select(["doc", "training"]), of.hashes & WORD_BITS, of.counts))
                size += int(rows.column("text").nbytes)
                if size > BLOCK_BYTES:
                    yield block(number, held)
                    held, size, number = [], 0, number + 1
        if held:
            yield block(number, held)

    schema = (
        f"docs array<{documents.schema['doc'].dataType.simpleString()}>, training array<boolean>, block long, ends array<long>, "
        "words binary, tokens binary, common array<struct<word:long,count:long>>"
    )
    return documents.mapInArrow(batches, schema)


def _pairs(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it, as one number; pairs sort by it as by their words' hashes."""
    return np.append(np.searchsorted(words, END), tokens[:-1]) * len(words) + tokens


def _cuts(parts: int, common: list[tuple[int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Where each part but the first begins, as the hashes of a pair; ``common`` has words and their shares."""
    even = lambda n: [2**64 * i // n for i in range(1, n)]
    cuts = sorted([(word, 0) for word in even(parts)] + [(word, after) for word, share in common for after in even(1 + int(share * parts))])
    return np.array([word for word, _ in cuts], np.uint64), np.array([after for _, after in cuts], np.uint64)


def _ask_pairs(cuts: tuple[np.ndarray, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sends the distinct pairs of each block, with their counts in training texts, to the parts."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(parts):
            words, tokens = _words(row["words"]), _unpacked(row["tokens"])
            learnt = np.repeat(np.array(row["training"]), np.diff(row["ends"], prepend=0))
            pairs = np.sort(_pairs(words, tokens) << 1 | learnt)
            starts = _changes(pairs >> 1)
            counts, pairs = np.add.reduceat(pairs & 1, starts), pairs[starts] >> 1
            place = np.searchsorted(words, cuts[0])
            split = words[np.minimum(place, len(words) - 1)] == cuts[0]
            ends = np.searchsorted(pairs, place * len(words) + np.where(split, np.searchsorted(words, cuts[1]), 0))
            rows = []
            for number, (start, end) in enumerate(zip([0, *ends], [*ends, len(pairs)], strict=True)):
                if start < end:
                    before, after = np.divmod(pairs[start:end], len(words))
                    begins = _changes(before)
                    sizes = np.diff(begins, append=end - start)
                    found = (_six_bytes(words[before[begins]]), _packed(sizes), _six_bytes(words[after]), _packed(counts[start:end]))
                    rows.append((number, row["block"], int(start), *found))
            kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=SENT_NAMES)

    return batches


def _by_word(words: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """Sorted words by the part that knows them: part, first place and end."""
    ends = np.searchsorted(words, np.array([2**64 * i // parts for i in range(1, parts)], np.uint64))
    return ((part, int(a), int(b)) for part, (a, b) in enumerate(zip([0, *ends], [*ends, len(words)], strict=True)) if a < b)


def _answer_pairs(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Merges the pairs of a part, answers the blocks, and passes on what the pairs say about their words."""

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        before = [np.repeat(_words(r["before"]), _unpacked(r["sizes"])) for r in rows]
        after = [_words(r["after"]) for r in rows]
        hashes = [mixed(b) + a for b, a in zip(before, after, strict=True)]
        every = np.concatenate(hashes)
        order = np.argsort(every)
        starts = _changes(every[order])
        first = order[starts]
        keys = _mapped(every[first])
        del every
        counts = np.add.reduceat(np.concatenate([_unpacked(r["counts"]) for r in rows])[order], starts)
        known = _mapped(counts)
        del order, starts
        answers = [
            {"block": r["block"], "place": r["place"], "numbers": _packed(known[np.searchsorted(keys, asked)])}
            for r, asked in zip(rows, hashes, strict=True)
        ]
        seen = counts > 0
        before, after, counts = np.concatenate(before)[first][seen], np.concatenate(after)[first][seen], counts[seen]
        words = np.unique(np.append(before, after))
        b, a = np.searchsorted(words, before), np.searchsorted(words, after)
        total = lambda at, weights=None: np.bincount(at, weights, len(words))
        facts = np.stack([total(a), total(b, counts), total(b, counts == 1), total(b, counts == 2), total(b, counts > 2)], axis=1)
        answers += [{"part": p, "words": _six_bytes(words[i:j]), "numbers": _packed(facts[i:j].ravel())} for p, i, j in _by_word(words, parts)]
        answers.append({"totals": [int((counts == k).sum()) for k in range(1, 5)]})
        return pa.Table.from_pylist(answers, ANSWER_SCHEMA)

    return answer


def _ask_words(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(tables):
            words = _words(row["words"])
            asked = [{"part": p, "block": row["block"], "place": i, "words": _six_bytes(words[i:j])} for p, i, j in _by_word(words, parts)]
            yield pa.RecordBatch.from_pylist(asked, ANSWER_SCHEMA)

    return batches


def _answer_words(table: pa.Table) -> pa.Table:
    """Adds up the facts about the words of a part and answers the blocks."""
    rows = table.to_pylist()
    told = [r for r in rows if r["block"] is None]
    words = np.concatenate([np.zeros(0, np.uint64), *[_words(r["words"]) for r in told]])
    facts = np.concatenate([np.zeros((0, FACTS), np.int64), *[_unpacked(r["numbers"]).reshape(-1, FACTS) for r in told]])
    order = np.argsort(words)
    starts = _changes(words[order])
    facts = np.add.reduceat(facts[order], starts, axis=0) if len(starts) else facts
    # One more row, without facts, stands for words that no training text holds.
    keys, known = _mapped(words[order][starts]), np.append(facts, np.zeros((1, FACTS), np.int64), axis=0)
    answers = []
    for r in rows:
        if r["block"] is not None:
            asked = _words(r["words"])
            at = np.searchsorted(keys, asked)
            if len(keys):
                at = np.where(keys[np.minimum(at, len(keys) - 1)] == asked, at, len(keys))
            answers.append({"block": r["block"], "place": r["place"], "numbers": _packed(known[at].ravel())})
    follows = facts[:, 0]
    answers.append({"totals": [*[int((follows == k).sum()) for k in range(1, 5)], len(facts), int(follows.sum()), int(facts[:, 1].sum())]})
    return pa.Table.from_pylist(answers, ANSWER_SCHEMA)


def discounts(n: list[int]) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    found, ratio = [0.0], n[0] / max(1, n[0] + 2 * n[1])
    for k in (1, 2, 3):
        ideal = k - (k + 1) * ratio * n[k] / n[k - 1] if n[k - 1] else found[-1]
        found.append(min(max(ideal, 0.1), k))
    return np.array(found)


def _score(pair_totals: list[int], word_totals: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores the documents of each block from the answers it got."""
    cut, cut_word = discounts(pair_totals), discounts(word_totals)
    once, twice, _, _, n_words, n_pairs, n_tokens = word_totals
    rest = (cut_word[1:] @ [once, twice, n_words - once - twice]) / n_pairs if n_pairs else 1.0

    def joined(answers: list[dict]) -> np.ndarray:
        return np.concatenate([_unpacked(a["numbers"]) for a in sorted(answers, key=lambda a: a["place"])])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i, row in enumerate(_rows([part.drop_columns(["docs"])])):
                words, tokens = _words(row["words"]), _unpacked(row["tokens"])
                pairs = _pairs(words, tokens)
                pair = joined(row["pairs"])[np.unique(pairs, return_inverse=True)[1]]
                follows, occurs, *followers = joined(row["facts"]).reshape(-1, FACTS).T
                alone = np.maximum(follows - cut_word[np.minimum(follows, 3)], 0) / max(1, n_pairs) + rest / (n_words + 1)
                before = pairs // len(words)
                seen = np.maximum(occurs, 1)
                back = np.where(occurs > 0, (cut[1:] @ np.stack(followers)) / seen, 1)
                chance = np.maximum(pair - cut[np.minimum(pair, 3)], 0) / seen[before] + back[before] * alone[tokens]
                base = np.log10((occurs + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
                starts = np.array([0, *row["ends"][:-1]])
                total = lambda values: pa.array(np.add.reduceat(values, starts))
                held_out = pa.array(~np.array(row["training"]))
                found = [held_out, pa.array(np.diff(row["ends"], prepend=0)), total((occurs[tokens] > 0).astype(np.int64)), total(base[tokens]), total(np.log10(chance))]
                names = ["doc", *[column.split()[0] for column in SCORES.split(", ")]]
                yield pa.RecordBatch.from_arrays([part.column("docs")[i].values, *found], names=names)

    return batches


def _sums(answers: DataFrame, size: int) -> list[int]:
    return [n or 0 for n in answers.agg(*[F.sum(F.col("totals")[i]) for i in range(size)]).head()]


def score_texts(documents: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text under a model that learns from the rows where ``training`` holds.

    Tokens are the words, with A to Z lower-cased, and one end of text. Columns:
    the key, held_out (not learnt from), n_tokens, n_known (tokens that occur in
    training texts), train_tokens, base_score (words by themselves, each count
    raised by a half) and score. Null and empty texts hold only their end; a
    null ``training`` counts as false; repeated rows are learnt from and scored
    each time. Without training texts, all probabilities are 1.
    """
    rows = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    blocks = written(_blocks(rows), "token-blocks")
    size = blocks.agg(F.coalesce(F.sum(F.element_at("ends", -1)), F.lit(0))).head()[0]
    parts = 1 + size // PART_TOKENS
    often = blocks.select(F.explode("common").alias("common")).groupBy("common.word").agg(F.sum("common.count").alias("count"))
    common = [(word % 2**64, count / size) for word, count in often.filter(F.col("count") > size * max(COMMON / 2, 1 / parts)).toLocalIterator()]

    asked = blocks.select("block", "ends", "training", "words", "tokens").mapInArrow(_ask_pairs(_cuts(parts, common)), SENT)
    pairs = written(asked.groupBy("part").applyInArrow(_answer_pairs(parts), ANSWERS), "pair-counts")
    told = pairs.filter("part IS NOT NULL").union(blocks.select("block", "words").mapInArrow(_ask_words(parts), ANSWERS))
    words = written(told.groupBy("part").applyInArrow(_answer_words, ANSWERS), "word-counts")

    word_totals = _sums(words, 7)
    answers = lambda table, name: table.filter("block IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("place", "numbers")).alias(name))
    complete = blocks.drop("common").join(answers(pairs, "pairs"), "block").join(answers(words, "facts"), "block")
    scored = complete.mapInArrow(_score(_sums(pairs, 4), word_totals), f"doc {rows.schema['doc'].dataType.simpleString()}, {SCORES}")
    return scored.select(
        F.col("doc").alias(key), "held_out", "n_tokens", "n_known", F.lit(word_totals[-1]).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one in five, drawn by a checksum of its id, is held out of training."""
    documents = load(spark, folder, "documents")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1)
