"""Token files, piece encoding, vectors, near copies and repeated passages against exact versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boxcast.llm.components import smallest_reachable
from boxcast.llm.near_copies import dart_signatures, drop_near_copies, near_copy_classes
from boxcast.llm.pieces import compile_model, encode_pieces, restores
from boxcast.llm.repeats import without_repeats
from boxcast.llm.tokens import _encoder, _marks_after_words, pack, read_tokens, unpack, write_tokens
from boxcast.llm.vectors import link_vectors

DOCUMENTS = "doc_id long, text string, source string"
FOLDER = os.environ["TOKENIZER_DIR"]


def _prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=4)) for _ in range(n)]


@pytest.mark.parametrize("n", [0, 1, 128, 1000])
def test_packed_ids_come_back(n):
    ids = np.random.default_rng(n).integers(0, 50_000, n).astype("<u4")
    ids[::97] = 2**32 - 1
    assert (unpack(pack(ids)) == ids).all() and (unpack(pack(ids), n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "word_bpe_49k.json")
    texts = [None, "", "It's  a\ntest, été 42!", "x" * 300, "<|endoftext|> a b"]
    write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "ids"), path, end_id=2)
    segments = read_tokens(spark, str(tmp_path / "ids")).orderBy("start").collect()
    ids = np.concatenate([unpack(s.ids) for s in segments]).tolist()
    model = Tokenizer.from_file(path)
    assert ids == [i for t in texts for i in [*model.encode(t or "", add_special_tokens=False).ids, 2]]
    assert [k for s in segments for k in s["keys"]] == list(range(5))


def test_words_of_letters_skip_the_whole_tokenizer_and_keep_their_ids():
    from tokenizers import Tokenizer, normalizers

    model = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    draw = random.Random(5)
    texts = ["".join(draw.choices("aBcdeTs'.,!#<|>-4é\u0301 \n", k=60)) for _ in range(300)] + ["It's the dogs', said HE'LL. <|endoftext|>. end<|endoftext|>"]
    expected = [np.array(found.ids, "<u4").tobytes() for found in model.encode_batch(texts, add_special_tokens=False)]
    assert _encoder(model.to_str())(texts) == expected
    marks = _marks_after_words(model)
    assert set(".,!'") <= set(marks) and not set("<|>") & set(marks)
    # One that keeps capitals gets every word whole.
    model.normalizer = normalizers.NFC()
    assert _marks_after_words(model) is None


def test_pieces_equal_the_reference_library_and_decode(spark):
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    texts = ["", " ", "a  b", "The quick\nbrown été 日本 😀", "<s> <0x0A>", "aaaaaaaaaaaaaaaa....", "def f():\n    return 1"]
    texts += ["".join(random.Random(i).choices("etaoinsr .-", k=40)) for i in range(200)]
    table = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in restores(encode_pieces(table, path), path).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert all(rows[i].pieces == model.encode(t) for i, t in enumerate(texts))
    assert all(r.restored for r in rows.values()) and rows[-1].pieces == []
    with open(path, "rb") as file:
        spelled = compile_model(file.read()).decode(pa.array([[], model.encode("ok")], pa.list_(pa.int32())))
    assert spelled.to_pylist() == [b"", b"ok"]


def test_linked_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    vectors = [(base[i % 40] + draw.normal(size=16) * 0.2).tolist() for i in range(300)]
    vectors += [vectors[0], None, [0.0] * 16, [float("nan")] * 16, []]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    units = np.array(vectors[:301]) / np.linalg.norm(vectors[:301], axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(301)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 0
    assert all(got[i].n_links == 0 and got[i].kept for i in range(301, 305))


def test_links_within_a_large_group_of_near_equal_vectors_are_found(spark):
    draw = np.random.default_rng(4)
    group = draw.normal(size=32) + draw.normal(size=(20_000, 32)) * 0.3
    vectors = np.concatenate([group, draw.normal(size=(1000, 32))])
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(vectors)), "embedding": vectors.tolist()}), "vec_id long, embedding array<double>")
    found = link_vectors(table).agg(F.sum("n_links")).head()[0]
    units = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    links = sum(int((units[i : i + 1000] @ units.T >= 0.9).sum()) for i in range(0, len(units), 1000)) - len(units)
    assert 0.95 * links <= found <= 1.001 * links


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 9), (8, 7), (7, 8), (6, 6), *((20, i) for i in range(21, 60))]
    got = dict(map(tuple, smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {3: 3, 4: 3, 5: 3, 9: 3, 7: 7, 8: 7, 6: 6, **dict.fromkeys(range(20, 60), 20)}


def test_dart_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(5)
    agree = []
    for _ in range(40):
        ids = draw.integers(0, 2**63, 200, dtype=np.uint64)
        weights = np.concatenate([np.full(200, 1.0), np.full(200, 2.0)])
        two = dart_signatures(np.repeat([0, 1], 200), np.concatenate([ids, ids]), weights, 2)
        agree.append((two[0] == two[1]).mean())
    assert abs(np.mean(agree) - 0.5) < 0.05


def test_near_copies_are_grouped_and_clean_texts_left_alone(spark):
    base = _prose(1, 200)
    rows = [(i, " ".join([*base[: i * 4], f"new{i}", *base[i * 4 + 1 :]]), "s") for i in range(8)]
    rows += [(100 + i, " ".join(_prose(50 + i, 200)), None) for i in range(20)]
    rows += [(200, None, "s"), (201, "", "s"), (202, "one two", "s"), (203, "one two", "s"), (204, "two one", "s")]
    table = spark.createDataFrame(rows, DOCUMENTS)
    classes = {r.doc_id: r.class_id for r in near_copy_classes(table).collect()}
    assert classes == {i: 0 if i < 8 else 202 if i == 203 else i for i, *_ in rows}
    repeated = table.union(table.limit(3)).union(spark.createDataFrame([(None, "x", "s")], DOCUMENTS))
    assert sorted((r.doc_id is None, r.doc_id) for r in drop_near_copies(repeated).collect()) == sorted(
        [(False, i) for i in set(classes.values())] + [(True, None)]
    )


def test_texts_that_drift_apart_step_by_step_are_one_class(spark):
    old, new = _prose(3, 200), _prose(4, 200)
    rows = [(i, " ".join([*new[: i * 4], *old[i * 4 :]]), "s") for i in range(50)]
    assert {r.class_id for r in near_copy_classes(spark.createDataFrame(rows, DOCUMENTS)).collect()} == {0}


def _edited(words: list[str], slots: list[int], name: str) -> list[str]:
    """``words`` with a new word in every slot of five words that is named."""
    words = list(words)
    for slot in slots:
        words[slot * 5 + 2] = f"{name}x{slot}"
    return words


def test_couples_among_many_less_similar_texts_are_found(spark):
    base, draw = _prose(5, 600), random.Random(6)
    texts = [_edited(base, draw.sample(range(120), 10), f"a{i}") for i in range(400)]
    texts += [_edited(texts[i], draw.sample(range(120), 8), f"b{i}") for i in range(20)]
    rows = [(i, " ".join(words), "s") for i, words in enumerate(texts)]
    classes = {r.doc_id: r.class_id for r in near_copy_classes(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert classes == {i: i % 400 for i in range(420)}


def test_texts_with_equal_signatures_keep_their_own_links(spark):
    rows = []
    for i in range(0, 30, 3):
        first = _prose(100 + i, 1000)
        # One word apart, so signatures are often equal; only the second is similar enough to the third.
        second = _edited(first, [0], "b")
        third = _edited(second, list(range(2, 46, 2)), "c")
        rows += [(i + k, " ".join(words), "s") for k, words in enumerate([first, second, third])]
    classes = {r.doc_id: r.class_id for r in near_copy_classes(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert classes == {i: i - i % 3 for i in range(30)}


def test_repeated_passages_go_and_the_first_copy_stays(spark):
    passage = _prose(2, 70)
    texts = [" ".join([*_prose(10 + i, 11 * i), *passage[: 70 - i], *_prose(30 + i, 20)]) for i in range(6)] + [None, "", " ".join(passage[:49])]
    texts += [" ".join(_prose(99, 60) * 2)]
    got = {r.doc_id: r for r in without_repeats(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCUMENTS)).collect()}
    seen: set[tuple] = set()
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert near_copy_classes(empty).count() == 0
    assert without_repeats(empty).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert encode_pieces(empty.withColumn("extra", F.lit(1)), os.path.join(FOLDER, "piece_bpe_32k.model")).count() == 0


def test_vectors_just_similar_enough_are_linked(spark):
    draw = np.random.default_rng(8)
    base = draw.normal(size=(1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    off = draw.normal(size=base.shape)
    off -= (off * base).sum(axis=1, keepdims=True) * base
    near = 0.905 * base + np.sqrt(1 - 0.905**2) * off / np.linalg.norm(off, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near]))]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.filter("n_links > 0").count() >= 0.97 * len(rows)
