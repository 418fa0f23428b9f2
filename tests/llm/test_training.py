"""Packing, token files and the quality model."""

from __future__ import annotations

import os
import random
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm import packing, quality, token_files


def test_packing_places_every_character_once_without_conflicts(spark):
    rnd = random.Random(1)
    texts = {i: "x" * rnd.choice([0, 5, 5, 40, 99, 100, 250, 1000]) + str(i % 50) for i in range(600)}
    source = {i: rnd.choice(["a", "a", "b", "c", None]) for i in texts}
    docs = spark.createDataFrame([(i, t, source[i], 1) for i, t in texts.items()] + [(-1, None, "a", 1)],
                                 "doc_id long, text string, source string, used int")
    bins = packing.pack(docs, capacity=100).collect()
    covered = defaultdict(list)
    for b in bins:
        assert b.used == sum(p.size for p in b.pieces) <= 100
        assert len({texts[p.doc_id] for p in b.pieces}) == len(b.pieces)
        assert max(Counter(source[p.doc_id] for p in b.pieces if source[p.doc_id]).values(), default=0) <= packing.SOURCE_LIMIT
        for p in b.pieces:
            covered[p.doc_id].append((p.start, p.start + p.size))
    for i, text in texts.items():
        parts = sorted(covered[i])
        assert [a for a, _ in parts] == [0, *(e for _, e in parts[:-1])] and parts[-1][1] == len(text)
    assert packing.pack(docs.limit(0)).count() == 0


def test_short_pieces_fill_the_gaps_of_long_ones_in_every_lot(spark, monkeypatch):
    monkeypatch.setattr(packing, "LOT", 200)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        docs = spark.createDataFrame([(i, f"{i:04}".ljust(30 if i % 2 else 70, "x"), None) for i in range(6000)],
                                     "doc_id long, text string, source string")
        bins = packing.pack(docs, capacity=100).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sum(b.used for b in bins) == 300_000
    assert len(bins) < 3300  # 3000 at best


def test_packing_takes_the_tightest_bin():
    bins = packing.OpenBins(100)
    for piece, size in enumerate([70, 60, 30, 40]):
        bins.add(piece, size, 0, 0)
    assert bins.pieces == [[0, 2], [1, 3]]
    bins = packing.OpenBins(100)
    for piece, (size, cluster) in enumerate([(70, 1), (60, 2), (30, 1), (30, 1)]):
        bins.add(piece, size, 0, cluster)
    assert bins.pieces == [[0], [1, 2], [3]]


def plain_best_fit(pieces, capacity, most):
    """Looks at every bin for every piece: the tightest that fits without a conflict, of equal ones the longest unchanged."""
    bins = []
    for turn, (size, source, cluster) in enumerate(pieces):
        fits = [b for b in bins if b["room"] >= size and not (cluster and cluster in b["clusters"])
                and not (source and b["sources"].count(source) >= most)]
        if fits:
            best = min(fits, key=lambda b: (b["room"], b["turn"]))
        else:
            bins.append(best := {"room": capacity, "clusters": [], "sources": [], "pieces": []})
        best["room"], best["turn"] = best["room"] - size, turn
        best["clusters"].append(cluster)
        best["sources"].append(source)
        best["pieces"].append(turn)
    return [b["pieces"] for b in bins]


@pytest.mark.parametrize("seed", range(8))
def test_packing_matches_a_look_at_every_bin(seed):
    rnd = random.Random(seed)
    pieces = [(rnd.randint(1, 40 if seed % 2 else 100), 1 << rnd.randint(0, 3) if rnd.random() < .8 else 0,
               1 << rnd.randint(0, 30) if rnd.random() < .8 else 0) for _ in range(500)]
    if seed > 3:
        pieces.sort(key=lambda p: (-p[0], p[2], p[1]))
    bins = packing.OpenBins(100)
    for number, piece in enumerate(pieces):
        bins.add(number, *piece)
    assert bins.pieces == plain_best_fit(pieces, 100, packing.SOURCE_LIMIT)


def test_the_first_training_step_follows_the_likelihood():
    rnd = np.random.default_rng(2)
    lists = [np.sort(rnd.choice(12, rnd.integers(1, 6), replace=False)).astype(np.int32) for _ in range(40)]
    grades = np.append(rnd.integers(0, 3, 39), 2)
    begins = np.concatenate([[0], np.cumsum([len(x) for x in lists])])

    def likelihood(weights, thresholds):
        total = 0.0
        for slots, grade in zip(lists, grades):
            score = weights[slots].sum() / len(slots) ** 0.25
            below = [0, *(1 / (1 + np.exp(score - thresholds))), 1]
            total += np.log(below[grade + 1] - below[grade])
        return total / len(lists)

    weights, thresholds = np.zeros(12), np.array([-0.5, 0.5])
    slope = lambda values, i: (likelihood(*values(i, 1e-5)) - likelihood(*values(i, -1e-5))) / 2e-5
    moved = lambda array, i, by: array + by * (np.arange(len(array)) == i)
    want = [slope(lambda i, by: (moved(weights, i, by), thresholds), i) for i in range(12)] \
        + [slope(lambda i, by: (weights, moved(thresholds, i, by)), i) for i in range(2)]
    model = quality.train(np.concatenate(lists), begins, grades, epochs=1, rate=0.3, shrink=0, batch=100)
    # AdaGrad's first step is rate * slope / sqrt(slope ** 2 + 1e-6).
    step = np.concatenate([model.weights[:12].astype(float), model.thresholds - thresholds]) / 0.3
    assert np.allclose(step, np.array(want) / np.sqrt(np.array(want) ** 2 + 1e-6), atol=1e-4)
    assert not model.weights[12:].any()


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def odd_texts(count):
    rnd = random.Random(3)
    parts = ["it's", "It'S.", "Σας", "ΑΣ", "İx", "é", "Å", "a,", "b)", "'", '"', "hi!!", "été.", "×.", "1,000", "<|endoftext|>",
             " ", " y", "日本語。", "ﬁ", "\t", "\n", " ", "​", "'ll.", "\x00", "≮", "नि.", "!́", "the", "Tree"]
    return [None, ""] + ["".join(rnd.choice(parts) + rnd.choice(["", " "]) for _ in range(rnd.randint(0, 9))) for _ in range(count)]


def test_words_encode_like_whole_texts(definition):
    texts = odd_texts(3000)
    ids, begins = token_files.WordEncoder(definition).encode(pa.array(texts))
    whole = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        assert ids[begins[i]:begins[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_words_are_learnt_once_for_all_tasks_of_a_process(definition, monkeypatch):
    joined = token_files.letters_with_marks(definition)
    first, _ = token_files.word_encoder(definition, joined).encode(pa.array(["the quick fox."]))
    monkeypatch.setattr(token_files.WordEncoder, "_learn", lambda *_: pytest.fail("a known word was encoded again"))
    again, _ = token_files.word_encoder(definition, joined).encode(pa.array(["the quick fox."]))
    assert again.tolist() == first.tolist()


def test_every_letter_before_punctuation(definition):
    letters = [c for c in map(chr, range(65, sys.maxunicode + 1)) if c.isalpha()]
    joined = token_files.letters_with_marks(definition)
    assert "İ" in joined and "\u09dc" in joined and "é" not in joined
    texts = [f"a{c}. b" for c in letters] + [f"a{c}{mark}" for c in joined for mark in "!#$%&)*,:;?"]
    ids, begins = token_files.WordEncoder(definition, joined).encode(pa.array(texts))
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [text for i, text in enumerate(texts) if ids[begins[i]:begins[i + 1]].tolist() != whole[i].ids] == []


@pytest.mark.parametrize("vocabulary", [5, 70_000])
def test_grammar_round_trip(vocabulary):
    rnd = np.random.default_rng(1)
    ids = np.concatenate([rnd.integers(0, 5, 3000), np.zeros(500, np.int64), np.tile([1, 2, 3], 400)]).astype(np.uint32)
    ends = np.array([1, 2, 900, 3100, 3101, len(ids)])
    symbols, stops, rules = token_files.compress(ids, ends, vocabulary)
    assert len(symbols) < len(ids) / 2
    assert (token_files.expand(symbols, rules, vocabulary) == ids).all()
    assert (token_files.id_ends(symbols, rules, vocabulary)[stops - 1] == ends).all()


def test_token_files_read_back(spark, definition, tmp_path):
    texts = odd_texts(300)
    rows = [(i * 7 % 302, text) for i, text in enumerate(texts)]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), path, definition)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path, definition).collect()}
    whole, start = Tokenizer.from_str(definition), 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    some = token_files.read_token_files(spark, path, definition, only=(10, 12)).collect()
    assert sorted(r.doc_id for r in some) == [10, 11, 12] and all(got[r.doc_id] == r for r in some)


def test_token_ranges_and_documents_are_read_alone(spark, definition, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 400)
    monkeypatch.setattr(token_files, "LEAST_COUNT", 2)
    texts = [f"the bus of line {i % 7} stops at the old market and at the harbour" for i in range(200)]
    rows = [(None, "no id"), (None, None)] + [(i // 2, text) for i, text in enumerate(texts)]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, definition)
    whole = sorted(token_files.read_token_files(spark, path, definition).collect(), key=lambda r: r.start)
    corpus = [i for r in whole for i in r.ids]
    assert [r.doc_id for r in whole] == [None, None] + [i // 2 for i in range(200)]
    for first, last in ((0, 1), (0, len(corpus)), (5, 1234), (399, 401), (len(corpus) - 1, len(corpus) + 9), (70, 70)):
        runs = sorted(token_files.read_token_range(spark, path, definition, first, last).collect())
        assert [i for r in runs for i in r.ids] == corpus[first:last] and (first == last or runs[0].start == first)
    for doc_id in (0, 57, 99):
        some = token_files.read_token_files(spark, path, definition, only=(doc_id, doc_id)).collect()
        assert sorted(some, key=lambda r: r.start) == [r for r in whole if r.doc_id == doc_id]


def test_expanding_a_part_gives_its_ids_alone():
    ids = np.tile([1, 2, 3, 4, 4, 1], 200).astype(np.uint32)
    symbols, _, rules = token_files.compress(ids, np.array([len(ids)]), 5)
    ends = np.concatenate([[0], token_files.id_ends(symbols, rules, 5)])
    for a, b in ((0, 1), (3, 9), (len(symbols) - 1, len(symbols)), (4, 4)):
        assert (token_files.expand(symbols[a:b], rules, 5) == ids[ends[a]:ends[b]]).all()


def test_quality_model_ranks_held_out_texts(spark):
    rnd = random.Random(5)
    words = [f"word{i}" for i in range(500)]
    signs = {0: ["vile", "awful"], 1: ["!!", "***"], 2: []}  # made-up marks of each grade
    def text(grade):
        return " ".join(rnd.choice(words) + (rnd.choice(signs[grade]) if signs[grade] and rnd.random() < .4 else "") for _ in range(60))
    rows = [(i, text(i % 3), i % 3) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    rated = spark.createDataFrame([(r[0], r[2]) for r in rows[:600]] + [(5000, 1), (3, None), (None, 2)], "doc_id long, grade int")
    model = quality.fit(docs, rated)
    assert (np.diff(model.thresholds) >= 0).all()
    got = {r.doc_id: r.g for r in docs.select("doc_id", quality.grade_text(model, 2, F.col("text")).alias("g")).collect()}
    right = sum((got[i].tail_probability >= 0.5) == (grade == 2) for i, _, grade in rows[600:])
    assert right >= 285
    mean = [np.mean([got[i].expected_grade for i, _, g in rows[600:] if g == grade]) for grade in range(3)]
    assert mean == sorted(mean)
    assert got[1000] == got[1001]


def test_a_model_without_ratings_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert quality.keep_graded(docs, model, 2).count() == 2
    assert docs.select(quality.grade_text(model, 2, F.col("text"))["tail_probability"]).distinct().collect() == [(None,)]
