"""Spelling variants against a search that tries every edit of every word."""

from __future__ import annotations

import random
from collections import Counter

from fleetpulse.llm import spelling

LETTERS = "abcà"


def edits(word):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in LETTERS)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in LETTERS)


def test_variants_match_a_plain_search(spark):
    rnd = random.Random(1)
    words = ["".join(rnd.choice(LETTERS) for _ in range(rnd.randint(1, 6))) for _ in range(400)]
    counts = {w: rnd.choice([2, 3, 30, 400, 4000]) for w in words}
    near = {w: set(edits(w)) & counts.keys() - {w} for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    got = {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[w] and root(w) != form[w] for w in counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "ÀLPHAbet alphabet, Alphabet_ALPHABET", "alphabet" * 5000, "short short", "einmalig"]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    counted = spelling.count_words(spelling.text_words(docs))
    assert {tuple(r) for r in counted.collect()} == {("alphabet", 3)}
    assert Counter(r.word for r in spelling.text_words(docs).collect())["Àlphabet"] == 1
    assert spelling.spelling_variants(counted.limit(0)).count() == 0
