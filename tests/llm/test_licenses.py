"""The licence scan against a plain search of every block. All documents are made up for the test."""

from __future__ import annotations

import math
import random
import re

from fleetpulse.llm import license_scan
from fleetpulse.llm.license_texts import PHRASES, TEMPLATES


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def documents(spark, texts):
    """With extra columns whose names the scan uses itself."""
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, blocks string, n_words int")


def test_phrases_match_a_plain_search(spark):
    rnd = random.Random(1)
    parts = ["GNU General", "Public", "License", "gnu", "Apache", "CC", "BY", "cc-by", "MIT", "\n", "é", "İ", "mit license", "x1", "--", "\0"]
    texts = [None, "", " ", "é" * 50_000] + [rnd.choice([" ", ", "]).join(rnd.choice(parts) for _ in range(rnd.randint(1, 30))) for _ in range(300)]
    got = {r.doc_id: (r.n_words, [tuple(p) for p in r.phrases]) for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        want = [(label, at) for at in range(len(words)) for phrase, label in PHRASES.items()
                if words[at:at + len(phrase.split())] == phrase.split()]
        assert got[i] == (len(words), want)


def test_texts_of_many_megabytes_keep_their_own_words(spark):
    """More text than is looked at in one piece."""
    texts = [f"{'Word ' * 20_000}MIT License {'x ' * i}" for i in range(90)]
    got = license_scan.scan_licenses(documents(spark, texts).coalesce(1)).collect()
    assert {r.doc_id: (r.n_words, [tuple(p) for p in r.phrases]) for r in got} \
        == {i: (20_002 + i, [("mit", 20_000)]) for i in range(90)}


def test_every_matching_block_is_found(spark):
    rnd = random.Random(2)
    texts, best = [], []
    template = words_of(TEMPLATES[1][1])
    needed, block = math.ceil(0.8 * len(set(template))), math.ceil(len(template) / 0.8)
    for _ in range(150):
        dropped = rnd.choice([0, 0.1, 0.3, 0.5])
        part = [w for w in template if rnd.random() >= dropped]
        for _ in range(rnd.randint(0, 12)):
            part.insert(rnd.randint(0, len(part)), rnd.choice(["other", "the", "software"]))
        around = [[rnd.choice(template + ["new"] * 40) for _ in range(rnd.choice([0, 3, 200]))] for _ in range(2)]
        words = around[0] + part + around[1]
        texts.append(" ".join(words).upper())
        best.append(max(len(set(template) & set(words[at:at + block])) for at in range(len(words))))
    got = license_scan.scan_licenses(documents(spark, texts), templates=TEMPLATES[1:2]).collect()
    assert 20 < sum(b >= needed for b in best) < 130
    for row in got:
        share = max((b.share for b in row.blocks), default=0)
        assert share == (best[row.doc_id] / len(set(template)) if best[row.doc_id] >= needed else 0)


def test_each_notice_gets_its_own_label(spark):
    texts = [f"Some words before.\n{text}\nAnd behind." for _, text in TEMPLATES] + [TEMPLATES[0][1] + " new " * 99 + TEMPLATES[2][1]]
    got = {r.doc_id: [b.label for b in r.blocks] for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert got == {**{i: [label] for i, (label, _) in enumerate(TEMPLATES)}, len(TEMPLATES): [TEMPLATES[0][0], TEMPLATES[2][0]]}


def test_no_documents_give_no_rows(spark):
    assert license_scan.scan_licenses(documents(spark, ["a"]).limit(0)).count() == 0
