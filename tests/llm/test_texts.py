"""Scans, exact dedup and chat formatting against plain Python versions.

All credentials, personal data and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import chat_format, exact_dedup, pii, secret_scan

SECRET_KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PERSONAL_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m[0])) <= 19 and luhn(re.sub(r"\D", "", m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m[0])) <= 15),
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def search(kinds, text):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, valid)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "") if valid(m)]
    return sorted(found)


def random_texts(pieces, count, seed):
    rnd = random.Random(seed)
    return [None, "", "é" * 50_000] + ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 12))) for _ in range(count)]


def as_documents(spark, texts):
    """With extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, digest int")


def test_secret_spans_match_a_plain_search(spark):
    texts = random_texts(["password", "Token", "api_key", "=", ": ", '"', " ", "abc", "s3cr3tvalue", "AKIA", "ABCDEFGH12345678",
                          "0123456789abcdef", "deadbeef", "ü", "\n", "🙂"], 400, 1)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan_secrets(as_documents(spark, texts)).collect()}
    assert got == {i: search(SECRET_KINDS, t) for i, t in enumerate(texts)}


def test_entropy_adds_random_strings_only(spark):
    texts = ["key q8Zr2LmX0vTn5KsY7bWd4HjF end", "word aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaA1", "id EXAMPLEq8Zr2LmX0vTn5KsY7bWd4HjF",
             "Donaudampfschifffahrtsgesellschaft", "token=q8Zr2LmX0vTn5KsY7bWd4HjF", "8F14E45FCEEA167A5A36DEDD4BEA2543"]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.extra] for r in secret_scan.scan_secrets(as_documents(spark, texts)).collect()}
    assert got == {0: [("random_text", 4, 28)], 1: [], 2: [], 3: [], 4: [], 5: [("random_hex", 0, 32)]}


def test_random_keys_without_capitals_are_found(spark):
    # The keys are made up for the test.
    texts = ["see 3ax6xnjp29jd6fds4gc373sgvjxteol0 there", "x/3ax6xnjp29jd6fds4gc373sgvjxteol0", "aaaaaaaaaaaaaaaaaaaaaaaaaz1",
             "donaudampfschifffahrtsgesellschaft", "abcdefghijklmnopqrstuvwxyz0123456789"]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.extra] for r in secret_scan.scan_secrets(as_documents(spark, texts)).collect()}
    assert got == {0: [("random_lower", 4, 36)], 1: [("random_lower", 2, 34)], 2: [], 3: [], 4: []}


def test_personal_data_matches_a_plain_search(spark):
    texts = random_texts(["1", "25", "192", "4111111111111111", "5500 0000 0000 0004", "@", "a", "b.c", ".", "-", " ", "+",
                          "+49 30 1234567", "(", "x@y.de", "iban ", "ü", "0" * 30], 3000, 2)
    got = {r.doc_id: [tuple(s) for s in r.spans if s.rank < 4] for r in pii.scan_personal_data(as_documents(spark, texts)).collect()}
    assert got == {i: search(PERSONAL_KINDS, t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("text, kind, found", [
    ("see https://ann:pw1@host/x now", "login", "ann:pw1@host"),
    ("IBAN: DE89 3704 0044 0532 0130 00 please", "account", "DE89 3704 0044 0532 0130 00"),
    ("iban: DE89370400440532013000 BANK", "account", "DE89370400440532013000"),
    ("Account no. 1234567 is closed", "account", "1234567"),
    ("lives at 12 Long Hill Street now", "address", "12 Long Hill Street"),
    ("in der Großen Hauptstraße 7b, Bonn", "address", "Hauptstraße 7b"),
    ("au 12 bis, rue de la Paix à Paris", "address", "12 bis, rue de la Paix"),
    ("en la calle Mayor 5, Madrid", "address", "calle Mayor 5"),
])
def test_cues_expand_to_boundaries(text, kind, found):
    assert [(k, text[s:e]) for s, _, k, e in pii.find_spans(text, pii.anchors()) if k == kind] == [(kind, found)]


@pytest.mark.parametrize("text", [
    "the road in 2008", "1999 the main street", "the account 1234567 views", "IBAN: DE88 3704 0044 0532 0130 00", "a calle of 3", "Rue de 5"])
def test_cues_alone_are_no_finds(text):
    assert [k for _, _, k, _ in pii.find_spans(text, pii.anchors()) if k in ("account", "address")] == []


def test_paths_and_names_are_no_secrets(spark):
    # The key is made up for the test.
    texts = ["//host/wiki/List_of_Nobel_laureates_by_country_2019", "/Users/admin/Documents/Report_Final_v2", "auth=q8Zr2LmX0vTn5KsY7bWd4HjF==",
             "x-Some-Very-Long-Header-Name-2020-v2"]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.extra] for r in secret_scan.scan_secrets(as_documents(spark, texts)).collect()}
    assert got == {0: [], 1: [], 2: [("random_text", 5, 31)], 3: []}


def resolved(spark, batches, table, buckets=4):
    """The result for all rows once the batches are in the index; the table is removed again."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    new = [exact_dedup.append_batch(spark, exact_dedup.text_digests(batch), table, buckets).count() for batch in batches]
    rows = batches[0]
    for batch in batches[1:]:
        rows = rows.unionByName(batch)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest).hex())
           for r in exact_dedup.resolve(spark, exact_dedup.text_digests(rows), table).collect()}
    spark.sql(f"DROP TABLE {table}")
    return got, new


def test_exact_dedup_keeps_the_longest_row_of_all_batches(spark):
    docs = as_documents(spark, ["a b", "ab", "a  b", None, " ", "c", " a b  ", "", "new"])
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {i: (6, 4, i == 6, sha("ab")) for i in (0, 1, 2, 6)} | {i: (4, 3, i == 4, sha("")) for i in (3, 4, 7)} \
        | {5: (5, 1, True, sha("c")), 8: (8, 1, True, sha("new"))}
    assert resolved(spark, [docs], "digests_at_once") == (want, [4])
    parts = [docs.where(c) for c in ("doc_id < 6", "doc_id = 6", "doc_id < 0", "doc_id > 6")]
    assert resolved(spark, parts, "digests_in_batches") == (want, [3, 0, 0, 1])


def test_heavy_groups_resolve_like_others(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HEAVY_SHARE", 2)
    got, _ = resolved(spark, [as_documents(spark, ["same"] * 20 + ["x", "y", "x"])], "heavy_digests_for_test", 2)
    assert {i: r[:2] for i, r in got.items()} == {**{i: (0, 20) for i in range(20)}, 20: (20, 2), 21: (21, 1), 22: (20, 2)}


def test_chats_survive_the_round_trip(spark):
    rnd = random.Random(4)
    parts = ["<|turn|>", "<|text|>", "<|end|>", "<|", "<", "|", "\\", "<\\|", "hi", "\n", "é", ">", ""]
    text = lambda: rnd.choice([None, "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 8)))])
    rows = [(conv, turn, rnd.choice(["user", "assistant", "system", "<|end|>", None]), text())
            for conv in range(200) for turn in range(rnd.randint(1, 5))]
    rows.append(rows[0])  # a repeated turn
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    chats = chat_format.format_chats(turns)
    formatted = chat_format.formatted_text(F.col("segments")).alias("formatted")
    got = {r.conv_id: r for r in chats.select("conv_id", "valid", formatted, chat_format.loss_text(F.col("segments")).alias("learnt"))
           .withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()}
    moves = {"start": {"system": "briefed", "user": "asked"}, "briefed": {"user": "asked"},
             "asked": {"assistant": "answered"}, "answered": {"user": "asked"}}
    for conv in range(200):
        own = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)
        assert [(t.role, t.text) for t in got[conv].turns] == [(r, x) for _, r, x in own]
        assert got[conv].learnt == "".join(x for _, r, x in own if r == "assistant")
        state = "start"
        for _, role, _ in own:
            state = moves.get(state, {}).get(role, "broken")
        assert got[conv].valid == (state == "answered")
    assert chat_format.format_chats(turns.limit(0)).count() == 0
