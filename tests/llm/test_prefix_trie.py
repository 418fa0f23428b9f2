"""The conversation tree against nodes built one by one. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from fleetpulse.llm import prefix_trie


def plain_tree(chats):
    """The expected rows for ``{conversation: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    rows = set()

    def visit(node, parent):
        convs = sorted(members[node])
        below = [visit(child, convs[0]) for child in children[node]]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(convs) - 1) * (len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in convs if len(chats[c]) == len(node))
        rows.add((convs[0], len(node), parent, len(convs), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if chats:
        visit((), None)
    return rows


@pytest.mark.parametrize("seed, partitions, merged", [(1, 1, 256), (2, 7, 256), (3, 40, 3), (4, 300, 4)])
def test_nodes_match_a_plain_tree(spark, monkeypatch, seed, partitions, merged):
    monkeypatch.setattr(prefix_trie, "MERGED_SHARDS", merged)
    rnd = random.Random(seed)
    turn = lambda: (rnd.choice(["user", ""]), rnd.choice(["", "a", "a b", " c\nd  e "]))
    chats = {conv: [turn() for _ in range(rnd.choice([1, 2, 3, 5]))] for conv in range(-20, 300)}
    long = [turn() for _ in range(60)]
    chats |= {1000 + i: long[:rnd.choice([15, 16, 17, 32, 50, 60])] + [turn()] * rnd.randint(0, 40) for i in range(40)}
    chats |= {2000 + i: long[:2] for i in range(200)}  # many copies of one conversation
    rows = [(conv, n or None, role or None, text or None, "x", 1) for conv, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "left out", "x", 1)], "conv_id long, turn int, role string, text string, path string, n_convs int")
    conversations = prefix_trie.conversation_turns(table)
    empty = spark.createDataFrame([(c, []) for c in (-99, 9999)], conversations.schema)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = [tuple(r) for r in prefix_trie.prefix_trie(conversations.unionByName(empty)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = plain_tree(chats | {-99: [], 9999: []})
    assert len(got) == len(want) and set(got) == want


def test_no_conversations_give_no_nodes(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.conversation_turns(table)).count() == 0
