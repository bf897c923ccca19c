"""The prefix tree against a plain one. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tradeshare.llm import conversation_tree as module
from tradeshare.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, shard string, path int"


def plain(rows):
    members = defaultdict(list)
    for conv_id, turns in rows:
        turns = tuple((t[0] or "", t[1] or "") if t else ("", "") for t in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
    out = []
    for node, who in members.items():
        ends = ",".join(str(c) for c in sorted(c for c, n in who if n == len(node)))
        parent = min(members[node[:-1]])[0] if node else None
        out.append((min(who)[0], len(node), parent, len(who), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows):
    got = conversation_tree(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA))
    return sorted((tuple(r) for r in got.collect()), key=str)


def made_up(seed, n):
    rng = random.Random(seed)
    texts = ["a", "é", "한국", "", None, "long text " * 9]
    rows = [(i, [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 4, 7]))]) for i in range(n)]
    rows += [(n + i, [("user", "hello"), ("assistant", "hi")]) for i in range(n)]  # a group of half the rows
    rows += [(3 * n + i, [("user", "hello")] * size) for i, size in enumerate([31, 32, 33, 64, 64, 70, 500])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("shard_turns", [40, 400_000])
def test_equals_plain_tree(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(module, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(module, "PIECE", 7)
    rows = made_up(1, 150)
    assert found(spark, rows) == plain(rows)


def test_odd_rows(spark):
    rows = [(4, None), (4, []), (7, [None, ("", "")]), (-3, [("ab", "c")]), (5, [("a", "bc")])]
    assert found(spark, [*rows, (None, [("user", "x")])]) == plain(rows)
    assert found(spark, [(1, [])]) == plain([(1, [])])
    assert found(spark, []) == []
