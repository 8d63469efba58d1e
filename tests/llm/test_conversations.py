"""The prefix trie against one built in plain Python, on small made-up conversations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from devpulse.llm.conversations import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def brute_trie(convs):
    """Nodes without names, and the conversations that end at each node's smallest member and depth."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
    nodes = {
        (len(p), min(m)): (min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p])
        for p, m in members.items()
    }
    return nodes, {conv: (len(turns), min(members[tuple(turns)])) for conv, turns in convs.items()}


def found_trie(spark, convs, block_turns):
    rows = [(c, t, role, text, "clash", 1) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in convs] * 2, "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, block_turns)
    place = {tuple(r.node): (r.depth, r.conv_id) for r in nodes.select("node", "depth", "conv_id").collect()}
    values = {
        (r.depth, r.conv_id): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens)
        for r in nodes.collect()
    }
    assert len(place) == len(values)
    return values, {r.conv_id: place[tuple(r.node)] for r in ends.collect()}


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_trie(spark, block_turns):
    rng = random.Random(5)
    turns = [("user", "é"), ("user", "hi"), ("tool", "hi"), ("", ""), ("user", "long " * 20)]
    convs = {i: [] for i in range(90)}
    for i in convs:
        start = convs[rng.randrange(i)] if i and rng.random() < 0.8 else []
        convs[i] = start[:rng.randint(0, 9)] + [rng.choice(turns) for _ in range(rng.randint(0, 4))]
    convs |= {i: [("user", "copy"), ("tool", "of")] * 5 for i in range(100, 160)}
    assert found_trie(spark, convs, block_turns) == brute_trie(convs)


def test_odd_turns(spark):
    rows = [
        (1, None, None, "b", "", 0), (1, 3, "user", None, "", 0), (1, 3, "user", None, "", 0), (None, 1, "user", "x", "", 0),
        (2, 9, "", "b", "", 0), (2, 10, "user", "", "", 0),
    ]
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in nodes.collect()) == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 1)]
    assert ends.count() == 2


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0
