"""The conversation trie against one built turn by turn; all conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from strata.llm.conversation_trie import build_trie, digest_turns

COLUMNS = "conv_id long, turn long, role string, text string, depth string, key_a string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = own + sum(saved[c] for c in below)
        found[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None, len(members[node]), len(below), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
    return found


def rows_of(conversations):
    return [(c, i, role, text, "x", "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def nodes_of(trie):
    return {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ends_sha256)
        for r in trie.collect()
    }


def made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Many common openings, a third of all conversations alike, and one long one with branches."""
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["hi", "é", "", "what?"]))
    found = {i: [turn() for _ in range(draw.randint(0, 7))] for i in range(60)}
    same = [turn() for _ in range(5)]
    found |= {i: same for i in range(60, 90)}
    long = [turn() for _ in range(120)]
    found |= {100 + i: long[: draw.randint(1, 120)] + [turn()] for i in range(25)}
    return found


@pytest.mark.parametrize("nodes_per_task", [5, 60, 100_000])
def test_equals_a_plain_trie(spark, nodes_per_task):
    conversations = made_up(nodes_per_task)
    turns = spark.createDataFrame(rows_of(conversations), COLUMNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert nodes_of(build_trie(digest_turns(turns), ids, nodes_per_task)) == plain_trie(conversations)


def test_odd_turns(spark):
    # NULLs are empty, a NULL turn comes first, repeated rows are turns of their own
    rows = [
        (1, 5, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 1, "user", "b"), (2, 1, "user", "b"),
        (3, 0, "user", None), (3, 1, "usera", ""), (None, 0, "user", "lost"),
    ]
    turns = spark.createDataFrame([(*r, "x", "x") for r in rows], COLUMNS)
    expected = {
        1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "b"), ("user", "b")], 3: [("user", ""), ("usera", "")],
    }
    assert nodes_of(build_trie(digest_turns(turns))) == plain_trie(expected)


def test_no_conversation_gives_no_node(spark):
    assert build_trie(digest_turns(spark.createDataFrame([], COLUMNS))).count() == 0
