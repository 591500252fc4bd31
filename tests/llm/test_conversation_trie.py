"""The prefix trie against plain Python on made-up chat turns, short and long."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from tillcast.llm import conversation_trie


def _plain(conversations):
    """The nodes of {id: turns}, by lists of all prefixes."""
    members = collections.defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for prefix, who in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(who) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    out = []
    for prefix, who in members.items():
        ends = ",".join(str(k) for k in sorted(who) if len(conversations[k]) == len(prefix))
        out.append((min(who), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(who), children[prefix], leaves[prefix],
                    saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def _check(spark, conversations):
    rows = [(k, i, *turn, "mine") for k, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(5).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    known = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    found = conversation_trie.build(turns, known).collect()
    assert sorted(map(tuple, found), key=repr) == _plain(conversations)


@pytest.mark.parametrize("shape", ["broad", "deep"])
def test_trie_matches_plain_python(spark, shape):
    rng = random.Random(6)
    words = ["hello", "", "ünï", "thanks"]
    if shape == "broad":  # many equal conversations, and one without turns
        made = {k: tuple((rng.choice(["user", "assistant"]), rng.choice(words)) for _ in range(rng.randint(0, 4))) for k in range(-3, 120)}
        made |= {k: made[0] for k in range(200, 260)}
        made[500] = ()
    else:  # most turns belong to one conversation, which others leave at some place
        long = tuple(("user", rng.choice(words)) for _ in range(300))
        made = {7: long} | {k: long[:rng.randint(0, 300)] + (("user", f"end {k}"),) for k in (1, 12, 300)}
    _check(spark, made)


def test_nulls_repeated_turns_and_empty_tables(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, "b"), (2, -5, "user", "a"), (2, 3, "", "b"), (2, 3, "", "b"), (None, 0, "user", "x"), (3, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.depth): r for r in conversation_trie.build(turns).collect()}
    assert {k: r.n_convs for k, r in found.items()} == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (2, 3): 1, (3, 1): 1}
    assert found[1, 0].saved_tokens == 2 and found[1, 0].n_leaves == 2 and found[2, 3].parent_conv_id == 1
    assert conversation_trie.build(turns.where("false")).isEmpty()
