"""The trie of conversations against a plain version that lists every beginning."""

import random
from collections import defaultdict
from hashlib import sha256

from paddock.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """``conversations``: lists of (role, text) by id."""
    members, ends = defaultdict(set), defaultdict(list)
    for id, said in sorted(conversations.items()):
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].add(id)
        ends[tuple(said)].append(id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, totals = [], {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        totals[node] = (sum(t[0] for t in below) or 1, sum(t[1] for t in below) + (len(members[node]) - 1) * len(node[-1][1] if node else ""))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), *totals[node],
                     sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_equals_plain_trie(spark):
    # Made-up chat turns: few different ones, so that conversations share beginnings.
    draw = random.Random(3)
    conversations = {id: [(draw.choice(["user", "bot"]), "é" * draw.randrange(3)) for _ in range(draw.randrange(12))] for id in range(0, 40000, 97)}
    conversations |= {id: [("user", "hello")] * (id % 40) for id in range(1, 90)} | {-5: [("user", "hello")] * 37, 10**12: []}
    rows = [(id, turn if turn else None, *said, "x") for id, turns in conversations.items() for turn, said in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(id,) for id in conversations], "conv_id long")
    got = prefixes.build_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()
    assert sorted((tuple(r)[:8] for r in got), key=str) == plain_trie(conversations)
    assert len({r["name"] for r in got}) == len(got)


def test_odd_turns(spark):
    # Made-up chat turns with nulls, a repeated row and no conversation.
    rows = [(1, 0, None, "a", None), (1, 0, None, "a", None), (2, None, "", "a", None), (2, 5, "", None, None), (None, 1, "user", "b", None)]
    got = prefixes.build_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r)[:8] for r in got), key=str) == plain_trie({1: [("", "a"), ("", "a")], 2: [("", "a"), ("", "")]})
    assert prefixes.build_trie(spark.createDataFrame([], SCHEMA)).collect() == []
