import hashlib
import random
from collections import defaultdict

import pytest

from tarmac.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows, ids):
    """The trie by plain dictionaries."""
    turns = defaultdict(list)
    for c, t, r, x in rows:
        turns[c].append((t is not None, t or 0, r or "", x or ""))
    chats = {c: tuple((r, x) for *_, r, x in sorted(turns[c])) for c in ids if c is not None}
    members, children = defaultdict(list), defaultdict(set)
    for c, chat in sorted(chats.items()):
        for d in range(len(chat) + 1):
            members[chat[:d]].append(c)
            if d:
                children[chat[: d - 1]].add(chat[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda node: ",".join(str(c) for c in members[node] if chats[c] == node)
    return sorted(
        (inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node, inside in members.items()
    )


def made_up(seed, conversations):
    """Made-up chats that share first turns: copies, prefixes of each other,
    nulls, and a few much longer ones."""
    draw = random.Random(seed)
    rows, chats = [], [()]
    for c in range(conversations):
        start = draw.choice(chats)
        chat = start[: draw.randint(0, len(start))] if draw.random() < 0.3 else start
        chat += tuple((draw.choice(["user", None]), draw.choice(["a", "é", None])) for _ in range(draw.choice([0, 0, 1, 2, 9])))
        chats.append(chat)
        rows += [(c * 3 - 50, t if t else None, r, x) for t, (r, x) in enumerate(chat)]
    return rows, [c * 3 - 50 for c in range(conversations)]


@pytest.mark.parametrize("block_turns, shard_rows", [(16, 20_000), (3, 40), (1, 25), (4, 7)])
def test_equals_plain_trie(spark, block_turns, shard_rows):
    rows, ids = made_up(block_turns, 200)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as depth", "'x' as ids")
    found = conversation_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"), block_turns, shard_rows)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(expected(rows, ids), key=lambda r: r[:2])


def test_odd_tables(spark):
    turns = spark.createDataFrame([(None, 0, "user", "x"), (7, None, "user", "x")], SCHEMA)
    assert {tuple(r)[:7] for r in conversation_trie(turns, turns).collect()} == {(7, 0, None, 1, 1, 1, 0), (7, 1, 7, 1, 0, 1, 0)}
    assert conversation_trie(turns.limit(0), turns.limit(0)).count() == 0
