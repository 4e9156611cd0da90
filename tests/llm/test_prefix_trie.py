"""The prefix trie against one built from dictionaries.  All conversations are made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from reelrec.llm import prefix_trie as tries

EMPTY = sha256(b"").hexdigest()


def expected(conversations):
    """``conversations``: id to its list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
        ends[tuple(said)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), children[node], leaves[node], saved[node], sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, m in members.items()
    )


def found(spark, rows, ids):
    turns = spark.createDataFrame([(c, t, r, x, 1) for c, t, r, x in rows], "conv long, turn long, role string, text string, depth int").repartition(3)
    table = tries.prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv long"), "conv", "turn", "role", "text")
    return sorted(tuple(-1 if v is None else v for v in r) for r in table.collect())


@pytest.mark.parametrize("seed,shard,merged", [(1, 5, 2), (2, 30, 3), (3, 250_000, 64)])
def test_equals_a_trie_of_dictionaries(spark, monkeypatch, seed, shard, merged):
    monkeypatch.setattr(tries, "SHARD_TURNS", shard)
    monkeypatch.setattr(tries, "MERGED", merged)
    monkeypatch.setattr(tries, "IDS", 7)
    r = random.Random(seed)
    made = {c: [(r.choice("us"), r.choice(["", "a", "bb", "é\U0001f600"])) for _ in range(r.choice([0, 1, 2, 3, 6]))] for c in r.sample(range(-50, 500), 150)}
    made |= {1000 + c: [("s", "the same for many")] * 3 for c in range(60)} | {2000: [("u", "long")] * 300}
    rows = [(c, t, role, text) for c, said in made.items() for t, (role, text) in enumerate(said)]
    assert found(spark, rows, made) == expected(made)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, "x"), (1, 0, "u", None), (1, 0, "u", None), (2, 5, "", "x"), (None, 1, "u", "lost")]
    assert found(spark, rows, [1, 2, 2, 3, None]) == expected({1: [("", "x"), ("u", ""), ("u", "")], 2: [("", "x")], 3: []})
    assert found(spark, [], []) == []


def test_double_array_leads_every_turn_to_its_own_slot():
    r, trie, slots = random.Random(5), tries.DoubleArray(2), [0]
    paths = {}
    while len(paths) < 3000:
        slot = slots.pop(0)
        turns = np.array(sorted(r.sample(range(2000), r.choice([1, 1, 1, 2, 5, 60]))))
        trie.add(slot, turns)
        children = trie.follow(np.full(len(turns), slot), turns)
        paths |= {int(c): (slot, int(t)) for c, t in zip(children, turns)}
        slots += children.tolist()
    assert all(trie.follow(np.array([s]), np.array([t]))[0] == c for c, (s, t) in paths.items())
