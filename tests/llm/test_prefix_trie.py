import random
from hashlib import sha256

import pytest

from sharelens.llm import prefix_trie


def brute_force(conversations):
    """Every prefix of every conversation, looked at one by one."""
    nodes = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    result = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in nodes)]
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        result.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                       sum(len(p) == len(path) + 1 for p in below), len(leaves),
                       sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                       sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(result, key=str)


@pytest.mark.parametrize("batches", [1, 3])
def test_nodes_match_brute_force(spark, batches):
    # Made-up turns of one letter, so that many conversations start alike.
    rng = random.Random(batches)
    made_up = {i: [(rng.choice("ua"), rng.choice(("x", "é", ""))) for _ in range(rng.choice((0, 1, 2, 3, 5, 9)))] for i in range(60)}
    made_up |= {100 + i: [("u", "same")] * i for i in range(20)} | {200: made_up[3], 201: made_up[3]}
    df = spark.createDataFrame(list(made_up.items()), "conv_id long, turns array<struct<role: string, text: string>>")
    paths = prefix_trie.trace_paths(df)
    found = prefix_trie.describe_nodes(prefix_trie.build_trie(paths, batches), paths)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(made_up)


def test_turns_are_put_in_order_and_nulls_are_empty(spark):
    rows = [(1, 2, "a", "c", 0), (1, None, None, None, 0), (1, 0, "u", "b", 0), (1, 0, "u", "a", 0), (None, 0, "u", "z", 0), (2, 0, "u", "a", 0), (2, 0, "u", "a", 0)]
    turns = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key int"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns.collect()} == {
        1: [("", ""), ("u", "a"), ("u", "b"), ("a", "c")], 2: [("u", "a")] * 2}


def test_no_conversations(spark):
    paths = prefix_trie.trace_paths(spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>"))
    assert prefix_trie.describe_nodes(prefix_trie.build_trie(paths), paths).count() == 0
