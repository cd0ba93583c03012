"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ordermart.llm.trie import WIDTH, prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            nodes[tuple(said[:depth])].append(conv)
    for node in nodes:
        if node:
            children[node[:-1]] += 1
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(members) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += not children[node]
    return {
        (
            min(members),
            len(node),
            min(nodes[node[:-1]]) if node else None,
            len(members),
            children[node],
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, members in nodes.items()
    }


def test_prefix_trie(spark):
    """Made-up conversations of a few words, some longer than one row of columns, with copies and missing values."""
    rng = random.Random(3)
    conversations = {}
    for conv in range(0, 4000, 13):
        length = rng.choice([1, 2, 3, WIDTH - 1, WIDTH, WIDTH + 1, 3 * WIDTH + 2])
        conversations[conv] = [(rng.choice(["user", ""]), "ü" * rng.choice([0, 1, 1, 1, 1, 9])) for _ in range(length)]
    conversations |= {5000 + k: conversations[13] for k in range(40)}
    rows = [(c, k or None, role or None, text or None) for c, said in conversations.items() for k, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "of no conversation")], TURNS).withColumn("depth", F.lit("clash"))
    conversations |= {-4: [], 9: []}
    ids = spark.createDataFrame([(-4,), (9,), (13,)], "conv_id long")
    got = prefix_trie(turns, ids).collect()
    assert {tuple(r) for r in got} == brute_force(conversations)
    assert len(got) == len({(r.conv_id, r.depth) for r in got})


def test_turns_with_equal_numbers_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 1, "user", "b"), (1, 1, "user", "a"), (2, 1, "user", "a"), (2, 1, "user", "b"), (3, 1, "user", "a"), (3, 1, "user", "a")], TURNS)
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(turns).collect()}
    # Turns with the same number have one order in all conversations; repeated rows are two turns.
    assert found[1, 2] == 2 and found[3, 2] == 1 and found[1, 0] == 3
    assert prefix_trie(turns.limit(0)).count() == 0
