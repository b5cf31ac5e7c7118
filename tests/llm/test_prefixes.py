"""The prefix tree against one built turn by turn, on conversations made up for this test."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from nimbus.llm.prefixes import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in members:
        children[prefix[:-1]] += bool(prefix)
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1].split()) if prefix else 0
    return {(min(convs), len(p)): (min(members[p[:-1]]) if p else None, len(convs), children[p], leaves[p], saved[p]) for p, convs in members.items()}


def answers(tree) -> dict[tuple[int, int], tuple]:
    rows = tree.nodes.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("band", [2, 16])
def test_every_beginning_is_a_node(spark, band):
    rng = random.Random(3)
    talk = {i: [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no  thanks", "", "tell me more"])) for _ in range(rng.choice([1, 2, 3, 4, 11]))] for i in range(60)}
    talk |= {100 + i: talk[7] for i in range(30)} | {200: talk[7] + talk[8], 300: [], 301: []}
    rows = [(i, n - 1 if n else None, role, text or None, 1, "x") for i, turns in talk.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "x")], SCHEMA).repartition(5)
    tree = prefix_tree(turns, spark.createDataFrame([(300,), (301,), (7,), (None,)], "conv_id long"), band)
    assert answers(tree) == expected(talk)
    ends = {(r.conv_id, r.depth) for r in tree.endings.join(tree.nodes.select("node", "depth"), "node").collect()}
    assert ends == {(i, len(turns)) for i, turns in talk.items()}


def test_a_conversation_longer_than_a_partition(spark, split_partitions):
    talk = {1: [("user", f"line {i % 9}") for i in range(700)]}
    talk |= {2: talk[1][:650] + [("user", "stop")], 3: talk[1][:3]}
    turns = spark.createDataFrame([(i, n, role, text, 1, "x") for i, lines in talk.items() for n, (role, text) in enumerate(lines)], SCHEMA)
    assert answers(prefix_tree(turns)) == expected(talk)


def test_no_conversations(spark):
    tree = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert tree.nodes.count() == tree.endings.count() == 0
