"""The prefix tree of conversations against a plain one."""

import random

import numpy as np
import pytest

from tastebase.llm import prefix_trie
from tests.llm.plain_trie import nodes


def test_closing_parentheses():
    pick = random.Random(2)
    for _ in range(50):
        steps, depth = [1], 1
        while depth:
            steps.append(1 if len(steps) < 150 and pick.random() < 0.5 else -1)
            depth += steps[-1]
        opens, stack, expected = np.flatnonzero(np.array(steps) > 0), [], {}
        for i, step in enumerate(steps):
            if step > 0:
                stack.append(i)
            else:
                expected[stack.pop()] = i
        assert prefix_trie.close_of(np.cumsum(steps), opens).tolist() == [expected[i] for i in opens.tolist()]


@pytest.mark.parametrize("shard_turns, partitions", [(1, 3), (40, 7), (400_000, 4)])
def test_nodes_equal_a_plain_tree(spark, shard_turns, partitions, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 3)
    # Invented turns: few different ones, so that most openings are shared; null roles and texts; a long conversation.
    pick = random.Random(shard_turns)
    turns = [("user", "a"), ("user", "é🙂"), ("assistant", "a"), (None, "bb"), ("user", None)]
    talks = {i: [turns[0]] * pick.randint(1, 3) + pick.choices(turns, k=pick.randint(0, 4)) for i in range(300)}
    talks |= {i: [turns[0]] * 3 for i in range(300, 420)} | {500: [turns[1]] * 300, 501: [turns[1]] * 290 + [turns[2]]}
    rows = [(i, t or None, role, text, "x") for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    pick.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")],
                                  "conv_id long, turn long, role string, text string, path string").repartition(partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_trie.prefix_tree(prefix_trie.paths_of(table)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    plain = nodes({i: [(role or "", text or "") for role, text in talk] for i, talk in talks.items()})
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain))


def test_empty_conversations(spark):
    paths = spark.createDataFrame([(4, b""), (3, b"")], "conv_id long, path binary")
    assert [tuple(r) for r in prefix_trie.prefix_tree(paths).collect()] == [*nodes({3: [], 4: []})]
    assert prefix_trie.prefix_tree(paths.limit(0)).count() == 0
