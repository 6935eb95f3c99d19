"""The prefix tree against a direct computation over short made-up conversations."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from keyedflow.llm import prefix_tree as tree


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(other) == len(node) + 1 for other in below),
                     sum(not any(len(more) > len(other) and more[:len(other)] == other for more in below) for other in below),
                     sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def random_conversations(seed: int, n: int, texts: int, longest: int) -> dict:
    rng, found = random.Random(seed), {}
    for i in rng.sample(range(-50, 10 * n), n):
        found[i] = [(rng.choice(["user", "assistant"]), "é" * rng.randrange(texts)) for _ in range(rng.randrange(longest))]
    return found


def rows_of(spark, conversations: dict, partitions: int) -> list[tuple]:
    """The tree of the conversations, from rows with extra columns named like the operator's own."""
    turns = [(i, k, role or None, text or None, -1, "x") for i, told in conversations.items() for k, (role, text) in enumerate(told)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, depth int, path string").repartition(3)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return sorted(map(tuple, tree.prefix_tree(table, ids).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("partitions", [1, 7, 40])
@pytest.mark.parametrize("n, texts, longest", [(60, 2, 4), (120, 4, 7)])
def test_tree_equals_a_direct_computation(spark, monkeypatch, partitions, n, texts, longest):
    """The same, whether prefixes lie within one block or reach over many."""
    found = random_conversations(partitions, n, texts, longest)
    found |= {1000 + i: [("user", "a common opening")] for i in range(30)}  # a third of them alike
    assert rows_of(spark, found, partitions) == expected(found)


def test_one_long_conversation_and_one_without_turns(spark):
    found = {5: [("user", str(k % 3)) for k in range(300)], 6: [("user", "0")], 7: []}
    assert rows_of(spark, found, 2) == expected(found)
    assert rows_of(spark, {7: [], 3: []}, 2) == expected({7: [], 3: []})


def test_odd_rows(spark):
    rows = [(None, 1, "user", "no conversation"), (1, None, "user", "first"), (1, 3, "user", "last"), (1, 3, "user", "last"),
            (2, 0, "user", "first"), (2, 1, "user", "last"), (2, 2, "user", "last")]
    got = tree.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    same = [("user", "first"), ("user", "last"), ("user", "last")]
    assert sorted(map(tuple, got.collect()), key=str) == expected({1: same, 2: same})
    assert tree.prefix_tree(spark.createDataFrame(rows[:1], "conv_id long, turn int, role string, text string")).count() == 0


def test_ids_in_several_partial_rows_are_hashed_in_order():
    ids = [*range(7, 30), *range(100, 120)]
    row = dict(node=b"n", conv_id=7, depth=1, parent_conv_id=None, parent=None, n_children=0, n_leaves=0, saved_tokens=2)
    parts = [row | dict(block=b, part=p, n_convs=n, ends=",".join(map(str, ids[at:at + 10])))
             for b, p, n, at in [(0, 0, 20, 0), (0, 1, 0, 10), (1, 0, 23, 20), (1, 1, 0, 30), (1, 2, 0, 40), (2, 0, 1, 50)]]
    import pyarrow as pa

    (batch,) = tree._added_up([pa.RecordBatch.from_pylist(parts[:2], schema=tree._NODE), pa.RecordBatch.from_pylist(parts[2:], schema=tree._NODE)])
    (got,) = batch.to_pylist()
    assert got["n_convs"] == 44 and got["saved_tokens"] == 12
    assert got["ends"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_range_minima():
    values = np.random.default_rng(3).integers(0, 9, 50)
    minima, at = tree.Minima(values), np.arange(50)
    for width in (1, 2, 7, 50):
        first = np.arange(51 - width)
        assert minima.between(first, first + width - 1).tolist() == [values[i:i + width].min() for i in first]
    right, left = (minima.reach(at, np.full(50, 4), step).tolist() for step in (1, -1))
    assert right == [next((j for j in range(i, 50) if values[j] < 4), 50) for i in at]
    assert left == [next((j for j in range(i, -1, -1) if values[j] < 4), -1) for i in at]
