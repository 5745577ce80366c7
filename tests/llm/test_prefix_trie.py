"""The trie's nodes and totals equal those of a plain walk over every conversation's prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from kestrel.llm import prefix_trie as T

SCHEMA = "conv_id long, turn int, role string, text string"


def trie_by_walking(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        parts = [totals(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    def ends(node):
        return hashlib.sha256(",".join(str(c) for c in members[node] if len(conversations[c]) == len(node)).encode()).hexdigest()

    return {
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), *totals(node), ends(node))
        for node, m in list(members.items())
    }


def made_up(seed: int, n: int, longest: int = 7) -> dict[int, list[tuple[str, str]]]:
    """Made-up turns from few words, so that many conversations begin alike."""
    rng = random.Random(seed)
    return {3 * c: [(rng.choice("ua"), rng.choice(["", "hi", "so what", "é"])) for _ in range(rng.randrange(longest))] for c in range(n)}


def as_tables(spark, conversations):
    rows = [(c, i if i else None, role, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("most, many, piece", [(T.NODES_IN_A_TASK, T.MANY_CHILDREN, T.IDS_IN_A_PIECE), (25, 3, 50)])
def test_equals_walking_every_prefix(spark, monkeypatch, most, many, piece):
    monkeypatch.setattr(T, "MANY_CHILDREN", many)
    monkeypatch.setattr(T, "IDS_IN_A_PIECE", piece)
    # One long conversation is a chain of nodes of its own.
    conversations = made_up(1, 150) | {1000: [("u", f"line {i}") for i in range(70)], 1001: []}
    got = T.prefix_trie(*as_tables(spark, conversations), most).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == trie_by_walking(conversations)


def test_sums_of_random_forests():
    rng = random.Random(5)
    for size in (1, 2, 9, 300):
        parent = [rng.randrange(-1, i) if i else -1 for i in range(size)]
        own, expected, mass = [rng.randrange(9) for _ in parent], [0] * size, [0] * size
        for i, value in enumerate(own):
            at = i
            while at >= 0:
                expected[at] += value
                mass[at] += 1
                at = parent[at]
        assert T.split_at_centroids(parent, mass, [own, mass]) [0] == expected


def test_odd_rows(spark):
    rows = [(1, None, "u", None, "x"), (1, None, "u", None, "x"), (2, 5, None, "", "x"), (None, 1, "u", "t", "x")]
    turns = spark.createDataFrame(rows, SCHEMA + ", node string")
    expected = trie_by_walking({1: [("u", ""), ("u", "")], 2: [("", "")]})
    assert {tuple(r) for r in T.prefix_trie(turns).collect()} == expected
    assert T.prefix_trie(turns.limit(0)).count() == 0
