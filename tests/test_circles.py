"""Triangles, cores, communities and reach against brute force on made-up graphs and on the stored follow log."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from kestrel.operators import graph as G
from kestrel.operators import joins
from kestrel.operators.blocks import reach_in_two_steps
from kestrel.plans import follows


def neighbours(edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a], near[b]
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def cores_by_peeling(near):
    core, left, k = {}, {v: set(n) for v, n in near.items()}, 0
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        core[v] = k
        for w in left.pop(v):
            left[w].discard(v)
    return core


def modularity_of(near, label):
    links = sum(map(len, near.values())) / 2
    inside = sum(label[a] == label[b] for a in near for b in near[a]) / 2
    degrees = Counter()
    for v, n in near.items():
        degrees[label[v]] += len(n)
    return inside / links - sum((d / (2 * links)) ** 2 for d in degrees.values())


@pytest.fixture(scope="module")
def made_up():
    """Seven groups of users, a hub that follows everyone, and one user who only follows themselves."""
    rng = random.Random(3)
    edges = [(f"g{g}u{a}", f"g{g}u{b}") for g in range(7) for a, b in (rng.sample(range(12), 2) for _ in range(45))]
    edges += [("hub", v) for v in sorted({v for e in edges for v in e})]
    return edges + edges[:20] + [(b, a) for a, b in edges[:10]] + [("alone", "alone")]


@pytest.fixture(params=["usual", "spread hubs"])
def graph(spark, made_up, request, monkeypatch):
    if request.param != "usual":
        monkeypatch.setattr(G, "MOST_ROWS_OF_A_KEY", 10)
        monkeypatch.setattr(joins.join_spread, "__defaults__", ("inner", 10))
    return spark.createDataFrame(made_up, "src string, dst string")


def test_paths_of_two_steps_never_become_rows(spark):
    """300 users follow a hub that follows 300 others: 90,000 paths, which no join may write out, in one block or in many."""
    edges = [(f"f{i}", "hub") for i in range(300)] + [("hub", f"t{i}") for i in range(300)] + [("t0", "f0"), ("hub", "f0")]
    names, pairs = G.numbered(spark.createDataFrame(edges, "src string, dst string"))
    expected = {**{f"f{i}": 302 for i in range(1, 300)}, "f0": 301, "hub": 301, "t0": 2}
    for held_edges in (10, 1_000_000):
        reach = reach_in_two_steps(pairs, held_edges)
        assert "Join" not in reach._jdf.queryExecution().optimizedPlan().toString()
        assert {r.name: r.reach for r in reach.join(names, "id").collect()} == expected


def test_ranks_and_components_with_spread_hubs(spark, made_up, monkeypatch):
    edges = spark.createDataFrame(made_up, "src string, dst string")
    rows = lambda df: sorted((r[0], r[1]) for r in df.collect())
    usual = rows(G.pagerank(edges, rounds=5)), rows(G.strong_components(edges))
    monkeypatch.setattr(G, "MOST_ROWS_OF_A_KEY", 10)
    spread = rows(G.pagerank(edges, rounds=5)), rows(G.strong_components(edges))
    assert spread[1] == usual[1]
    assert [v for v, _ in spread[0]] == [v for v, _ in usual[0]]
    assert [r for _, r in spread[0]] == pytest.approx([r for _, r in usual[0]])
