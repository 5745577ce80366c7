"""Graph jobs against brute-force Python versions on a small handmade graph and on the sf0.01 follow log."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from kestrel.operators import blocks
from kestrel.operators import graph as G
from kestrel.plans import follows
from kestrel.sources import tables

# A five-user graph: a->b, b->c, c->a, c->d, e->a.
SMALL = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "a")]


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


@pytest.fixture(scope="module")
def log_edges(sf001, spark):
    e = follows.parse_follow_lines(tables.follow_lines(spark, sf001)).select("src", "dst")
    return [(r.src, r.dst) for r in e.collect()]


# --------------------------------------------------------------------------- brute force


def vertices(pairs):
    return sorted({v for p in pairs for v in p})


def exact_pagerank(pairs, reset=0.15):
    vs = vertices(pairs)
    ix = {v: i for i, v in enumerate(vs)}
    n = len(vs)
    out = defaultdict(int)
    for s, _ in pairs:
        out[s] += 1
    m = np.zeros((n, n))
    for s, d in pairs:
        m[ix[d], ix[s]] += 1.0 / out[s]
    r = np.linalg.solve(np.eye(n) - (1 - reset) * m, np.full(n, reset))
    r = r * n / r.sum()
    return dict(zip(vs, r))


def exact_personalized(pairs, source, alpha=0.85):
    vs = vertices(pairs)
    ix = {v: i for i, v in enumerate(vs)}
    n = len(vs)
    out = defaultdict(int)
    for s, _ in pairs:
        out[s] += 1
    m = np.zeros((n, n))
    for s, d in pairs:
        m[ix[d], ix[s]] += 1.0 / out[s]
    e = np.zeros(n)
    e[ix[source]] = 1.0
    p = np.linalg.solve(np.eye(n) - alpha * m, e)
    p = p / p.sum()
    return dict(zip(vs, p))


def scc_labels(pairs):
    vs = vertices(pairs)
    succ = defaultdict(set)
    for s, d in pairs:
        succ[s].add(d)

    def reach(v):
        seen, stack = {v}, [v]
        while stack:
            for w in succ[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        return seen

    r = {v: reach(v) for v in vs}
    return {v: min(w for w in r[v] if v in r[w]) for v in vs}


def longest_path(pairs):
    succ = defaultdict(set)
    for s, d in pairs:
        succ[s].add(d)
    memo = {}

    def depth(v):
        if v not in memo:
            memo[v] = 0 if not succ[v] else 1 + max(depth(w) for w in succ[v])
        return memo[v]

    return {v: depth(v) for v in vertices(pairs)}


def capped_walk(pairs, k):
    succ = defaultdict(set)
    for s, d in pairs:
        succ[s].add(d)
    vs = vertices(pairs)
    d = {v: 0 for v in vs}
    for _ in range(k):
        d = {v: (1 + max(d[w] for w in succ[v])) if succ[v] else 0 for v in vs}
    return d


# --------------------------------------------------------------------------- small graph


def test_pagerank_small_example(spark):
    ranks = {r.name: r.rank for r in follows.user_pagerank(edges_df(spark, SMALL)).collect()}
    expected = {"a": 1.1465, "b": 1.2758, "c": 1.3859, "d": 0.8903, "e": 0.3014}
    for v, r in expected.items():
        assert ranks[v] == pytest.approx(r, rel=0.01)


def test_strong_components_small_example(spark):
    labels = {r.name: r.component for r in follows.strong_component_labels(edges_df(spark, SMALL)).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}


def test_longest_path_raises_on_cycle(spark):
    with pytest.raises(G.CycleError):
        follows.longest_path(edges_df(spark, SMALL)).collect()


def test_long_chains_take_few_jobs(spark):
    """A chain of 200 users has as many rounds of peeling, which may not each be a Spark job with a copy of the state."""
    edges = edges_df(spark, [(f"u{i:03}", f"u{i + 1:03}") for i in range(199)])
    spark.sparkContext.setJobGroup("long path", "depth of a long chain")
    try:
        got = {r.name: r.depth for r in follows.influence_depth(edges).collect()}
        assert got == {f"u{i:03}": 199 - i for i in range(200)}
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("long path")) < 150
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_capped_depth_small_example(spark):
    got = {r.name: r.depth for r in follows.influence_depth_capped(edges_df(spark, SMALL), k=20).collect()}
    assert got == capped_walk(SMALL, 20)


def test_personalized_source_without_out_edges(spark):
    src = spark.createDataFrame([("d",)], "id string")
    got = {r.name: r.score for r in follows.personalized_rank_from_user(edges_df(spark, SMALL), src).collect()}
    assert got == {"d": pytest.approx(1.0)}


# --------------------------------------------------------------------------- follow log


def test_influence_depth_on_log(spark, sf001, log_edges):
    dag = [(s, d) for s, d in log_edges if s < d]
    expected = longest_path(dag)
    got = {r.name: r.depth for r in follows.influence_depth_job(spark, sf001).collect()}
    assert set(got) == set(vertices(log_edges))
    assert all(got[v] == expected.get(v, 0) for v in got)


def test_capped_depths_on_log(spark, sf001, log_edges):
    got = {r.name: r.depth for r in follows.influence_depth_capped_job(spark, sf001).collect()}
    assert got == capped_walk(log_edges, 20)
    back = {r.name: r.depth for r in follows.follower_chain_depth_job(spark, sf001).collect()}
    assert back == capped_walk([(d, s) for s, d in log_edges], 20)


def test_pagerank_on_log(spark, sf001, log_edges):
    exact = exact_pagerank(log_edges)
    got = {r.name: r.rank for r in follows.user_pagerank_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[v] - exact[v]) <= 0.01 * exact[v] for v in exact)


def test_pagerank_fixed_rounds_on_log(spark, sf001, log_edges):
    vs = vertices(log_edges)
    out = defaultdict(int)
    for s, _ in log_edges:
        out[s] += 1
    r = {v: 1.0 for v in vs}
    for _ in range(20):
        nxt = {v: 0.0 for v in vs}
        for s, d in log_edges:
            nxt[d] += r[s] / out[s]
        r = {v: 0.15 + 0.85 * nxt[v] for v in vs}
    total = sum(r.values())
    got = {x.name: x.rank for x in follows.pagerank_fixed_rounds_job(spark, sf001).collect()}
    assert all(got[v] == pytest.approx(r[v] * len(vs) / total, rel=1e-9) for v in vs)


def test_personalized_rank_on_log(spark, sf001, log_edges):
    indeg = defaultdict(int)
    for _, d in log_edges:
        indeg[d] += 1
    source = min(indeg, key=lambda v: (-indeg[v], v))
    exact = exact_personalized(log_edges, source)
    got = {r.name: r.score for r in follows.personalized_rank_from_user_job(spark, sf001).collect()}
    for v, p in exact.items():
        if p >= 1e-4:
            assert abs(got.get(v, 0.0) - p) <= 0.01 * p, v


def test_strong_components_on_log(spark, sf001, log_edges):
    expected = scc_labels(log_edges)
    got = {r.name: r.component for r in follows.strong_component_labels_job(spark, sf001).collect()}
    assert got == expected
    sizes = {r.size: r.n_components for r in follows.strong_component_sizes_job(spark, sf001).collect()}
    assert sum(s * n for s, n in sizes.items()) == len(expected)


def test_strong_groups_on_log(spark, sf001, log_edges):
    expected = defaultdict(list)
    for v, c in scc_labels(log_edges).items():
        expected[c].append(v)
    got = {r.component: (list(r.members), r.size) for r in follows.strong_groups_job(spark, sf001).collect()}
    assert got == {c: (sorted(m), len(m)) for c, m in expected.items()}


def test_char_sum_collisions_on_log(spark, sf001, log_edges):
    by_sum = defaultdict(list)
    for v in vertices(log_edges):
        by_sum[sum(ord(ch) for ch in v)].append(v)
    expected = {s: sorted(vs) for s, vs in by_sum.items() if len(vs) >= 2}
    got = {r.char_sum: list(r.names) for r in follows.char_sum_id_collisions_job(spark, sf001).collect()}
    assert got == expected


def test_approx_distinct_followers_on_log(spark, sf001, log_edges):
    exact = defaultdict(set)
    for s, d in log_edges:
        exact[d].add(s)
    got = {r.name: r.followers_est for r in follows.approx_distinct_followers_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[v] - len(exact[v])) <= 0.05 * len(exact[v]) for v in exact)


def test_approx_distinct_followers_small_sets_exact(spark):
    # 13 distinct followers of one handle, plus repeats: small sets are counted exactly.
    pairs = [(f"f{i}", "hub") for i in range(13)] * 2 + [("x", "y")]
    got = {r.name: r.followers_est for r in follows.approx_distinct_followers(edges_df(spark, pairs)).collect()}
    assert got == {"hub": 13.0, "y": 1.0}


def test_ranks_from_many_cells_of_edges(spark, monkeypatch):
    """Edges cut into many cells give the exact ranks, and a round moves lists for blocks of vertices, no row for each edge."""
    pairs = [(f"u{i}", f"u{i * k % 37}") for i in range(37) for k in (2, 3, 5, 7)] + [("u1", "end")]
    edges = edges_df(spark, pairs)
    names, numbers = G.numbered(edges)
    cells = blocks.EdgeCells(G.transition_weights(numbers), names.count(), cell_edges=10)
    assert cells.n_blocks == 4
    state = cells.start(names.selectExpr("id", "1 AS sent", "0 AS kept"))
    assert cells.next(state, lambda arrived, sent, kept: (arrived, kept, arrived.sum())).count() == 4
    cells.release()
    monkeypatch.setattr(blocks.EdgeCells.__init__, "__defaults__", (10,))
    assert {r.name: r.rank for r in follows.user_pagerank(edges).collect()} == pytest.approx(exact_pagerank(pairs), rel=0.01)
    scores = follows.personalized_rank_from_user(edges, spark.createDataFrame([("u3",)], "id string")).collect()
    exact = exact_personalized(pairs, "u3")
    assert all(r.score == pytest.approx(exact[r.name], rel=0.01) for r in scores)
    assert {r.name for r in scores} >= {v for v, score in exact.items() if score >= 1e-4}


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_senders_are_numbered_without_sorting_names(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(G, "DEFAULT_BROADCAST_ROWS", broadcast_rows)
    pairs = [(f"u{i % 40}", f"u{i * i % 57}") for i in range(300)]
    vertices, numbered_pairs, n = G.numbered_senders(edges_df(spark, pairs).repartition(5))
    rows = vertices.collect()
    name = {r.id: r.name for r in rows}
    assert len(name) == len(rows) and 1 <= min(name) and max(name) == n
    assert {r.name: r.out_deg for r in rows} == {v: sum(s == v for s, _ in pairs) for pair in pairs for v in pair}
    assert {(name[r.src], name[r.dst]): r.mult for r in numbered_pairs.collect()} == {p: pairs.count(p) for p in pairs}
    assert follows.user_pagerank(edges_df(spark, pairs).limit(0)).count() == 0
