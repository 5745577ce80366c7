"""Graph algorithms as iterated DataFrame joins and aggregations.

A graph is an edge DataFrame with string columns ``src`` and ``dst``
(parallel edges and self-loops allowed); vertices are every id seen on
either side.  Each algorithm keeps its per-vertex state in a DataFrame,
sends messages along edges with a join, merges them at the receiver with
an aggregate (which has a partial phase, so a hub receiving from everyone
is combined inside each task before the shuffle), and materialises the
state every round.  Loop state is checkpointed every few rounds to keep
plans short and recovery cheap.

Edges are reduced to distinct (src, dst) pairs with a multiplicity first
and checkpointed once.  Each round sends messages with one join and merges
them with the previous state in a single aggregation keyed by vertex, so a
round costs one shuffle of the (partially aggregated) messages; adaptive
execution sizes the partitions from the data.  PageRank and strong components
number the vertices first (the latter in name order), so their rounds join,
compare and shuffle 64-bit numbers and the names return at the end.
"""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.blocks import EdgeCells, peel
from kestrel.operators.iterate import Loop, cut_lineage, materialize, settle
from kestrel.operators.joins import DEFAULT_BROADCAST_ROWS, MOST_ROWS_OF_A_KEY, join_spread
from kestrel.operators.ranking import ordered_index

log = logging.getLogger(__name__)

# Distinct edges that may be shipped to every executor, about 50 MB with their ends' names.
HELD_PAIRS = 1_000_000
# Values that a task works on at a time (8 bytes each), while it follows the mass of its sources.
HELD_VALUES = 4_000_000


class CycleError(ValueError):
    """Raised when an algorithm defined only on acyclic graphs meets a cycle."""


class NotConvergedError(RuntimeError):
    """Raised when an iteration reaches its round limit before its stopping rule holds."""


def vertices_of(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids (column ``id``) seen as ``src`` or ``dst``."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def reverse(edges: DataFrame) -> DataFrame:
    """The same edges pointing the other way."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs with ``mult`` = how many parallel edges they stand for."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))


def numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(names, pairs): vertices as (id, name), numbered from 1 in name order, and :func:`edge_pairs` between numbers."""
    vertices = vertices_of(edges).withColumnRenamed("id", "name")
    names = cut_lineage(ordered_index(vertices, [], ["name"], out="id").select("id", "name"))
    pairs = edge_pairs(edges)
    for end in ("src", "dst"):
        pairs = pairs.withColumnRenamed(end, "name").join(names, "name").withColumnRenamed("id", end).drop("name")
    return names, cut_lineage(pairs)


def numbered_senders(edges: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """(vertices, pairs, n): vertices as (id, name, out_deg) with numbers up to ``n``, and :func:`edge_pairs` between numbers.

    The numbers follow no order and may have gaps, which saves sorting the
    names.  Names move once to be counted and, where they are too many to be
    broadcast, once more for each end of an edge.
    """
    ends = edges.select(F.col("src").alias("name"), F.lit(1).alias("out")).unionAll(edges.select("dst", F.lit(0)))
    found = ends.groupBy("name").agg(F.sum("out").alias("out_deg")).withColumn("part", F.spark_partition_id()).withColumn(
        "place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    found, size = settle(found, F.count(F.lit(1)), F.max("part"))
    n_parts = (size[1] or 0) + 1
    number = F.col("place") * n_parts + F.col("part") + 1
    vertices = found.select(number.alias("id"), "name", "out_deg")
    n = vertices.agg(F.max("id")).first()[0] or 0
    lookup = vertices.select("id", "name")
    if size[0] <= DEFAULT_BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    pairs = edges.select("src", "dst")
    for end in ("src", "dst"):
        pairs = pairs.withColumnRenamed(end, "name").join(lookup, "name").withColumnRenamed("id", end).drop("name")
    return vertices, edge_pairs(pairs), n


class SourceEdges:
    """Edges cached for a loop that joins them on ``src`` in every round.

    They are checkpointed, hash-partitioned on ``src`` with the shuffle
    partition count and cached, so a round shuffles only its other, changing
    side to meet them.  A source with more than ``most`` edges would fill one
    partition.  The edges of such sources stay spread over all tasks instead,
    and the few state rows of these sources are sent to them.  Lost cache
    blocks are rebuilt from the checkpoint files.
    """

    def __init__(self, edges: DataFrame, most: int | None = None):
        edges = cut_lineage(edges)
        counts = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > (most or MOST_ROWS_OF_A_KEY))
        self.hubs, size = settle(counts.select("src"))
        self.spread = None
        if size["n"]:
            self.spread = materialize(edges.join(F.broadcast(self.hubs), "src", "left_semi"))
            edges = edges.join(F.broadcast(self.hubs), "src", "left_anti")
        n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.pinned = materialize(edges.repartition(n, "src"))
        self.pinned.count()

    def join(self, state: DataFrame, one_row_each: bool = True) -> DataFrame:
        """Every edge with the row of ``state`` (column ``src``) of its source.

        With ``one_row_each`` a source has at most one row, so those of the hubs can be broadcast.
        """
        joined = self.pinned.join(state, "src")
        if self.spread is None:
            return joined
        of_hubs = state.join(F.broadcast(self.hubs), "src", "left_semi")
        return joined.unionByName(self.spread.join(F.broadcast(of_hubs) if one_row_each else of_hubs, "src"))

    def release(self) -> None:
        self.pinned.unpersist()
        if self.spread is not None:
            self.spread.unpersist()


def transition_weights(pairs: DataFrame) -> DataFrame:
    """The :func:`edge_pairs` with ``w`` = parallel edges / out-degree of src."""
    out = pairs.groupBy("src").agg(F.sum("mult").alias("out_deg"))
    return join_spread(pairs, out, "src").select("src", "dst", (F.col("mult") / F.col("out_deg")).alias("w"))


# --------------------------------------------------------------------------- PageRank


def pagerank(
    edges: DataFrame,
    reset: float = 0.15,
    tol: float | None = 1e-4,
    rounds: int | None = None,
    max_rounds: int = 500,
) -> DataFrame:
    """PageRank as (id, rank), scaled so ranks sum to the vertex count.

    Each round sets r(v) = reset + (1 - reset) * sum over u->v of r(u) * w(u, v);
    rank reaching a vertex without out-edges is not passed on.  Runs exactly
    ``rounds`` rounds when given, otherwise until no rank moves more than
    ``tol`` (raising after ``max_rounds``).
    """
    vertices, pairs, n = numbered_senders(edges)
    cells = EdgeCells(pairs.select("src", "dst", F.col("mult").cast("double").alias("w")), n)

    # A vertex sends its rank divided by its out-degree, which it keeps.
    def update(arrived, sent, out_deg):
        new, shares = reset + (1.0 - reset) * arrived, np.maximum(out_deg, 1.0)
        return new / shares, out_deg, np.abs(new - sent * shares).max(initial=0.0)

    limit = rounds if rounds is not None else max_rounds
    shares = F.greatest("out_deg", F.lit(1))
    start = vertices.select("id", (1.0 / shares).alias("sent"), F.col("out_deg").alias("kept"))
    ranks, converged = cells.run(start, update, F.max("measure"), lambda moved, _: rounds is None and moved <= tol, limit)
    cells.release()
    if rounds is None and not converged:
        raise NotConvergedError(f"PageRank did not reach tolerance {tol} in {max_rounds} rounds")
    state = cut_lineage(ranks.join(vertices, "id").select("name", (F.col("sent") * shares).alias("rank")))
    total = state.agg((F.count(F.lit(1)) / F.sum("rank")).alias("__scale"))
    return cut_lineage(state.crossJoin(F.broadcast(total)).select(F.col("name").alias("id"), (F.col("rank") * F.col("__scale")).alias("rank")))


def personalized_pagerank(edges: DataFrame, sources: DataFrame, alpha: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """Personalized PageRank from every vertex in ``sources`` (column ``id``), as (source, id, score).

    Solves p(v) = [v = source] + alpha * sum over u->v of p(u) * w(u, v).
    Each round moves all mass that has just arrived one step along the edges.
    After k rounds a source has at most alpha ** k of its mass on the move,
    so the loop stops by itself, once at most ``tol`` is left, and the scores
    then lack no more than tol / (1 - alpha) in all.  Scores are scaled to sum
    to 1 per source; only vertices a source reaches appear.  All sources run
    together in one set of jobs, with an entry for each pair of a source and
    a vertex that it reaches; see :func:`best_reached` for many sources.
    """
    w = SourceEdges(transition_weights(cut_lineage(edge_pairs(edges))))
    moving, row = settle(sources.select(F.col("id").alias("source"), "id", F.lit(1.0).alias("r")), F.sum("r"))
    # All mass counts for the score of each vertex that it passes.  Rounds are folded into a
    # checkpointed running total every few rounds, so only a few rounds are ever held at once.
    total = moving.select("source", "id", F.col("r").alias("p"))
    pending: list[DataFrame] = []
    loop = Loop(keep=True)
    while (row[0] or 0.0) > tol and alpha**loop.rounds > tol:
        moved = (
            w.join(moving.withColumnRenamed("id", "src"), one_row_each=False)
            .groupBy("source", "dst")
            .agg(F.sum(F.col("r") * F.col("w") * F.lit(alpha)).alias("r"))
            .withColumnRenamed("dst", "id")
        )
        moving, row = loop.step(moved, F.sum("r"))
        log.info("personalized PageRank round %d: mass %s on the move", loop.rounds, row[0])
        pending.append(moving.select("source", "id", F.col("r").alias("p")))
        if loop.rounds % loop.every == 0:
            total = cut_lineage(reduce(DataFrame.unionByName, pending, total).groupBy("source", "id").agg(F.sum("p").alias("p")))
            pending = []
            loop.release()
    total = cut_lineage(reduce(DataFrame.unionByName, pending, total).groupBy("source", "id").agg(F.sum("p").alias("p")))
    loop.release()
    w.release()
    totals = total.groupBy("source").agg(F.sum("p").alias("__t"))
    return cut_lineage(
        total.join(totals, "source").select("source", "id", (F.col("p") / F.col("__t")).alias("score"))
    )


def rank_from(edges: DataFrame, source: DataFrame, alpha: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """The scores of :func:`personalized_pagerank` from the one vertex in ``source`` (column ``id``), as (id, score).

    A single source needs a number for each vertex only, so its mass moves along cells of edges.
    """
    names, pairs = numbered(edges)
    cells = EdgeCells(transition_weights(pairs), names.count())

    def update(arrived, moving, total):
        moving = alpha * arrived
        return moving, total + moving, moving.sum()

    start = names.join(F.broadcast(source.select(F.col("id").alias("name"))), "name").select("id", F.lit(1.0).alias("sent"), F.lit(1.0).alias("kept"))
    found, _ = cells.run(start, update, F.sum("measure"), lambda mass, done: mass <= tol or alpha**done <= tol)
    cells.release()
    reached = found.filter("kept > 0").join(names, "id").select(F.col("name").alias("id"), F.col("kept").alias("p"))
    return cut_lineage(reached.crossJoin(F.broadcast(found.agg(F.sum("kept").alias("__t")))).select("id", (F.col("p") / F.col("__t")).alias("score")))


def best_reached(edges: DataFrame, alpha: float = 0.85, tol: float = 1e-5, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """For every vertex, the other vertex with the highest personalized PageRank from it, as (source, id, score).

    Vertices that reach no other one are left out; ties go to the smaller id.

    Up to ``held_pairs`` distinct edges, the measured graph is broadcast.  Each
    task then follows the mass of a few of its sources at a time and returns
    one row for each source, so scores of all pairs never exist at once and
    nothing is shuffled.  Larger graphs take :func:`personalized_pagerank`,
    with the same scores, at the cost of a row for each pair.
    """
    spark = edges.sparkSession
    pairs, size = settle(edge_pairs(edges))
    if size["n"] > held_pairs:
        scores = personalized_pagerank(edges, vertices_of(edges), alpha, tol)
        best = F.min_by(F.struct("id", "score"), F.struct(-F.col("score"), F.col("id"))).alias("best")
        return scores.filter("id != source and score > 0").groupBy("source").agg(best).select("source", "best.*")

    held = pairs.toPandas()
    names, ends = np.unique(np.concatenate([held["dst"], held["src"]]), return_inverse=True)
    dst, src = np.split(ends, 2)
    mult = held["mult"].to_numpy(float)
    share = alpha * mult / np.bincount(src, mult, len(names))[src] if len(held) else mult
    by_dst = np.argsort(dst, kind="stable")
    receivers, first_edge = np.unique(dst[by_dst], return_index=True)
    graph = spark.sparkContext.broadcast((names, src[by_dst], share[by_dst, None], receivers, first_edge))
    values_at_a_time = HELD_VALUES

    def follow(batches):
        names, src, share, receivers, first_edge = graph.value
        width = max(1, values_at_a_time // len(src))
        for batch in batches:
            for start in range(0, len(batch), width):
                source = batch["id"].to_numpy()[start : start + width]
                own = source, np.arange(len(source))
                moving = np.zeros((len(names), len(source)))
                moving[own] = 1.0
                total = moving.copy()
                while moving.sum(axis=0).max() > tol:
                    arrived = np.add.reduceat(moving[src] * share, first_edge, axis=0)
                    moving = np.zeros_like(moving)
                    moving[receivers] = arrived
                    total += moving
                mass = total.sum(axis=0)
                total[own] = 0.0
                best = total.argmax(axis=0)
                yield pd.DataFrame({"source": names[source], "id": names[best], "score": total[best, own[1]] / mass})

    # Small slices of the sources keep all cores busy to the end.
    slices = max(1, min(len(names), 8 * spark.sparkContext.defaultParallelism))
    found = spark.range(0, len(names), 1, slices).mapInPandas(follow, "source string, id string, score double")
    return found.filter("score > 0")


# --------------------------------------------------------------------------- depth


def peel_depth(edges: DataFrame, cap: int | None = None) -> DataFrame:
    """Longest outgoing path length per vertex, as (id, depth), by peeling sinks round by round.

    Round k removes every vertex whose successors were all removed earlier,
    so its depth is k.  With ``cap`` the walk length is capped: vertices not
    peeled by round ``cap`` (those that reach a cycle or self-loop, or lie on
    longer paths) get ``cap``.  Without ``cap`` a round that removes nothing
    while vertices remain means the graph has a cycle, and
    :class:`CycleError` is raised.

    A vertex is held by its distinct successors; see :func:`~kestrel.operators.blocks.peel`.
    """
    names, pairs = numbered(edges)
    peeled, all_gone = peel(reverse(pairs), names.count(), max_rounds=cap)
    if cap is None and not all_gone:
        raise CycleError("the graph has a cycle, so the longest path is unbounded")
    return cut_lineage(names.join(peeled, "id", "left").select(
        F.col("name").alias("id"), F.coalesce("label", F.lit(cap)).cast("bigint").alias("depth")
    ))


# --------------------------------------------------------------------------- strong components


def _restrict(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Pairs whose both ends are in ``vertices``."""
    return pairs.join(vertices.withColumnRenamed("id", "src"), "src", "left_semi").join(
        vertices.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )


def _trim(
    vertices: DataFrame, n_vertices: int, pairs: DataFrame, found: list[DataFrame]
) -> tuple[DataFrame, int, DataFrame]:
    """Repeatedly split off vertices with no in-edge or no out-edge: each is a component of its own."""
    while n_vertices > 0:
        has_out = pairs.select(F.col("src").alias("id"))
        has_in = pairs.select(F.col("dst").alias("id"))
        keep, row = settle(vertices.join(has_out, "id", "left_semi").join(has_in, "id", "left_semi"))
        n_keep = row[0]
        if n_keep == n_vertices:
            break
        log.info("trim: %d single-vertex components split off, %d vertices left", n_vertices - n_keep, n_keep)
        found.append(vertices.join(keep, "id", "left_anti").select("id", F.col("id").alias("component")))
        vertices, n_vertices = keep, n_keep
        pairs = cut_lineage(_restrict(pairs, keep))
    return vertices, n_vertices, pairs


def strong_components(edges: DataFrame) -> DataFrame:
    """Strongly connected components as (id, component), component = the smallest id in it.

    Each outer round: trim vertices that cannot lie on a cycle; propagate the
    smallest id forward along edges until stable (the colour of v is the
    smallest id that reaches v); then, inside each colour, walk backwards from
    the vertex whose id equals the colour.  The vertices reached form that
    colour's component.  They are removed and the rest repeats, until no
    vertex is left.
    """
    names, pairs = numbered(edges)
    found: list[DataFrame] = []
    vertices, row = settle(names.select("id"))
    n_vertices = row[0]
    pairs = pairs.filter("src != dst").select("src", "dst")
    while True:
        vertices, n_vertices, pairs = _trim(vertices, n_vertices, pairs, found)
        if n_vertices == 0:
            break
        # Forward: colour = smallest id that reaches the vertex.
        colour = vertices.select("id", F.col("id").alias("colour"), F.lit(True).alias("changed"))
        by_src = SourceEdges(pairs)
        forward = Loop()
        while True:
            # Offers from vertices whose colour changed meet the current colours in one aggregation.
            offers = by_src.join(colour.filter("changed").select(F.col("id").alias("src"), "colour")).select(
                F.col("dst").alias("id"), F.lit(None).cast("bigint").alias("old"), F.col("colour").alias("offer")
            )
            current = colour.select("id", F.col("colour").alias("old"), F.lit(None).cast("bigint").alias("offer"))
            merged = offers.unionByName(current).groupBy("id").agg(F.min("old").alias("old"), F.min("offer").alias("offer"))
            new = merged.select(
                "id",
                F.least("old", F.coalesce("offer", F.col("old"))).alias("colour"),
                F.coalesce(F.col("offer") < F.col("old"), F.lit(False)).alias("changed"),
            )
            colour, row = forward.step(new, F.count_if("changed"))
            log.info("forward colouring: %d vertices changed colour", row[0])
            if row[0] == 0:
                break
        # Backward: from each root, walk against edges that stay inside one colour.
        c = cut_lineage(colour.select("id", "colour"))
        forward.release()
        by_src.release()
        same = cut_lineage(
            pairs.join(c.withColumnsRenamed({"id": "src", "colour": "c_src"}), "src")
            .join(c.withColumnsRenamed({"id": "dst", "colour": "c_dst"}), "dst")
            .filter(F.col("c_src") == F.col("c_dst"))
            .select("src", "dst", F.col("c_src").alias("colour"))
        )
        # state: every vertex with its colour, whether the walk reached it, and whether that happened last round.
        is_root = F.col("id") == F.col("colour")
        state = c.select("id", "colour", is_root.alias("member"), is_root.alias("fresh"))
        backward = Loop()
        while True:
            reached = (
                same.join(state.filter("fresh").select(F.col("id").alias("dst"), "colour"), ["dst", "colour"])
                .select(F.col("src").alias("id"), F.lit(True).alias("hit"))
                .distinct()
            )
            new = state.join(reached, "id", "left").select(
                "id",
                "colour",
                (F.col("member") | F.coalesce("hit", F.lit(False))).alias("member"),
                (~F.col("member") & F.coalesce("hit", F.lit(False))).alias("fresh"),
            )
            state, row = backward.step(new, F.count_if("fresh"))
            log.info("backward walk: %d vertices reached", row[0])
            if row[0] == 0:
                break
        state = cut_lineage(state)
        backward.release()
        found.append(state.filter("member").select("id", F.col("colour").alias("component")))
        vertices, row = settle(state.filter(~F.col("member")).select("id"))
        n_vertices = row[0]
        if n_vertices == 0:
            break
        pairs = cut_lineage(_restrict(pairs, vertices))
    if not found:
        return edges.sparkSession.createDataFrame([], "id string, component string")
    result = reduce(DataFrame.unionByName, found).join(names, "id").select("name", F.col("component").alias("id"))
    return cut_lineage(
        result.withColumnRenamed("name", "member").join(names, "id").select(
            F.col("member").alias("id"), F.col("name").alias("component")
        )
    )
