"""Graph work on blocks of edges, for loops and joins in which a row for each edge or path would be too slow.

Vertices are numbered from 1 without gaps, as by :func:`~kestrel.operators.graph.numbered`.
A block holds every ``n``-th vertex, and a cell the edges from one block to
another.  Cells are bounded in size: a larger graph has more of them, and a
hub's edges spread over a whole row or column of cells.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.iterate import Loop, cut_lineage, materialize, settle

log = logging.getLogger(__name__)

# Edges in a cell on average, 16 MB of them.
CELL_EDGES = 1_000_000

Update = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, float]]


def _numbers(column: pa.ChunkedArray | pa.Array, at: int) -> np.ndarray:
    return column[at].values.to_numpy(zero_copy_only=False)


def _one_list(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


class EdgeCells:
    """Weighted edges (src, dst, w) in cells that stay cached while a loop sends numbers along them.

    Each vertex has two numbers: what it sends in the next round, and one that
    it keeps.  A round moves a number for each vertex and block, not one for each edge.
    """

    def __init__(self, edges: DataFrame, n_vertices: int, cell_edges: int = CELL_EDGES):
        edges, size = settle(edges.select("src", "dst", "w"))
        self.n_vertices = n_vertices
        self.n_blocks = n = max(1, ceil(sqrt(size["n"] / cell_edges)))

        def pack(cell: pa.Table) -> pa.Table:
            src, dst = ((cell[end].to_numpy() - 1) // n for end in ("src", "dst"))
            # As bytes, a cell reaches its task whole in each round instead of number by number.
            packed = (pa.array([values.tobytes()], pa.binary()) for values in (src.astype(np.int32), dst.astype(np.int32), cell["w"].to_numpy()))
            return pa.table([cell["cell"].slice(0, 1).combine_chunks(), *packed], ["cell", "src", "dst", "w"])

        cell = F.pmod(F.col("src") - 1, F.lit(n)) * n + F.pmod(F.col("dst") - 1, F.lit(n))
        packed = edges.withColumn("cell", cell).groupBy("cell").applyInArrow(pack, "cell long, src binary, dst binary, w binary")
        self.cells = materialize(cut_lineage(packed).repartition(n * n, "cell"))

    def start(self, vertices: DataFrame) -> DataFrame:
        """The first state from ``vertices`` (id, sent, kept); vertices without a row have 0 for both."""
        n, n_vertices = self.n_blocks, self.n_vertices

        def fill(rows: pa.Table) -> pa.Table:
            block = rows["block"][0].as_py()
            places = (rows["id"].to_numpy() - 1) // n
            out = []
            for name in ("sent", "kept"):
                values = np.zeros(len(range(block, n_vertices, n)))
                known = places >= 0
                values[places[known]] = rows[name].to_numpy()[known]
                out.append(_one_list(values))
            return pa.table([pa.array([block]), *out], ["block", "sent", "kept"])

        # A row with id 0 for each block, as a block may have no other.
        blocks = vertices.sparkSession.range(min(n, n_vertices)).select(
            F.col("id").alias("block"), F.lit(0).cast("long").alias("id"), F.lit(0.0).alias("sent"), F.lit(0.0).alias("kept")
        )
        rows = vertices.select(F.pmod(F.col("id") - 1, F.lit(n)).alias("block"), "id", F.col("sent").cast("double"), F.col("kept").cast("double"))
        return cut_lineage(rows.unionByName(blocks).groupBy("block").applyInArrow(fill, "block long, sent array<double>, kept array<double>"))

    def next(self, state: DataFrame, update: Update) -> DataFrame:
        """The state after a round, with the ``measure`` of each block.

        ``update`` takes, for the vertices of a block, the weighted sums of what arrived,
        what they sent and what they kept, and returns what they send and keep next, and the measure.
        """
        n, n_vertices = self.n_blocks, self.n_vertices

        def send(batches):
            for batch in batches:
                for i, cell in enumerate(batch.column("cell").to_pylist()):
                    src, dst, w = (np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in (("src", np.int32), ("dst", np.int32), ("w", float)))
                    sent = _numbers(batch.column("sent"), i)
                    arrived = np.bincount(dst, sent[src] * w, len(range(cell % n, n_vertices, n)))
                    yield pa.RecordBatch.from_arrays([pa.array([cell % n]), _one_list(arrived)], ["block", "arrived"])

        def merge(rows: pa.Table) -> pa.Table:
            arrived = 0.0
            for i, of_state in enumerate(rows["sent"].is_valid().to_pylist()):
                if of_state:
                    sent, kept = _numbers(rows["sent"], i), _numbers(rows["kept"], i)
                else:
                    arrived = arrived + _numbers(rows["arrived"], i)
            sent, kept, measure = update(arrived + np.zeros(len(sent)), sent, kept)
            return pa.table(
                [rows["block"].slice(0, 1).combine_chunks(), _one_list(sent), _one_list(kept), pa.array([float(measure)])], ["block", "sent", "kept", "measure"]
            )

        to_cells = state.select(F.explode(F.sequence(F.col("block") * n, F.col("block") * n + n - 1)).alias("cell"), "sent")
        arrived = self.cells.join(to_cells.hint("shuffle_hash"), "cell").mapInArrow(send, "block long, arrived array<double>")
        return arrived.unionByName(state.select("block", "sent", "kept"), allowMissingColumns=True).groupBy("block").applyInArrow(
            merge, "block long, sent array<double>, kept array<double>, measure double"
        )

    def run(self, vertices: DataFrame, update: Update, measure: Column, done: Callable[[float, int], bool], max_rounds: int | None = None) -> tuple[DataFrame, bool]:
        """(id, sent, kept) after the first round whose ``measure`` over all blocks is ``done``, and whether one was."""
        state, loop, stopped = self.start(vertices), Loop(), False
        while not stopped and (max_rounds is None or loop.rounds < max_rounds):
            state, row = loop.step(self.next(state, update), measure)
            stopped = done(row[0] or 0.0, loop.rounds)
        values = state.select("block", F.posexplode(F.arrays_zip("sent", "kept")).alias("place", "of"))
        result = cut_lineage(values.select((F.col("place") * F.lit(self.n_blocks) + F.col("block") + 1).alias("id"), "of.sent", "of.kept"))
        loop.release()
        return result, stopped

    def release(self) -> None:
        self.cells.unpersist()


# Most edges that a task holds of either step, and paths that it follows at a time.
HELD_EDGES = 4_000_000
HELD_PATHS = 2_000_000


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting: ``np.unique`` hashes, which takes many times as long here."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def _reached(src: np.ndarray, via: np.ndarray, second_src: np.ndarray, second_dst: np.ndarray, n: int, n_vertices: int) -> tuple[np.ndarray, np.ndarray]:
    """(source, how many others it reaches) over edges src -> via and then second_src -> second_dst, all to one of ``n`` blocks."""
    if not len(src) or not len(second_src):
        return src[:0], src[:0]
    sources = _distinct(src)
    # A step from a source to itself first makes its direct edges paths of two steps as well.
    src, via = np.r_[src, sources], np.r_[via, sources]
    order = np.argsort(src, kind="stable")
    place, via = np.searchsorted(sources, src[order]), via[order]
    order = np.argsort(second_src, kind="stable")
    second_src, target = second_src[order], (second_dst[order] - 1) // n
    first = np.searchsorted(second_src, via)
    paths = np.searchsorted(second_src, via, "right") - first
    edges_to = np.searchsorted(place, np.arange(len(sources) + 1))
    paths_to = np.r_[0, np.cumsum(paths)][edges_to]
    width = n_vertices // n + 1
    own = np.where((sources - 1) % n == (second_dst[0] - 1) % n, (sources - 1) // n, -1)
    reach = np.zeros(len(sources), np.int64)
    start = 0
    while start < len(sources):
        stop = min(np.searchsorted(paths_to, paths_to[start] + HELD_PATHS, "right") - 1, start + 2**32 // width - 1)
        stop = max(int(stop), start + 1)
        at = slice(edges_to[start], edges_to[stop])
        n_paths, row = paths[at], (place[at] - start) * width
        followed = np.arange(n_paths.sum()) + np.repeat(first[at] - np.cumsum(n_paths) + n_paths, n_paths)
        ends = _distinct((np.repeat(row, n_paths) + target[followed]).astype(np.uint32))
        rows = np.arange(stop - start + 1) * width
        reach[start:stop] = np.diff(np.searchsorted(ends, rows.astype(np.uint32)))
        # The way back to the source itself does not count.
        back = np.flatnonzero(own[start:stop] >= 0)
        itself = (rows[back] + own[start:stop][back]).astype(np.uint32)
        reach[start + back] -= np.searchsorted(ends, itself, "right") - np.searchsorted(ends, itself)
        start = stop
    return sources[reach > 0], reach[reach > 0]


def reach_in_two_steps(pairs: DataFrame, held_edges: int = HELD_EDGES) -> DataFrame:
    """(id, reach): how many others each source of numbered ``pairs`` gets to in one or two steps; without a row for none.

    Sources and targets are cut into blocks.  A task meets the edges of one
    block of sources with those to one block of targets and counts the targets
    of each source there.  So an edge moves twice for each block, and paths and
    the sets of vertices reached exist only within a task, a few at a time.
    """
    steps, size = settle(pairs.filter("src != dst").select("src", "dst"), F.count(F.lit(1)), F.max(F.greatest("src", "dst")))
    n_vertices = size[1] or 0
    # Paths outnumber the edges, so also few edges are shared among all cores.
    n = max(ceil(size[0] / held_edges), ceil(sqrt(4 * pairs.sparkSession.sparkContext.defaultParallelism)))

    def deal(batches):
        for batch in batches:
            src, dst = batch.column("src").to_numpy(), batch.column("dst").to_numpy()
            for second, end in ((False, src), (True, dst)):
                for block in range(n):
                    here = (end - 1) % n == block
                    if here.any():
                        lists = (_one_list(values[here]) for values in (src, dst))
                        yield pa.RecordBatch.from_arrays([pa.array([second]), pa.array([block]), *lists], ["second", "block", "src", "dst"])

    def count(cell: pa.Table) -> pa.Table:
        second = cell["second"]
        first, then = (cell.filter(which) for which in (pc.invert(second), second))
        ends = [side[end].combine_chunks().flatten().to_numpy() for side in (first, then) for end in ("src", "dst")]
        return pa.table(list(_reached(*ends, n, n_vertices)), ["id", "reach"])

    dealt = steps.mapInArrow(deal, "second boolean, block long, src array<long>, dst array<long>")
    other = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("other")
    cells = dealt.select("*", other).withColumn("cell", F.when(F.col("second"), F.col("other") * n + F.col("block")).otherwise(F.col("block") * n + F.col("other")))
    found = cells.select("cell", "second", "src", "dst").groupBy("cell").applyInArrow(count, "id long, reach long")
    return found.groupBy("id").agg(F.sum("reach").alias("reach"))


# Edges for which another task is worth its start, and most rounds of peeling between two looks at what is left.
LEAST_EDGES = 100_000
ROUNDS_AT_A_TIME = 16


def _take_away(rows, n: int, most: int, label: int, at_once: bool):
    """One round in a block: hear which vertices went, take those that no more than ``most`` edges hold, and tell all blocks.

    ``left`` counts the edges that hold a vertex; below zero it is the label of one that went, as -1 - label.
    With ``at_once``, vertices that this sets free within the block go in the same round.
    """
    heard = []
    for block, (kind, *values) in rows:
        if kind == "edges":
            src, dst = (np.frombuffer(v, np.uint32) for v in values)
        elif kind == "left":
            own, left = block, np.frombuffer(values[0], np.int32).copy()
        else:
            heard.append(np.frombuffer(values[0], np.uint32))
    gone, told = np.concatenate(heard) if heard else np.zeros(0, np.uint32), []
    while True:
        first = np.searchsorted(src, gone)
        n_edges = np.searchsorted(src, gone, "right") - first
        let_go = dst[np.arange(n_edges.sum()) + np.repeat(first - np.cumsum(n_edges) + n_edges, n_edges)]
        np.subtract.at(left, let_go[left[let_go] >= 0], 1)
        taken = np.flatnonzero((left >= 0) & (left <= most))
        left[taken] = -1 - label
        gone = (taken * n + own + 1).astype(np.uint32)
        told.append(gone)
        if not (at_once and len(gone)):
            break
    told = np.concatenate(told)
    held = left[left >= 0]
    yield own, ("left", left.tobytes(), len(told), int(held.min()) if len(held) else None)
    if len(told):
        for block in range(n):
            if block != own or not at_once:
                yield block, ("gone", told.tobytes())


def peel(edges: DataFrame, n_vertices: int, by_level: bool = False, max_rounds: int | None = None, held_edges: int = HELD_EDGES) -> tuple[DataFrame, bool]:
    """(id, label) of the vertices that are taken away round by round, and whether none is left.

    Each of the distinct ``edges`` (src, dst) holds its target until its source is taken away.
    A round takes the vertices that nothing holds and labels them with its number, from 0.
    With ``by_level`` it takes those that at most ``level`` edges hold and
    labels them with the level, which rises once no such vertex is left.

    The edges into a block of vertices stay cached in one place.  Only counts
    and the vertices just taken move, so a round in which few of them go is
    cheap.  Such rounds can be many, and follow each other in one Spark job.
    """
    spark = edges.sparkSession
    edges, size = settle(edges.select(F.col("src").cast("long"), F.col("dst").cast("long")))
    n = max(1, ceil(size["n"] / held_edges), min(spark.sparkContext.defaultParallelism, size["n"] // LEAST_EDGES))

    def pack(block: pa.Table) -> pa.Table:
        own = block["block"][0].as_py()
        # The row without an edge, which each block has, comes first.
        src, dst = (np.sort(block["src"].to_numpy()), block["dst"].to_numpy()[np.argsort(block["src"].to_numpy(), kind="stable")])
        src, place = src[1:].astype(np.uint32), ((dst[1:] - 1) // n).astype(np.uint32)
        left = np.bincount(place, minlength=len(range(own, n_vertices, n))).astype(np.int32)
        return pa.table([pa.array([own]), *(pa.array([v.tobytes()], pa.binary()) for v in (src, place, left))], ["block", "src", "dst", "left"])

    blocks = spark.range(n).select(F.lit(0).cast("long").alias("src"), F.lit(0).cast("long").alias("dst"), F.col("id").alias("block"))
    packed = cut_lineage(edges.withColumn("block", F.pmod(F.col("dst") - 1, F.lit(n))).unionByName(blocks).groupBy("block").applyInArrow(
        pack, "block long, src binary, dst binary, left binary"
    ))
    held = packed.select("block", "src", "dst").rdd.map(lambda r: (r[0], ("edges", bytes(r[1]), bytes(r[2])))).partitionBy(n, int).persist(StorageLevel.MEMORY_AND_DISK)
    state = packed.select("block", "left").rdd.map(lambda r: (r[0], ("left", bytes(r[1]), 0, None))).partitionBy(n, int)

    def after(state, most: int, label: int):
        return held.union(state).mapPartitions(lambda rows: _take_away(rows, n, most, label, by_level)).partitionBy(n, int)

    level, done, at_a_time, all_gone, last = 0, 0, 1, False, None
    while max_rounds is None or done < max_rounds:
        rounds = at_a_time if max_rounds is None else min(at_a_time, max_rounds - done)
        for i in range(done, done + rounds):
            state = after(state, level, level) if by_level else after(state, 0, i)
        state.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        seen = state.filter(lambda row: row[1][0] == "left").map(lambda row: row[1][2:]).collect()
        if last is not None:
            last.unpersist()
        last, done, at_a_time = state, done + rounds, min(2 * at_a_time, ROUNDS_AT_A_TIME)
        taken, least = sum(t for t, _ in seen), min((m for _, m in seen if m is not None), default=None)
        log.info("peeling: %d rounds done, %d vertices went in the last one, at level %d", done, taken, level)
        all_gone = least is None
        if all_gone or not (taken or by_level):
            break
        if not taken:
            level, at_a_time = least, 1

    def labels(batches):
        for batch in batches:
            for block, left in zip(*(c.to_pylist() for c in batch.columns)):
                left = np.frombuffer(left, np.int32)
                gone = np.flatnonzero(left < 0)
                yield pa.RecordBatch.from_arrays([pa.array(gone * n + block + 1), pa.array(-1 - left[gone].astype(np.int64))], ["id", "label"])

    rows = state.filter(lambda row: row[1][0] == "left").map(lambda row: (row[0], bytearray(row[1][1])))
    result = cut_lineage(spark.createDataFrame(rows, "block long, left binary").mapInArrow(labels, "id long, label long"))
    state.unpersist()
    held.unpersist()
    return result, all_gone
