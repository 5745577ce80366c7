"""A trie of conversations by their turns, with totals of every subtree.

A node stands for the conversations that begin with the same turns.  Totals
of subtrees come from centroid decomposition.  Each part of the forest is
split at its centroid, the deepest node with at least half of the part's mass
below it.  What lies below it, itself included, is added up once and credited
to every node on the way to the part's top; the pieces are split again.  A
node's mass is the number of turns that its conversations have from there on,
which counting the conversations gives beforehand, so each split halves it
and even a long chain takes few rounds.  Large parts are split by joins, and
parts of bounded size are finished inside tasks in the same way.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.iterate import cut_lineage, settle
from kestrel.operators.joins import join_small
from kestrel.session import checkpoint_root

# Nodes that a task holds at a time.
NODES_IN_A_TASK = 50_000
# From this many children on, a node is sent to all tasks instead of gathering its children in one.
MANY_CHILDREN = 10_000
# Conversation ids up to this far apart are joined into one piece of text.
IDS_IN_A_PIECE = 10_000
ROOT = "0:0"


def _key(a, b):
    return F.concat_ws(":", F.hex(a), F.hex(b))


def _members(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and node on its way: conv_id, depth, node, parent, chars, left (turns from here on)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.xxhash64(F.lit(i), role, text).alias(c) for i, c in enumerate("ab")), F.length(text).cast("long").alias("chars")
    )
    of_conversation = Window.partitionBy("conv_id")
    in_order = of_conversation.orderBy(F.asc_nulls_first("turn"), "a", "b")
    numbered = hashed.withColumn("depth", F.row_number().over(in_order).cast("long")).withColumn("n", F.count("*").over(of_conversation))
    # Turns are hashed with their place, so the hashes of the first few turns can be merged in any order.
    placed = numbered.withColumns({c: F.xxhash64("depth", c) for c in "ab"})
    by_depth = of_conversation.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = placed.withColumns({f"to_{c}": F.bit_xor(c).over(by_depth) for c in "ab"}).select(
        "conv_id", "depth", _key("to_a", "to_b").alias("node"),
        _key(*(F.col(f"to_{c}").bitwiseXOR(F.col(c)) for c in "ab")).alias("parent"), "chars", (F.col("n") - F.col("depth") + 1).alias("left"),
    )
    everyone = conversations.filter("conv_id IS NOT NULL").select("conv_id").distinct()
    roots = everyone.join(hashed.groupBy("conv_id").agg(F.count("*").alias("n")), "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
        F.lit(0).cast("long").alias("chars"), (F.coalesce("n", F.lit(0)) + 1).alias("left"),
    )
    return cut_lineage(prefixes.unionAll(roots))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """The nodes with ``n_children`` and ``parent_conv_id``; parents of very many children are broadcast."""
    counts = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(counts, "node", "left").fillna(0, ["n_children"]))
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    wide, narrow = (parents.filter(c).drop("n_children") for c in (F.col("n_children") >= MANY_CHILDREN, F.col("n_children") < MANY_CHILDREN))
    tried = join_small(nodes, wide, "parent", "left")
    return tried.filter("parent_conv_id IS NOT NULL").unionByName(
        tried.filter("parent_conv_id IS NULL").drop("parent_conv_id").join(narrow, "parent", "left")
    )


def split_at_centroids(parent: list[int], mass: list[int], own: list[list[int]]) -> list[list[int]]:
    """For each node of a forest, the sums of the ``own`` values (one list for each measure) over its subtree.

    ``parent`` holds places in the lists, -1 for a top; ``mass`` is positive and counts a node's whole subtree.
    """
    children: list[list[int]] = [[] for _ in parent]
    tops = []
    for i, p in enumerate(parent):
        (tops if p < 0 else children[p]).append(i)
    mass, splits = list(mass), []
    for part, top in enumerate(tops):  # the pieces of each split join the list
        centroid = top
        while (heavy := next((c for c in children[centroid] if 2 * mass[c] >= mass[top]), None)) is not None:
            centroid = heavy
        way = []
        if centroid != top:
            at = parent[centroid]
            children[at].remove(centroid)
            way.append(at)
            while at != top:
                way.append(at := parent[at])
            for at in way:
                mass[at] -= mass[centroid]
        splits.append((part, centroid, way, len(tops), len(children[centroid])))
        tops += children[centroid] + [top] * bool(way)
    sums = []
    for values in own:
        result, total = [0] * len(parent), [0] * len(tops)
        for part, centroid, way, first, n in reversed(splits):
            below = values[centroid] + sum(total[first : first + n])
            for at in (centroid, *way):
                result[at] += below
            total[part] = below + (total[first + n] if way else 0)
        sums.append(result)
    return sums


def _split_large_parts(nodes: DataFrame, members: DataFrame, measures: list[str], most: int) -> DataFrame:
    """The nodes with their ``part`` (null for centroids) and the sums credited so far, until no part has over ``most`` nodes."""
    sums = [f"sum_{m}" for m in measures]
    state = nodes.select("node", "parent", "conv_id", "depth", "mass", *measures, *(F.lit(0).cast("long").alias(s) for s in sums), F.lit(ROOT).alias("part"))
    while True:
        sizes = state.filter("part IS NOT NULL").groupBy("part").agg(F.count("*").alias("n"), F.max("mass").alias("total"))
        large, row = settle(sizes.filter(F.col("n") > most))
        if not row["n"]:
            return state
        heavy = join_small(state, large, "part").filter("2 * mass >= total")
        centroid = F.max_by(F.struct(F.col("node").alias("centroid"), F.col("conv_id").alias("via"), F.col("depth").alias("level"), F.col("mass").alias("cut")), "depth")
        centroids = cut_lineage(heavy.groupBy("part").agg(centroid.alias("c")).select("part", "c.*"))
        # A node lies below the centroid if its conversation passes it earlier; the next node on that way is its new top.
        branches = join_small(members.select("conv_id", "node", F.col("parent").alias("centroid")), centroids.select("part", "centroid"), "centroid").select(
            "part", "conv_id", F.col("node").alias("branch")
        )
        placed = join_small(state, centroids, "part", "left").join(branches, ["part", "conv_id"], "left")
        below = F.col("depth") > F.col("level")
        is_centroid = F.col("node") == F.col("centroid")
        placed = cut_lineage(placed.withColumn("branch", F.when(below, F.col("branch"))))
        totals = placed.filter(F.col("branch").isNotNull() | is_centroid).groupBy("part").agg(*(F.sum(m).alias(f"new_{m}") for m in measures))
        ways = join_small(members.select(F.col("conv_id").alias("via"), "node", "depth"), centroids, "via").filter("depth <= level").select(
            "part", "node", F.lit(True).alias("on_way")
        )
        credited = join_small(placed, totals, "part", "left").join(ways, ["part", "node"], "left")
        state = cut_lineage(credited.select(
            "node", "parent", "conv_id", "depth", F.when(F.col("on_way"), F.col("mass") - F.col("cut")).otherwise(F.col("mass")).alias("mass"), *measures,
            *(F.when(F.col("on_way"), F.col(s) + F.col(f"new_{m}")).otherwise(F.col(s)).alias(s) for s, m in zip(sums, measures)),
            F.when(F.coalesce(is_centroid, F.lit(False)), F.lit(None)).otherwise(F.coalesce("branch", "part")).alias("part"),
        ))


def _subtree_sums(nodes: DataFrame, members: DataFrame, measures: list[str], most: int) -> DataFrame:
    """(node, one sum over the subtree for each measure)."""
    sums = [f"sum_{m}" for m in measures]
    state, size = settle(_split_large_parts(nodes, members, measures, most))

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        parent = pd.Index(group["node"]).get_indexer(group["parent"]).tolist()
        found = split_at_centroids(parent, group["mass"].tolist(), [group[m].tolist() for m in measures])
        return pd.DataFrame({"node": group["node"], **{s: group[s] + f for s, f in zip(sums, found)}})

    tasks = 1 + size["n"] // most
    open_parts = state.filter("part IS NOT NULL").withColumn("task", F.pmod(F.xxhash64("part"), F.lit(tasks)))
    finished = open_parts.groupBy("task").applyInPandas(finish, ", ".join(["node string", *(f"{s} bigint" for s in sums)]))
    return finished.unionByName(state.filter("part IS NULL").select("node", *sums))


def _id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of the comma-joined ids, ascending; pieces of ids are joined first, then hashed in turn."""
    piece = F.floor(F.col("conv_id") / IDS_IN_A_PIECE)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = ends.groupBy("node", piece.alias("piece")).agg(ids.alias("ids"))

    def digest(batches):
        node = digest = None
        for batch in batches:
            done = []
            for next_node, text in zip(*(batch.column(c).to_pylist() for c in ("node", "ids"))):
                if next_node == node:
                    digest.update(b",")
                else:
                    done += [(node, digest.hexdigest())] if digest else []
                    node, digest = next_node, sha256()
                digest.update(text.encode())
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])
    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = NODES_IN_A_TASK) -> DataFrame:
    """One row for each node of the trie of conversations.

    ``turns`` has the columns conv_id (an integer), turn, role and text.  The
    turns of a conversation count in the order of ``turn``, null first; equal
    ones in an order that their content decides.  Null roles and texts count as
    empty.  ``conversations`` may name further ones (conv_id) that have no turn
    and end at the root.  Rows without a conv_id are left out, a repeated row is
    one more turn, and further columns are ignored.  Without conversations there is no node.

    A node is named by ``conv_id``, its smallest member, and ``depth``.  ``n_leaves``
    counts the childless nodes below it, itself included.  ``saved_tokens`` adds
    up over the subtree the characters of each node's turn that members after the
    first one need not store again.  ``ends_sha256`` digests the ids of those that end here.
    """
    checkpoint_root(turns.sparkSession)
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionAll(conversations.select("conv_id"))
    members = _members(turns, known)
    nodes = members.groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max("chars").alias("chars"), F.sum("left").alias("mass"),
    )
    nodes = cut_lineage(_with_parents(nodes).withColumns({
        "leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("chars"),
    }))
    sums = _subtree_sums(nodes, members, ["leaves", "saved"], most)
    ends = _id_digests(members.filter("left = 1").select("node", "conv_id"))
    return nodes.join(sums, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("sum_leaves").alias("n_leaves"), F.col("sum_saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
