"""Follower-graph jobs: parsing the follow log, counts, depth, PageRank, recommendations and components.

The raw log is parsed once into ``(line_id, src, dst)`` edges; vertex ids
are the handles themselves, so distinct handles never merge.  Hub accounts
receive a large share of all edges, so every per-vertex count is an
aggregate with a partial phase, and the iterative algorithms in
:mod:`kestrel.operators.graph` merge messages the same way.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import char_sum
from kestrel.operators import graph as G
from kestrel.operators.ranking import top_k
from kestrel.operators.sketches import distinct_count_estimate
from kestrel.session import work_path
from kestrel.sinks.text import write_by_outcome, write_lines
from kestrel.sources import tables

# Marker of a line whose follower or followed side is unknown.
UNKNOWN = "N/A"


def _parsed(lines: DataFrame) -> DataFrame:
    field = F.get(F.split("value", ","), 1)
    parts = F.split(field, "\t")
    return lines.select(
        "line_id",
        "value",
        F.col("value").contains(UNKNOWN).alias("__na"),
        F.get(parts, 0).alias("src"),
        F.get(parts, 1).alias("dst"),
    ).withColumn(
        "__ok",
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != "") & (F.col("dst") != ""),
    )


def checked_follow_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``outcome``: an edge with src and dst, or malformed with its text.

    Lines holding 'N/A' are dropped silently.  The second ','-field is split
    on TAB into follower (src) and followed (dst); later parts are ignored.
    """
    ok = F.col("__ok")
    return _parsed(lines).filter(~F.col("__na")).select(
        "line_id", F.when(ok, F.col("src")).alias("src"), F.when(ok, F.col("dst")).alias("dst"),
        F.when(~ok, F.col("value")).alias("text"),
        F.when(ok, F.lit("edge")).otherwise(F.lit("malformed")).alias("outcome"),
    )


def parse_follow_lines(lines: DataFrame) -> DataFrame:
    """One edge per usable line."""
    return _parsed(lines).filter(~F.col("__na") & F.col("__ok")).select("line_id", "src", "dst")


EDGES_SQL = """
parts AS (
  SELECT line_id, value, contains(value, 'N/A') AS na,
         string_split(string_split(value, ',')[2], chr(9)) AS p,
         len(string_split(value, ',')) >= 2 AS has_field
  FROM follow_lines),
e AS (
  SELECT line_id, p[1] AS src, p[2] AS dst FROM parts
  WHERE NOT na AND has_field AND len(p) >= 2 AND p[1] <> '' AND p[2] <> '')"""

PARSE_FOLLOW_LINES_SQL = f"WITH {EDGES_SQL}\nSELECT line_id, src, dst FROM e"


def follow_graph(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges): one vertex per distinct handle (``name``); edges (src, dst, relationship)."""
    edges = parse_follow_lines(lines).select("src", "dst", F.lit("follows").alias("relationship"))
    vertices = G.vertices_of(edges).withColumnRenamed("id", "name")
    return vertices, edges


FOLLOW_GRAPH_SQL = f"WITH {EDGES_SQL}\nSELECT src, dst, 'follows' AS relationship FROM e"


def follower_counts(edges: DataFrame) -> DataFrame:
    """Per handle: followers, following and distinct followers, over all edges."""
    ins = edges.groupBy(F.col("dst").alias("name")).agg(
        F.count(F.lit(1)).alias("followers"), F.count_distinct("src").alias("distinct_followers")
    )
    outs = edges.groupBy(F.col("src").alias("name")).agg(F.count(F.lit(1)).alias("following"))
    zero = F.lit(0).cast("bigint")
    return ins.join(outs, "name", "full").select(
        "name",
        F.coalesce("followers", zero).alias("followers"),
        F.coalesce("following", zero).alias("following"),
        F.coalesce("distinct_followers", zero).alias("distinct_followers"),
    )


FOLLOWER_COUNTS_SQL = f"""
WITH {EDGES_SQL},
v AS (SELECT src AS name FROM e UNION SELECT dst FROM e)
SELECT v.name,
       (SELECT count(*) FROM e WHERE e.dst = v.name) AS followers,
       (SELECT count(*) FROM e WHERE e.src = v.name) AS following,
       (SELECT count(DISTINCT src) FROM e WHERE e.dst = v.name) AS distinct_followers
FROM v
"""


def approx_distinct_followers(edges: DataFrame) -> DataFrame:
    """Estimated distinct followers per followed handle."""
    est = distinct_count_estimate(edges, "dst", "src", "followers_est")
    return est.withColumnRenamed("dst", "name")


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs a < b that follow each other, with the edge count in each direction."""
    pairs = edges.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    fwd = pairs.filter(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("a_to_b"))
    back = pairs.filter(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("b_to_a"))
    return fwd.join(back, ["a", "b"]).select("a", "b", "a_to_b", "b_to_a")


MUTUAL_FOLLOWS_SQL = f"""
WITH {EDGES_SQL},
p AS (SELECT src, dst, count(*) AS n FROM e WHERE src <> dst GROUP BY ALL)
SELECT x.src AS a, x.dst AS b, x.n AS a_to_b, y.n AS b_to_a
FROM p x JOIN p y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
"""


def edge_quality_report(lines: DataFrame) -> DataFrame:
    """One row: lines, N/A lines, malformed lines, edges, self-loops, repeated edges and vertices."""
    p = _parsed(lines)
    is_edge = ~F.col("__na") & F.col("__ok")
    counts = p.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("__na")).alias("n_na"),
        F.count_if(~F.col("__na") & ~F.col("__ok")).alias("n_malformed"),
        F.count_if(is_edge).alias("n_edges"),
        F.count_if(is_edge & (F.col("src") == F.col("dst"))).alias("n_self_loops"),
    )
    edges = p.filter(is_edge).select("src", "dst")
    distinct_pairs = edges.distinct().agg(F.count(F.lit(1)).alias("__pairs"))
    n_vertices = G.vertices_of(edges).agg(F.count(F.lit(1)).alias("n_vertices"))
    return counts.crossJoin(distinct_pairs).crossJoin(n_vertices).select(
        "n_lines", "n_na", "n_malformed", "n_edges", "n_self_loops",
        (F.col("n_edges") - F.col("__pairs")).alias("n_repeated"), "n_vertices",
    )


EDGE_QUALITY_REPORT_SQL = f"""
WITH {EDGES_SQL}
SELECT (SELECT count(*) FROM follow_lines) AS n_lines,
       (SELECT count(*) FROM parts WHERE na) AS n_na,
       (SELECT count(*) FROM parts WHERE NOT na) - (SELECT count(*) FROM e) AS n_malformed,
       (SELECT count(*) FROM e) AS n_edges,
       (SELECT count(*) FROM e WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS n_repeated,
       (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS n_vertices
"""


def char_sum_id_collisions(edges: DataFrame) -> DataFrame:
    """Character-code sums shared by two or more distinct handles, with those handles sorted."""
    v = G.vertices_of(edges).select(F.col("id").alias("name"), char_sum("id").alias("char_sum"))
    return (
        v.groupBy("char_sum")
        .agg(F.count(F.lit(1)).alias("n_names"), F.sort_array(F.collect_list("name")).alias("names"))
        .filter(F.col("n_names") >= 2)
    )


# --------------------------------------------------------------------------- depth


def influence_depth(edges: DataFrame) -> DataFrame:
    """Longest follow chain from each user over the acyclic stand-in graph (edges to a larger handle).

    Every vertex of the full graph gets a row.  The depth operator raises
    :class:`~kestrel.operators.graph.CycleError` if the graph it is given has a cycle.
    """
    vertices = G.vertices_of(edges)
    dag = edges.filter(F.col("src") < F.col("dst"))
    depth = longest_path(dag)
    return vertices.join(depth, "id", "left").select(
        F.col("id").alias("name"), F.coalesce("depth", F.lit(0).cast("bigint")).alias("depth")
    )


def longest_path(edges: DataFrame) -> DataFrame:
    """(id, depth): longest path length out of each vertex; raises on a cycle."""
    return G.peel_depth(edges)


def influence_depth_capped(edges: DataFrame, k: int = 20) -> DataFrame:
    """Longest walk length from each user on the full graph, capped at ``k``."""
    return G.peel_depth(edges, cap=k).select(F.col("id").alias("name"), "depth")


def follower_chain_depth(edges: DataFrame, k: int = 20) -> DataFrame:
    """Longest chain of followers-of-followers leading into each user, capped at ``k``."""
    return G.peel_depth(G.reverse(edges), cap=k).select(F.col("id").alias("name"), "depth")


# --------------------------------------------------------------------------- ranks


def user_pagerank(edges: DataFrame, tol: float = 1e-4) -> DataFrame:
    return G.pagerank(edges, tol=tol).select(F.col("id").alias("name"), "rank")


def pagerank_fixed_rounds(edges: DataFrame, rounds: int = 20) -> DataFrame:
    return G.pagerank(edges, rounds=rounds).select(F.col("id").alias("name"), "rank")


def top_pagerank_users(edges: DataFrame, k: int = 100) -> DataFrame:
    ranks = user_pagerank(edges)
    return top_k(ranks, [F.desc("rank"), F.asc("name")], k).select("position", "name", "rank")


def most_followed(edges: DataFrame) -> DataFrame:
    """The handle with the most edges pointing at it (ties by smaller name), as a one-row ``id`` frame."""
    counts = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("id")).limit(1).select("id")


def personalized_rank_from_user(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Personalized PageRank scores from the one handle in ``source`` (column ``id``)."""
    scores = G.rank_from(edges, source)
    return scores.filter(F.col("score") > 0).select(F.col("id").alias("name"), "score")


def recommend_user(edges: DataFrame, held_pairs: int = G.HELD_PAIRS) -> DataFrame:
    """For every user, the other user with the highest personalized PageRank from them.

    Users already followed stay eligible.  With no reachable other user the
    recommendation is NULL with score 0.  See
    :func:`~kestrel.operators.graph.best_reached` for ``held_pairs``.
    """
    best = G.best_reached(edges, held_pairs=held_pairs).withColumnsRenamed({"source": "name", "id": "recommended"})
    return G.vertices_of(edges).withColumnRenamed("id", "name").join(best, "name", "left").select(
        "name", "recommended", F.coalesce("score", F.lit(0.0)).alias("score")
    )


# --------------------------------------------------------------------------- components


def strong_component_labels(edges: DataFrame) -> DataFrame:
    return G.strong_components(edges).select(F.col("id").alias("name"), "component")


def strong_groups(labels: DataFrame) -> DataFrame:
    """Member lists per component from (name, component) labels."""
    return labels.groupBy("component").agg(
        F.sort_array(F.collect_list("name")).alias("members"), F.count(F.lit(1)).alias("size")
    )


def strong_component_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n_components"))


# =========================================================================== jobs over a data folder


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed edges (src, dst); the graph operators checkpoint what they derive from them."""
    return parse_follow_lines(tables.follow_lines(spark, data_dir)).select("src", "dst")


def on_edges(spark: SparkSession, data_dir: str, op) -> DataFrame:
    """Run ``op`` on the parsed edges, cached while it runs and released afterwards.

    The iterative operators return checkpointed results, so releasing the
    cache does not change them; anything lazy that still reads the edges
    simply parses them again.
    """
    edges = _edges(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return op(edges)
    finally:
        edges.unpersist()


def parse_follow_lines_job(
    spark: SparkSession, data_dir: str, out: str | None = None, on_malformed: str = "quarantine"
) -> DataFrame:
    """Write edges and malformed lines, each to a folder of its own; return the edges.

    With ``on_malformed='fail'`` a malformed line fails the job before anything is written.
    """
    checked = checked_follow_lines(tables.follow_lines(spark, data_dir))
    if on_malformed == "fail" and (bad := checked.filter("outcome = 'malformed'").first()):
        raise ValueError(f"malformed follow line {bad.line_id}")
    written = write_by_outcome(checked, out or work_path(spark, "parse_follow_lines"))
    return written.filter("outcome = 'edge'").select("line_id", "src", "dst")


def follow_graph_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Builds the graph and saves the vertex and edge tables; returns the edges."""
    vertices, edges = follow_graph(tables.follow_lines(spark, data_dir))
    base = out or work_path(spark, "follow_graph")
    vertices.write.mode("errorifexists").parquet(f"{base}/vertices")
    edges.write.mode("errorifexists").parquet(f"{base}/edges")
    return spark.read.parquet(f"{base}/edges")


def follower_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return follower_counts(parse_follow_lines(tables.follow_lines(spark, data_dir)))


def approx_distinct_followers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_followers(parse_follow_lines(tables.follow_lines(spark, data_dir)))


def mutual_follows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual_follows(parse_follow_lines(tables.follow_lines(spark, data_dir)))


def edge_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_quality_report(tables.follow_lines(spark, data_dir))


def char_sum_id_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return char_sum_id_collisions(parse_follow_lines(tables.follow_lines(spark, data_dir)))


def influence_depth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_edges(spark, data_dir, influence_depth)


def influence_depth_capped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_edges(spark, data_dir, influence_depth_capped)


def follower_chain_depth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_edges(spark, data_dir, follower_chain_depth)


def user_pagerank_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """PageRank to tolerance 0.0001, saved as text lines."""
    ranks = on_edges(spark, data_dir, user_pagerank)
    write_lines(ranks, out or work_path(spark, "user_pagerank"))
    return ranks


def pagerank_fixed_rounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_edges(spark, data_dir, pagerank_fixed_rounds)


def top_pagerank_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_edges(spark, data_dir, top_pagerank_users)


def personalized_rank_from_user_job(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Scores from ``source``, by default the most-followed handle."""
    def run(edges: DataFrame) -> DataFrame:
        src = spark.createDataFrame([(source,)], "id string") if source else most_followed(edges)
        return personalized_rank_from_user(edges, src)

    return on_edges(spark, data_dir, run)


def recommend_user_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Recommendations for every user, also saved as ``name|score`` text lines."""
    rec = on_edges(spark, data_dir, lambda e: recommend_user(e).checkpoint())
    write_lines(rec, out or work_path(spark, "recommend_user"), cols=["name", "score"], sep="|")
    return rec


def strong_component_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_edges(spark, data_dir, strong_component_labels)


def strong_groups_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Member lists of the strong components, also saved as text lines."""
    groups = strong_groups(on_edges(spark, data_dir, strong_component_labels)).checkpoint()
    lines = groups.select("component", F.array_join("members", ",").alias("members"), "size")
    write_lines(lines, out or work_path(spark, "strong_groups"))
    return groups


def strong_component_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strong_component_sizes(on_edges(spark, data_dir, strong_component_labels))
