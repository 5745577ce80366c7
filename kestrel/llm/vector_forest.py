"""Nearest neighbours by inner product with a forest of sorted hash strings.

A tree gives every vector a long string of random-hyperplane bits and keeps
the strings sorted, so vectors that share a prefix with a query lie side by
side.  A search starts from the longest prefixes that any tree shares with
the query, then shortens the prefix in all trees together, and scores what
comes in.  It ends once a vector as near as the k-th found would have been
met in some tree with the wanted probability, so easy queries end early and
hard ones look further.  No bucket is capped.

Rows are dealt into blocks by a hash of their ids.  Each block has a forest
of its own, every block of queries meets every block of rows, and the best
of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import read_columns

TREES = 32
BITS = 32
# The chance that a vector as near as the k-th found has not been looked at.
MISS = 0.1
BLOCK_ROWS = 16384
BLOCK_QUERIES = 2048


class Forest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = TREES, seed: int = 11):
        self.ids, self.vectors, self.trees = ids, vectors, trees
        self.single = vectors.astype(np.float32)
        norms = np.sqrt((vectors * vectors).sum(1))
        self.largest = norms.max()
        # One more coordinate gives all vectors the same length; angles then order as inner products do.
        rest = np.sqrt(np.maximum(0, 1 - (norms / self.largest) ** 2))
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * BITS)).astype(np.float32)
        codes = self._codes(np.c_[vectors / self.largest, rest])
        order = np.argsort(codes, 0, kind="stable").T.copy()
        self.order, self.sorted = list(order), np.take_along_axis(codes.T, order, 1)

    def _codes(self, points: np.ndarray) -> np.ndarray:
        bits = np.packbits(points.astype(np.float32) @ self.planes > 0, axis=1)
        return bits.view(">u4").astype(np.uint64)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, miss: float = MISS) -> list[tuple[int, int, float]]:
        """(query id, vector id, inner product) of the k nearest others found for each query."""
        lengths = np.sqrt((queries * queries).sum(1))
        codes = self._codes(np.c_[queries / lengths[:, None], np.zeros(len(queries))])
        low, high = self._ranges(codes)
        return [row for i in range(len(queries)) for row in self._one(query_ids[i], queries[i], lengths[i], low[:, :, i], high[:, :, i], k, miss)]

    def _ranges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings that share a query's first n bits begin and end, by n, tree and query."""
        shape = (BITS + 1, self.trees, len(codes))
        low, high = np.zeros(shape, np.int32), np.full(shape, len(self.ids), np.int32)
        for n in range(1, BITS + 1):
            shift = np.uint64(BITS - n)
            start = codes >> shift << shift
            for t in range(self.trees):
                low[n, t] = np.searchsorted(self.sorted[t], start[:, t])
                high[n, t] = np.searchsorted(self.sorted[t], start[:, t] + (np.uint64(1) << shift))
        return low, high

    def _one(self, query_id, query, length, low, high, k, miss):
        met = self.ids == query_id
        found, scores = np.zeros(0, np.intp), np.zeros(0, np.float32)
        single = query.astype(np.float32)
        sizes = (high - low).sum(1)
        # Longer prefixes than this one cannot bring in k vectors, and all that share them share this one.
        enough = np.flatnonzero(sizes >= k)
        for n in range(int(enough[-1]) if len(enough) else 0, -1, -1):
            if n < BITS and sizes[n] == sizes[n + 1] and n:
                continue
            near = np.zeros(len(self.ids), bool)
            near[np.concatenate([tree[i:j] for tree, i, j in zip(self.order, low[n].tolist(), high[n].tolist())]) if n else slice(None)] = True
            near = np.flatnonzero(near & ~met)
            met[near] = True
            found, scores = np.concatenate([found, near]), np.concatenate([scores, self.single.take(near, 0) @ single])
            if len(found) < k:
                continue
            worst = np.partition(scores, -k)[-k]
            keep = scores >= worst - 1e-4 * length * self.largest
            found, scores = found[keep], scores[keep]
            same_bit = 1 - math.acos(max(-1.0, min(1.0, float(worst / (length * self.largest))))) / math.pi
            if (1 - same_bit**n) ** self.trees <= miss:
                break
        exact = (self.vectors[found] * query).sum(1)
        best = np.lexsort((self.ids[found], -exact))[:k]
        return [(int(query_id), int(self.ids[found[j]]), float(exact[j])) for j in best]


def usable(vector: Column) -> Column:
    """Vectors that are neither null nor zero and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, id, score): for each row that ``is_query`` selects, its k nearest other rows found.

    Nearest means the largest inner product, in double precision; ties go to
    the smaller id.  Ids are integers; rows without one, and vectors that are
    null, zero or not finite, take no part.  Rows with the query's id are the
    query itself, and rows that repeat an id count once.  Vectors are compared
    with those of their own dimension.  With fewer than k others all are
    returned.
    """
    rows = vectors.filter(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).withColumn("dimension", F.size("vector"))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    row_blocks, query_blocks = max(1, -(-size["rows"] // block_rows)), max(1, -(-size["queries"] // block_queries))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    grid = ["dimension", "row_block", "query_block"]
    indexed = rows.select(
        "id", "vector", "dimension", F.pmod(F.xxhash64("id"), row_blocks).alias("row_block"),
        F.explode(every(query_blocks)).alias("query_block"),
    )
    asked = rows.filter("asks").select(
        "id", "vector", "dimension", F.explode(every(row_blocks)).alias("row_block"),
        F.pmod(F.xxhash64("id"), query_blocks).alias("query_block"),
    )

    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(queries):
            points, queries = points.drop_duplicates("id"), queries.drop_duplicates("id")
            forest = Forest(points["id"].to_numpy(), np.stack(points["vector"]))
            ids, wanted = queries["id"].to_numpy(), np.stack(queries["vector"])
            for s in range(0, len(ids), 256):
                found += forest.search(ids[s : s + 256], wanted[s : s + 256], k)
        return pd.DataFrame(found, columns=["query_id", "found_id", "score"]).astype({"query_id": "int64", "found_id": "int64", "score": "float64"})

    found = indexed.groupBy(*grid).cogroup(asked.groupBy(*grid)).applyInPandas(search, "query_id long, found_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("found_id").alias(id_col), "score"
    )


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id, searched among all rows."""
    return nearest_vectors(read_columns(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)
