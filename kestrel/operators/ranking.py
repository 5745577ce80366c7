"""Shares, top-k per group and ordered numbering, all without funnelling a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.iterate import cut_lineage
from kestrel.operators.joins import join_small


def share_of_total(df: DataFrame, measure: str, out: str = "share") -> DataFrame:
    """Add ``out`` = ``measure`` / (sum of ``measure`` over all rows).

    The total is a one-row global aggregate joined back as a broadcast, so
    rows are never gathered into a single window partition.
    """
    total = df.agg(F.sum(measure).alias("__total"))
    return df.crossJoin(F.broadcast(total)).withColumn(
        out, F.try_divide(F.col(measure).cast("double"), F.col("__total").cast("double"))
    ).drop("__total")


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    position: str = "position",
) -> DataFrame:
    """Keep the first ``k`` rows of every group under ``order`` and number them from 1.

    ``df`` is expected to be an aggregate (one row per group and item), so
    each window partition holds one group's items, not raw rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn(position, F.row_number().over(w).cast("bigint"))
        .filter(F.col(position) <= k)
    )


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a distributed partial top-k
    (TakeOrderedAndProject), so only ``k`` rows per partition move.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(position, F.row_number().over(w).cast("bigint"))


def ordered_index(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str = "index") -> DataFrame:
    """Number the rows of each group from 1 in ``order_cols`` order, without a per-group window.

    The rows are range-partitioned on (group, order), so one large group
    spreads over many partitions.  Rows are numbered inside each
    (partition, group) slice, and a small table of slice sizes gives each
    slice its starting offset within the group.  ``order_cols`` must make
    the order total within a group.
    """
    keys = group_cols + order_cols
    n_parts = max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)
    ranged = cut_lineage(df.repartitionByRange(n_parts, *keys).withColumn("__part", F.spark_partition_id()))
    slice_cols = ["__part", *group_cols]
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*slice_cols).orderBy(*order_cols))
    )
    sizes = ranged.groupBy(*slice_cols).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(c).alias(f"__o_{c}") for c in slice_cols],
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    cond = [F.col(c).eqNullSafe(F.col(f"__o_{c}")) for c in slice_cols]
    joined = join_small(local, offsets, cond, "left")
    return joined.withColumn(out, (F.col("__local") + F.col("__offset")).cast("bigint")).drop(
        "__local", "__offset", *slice_cols[:1], *[f"__o_{c}" for c in slice_cols]
    )
