"""Approximate distinct counts from one mergeable sketch per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of sketch registers; 14 keeps the relative error near 1%.
SKETCH_BITS = 14


def distinct_count_estimate(df: DataFrame, group: str, value: str, out: str, extra: list | None = None) -> DataFrame:
    """Per ``group``: the number of distinct ``value`` as a double, NULLs not counted.

    A HyperLogLog sketch starts as a short list of values and only grows to
    its full, fixed size in groups with many, so small groups stay cheap and
    close to exact.  ``extra`` aggregates are computed in the same pass.
    """
    sketched = df.groupBy(group).agg(F.hll_sketch_agg(value, SKETCH_BITS).alias("__sketch"), *(extra or []))
    return sketched.withColumn(out, F.coalesce(F.hll_sketch_estimate("__sketch"), F.lit(0)).cast("double")).drop("__sketch")
