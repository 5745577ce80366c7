"""Join helpers that broadcast a side only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.iterate import settle

# Largest number of rows a side may have to be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Rows of one key that a shuffle join may gather in one task.
MOST_ROWS_OF_A_KEY = 100_000


def join_small(
    large: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` when it holds at most ``max_rows`` rows.

    ``small`` is checkpointed and counted first, so the decision rests on its
    real size rather than on an estimate, it is computed once, and no cache
    stays behind.  Above the bound the join falls back to a shuffle join,
    where adaptive execution splits skewed partitions.  ``how`` must keep
    ``large`` as the preserved or probing side (inner, left, left_semi,
    left_anti).
    """
    small, size = settle(small)
    if size["n"] <= max_rows:
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", most: int = MOST_ROWS_OF_A_KEY) -> DataFrame:
    """Join ``rows`` with ``lookup`` so that a key with very many rows does not gather them in one task.

    Keys with more than ``most`` rows are few: at most one for each ``most``
    rows.  Their part of ``lookup`` goes to the rows, size-checked like any
    other broadcast, and all other keys take a shuffle join.  ``rows`` is read
    three times, so pass a checkpointed or cached table.
    """
    hot, size = settle(rows.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > most).select(key))
    if not size["n"]:
        return rows.join(lookup, key, how)
    spread = join_small(join_small(rows, hot, key, "left_semi"), join_small(lookup, hot, key, "left_semi"), key, how)
    return spread.unionByName(join_small(rows, hot, key, "left_anti").join(lookup, key, how))
