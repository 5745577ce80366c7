"""Totals over time ranges, as differences of running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.joins import MOST_ROWS_OF_A_KEY, join_small


def totals_before(rows: DataFrame, key: str, time: str, value: str, width: int, most: int = MOST_ROWS_OF_A_KEY) -> DataFrame:
    """``rows`` with n_prior and sum_prior: count and sum of ``value`` over the key's rows of the ``width`` seconds before.

    Rows of the same second do not count, those exactly ``width`` seconds older
    do.  Rows without a key or time are left out.

    What lies in a range is what lies before its end less what lies before its
    start.  Both are running totals over one sorted pass, so a range with many
    rows costs no more than an empty one.  A key with more than ``most`` rows is
    cut into stretches of ``width`` seconds, which different tasks can take.
    Each stretch also gets the rows of the one before, where its ranges begin.
    """
    rows = rows.dropna(subset=[key, time])
    busy = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most).select(key, F.lit(True).alias("busy"))
    own = F.floor(F.col(time) / width)
    stretches = F.when(F.col("busy"), F.array(own, own + 1)).otherwise(F.array(F.lit(None).cast("bigint")))
    dealt = join_small(rows, busy, key, "left").select(*rows.columns, F.explode(stretches).alias("stretch"))

    def total(of: Column, age: int) -> Column:
        """``of`` the rows that are at least ``age`` seconds older."""
        older = Window.partitionBy(key, "stretch").orderBy(time).rangeBetween(Window.unboundedPreceding, -age)
        return F.coalesce(of.over(older), F.lit(0))

    n, v = F.count(F.lit(1)), F.sum(value)
    return dealt.select(
        "*", (total(n, 1) - total(n, width + 1)).alias("n_prior"), (total(v, 1) - total(v, width + 1)).alias("sum_prior")
    ).filter(F.col("stretch").isNull() | (F.col("stretch") == own)).drop("stretch")
