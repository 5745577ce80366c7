"""Estimates for the freight tonnage that the census export suppresses.

The logarithm of a row's tons is a weighted sum of the logarithms of its value
and ton-miles, plus an offset for its industry and mode.  Either measure can
be suppressed too, so there is one set of weights for each combination of
published measures, fitted on all rows that have at least these.  Weights come
from means and covariances and offsets from mean errors, all of them grouped
aggregates with a map-side partial phase; only four rows of them reach Spark's
driver.  The model is two small parquet tables, so it can be reloaded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import TON_MARKERS, is_state, plain_decimal
from kestrel.operators.iterate import cut_lineage
from kestrel.operators.joins import join_small
from kestrel.session import work_path
from kestrel.sources import tables

# An offset counts as if so many further rows had no error, so that rare industries stay near zero.
OFFSET_SHRINKAGE = 20.0
WEIGHTS_SCHEMA = "known int, base double, by_value double, by_miles double, least double, most double"


def _log(measure: str) -> Column:
    """Natural logarithm of a published number above 0, else null."""
    number = plain_decimal(measure)
    return F.when((number > 0) & (number < float("inf")), F.ln(number))


def with_logs(freight: DataFrame) -> DataFrame:
    """State rows with log_tons, log_value, log_miles, and ``known``: 1 for a value, plus 2 for ton-miles."""
    rows = freight.filter(is_state("geo_id")).withColumns({"log_tons": _log("tons"), "log_value": _log("value"), "log_miles": _log("ton_miles")})
    return rows.withColumn("known", F.col("log_value").isNotNull().cast("int") + 2 * F.col("log_miles").isNotNull().cast("int"))


def is_held_out() -> Column:
    """Rows that only judge the estimates: all three measures are published and the geo id ends in an even digit."""
    return F.col("geo_id").rlike(r"[02468]\z") & F.col("log_tons").isNotNull() & (F.col("known") == 3)


@dataclass
class TonsModel:
    weights: DataFrame
    offsets: DataFrame

    def save(self, path: str) -> None:
        self.weights.write.mode("errorifexists").parquet(f"{path}/weights")
        self.offsets.write.mode("errorifexists").parquet(f"{path}/offsets")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TonsModel":
        return TonsModel(spark.read.parquet(f"{path}/weights"), spark.read.parquet(f"{path}/offsets"))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``estimate``, always above 0 and within the range of the tons that the model has seen (1 if it has seen none)."""
        weighted = _weighted(rows, self.weights)
        total = F.col("__weighted") + F.coalesce("offset", F.lit(0.0))
        within = F.least(F.col("most"), F.greatest(F.col("least"), total))
        return join_small(weighted, self.offsets, ["known", "naics", "mode"], "left").withColumn(
            "estimate", F.exp(F.coalesce(within, F.lit(0.0)))
        ).drop("offset", "__weighted", "least", "most")


def _weighted(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Rows with the weighted sum for what is ``known`` of them; ``weights`` has at most four rows."""
    total = F.col("base") + F.col("by_value") * F.coalesce("log_value", F.lit(0.0)) + F.col("by_miles") * F.coalesce("log_miles", F.lit(0.0))
    return rows.join(F.broadcast(weights), "known", "left").withColumn("__weighted", total).drop("base", "by_value", "by_miles")


def fit(rows: DataFrame) -> TonsModel:
    """Fit on rows of :func:`with_logs` that have tons; no row at all gives an empty model."""
    every = F.array(*(F.lit(k) for k in range(4)))
    # A row also teaches the weights for rows that have fewer measures than itself.
    lessons = rows.filter("log_tons is not null").select(
        "naics", "mode", "log_tons", "log_value", "log_miles", F.explode(F.filter(every, lambda k: k.bitwiseAND(F.col("known")) == k)).alias("known")
    ).withColumns({
        "log_value": F.when(F.col("known").bitwiseAND(1) != 0, F.col("log_value")).otherwise(0.0),
        "log_miles": F.when(F.col("known").bitwiseAND(2) != 0, F.col("log_miles")).otherwise(0.0),
    })
    v, m, t = "log_value", "log_miles", "log_tons"
    fitted = []
    for r in lessons.groupBy("known").agg(
        *(F.avg(c).alias(f"mean_{c}") for c in (v, m, t)), F.min(t).alias("least"), F.max(t).alias("most"),
        *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in ((v, v), (v, m), (m, m), (v, t), (m, t))),
    ).collect():
        spread = np.array([[r[f"{v}_{v}"], r[f"{v}_{m}"]], [r[f"{v}_{m}"], r[f"{m}_{m}"]]])
        by_value, by_miles = np.linalg.pinv(spread, rcond=1e-9, hermitian=True) @ [r[f"{v}_{t}"], r[f"{m}_{t}"]]
        base = r[f"mean_{t}"] - by_value * r[f"mean_{v}"] - by_miles * r[f"mean_{m}"]
        fitted.append((r["known"], float(base), float(by_value), float(by_miles), r["least"], r["most"]))
    weights = rows.sparkSession.createDataFrame(fitted, WEIGHTS_SCHEMA)
    error = F.sum(F.col(t) - F.col("__weighted"))
    offsets = _weighted(lessons, weights).groupBy("known", "naics", "mode").agg((error / (F.count(F.lit(1)) + OFFSET_SHRINKAGE)).alias("offset"))
    return TonsModel(weights, cut_lineage(offsets))


def estimate_suppressed_tons(freight: DataFrame, model_path: str | None = None) -> DataFrame:
    """Estimated tons of every suppressed state row, and of the held-out rows that show how good estimates are.

    Suppressed rows have a marker in place of their tons.  Held-out rows keep
    their published ``tons`` beside the estimate and take no part in fitting.
    Repeated rows stay repeated.  The model is saved when a path is given.
    """
    rows = with_logs(freight.select("geo_id", "naics", "mode", "value", "ton_miles", "tons"))
    model = fit(rows.filter(~is_held_out()))
    if model_path:
        model.save(model_path)
    wanted = rows.filter(F.col("tons").isin(TON_MARKERS) | is_held_out())
    return model.predict(wanted).select("geo_id", "naics", "mode", "value", "ton_miles", "tons", "estimate")


def estimate_suppressed_tons_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    return estimate_suppressed_tons(tables.cfs_freight(spark, data_dir), model_path or work_path(spark, "suppressed_tons_model"))
