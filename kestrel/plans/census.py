"""Census jobs: state population joined to cleaned freight tonnage with left, full and inner joins.

Freight is the large table (many rows per state, heavily skewed towards a
few states).  Every join here first aggregates freight to one row per state
(a partial aggregate, so a hot state collapses inside each task) and only
then joins the population rows, so the join inputs are both one row per
state and nothing large is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import is_state, plain_decimal, plain_int, tons_class
from kestrel.operators.ranking import share_of_total
from kestrel.session import work_path
from kestrel.sinks.text import write_by_outcome, write_lines, write_sequence_file
from kestrel.sources import tables


def clean_state_population(population: DataFrame) -> DataFrame:
    """State rows with ``total`` parsed as a plain integer (NULL when it is not one)."""
    return population.filter(is_state("geo_id")).select(
        "geo_id", "geo_label", plain_int("total").alias("population")
    )


CLEAN_STATE_POPULATION_SQL = """
SELECT geo_id, geo_label,
       CASE WHEN regexp_full_match(total, '-?[0-9]+') THEN TRY_CAST(total AS BIGINT) END AS population
FROM acs_population WHERE starts_with(geo_id, '0400000US')
"""


def state_freight(freight: DataFrame) -> DataFrame:
    """State freight rows with their tonnage class; repeats stay."""
    return freight.filter(is_state("geo_id")).withColumn("__class", tons_class("tons"))


def checked_state_freight(freight: DataFrame) -> DataFrame:
    """Every state row with its ``outcome``: kept with integer tons, or rejected with the tons as text and a reason."""
    rows = state_freight(freight).withColumn("__tons", plain_int("tons"))
    reason = (
        F.when(F.col("__class") == "missing", F.lit("empty"))
        .when(F.col("__class") == "integer", F.lit("other"))
        .otherwise(F.col("__class"))
    )
    rejected = F.col("__tons").isNull()
    return rows.select(
        "geo_id", "naics", "mode", F.col("__tons").alias("tons"),
        F.when(rejected, F.col("tons")).alias("text"),
        F.when(rejected, reason).alias("reason"),
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("kept")).alias("outcome"),
    )


def clean_state_freight(freight: DataFrame) -> DataFrame:
    """State rows with integer tons."""
    return checked_state_freight(freight).filter("outcome = 'kept'").select("geo_id", "naics", "mode", "tons")


CLEAN_STATE_FREIGHT_SQL = """
SELECT geo_id, naics, mode, CAST(tons AS BIGINT) AS tons FROM cfs_freight
WHERE starts_with(geo_id, '0400000US') AND regexp_full_match(tons, '-?[0-9]+')
  AND TRY_CAST(tons AS BIGINT) IS NOT NULL
"""


def integer_tons_by_state(freight: DataFrame) -> DataFrame:
    """Sum of integer tons per state geo id (states with at least one integer row)."""
    return clean_state_freight(freight).groupBy("geo_id").agg(F.sum("tons").alias("total_tons"))


def decimal_tons_by_state(freight: DataFrame) -> DataFrame:
    """Sum of decimal tons per state geo id, so fractions count."""
    return (
        freight.filter(is_state("geo_id"))
        .select("geo_id", plain_decimal("tons").alias("tons"))
        .filter(F.col("tons").isNotNull())
        .groupBy("geo_id")
        .agg(F.sum("tons").alias("total_tons"))
    )


_STATE_POP = """
pop AS (SELECT geo_id,
               CASE WHEN regexp_full_match(total, '-?[0-9]+') THEN TRY_CAST(total AS BIGINT) END AS population
        FROM acs_population WHERE starts_with(geo_id, '0400000US')),
itons AS (SELECT geo_id, CAST(sum(CAST(tons AS BIGINT)) AS BIGINT) AS total_tons FROM cfs_freight
          WHERE starts_with(geo_id, '0400000US') AND regexp_full_match(tons, '-?[0-9]+') GROUP BY geo_id),
dtons AS (SELECT geo_id, sum(CAST(tons AS DOUBLE)) AS total_tons FROM cfs_freight
          WHERE starts_with(geo_id, '0400000US') AND regexp_full_match(tons, '[0-9]+(\\.[0-9]+)?')
          GROUP BY geo_id)"""


def population_tons_left(population: DataFrame, freight: DataFrame) -> DataFrame:
    """Every state population row with its integer tonnage total, 0 when it has none."""
    pop = clean_state_population(population).select("geo_id", "population")
    return pop.join(integer_tons_by_state(freight), "geo_id", "left").select(
        "geo_id", "population", F.coalesce("total_tons", F.lit(0).cast("bigint")).alias("total_tons")
    )


POPULATION_TONS_LEFT_SQL = f"""
WITH {_STATE_POP}
SELECT pop.geo_id, pop.population, coalesce(itons.total_tons, 0) AS total_tons
FROM pop LEFT JOIN itons USING (geo_id)
"""


def population_tons_by_population(population: DataFrame, freight: DataFrame) -> DataFrame:
    """The left-join totals grouped by population value (NULL populations form one group)."""
    return population_tons_left(population, freight).groupBy("population").agg(
        F.count(F.lit(1)).alias("n_states"), F.sum("total_tons").alias("total_tons")
    )


POPULATION_TONS_BY_POPULATION_SQL = f"""
WITH {_STATE_POP}
SELECT pop.population, count(*) AS n_states, CAST(sum(coalesce(itons.total_tons, 0)) AS BIGINT) AS total_tons
FROM pop LEFT JOIN itons USING (geo_id) GROUP BY pop.population
"""


def population_tons_full(population: DataFrame, freight: DataFrame) -> DataFrame:
    """States from either side: population (NULL when missing) and integer tonnage (0 when none)."""
    pop = clean_state_population(population).select("geo_id", "population")
    return pop.join(integer_tons_by_state(freight), "geo_id", "full").select(
        "geo_id", "population", F.coalesce("total_tons", F.lit(0).cast("bigint")).alias("total_tons")
    )


POPULATION_TONS_FULL_SQL = f"""
WITH {_STATE_POP}
SELECT coalesce(pop.geo_id, itons.geo_id) AS geo_id, pop.population,
       coalesce(itons.total_tons, 0) AS total_tons
FROM pop FULL OUTER JOIN itons ON pop.geo_id = itons.geo_id
"""


def population_tons_inner(population: DataFrame, freight: DataFrame) -> DataFrame:
    """States with a parsed population and decimal tonnage on the freight side, both as doubles."""
    pop = clean_state_population(population).filter(F.col("population").isNotNull())
    return pop.join(decimal_tons_by_state(freight), "geo_id").select(
        "geo_id", F.col("population").cast("double").alias("population"), "total_tons"
    )


POPULATION_TONS_INNER_SQL = f"""
WITH {_STATE_POP}
SELECT pop.geo_id, CAST(pop.population AS DOUBLE) AS population, dtons.total_tons
FROM pop JOIN dtons USING (geo_id) WHERE pop.population IS NOT NULL
"""

# The inner census join as SQL over the two registered views.
POPULATION_TONS_JOIN_SQL = """
SELECT p.geo_id, CAST(p.population AS DOUBLE) AS population, f.total_tons
FROM state_population p JOIN state_freight_tons f ON p.geo_id = f.geo_id
WHERE p.population IS NOT NULL
"""


def population_tons_sql(spark: SparkSession, population: DataFrame, freight: DataFrame) -> DataFrame:
    """:func:`population_tons_inner` stated as SQL over two temp views of the cleaned inputs."""
    clean_state_population(population).createOrReplaceTempView("state_population")
    decimal_tons_by_state(freight).createOrReplaceTempView("state_freight_tons")
    return spark.sql(POPULATION_TONS_JOIN_SQL)


def freight_marker_report(freight: DataFrame) -> DataFrame:
    """Per geo id as written: rows and counts of integer, decimal, marker, missing and other tonnage."""
    c = tons_class("tons")
    counts = [F.count_if(c == k).alias(f"n_{k}") for k in ("integer", "decimal", "marker", "missing", "other")]
    return freight.groupBy("geo_id").agg(F.count(F.lit(1)).alias("n_rows"), *counts)


FREIGHT_MARKER_REPORT_SQL = """
WITH c AS (SELECT geo_id, CASE
    WHEN tons IS NULL OR tons = '' THEN 'missing'
    WHEN regexp_full_match(tons, '-?[0-9]+') THEN 'integer'
    WHEN regexp_full_match(tons, '-?[0-9]+\\.[0-9]+') THEN 'decimal'
    WHEN tons IN ('S', 'X', 'Z', 'D') THEN 'marker' ELSE 'other' END AS k FROM cfs_freight)
SELECT geo_id, count(*) AS n_rows, count_if(k = 'integer') AS n_integer, count_if(k = 'decimal') AS n_decimal,
       count_if(k = 'marker') AS n_marker, count_if(k = 'missing') AS n_missing, count_if(k = 'other') AS n_other
FROM c GROUP BY geo_id
"""


def state_tons_share(freight: DataFrame) -> DataFrame:
    """Each state's integer tonnage and its share of the all-state total (NULL when that total is 0)."""
    return share_of_total(integer_tons_by_state(freight), "total_tons").select("geo_id", "total_tons", "share")


STATE_TONS_SHARE_SQL = f"""
WITH {_STATE_POP}
SELECT geo_id, total_tons, CASE WHEN sum(total_tons) OVER () <> 0
       THEN total_tons / sum(total_tons) OVER () END AS share FROM itons
"""


def tons_per_capita(population: DataFrame, freight: DataFrame) -> DataFrame:
    """Integer tonnage per resident for states with population > 0 and integer freight."""
    pop = clean_state_population(population).filter(F.col("population") > 0).select("geo_id", "population")
    return pop.join(integer_tons_by_state(freight), "geo_id").select(
        "geo_id", "population", "total_tons", (F.col("total_tons") / F.col("population")).alias("tons_per_person")
    )


TONS_PER_CAPITA_SQL = f"""
WITH {_STATE_POP}
SELECT pop.geo_id, pop.population, itons.total_tons, itons.total_tons / pop.population AS tons_per_person
FROM pop JOIN itons USING (geo_id) WHERE pop.population > 0
"""


def state_mode_tons(freight: DataFrame) -> DataFrame:
    """Integer tonnage per state and mode code, with the smallest label seen for the code."""
    kept = state_freight(freight).filter(F.col("__class") == "integer").withColumn("tons", plain_int("tons"))
    return kept.filter(F.col("tons").isNotNull()).groupBy("geo_id", "mode").agg(
        F.min("mode_label").alias("mode_label"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("tons").alias("total_tons"),
    )


STATE_MODE_TONS_SQL = """
SELECT geo_id, mode, min(mode_label) AS mode_label, count(*) AS n_rows,
       CAST(sum(CAST(tons AS BIGINT)) AS BIGINT) AS total_tons
FROM cfs_freight WHERE starts_with(geo_id, '0400000US') AND regexp_full_match(tons, '-?[0-9]+')
GROUP BY geo_id, mode
"""


# =========================================================================== jobs over a data folder


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.acs_population(spark, data_dir), tables.cfs_freight(spark, data_dir)


def clean_state_population_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_state_population(tables.acs_population(spark, data_dir))


def clean_state_freight_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write kept and rejected rows, each to a folder of its own; return the kept rows."""
    checked = checked_state_freight(tables.cfs_freight(spark, data_dir))
    written = write_by_outcome(checked, out or work_path(spark, "clean_state_freight"))
    return written.filter("outcome = 'kept'").select("geo_id", "naics", "mode", "tons")


def population_tons_left_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Left-join totals, also written as deflate-compressed tab-separated text."""
    res = population_tons_left(*_inputs(spark, data_dir)).checkpoint()
    write_lines(res, out or work_path(spark, "population_tons_left"), compression="deflate")
    return res


def population_tons_by_population_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return population_tons_by_population(*_inputs(spark, data_dir))


def population_tons_full_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Full-join totals, also written as a SequenceFile of text pairs (geo_id, population TAB tons)."""
    res = population_tons_full(*_inputs(spark, data_dir)).checkpoint()
    write_full_as_sequence_file(res, out or work_path(spark, "population_tons_full"))
    return res


def write_full_as_sequence_file(res: DataFrame, path: str) -> None:
    pairs = res.select(
        F.col("geo_id").alias("key"),
        F.concat_ws("\t", F.coalesce(F.col("population").cast("string"), F.lit("")),
                    F.col("total_tons").cast("string")).alias("value"),
    )
    write_sequence_file(pairs, "key", "value", path)


def population_tons_inner_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Inner-join totals, also written as a SequenceFile of (population, total_tons) doubles."""
    res = population_tons_inner(*_inputs(spark, data_dir)).checkpoint()
    write_sequence_file(res, "population", "total_tons", out or work_path(spark, "population_tons_inner"))
    return res


def population_tons_sql_job(spark: SparkSession, data_dir: str, out: str | None = None, preview: int = 20) -> DataFrame:
    """SQL form of the inner join: registered views, a printed preview, and text output."""
    res = population_tons_sql(spark, *_inputs(spark, data_dir)).checkpoint()
    if preview:
        res.show(preview, truncate=False)
    write_lines(res, out or work_path(spark, "population_tons_sql"))
    return res


def freight_marker_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return freight_marker_report(tables.cfs_freight(spark, data_dir))


def state_tons_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_tons_share(tables.cfs_freight(spark, data_dir))


def tons_per_capita_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tons_per_capita(*_inputs(spark, data_dir))


def state_mode_tons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_mode_tons(tables.cfs_freight(spark, data_dir))


def state_naics_tons(freight: DataFrame) -> DataFrame:
    """Integer tonnage per state and industry code, with the industry's share of the state's total."""
    by_naics = clean_state_freight(freight).groupBy("geo_id", "naics").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("tons").alias("total_tons")
    )
    state_total = by_naics.groupBy("geo_id").agg(F.sum("total_tons").alias("__state"))
    return by_naics.join(state_total, "geo_id").select(
        "geo_id", "naics", "n_rows", "total_tons",
        F.try_divide(F.col("total_tons").cast("double"), F.col("__state").cast("double")).alias("share_of_state"),
    )


STATE_NAICS_TONS_SQL = """
WITH t AS (SELECT geo_id, naics, count(*) AS n_rows, CAST(sum(CAST(tons AS BIGINT)) AS BIGINT) AS total_tons
           FROM cfs_freight WHERE starts_with(geo_id, '0400000US') AND regexp_full_match(tons, '-?[0-9]+')
           GROUP BY geo_id, naics)
SELECT geo_id, naics, n_rows, total_tons,
       CASE WHEN sum(total_tons) OVER (PARTITION BY geo_id) <> 0
            THEN total_tons / sum(total_tons) OVER (PARTITION BY geo_id) END AS share_of_state
FROM t
"""


def state_naics_tons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_naics_tons(tables.cfs_freight(spark, data_dir))


# --------------------------------------------------------------------------- drill-down reports


def freight_cube(freight: DataFrame) -> DataFrame:
    """Integer tonnage for every subset of state, industry and mode, null where the subset leaves a column out.

    The rows are added up by all three columns first, so that only these totals are copied for the eight groupings.
    """
    dimensions = ["geo_id", "naics", "mode"]
    finest = clean_state_freight(freight).groupBy(*dimensions).agg(F.count(F.lit(1)).alias("rows"), F.sum("tons").alias("tons"))
    grand = finest.agg(F.sum("tons").cast("double").alias("__grand"))
    cube = finest.cube(*dimensions).agg(F.sum("rows").alias("n_rows"), F.sum("tons").alias("total_tons"))
    return cube.crossJoin(F.broadcast(grand)).select(
        *dimensions, "n_rows", "total_tons", F.try_divide(F.col("total_tons").cast("double"), "__grand").alias("share")
    )


FREIGHT_CUBE_SQL = f"""
WITH f AS ({CLEAN_STATE_FREIGHT_SQL})
SELECT geo_id, naics, mode, count(*) AS n_rows, CAST(sum(tons) AS BIGINT) AS total_tons, sum(tons) / nullif((SELECT sum(tons) FROM f), 0) AS share
FROM f GROUP BY CUBE (geo_id, naics, mode) HAVING count(*) > 0
"""


def freight_haul_profile(freight: DataFrame) -> DataFrame:
    """Average distance and value of a ton for every industry and mode, from state rows with all three measures."""
    measures = ["tons", "value", "ton_miles"]
    parsed = freight.filter(is_state("geo_id")).select("naics", "mode", *(plain_decimal(m).alias(m) for m in measures)).dropna(subset=measures)
    totals = parsed.groupBy("naics", "mode").agg(F.count(F.lit(1)).alias("n_rows"), *(F.sum(m).alias(f"total_{m}") for m in measures))
    return totals.withColumns({
        "avg_distance": F.try_divide("total_ton_miles", "total_tons"), "value_per_ton": F.try_divide("total_value", "total_tons"),
    })


FREIGHT_HAUL_PROFILE_SQL = """
WITH f AS (
  SELECT naics, mode, CAST(tons AS DOUBLE) AS t, CAST(value AS DOUBLE) AS v, CAST(ton_miles AS DOUBLE) AS m
  FROM (SELECT * FROM cfs_freight WHERE starts_with(geo_id, '0400000US') AND regexp_full_match(tons, '[0-9]+([.][0-9]+)?')
        AND regexp_full_match(value, '[0-9]+([.][0-9]+)?') AND regexp_full_match(ton_miles, '[0-9]+([.][0-9]+)?')))
SELECT naics, mode, count(*) AS n_rows, sum(t) AS total_tons, sum(v) AS total_value, sum(m) AS total_ton_miles,
       sum(m) / nullif(sum(t), 0) AS avg_distance, sum(v) / nullif(sum(t), 0) AS value_per_ton
FROM f GROUP BY ALL
"""


def freight_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return freight_cube(tables.cfs_freight(spark, data_dir))


def freight_haul_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return freight_haul_profile(tables.cfs_freight(spark, data_dir))
