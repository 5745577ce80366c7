"""Reading job outputs back: deflate-compressed key/value text and SequenceFiles.

Both jobs chain a census job that writes its output in the format in
question with one that reads it back as a table, so the writers and readers
round-trip through real files in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans import census
from kestrel.session import work_path
from kestrel.sinks.text import write_lines
from kestrel.sources import tables
from kestrel.sources.text import read_key_values, read_sequence_file


def sequence_to_lines(pairs: DataFrame) -> DataFrame:
    """Key/value records rendered as ``key TAB value`` lines."""
    return pairs.select(F.concat_ws("\t", F.coalesce("key", F.lit("")), F.coalesce("value", F.lit(""))).alias("line"))


def deflate_to_table_job(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Write the left census join as deflate text in ``files`` files, then read every line back as (key, value)."""
    path = work_path(spark, "population_tons_left_deflate")
    left = census.population_tons_left(tables.acs_population(spark, data_dir), tables.cfs_freight(spark, data_dir))
    write_lines(left.repartition(files), path, compression="deflate")
    return read_key_values(spark, path)


def sequencefile_to_text_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the full census join as a SequenceFile, convert it to text lines and return them."""
    seq = work_path(spark, "population_tons_full_seq")
    full = census.population_tons_full(tables.acs_population(spark, data_dir), tables.cfs_freight(spark, data_dir))
    census.write_full_as_sequence_file(full, seq)
    lines = sequence_to_lines(read_sequence_file(spark, seq))
    target = out or work_path(spark, "sequencefile_to_text")
    lines.write.mode("errorifexists").text(target)
    return spark.read.text(target).withColumnRenamed("value", "line")
