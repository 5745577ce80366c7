"""Readers for text outputs: plain or compressed key/value lines and SequenceFiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Lines of a text file or folder as ``value``; compressed files (.deflate, .gz, ...) are decoded by extension."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path)


def split_key_value(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """``key`` = text before the first ``sep``, ``value`` = the text after it (NULL when there is none)."""
    at = F.instr("value", sep)
    return lines.select(
        F.when(at > 0, F.expr(f"substring(value, 1, instr(value, '{sep}') - 1)")).otherwise(F.col("value")).alias("key"),
        F.when(at > 0, F.expr(f"substring(value, instr(value, '{sep}') + {len(sep)})")).alias("value"),
    )


def read_key_values(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Key/value job output written as text lines (compressed or not), one row per line."""
    return split_key_value(read_lines(spark, path), sep)


def read_delimited(
    spark: SparkSession, path: str, schema: str, sep: str, encoding: str = "UTF-8", recursive: bool = False
) -> DataFrame:
    """Delimited records with no quoting; a multi-character ``sep`` such as '::' is allowed.

    ``encoding`` may name an older character set such as ISO-8859-1, and
    ``recursive`` also reads files in folders below ``path``.
    """
    return spark.read.csv(
        path, schema=schema, sep=sep, quote="", escape="", header=False, encoding=encoding, recursiveFileLookup=recursive
    )


def read_sequence_file(spark: SparkSession, path: str, schema: str = "key string, value string") -> DataFrame:
    """A SequenceFile as a (key, value) DataFrame; Writable types are taken from the file header.

    SequenceFiles have no DataFrame reader, so records come through the RDD
    API and are converted once into a DataFrame; reading stays distributed
    over the file splits.
    """
    return spark.createDataFrame(spark.sparkContext.sequenceFile(path), schema)
