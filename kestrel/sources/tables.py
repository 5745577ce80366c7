"""Readers for the parquet tables of a data folder.

Each reader selects only the columns the jobs use, so the parquet scan's
``ReadSchema`` stays narrow and later filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "movies": ["movie_id", "title", "genres"],
    "movie_users": ["user_id", "gender", "age", "occupation", "zip"],
    "ratings": ["user_id", "movie_id", "rating", "ts"],
    "acs_population": ["geo_id", "geo_id2", "geo_label", "total"],
    "cfs_freight": [
        "geo_id", "geo_id2", "geo_label", "naics", "naics_label", "mode",
        "mode_label", "year", "tons", "value", "ton_miles",
    ],
    "follow_lines": ["line_id", "value"],
    "stream_lines": ["line_id", "received_at", "source", "value"],
    "landing_files": ["file_id", "folder", "name", "length", "modified_at", "body"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir``, keeping ``columns`` (default: all known columns)."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = columns or TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def movie_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_users")


def acs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "acs_population")


def cfs_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cfs_freight")


def follow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follow_lines")


def stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_lines")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")
