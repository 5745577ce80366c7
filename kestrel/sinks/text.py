"""Writers for text lines, compressed text, SequenceFiles and tables split by outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(c: str | Column) -> Column:
    """A column rendered as text, NULL shown as an empty string so fields never shift."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


# Line styles: fields joined by the separator, a tuple "(a,b)", or a row "[a,b]".
LINE_STYLES = ("plain", "tuple", "row")


def to_lines(df: DataFrame, cols: list[str] | None = None, sep: str = "\t", style: str = "plain") -> DataFrame:
    """One ``value`` line per row: the columns joined by ``sep``, optionally wrapped as a tuple or row."""
    if style not in LINE_STYLES:
        raise ValueError(f"style must be one of {LINE_STYLES}, got {style!r}")
    cols = cols or df.columns
    joined = F.concat_ws(sep if style == "plain" else ",", *[as_text(c) for c in cols])
    if style == "tuple":
        joined = F.concat(F.lit("("), joined, F.lit(")"))
    elif style == "row":
        joined = F.concat(F.lit("["), joined, F.lit("]"))
    return df.select(joined.alias("value"))


def write_lines(
    df: DataFrame,
    path: str,
    cols: list[str] | None = None,
    sep: str = "\t",
    compression: str | None = None,
    mode: str = "errorifexists",
    style: str = "plain",
) -> None:
    """Write ``df`` as text lines; an existing output folder is refused by default."""
    writer = to_lines(df, cols, sep, style).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_by_outcome(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` in one pass, with a folder for each value of their column ``outcome``; return the written table.

    A filter on ``outcome`` reads only the matching folder.  An existing
    output folder is refused.
    """
    rows.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write two columns as a SequenceFile of key/value pairs.

    Strings become ``Text`` and doubles ``DoubleWritable``.  SequenceFiles have
    no DataFrame writer, so this is the one sink that goes through the RDD API;
    rows still stream partition by partition from the executors.
    """
    df.select(key, value).rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path)
