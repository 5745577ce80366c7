"""Column expressions over text: genre lists, word tokens and their parity labels, file lines, character sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre): '|' elements trimmed of spaces, empty ones and repeats within a movie dropped."""
    return (
        movies.filter(F.col("genres").isNotNull())
        .select(
            "movie_id",
            F.explode(
                F.array_distinct(
                    F.filter(
                        F.transform(F.split("genres", r"\|"), lambda g: F.btrim(g, F.lit(" "))),
                        lambda g: g != "",
                    )
                )
            ).alias("genre"),
        )
    )


def tokens(value: str | Column = "value") -> Column:
    """Words of a line: split on the single space U+0020 only, empty pieces dropped."""
    v = F.col(value) if isinstance(value, str) else value
    return F.filter(F.split(v, " "), lambda t: t != "")


def parity(n: Column) -> Column:
    return F.when(n % 2 == 1, F.lit("ODD")).otherwise(F.lit("EVEN"))


def first_parity(word: str | Column = "word") -> Column:
    """'ODD' or 'EVEN' by the code point of the first character (``ascii`` returns the code point)."""
    w = F.col(word) if isinstance(word, str) else word
    return parity(F.ascii(w))


def length_parity(word: str | Column = "word") -> Column:
    """'ODD' or 'EVEN' by the length in code points."""
    w = F.col(word) if isinstance(word, str) else word
    return parity(F.char_length(w))


def classify_label(word: str | Column = "word") -> Column:
    """The rendered label line, such as ``cat :: ODD :: ODD LENGTH``."""
    w = F.col(word) if isinstance(word, str) else word
    return F.concat(w, F.lit(" :: "), first_parity(w), F.lit(" :: "), length_parity(w), F.lit(" LENGTH"))


def file_lines(body: str | Column = "body") -> Column:
    """Lines of a file body: split at LF with a CR just before it removed; a final terminator adds no line."""
    b = F.col(body) if isinstance(body, str) else body
    return F.split(F.regexp_replace(b, r"\r?\n\z", ""), r"\r?\n")


def char_sum(s: str | Column) -> Column:
    """Sum of the Unicode code points of the characters of ``s``."""
    s = F.col(s) if isinstance(s, str) else s
    chars = F.filter(F.split(s, ""), lambda c: c != "")
    return F.aggregate(chars, F.lit(0).cast("bigint"), lambda acc, c: acc + F.ascii(c).cast("bigint"))
