"""Column expressions that parse and validate raw text and numeric fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain base-10 integer: digits with an optional leading minus sign.  (\z is the very end; $ would allow a final line break.)
PLAIN_INT = r"^-?[0-9]+\z"
# A plain decimal number: digits with an optional fraction, such as 12.5.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
# A decimal with a fraction part (the integer case excluded).
FRACTION_DECIMAL = r"^-?[0-9]+\.[0-9]+\z"
# Suppression markers of the freight export.
TON_MARKERS = ["S", "X", "Z", "D"]
# Rating values accepted as valid stars.
VALID_RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0]
# Prefix of a state row's geo id in the census exports.
STATE_PREFIX = "0400000US"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_int(c: str | Column) -> Column:
    """The value as BIGINT when it is a plain integer that fits 64 bits, else NULL."""
    c = col(c)
    return F.when(c.rlike(PLAIN_INT), c.try_cast("bigint"))


def plain_decimal(c: str | Column) -> Column:
    """The value as DOUBLE when it is digits with an optional fraction, else NULL."""
    c = col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def is_valid_rating(c: str | Column = "rating") -> Column:
    """True for ratings 1 to 5 in whole stars; NULL and other values are not valid."""
    return F.coalesce(col(c).isin(VALID_RATINGS), F.lit(False))


def is_state(c: str | Column = "geo_id") -> Column:
    """True for geo ids that start with the state prefix exactly (no trimming)."""
    return F.coalesce(col(c).startswith(STATE_PREFIX), F.lit(False))


def tons_class(c: str | Column = "tons") -> Column:
    """Classify a tonnage value: integer, decimal, marker, missing or other."""
    c = col(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit("missing"))
        .when(c.rlike(PLAIN_INT), F.lit("integer"))
        .when(c.rlike(FRACTION_DECIMAL), F.lit("decimal"))
        .when(c.isin(TON_MARKERS), F.lit("marker"))
        .otherwise(F.lit("other"))
    )
