"""Strict typing of delivered text: integers, decimals and timestamps.

Text that does not have the expected shape becomes null instead of failing the
job, and the row is kept. The shape is checked with a regular expression before
the cast, because Spark's own casts accept more than the feed format allows
(for example a date without a time).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, removed before integers and decimals are read.
_SURROUNDING_SPACE = r"^\s+|\s+$"
# An optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optional sign, digits with at most one point, and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# 'YYYY-MM-DD', 'T' or a space, 'HH:MM:SS', an optional fraction, an optional 'Z' or '+HH:MM'.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def trim_space(text: Column) -> Column:
    return F.regexp_replace(text, _SURROUNDING_SPACE, "")


def parse_bigint(text: Column) -> Column:
    """Optional sign and ASCII digits within bigint range, after trimming; else null."""
    t = trim_space(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Plain or exponent decimal text, rounded half away from zero to ``scale``; else null.

    Separators, currency signs, decimal commas and words are invalid, as is a value
    too large for decimal(precision, scale). An exponent that leaves no digit to keep,
    or more than fit, decides the value by itself, since writing it out could take long.
    """
    t = trim_space(text)
    exponent_text = F.regexp_extract(t, r"[eE]([+-]?[0-9]+)\z", 1)
    beyond = F.when(exponent_text.startswith("-"), -(10**18)).otherwise(10**18)
    exponent = F.when(exponent_text == "", 0).otherwise(F.coalesce(exponent_text.try_cast("bigint"), beyond))
    number = f"decimal({precision},{scale})"
    zero = F.lit(0).cast(number)
    value = (
        F.when(exponent < -(F.length(t) + scale + 1), zero)
        .when(exponent > F.length(t) + precision, F.when(~t.rlike(r"^[^eE]*[1-9]"), zero))
        .otherwise(t.try_cast(number))
    )
    return F.when(t.rlike(DECIMAL_TEXT), value)


def parse_timestamp(text: Column) -> Column:
    """ISO-style date and time text as a UTC instant; text without an offset is UTC."""
    t = text
    with_offset = F.when(t.rlike(_HAS_OFFSET), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(TIMESTAMP_TEXT), with_offset.try_cast("timestamp"))
