"""Column functions that turn text into numbers the way every report reads it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

MONEY = "decimal(18,2)"

# Optional sign, digits with at most one decimal point, optional exponent; white space around it, which casts ignore.
# The doubled signs never give back what they matched, so that long texts take time in proportion. \z is the very end.
_DECIMAL_TEXT = r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
_INTEGER_TEXT = r"^[+-]?[0-9]++\z"
_DIGITS = r"^[0-9]++\z"
_SPACE = " \t\n\v\f\r"


def strip_space(text: Column) -> Column:
    """Remove white space (blank, tab, line breaks) around the text."""
    return F.btrim(text, F.lit(_SPACE))


def price(text: Column) -> Column:
    """Price text -> decimal(18,2), rounded half up; anything unparseable -> NULL.

    White space around the number is ignored. Currency signs, thousands separators,
    decimal commas, NaN/Infinity and values beyond 16 integer digits give NULL.

    Numbers that are nearly 0 or too large are told by their value as a double: an exact decimal of
    a text like ``1e-999999999`` would have as many digits.
    """
    size = F.abs(text.try_cast("double"))
    # Digits after the third decimal place don't change the rounding, and zeros in front don't count.
    short = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]{3})[0-9]++(?![eE])", "$1"), r"^(\s*+[+-]?)0++(?=[0-9])", "$1")
    digits = F.when(F.length(text) > 60, short).otherwise(text)
    return F.when(text.rlike(_DECIMAL_TEXT), F.when(size < 0.001, F.lit(0).cast(MONEY)).when(size < 1e17, digits.try_cast(MONEY)))


def profit(sale: Column, cost: Column) -> Column:
    """Sale minus cost, exact to two places; NULL when either side is NULL."""
    return (sale - cost).cast(MONEY)


def digits_to_long(text: Column) -> Column:
    """Text made only of ASCII digits -> bigint; anything else or overflow -> NULL."""
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def id_text_to_long(text: Column) -> Column:
    """Foreign-key text -> bigint, surrounding white space ignored; non-integers -> NULL."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))


def exact_sum_as_double(col: Column) -> Column:
    """Exact decimal sum reported as double (NULL when no non-null value)."""
    return F.sum(col).cast("double")


def exact_mean_as_double(col: Column) -> Column:
    """Mean of non-null values: exact decimal sum divided by their count, as double."""
    return F.when(F.count(col) > 0, F.sum(col).cast("double") / F.count(col))


def round_half_up(col: Column, places: int) -> Column:
    return F.round(col, places)


def epoch_micros(col: str, dtype) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC of a timestamp column, without any
    session time-zone conversion for TIMESTAMP_NTZ values (which hold UTC here)."""
    if isinstance(dtype, TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")
    return F.unix_micros(F.col(col))
