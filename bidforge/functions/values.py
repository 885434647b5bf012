"""Typed reads of free-text attribute values.

A value counts as an integer when its trimmed text is an optional sign and
digits, and as a number when it is a plain decimal with an optional exponent
(``2.5``, ``-.5``, ``1e3``).  Anything else (``1,000``, ``tbd``, ``NaN``)
is not numeric and reads as NULL, for the caller to replace with its default.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?\d+$"
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def to_bigint(c) -> Column:
    """Trimmed integer text as a 64-bit integer; anything else (or an overflow) gives NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def to_int(c) -> Column:
    """Trimmed integer text as a 32-bit integer; anything else (or an overflow) gives NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def to_double(c) -> Column:
    """Trimmed number text as a double; anything else gives NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def currency_code(c) -> Column:
    """Currency text trimmed and in upper case; ``''`` where there is none."""
    return F.upper(F.trim(F.coalesce(col_of(c), F.lit(""))))


def truncated_int(c) -> Column:
    """Trimmed number text truncated toward zero to a 32-bit integer; NULL when not numeric or out of range."""
    return to_double(c).try_cast("int")


def blank_to(c, default: str) -> Column:
    """NULL or empty text replaced by ``default``."""
    c = col_of(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)
