"""Lenient, ANSI-safe conversions from delivered values to declared types.

Feeds deliver numbers as text with noise. A plain cast either fails under
ANSI mode or silently accepts forms the mart must reject (``'1e2'`` as an
integer, ``'NaN'`` as a float). These helpers first check the text against
the accepted number grammar and only then cast with ``try_cast``, so bad
values become NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    ByteType,
    StringType,
    TimestampType,
)

# Outer white space, optional sign, digits with an optional fraction.
INT_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))\s*\z"
# The same, with an optional decimal exponent.
FLOAT_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\z"

# Largest finite 32-bit float.
FLOAT_MAX = 3.4028234663852886e38

TYPE_NAMES = {
    "string": StringType(),
    "integer": IntegerType(),
    "int": IntegerType(),
    "float": FloatType(),
    "double": DoubleType(),
    "date": DateType(),
    "bigint": LongType(),
    "timestamp": TimestampType(),
}


def try_cast(c: Column, target: str) -> Column:
    """Cast that gives NULL instead of failing, whatever the ANSI setting."""
    return c.try_cast(target)


_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)


def spark_type(name: str) -> DataType:
    """Spark type of a declared type name; unknown names are an error."""
    try:
        return TYPE_NAMES[name]
    except KeyError:
        raise ValueError(f"unknown declared type {name!r}") from None


def parse_int_text(c: Column) -> Column:
    """Integer from text: digits with an optional fraction cut toward zero.

    Anything else, and values beyond the 32-bit range, give NULL. The
    anchored pattern extracts the number or an empty string, so the input is
    referenced once and no guard has to re-evaluate it.
    """
    as_decimal = try_cast(F.regexp_extract(c, INT_TEXT, 1), "decimal(38,18)")
    return try_cast(as_decimal, "int")


def finite_float(c: Column) -> Column:
    """NULL for values outside the finite 32-bit range (infinities and NaN)."""
    return F.when(F.abs(c) <= F.lit(FLOAT_MAX), c)


def parse_float_text(c: Column) -> Column:
    """32-bit float from text in decimal or exponent form; other text is NULL.

    Values too large for 32 bits come out infinite: apply :func:`finite_float`
    to the result (as :func:`to_type` callers do in a following projection).
    """
    return try_cast(F.regexp_extract(c, FLOAT_TEXT, 1), "float")


def to_type(c: Column, source: DataType, target: DataType) -> Column:
    """Convert a column of type ``source`` to ``target`` without raising.

    Text is parsed with the grammars above; numbers are narrowed with
    overflow giving NULL (integers) or infinity (floats, see
    :func:`finite_float`); other combinations use ``try_cast``. The input is
    referenced once, so it may be any expression.
    """
    if source == target:
        return c
    if isinstance(target, IntegerType):
        if isinstance(source, StringType):
            return parse_int_text(c)
        if isinstance(source, _INTEGRAL):
            return try_cast(c, "int")
        if isinstance(source, _FRACTIONAL):
            # Cut toward zero; NaN, infinities and overflow give NULL.
            return try_cast(try_cast(c, "decimal(38,18)"), "int")
    if isinstance(target, FloatType):
        if isinstance(source, StringType):
            return parse_float_text(c)
        return c.cast("float")
    if isinstance(target, DoubleType) and isinstance(source, StringType):
        return try_cast(F.regexp_extract(c, FLOAT_TEXT, 1), "double")
    if isinstance(target, StringType):
        return c.cast("string")
    return try_cast(c, target.simpleString())
