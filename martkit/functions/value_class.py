"""Value classes for type checks and profiles.

A typed column is classed by its data type. A text column is classed value by
value: an optional sign and ASCII digits is Integral; an optional sign, digits
and a decimal point (with digits on at least one side) is Fractional; ``true``
or ``false`` is Boolean; anything else, the empty string included, is String.
The patterns use ``\\A`` and ``\\z`` so a trailing newline never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = "Integral"
FRACTIONAL = "Fractional"
BOOLEAN = "Boolean"
STRING = "String"
UNKNOWN = "Unknown"

INTEGRAL_PATTERN = r"\A[+-]?[0-9]+\z"
FRACTIONAL_PATTERN = r"\A[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\z"
BOOLEAN_PATTERN = r"\A(true|false)\z"


def dtype_class(dtype: T.DataType) -> str | None:
    """Class of every value of a typed column; None for text columns."""
    if isinstance(dtype, T.StringType):
        return None
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INTEGRAL
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return FRACTIONAL
    if isinstance(dtype, T.BooleanType):
        return BOOLEAN
    return STRING


def is_integral_text(c: Column) -> Column:
    """An optional sign and ASCII digits."""
    return c.rlike(INTEGRAL_PATTERN)


def is_fractional_text(c: Column) -> Column:
    """An optional sign, digits and a decimal point, digits on at least one side."""
    return c.rlike(FRACTIONAL_PATTERN)


def is_boolean_text(c: Column) -> Column:
    """``true`` or ``false``."""
    return c.rlike(BOOLEAN_PATTERN)


def text_class(c: Column) -> Column:
    """Class of one text value (NULL for NULL)."""
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(is_integral_text(c), INTEGRAL)
            .when(is_fractional_text(c), FRACTIONAL)
            .when(is_boolean_text(c), BOOLEAN)
            .otherwise(STRING))


def class_count(c: Column, dtype: T.DataType, value_class: str) -> Column:
    """Number of non-NULL values of ``c`` in ``value_class`` (an aggregate)."""
    fixed = dtype_class(dtype)
    if fixed is not None:
        return F.count(c) if fixed == value_class else F.lit(0).cast("bigint")
    test = {INTEGRAL: is_integral_text, FRACTIONAL: is_fractional_text,
            BOOLEAN: is_boolean_text}.get(value_class)
    if test is None:  # the catch-all class
        hit = ~(is_integral_text(c) | is_fractional_text(c) | is_boolean_text(c))
    else:
        hit = test(c)
    return F.count_if(c.isNotNull() & hit)
