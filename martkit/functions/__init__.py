"""Column expressions shared by the operators: bands, value classes, parsing and dates."""

from martkit.functions.bands import age_band
from martkit.functions.dates import date_parts, hour_start, order_date, run_stamp
from martkit.functions.decimals import coalesce_cast_decimal
from martkit.functions.value_class import (
    BOOLEAN, FRACTIONAL, INTEGRAL, STRING, UNKNOWN, dtype_class, is_boolean_text,
    is_fractional_text, is_integral_text, text_class,
)

__all__ = [
    "age_band", "date_parts", "hour_start", "order_date", "run_stamp", "coalesce_cast_decimal",
     "BOOLEAN", "FRACTIONAL", "INTEGRAL", "STRING",
    "UNKNOWN", "dtype_class", "is_boolean_text", "is_fractional_text", "is_integral_text",
    "text_class",
]
