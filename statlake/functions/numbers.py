"""Parse numbers from text. Values that are malformed, non-finite or too large for the target type return null."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from statlake.functions.text import matches_trimmed, trim_whitespace

# Stricter than Spark's casts, which also accept NaN, Infinity, 1d, hexadecimal and non-ASCII digits.
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PLAIN_NUMBER = r"\A-?[0-9]{1,30}+(?:\.[0-9]{1,30}+)?\z"
# This many integer digits overflow every exact numeric type; this many leading fractional zeros round to 0.
_OVERFLOW_DIGITS = 39


def to_double(text: Column) -> Column:
    """Parse text as a finite double."""
    number = trim_whitespace(text).try_cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")).when(
        matches_trimmed(text, _NUMBER) & (F.abs(number) <= sys.float_info.max), number
    )


def comma_to_double(text: Column) -> Column:
    """Parse a double that uses a decimal comma. Thousands separators are not supported."""
    return to_double(F.replace(text, F.lit(","), F.lit(".")))


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse text as an exact decimal, rounding half away from zero."""
    normalized = F.when(text.rlike(_PLAIN_NUMBER), text).otherwise(
        _truncate_decimals(text, scale + 1)
    )
    return normalized.try_cast(f"decimal({precision},{scale})")


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer, truncating toward zero (``12.0`` is 12). Avoids doubles so that 64-bit values stay exact."""
    integer_part = _truncate_decimals(text, 0).try_cast("decimal(20,0)").cast("string")
    return (
        F.when(text.rlike(_PLAIN_NUMBER), F.substring_index(text, ".", 1))
        .otherwise(integer_part)
        .try_cast(data_type)
    )


def _truncate_decimals(text: Column, places: int) -> Column:
    """Truncate a numeric string to ``places`` decimal places and normalize it to the form ``0.123e4``.

    Exact arithmetic would expand every digit implied by the exponent, so one extreme value could stall a task. Here
    the exponent is only used to locate the truncation point.
    """
    digits = F.replace(F.regexp_extract(text, r"\A[^1-9eE]*+([0-9.]*+)", 1), F.lit("."))
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE]([+-]?[0-9]++)", 1).try_cast("double"), F.lit(0)
    )
    magnitude = (
        F.length(digits)
        - F.length(F.regexp_extract(text, r"\.([0-9]*+)", 1))
        + exponent
    )
    clamped_magnitude = F.greatest(
        F.least(magnitude, F.lit(_OVERFLOW_DIGITS)), F.lit(-_OVERFLOW_DIGITS)
    ).cast("int")
    sign = F.regexp_extract(text, "(-?)[0-9.]", 1)
    mantissa = F.left(digits, clamped_magnitude + places)
    # The two trailing zeros keep a zero with a large exponent within the precision that Spark's cast accepts.
    return F.when(
        matches_trimmed(text, _NUMBER),
        F.format_string("%s0.%s00e%d", sign, mantissa, clamped_magnitude),
    )


def null_if_out_of_range(
    value: Column, low: float, high: float | None = None
) -> Column:
    """Replace values outside the inclusive bounds with null."""
    return F.when(value >= low if high is None else value.between(low, high), value)
