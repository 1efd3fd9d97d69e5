"""Arithmetic for reports: exact ratios, null-safe sums and threshold bucketing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Threshold = tuple[Callable[[Column, Column | int], Column], Column | int, str]


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator`` rounded half away from zero, or null if the denominator is 0.

    Both operands must be integers or decimals with a scale of at most 4. Spark already rounds decimal quotients,
    and double rounding could turn 0.0499999 into 0.1. Subtracting the remainder first avoids this by making the
    division exact to ``scale + 1`` decimal places.
    """
    multiplier = 10 ** (scale + 1)
    dividend = numerator.cast("decimal(38,4)") * (factor * multiplier)
    divisor = denominator.cast("decimal(38,4)")
    return (
        F.try_divide(dividend - F.try_mod(dividend, divisor), divisor) / multiplier
    ).try_cast(f"decimal({precision},{scale})")


def rounded_percent(part: Column, total: Column, precision: int, scale: int) -> Column:
    """Return the percentage as a decimal, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(part, total, precision, scale, factor=100)


def percent(part: Column, total: Column) -> Column:
    """Return the unrounded percentage as a double, or null if the total is 0."""
    return F.try_divide(part.cast("double"), total.cast("double")) * 100


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two counts, treating null as 0. Return null if both are null."""
    return F.coalesce(left.cast("bigint") + right, left, right)


def mismatch_flag(total: Column, left: Column, right: Column) -> Column:
    """Return 1 if a reported total differs from the sum of its two parts, or 0 if they match."""
    return (total != left.cast("bigint") + right).cast("smallint")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, e.g. for a sum over no rows."""
    return F.coalesce(value, F.lit(0))


def bucketize(
    value: Column,
    thresholds: Sequence[Threshold],
    otherwise: str | None = None,
    if_null: str | None = None,
) -> Column:
    """Return the label of the first ``(comparison, bound, label)`` threshold that the value satisfies."""
    bucket = F.when(value.isNull(), F.lit(if_null).cast("string"))
    for compare, bound, label in thresholds:
        bucket = bucket.when(compare(value, bound), label)
    return bucket.otherwise(otherwise)
