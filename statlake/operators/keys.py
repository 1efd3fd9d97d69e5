"""Surrogate keys that are stable across loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.operators.joins import scalar_aggregate, anti_join
from statlake.operators.ordering import with_row_number


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in ``yyyymmdd`` format."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.day(date)).cast("bigint")


def hashed_key(*natural_key: str) -> Column:
    """Return a positive 62-bit hash of the natural key columns, which must not contain nulls.

    Fact tables can compute the key directly, avoiding a dimension join that is usually skewed.
    """
    return F.shiftrightunsigned(F.xxhash64(*natural_key), 2) + 1


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    order_col: str,
    id_col: str,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct natural keys missing from the existing dimension, each with a new id in ``id_col``.

    Key matching is null-safe. Ids continue without gaps from the maximum existing id, in order of first appearance.
    """
    keys_df = df.groupBy(*natural_key).agg(F.min(order_col).alias(order_col))
    if existing_df is None:
        return with_row_number(keys_df, [order_col], id_col).select(
            id_col, *natural_key
        )
    new_keys_df = with_row_number(
        anti_join(keys_df, existing_df, natural_key), [order_col], id_col
    )
    max_id = scalar_aggregate(existing_df, F.coalesce(F.max(id_col), F.lit(0)))
    return new_keys_df.select((F.col(id_col) + max_id).alias(id_col), *natural_key)
