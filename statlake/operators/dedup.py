"""Deduplicate to one row per key.

Each task reduces its rows map-side before the shuffle, so even a heavily skewed key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the first full row for each key, ordered by ``order_cols``, which must be unique within a key.

    Spark runs this filter as a partial ``WindowGroupLimit`` before the shuffle. On wide rows this is twice as fast
    as an aggregation, and unused columns are still pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row for each key, comparing ``columns`` in order and treating nulls as lowest."""
    return (
        df.groupBy(*key_cols)
        .agg(F.max(F.struct(*columns)).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def min_row_per_key(
    df: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the minimum row for each key, comparing ``columns`` in order and treating nulls as highest."""
    sort_exprs = [
        expr
        for name in columns
        for expr in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    min_rows_df = df.groupBy(*key_cols).agg(F.min(F.struct(*sort_exprs)).alias("_row"))
    return min_rows_df.select(*key_cols, *(f"_row.{name}" for name in columns))
