"""Null-safe joins and lookup helpers.

None of these force a broadcast. Spark broadcasts a side that it knows is small, and otherwise shuffles and splits
skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join using null-safe equality, keeping one copy of the join key columns."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())


def semi_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with at least one null-safe key match in ``right_df``."""
    return join_null_safe(
        left_df, right_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def anti_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no null-safe key match in ``right_df``."""
    return join_null_safe(
        left_df, right_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, value_col: str, default: str
) -> DataFrame:
    """Add the lookup's minimum ``value_col`` for each row's key, falling back to ``default``.

    The ``matched`` column indicates whether a lookup value was found.
    """
    deduplicated_df = lookup_df.groupBy(join_key).agg(F.min(value_col).alias(value_col))
    lookup_value = F.col(value_col)
    return df.join(deduplicated_df, join_key, "left").withColumns(
        {
            value_col: F.coalesce(lookup_value, F.lit(default)),
            "matched": lookup_value.isNotNull(),
        }
    )


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery that any other DataFrame can select or filter on."""
    return df.agg(agg_expr).scalar()
