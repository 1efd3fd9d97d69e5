"""Upserts with conflict resolution per column group, and change detection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.operators.joins import semi_join
from statlake.operators.ordering import with_lag

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"
# Rows that span several consecutive runs use these columns to record the first and last run they appear in.
FIRST_RUN, LAST_RUN = "first_run", "last_run"


@dataclass(frozen=True)
class ColumnGroup:
    """Columns whose values, including nulls, are always taken from the same row when a key is merged.

    ``origin`` names the column that orders a key's rows. Rows where it is null are ignored for this group. With
    ``refresh`` the latest row wins; otherwise the earliest row wins and the columns are never updated.
    """

    columns: tuple[str, ...]
    origin: str
    refresh: bool = True


def merge_rows_by_key(
    df: DataFrame, key: Sequence[str], column_groups: Sequence[ColumnGroup]
) -> DataFrame:
    """Merge to one row per key, as if the rows were upserted in ``origin`` order. Key matching is null-safe."""
    return _resolve_conflicts(
        df, key, {group: _order_columns(df, group) for group in column_groups}
    )


def upsert(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    column_groups: Sequence[ColumnGroup],
    batch_is_later: bool = True,
) -> DataFrame:
    """Upsert a batch, which may contain duplicate keys, into the existing rows with a single shuffle.

    By default the whole batch is treated as newer than the existing rows. With ``batch_is_later=False`` the ``origin``
    columns determine precedence, so batches can arrive out of order.
    """
    target_df = existing_df.select(
        *batch_df.drop(FIRST_RUN, LAST_RUN).columns, F.lit(False).alias("_new")
    )
    combined_df = target_df.unionByName(
        batch_df.withColumn("_new", F.lit(True)), allowMissingColumns=True
    )
    order_cols_by_group = {
        group: (
            ["_new", *_order_columns(batch_df, group)]
            if batch_is_later
            else [group.origin, "_new"]
        )
        for group in column_groups
    }
    return _resolve_conflicts(combined_df, key, order_cols_by_group)


def _order_columns(df: DataFrame, group: ColumnGroup) -> list[str]:
    run_col = LAST_RUN if group.refresh else FIRST_RUN
    return [run_col, group.origin] if run_col in df.columns else [group.origin]


def _resolve_conflicts(
    df: DataFrame, key: Sequence[str], order_cols_by_group: dict[ColumnGroup, list[str]]
) -> DataFrame:
    agg_exprs, output_cols = [], []
    for index, (group, order_cols) in enumerate(order_cols_by_group.items()):
        candidate = F.when(
            F.isnotnull(group.origin), F.struct(*order_cols, *group.columns)
        )
        agg_exprs.append(
            (F.max(candidate) if group.refresh else F.min(candidate)).alias(
                f"_winner_{index}"
            )
        )
        output_cols += [
            f"_winner_{index}.{name}" for name in (*group.columns, group.origin)
        ]
    return df.groupBy(*key).agg(*agg_exprs).select(*key, *output_cols)


def merge_actions(
    existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return every key from either input with its upsert ``action``: kept, inserted or updated."""
    keys_df = existing_df.select(*key, F.lit(False).alias("_new")).unionByName(
        batch_df.select(*key, F.lit(True).alias("_new"))
    )
    action = (
        F.when(F.min("_new"), INSERTED).when(F.max("_new"), UPDATED).otherwise(KEPT)
    )
    return keys_df.groupBy(*key).agg(action.alias("action"))


def content_hash(text: Column) -> Column:
    """Return the MD5 hash of the text's UTF-8 bytes as a lowercase hex string."""
    return F.md5(text.cast("binary"))


def detect_changes_by_hash(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    hash_col: str,
    order_col: str,
) -> DataFrame:
    """Add the ``action`` that each batch row would cause if the rows were applied sequentially.

    A key's current hash always equals that of its previous row, whether or not that row changed it. Comparing each row
    with the previous one therefore reproduces a sequential load without processing the rows sequentially.
    """
    existing_hashes_df = (
        semi_join(existing_df.select(*key, hash_col), batch_df, key)
        .groupBy(*key)
        .agg(F.min(hash_col).alias("_held"))
    )
    lagged_df = with_lag(
        batch_df, key, order_col, hash_col, "_held", before_first=existing_hashes_df
    )
    action = (
        F.when(F.isnull("_held"), INSERTED)
        .when(F.col("_held") == F.col(hash_col), UNCHANGED)
        .otherwise(UPDATED)
    )
    return lagged_df.withColumn("action", action).drop("_held")
