"""Distributed row number, rank and lag for window partitions too large for a single task.

Spark's window functions sort each window partition in one task. These operators split the sort order into blocks,
process the blocks in parallel, and combine the results using one summary row per block.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.sources.scratch import stage

BLOCK_LENGTH = 1 << 16


def compute_block_offsets(
    indexed_df: DataFrame, block_cols: Sequence[str]
) -> DataFrame:
    """Compute each block's ``_first`` global row number and the ``_shift`` from ``_tick`` to global row number.

    ``_tick`` must be consecutive within a block. The unpartitioned window only processes one row per block.
    """
    preceding_window = Window.orderBy(*block_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_sizes_df = indexed_df.groupBy(*block_cols).agg(
        F.count("*").alias("_rows"), F.min("_tick").alias("_start")
    )
    first_row_number = F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)) + 1
    return block_sizes_df.select(
        *block_cols,
        first_row_number.alias("_first"),
        (first_row_number - F.col("_start")).alias("_shift"),
    )


def with_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers ordered by ``order_cols``, which must uniquely identify each row.

    The sorted partitions are staged so that a recomputed task can't change the numbering.
    """
    index_exprs = {
        "_block": F.spark_partition_id(),
        "_tick": F.monotonically_increasing_id(),
    }
    sorted_df = stage(df.orderBy(*order_cols).withColumns(index_exprs))
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    offsets_df = F.broadcast(compute_block_offsets(sorted_df, ["_block"]))
    return sorted_df.join(offsets_df, "_block").select(
        *df.columns, (F.col("_tick") + F.col("_shift")).alias(output_col)
    )


def with_lag(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    before_first: DataFrame | None = None,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Add ``output_col`` containing ``value_col`` from the previous row with the same key.

    ``order_col`` must be an integer that is unique within a key, which limits each block to ``block_length`` rows.
    A key's first row takes ``output_col`` from ``before_first`` (at most one row per key) if available, otherwise null.
    """
    block_window = Window.partitionBy(*key_cols, "_block").orderBy(order_col)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_df = df.withColumn(
        "_block", F.floor(F.col(order_col) / block_length)
    ).select(
        *df.columns,
        F.lag(value_col).over(block_window).alias(output_col),
        (F.first(order_col).over(full_block_window) == F.col(order_col)).alias(
            "_opens"
        ),
        F.last(value_col).over(full_block_window).alias("_closing"),
    )
    # Stage to avoid recomputation: each block's first row and its remaining rows are processed in separate branches.
    lagged_df = stage(lagged_df)
    first_rows_df = lagged_df.filter("_opens").drop(output_col)
    key_window = Window.partitionBy(*key_cols).orderBy(order_col)
    previous_value = F.lag("_closing").over(key_window)
    if before_first is not None:
        first_rows_df = first_rows_df.join(before_first, list(key_cols), "left")
        previous_value = F.when(
            F.row_number().over(key_window) == 1, F.col(output_col)
        ).otherwise(previous_value)
    remaining_rows_df = lagged_df.filter(~F.col("_opens")).select(
        *df.columns, output_col
    )
    return remaining_rows_df.unionByName(
        first_rows_df.select(*df.columns, previous_value.alias(output_col))
    )


def rank_descending(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_col: str,
    num_bands: int | None = None,
) -> DataFrame:
    """Add each row's ``rank`` by descending value within its group, along with ``group_rows`` and ``group_sum``.

    Ties share a rank. Blocks are quantile bands of the values, so none is much larger than average. The quantiles only
    balance the load; ranks are exact. ``id_col`` identifies rows within a group, and the group and value columns must
    not be null. ``df`` is scanned three times, so it should be staged first.
    """
    num_bands = num_bands or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_cols = [*group_cols, "_band", "_salt"]
    banded_df = _with_bands(df, value_col, F.col(id_col), num_bands)
    group_window = Window.partitionBy(*group_cols)
    higher_bands_window = group_window.orderBy(F.desc("_band")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    block_stats_df = (
        banded_df.groupBy(*block_cols)
        .agg(F.count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            *block_cols,
            F.coalesce(F.sum("_rows").over(higher_bands_window), F.lit(0)).alias(
                "_ahead"
            ),
            F.sum("_rows").over(group_window).alias("group_rows"),
            F.sum("_sum").over(group_window).alias("group_sum"),
        )
    )
    rank = F.col("_ahead") + F.rank().over(
        Window.partitionBy(*block_cols).orderBy(F.desc(value_col))
    )
    return banded_df.join(block_stats_df, block_cols).select(
        *df.columns, rank.alias("rank"), "group_rows", "group_sum"
    )


def _with_bands(
    df: DataFrame, value_col: str, row_id: Column, num_bands: int
) -> DataFrame:
    """Add ``_band``, a quantile bucket index that increases with the value, and ``_salt``.

    A very frequent value is always one of the quantiles, and each quantile gets its own odd-numbered band. All rows in
    such a band tie, so they don't need to be in the same partition and are salted to avoid skew.
    """
    quantiles = df.approxQuantile(
        value_col,
        [index / num_bands for index in range(1, num_bands)] or [0.5],
        0.25 / num_bands,
    )
    splits = [-math.inf]
    for quantile in quantiles or [0.0]:
        if quantile > splits[-1]:
            splits += [quantile + 0.0, math.nextafter(quantile, math.inf)]
    bucketizer = Bucketizer(
        splits=sorted({*splits, math.inf}), inputCol="_value", outputCol="_bucket"
    )
    band = F.col("_bucket").cast("int")
    salt = F.when(
        band % 2 == 1, F.pmod(F.xxhash64(row_id), F.lit(num_bands))
    ).otherwise(0)
    # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as distinct values.
    return bucketizer.transform(
        df.withColumn("_value", F.col(value_col) + 0.0)
    ).withColumns({"_band": band, "_salt": salt})
