"""Operators to union, unpivot and align DataFrames."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.sources.scratch import stage_with_count

SLICE_ROWS = 512


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union the DataFrames, prepending ``tag_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    values: Mapping[str, Column],
    label_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot from wide to long format, dropping null values."""
    wide_df = df.select(
        *id_columns, *(expression.alias(name) for name, expression in values.items())
    )
    return wide_df.unpivot(
        list(id_columns), list(values), label_column, value_column
    ).filter(F.isnotnull(value_column))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that explodes each input row into one row per record."""
    return F.inline(
        F.array(
            *(
                F.struct(*(value.alias(name) for name, value in record.items()))
                for record in records
            )
        )
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals, e.g. for rows that a report must include even without data."""
    return spark.range(1, numPartitions=1).select(
        explode_records(
            {name: F.lit(value) for name, value in record.items()} for record in records
        )
    )


def align_series(
    observations: DataFrame,
    key_columns: Sequence[str],
    series_column: str,
    value_column: str,
    output_columns: Mapping[str, str],
    row_id_column: str,
    rows_per_bucket: int = SLICE_ROWS,
) -> DataFrame:
    """Pivot series into columns with full outer join semantics. ``output_columns`` maps each series to its column.

    Keys missing from a series yield null, and duplicate keys yield the Cartesian product of their values. Spark
    can't split a skewed key in a full outer join, so each series' values for a hot key are salted by the unique
    ``row_id_column`` into buckets of about ``rows_per_bucket`` rows. Each combination of buckets is aggregated
    separately, which bounds the size of the collected lists. ``observations`` is scanned twice.
    """
    bucket_count_columns = {
        name: f"_slices_{index}" for index, name in enumerate(output_columns)
    }
    bucket_counts = [
        F.ceil(F.count_if(F.col(series_column) == name) / rows_per_bucket).alias(
            count_column
        )
        for name, count_column in bucket_count_columns.items()
    ]
    hot_keys, hot_key_count = stage_with_count(
        observations.groupBy(*key_columns)
        .agg(*bucket_counts)
        .filter(F.array_max(F.array(*bucket_count_columns.values())) > 1)
    )
    salted_df = (
        _salt_and_replicate(
            observations,
            hot_keys,
            key_columns,
            series_column,
            bucket_count_columns,
            row_id_column,
        )
        if hot_key_count
        else observations
    )
    salt_columns = [name for name in salted_df.columns if name.startswith("_slice")]
    value_lists = [
        F.collect_list(
            F.when(F.col(series_column) == name, F.struct(value_column))
        ).alias(output_columns[name])
        for name in output_columns
    ]
    aligned_df = salted_df.groupBy(*key_columns, *salt_columns).agg(*value_lists)
    for name, column in output_columns.items():
        if hot_key_count:
            # Drop empty salt buckets so they aren't mistaken for a key missing from the series.
            aligned_df = aligned_df.filter(
                (F.size(column) > 0)
                | (F.coalesce(bucket_count_columns[name], F.lit(0)) == 0)
            )
        aligned_df = aligned_df.withColumn(
            column, F.explode_outer(f"{column}.{value_column}")
        )
    return aligned_df.select(*key_columns, *output_columns.values())


def _salt_and_replicate(
    observations: DataFrame,
    hot_keys: DataFrame,
    key_columns: Sequence[str],
    series_column: str,
    bucket_count_columns: Mapping[str, str],
    row_id_column: str,
) -> DataFrame:
    """Assign each row to one salt bucket of its own series and replicate it across all buckets of the other series."""
    row_hash = F.xxhash64(row_id_column)
    salted_df = observations.join(hot_keys, list(key_columns), "left")
    for index, (name, count_column) in enumerate(bucket_count_columns.items()):
        num_buckets = F.greatest(count_column, F.lit(1))
        salts = F.when(
            F.col(series_column) == name, F.array(F.pmod(row_hash, num_buckets))
        ).otherwise(F.sequence(F.lit(0), num_buckets - 1))
        salted_df = salted_df.withColumn(f"_slice_{index}", F.explode(salts))
    return salted_df
