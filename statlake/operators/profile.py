"""Table profiling: row counts, null counts, distinct counts and value ranges."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from statlake.functions.measures import zero_if_null
from statlake.operators.columns import column
from statlake.operators.reshape import explode_records, create_literal_df


@dataclass(frozen=True)
class Summary:
    """A table's row and column counts, null counts for columns containing nulls, and any requested aggregates."""

    rows: int
    columns: int
    nulls: dict[str, int]
    figures: dict[str, object]


def summarize(df: DataFrame, **figures: Column) -> Summary:
    """Compute a table summary, including the extra aggregates in ``figures``, in a single aggregation."""
    non_null_counts = F.array(*(F.count(column(name)) for name in df.columns))
    row_count, counts, *values = df.agg(
        F.count("*"), non_null_counts, *figures.values()
    ).first()
    null_counts = {
        name: row_count - count
        for name, count in zip(df.columns, counts)
        if count < row_count
    }
    return Summary(row_count, len(df.columns), null_counts, dict(zip(figures, values)))


def preview(df: DataFrame, num_rows: int = 3) -> list[Row]:
    """Collect up to ``num_rows`` rows for inspection."""
    return df.limit(num_rows).collect()


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with exact counts and min/max values. Non-numeric columns are compared as strings.

    All columns are profiled in a single scan. Grouping by value first distributes the distinct count across the
    cluster and pre-aggregates frequent values before the shuffle.
    """
    value_counts = (
        df.select(explode_records(_cell_values(field) for field in df.schema))
        .groupBy("column_name", "number", "text")
        .count()
    )
    is_null = F.isnull("number") & F.isnull("text")
    text = F.when(F.isnull("number"), F.col("text"))
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min(text).alias("min_text"),
        F.max(text).alias("max_text"),
    )
    column_names_df = create_literal_df(
        df.sparkSession, ({"column_name": name} for name in df.columns)
    )
    counts = {
        name: zero_if_null(name)
        for name in ("row_count", "null_count", "distinct_count")
    }
    return column_names_df.join(column_stats, "column_name", "left").withColumns(counts)


def _cell_values(field: StructField) -> dict[str, Column]:
    """Build a column's profiling expressions. Integers and decimals also get a string, as doubles lose precision."""
    value = column(field.name)
    null_value = F.lit(None)
    return {
        "column_name": F.lit(field.name),
        "number": (
            value if isinstance(field.dataType, NumericType) else null_value
        ).cast("double"),
        "text": (
            null_value if isinstance(field.dataType, FloatType | DoubleType) else value
        ).cast("string"),
    }
