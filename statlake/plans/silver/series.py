"""Transformations for time series files of ``date;value`` lines, which are republished in every delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.functions.dates import to_date
from statlake.functions.fields import field_at, split_fields
from statlake.functions.measures import zero_if_null
from statlake.functions.numbers import comma_to_double
from statlake.functions.series import trailing_days
from statlake.operators.columns import prevent_filter_pushdown
from statlake.operators.dedup import max_row_per_key
from statlake.operators.ordering import with_lag

_LINE_COLUMNS = ("row_id", "entrega", "archivo", "fila")


def parse_observations(lines_df: DataFrame) -> DataFrame:
    """Parse the lines after the header, dropping those without a valid ``fecha`` and ``valor``."""
    fields = F.col("fields")
    typed_df = (
        lines_df.filter(F.col("fila") > 1)
        .withColumn("fields", split_fields(F.col("linea")))
        .withColumns({"day": field_at(fields, 0), "number": field_at(fields, 1)})
        .select(
            *_LINE_COLUMNS,
            to_date(F.col("day")).alias("fecha"),
            comma_to_double(F.col("number")).alias("valor")
        )
    )
    return prevent_filter_pushdown(typed_df).dropna(subset=["fecha", "valor"])


def _deduplicate_observations(lines_df: DataFrame) -> DataFrame:
    """Keep the last value for each delivery, series and date, since later lines correct earlier ones."""
    key_columns = ["entrega", "archivo", "fecha"]
    return max_row_per_key(
        parse_observations(lines_df), key_columns, ["fila", "row_id", "valor"]
    ).select(*key_columns, "valor")


def calendar_average(lines_df: DataFrame) -> DataFrame:
    """Return each observation with the moving average of its series over the trailing 30 calendar days."""
    window = trailing_days(["entrega", "archivo"], "fecha", 30)
    return _deduplicate_observations(lines_df).withColumns(
        {
            "days_with_value": F.count("*").over(window).cast("int"),
            "mean_30d": F.avg("valor").over(window),
        }
    )


def revisions(lines_df: DataFrame) -> DataFrame:
    """Summarize the number and size of revisions across deliveries for each series and date."""
    lagged_df = with_lag(
        _deduplicate_observations(lines_df),
        ["archivo", "fecha"],
        "entrega",
        "valor",
        "previous",
    )
    abs_change = F.abs(F.col("valor") - F.col("previous"))
    return lagged_df.groupBy("archivo", "fecha").agg(
        F.count("*").alias("deliveries"),
        F.min_by("valor", "entrega").alias("first_valor"),
        F.max_by("valor", "entrega").alias("last_valor"),
        F.max("entrega").alias("last_entrega"),
        F.count_if(abs_change > 0).alias("revisions"),
        zero_if_null(F.max(abs_change)).alias("max_revision"),
    )
