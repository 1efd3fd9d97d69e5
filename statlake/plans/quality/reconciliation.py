"""Audit bot-extracted records and reconcile their values against the agencies' source files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.functions.measures import percent
from statlake.operators.dedup import max_row_per_key
from statlake.operators.reshape import melt, union_tagged
from statlake.plans.expansion.specs import TableSpec

# Series files that the bots also extract, mapped to their columns in the oil and risk table.
SERIES_COLUMNS = {"wti": "precio_wti", "riesgo": "riesgo_pais_pb"}


def count_record_outcomes(records_by_spec: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count landing records by table, indicator and skip reason (the failing field, or null if the record is used)."""
    outcomes = {
        spec.name: df.select("indicador", "reason")
        for spec, df in records_by_spec.items()
    }
    return (
        union_tagged(outcomes, "table_name")
        .groupBy("table_name", "indicador", "reason")
        .agg(F.count("*").alias("records"))
    )


def reconcile_market_series(
    oil_risk: DataFrame, observations: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return dates that are missing from one source or whose values differ by more than ``tolerance``.

    The tolerance is relative to the file value, which comes from the latest delivery containing that date.
    """
    join_keys = ["archivo", "fecha"]
    bot_value = F.col("robot_valor")
    file_value = F.col("file_valor")
    series_exprs = {
        name: F.col(column).cast("double") for name, column in SERIES_COLUMNS.items()
    }
    extracted_df = melt(oil_risk, ["fecha"], series_exprs, "archivo", "robot_valor")
    latest_df = max_row_per_key(
        observations.filter(F.col("archivo").isin(*SERIES_COLUMNS)),
        join_keys,
        ["entrega", "fila", "valor"],
    )
    mismatch_type = (
        F.when(bot_value.isNull(), "only_file")
        .when(file_value.isNull(), "only_robot")
        .when(F.abs(bot_value - file_value) > F.abs(file_value) * tolerance, "differs")
    )
    joined_df = extracted_df.join(
        latest_df.select(*join_keys, F.col("valor").alias("file_valor")),
        join_keys,
        "full",
    )
    return joined_df.withColumn("finding", mismatch_type).filter(F.isnotnull("finding"))


def reconcile_value_added(canton_df: DataFrame, province_df: DataFrame) -> DataFrame:
    """Compute summed canton value added as a percentage of the latest published total, per year and province.

    Duplicate provinces or years within a delivery are resolved by keeping the last row, then its last column.
    """
    join_keys = ["anio", "cod_provincia"]
    totals_df = (
        canton_df.filter(F.isnotnull("fecha"))
        .groupBy(F.year("fecha").alias("anio"), "cod_provincia")
        .agg(F.sum("vab_miles_usd").alias("cantons_miles_usd"))
    )
    latest_df = max_row_per_key(
        province_df, join_keys, ["entrega", "position", "vab_miles_usd"]
    ).drop("position")
    joined_df = totals_df.join(
        latest_df.withColumnRenamed("vab_miles_usd", "published_miles_usd"),
        join_keys,
        "full",
    )
    return joined_df.withColumn(
        "coverage_pct",
        percent(F.col("cantons_miles_usd"), F.col("published_miles_usd")),
    )
