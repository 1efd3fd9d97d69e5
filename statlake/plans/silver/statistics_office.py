"""Silver transformations for the statistics office's labour survey and census."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.dates import named_month
from statlake.functions.numbers import to_double
from statlake.functions.text import clean, is_blank, title_case, trim_whitespace
from statlake.operators.columns import prevent_filter_pushdown, select_existing
from statlake.operators.reshape import melt
from statlake.plans.expansion.catalog import CENSUS_YEAR
from statlake.plans.silver.sheets import get_data_rows

LABOUR_HEADER_ROWS = 2
# In periods such as "dic-07", two-digit years up to and including this value are parsed as 20xx.
TWO_DIGIT_YEAR_PIVOT = 30
AREAS = ("nacional", "urbana", "rural")
SEXES = ("hombre", "mujer")
# Maps each silver census column to its source column.
CENSUS_COLUMNS = {
    "provincia": "provincia",
    "canton": "canton",
    "ciiu": "rama_actividad",
    "sexo": "sexo",
    "personas": "total_personas",
}
CENSUS_SCHEMA = "provincia string, canton string, ciiu string, sexo string, personas double, anio_censo int"


def _parse_labour_rows(sheets_df: DataFrame) -> DataFrame:
    df = get_data_rows(
        sheets_df,
        "enemdu",
        LABOUR_HEADER_ROWS,
        ["encuesta", "periodo", "indicador", *AREAS, *SEXES],
    )
    return df.filter(~is_blank(F.col("indicador"))).withColumns(
        {
            "indicador": trim_whitespace(F.col("indicador")),
            "fecha": named_month(F.col("periodo"), TWO_DIGIT_YEAR_PIVOT),
        }
    )


def labour_survey(sheets_df: DataFrame) -> DataFrame:
    """Return labour rates by period and indicator, with one column per area."""
    rates = [to_double(F.col(area)).alias(f"total_{area}") for area in AREAS]
    year = F.year("fecha").alias("anio")
    return _parse_labour_rows(sheets_df).select(
        "row_id", "entrega", "fecha", year, "encuesta", "periodo", "indicador", *rates
    )


def labour_survey_long(sheets_df: DataFrame) -> DataFrame:
    """Unpivot labour rates to one row per period, indicator and population group (area or sex)."""
    rates = {group: to_double(F.col(group)) for group in (*AREAS, *SEXES)}
    return melt(
        _parse_labour_rows(sheets_df),
        ["row_id", "entrega", "fecha", "indicador"],
        rates,
        "grupo",
        "valor",
    )


def census(
    counts: DataFrame, columns: Mapping[str, str] = CENSUS_COLUMNS
) -> DataFrame | None:
    """Clean the census counts using a column mapping, since the source schema varies.

    Return ``None`` if none of the mapped columns exist.
    """
    mapped_df = select_existing(counts, columns)
    if not mapped_df.columns:
        return None
    typed_df = mapped_df.withColumns(
        {name: _parse_census_column(name) for name in mapped_df.columns}
    )
    return (
        prevent_filter_pushdown(typed_df)
        .dropna(how="all")
        .withColumn("anio_censo", F.lit(CENSUS_YEAR))
    )


def _parse_census_column(name: str) -> Column:
    value = F.col(name)
    if name in ("provincia", "canton", "ciiu"):
        return title_case(clean(value))
    return to_double(value) if name == "personas" else F.when(~is_blank(value), value)
