"""Clean the central bank's sheets and series files: GDP, provincial value added, oil, country risk and expectations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.functions.dates import to_date, year_in
from statlake.functions.numbers import to_double, null_if_out_of_range
from statlake.functions.text import clean, padded_code, title_case
from statlake.operators.columns import prevent_filter_pushdown
from statlake.operators.dedup import first_per_key
from statlake.operators.reshape import align_series
from statlake.plans.silver.series import parse_observations
from statlake.plans.silver.sheets import get_data_rows, get_header_rows
from statlake.sources.scratch import stage

# Row number at which each sheet's title and header block ends.
HEADER_ROWS = {"pib_real": 10, "vab": 9, "iee": 8}
GDP_COLUMNS = ("pib_musd", "poblacion", "pib_percapita", "variacion_pct")
INDEX_COLUMNS = (
    "iee_global",
    "iee_comercio",
    "iee_construccion",
    "iee_manufactura",
    "iee_servicios",
)
# Expectation index values outside this range are data entry errors.
INDEX_RANGE = (0, 200)
# Source series files, mapped to their columns in the oil and risk table.
MARKET_SERIES = {
    "wti": "precio_petroleo_wti",
    "crudo": "precio_crudo",
    "riesgo": "riesgo_pais_pb",
}


def gdp_real(sheets: DataFrame) -> DataFrame:
    """Parse annual real GDP. Rows not labelled with a year (provisional or final) are dropped as footnotes."""
    raw_df = get_data_rows(
        sheets, "pib_real", HEADER_ROWS["pib_real"], ["label", *GDP_COLUMNS]
    )
    return raw_df.filter(F.col("label").rlike(r"\A[0-9]{4}(?: *\(p\))?\z")).select(
        "row_id",
        "entrega",
        year_in(F.col("label")).alias("anio"),
        *(to_double(F.col(name)).alias(name) for name in GDP_COLUMNS),
    )


def gdp_nominal(series_lines: DataFrame) -> DataFrame:
    """Parse annual nominal GDP per capita."""
    return parse_observations(
        series_lines.filter(F.col("archivo") == "pib_nominal")
    ).select(
        "row_id",
        "entrega",
        "fecha",
        F.year("fecha").alias("anio"),
        F.col("valor").alias("pib_percapita_nominal_usd"),
    )


def value_added(sheets: DataFrame) -> DataFrame:
    """Return provincial value added, unpivoted to one row per year."""
    return value_added_cells(sheets).drop("position")


def value_added_cells(sheets: DataFrame) -> DataFrame:
    """Unpivot provincial value added by year, keeping the ``position`` of each source cell.

    Columns are mapped to years using each delivery's own header row.
    """
    headers_df = stage(
        get_header_rows(sheets, "vab", HEADER_ROWS["vab"]).select(
            "entrega", F.transform("celdas", year_in).alias("years")
        )
    )
    province_df = get_data_rows(
        sheets, "vab", HEADER_ROWS["vab"], ["code", "name"]
    ).filter(F.col("code").rlike(r"\A[0-9]++\z"))
    cells_df = (
        province_df.withColumns(
            {
                "cod_provincia": padded_code(F.col("code"), 2),
                "provincia": title_case(clean(F.col("name"))),
            }
        )
        .join(headers_df, "entrega")
        .select(
            "entrega",
            "fila",
            "row_id",
            "cod_provincia",
            "provincia",
            F.posexplode(F.arrays_zip("years", "celdas")).alias("index", "cell"),
        )
        .filter((F.col("index") >= 2) & F.isnotnull("cell.years"))
    )
    amount = to_double(F.col("cell.celdas")).alias("vab_miles_usd")
    position = F.struct("fila", "row_id", "index").alias("position")
    amounts_df = cells_df.select(
        "entrega",
        F.col("cell.years").alias("anio"),
        "cod_provincia",
        "provincia",
        amount,
        position,
    )
    return amounts_df.filter(F.isnotnull("vab_miles_usd"))


def oil_risk(series_lines: DataFrame, as_of: date) -> DataFrame:
    """Pivot the three market series to one row per delivery and date, up to ``as_of``.

    Negative prices are valid, but negative country risk values are set to null.
    """
    quotes = parse_observations(
        series_lines.filter(F.col("archivo").isin(*MARKET_SERIES))
    ).filter(F.col("fecha") <= as_of)
    pivoted_df = align_series(
        stage(quotes), ["entrega", "fecha"], "archivo", "valor", MARKET_SERIES, "row_id"
    )
    return pivoted_df.withColumn(
        "riesgo_pais_pb", null_if_out_of_range(F.col("riesgo_pais_pb"), 0)
    )


def expectations(sheets: DataFrame) -> DataFrame:
    """Parse the monthly expectation indexes and deduplicate by delivery and date, keeping the first row."""
    parsed_df = get_data_rows(
        sheets, "iee", HEADER_ROWS["iee"], ["day", *INDEX_COLUMNS]
    ).select(
        "entrega",
        to_date(F.col("day")).alias("fecha"),
        "fila",
        "row_id",
        *(
            null_if_out_of_range(to_double(F.col(name)), *INDEX_RANGE).alias(name)
            for name in INDEX_COLUMNS
        ),
    )
    valid_df = prevent_filter_pushdown(parsed_df).filter(F.isnotnull("fecha"))
    return first_per_key(valid_df, ["entrega", "fecha"], "fila", "row_id").drop(
        "fila", "row_id"
    )
