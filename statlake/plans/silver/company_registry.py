"""Clean the company registry's annual financial filings and company directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.numbers import to_double, to_integer
from statlake.functions.text import (
    clean,
    is_blank,
    matches_trimmed,
    padded_code,
    title_case,
    trim_whitespace,
)

ACTIVITY_CODE_COLUMNS = ("ciiu_n1", "ciiu_n6")
AMOUNT_COLUMNS = (
    "ingresos_ventas",
    "activos",
    "patrimonio",
    "utilidad_an_imp",
    "n_empleados",
)
TAX_ID_PATTERN = "[0-9]{13}"


def parse_company_id() -> Column:
    return to_integer(F.col("expediente"), "bigint")


def filings(raw_df: DataFrame) -> DataFrame:
    """Parse the filings that report revenue or assets. Any extra source columns pass through as strings."""
    parsed_cols = {
        "expediente": parse_company_id(),
        "anio": to_integer(F.col("anio")),
        **{
            name: F.upper(clean(F.col(name)))
            for name in ACTIVITY_CODE_COLUMNS
            if name in raw_df.columns
        },
        **{
            name: to_double(F.col(name))
            for name in AMOUNT_COLUMNS
            if name in raw_df.columns
        },
    }
    return raw_df.filter(
        ~(is_blank(F.col("ingresos_ventas")) & is_blank(F.col("activos")))
    ).withColumns(parsed_cols)


def _rejection_reason() -> Column:
    """Return the rejection reason for a directory row, or null if the row is valid."""
    tax_id = F.col("ruc")
    return (
        F.when(
            matches_trimmed(tax_id, TAX_ID_PATTERN),
            F.when(parse_company_id().isNull(), "expediente"),
        )
        .when(is_blank(tax_id), "ruc_blank")
        .when(matches_trimmed(tax_id, "[0-9]++"), "ruc_length")
        .otherwise("ruc_not_digits")
    )


def directory(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned directory rows that have a company ID and a valid tax ID."""
    return raw_df.filter(_rejection_reason().isNull()).select(
        parse_company_id().alias("expediente"),
        trim_whitespace(F.col("ruc")).alias("ruc"),
        title_case(clean(F.col("nombre"))).alias("nombre"),
        clean(F.col("tipo")).alias("tipo"),
        padded_code(F.col("pro_codigo"), 2).alias("pro_codigo"),
        title_case(clean(F.col("provincia"))).alias("provincia"),
    )


def directory_rejects(raw_df: DataFrame) -> DataFrame:
    """Return the raw directory rows that fail validation, with an added ``reason`` column."""
    return raw_df.withColumn("reason", _rejection_reason()).filter(
        F.isnotnull("reason")
    )
