"""DuckDB SQL implementations of the data quality reports."""

from statlake.plans.expansion.sql import COMPANIES, LOCATIONS
from statlake.plans.quality.rules import (
    COMPANY_LENGTHS,
    SCHOOL_DOMAINS,
    TABULAR_SOURCES,
)
from statlake.plans.schools.sql import YEAR_OF_PERIOD
from statlake.plans.silver.sql import FILINGS
from statlake.plans.sql_terms import (
    clean,
    zero_pad_code,
    normalize_text,
    count_if,
    to_integer,
    union,
)

_COMPANY_KEY = to_integer("expediente", "BIGINT")

DUPLICATE_KEYS = union(
    f"""
    SELECT '{name}' AS table_name, ({key_1})::VARCHAR AS key_1, ({key_2 or "NULL"})::VARCHAR AS key_2,
        count(*) AS row_count, count(DISTINCT whole_row) AS variants
    FROM (SELECT COLUMNS(lambda name: name <> 'row_id') FROM {name}) AS whole_row
    WHERE {key_1} IS NOT NULL AND {key_2 or key_1} IS NOT NULL GROUP BY ALL HAVING row_count > 1
    """
    for name, key_1, key_2 in (
        ("company_ranking", _COMPANY_KEY, to_integer("anio", "BIGINT")),
        ("company_directory", _COMPANY_KEY, None),
        ("school_history", "codigo_institucion", YEAR_OF_PERIOD),
    )
)

ORPHAN_KEYS = union(
    f"""
    SELECT '{name}' AS relation, value::VARCHAR AS missing_key, count(*) AS row_count
    FROM (SELECT {child}) AS child (value) ANTI JOIN (SELECT {parent}) AS parent (value) USING (value)
    WHERE value IS NOT NULL GROUP BY ALL
    """
    for name, child, parent in (
        (
            "ranking_company",
            f"{_COMPANY_KEY} FROM company_ranking",
            f"{_COMPANY_KEY} FROM company_directory",
        ),
        (
            "directory_province",
            f"{zero_pad_code('pro_codigo', 2)} FROM company_directory",
            "cod_provincia FROM province_codes",
        ),
        (
            "school_province",
            "cod_provincia FROM school_history",
            "cod_provincia FROM province_codes",
        ),
    )
)

MISSING_VALUES = union(f"""
    SELECT '{name}' AS table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
        count(cell) - count({clean("cell")}) AS blank_count
    FROM (SELECT COLUMNS(lambda name: name <> 'row_id') FROM {name})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))) GROUP BY ALL
    """ for name in TABULAR_SOURCES)

DOMAIN_VIOLATIONS = union(f"""
    SELECT '{name}' AS column_name, {name} AS bad_value, count(*) AS row_count
    FROM school_history WHERE {name} NOT IN {allowed_values} GROUP BY ALL
    """ for name, allowed_values in SCHOOL_DOMAINS.items())

LENGTH_VIOLATIONS = f"WITH companies AS MATERIALIZED ({COMPANIES}) " + union(f"""
    SELECT '{name}' AS column_name, {constraint.limit} AS declared_length, count({name}) AS checked,
        {count_if(f"length({name}) {'<>' if constraint.exact else '>'} {constraint.limit}")} AS violations,
        max(length({name}))::INTEGER AS max_length
    FROM companies
    """ for name, constraint in COMPANY_LENGTHS.items())

_NUMERIC_COLUMNS = "expediente anio ingresos_ventas activos patrimonio utilidad_an_imp n_empleados".split()
_TEXT_COLUMNS = "ciiu_n1 ciiu_n6 costos_ventas gastos_financieros impuesto_renta inventarios".split()
FILINGS_PROFILE = f"WITH filings AS MATERIALIZED ({FILINGS}) " + union(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, min({numeric_expr})::DOUBLE AS min_number,
        max({numeric_expr})::DOUBLE AS max_number, min({text_expr})::VARCHAR AS min_text, max({text_expr})::VARCHAR AS max_text
    FROM filings
    """
    for name, numeric_expr, text_expr in [
        *((name, name, "NULL") for name in _NUMERIC_COLUMNS),
        *((name, "NULL", name) for name in _TEXT_COLUMNS),
    ]
)

PROVINCE_SPELLINGS = f"""
    SELECT provincia, folded, coalesce(official, '90') AS cod_provincia, official IS NOT NULL AS "matched",
        count(*) AS row_count, {count_if("reported <> coalesce(official, '90')")} AS code_conflicts
    FROM (SELECT provincia, {normalize_text("provincia")} AS folded, {zero_pad_code("pro_codigo", 2)} AS reported FROM company_directory)
    LEFT JOIN (
        SELECT {normalize_text("provincia")} AS folded, min(cod_provincia) AS official FROM province_codes GROUP BY ALL
    ) USING (folded)
    GROUP BY provincia, folded, official
"""

CANTON_GROUPS = f"""
    WITH RECURSIVE spellings AS MATERIALIZED (
        SELECT cod_provincia, {normalize_text("canton")} AS spelling, min(cod_canton) AS cod_canton
        FROM ({LOCATIONS}) WHERE canton IS NOT NULL GROUP BY ALL
    ), reached (cod_provincia, canton_name, spelling) AS (
        SELECT cod_provincia, spelling, spelling FROM spellings
        UNION
        SELECT cod_provincia, canton_name, other.spelling FROM reached JOIN spellings AS other USING (cod_provincia)
        WHERE levenshtein(reached.spelling, other.spelling) = 1
    )
    SELECT cod_provincia, canton_name, min(spelling) AS group_name, count(*) AS group_size,
        min(cod_canton) AS cod_canton
    FROM reached JOIN spellings USING (cod_provincia, spelling) GROUP BY cod_provincia, canton_name
"""
