"""DuckDB reference queries for the silver tables."""

from statlake.functions.dates import MONTHS
from statlake.plans.edition import AS_OF
from statlake.plans.silver.education import COUNT_HEADERS, HEADERS
from statlake.plans.sql_terms import (
    clean,
    zero_pad_code,
    day,
    fields,
    count_if,
    to_integer,
    number,
    title,
    trim_whitespace,
    union,
)


def _parse_numeric_cells(start: int, *column_names: str) -> str:
    return ", ".join(
        f"{number(f'celdas[{position}]')} AS {name}"
        for position, name in enumerate(column_names, start)
    )


OBSERVATIONS = f"""
    SELECT row_id, entrega, archivo, fila, {day("parts[1]")} AS fecha, {number("replace(parts[2], ',', '.')")} AS valor
    FROM (SELECT *, {fields("linea")} AS parts FROM series_lines)
    WHERE fila > 1 AND fecha IS NOT NULL AND valor IS NOT NULL
"""

GDP_REAL = rf"""
    SELECT row_id, entrega, TRY_CAST(left(celdas[1], 4) AS INTEGER) AS anio,
        {_parse_numeric_cells(2, "pib_musd", "poblacion", "pib_percapita", "variacion_pct")}
    FROM sheet_rows WHERE hoja = 'pib_real' AND fila > 10 AND regexp_full_match(celdas[1], '\d{{4}}( *\(p\))?')
"""

GDP_NOMINAL = f"""
    SELECT row_id, entrega, fecha, year(fecha)::INTEGER AS anio, valor AS pib_percapita_nominal_usd
    FROM ({OBSERVATIONS}) WHERE archivo = 'pib_nominal'
"""

VALUE_ADDED = rf"""
    WITH sheet AS (FROM sheet_rows WHERE hoja = 'vab'), cells AS (
        SELECT entrega, line.celdas, unnest(line.celdas[3:]) AS cell, unnest(head.celdas[3:]) AS heading
        FROM sheet AS line JOIN sheet AS head USING (entrega)
        WHERE head.fila = 9 AND line.fila > 9 AND regexp_full_match(line.celdas[1], '\d+')
    )
    SELECT entrega, TRY_CAST(regexp_extract(heading, '\d{{4}}') AS INTEGER) AS anio,
        {zero_pad_code("celdas[1]", 2)} AS cod_provincia, {title(clean("celdas[2]"))} AS provincia,
        {number("cell")} AS vab_miles_usd
    FROM cells WHERE anio IS NOT NULL AND vab_miles_usd IS NOT NULL
"""

OIL_RISK = f"""
    WITH quotes AS (FROM ({OBSERVATIONS}) WHERE fecha <= DATE '{AS_OF}')
    SELECT entrega, fecha, oil.valor AS precio_petroleo_wti, crude.valor AS precio_crudo,
        if(risk.valor < 0, NULL, risk.valor) AS riesgo_pais_pb
    FROM (FROM quotes WHERE archivo = 'wti') AS oil
    FULL JOIN (FROM quotes WHERE archivo = 'crudo') AS crude USING (entrega, fecha)
    FULL JOIN (FROM quotes WHERE archivo = 'riesgo') AS risk USING (entrega, fecha)
"""

_INDEX_COLUMNS = (
    "iee_global",
    "iee_comercio",
    "iee_construccion",
    "iee_manufactura",
    "iee_servicios",
)
EXPECTATIONS = f"""
    SELECT entrega, fecha, {", ".join(f"if({name} BETWEEN 0 AND 200, {name}, NULL) AS {name}" for name in _INDEX_COLUMNS)}
    FROM (SELECT *, {day("celdas[1]")} AS fecha, {_parse_numeric_cells(2, *_INDEX_COLUMNS)} FROM sheet_rows)
    WHERE hoja = 'iee' AND fila > 8 AND fecha IS NOT NULL
    QUALIFY fila = min(fila) OVER (PARTITION BY entrega, fecha)
"""

_POPULATION_GROUPS = ("nacional", "urbana", "rural", "hombre", "mujer")
_LABOUR_ROWS = rf"""
    SELECT *, make_date(short_year + if(short_year <= 30, 2000, 1900), month_number, 1) AS fecha FROM (
        SELECT row_id, entrega, celdas, {clean("celdas[3]")} AS indicador, {_parse_numeric_cells(4, *_POPULATION_GROUPS)},
            lower({trim_whitespace("celdas[2]")}) AS period_text,
            TRY_CAST(regexp_extract(period_text, '-(\d\d)$', 1) AS INTEGER) AS short_year,
            list_position({list(MONTHS)}, period_text[:3]) AS month_number
        FROM sheet_rows WHERE hoja = 'enemdu' AND fila > 2 AND indicador IS NOT NULL
    )
"""

LABOUR_SURVEY = f"""
    SELECT row_id, entrega, fecha, year(fecha)::INTEGER AS anio, celdas[1] AS encuesta, celdas[2] AS periodo, indicador,
        nacional AS total_nacional, urbana AS total_urbana, rural AS total_rural
    FROM ({_LABOUR_ROWS})
"""

LABOUR_SURVEY_LONG = f"""
    SELECT row_id, entrega, fecha, indicador, grupo, valor
    FROM ({_LABOUR_ROWS}) UNPIVOT (valor FOR grupo IN ({", ".join(_POPULATION_GROUPS)}))
"""

CENSUS = f"""
    SELECT *, 2022 AS anio_censo FROM (
        SELECT {title(clean("provincia"))} AS provincia, {title(clean("canton"))} AS canton,
            {title(clean("rama_actividad"))} AS ciiu, if({clean("sexo")} IS NULL, NULL, sexo) AS sexo,
            {number("total_personas")} AS personas
        FROM census_counts
    ) WHERE coalesce(provincia, canton, ciiu, sexo, personas::VARCHAR) IS NOT NULL
"""

_AMOUNT_COLUMNS = (
    "ingresos_ventas",
    "activos",
    "patrimonio",
    "utilidad_an_imp",
    "n_empleados",
)
FILINGS = f"""
    SELECT * REPLACE (
        {to_integer("expediente", "BIGINT")} AS expediente, {to_integer("anio")} AS anio,
        upper({clean("ciiu_n1")}) AS ciiu_n1, upper({clean("ciiu_n6")}) AS ciiu_n6,
        {", ".join(f"{number(name)} AS {name}" for name in _AMOUNT_COLUMNS)}
    )
    FROM (FROM company_ranking WHERE coalesce({clean("ingresos_ventas")}, {clean("activos")}) IS NOT NULL)
"""

_VALIDATED_DIRECTORY = f"""
    SELECT *, CASE
        WHEN {clean("ruc")} IS NULL THEN 'ruc_blank'
        WHEN regexp_matches({clean("ruc")}, '[^0-9]') THEN 'ruc_not_digits'
        WHEN length({clean("ruc")}) <> 13 THEN 'ruc_length'
        WHEN {to_integer("expediente", "BIGINT")} IS NULL THEN 'expediente'
    END AS reason
    FROM company_directory
"""

DIRECTORY = f"""
    SELECT {to_integer("expediente", "BIGINT")} AS expediente, {trim_whitespace("ruc")} AS ruc, {title(clean("nombre"))} AS nombre,
        {clean("tipo")} AS tipo, {zero_pad_code("pro_codigo", 2)} AS pro_codigo, {title(clean("provincia"))} AS provincia
    FROM ({_VALIDATED_DIRECTORY}) WHERE reason IS NULL
"""

DIRECTORY_REJECTS = f"SELECT * FROM ({_VALIDATED_DIRECTORY}) WHERE reason IS NOT NULL"

_REGISTRY_LINES = f"""
    SELECT *, fila > 11 AND linea <> '' AS is_data,
        coalesce(any_value(parts) FILTER (WHERE fila = 11 AND linea <> '') OVER (PARTITION BY lote), []) AS headings
    FROM (SELECT *, {fields("linea")} AS parts FROM registry_lines)
"""
_EXPECTED_FIELDS = ", ".join(
    f"nullif(nullif(parts[list_position(headings, '{header}')], ''), '-') AS {name}"
    for name, header in HEADERS.items()
)

SCHOOL_REGISTRY = f"""
    SELECT *, list_sum([bach3_femenino, bach3_masculino])::BIGINT AS bach3_total FROM (
        SELECT * REPLACE (
            {", ".join(f"{title(clean(name))} AS {name}" for name in ("provincia", "canton", "parroquia"))},
            {zero_pad_code("cod_provincia", 2)} AS cod_provincia, {zero_pad_code("cod_canton", 4)} AS cod_canton,
            {", ".join(f"{to_integer(name)} AS {name}" for name in COUNT_HEADERS)}
        )
        FROM (SELECT row_id, lote, {_EXPECTED_FIELDS} FROM ({_REGISTRY_LINES}) WHERE is_data)
    )
"""

_MISSING_COLUMNS = ", ".join(
    f"if(list_contains(headings, '{header}'), [], ['{name}'])"
    for name, header in HEADERS.items()
)
REGISTRY_SCHEMA_CHECK = f"""
    SELECT lote, len(headings)::INTEGER AS header_fields, len(absent)::INTEGER AS missing_count,
        coalesce(array_to_string(absent, ','), '') AS missing_columns, {count_if("is_data")} AS data_lines,
        {count_if("is_data AND len(parts) <> len(headings)")} AS ragged_lines
    FROM (SELECT *, list_sort(flatten([{_MISSING_COLUMNS}])) AS absent FROM ({_REGISTRY_LINES}))
    GROUP BY lote, headings, absent
"""

_TABLES = {
    "central_bank": {
        "gdp_real": GDP_REAL,
        "gdp_nominal": GDP_NOMINAL,
        "value_added": VALUE_ADDED,
        "oil_risk": OIL_RISK,
        "expectations": EXPECTATIONS,
    },
    "statistics_office": {"labour_survey": LABOUR_SURVEY, "census": CENSUS},
    "company_registry": {"company_ranking": FILINGS, "company_directory": DIRECTORY},
    "education": {"school_registry": SCHOOL_REGISTRY},
}
TABLE_SHAPES = union(f"""
    SELECT 'silver_{name}' AS table_name, '{group}' AS source_group, count(*) AS row_count,
        coalesce(sum(len(list_filter([*COLUMNS(*)], lambda is_null: is_null))), 0)::BIGINT AS null_cells
    FROM (SELECT COLUMNS(*) IS NULL FROM ({query}))
    """ for group, tables in _TABLES.items() for name, query in tables.items())

_DEDUPLICATED_OBSERVATIONS = f"SELECT entrega, archivo, fecha, arg_max(valor, fila) AS valor FROM ({OBSERVATIONS}) GROUP BY ALL"

CALENDAR_AVERAGE = f"""
    SELECT *, (count(*) OVER thirty)::INTEGER AS days_with_value, avg(valor) OVER thirty AS mean_30d
    FROM ({_DEDUPLICATED_OBSERVATIONS})
    WINDOW thirty AS (PARTITION BY entrega, archivo ORDER BY fecha RANGE INTERVAL 29 DAYS PRECEDING)
"""

REVISIONS = f"""
    SELECT archivo, fecha, count(*) AS deliveries, arg_min(valor, entrega) AS first_valor,
        arg_max(valor, entrega) AS last_valor, max(entrega) AS last_entrega, {count_if("step <> 0")} AS revisions,
        coalesce(max(abs(step)), 0) AS max_revision
    FROM (SELECT *, valor - lag(valor) OVER (PARTITION BY archivo, fecha ORDER BY entrega) AS step FROM ({_DEDUPLICATED_OBSERVATIONS}))
    GROUP BY archivo, fecha
"""
