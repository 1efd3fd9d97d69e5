"""DuckDB SQL for the typed tables and their dimensions."""

from statlake.plans.sql_terms import (
    clean,
    zero_pad_code,
    day,
    first_of_month,
    normalize_text,
    to_integer,
    number,
    title,
    trim_whitespace,
    union,
)


def _extract_field(*paths: str, missing: str = "NULL") -> str:
    candidates = ", ".join(
        f"nullif(json_extract_string(payload, '$.{path}'), '')" for path in paths
    )
    return f"coalesce({candidates}, {missing})"


def _extract_decimal(path: str, precision: int, scale: int) -> str:
    return number(_extract_field(path), f"DECIMAL({precision},{scale})")


def _select_records(indicators: str, columns: str, condition: str = "true") -> str:
    return f"""
        SELECT * FROM (
            SELECT indicador, dato_clave, fecha_extraccion, payload, {columns}
            FROM (SELECT *, TRY_CAST(datos_json AS JSON) AS payload FROM landing_records)
            WHERE list_contains(string_split('{indicators}', ' '), indicador)
        ) WHERE {condition}
    """


def _entries(records_sql: str, path: str, key_alias: str, value_expr: str) -> str:
    entries = f"map_entries(TRY_CAST(payload -> '$.{path}' AS MAP(VARCHAR, VARCHAR)))"
    return f"SELECT *, entry.key AS {key_alias}, {value_expr} FROM (SELECT *, unnest({entries}) AS entry FROM ({records_sql}))"


def _merge_by_key(
    rows: str, key: str, columns: str, set_once: str = "", extra: str = ""
) -> str:
    """Build SQL that deduplicates by key, taking ``set_once`` columns from the first record and the rest from the last."""
    aggregations = [
        f"{'first' if name in set_once.split() else 'last'}({name} ORDER BY indicador, dato_clave) AS {name}"
        for name in f"{columns} fecha_extraccion {extra}".split()
    ]
    return f"SELECT {key}, {', '.join(aggregations)} FROM ({rows}) GROUP BY {key}"


def _location_columns(
    path_prefix: str, province_code: str, canton_code: str = "NULL::VARCHAR"
) -> str:
    canton = _extract_field(f"{path_prefix}canton")
    return f"""
        coalesce({province_code}, '00') AS cod_provincia,
        coalesce({zero_pad_code(canton_code, 4)}, {normalize_text(canton)}, '0000') AS canton_key,
        {_extract_field(f"{path_prefix}provincia")} AS provincia, {canton} AS canton, {zero_pad_code(canton_code, 4)} AS cod_canton
    """


def replace_landing_source(query: str, source_sql: str) -> str:
    """Wrap ``query`` so it reads from ``source_sql`` instead of the landing table."""
    return f"WITH chosen AS ({source_sql}) FROM (WITH landing_records AS (FROM chosen) FROM ({query}))"


_QUOTE = _extract_field("valor", missing="'0'")
_QUOTES = _select_records(
    "PRECIO_PETROLEO_WTI RIESGO_PAIS",
    f"{day(_extract_field('fecha_fiscal'))} AS fecha, {number(_QUOTE, 'DECIMAL(10,4)')} AS price, {to_integer(_QUOTE)} AS risk",
    "fecha IS NOT NULL",
)
OIL_RISK = f"""
    SELECT fecha,
        last(price ORDER BY dato_clave) FILTER (WHERE indicador = 'PRECIO_PETROLEO_WTI') AS precio_wti,
        last(risk ORDER BY dato_clave) FILTER (WHERE indicador = 'RIESGO_PAIS') AS riesgo_pais_pb,
        last(fecha_extraccion ORDER BY indicador, dato_clave) AS fecha_extraccion
    FROM ({_QUOTES}) GROUP BY fecha
"""

OIL_RISK_AFTER_RISK_REFRESH = replace_landing_source(
    OIL_RISK,
    "FROM landing_records WHERE fecha_extraccion < '2026-04-01' OR indicador = 'RIESGO_PAIS'",
)

_SECTORS = ("comercio", "construccion", "manufactura", "servicios")
EXPECTATIONS = _merge_by_key(
    _select_records(
        "BCE_IEE_GLOBAL",
        f"""{day(_extract_field("periodo_fiscal", "fecha_publicacion"))} AS fecha,
            {_extract_decimal("metricas.iee_global", 6, 2)} AS iee_global,
            {", ".join(f"{_extract_decimal(f'metricas.{name}', 6, 2)} AS iee_{name}" for name in _SECTORS)}""",
        "fecha IS NOT NULL",
    ),
    "fecha",
    columns="iee_global iee_comercio iee_construccion iee_manufactura iee_servicios",
)

_FISCAL_YEAR = first_of_month(
    to_integer(_extract_field("anio_fiscal", "anio", missing="'2000'"))
)
GDP_REAL = _merge_by_key(
    _select_records(
        "PIB_REAL_PER_CAPITA",
        f"""{_FISCAL_YEAR} AS fecha,
            {_extract_decimal("pib_real_millones", 14, 4)} AS pib_musd, {_extract_decimal("poblacion_total", 14, 4)} AS poblacion,
            {_extract_decimal("pib_pc_real_usd", 12, 4)} AS pib_percapita,
            {_extract_decimal("tasa_variacion_anual", 8, 4)} AS variacion_pct""",
        "fecha IS NOT NULL",
    ),
    "fecha",
    columns="pib_musd poblacion pib_percapita variacion_pct",
)

GDP_NOMINAL = _merge_by_key(
    _select_records(
        "PIB_NOMINAL_PER_CAPITA",
        f"{_FISCAL_YEAR} AS fecha, {_extract_decimal('pib_pc_nominal_usd', 12, 2)} AS pib_percapita_nominal_usd",
        "fecha IS NOT NULL",
    ),
    "fecha",
    columns="pib_percapita_nominal_usd",
)

_RATES = ("nacional_total", "area_urbana", "area_rural", "sexo_hombre", "sexo_mujer")
_MONTH = first_of_month(
    to_integer(_extract_field("anio_fiscal", missing="'2000'")),
    to_integer(_extract_field("mes_fiscal", missing="'1'")),
)
LABOUR_SURVEY = _merge_by_key(
    _select_records(
        "INEC_ENEMDU_POBLACIONES",
        f"""{_MONTH} AS fecha, {_extract_field("nombre_indicador")} AS nombre_indicador,
            {_extract_field("periodo_original")} AS periodo_original,
            {", ".join(f"{_extract_decimal(f'metricas.{name}', 14, 2)} AS {name}" for name in _RATES)}""",
        "fecha IS NOT NULL AND nombre_indicador IS NOT NULL",
    ),
    "fecha, nombre_indicador",
    columns=f"periodo_original {' '.join(_RATES)}",
    set_once="periodo_original sexo_hombre sexo_mujer",
)

_PROVINCE_CODE = zero_pad_code(_extract_field("codigo_provincia"), 2)
VALUE_ADDED_RECORDS = _select_records(
    "VAB_CANTONAL_CIIU",
    f"{first_of_month(to_integer(_extract_field('anio')))} AS fecha, {_location_columns('', _PROVINCE_CODE, _extract_field('codigo_canton'))}",
    f"fecha IS NOT NULL OR {_extract_field('anio')} IS NULL",
)
VALUE_ADDED = _merge_by_key(
    _entries(
        VALUE_ADDED_RECORDS,
        "sectores",
        "sector",
        f"{number('entry.value', 'DECIMAL(16,4)')} AS vab_miles_usd",
    ),
    "fecha, cod_provincia, canton_key, sector",
    columns="vab_miles_usd",
)

_YEAR_DIGITS = f"coalesce(nullif(regexp_replace({_extract_field('anio')}, '[^0-9]', '', 'g'), ''), '2000')"
EMPLOYMENT_MATRIX = _merge_by_key(
    _select_records(
        "MATRIZ_EMPLEO_VAB MATRIZ_EMPLEO_TOTAL",
        f"""{first_of_month(to_integer(_YEAR_DIGITS))} AS fecha, {_extract_decimal("valor", 16, 2)} AS valor,
            if(indicador = 'MATRIZ_EMPLEO_VAB', 'VAB', 'EMPLEO_TOTAL') AS tipo,
            {", ".join(f"{_extract_field(name)} AS {name}" for name in ("codigo_cie", "seccion", "industria", "unidad"))}""",
        "fecha IS NOT NULL",
    ),
    "fecha, codigo_cie, tipo",
    columns="seccion industria unidad valor",
    set_once="seccion industria unidad",
)

_CENSUS_COLUMNS = f"""
    {_location_columns("", _PROVINCE_CODE)}, {_extract_field("sexo")} AS sexo, {_extract_field("rango_edad")} AS rango_edad, 2022 AS anio_censo
"""
_ACTIVITY_RECORDS = _select_records("CENSO_RAMA_ACTIVIDAD", _CENSUS_COLUMNS)
CENSUS_ACTIVITY = _merge_by_key(
    _entries(
        _ACTIVITY_RECORDS,
        "ramas_actividad",
        "rama_actividad",
        f"{to_integer('entry.value')} AS personas_ocupadas",
    ),
    "cod_provincia, canton_key, sexo, rango_edad, rama_actividad",
    columns="anio_censo personas_ocupadas",
)

_OCCUPATION_RECORDS = _select_records("CENSO_GRUPO_OCUPACION", _CENSUS_COLUMNS)
CENSUS_OCCUPATION = _merge_by_key(
    _entries(
        _OCCUPATION_RECORDS,
        "grupos_ocupacion",
        "grupo_ocupacion",
        f"{to_integer('entry.value')} AS personas",
    ),
    "cod_provincia, canton_key, sexo, rango_edad, grupo_ocupacion",
    columns="anio_censo personas",
)

_BOYS, _GIRLS = (
    f"coalesce({to_integer(_extract_field(f'estudiantes_detallado.bachillerato_3er_ano.{sex}'))}, 0)"
    for sex in "hm"
)
_SCHOOL_TEXT_COLUMNS = ("amie", "zona", "parroquia", "nivel_educacion", "sostenimiento")
_SCHOOL_RECORDS = _select_records(
    "MINEDUC_AMIE_COSTA",
    f"""{_location_columns("institucion.", zero_pad_code(_extract_field("institucion.cod_provincia"), 2), _extract_field("institucion.cod_canton"))},
        {", ".join(f"{_extract_field(f'institucion.{name}')} AS {name}" for name in _SCHOOL_TEXT_COLUMNS)},
        {_extract_field("institucion.nombre")} AS nombre_institucion, {_extract_field("periodo_lectivo")} AS periodo_lectivo,
        {to_integer(_extract_field("anio_base"))} AS anio_base,
        {to_integer(_extract_field("estudiantes_resumen.total_estudiantes"))} AS total_estudiantes,
        nullif(greatest({_BOYS} + {_GIRLS}, 0), 0) AS bach3_total,
        nullif(greatest({_GIRLS}, 0), 0) AS bach3_femenino, nullif(greatest({_BOYS}, 0), 0) AS bach3_masculino""",
    "amie IS NOT NULL",
)
_SCHOOL_DETAILS = "cod_provincia canton_key anio_base nombre_institucion zona parroquia nivel_educacion sostenimiento"
SCHOOLS = _merge_by_key(
    _SCHOOL_RECORDS,
    "amie, periodo_lectivo",
    columns=f"{_SCHOOL_DETAILS} total_estudiantes bach3_total bach3_femenino bach3_masculino",
    set_once=_SCHOOL_DETAILS,
)

_CODE_BY_NAME = f"""(
    SELECT coalesce(min(official.cod_provincia), '90') FROM province_codes AS official
    WHERE {normalize_text("official.provincia")} = {normalize_text(_extract_field("ubicacion.provincia"))}
)"""
_BALANCE_YEAR = f"regexp_extract({trim_whitespace(_extract_field('financiero_ciiu.ultimo_balance_anio'))}, '^[0-9]+$')"
_COMPANY_TEXT_COLUMNS = ("ruc", "situacion_legal", "tipo_compania")
_COMPANY_RECORDS = _select_records(
    "SUPERCIAS_DIRECTORIO",
    f"""{_location_columns("ubicacion.", _CODE_BY_NAME)}, {_extract_field("periodo_reporte")} AS periodo_reporte,
        {to_integer(_extract_field("empresa_metadata.expediente", missing="'0'"), "BIGINT")} AS expediente,
        {", ".join(f"{_extract_field(f'empresa_metadata.{name}')} AS {name}" for name in _COMPANY_TEXT_COLUMNS)},
        {title(_extract_field("empresa_metadata.nombre"))} AS nombre,
        {_extract_field("financiero_ciiu.ciiu_nivel1")} AS ciiu_nivel1,
        {_extract_field("financiero_ciiu.ciiu_nivel6")} AS ciiu_nivel6,
        {_extract_decimal("financiero_ciiu.capital_suscrito", 16, 2)} AS capital_suscrito,
        nullif(TRY_CAST({_BALANCE_YEAR} AS INTEGER), 0) AS ultimo_balance_anio""",
    "expediente IS NOT NULL",
)
_FINANCIAL_COLUMNS = "ciiu_nivel1 ciiu_nivel6 capital_suscrito ultimo_balance_anio"
_COMPANY_MERGE_OPTIONS = {
    "key": "expediente, periodo_reporte",
    "columns": f"cod_provincia canton_key ruc nombre situacion_legal tipo_compania {_FINANCIAL_COLUMNS}",
    "set_once": f"ruc nombre tipo_compania {_FINANCIAL_COLUMNS}",
}
COMPANIES = _merge_by_key(_COMPANY_RECORDS, **_COMPANY_MERGE_OPTIONS)

COMPANIES_AFTER_BATCH = _merge_by_key(
    f"""
    SELECT * REPLACE (if(in_batch, 'second ', 'first ') || dato_clave AS dato_clave),
        CASE WHEN bool_and(in_batch) OVER company THEN 'inserted'
             WHEN bool_or(in_batch) OVER company THEN 'updated' ELSE 'kept' END AS action
    FROM (SELECT *, fecha_extraccion >= '2026-05-04' AS in_batch FROM ({_COMPANY_RECORDS}))
    WINDOW company AS (PARTITION BY expediente, periodo_reporte)
    """,
    extra="action",
    **_COMPANY_MERGE_OPTIONS,
)

_REMITTANCE_RECORDS = _select_records(
    "REMESAS_CANTONALES",
    f"{day(_extract_field('periodo'))} AS fecha, {zero_pad_code(_extract_field('codigo_canton'), 4)} AS cod_canton",
    "fecha IS NOT NULL AND cod_canton IS NOT NULL",
)
REMITTANCES = _merge_by_key(
    _entries(
        _REMITTANCE_RECORDS,
        "canales",
        "canal",
        f"{number('entry.value', 'DECIMAL(16,2)')} AS monto_usd",
    ),
    "fecha, cod_canton, canal",
    columns="monto_usd",
)

_DATE_SOURCES = (
    OIL_RISK,
    EXPECTATIONS,
    GDP_REAL,
    GDP_NOMINAL,
    LABOUR_SURVEY,
    VALUE_ADDED_RECORDS,
    EMPLOYMENT_MATRIX,
)
_DISTINCT_DATES = f"SELECT DISTINCT fecha FROM ({union(f'SELECT fecha FROM ({query})' for query in _DATE_SOURCES)}) WHERE fecha NOTNULL"


def select_locations(*source_queries: str) -> str:
    """Build SQL for the distinct locations in the source queries. Earlier sources take precedence."""
    candidates_sql = union(
        f"SELECT {priority} AS turn, dato_clave, cod_provincia, canton_key, provincia, canton, cod_canton FROM ({query})"
        for priority, query in enumerate(source_queries)
    )
    return f"""
        SELECT cod_provincia, canton_key, coalesce({title(clean("provincia"))}, 'Sin Dato') AS provincia,
            {title(clean("canton"))} AS canton, cod_canton
        FROM ({candidates_sql})
        QUALIFY row_number() OVER (PARTITION BY cod_provincia, canton_key ORDER BY turn, dato_clave) = 1
    """


LOCATIONS = select_locations(
    VALUE_ADDED_RECORDS,
    _OCCUPATION_RECORDS,
    _ACTIVITY_RECORDS,
    _SCHOOL_RECORDS,
    _COMPANY_RECORDS,
)

_TABLES = {
    "dim_tiempo": f"SELECT NULL::TIMESTAMP AS fecha_extraccion FROM ({_DISTINCT_DATES})",
    "dim_geografia": f"SELECT NULL::TIMESTAMP AS fecha_extraccion FROM ({LOCATIONS})",
    "petroleo_riesgo": OIL_RISK,
    "iee": EXPECTATIONS,
    "pib_real": GDP_REAL,
    "pib_nominal": GDP_NOMINAL,
    "enemdu": LABOUR_SURVEY,
    "vab_cantonal": VALUE_ADDED,
    "matriz_empleo": EMPLOYMENT_MATRIX,
    "censo_actividad": CENSUS_ACTIVITY,
    "censo_ocupacion": CENSUS_OCCUPATION,
    "mineduc_amie": SCHOOLS,
    "supercias_directorio": COMPANIES,
}
TABLE_COUNTS = union(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, max(fecha_extraccion) AS ultima_extraccion FROM ({query})"
    for name, query in _TABLES.items()
)

TABLE_COUNTS_OF_COMPLETE_RECORDS = replace_landing_source(
    TABLE_COUNTS, "FROM landing_records WHERE estado = 'COMPLETO'"
)
