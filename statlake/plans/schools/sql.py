"""DuckDB SQL implementations of the school star schema and school reports."""

from statlake.plans.edition import FEATURED_PROVINCE, FIRST_SCHOOL_YEAR, SCHOOL_YEAR
from statlake.plans.schools.star import COUNTS, LOCATION
from statlake.plans.silver.sql import DIRECTORY, SCHOOL_REGISTRY
from statlake.plans.sql_terms import (
    WHITESPACE_PATTERN,
    count_if,
    to_integer,
    ratio,
    total,
    trim_whitespace,
)

YEAR_OF_PERIOD = trim_whitespace(
    f"regexp_replace(periodo, '{WHITESPACE_PATTERN}+Inicio$', '')"
)
_LOCATION_COLUMN_LIST = ", ".join(LOCATION)
_PUPILS = total("fact.total_estudiantes")
_TEACHERS = total("fact.total_docentes")
_GIRLS = total("fact.estudiantes_f")
_BOYS = total("fact.estudiantes_m")
_PUPILS_PER_TEACHER = ratio(_PUPILS, _TEACHERS, 22, 1)
_REGULAR_YEAR = "regexp_full_match(anio_lectivo, '[0-9]{4}-[0-9]{4}')"

_PARSED_ROWS = f"""
    SELECT *, (total_estudiantes <> estudiantes_f::BIGINT + estudiantes_m)::SMALLINT AS inconsistente_genero,
        cod_amie || anio_lectivo IS NOT NULL AS has_key,
        has_key AND row_id = min(row_id) OVER (PARTITION BY cod_amie, anio_lectivo) AS is_kept
    FROM (
        SELECT row_id, codigo_institucion AS cod_amie, {YEAR_OF_PERIOD} AS anio_lectivo, {_LOCATION_COLUMN_LIST},
            nombre_institucion, tipo_educacion, sostenimiento, modallidad AS modalidad, jornada, area,
            nivel_educativo AS nivel_educacion,
            {", ".join(f"coalesce({to_integer(f'sheet.{source}')}, 0) AS {name}" for name, source in COUNTS.items())},
            6 - list_count([{", ".join(to_integer(f"sheet.{source}") for source in COUNTS.values())}]) AS zeroed
        FROM school_history AS sheet
    )
"""
_VALID_ROWS = f"FROM ({_PARSED_ROWS}) WHERE is_kept"
_ROWS_WITH_LOCATION_ID = f"""
    SELECT *, dense_rank() OVER (ORDER BY first_row) AS id_ubicacion
    FROM (SELECT *, min(row_id) OVER (PARTITION BY {_LOCATION_COLUMN_LIST}) AS first_row {_VALID_ROWS})
"""

ENROLMENT = f"""
    SELECT cod_amie, anio_lectivo, {", ".join(COUNTS)},
        {ratio("total_estudiantes", "total_docentes", 12, 2)} AS ratio_est_docente, inconsistente_genero
    {_VALID_ROWS}
"""

LOCATIONS = f"SELECT DISTINCT id_ubicacion, {_LOCATION_COLUMN_LIST} FROM ({_ROWS_WITH_LOCATION_ID})"

INSTITUTIONS = f"""
    SELECT cod_amie, nombre_institucion, tipo_educacion, sostenimiento, modalidad, jornada, area, nivel_educacion,
        id_ubicacion
    FROM ({_ROWS_WITH_LOCATION_ID}) QUALIFY anio_lectivo = max(anio_lectivo) OVER (PARTITION BY cod_amie)
"""

LOCATION_REGISTER = f"""
    SELECT row_number() OVER (ORDER BY arrival) AS id_ubicacion, {_LOCATION_COLUMN_LIST}, arrival[1]::INTEGER AS first_load
    FROM (SELECT {_LOCATION_COLUMN_LIST}, min([if(anio_lectivo < '2016-2017', 1, 2), row_id]) AS arrival {_VALID_ROWS} GROUP BY ALL)
"""

CLEANING_REPORT = f"""
    SELECT *, {ratio("inconsistent", "rows_kept", 4, 1, 100)} AS inconsistent_pct FROM (
        SELECT anio_lectivo, count(*) AS rows_read, {count_if("NOT has_key")} AS rows_without_key,
            {count_if("has_key AND NOT is_kept")} AS duplicates, {count_if("is_kept")} AS rows_kept,
            {total("zeroed")} AS zeroed_cells, {count_if("is_kept AND inconsistente_genero = 1")} AS inconsistent
        FROM ({_PARSED_ROWS}) GROUP BY anio_lectivo
    )
"""

_STAR_JOIN = f"({ENROLMENT}) AS fact JOIN ({INSTITUTIONS}) USING (cod_amie) JOIN ({LOCATIONS}) USING (id_ubicacion)"

NATIONAL_KPI = f"""
    SELECT {_PUPILS} AS matricula_nacional, {_TEACHERS} AS docentes_nacional,
        count(DISTINCT cod_amie) AS instituciones_activas, {_PUPILS_PER_TEACHER} AS ratio_nacional
    FROM ({ENROLMENT}) AS fact WHERE anio_lectivo = '{SCHOOL_YEAR}'
"""

NATIONAL_HISTORY = f"""
    SELECT anio_lectivo, count(DISTINCT cod_amie) AS instituciones_nacional, {_PUPILS} AS matricula_nacional,
        {_PUPILS_PER_TEACHER} AS ratio_nacional
    FROM ({ENROLMENT}) AS fact GROUP BY anio_lectivo
"""

TEACHER_LOAD = f"""
    SELECT provincia, {_PUPILS_PER_TEACHER} AS ratio_est_docente, {_PUPILS} AS total_estudiantes, {_TEACHERS} AS total_docentes,
        count(DISTINCT cod_amie) AS num_instituciones
    FROM {_STAR_JOIN} WHERE anio_lectivo = '{SCHOOL_YEAR}' GROUP BY provincia
"""

GENDER_GAP = f"""
    SELECT nivel_educacion, {_GIRLS} AS mujeres, {_BOYS} AS hombres, {_PUPILS} AS total,
        {ratio(_GIRLS, _PUPILS, 22, 1, 100)} AS pct_mujeres, {ratio(_BOYS, _PUPILS, 22, 1, 100)} AS pct_hombres
    FROM {_STAR_JOIN} WHERE anio_lectivo = '{SCHOOL_YEAR}' AND inconsistente_genero = 0 GROUP BY nivel_educacion
"""

PROVINCE_HISTORY = f"""
    SELECT anio_lectivo, count(DISTINCT cod_amie) AS instituciones_activas, {_PUPILS} AS total_estudiantes,
        {_GIRLS} AS estudiantes_f, {_BOYS} AS estudiantes_m, {ratio(_GIRLS, _PUPILS, 22, 1, 100)} AS pct_mujeres,
        {_TEACHERS} AS total_docentes, {_PUPILS_PER_TEACHER} AS ratio_est_docente
    FROM {_STAR_JOIN} WHERE provincia = '{FEATURED_PROVINCE}' AND anio_lectivo >= '{FIRST_SCHOOL_YEAR}' GROUP BY anio_lectivo
"""

BY_FUNDING = f"""
    SELECT *, {ratio("total_estudiantes", "sum(total_estudiantes) OVER of_year", 22, 1, 100)} AS pct_matricula FROM (
        SELECT anio_lectivo, sostenimiento, count(DISTINCT cod_amie) AS instituciones, {_PUPILS} AS total_estudiantes,
            {_TEACHERS} AS total_docentes, {_PUPILS_PER_TEACHER} AS ratio_est_docente
        FROM {_STAR_JOIN} GROUP BY anio_lectivo, sostenimiento
    ) WINDOW of_year AS (PARTITION BY anio_lectivo)
"""

OPENINGS_AND_CLOSURES = f"""
    SELECT provincia, anio_lectivo, count(*) AS active, {count_if("opens")} AS opened, {count_if("closes")} AS closed,
        {total("if(closes, total_estudiantes, 0)")} AS pupils_in_closed
    FROM (
        SELECT *, anio_lectivo = min(anio_lectivo) OVER school AND anio_lectivo > min(anio_lectivo) OVER () AS opens,
            anio_lectivo = max(anio_lectivo) OVER school AND anio_lectivo < max(anio_lectivo) OVER () AS closes
        FROM {_STAR_JOIN} WHERE {_REGULAR_YEAR} WINDOW school AS (PARTITION BY cod_amie)
    ) GROUP BY provincia, anio_lectivo
"""

TREND_FORECAST = f"""
    WITH points AS (
        SELECT cod_amie, TRY_CAST(anio_lectivo[:4] AS BIGINT) AS x, total_estudiantes AS y
        FROM ({ENROLMENT}) WHERE {_REGULAR_YEAR} AND total_estudiantes > 0
    ), centred AS (
        SELECT *, x * count(*) OVER school - sum(x) OVER school AS offset_times_n
        FROM points WINDOW school AS (PARTITION BY cod_amie)
    ), fits AS (
        SELECT cod_amie, count(*) AS n, max(x) + 1 AS next_year, max(offset_times_n) + n AS next_offset,
            sum(y) AS pupils, n * sum(offset_times_n * y) AS rise, sum(offset_times_n * offset_times_n) AS run
        FROM centred GROUP BY cod_amie HAVING count(DISTINCT x) >= 3
    )
    SELECT cod_amie, n AS observations, {ratio("rise", "run", 20, 4)} AS slope, next_year::INTEGER AS forecast_year,
        {ratio("greatest(pupils * run + rise * next_offset, 0)", "n * run", 20, 4)} AS forecast
    FROM fits
"""

LEVEL_COUNTS = f"""
    SELECT nivel_educacion, count(*) AS row_count FROM ({SCHOOL_REGISTRY}) WHERE nivel_educacion NOTNULL GROUP BY ALL
"""

TOP_PROVINCES = f"""
    SELECT row_number() OVER (ORDER BY bach3_total DESC, provincia)::INTEGER AS "position", * FROM (
        SELECT provincia, coalesce({total("bach3_total")}, 0) AS bach3_total
        FROM ({SCHOOL_REGISTRY}) WHERE provincia IS NOT NULL GROUP BY provincia
    ) QUALIFY "position" <= 5
"""


def _deduplicate_schools(condition: str) -> str:
    return f"FROM ({SCHOOL_REGISTRY}) WHERE {condition} QUALIFY row_id = min(row_id) OVER (PARTITION BY amie)"


FINAL_YEAR_OUTCOMES = f"""
    WITH schools AS ({_deduplicate_schools("amie IS NOT NULL")}),
    reports (cod_provincia, sexo, pupils, passed, failed, gone) AS (
        SELECT cod_provincia, 'F', bach3_femenino, COLUMNS('bach3_fem_.*') FROM schools
        UNION ALL
        SELECT cod_provincia, 'M', bach3_masculino, COLUMNS('bach3_masc_.*') FROM schools
    )
    SELECT cod_provincia, sexo, count(*) AS instituciones, {total("pupils")} AS matriculados,
        {total("passed")} AS promovidos, {total("failed")} AS no_promovidos, {total("gone")} AS abandono,
        {ratio("sum(passed)", "sum(pupils)", 22, 1, 100)} AS pct_promovidos,
        {ratio("sum(gone)", "sum(pupils)", 22, 1, 100)} AS pct_abandono
    FROM reports WHERE pupils > 0 AND list_count([passed, failed, gone]) = 3 GROUP BY cod_provincia, sexo
"""

GRADUATES_PER_COMPANY = f"""
    WITH members AS (
        SELECT cod_provincia, amie, bach3_total {_deduplicate_schools("amie || cod_provincia IS NOT NULL")}
        UNION ALL BY NAME
        SELECT pro_codigo AS cod_provincia, expediente FROM ({DIRECTORY}) WHERE pro_codigo IS NOT NULL
    ), provinces AS (
        SELECT cod_provincia, count(amie) AS num_instituciones,
            coalesce({total("bach3_total")}, 0) AS total_bachilleres_3ro, count(DISTINCT expediente) AS total_empresas,
            {ratio("total_bachilleres_3ro", "total_empresas", 22, 2)} AS ratio_bachilleres_por_empresa
        FROM members GROUP BY cod_provincia
    )
    SELECT *, if(total_empresas > 0, rank() OVER by_ratio, NULL)::INTEGER AS demand_rank
    FROM provinces WINDOW by_ratio AS (ORDER BY ratio_bachilleres_por_empresa DESC NULLS LAST)
"""
