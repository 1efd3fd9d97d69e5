"""DuckDB SQL for the dashboard views."""

from collections.abc import Sequence
from operator import eq

from statlake.functions.measures import Threshold
from statlake.plans.edition import AS_OF
from statlake.plans.expansion import sql as typed
from statlake.plans.gold.national import (
    CONTRACTION,
    CYCLE_CLASSES,
    DEEP_PESSIMISM,
    NO_SENTIMENT,
    SENTIMENT_CLASSES,
)
from statlake.plans.gold.provincial import CONCENTRATION_LEVELS, LOWEST_CONCENTRATION
from statlake.plans.sql_terms import count_if, ratio, total, union

_INDEX_COLUMNS = (
    "iee_global",
    "iee_comercio",
    "iee_manufactura",
    "iee_construccion",
    "iee_servicios",
)


def _bucketize(value: str, thresholds: Sequence[Threshold], default_label: str) -> str:
    when_clauses = (
        f"WHEN {value} {'=' if op is eq else '>'} {bound} THEN '{label}'"
        for op, bound, label in thresholds
    )
    return f"CASE {' '.join(when_clauses)} WHEN {value} IS NOT NULL THEN '{default_label}' END"


def _province_names(locations_sql: str) -> str:
    return f"""
        SELECT cod_provincia, last(provincia ORDER BY places, provincia) AS provincia
        FROM (SELECT cod_provincia, provincia, count(*) AS places FROM ({locations_sql}) GROUP BY ALL) GROUP BY ALL
    """


LAST_EXTRACTION = f"""
    SELECT indicador, max(fecha_extraccion) AS ultima_extraccion, count(*) AS total_registros,
        {count_if("estado = 'COMPLETO'")} AS registros_ok, {count_if("estado = 'INCOMPLETO'")} AS registros_error
    FROM landing_records GROUP BY indicador
"""

GDP_TREND = f"""
    WITH gdp AS ({typed.GDP_REAL}), nominal AS ({typed.GDP_NOMINAL})
    SELECT year(fecha)::INTEGER AS anio, fecha, pib_musd, pib_percapita, variacion_pct, pib_percapita_nominal_usd,
        {_bucketize("variacion_pct", CYCLE_CLASSES, CONTRACTION)} AS clasificacion_ciclo,
        pib_percapita_nominal_usd - lag(pib_percapita_nominal_usd) OVER (ORDER BY fecha) AS var_percapita_usd,
        year(max(fecha) OVER ())::INTEGER AS ultimo_anio,
        (SELECT max(fecha_extraccion) FROM gdp) AS ultima_extraccion_pib,
        (SELECT max(fecha_extraccion) FROM nominal) AS ultima_extraccion_nominal
    FROM gdp LEFT JOIN nominal USING (fecha)
    WHERE year(fecha) >= {AS_OF.year - 20}
"""

OIL_MOVING_AVERAGE = f"""
    WITH quotes AS (SELECT *, max(fecha_extraccion) OVER () AS ultima_extraccion FROM ({typed.OIL_RISK})), recent AS (
        SELECT *, lag(precio_wti) OVER (ORDER BY fecha) AS previous FROM quotes
        WHERE fecha >= DATE '{AS_OF}' - 365 AND coalesce(precio_wti, riesgo_pais_pb) IS NOT NULL
    )
    SELECT fecha, year(fecha)::INTEGER AS anio, month(fecha)::INTEGER AS mes, precio_wti, riesgo_pais_pb,
        avg(precio_wti) OVER thirty AS wti_promedio_30d, avg(riesgo_pais_pb) OVER thirty AS riesgo_promedio_30d,
        {ratio("precio_wti - previous", "previous", 18, 2, 100)} AS var_wti_pct_diario, ultima_extraccion
    FROM recent WINDOW thirty AS (ORDER BY fecha ROWS 29 PRECEDING)
"""

EMPLOYMENT_TREND = f"""
    SELECT fecha, year(fecha)::INTEGER AS anio, month(fecha)::INTEGER AS mes, quarter(fecha)::INTEGER AS trimestre,
        periodo_original, * EXCLUDE (fecha, periodo_original, fecha_extraccion),
        printf('%d-T%d', year(fecha), quarter(fecha)) AS periodo_label,
        rank() OVER (PARTITION BY nombre_indicador ORDER BY fecha DESC) = 1 AS es_ultimo_dato,
        max(fecha_extraccion) OVER () AS ultima_extraccion
    FROM ({typed.LABOUR_SURVEY})
"""

EXPECTATIONS_VS_GDP = f"""
    WITH gdp AS (SELECT year(fecha)::INTEGER AS anio, * FROM ({typed.GDP_REAL})), months AS ({typed.EXPECTATIONS}),
    means AS (
        SELECT year(fecha)::INTEGER AS anio,
            {", ".join(f"{ratio(f'sum({name})', f'count({name})', 6, 2)} AS {name}_promedio" for name in _INDEX_COLUMNS)},
            count(*) AS meses_con_dato
        FROM months GROUP BY 1
    )
    SELECT anio, pib_musd, variacion_pct AS variacion_pib_pct, pib_percapita, means.* EXCLUDE (anio),
        lag(iee_global_promedio) OVER (ORDER BY anio) AS iee_anio_anterior,
        coalesce({_bucketize("iee_global_promedio", SENTIMENT_CLASSES, DEEP_PESSIMISM)}, '{NO_SENTIMENT}')
            AS sentimiento_empresarial,
        (SELECT max(fecha_extraccion) FROM months) AS ultima_extraccion_iee,
        max(fecha_extraccion) OVER () AS ultima_extraccion_pib
    FROM gdp LEFT JOIN means USING (anio)
"""

_HEADLINE_SERIES = union(
    f"SELECT '{name}' AS serie, fecha, {name}::DECIMAL(18,4) AS valor FROM ({query})"
    for name, query in {
        "pib_percapita": typed.GDP_REAL,
        "variacion_pct": typed.GDP_REAL,
        "pib_percapita_nominal_usd": typed.GDP_NOMINAL,
        "precio_wti": typed.OIL_RISK,
        "riesgo_pais_pb": typed.OIL_RISK,
        "iee_global": typed.EXPECTATIONS,
    }.items()
)
KPI_CARDS = f"""
    SELECT *, lag(fecha) OVER series AS fecha_anterior, lag(valor) OVER series AS valor_anterior,
        (valor - lag(valor) OVER series)::DECIMAL(18,4) AS cambio
    FROM ({_HEADLINE_SERIES}) WHERE valor IS NOT NULL AND fecha <= DATE '{AS_OF}'
    WINDOW series AS (PARTITION BY serie ORDER BY fecha)
    QUALIFY fecha = max(fecha) OVER (PARTITION BY serie)
"""

GRADUATES_VS_COMPANIES = f"""
    WITH schools AS ({typed.SCHOOLS}), companies AS ({typed.COMPANIES}), provinces AS (
        SELECT cod_provincia,
            coalesce({total("bach3_total")}, 0) AS total_bachilleres_3ro,
            coalesce({total("total_estudiantes")}, 0) AS total_estudiantes,
            count(DISTINCT amie) AS num_instituciones, count(DISTINCT expediente) AS total_empresas_activas,
            max(periodo_lectivo) AS periodo_lectivo, max(periodo_reporte) AS periodo_reporte
        FROM (FROM schools UNION ALL BY NAME FROM companies)
        WHERE coalesce(situacion_legal, 'ACTIVA') = 'ACTIVA' GROUP BY cod_provincia
    )
    SELECT cod_provincia, provincia, provinces.* EXCLUDE (cod_provincia),
        {ratio("total_bachilleres_3ro", "total_empresas_activas", 22, 2)} AS ratio_bachilleres_por_empresa,
        (SELECT {total("total_bachilleres_3ro")} FROM provinces) AS total_nacional_bachilleres,
        (SELECT {total("total_empresas_activas")} FROM provinces) AS total_nacional_empresas,
        (SELECT max(fecha_extraccion) FROM schools) AS ultima_ext_mineduc,
        (SELECT max(fecha_extraccion) FROM companies) AS ultima_ext_supercias
    FROM provinces JOIN ({_province_names(typed.LOCATIONS)}) USING (cod_provincia)
"""


def _sector_sums(condition: str) -> str:
    return f"""
        SELECT *, sum(amount) OVER (PARTITION BY anio) AS of_nation,
            sum(amount) OVER (PARTITION BY anio, sector) AS of_sector,
            sum(amount) OVER (PARTITION BY anio, cod_provincia) AS of_province,
            lag(amount) OVER (PARTITION BY cod_provincia, sector ORDER BY anio) AS previous
        FROM (
            SELECT year(fecha)::INTEGER AS anio, cod_provincia, sector, sum(vab_miles_usd) AS amount
            FROM ({typed.VALUE_ADDED}) WHERE {condition} GROUP BY ALL
        )
    """


_CONCENTRATION = " ".join(
    f"WHEN (100 * amount - {bound} * of_nation) * sign(of_nation) > 0 THEN '{label}'"
    for bound, label in CONCENTRATION_LEVELS.items()
)
VALUE_ADDED_BY_SECTOR = f"""
    SELECT anio, cod_provincia, provincia, sector,
        round(amount, 2)::DECIMAL(26,2) AS vab_miles_usd, round(of_nation, 2)::DECIMAL(26,2) AS vab_nacional_anio,
        {ratio("amount", "of_nation", 26, 2, 100)} AS participacion_sector_pct,
        {ratio("amount", "of_sector", 26, 2, 100)} AS participacion_prov_en_sector_pct,
        rank() OVER (PARTITION BY anio ORDER BY of_province DESC NULLS LAST) AS ranking_provincia,
        {ratio("amount - previous", "previous", 26, 2, 100)} AS variacion_anual_pct,
        CASE {_CONCENTRATION} ELSE '{LOWEST_CONCENTRATION}' END AS nivel_concentracion,
        (SELECT max(fecha_extraccion) FROM ({typed.VALUE_ADDED})) AS ultima_extraccion
    FROM ({_sector_sums("fecha IS NOT NULL")})
    JOIN ({_province_names(typed.select_locations(typed.VALUE_ADDED_RECORDS))}) USING (cod_provincia)
"""

LEADING_SECTORS = f"""
    SELECT anio, cod_provincia,
        row_number() OVER (PARTITION BY anio, cod_provincia ORDER BY amount DESC, sector)::INTEGER AS "position",
        sector, amount::DECIMAL(26,4) AS vab_miles_usd, amount / of_province * 100 AS share_pct,
        amount / of_province * 100 / (of_sector / of_nation * 100) AS location_quotient
    FROM ({_sector_sums("vab_miles_usd > 0")}) QUALIFY "position" <= 3
"""

VALUE_ADDED_VS_EMPLOYMENT = f"""
    WITH produced AS (
        SELECT cod_provincia, sum(vab_miles_usd) AS amount FROM ({typed.VALUE_ADDED})
        WHERE year(fecha) = 2022 GROUP BY ALL
    ), employed AS (
        SELECT cod_provincia, {total("personas_ocupadas")} AS workers FROM ({typed.CENSUS_ACTIVITY}) GROUP BY ALL
    )
    SELECT cod_provincia, coalesce(amount, 0)::DECIMAL(26,4) AS vab_miles_usd,
        coalesce(workers, 0) AS personas_ocupadas,
        vab_miles_usd / nullif(sum(amount) OVER (), 0) * 100 AS vab_share_pct,
        personas_ocupadas / nullif(sum(workers) OVER (), 0) * 100 AS employment_share_pct,
        1000 * vab_miles_usd / nullif(workers, 0) AS vab_usd_per_worker
    FROM produced FULL JOIN employed USING (cod_provincia)
"""

INDUSTRY_PRODUCTIVITY = f"""
    WITH industries AS (
        SELECT year(fecha)::INTEGER AS anio, codigo_cie, min(industria) AS industria,
            any_value(valor) FILTER (WHERE tipo = 'VAB') AS vab_miles_usd,
            any_value(valor) FILTER (WHERE tipo = 'EMPLEO_TOTAL') AS personas
        FROM ({typed.EMPLOYMENT_MATRIX}) GROUP BY 1, 2
    ), levels AS (
        SELECT *, {ratio("vab_miles_usd", "personas", 22, 2, 1000)} AS vab_usd_per_worker FROM industries
    )
    SELECT * EXCLUDE (previous), {ratio("vab_usd_per_worker - previous", "previous", 26, 2, 100)} AS change_pct
    FROM (SELECT *, lag(vab_usd_per_worker) OVER (PARTITION BY codigo_cie ORDER BY anio) AS previous FROM levels)
"""

WOMEN_BY_OCCUPATION = f"""
    SELECT *, {ratio("mujeres", "mujeres + hombres", 22, 1, 100)} AS pct_mujeres FROM (
        SELECT cod_provincia, grupo_ocupacion, coalesce({total("census.personas")}, 0) AS personas,
            coalesce({total("if(sexo = 'Mujer', census.personas, 0)")}, 0) AS mujeres,
            coalesce({total("if(sexo = 'Hombre', census.personas, 0)")}, 0) AS hombres
        FROM ({typed.CENSUS_OCCUPATION}) AS census GROUP BY 1, 2
    )
"""
