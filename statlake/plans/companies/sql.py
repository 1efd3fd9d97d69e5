"""DuckDB SQL equivalents of the company analyses that have exact, deterministic results."""

from statlake.plans.expansion.sql import COMPANIES
from statlake.plans.silver.sql import DIRECTORY, FILINGS

_VALID_FILINGS = f"FROM ({FILINGS}) WHERE expediente IS NOT NULL AND anio IS NOT NULL"

CONCENTRATION_BY_PROVINCE = f"""
    WITH revenues AS (
        SELECT expediente, anio, max(ingresos_ventas) AS revenue {_VALID_FILINGS} AND ingresos_ventas > 0 GROUP BY ALL
    ), located AS (
        SELECT anio, coalesce(listed_in, '90') AS cod_provincia, revenue
        FROM revenues
        LEFT JOIN (SELECT expediente, min(pro_codigo) AS listed_in FROM ({DIRECTORY}) GROUP BY ALL) USING (expediente)
    ), shares AS (
        SELECT *, 100 * revenue / sum(revenue) OVER (PARTITION BY anio) AS of_year,
            100 * revenue / sum(revenue) OVER (PARTITION BY anio, cod_provincia) AS of_province,
            row_number() OVER (PARTITION BY anio, cod_provincia ORDER BY revenue DESC) AS place
        FROM located
    )
    SELECT anio, cod_provincia, count(*) AS empresas, sum(revenue) AS ingresos, sum(of_year) AS share_pct,
        sum(of_province) FILTER (WHERE place <= 10) AS top_ten_pct, sum(of_province * of_province) AS hhi
    FROM shares GROUP BY anio, cod_provincia
"""

RANK_IN_ACTIVITY = f"""
    SELECT *, rank() OVER (rivals ORDER BY ingresos_ventas DESC) AS revenue_rank, count(*) OVER rivals AS empresas,
        ingresos_ventas / nullif(sum(ingresos_ventas) OVER rivals, 0) * 100 AS share_pct
    FROM (
        SELECT anio, ciiu_n6, expediente, max(ingresos_ventas) AS ingresos_ventas
        {_VALID_FILINGS} AND ciiu_n6 IS NOT NULL AND ingresos_ventas >= 0 GROUP BY ALL
    ) WINDOW rivals AS (PARTITION BY anio, ciiu_n6)
"""

REVENUE_TREND = f"""
    SELECT *, lag(anio) OVER filed AS previous_anio, ingresos_ventas - lag(ingresos_ventas) OVER filed AS change,
        change / nullif(lag(ingresos_ventas) OVER filed, 0) * 100 AS change_pct,
        avg(ingresos_ventas) OVER (filed ROWS 2 PRECEDING) AS mean_3,
        anio = max(anio) OVER (PARTITION BY expediente) AS is_latest
    FROM (
        SELECT expediente, anio, max(ingresos_ventas) AS ingresos_ventas
        {_VALID_FILINGS} AND ingresos_ventas IS NOT NULL GROUP BY ALL
    ) WINDOW filed AS (PARTITION BY expediente ORDER BY anio)
"""

LATEST_FILING = f"""
    WITH listed AS (
        SELECT expediente, ruc, nombre, pro_codigo FROM ({DIRECTORY})
        QUALIFY row_number() OVER (PARTITION BY expediente ORDER BY ruc, nombre, pro_codigo) = 1
    ), latest AS (
        SELECT *, count(DISTINCT anio) OVER (PARTITION BY expediente) AS filed {_VALID_FILINGS}
        QUALIFY row_number() OVER (
            PARTITION BY expediente ORDER BY anio DESC, ingresos_ventas DESC, activos DESC, ciiu_n6 DESC
        ) = 1
    )
    SELECT listed.*, anio, ingresos_ventas, activos, ciiu_n6, coalesce(filed, 0) AS years_filed
    FROM listed LEFT JOIN latest USING (expediente)
"""

ACTIVITY_SUMMARY = f"""
    SELECT anio, ciiu_n1, count(*) AS empresas, sum(ingresos_ventas) AS ingresos, sum(activos) AS activos,
        sum(n_empleados) AS empleados,
        sum(ingresos_ventas) FILTER (WHERE staffed) / sum(n_empleados) FILTER (WHERE staffed) AS ingresos_por_empleado
    FROM (
        SELECT *, ingresos_ventas IS NOT NULL AND n_empleados > 0 AS staffed {_VALID_FILINGS}
        QUALIFY row_number() OVER (
            PARTITION BY expediente, anio ORDER BY ingresos_ventas DESC, activos DESC, n_empleados DESC, ciiu_n1 DESC
        ) = 1
    ) GROUP BY anio, ciiu_n1
"""

STATUS_CHANGES = f"""
    SELECT expediente, periodo_reporte, lag(periodo_reporte) OVER periods AS periodo_anterior,
        situacion_legal, lag(situacion_legal) OVER periods AS situacion_anterior,
        cod_provincia, lag(cod_provincia) OVER periods AS cod_provincia_anterior
    FROM ({COMPANIES}) WHERE expediente <> 0 AND periodo_reporte IS NOT NULL
    WINDOW periods AS (PARTITION BY expediente ORDER BY periodo_reporte)
    QUALIFY periodo_anterior IS NOT NULL
        AND (situacion_legal IS DISTINCT FROM situacion_anterior OR cod_provincia <> cod_provincia_anterior)
"""

IDENTITY_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        FROM (SELECT expediente, ruc FROM ({DIRECTORY}) UNION SELECT expediente, ruc FROM ({COMPANIES}))
        WHERE expediente <> 0 AND regexp_full_match(ruc, '[0-9]{{13}}')
    ), reached (company, expediente) AS (
        SELECT expediente, expediente FROM links
        UNION
        SELECT company, other.expediente FROM reached JOIN links USING (expediente) JOIN links AS other USING (ruc)
    )
    SELECT company AS expediente, min(links.expediente) AS group_id, count(DISTINCT links.expediente) AS group_size,
        count(DISTINCT ruc) AS tax_numbers
    FROM reached JOIN links USING (expediente) GROUP BY company
"""
