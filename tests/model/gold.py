"""Reference implementations of the gold-layer dashboard views."""

import statistics
from datetime import date, datetime
from fractions import Fraction

from tests.model import expansion, landing
from tests.model.values import (
    column_max,
    group_by,
    non_null_values,
    subtract_or_none,
    select_columns,
    ratio,
    round_half_up,
    total,
)

AS_OF = date(2026, 7, 15)
INDEXES = (
    "iee_global",
    "iee_comercio",
    "iee_manufactura",
    "iee_construccion",
    "iee_servicios",
)


def sort_by_date(rows):
    return sorted(rows, key=lambda row: row["fecha"])


def latest_extraction_time(rows):
    return column_max(rows, "fecha_extraccion")


def status_counts(rows):
    statuses = non_null_values(rows, "estado")
    return {
        "ultima_extraccion": latest_extraction_time(rows),
        "total_registros": len(rows),
        "registros_ok": statuses.count("COMPLETO"),
        "registros_error": statuses.count("INCOMPLETO"),
    }


def gold_last_extraction(tables):
    return [
        {"indicador": indicator} | status_counts(rows)
        for (indicator,), rows in group_by(
            tables["landing_records"], "indicador"
        ).items()
    ]


def classify_growth(growth):
    if growth is None:
        return None
    if growth > 0:
        return "Crecimiento fuerte" if growth > 2 else "Crecimiento moderado"
    return "Contracción" if growth < 0 else "Estancamiento"


def gold_gdp_trend(tables):
    real_gdp = expansion.expand_gdp_real(tables)
    nominal_gdp = expansion.expand_gdp_nominal(tables)
    per_capita_by_date = {
        row["fecha"]: row["pib_percapita_nominal_usd"] for row in nominal_gdp
    }
    recent_rows = sort_by_date(row for row in real_gdp if row["fecha"].year >= 2006)
    return [
        select_columns(row, "fecha", "pib_musd", "pib_percapita", "variacion_pct")
        | {
            "anio": row["fecha"].year,
            "pib_percapita_nominal_usd": per_capita_by_date.get(row["fecha"]),
            "clasificacion_ciclo": classify_growth(row["variacion_pct"]),
            "var_percapita_usd": subtract_or_none(
                per_capita_by_date.get(row["fecha"]),
                per_capita_by_date.get(prev_row.get("fecha")),
            ),
            "ultimo_anio": recent_rows[-1]["fecha"].year,
            "ultima_extraccion_pib": latest_extraction_time(real_gdp),
            "ultima_extraccion_nominal": latest_extraction_time(nominal_gdp),
        }
        for prev_row, row in zip([{}, *recent_rows], recent_rows)
    ]


def gold_oil_moving_average(tables):
    quotes = expansion.expand_oil_risk(tables)
    view = []
    recent_rows = sort_by_date(
        row
        for row in quotes
        if row["fecha"] >= date(2025, 7, 15)
        and (row["precio_wti"], row["riesgo_pais_pb"]) != (None, None)
    )
    for index, row in enumerate(recent_rows):
        window, prev_price = recent_rows[max(index - 29, 0) : index + 1], (
            recent_rows[index - 1]["precio_wti"] if index else None
        )
        moving_averages = {
            alias: ratio(total(window, column), len(non_null_values(window, column)))
            for alias, column in (
                ("wti_promedio_30d", "precio_wti"),
                ("riesgo_promedio_30d", "riesgo_pais_pb"),
            )
        }
        view.append(
            select_columns(row, "fecha", "precio_wti", "riesgo_pais_pb")
            | moving_averages
            | {
                "anio": row["fecha"].year,
                "mes": row["fecha"].month,
                "ultima_extraccion": latest_extraction_time(quotes),
            }
            | {
                "var_wti_pct_diario": ratio(
                    subtract_or_none(row["precio_wti"], prev_price), prev_price, 2, 100
                )
            }
        )
    return view


def gold_employment_trend(tables):
    rows = expansion.expand_labour_survey(tables)
    view = []
    for series in group_by(rows, "nombre_indicador").values():
        for row in series:
            survey_date = row["fecha"]
            quarter = (survey_date.month + 2) // 3
            view.append(
                {
                    column: value
                    for column, value in row.items()
                    if column != "fecha_extraccion"
                }
                | {
                    "anio": survey_date.year,
                    "mes": survey_date.month,
                    "trimestre": quarter,
                    "periodo_label": f"{survey_date.year}-T{quarter}",
                }
                | {
                    "es_ultimo_dato": survey_date == column_max(series, "fecha"),
                    "ultima_extraccion": latest_extraction_time(rows),
                }
            )
    return view


def classify_sentiment(index_value):
    if index_value is None:
        return "Sin dato IEE"
    if index_value >= 50:
        return (
            "Optimismo alto"
            if index_value > 55
            else "Optimismo moderado" if index_value > 50 else "Equilibrio"
        )
    return "Pesimismo moderado" if index_value > 45 else "Pesimismo alto"


def gold_expectations_vs_gdp(tables):
    expectations = expansion.expand_expectations(tables)
    real_gdp = expansion.expand_gdp_real(tables)
    view = []
    for row in sort_by_date(real_gdp):
        monthly_rows = [
            monthly_row
            for monthly_row in expectations
            if monthly_row["fecha"].year == row["fecha"].year
        ]
        annual_averages = {
            f"{column}_promedio": ratio(
                total(monthly_rows, column),
                len(non_null_values(monthly_rows, column)),
                2,
            )
            for column in INDEXES
        }
        view.append(
            select_columns(row, "pib_musd", "pib_percapita")
            | annual_averages
            | {
                "anio": row["fecha"].year,
                "variacion_pib_pct": row["variacion_pct"],
                "meses_con_dato": len(monthly_rows) or None,
                "iee_anio_anterior": view[-1]["iee_global_promedio"] if view else None,
                "sentimiento_empresarial": classify_sentiment(
                    annual_averages["iee_global_promedio"]
                ),
                "ultima_extraccion_iee": latest_extraction_time(expectations),
                "ultima_extraccion_pib": latest_extraction_time(real_gdp),
            }
        )
    return view


def gold_kpi_cards(tables):
    sources = {
        "pib_percapita": expansion.expand_gdp_real,
        "variacion_pct": expansion.expand_gdp_real,
        "pib_percapita_nominal_usd": expansion.expand_gdp_nominal,
        "precio_wti": expansion.expand_oil_risk,
        "riesgo_pais_pb": expansion.expand_oil_risk,
        "iee_global": expansion.expand_expectations,
    }
    cards = []
    for metric, source in sources.items():
        observations = [
            (row["fecha"], round_half_up(row[metric], 4))
            for row in source(tables)
            if row[metric] is not None and row["fecha"] <= AS_OF
        ]
        if observations:
            (prev_date, prev_value), (latest_date, latest_value) = [
                (None, None),
                *sorted(observations),
            ][-2:]
            comparison = {
                "fecha_anterior": prev_date,
                "valor_anterior": prev_value,
                "cambio": subtract_or_none(latest_value, prev_value),
            }
            cards.append(
                {"serie": metric, "fecha": latest_date, "valor": latest_value}
                | comparison
            )
    return cards


def gdp_growth_from_expectations(tables):
    expectations = expansion.expand_expectations(tables)
    real_gdp = expansion.expand_gdp_real(tables)
    regressions = []
    for column in INDEXES:
        for lead_years in range(3):
            xs, ys = [], []
            for row in real_gdp:
                values = non_null_values(
                    (
                        monthly_row
                        for monthly_row in expectations
                        if monthly_row["fecha"].year + lead_years == row["fecha"].year
                    ),
                    column,
                )
                if values and row["variacion_pct"] is not None:
                    xs.append(ratio(sum(values), len(values)))
                    ys.append(float(row["variacion_pct"]))
            can_fit = len(xs) >= 3 and len(set(xs)) > 1
            slope, intercept = (
                statistics.linear_regression(xs, ys) if can_fit else (None, None)
            )
            correlation = (
                statistics.correlation(xs, ys) if can_fit and len(set(ys)) > 1 else None
            )
            fit_stats = {
                "slope": slope,
                "intercept": intercept,
                "correlation": correlation,
            }
            regressions.append(
                {"indice": column, "lead_years": lead_years, "pairs": len(xs)}
                | fit_stats
            )
    return regressions


def province_names(tables):
    spellings = {
        key[0]: non_null_values(rows, "provincia")
        for key, rows in group_by(
            expansion.dim_geography_build(tables), "cod_provincia"
        ).items()
    }
    return {
        province_code: max(statistics.multimode(names))
        for province_code, names in spellings.items()
    }


def gold_graduates_vs_companies(tables):
    schools = expansion.expand_schools(tables)
    companies = expansion.expand_companies(tables)
    province_name_by_code = province_names(tables)
    schools_by_province = group_by(schools, "cod_provincia")
    companies_by_province = group_by(
        (row for row in companies if row["situacion_legal"] in ("ACTIVA", None)),
        "cod_provincia",
    )
    view = []
    for key in {*schools_by_province, *companies_by_province}:
        student_count = total(schools_by_province[key], "bach3_total") or 0
        company_count = len(
            set(non_null_values(companies_by_province[key], "expediente"))
        )
        view.append(
            {
                "cod_provincia": key[0],
                "provincia": province_name_by_code[key[0]],
                "total_bachilleres_3ro": student_count,
                "total_estudiantes": total(
                    schools_by_province[key], "total_estudiantes"
                )
                or 0,
                "num_instituciones": len(
                    set(non_null_values(schools_by_province[key], "amie"))
                ),
                "total_empresas_activas": company_count,
                "periodo_lectivo": column_max(
                    schools_by_province[key], "periodo_lectivo"
                ),
                "periodo_reporte": column_max(
                    companies_by_province[key], "periodo_reporte"
                ),
                "ratio_bachilleres_por_empresa": ratio(student_count, company_count, 2),
            }
        )
    national_summary = {
        "total_nacional_bachilleres": total(view, "total_bachilleres_3ro"),
        "total_nacional_empresas": total(view, "total_empresas_activas"),
        "ultima_ext_mineduc": latest_extraction_time(schools),
        "ultima_ext_supercias": latest_extraction_time(companies),
    }
    return [row | national_summary for row in view]


def sum_by_sector(rows):
    group_columns = ("anio", "cod_provincia", "sector")
    rows_with_year = (
        row | {"anio": row["fecha"] and row["fecha"].year} for row in rows
    )
    return [
        select_columns(group[0], *group_columns)
        | {"amount": total(group, "vab_miles_usd")}
        for group in group_by(rows_with_year, *group_columns).values()
    ]


def build_total_lookup(subtotals, *key):
    totals = {
        group_key: total(rows, "amount")
        for group_key, rows in group_by(subtotals, *key).items()
    }
    return lambda row: totals[tuple(row[column] for column in key)]


def classify_concentration(amount, national_total):
    share = (
        100 * Fraction(amount) / Fraction(national_total)
        if amount and national_total
        else 0
    )
    if share > 10:
        return (
            "Alta concentración (>20%)"
            if share > 20
            else "Concentración media (10-20%)"
        )
    return "Concentración baja (5-10%)" if share > 5 else "Concentración mínima (<5%)"


def gold_value_added_by_sector(tables):
    rows = expansion.expand_value_added(tables)
    view = []
    province_name_by_code = province_names(
        expansion.only(tables, lambda row: row["indicador"] == "VAB_CANTONAL_CIIU")
    )
    subtotals = sum_by_sector(row for row in rows if row["fecha"])
    latest_extraction = latest_extraction_time(rows)
    get_national_total, get_sector_total, get_province_total = (
        build_total_lookup(subtotals, "anio", *extra_keys)
        for extra_keys in ((), ["sector"], ["cod_provincia"])
    )
    province_totals_by_year = {
        year: [get_province_total(row) for row in year_rows]
        for (year,), year_rows in group_by(subtotals, "anio").items()
    }
    for series in group_by(
        sorted(subtotals, key=lambda row: row["anio"]), "cod_provincia", "sector"
    ).values():
        for prev_row, row in zip([{"amount": None}, *series], series):
            amount, province_total = row["amount"], get_province_total(row)
            higher_totals = [
                other
                for other in province_totals_by_year[row["anio"]]
                if other is not None
                and (province_total is None or other > province_total)
            ]
            view.append(
                select_columns(row, "anio", "cod_provincia", "sector")
                | {
                    "provincia": province_name_by_code[row["cod_provincia"]],
                    "vab_miles_usd": round_half_up(amount, 2),
                    "vab_nacional_anio": round_half_up(get_national_total(row), 2),
                    "participacion_sector_pct": ratio(
                        amount, get_national_total(row), 2, 100
                    ),
                    "participacion_prov_en_sector_pct": ratio(
                        amount, get_sector_total(row), 2, 100
                    ),
                    "ranking_provincia": 1 + len(higher_totals),
                    "variacion_anual_pct": ratio(
                        subtract_or_none(amount, prev_row["amount"]),
                        prev_row["amount"],
                        2,
                        100,
                    ),
                    "nivel_concentracion": classify_concentration(
                        amount, get_national_total(row)
                    ),
                    "ultima_extraccion": latest_extraction,
                }
            )
    return view


def province_leading_sectors(tables):
    subtotals = sum_by_sector(
        row
        for row in expansion.expand_value_added(tables)
        if (row["vab_miles_usd"] or 0) > 0
    )
    top_sectors = []
    get_national_total = build_total_lookup(subtotals, "anio")
    get_sector_total = build_total_lookup(subtotals, "anio", "sector")
    for sectors in group_by(subtotals, "anio", "cod_provincia").values():
        for position, row in enumerate(
            sorted(sectors, key=lambda row: (-row["amount"], row["sector"]))[:3],
            start=1,
        ):
            share = ratio(row["amount"], total(sectors, "amount"), factor=100)
            location_quotient = share / ratio(
                get_sector_total(row), get_national_total(row), factor=100
            )
            metrics = {
                "position": position,
                "vab_miles_usd": row["amount"],
                "share_pct": share,
                "location_quotient": location_quotient,
            }
            top_sectors.append(
                select_columns(row, "anio", "cod_provincia", "sector") | metrics
            )
    return top_sectors


def value_added_vs_employment(tables):
    value_added = [
        row
        for row in expansion.expand_value_added(tables)
        if row["fecha"] == date(2022, 1, 1)
    ]
    employment = expansion.expand_census_activity(tables)
    value_added_by_province = group_by(value_added, "cod_provincia")
    employment_by_province = group_by(employment, "cod_provincia")
    view = []
    for key in {*value_added_by_province, *employment_by_province}:
        amount = total(value_added_by_province[key], "vab_miles_usd") or 0
        worker_count = total(employment_by_province[key], "personas_ocupadas") or 0
        view.append(
            {
                "cod_provincia": key[0],
                "vab_miles_usd": amount,
                "personas_ocupadas": worker_count,
                "vab_share_pct": ratio(
                    amount, total(value_added, "vab_miles_usd"), factor=100
                ),
                "employment_share_pct": ratio(
                    worker_count, total(employment, "personas_ocupadas"), factor=100
                ),
                "vab_usd_per_worker": ratio(amount, worker_count, factor=1000),
            }
        )
    return view


def industry_productivity(tables):
    view = []
    for (industry_code,), history in group_by(
        sort_by_date(expansion.expand_employment_matrix(tables)), "codigo_cie"
    ).items():
        prev_productivity = None
        for (period_date,), rows in group_by(history, "fecha").items():
            metrics = {row["tipo"]: row["valor"] for row in rows}
            productivity = ratio(
                metrics.get("VAB"), metrics.get("EMPLEO_TOTAL"), 2, 1000
            )
            view.append(
                {
                    "anio": period_date.year,
                    "codigo_cie": industry_code,
                    "industria": min(non_null_values(rows, "industria"), default=None),
                }
                | {
                    "vab_miles_usd": metrics.get("VAB"),
                    "personas": metrics.get("EMPLEO_TOTAL"),
                }
                | {
                    "vab_usd_per_worker": productivity,
                    "change_pct": ratio(
                        subtract_or_none(productivity, prev_productivity),
                        prev_productivity,
                        2,
                        100,
                    ),
                }
            )
            prev_productivity = productivity
    return view


def women_by_occupation(tables):
    group_columns = ("cod_provincia", "grupo_ocupacion")
    view = []
    for rows in group_by(
        expansion.expand_census_occupation(tables), *group_columns
    ).values():
        women, men = (
            total(group_by(rows, "sexo")[sex,], "personas") or 0
            for sex in ("Mujer", "Hombre")
        )
        counts = {
            "personas": total(rows, "personas") or 0,
            "mujeres": women,
            "hombres": men,
        }
        view.append(
            select_columns(rows[0], *group_columns)
            | counts
            | {"pct_mujeres": ratio(women, women + men, 1, 100)}
        )
    return view


VIEWS = (
    gold_last_extraction,
    gold_gdp_trend,
    gold_oil_moving_average,
    gold_employment_trend,
    gold_graduates_vs_companies,
    gold_expectations_vs_gdp,
    gold_value_added_by_sector,
)


def tables_after_load(tables):
    return {
        "province_codes": tables["province_codes"],
        "landing_records": landing.loaded_without_ids(tables),
    }


def dump_to_gold_refresh(tables):
    loaded_tables = tables_after_load(tables)
    row_counts = [
        ("landing_records", "bronze", len(loaded_tables["landing_records"])),
        *(
            (row["table_name"], "silver", row["row_count"])
            for row in expansion.landing_expand_all(loaded_tables)
        ),
        *((view.__name__, "gold", len(view(loaded_tables))) for view in VIEWS),
    ]
    return [
        dict(zip(("object_name", "layer", "row_count"), values))
        for values in row_counts
    ]


def live_dashboard_views(tables):
    control_columns = {
        gold_last_extraction: "total_registros",
        gold_gdp_trend: "pib_musd",
        gold_oil_moving_average: "precio_wti",
        gold_employment_trend: "nacional_total",
        gold_graduates_vs_companies: "total_empresas_activas",
        gold_expectations_vs_gdp: "iee_global_promedio",
        gold_value_added_by_sector: "vab_miles_usd",
    }
    landing_snapshots = [
        [],
        tables["landing_records"],
        landing.loaded_without_ids(tables),
    ]
    report = []
    for stage, records in enumerate(landing_snapshots):
        cumulative_tables = expansion.concat_runs(
            tables, *landing_snapshots[: stage + 1]
        )
        for view, control_column in control_columns.items():
            rows = view(
                {"landing_records": records}
                if view is gold_last_extraction
                else cumulative_tables
            )
            timestamps = [
                value
                for row in rows
                for value in row.values()
                if isinstance(value, datetime)
            ]
            report.append(
                {"stage": stage, "view_name": view.__name__, "row_count": len(rows)}
                | {
                    "ultima_extraccion": max(timestamps, default=None),
                    "control_total": total(rows, control_column),
                }
            )
    return report
