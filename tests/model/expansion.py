"""Reference implementations that build the typed tables by upserting landing records one at a time."""

from datetime import date, datetime

import regex

from tests.model import landing
from tests.model.values import (
    clean,
    zero_pad_code,
    day,
    to_decimal,
    normalize_text,
    column_max,
    to_integer,
    get_json_value,
    get_json_text,
    to_year_start,
    parse_json,
    select_columns,
    title,
    trim,
)

COMPANY_KEY = ("expediente", "periodo_reporte")
COMPANY_UPDATE_COLUMNS = ("cod_provincia", "canton_key", "situacion_legal")


def records(tables, *indicators):
    """Yield the indicator, payload and extraction time of each matching record, in upsert order."""
    rows = [row for row in tables["landing_records"] if row["indicador"] in indicators]
    for row in sorted(
        rows, key=lambda row: (row.get("run", 0), row["indicador"], row["dato_clave"])
    ):
        yield row["indicador"], parse_json(row["datos_json"]), select_columns(
            row, "fecha_extraccion"
        )


def only(tables, keep):
    return {
        "province_codes": tables["province_codes"],
        "landing_records": list(filter(keep, tables["landing_records"])),
    }


def concat_runs(tables, *runs):
    """Return tables with the landing records of all runs, tagged by run so they are applied in order."""
    rows = [
        row | {"run": run_index} for run_index, run in enumerate(runs) for row in run
    ]
    return {"province_codes": tables["province_codes"], "landing_records": rows}


def upsert_rows(rows, key, update_columns=None):
    rows_by_key = {}
    for row in rows:
        update = (
            row
            if update_columns is None
            else select_columns(row, *update_columns, "fecha_extraccion")
        )
        rows_by_key.setdefault(tuple(row[name] for name in key), dict(row)).update(
            update
        )
    return list(rows_by_key.values())


def oil_risk_updates(tables, missing="0"):
    for indicator, payload, metadata in records(
        tables, "PRECIO_PETROLEO_WTI", "RIESGO_PAIS"
    ):
        value = get_json_value(payload, "valor", missing=missing)
        metric = (
            {"riesgo_pais_pb": to_integer(value)}
            if indicator == "RIESGO_PAIS"
            else {"precio_wti": to_decimal(value, 10, 4)}
        )
        if fiscal_date := day(get_json_value(payload, "fecha_fiscal")):
            yield {"fecha": fiscal_date} | metric | metadata


def oil_risk_table(updates):
    return [
        {"precio_wti": None, "riesgo_pais_pb": None} | row
        for row in upsert_rows(updates, ["fecha"])
    ]


def expand_oil_risk(tables):
    return oil_risk_table(oil_risk_updates(tables))


def landing_expand_one_indicator(tables):
    initial_updates = oil_risk_updates(
        only(tables, lambda row: row["fecha_extraccion"] < datetime(2026, 4, 1))
    )
    return oil_risk_table(
        [
            *initial_updates,
            *oil_risk_updates(
                only(tables, lambda row: row["indicador"] == "RIESGO_PAIS")
            ),
        ]
    )


def expand_by_date(tables, indicator, parse_date, figures):
    rows = (
        {"fecha": parse_date(payload)}
        | {
            name: to_decimal(get_json_value(payload, path), *precision_scale)
            for name, (path, *precision_scale) in figures.items()
        }
        | metadata
        for _, payload, metadata in records(tables, indicator)
    )
    return upsert_rows((row for row in rows if row["fecha"]), ["fecha"])


def expand_expectations(tables):
    metric_specs = {
        f"iee_{name}": (f"metricas.{name}", 6, 2)
        for name in ("comercio", "construccion", "manufactura", "servicios")
    }
    metric_specs["iee_global"] = ("metricas.iee_global", 6, 2)
    return expand_by_date(
        tables,
        "BCE_IEE_GLOBAL",
        lambda payload: day(
            get_json_value(payload, "periodo_fiscal", "fecha_publicacion")
        ),
        metric_specs,
    )


def fiscal_year(payload):
    return to_year_start(get_json_value(payload, "anio_fiscal", "anio", missing="2000"))


def expand_gdp_real(tables):
    metric_specs = {
        "pib_musd": ("pib_real_millones", 14, 4),
        "poblacion": ("poblacion_total", 14, 4),
        "pib_percapita": ("pib_pc_real_usd", 12, 4),
        "variacion_pct": ("tasa_variacion_anual", 8, 4),
    }
    return expand_by_date(tables, "PIB_REAL_PER_CAPITA", fiscal_year, metric_specs)


def expand_gdp_nominal(tables):
    return expand_by_date(
        tables,
        "PIB_NOMINAL_PER_CAPITA",
        fiscal_year,
        {"pib_percapita_nominal_usd": ("pib_pc_nominal_usd", 12, 2)},
    )


def expand_labour_survey(tables):
    area_columns = ("nacional_total", "area_urbana", "area_rural")
    rows = []
    for _, payload, metadata in records(tables, "INEC_ENEMDU_POBLACIONES"):
        year_start = to_year_start(
            get_json_value(payload, "anio_fiscal", missing="2000")
        )
        month = to_integer(get_json_value(payload, "mes_fiscal", missing="1"))
        text_fields = {
            name: get_json_text(payload, name)
            for name in ("nombre_indicador", "periodo_original")
        }
        metrics = {
            name: to_decimal(get_json_value(payload, f"metricas.{name}"), 14, 2)
            for name in (*area_columns, "sexo_hombre", "sexo_mujer")
        }
        if year_start and month in range(1, 13) and text_fields["nombre_indicador"]:
            rows.append(
                {"fecha": year_start.replace(month=month)}
                | text_fields
                | metrics
                | metadata
            )
    return upsert_rows(rows, ["fecha", "nombre_indicador"], area_columns)


def expand_employment_matrix(tables):
    rows = []
    for indicator, payload, metadata in records(
        tables, "MATRIZ_EMPLEO_VAB", "MATRIZ_EMPLEO_TOTAL"
    ):
        raw_year = get_json_value(payload, "anio", missing="2000")
        year_start = isinstance(raw_year, str) and to_year_start(
            regex.sub("[^0-9]", "", raw_year) or "2000"
        )
        text_fields = {
            name: get_json_text(payload, name)
            for name in ("codigo_cie", "seccion", "industria", "unidad")
        }
        metric_type = "VAB" if indicator.endswith("VAB") else "EMPLEO_TOTAL"
        if year_start:
            rows.append(
                {
                    "fecha": year_start,
                    "tipo": metric_type,
                    "valor": to_decimal(get_json_value(payload, "valor"), 16, 2),
                }
                | text_fields
                | metadata
            )
    return upsert_rows(rows, ["fecha", "codigo_cie", "tipo"], ["valor"])


def place(payload, province_code, canton_code=None):
    canton = get_json_text(payload, "canton")
    return {
        "cod_provincia": province_code or "00",
        "canton_key": zero_pad_code(canton_code, 4) or normalize_text(canton) or "0000",
        "provincia": title(clean(get_json_text(payload, "provincia"))) or "Sin Dato",
        "canton": title(clean(canton)),
        "cod_canton": zero_pad_code(canton_code, 4),
    }


def get_location_key(location):
    return select_columns(location, "cod_provincia", "canton_key")


def entries(payload, name):
    value = get_json_value(payload, name)
    return value.items() if isinstance(value, dict) else ()


def value_added_records(tables):
    for _, payload, metadata in records(tables, "VAB_CANTONAL_CIIU"):
        year = get_json_value(payload, "anio")
        if year is None or to_year_start(year):
            location = place(
                payload,
                zero_pad_code(get_json_text(payload, "codigo_provincia"), 2),
                get_json_text(payload, "codigo_canton"),
            )
            yield location, payload, {"fecha": to_year_start(year)} | metadata


def expand_value_added(tables):
    rows = (
        get_location_key(location)
        | {"sector": sector, "vab_miles_usd": to_decimal(amount, 16, 4)}
        | date_fields
        for location, payload, date_fields in value_added_records(tables)
        for sector, amount in entries(payload, "sectores")
    )
    return upsert_rows(rows, ["fecha", "cod_provincia", "canton_key", "sector"])


def census_records(tables, indicator):
    for _, payload, metadata in records(tables, indicator):
        yield place(
            payload, zero_pad_code(get_json_text(payload, "codigo_provincia"), 2)
        ), payload, metadata


def census(tables, indicator, map_field, category_column, count):
    rows = (
        get_location_key(location)
        | {name: get_json_text(payload, name) for name in ("sexo", "rango_edad")}
        | {
            category_column: category,
            "anio_censo": 2022,
            count: to_integer(person_count),
        }
        | metadata
        for location, payload, metadata in census_records(tables, indicator)
        for category, person_count in entries(payload, map_field)
    )
    return upsert_rows(
        rows, ["cod_provincia", "canton_key", "sexo", "rango_edad", category_column]
    )


def expand_census_activity(tables):
    return census(
        tables,
        "CENSO_RAMA_ACTIVIDAD",
        "ramas_actividad",
        "rama_actividad",
        "personas_ocupadas",
    )


def expand_census_occupation(tables):
    return census(
        tables,
        "CENSO_GRUPO_OCUPACION",
        "grupos_ocupacion",
        "grupo_ocupacion",
        "personas",
    )


def positive_int_or_none(count):
    return count if count and 0 < count < 2**31 else None


def school_records(tables):
    for _, payload, metadata in records(tables, "MINEDUC_AMIE_COSTA"):
        school = get_json_value(payload, "institucion")
        location = place(
            school,
            zero_pad_code(get_json_text(school, "cod_provincia"), 2),
            get_json_text(school, "cod_canton"),
        )
        male_count, female_count = (
            to_integer(
                get_json_value(
                    payload, f"estudiantes_detallado.bachillerato_3er_ano.{sex}"
                )
            )
            or 0
            for sex in "hm"
        )
        text_columns = ("amie", "zona", "parroquia", "nivel_educacion", "sostenimiento")
        row = {name: get_json_text(school, name) for name in text_columns} | {
            "periodo_lectivo": get_json_text(payload, "periodo_lectivo"),
            "anio_base": to_integer(get_json_value(payload, "anio_base")),
            "nombre_institucion": get_json_text(school, "nombre"),
            "total_estudiantes": to_integer(
                get_json_value(payload, "estudiantes_resumen.total_estudiantes")
            ),
            "bach3_total": positive_int_or_none(male_count + female_count),
            "bach3_femenino": positive_int_or_none(female_count),
            "bach3_masculino": positive_int_or_none(male_count),
        }
        if row["amie"]:
            yield location, row | get_location_key(location) | metadata


def expand_schools(tables):
    update_columns = [
        "total_estudiantes",
        "bach3_total",
        "bach3_femenino",
        "bach3_masculino",
    ]
    return upsert_rows(
        (row for _, row in school_records(tables)),
        ["amie", "periodo_lectivo"],
        update_columns,
    )


def get_official_province_codes(tables):
    rows = sorted(
        tables["province_codes"], key=lambda row: row["cod_provincia"], reverse=True
    )
    return {
        normalize_text(row["provincia"]): row["cod_provincia"]
        for row in rows
        if normalize_text(row["provincia"])
    }


def company_records(tables):
    province_codes = get_official_province_codes(tables)
    for _, payload, metadata in records(tables, "SUPERCIAS_DIRECTORIO"):
        company, address, financials = (
            get_json_value(payload, name)
            for name in ("empresa_metadata", "ubicacion", "financiero_ciiu")
        )
        location = place(
            address,
            province_codes.get(
                normalize_text(get_json_text(address, "provincia")), "90"
            ),
        )
        balance_year = trim(get_json_text(financials, "ultimo_balance_anio") or "")
        row = {
            "expediente": to_integer(
                get_json_value(company, "expediente", missing="0"), 64
            ),
            "periodo_reporte": get_json_text(payload, "periodo_reporte"),
            "nombre": title(get_json_text(company, "nombre")),
            **{
                name: get_json_text(company, name)
                for name in ("ruc", "situacion_legal", "tipo_compania")
            },
            **{
                name: get_json_text(financials, name)
                for name in ("ciiu_nivel1", "ciiu_nivel6")
            },
            "capital_suscrito": to_decimal(
                get_json_value(financials, "capital_suscrito"), 16, 2
            ),
            "ultimo_balance_anio": (
                positive_int_or_none(int(balance_year))
                if regex.fullmatch("[0-9]+", balance_year)
                else None
            ),
        }
        if row["expediente"] is not None:
            yield location, row | get_location_key(location) | metadata


def expand_companies(tables):
    return upsert_rows(
        (row for _, row in company_records(tables)), COMPANY_KEY, COMPANY_UPDATE_COLUMNS
    )


def companies_merge_batch(tables):
    existing_rows = expand_companies(
        only(tables, lambda row: row["fecha_extraccion"] < datetime(2026, 5, 4))
    )
    batch = expand_companies(
        only(tables, lambda row: row["fecha_extraccion"] >= datetime(2026, 5, 4))
    )
    existing_keys = {
        (row["expediente"], row["periodo_reporte"]) for row in existing_rows
    }
    rows = [row | {"action": "kept"} for row in existing_rows] + [
        row
        | {
            "action": (
                "updated"
                if (row["expediente"], row["periodo_reporte"]) in existing_keys
                else "inserted"
            )
        }
        for row in batch
    ]
    return upsert_rows(rows, COMPANY_KEY, [*COMPANY_UPDATE_COLUMNS, "action"])


def expand_declared_source(tables):
    rows = (
        {
            "fecha": day(get_json_value(payload, "periodo")),
            "cod_canton": zero_pad_code(get_json_text(payload, "codigo_canton"), 4),
        }
        | {"canal": channel, "monto_usd": to_decimal(amount, 16, 2)}
        | metadata
        for _, payload, metadata in records(tables, "REMESAS_CANTONALES")
        for channel, amount in entries(payload, "canales")
    )
    return upsert_rows(
        (row for row in rows if row["fecha"] and row["cod_canton"]),
        ["fecha", "cod_canton", "canal"],
    )


def declared_sources_refresh(tables):
    complete_rows = [
        row for row in landing.loaded_without_ids(tables) if row["estado"] == "COMPLETO"
    ]
    return expand_declared_source(
        concat_runs(tables, tables["landing_records"], complete_rows)
    )


def dim_time_build(tables):
    sources = (
        expand_oil_risk,
        expand_expectations,
        expand_gdp_real,
        expand_gdp_nominal,
        expand_labour_survey,
        expand_employment_matrix,
    )
    dates = {row["fecha"] for source in sources for row in source(tables)}
    dates |= {date_fields["fecha"] for _, _, date_fields in value_added_records(tables)}
    return [
        {
            "fecha": dt,
            "anio": dt.year,
            "mes": dt.month,
            "trimestre": (dt.month + 2) // 3,
        }
        for dt in dates
        if isinstance(dt, date)
    ]


def dim_geography_build(tables):
    sources = (
        value_added_records(tables),
        census_records(tables, "CENSO_GRUPO_OCUPACION"),
        census_records(tables, "CENSO_RAMA_ACTIVIDAD"),
        school_records(tables),
        company_records(tables),
    )
    locations_by_key = {}
    for source in sources:
        for location, *_ in source:
            locations_by_key.setdefault(
                (location["cod_provincia"], location["canton_key"]), location
            )
    return list(locations_by_key.values())


TYPED_TABLES = {
    "petroleo_riesgo": expand_oil_risk,
    "iee": expand_expectations,
    "pib_real": expand_gdp_real,
    "pib_nominal": expand_gdp_nominal,
    "enemdu": expand_labour_survey,
    "vab_cantonal": expand_value_added,
    "matriz_empleo": expand_employment_matrix,
    "censo_actividad": expand_census_activity,
    "censo_ocupacion": expand_census_occupation,
    "mineduc_amie": expand_schools,
    "supercias_directorio": expand_companies,
}


def landing_expand_all(tables):
    table_stats = []
    for name, build_table in {
        "dim_tiempo": dim_time_build,
        "dim_geografia": dim_geography_build,
        **TYPED_TABLES,
    }.items():
        rows = build_table(tables)
        last_extracted_at = (
            column_max(rows, "fecha_extraccion") if name in TYPED_TABLES else None
        )
        table_stats.append(
            {
                "table_name": name,
                "row_count": len(rows),
                "ultima_extraccion": last_extracted_at,
            }
        )
    return table_stats


def landing_expand_complete_only(tables):
    return landing_expand_all(only(tables, lambda row: row["estado"] == "COMPLETO"))
