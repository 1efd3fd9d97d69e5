"""Reference model of the silver tables built from the agencies' source files."""

import itertools
from collections import Counter
from datetime import date, timedelta

import regex

from tests.model import expansion
from tests.model.values import (
    element_at,
    clean,
    zero_pad_code,
    day,
    to_double,
    fields,
    normalize_text,
    group_by,
    to_integer,
    non_null_values,
    to_year_start,
    select_columns,
    title,
    trim,
)

# Spanish month abbreviations in calendar order.
MONTHS = (
    "ene",
    "feb",
    "mar",
    "abr",
    "may",
    "jun",
    "jul",
    "ago",
    "sep",
    "oct",
    "nov",
    "dic",
)
# Expected registry headers, spelled exactly as in the source files, mapped to output column names.
TEXT_HEADERS = {
    "Año_Lectivo": "ao_lectivo",
    "AMIE": "amie",
    "Nombre Institución": "nombre_institucion",
    "Zona  ": "zona",
    "Provincia": "provincia",
    "Cod_Provincia": "cod_provincia",
    "Cantón": "canton",
    "Cod_Cantón": "cod_canton",
    "Parroquia": "parroquia",
    "Tipo Educación": "tipo_educacion",
    "Nivel Educación": "nivel_educacion",
    "Sostenimiento": "sostenimiento",
}
COUNT_HEADERS = {
    "Total_Docentes": "total_docentes",
    "Total_Estudiantes": "total_estudiantes",
    "Estudiantes_Femenino": "estudiantes_femenino",
    "Estudiantes_Masculino": "estudiantes_masculino",
    "EstudiantesFemeninoTercerAñoBACH": "bach3_femenino",
    "EstudiantesMasculinoTercerAñoBACH": "bach3_masculino",
    "EstudiantesFemeninoPromovidosTercerAñoBACH": "bach3_fem_promovidos",
    "EstudiantesMasculinoPromovidosTercerAñoBACH": "bach3_masc_promovidos",
    "EstudiantesFemeninoNoPromovidosTercerAñoBACH": "bach3_fem_no_promovidos",
    "EstudiantesMasculinoNoPromovidosTercerAñoBACH": "bach3_masc_no_promovidos",
    "EstudiantesFemeninoAbandonoTercerAñoBACH": "bach3_fem_abandono",
    "EstudiantesMasculinoAbandonoTercerAñoBACH": "bach3_masc_abandono",
}
HEADERS = TEXT_HEADERS | COUNT_HEADERS


def sheet(tables, name, header_row):
    rows = (
        row
        for row in tables["sheet_rows"]
        if row["hoja"] == name and row["fila"] > header_row
    )
    return [(row, row["celdas"]) for row in sorted(rows, key=lambda row: row["fila"])]


def numbers(cells, start, *names):
    return {
        name: to_double(element_at(cells, position))
        for position, name in enumerate(names, start)
    }


def observations(lines, *files):
    for line in sorted(lines, key=lambda line: line["fila"]):
        parts = fields(line["linea"])
        obs_date = day(element_at(parts, 1))
        value = to_double((element_at(parts, 2) or "").replace(",", "."))
        if (
            line["fila"] > 1
            and obs_date
            and value is not None
            and (not files or line["archivo"] in files)
        ):
            yield line | {"fecha": obs_date, "valor": value}


def silver_gdp_real(tables):
    return [
        select_columns(row, "row_id", "entrega")
        | {"anio": int(cells[0][:4])}
        | numbers(cells, 2, "pib_musd", "poblacion", "pib_percapita", "variacion_pct")
        for row, cells in sheet(tables, "pib_real", 10)
        if regex.fullmatch(r"[0-9]{4}( *\(p\))?", element_at(cells, 1) or "")
    ]


def silver_gdp_nominal(tables):
    return [
        select_columns(row, "row_id", "entrega", "fecha")
        | {"anio": row["fecha"].year, "pib_percapita_nominal_usd": row["valor"]}
        for row in observations(tables["series_lines"], "pib_nominal")
    ]


def silver_value_added(tables):
    headers = {
        row["entrega"]: cells
        for row, cells in sheet(tables, "vab", 8)
        if row["fila"] == 9
    }
    rows = []
    for row, cells in sheet(tables, "vab", 9):
        for header, cell in zip(headers.get(row["entrega"], [])[2:], cells[2:]):
            year_match = regex.search("[0-9]{4}", header or "")
            if (
                year_match
                and regex.fullmatch("[0-9]+", cells[0] or "")
                and to_double(cell) is not None
            ):
                province = {
                    "cod_provincia": zero_pad_code(cells[0], 2),
                    "provincia": title(clean(cells[1])),
                }
                rows.append(
                    {
                        "entrega": row["entrega"],
                        "anio": int(year_match[0]),
                        "vab_miles_usd": to_double(cell),
                    }
                    | province
                )
    return rows


def silver_oil_risk(tables):
    files, rows = ("wti", "crudo", "riesgo"), []
    quotes = (
        row
        for row in observations(tables["series_lines"], *files)
        if row["fecha"] <= date(2026, 7, 15)
    )
    for (delivery, obs_date), lines in group_by(quotes, "entrega", "fecha").items():
        values = (
            [line["valor"] for line in lines if line["archivo"] == name] or [None]
            for name in files
        )
        for wti_price, crude_price, country_risk in itertools.product(*values):
            metrics = {
                "precio_petroleo_wti": wti_price,
                "precio_crudo": crude_price,
                "riesgo_pais_pb": None if (country_risk or 0) < 0 else country_risk,
            }
            rows.append({"entrega": delivery, "fecha": obs_date} | metrics)
    return rows


def silver_expectations(tables):
    first_row_by_key = {}
    for row, cells in sheet(tables, "iee", 8):
        indexes = numbers(
            cells,
            2,
            "iee_global",
            "iee_comercio",
            "iee_construccion",
            "iee_manufactura",
            "iee_servicios",
        )
        valid_indexes = {
            name: value if 0 <= (value or 0) <= 200 else None
            for name, value in indexes.items()
        }
        if obs_date := day(element_at(cells, 1)):
            first_row_by_key.setdefault(
                (row["entrega"], obs_date),
                {"entrega": row["entrega"], "fecha": obs_date} | valid_indexes,
            )
    return list(first_row_by_key.values())


def parse_labour_rows(tables):
    for row, cells in sheet(tables, "enemdu", 2):
        period = trim(element_at(cells, 2) or "").lower()
        period_start = None
        if period[:3] in MONTHS and regex.search(r"-[0-9]{2}\Z", period):
            period_start = date(
                int(period[-2:]) + (2000 if int(period[-2:]) <= 30 else 1900),
                MONTHS.index(period[:3]) + 1,
                1,
            )
        if clean(element_at(cells, 3)):
            yield select_columns(row, "row_id", "entrega") | {
                "fecha": period_start,
                "indicador": trim(cells[2]),
            }, cells


def silver_labour_survey(tables):
    return [
        row
        | {
            "anio": row["fecha"] and row["fecha"].year,
            "encuesta": cells[0],
            "periodo": cells[1],
        }
        | numbers(cells, 4, "total_nacional", "total_urbana", "total_rural")
        for row, cells in parse_labour_rows(tables)
    ]


def labour_survey_long(tables):
    return [
        row | {"grupo": group, "valor": value}
        for row, cells in parse_labour_rows(tables)
        for group, value in numbers(
            cells, 4, "nacional", "urbana", "rural", "hombre", "mujer"
        ).items()
        if value is not None
    ]


def silver_census(tables):
    rows = (
        {
            "provincia": title(clean(row["provincia"])),
            "canton": title(clean(row["canton"])),
            "ciiu": title(clean(row["rama_actividad"])),
            "sexo": clean(row["sexo"]) and row["sexo"],
            "personas": to_double(row["total_personas"]),
        }
        for row in tables["census_counts"]
    )
    return [row | {"anio_censo": 2022} for row in rows if set(row.values()) != {None}]


def silver_company_ranking(tables):
    return [
        row
        | {
            "expediente": to_integer(row["expediente"], 64),
            "anio": to_integer(row["anio"]),
        }
        | {
            name: clean(row[name]) and clean(row[name]).upper()
            for name in ("ciiu_n1", "ciiu_n6")
        }
        | {
            name: to_double(row[name])
            for name in (
                "ingresos_ventas",
                "activos",
                "patrimonio",
                "utilidad_an_imp",
                "n_empleados",
            )
        }
        for row in tables["company_ranking"]
        if clean(row["ingresos_ventas"]) or clean(row["activos"])
    ]


def directory_reject_reason(row):
    tax_id = clean(row["ruc"])
    if tax_id is None:
        return "ruc_blank"
    if not (tax_id.isascii() and tax_id.isdigit()):
        return "ruc_not_digits"
    if len(tax_id) != 13:
        return "ruc_length"
    return "expediente" if to_integer(row["expediente"], 64) is None else None


def silver_company_directory(tables):
    return [
        {
            "expediente": to_integer(row["expediente"], 64),
            "ruc": trim(row["ruc"]),
            "nombre": title(clean(row["nombre"])),
            "tipo": clean(row["tipo"]),
            "pro_codigo": zero_pad_code(row["pro_codigo"], 2),
            "provincia": title(clean(row["provincia"])),
        }
        for row in tables["company_directory"]
        if not directory_reject_reason(row)
    ]


def directory_rejects(tables):
    return [
        row | {"reason": directory_reject_reason(row)}
        for row in tables["company_directory"]
        if directory_reject_reason(row)
    ]


def parse_registry_files(tables):
    for (batch_id,), lines in group_by(tables["registry_lines"], "lote").items():
        header = next(
            (fields(line["linea"]) for line in lines if line["fila"] == 11), []
        )
        yield batch_id, header, [
            line for line in lines if line["fila"] > 11 and line["linea"]
        ]


def silver_school_registry(tables):
    rows = []
    for _, header, lines in parse_registry_files(tables):
        for line in lines:
            parts = fields(line["linea"])
            row = {
                name: (
                    element_at(parts, header.index(source_name) + 1)
                    if source_name in header
                    else None
                )
                for source_name, name in HEADERS.items()
            }
            row = {
                name: None if value in ("", "-") else value
                for name, value in row.items()
            }
            row |= {
                name: title(clean(row[name]))
                for name in ("provincia", "canton", "parroquia")
            }
            row |= {name: to_integer(row[name]) for name in COUNT_HEADERS.values()}
            row |= {
                "cod_provincia": zero_pad_code(row["cod_provincia"], 2),
                "cod_canton": zero_pad_code(row["cod_canton"], 4),
            }
            student_counts = [
                count
                for count in (row["bach3_femenino"], row["bach3_masculino"])
                if count is not None
            ]
            rows.append(
                select_columns(line, "row_id", "lote")
                | row
                | {"bach3_total": sum(student_counts) if student_counts else None}
            )
    return rows


def registry_schema_check(tables):
    report = []
    for batch_id, header, lines in parse_registry_files(tables):
        missing_columns = sorted(
            name for source_name, name in HEADERS.items() if source_name not in header
        )
        report.append(
            {
                "lote": batch_id,
                "header_fields": len(header),
                "missing_count": len(missing_columns),
                "missing_columns": ",".join(missing_columns),
                "data_lines": len(lines),
                "ragged_lines": sum(
                    len(fields(line["linea"])) != len(header) for line in lines
                ),
            }
        )
    return report


def silver_refresh_all(tables):
    builders_by_group = {
        "central_bank": (
            silver_gdp_real,
            silver_gdp_nominal,
            silver_value_added,
            silver_oil_risk,
            silver_expectations,
        ),
        "statistics_office": (silver_labour_survey, silver_census),
        "company_registry": (silver_company_ranking, silver_company_directory),
        "education": (silver_school_registry,),
    }
    report = []
    for group, builders in builders_by_group.items():
        for builder in builders:
            rows = builder(tables)
            null_count = sum(value is None for row in rows for value in row.values())
            report.append(
                {
                    "table_name": builder.__name__,
                    "source_group": group,
                    "row_count": len(rows),
                    "null_cells": null_count,
                }
            )
    return report


def get_latest_observations(tables):
    key_columns = ("entrega", "archivo", "fecha")
    return [
        select_columns(lines[-1], *key_columns, "valor")
        for lines in group_by(
            observations(tables["series_lines"]), *key_columns
        ).values()
    ]


def series_calendar_average(tables):
    rows = []
    for series in group_by(
        get_latest_observations(tables), "entrega", "archivo"
    ).values():
        for row in series:
            window_values = [
                other["valor"]
                for other in series
                if timedelta(0) <= row["fecha"] - other["fecha"] <= timedelta(29)
            ]
            rows.append(
                row
                | {
                    "days_with_value": len(window_values),
                    "mean_30d": sum(window_values) / len(window_values),
                }
            )
    return rows


def series_revisions(tables):
    rows = []
    for versions in group_by(
        sorted(get_latest_observations(tables), key=lambda row: row["entrega"]),
        "archivo",
        "fecha",
    ).values():
        values = non_null_values(versions, "valor")
        deltas = [
            abs(current - previous)
            for previous, current in itertools.pairwise(values)
            if current != previous
        ]
        rows.append(
            select_columns(versions[0], "archivo", "fecha")
            | {
                "deliveries": len(values),
                "first_valor": values[0],
                "last_valor": values[-1],
            }
            | {
                "last_entrega": versions[-1]["entrega"],
                "revisions": len(deltas),
                "max_revision": max(deltas, default=0.0),
            }
        )
    return rows


def silver_star_load(tables):
    province_codes = expansion.get_official_province_codes(tables)
    directory_by_company = group_by(silver_company_directory(tables), "expediente")
    province_resolvers = {
        silver_value_added: lambda row: row["cod_provincia"] or "00",
        silver_school_registry: lambda row: row["cod_provincia"] or "00",
        silver_company_directory: lambda row: row["pro_codigo"] or "90",
        silver_company_ranking: lambda row: min(
            non_null_values(directory_by_company[row["expediente"],], "pro_codigo"),
            default="90",
        ),
        silver_census: lambda row: province_codes.get(
            normalize_text(row["provincia"]), "90"
        ),
    }
    yearly_builders = (silver_gdp_real, silver_value_added)
    counts = Counter()
    for builder in {
        *province_resolvers,
        *yearly_builders,
        silver_gdp_nominal,
        silver_oil_risk,
        silver_expectations,
        silver_labour_survey,
    }:
        for row in builder(tables):
            date_key = (
                to_year_start(str(row["anio"]))
                if builder in yearly_builders
                else row.get("fecha")
            )
            canton_key = (
                row.get("cod_canton") or normalize_text(row.get("canton")) or "0000"
            )
            geography_key = (
                (province_resolvers[builder](row), canton_key)
                if builder in province_resolvers
                else (None, None)
            )
            counts[builder.__name__, date_key, *geography_key] += 1
    names = ("table_name", "fecha", "cod_provincia", "canton_key", "row_count")
    return [dict(zip(names, (*key, count))) for key, count in counts.items()]
