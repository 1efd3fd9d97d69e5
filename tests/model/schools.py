"""Reference implementations of the school star schema and school reports."""

from fractions import Fraction

import regex

from tests.model import silver
from tests.model.values import (
    WHITESPACE_PATTERN,
    group_by,
    to_integer,
    non_null_values,
    select_columns,
    ratio,
    round_half_up,
    total,
    trim,
)

LOCATION_COLUMNS = "provincia cod_provincia canton cod_canton parroquia cod_parroquia zona regimen_escolar".split()
COUNT_COLUMNS = {
    "total_estudiantes": "total_estudiantes",
    "total_docentes": "total_docentes",
    **{
        f"{role}_{sex[0]}": f"{role}_{sex}"
        for role in ("estudiantes", "docentes")
        for sex in ("femenino", "masculino")
    },
}


def school_year(period):
    return period and trim(regex.sub(rf"{WHITESPACE_PATTERN}+Inicio\Z", "", period))


def read(tables):
    """Return all school history rows in source order, typed and flagged as kept, duplicate or missing a key."""
    seen_keys, rows = set(), []
    for raw_row in sorted(tables["school_history"], key=lambda row: row["row_id"]):
        counts = {
            column: to_integer(raw_row[source_column])
            for column, source_column in COUNT_COLUMNS.items()
        }
        key = (raw_row["codigo_institucion"], school_year(raw_row["periodo"]))
        row = raw_row | {column: count or 0 for column, count in counts.items()}
        row |= {
            "cod_amie": key[0],
            "anio_lectivo": key[1],
            "modalidad": raw_row["modallidad"],
            "nivel_educacion": raw_row["nivel_educativo"],
            "ratio_est_docente": ratio(
                row["total_estudiantes"], row["total_docentes"], 2
            ),
            "inconsistente_genero": int(
                row["total_estudiantes"] != row["estudiantes_f"] + row["estudiantes_m"]
            ),
            "zeroed": list(counts.values()).count(None),
            "fate": (
                "without key"
                if None in key
                else "duplicate" if key in seen_keys else "kept"
            ),
        }
        seen_keys.add(key)
        rows.append(row)
    return rows


def kept(tables):
    return [row for row in read(tables) if row["fate"] == "kept"]


def latest(tables):
    return {
        row["cod_amie"]: row
        for row in sorted(kept(tables), key=lambda row: row["anio_lectivo"])
    }


def with_latest_attribute(tables, attribute, year=None):
    latest_by_school = latest(tables)
    return [
        row | select_columns(latest_by_school[row["cod_amie"]], attribute)
        for row in kept(tables)
        if year in (None, row["anio_lectivo"])
    ]


def location_of(row):
    return tuple(row[column] for column in LOCATION_COLUMNS)


def assign_location_ids(rows):
    return {
        location: location_id
        for location_id, location in enumerate(
            dict.fromkeys(map(location_of, rows)), start=1
        )
    }


def school_star_load(tables):
    return [
        select_columns(
            row,
            "cod_amie",
            "anio_lectivo",
            *COUNT_COLUMNS,
            "ratio_est_docente",
            "inconsistente_genero",
        )
        for row in kept(tables)
    ]


def school_dim_location(tables):
    return [
        dict(zip(LOCATION_COLUMNS, location), id_ubicacion=location_id)
        for location, location_id in assign_location_ids(kept(tables)).items()
    ]


def school_dim_institution(tables):
    location_ids = assign_location_ids(kept(tables))
    columns = "cod_amie nombre_institucion tipo_educacion sostenimiento modalidad jornada area nivel_educacion".split()
    return [
        select_columns(row, *columns) | {"id_ubicacion": location_ids[location_of(row)]}
        for row in latest(tables).values()
    ]


def location_keys_extend(tables):
    rows = kept(tables)
    initial_ids = assign_location_ids(
        row for row in rows if row["anio_lectivo"] < "2016-2017"
    )
    location_ids = assign_location_ids(
        sorted(rows, key=lambda row: row["anio_lectivo"] >= "2016-2017")
    )
    return [
        dict(
            zip(LOCATION_COLUMNS, location),
            id_ubicacion=location_id,
            first_load=1 if location in initial_ids else 2,
        )
        for location, location_id in location_ids.items()
    ]


def school_cleaning_report(tables):
    report = []
    for (year,), rows in group_by(read(tables), "anio_lectivo").items():
        statuses = non_null_values(rows, "fate")
        inconsistent_count = sum(
            row["inconsistente_genero"] for row in rows if row["fate"] == "kept"
        )
        report.append(
            {
                "anio_lectivo": year,
                "rows_read": len(rows),
                "rows_without_key": statuses.count("without key"),
                "duplicates": statuses.count("duplicate"),
                "rows_kept": statuses.count("kept"),
                "zeroed_cells": total(rows, "zeroed"),
                "inconsistent": inconsistent_count,
                "inconsistent_pct": ratio(
                    inconsistent_count, statuses.count("kept"), 1, 100
                ),
            }
        )
    return report


def sum_columns(rows, *names):
    return {name: total(rows, name) for name in names}


def count_schools(rows):
    return len(set(non_null_values(rows, "cod_amie")))


def student_teacher_ratio(rows):
    return ratio(total(rows, "total_estudiantes"), total(rows, "total_docentes"), 1)


def enrolment_percentage(rows, name):
    return ratio(total(rows, name), total(rows, "total_estudiantes"), 1, 100)


def enrolment_national_kpi(tables):
    rows = [row for row in kept(tables) if row["anio_lectivo"] == "2022-2023"]
    teacher_metrics = {
        "docentes_nacional": total(rows, "total_docentes"),
        "ratio_nacional": student_teacher_ratio(rows),
    }
    return [
        {
            "matricula_nacional": total(rows, "total_estudiantes"),
            "instituciones_activas": count_schools(rows),
        }
        | teacher_metrics
    ]


def enrolment_national_history(tables):
    return [
        {"anio_lectivo": year, "instituciones_nacional": count_schools(rows)}
        | {
            "matricula_nacional": total(rows, "total_estudiantes"),
            "ratio_nacional": student_teacher_ratio(rows),
        }
        for (year,), rows in group_by(kept(tables), "anio_lectivo").items()
    ]


def teacher_load_by_province(tables):
    return [
        {
            "provincia": province,
            "ratio_est_docente": student_teacher_ratio(rows),
            "num_instituciones": count_schools(rows),
        }
        | sum_columns(rows, "total_estudiantes", "total_docentes")
        for (province,), rows in group_by(
            with_latest_attribute(tables, "provincia", "2022-2023"), "provincia"
        ).items()
    ]


def gender_gap_by_level(tables):
    consistent_rows = (
        row
        for row in with_latest_attribute(tables, "nivel_educacion", "2022-2023")
        if not row["inconsistente_genero"]
    )
    return [
        {"nivel_educacion": level, "total": total(rows, "total_estudiantes")}
        | {
            "mujeres": total(rows, "estudiantes_f"),
            "pct_mujeres": enrolment_percentage(rows, "estudiantes_f"),
        }
        | {
            "hombres": total(rows, "estudiantes_m"),
            "pct_hombres": enrolment_percentage(rows, "estudiantes_m"),
        }
        for (level,), rows in group_by(consistent_rows, "nivel_educacion").items()
    ]


def enrolment_province_history(tables):
    province_rows = (
        row
        for row in with_latest_attribute(tables, "provincia")
        if row["provincia"] == "VALDORIA" and row["anio_lectivo"] >= "2009-2010"
    )
    return [
        {"anio_lectivo": year, "instituciones_activas": count_schools(rows)}
        | {
            "pct_mujeres": enrolment_percentage(rows, "estudiantes_f"),
            "ratio_est_docente": student_teacher_ratio(rows),
        }
        | sum_columns(
            rows,
            "total_estudiantes",
            "estudiantes_f",
            "estudiantes_m",
            "total_docentes",
        )
        for (year,), rows in group_by(province_rows, "anio_lectivo").items()
    ]


def enrolment_by_funding(tables):
    return [
        {
            "anio_lectivo": year,
            "sostenimiento": funding,
            "instituciones": count_schools(rows),
            "ratio_est_docente": student_teacher_ratio(rows),
        }
        | {
            "pct_matricula": ratio(
                total(rows, "total_estudiantes"),
                total(year_rows, "total_estudiantes"),
                1,
                100,
            )
        }
        | sum_columns(rows, "total_estudiantes", "total_docentes")
        for (year,), year_rows in group_by(
            with_latest_attribute(tables, "sostenimiento"), "anio_lectivo"
        ).items()
        for (funding,), rows in group_by(year_rows, "sostenimiento").items()
    ]


def filter_valid_school_years(rows):
    return [
        row for row in rows if regex.fullmatch("[0-9]{4}-[0-9]{4}", row["anio_lectivo"])
    ]


def school_openings_closures(tables):
    valid_rows = filter_valid_school_years(with_latest_attribute(tables, "provincia"))
    report = []
    years_by_school = {
        school_code: non_null_values(rows, "anio_lectivo")
        for (school_code,), rows in group_by(valid_rows, "cod_amie").items()
    }
    all_years = set(non_null_values(valid_rows, "anio_lectivo"))
    for (province, year), rows in group_by(
        valid_rows, "provincia", "anio_lectivo"
    ).items():
        opened = [
            row
            for row in rows
            if year == min(years_by_school[row["cod_amie"]]) != min(all_years)
        ]
        closed = [
            row
            for row in rows
            if year == max(years_by_school[row["cod_amie"]]) != max(all_years)
        ]
        counts = {"active": len(rows), "opened": len(opened), "closed": len(closed)}
        report.append(
            {
                "provincia": province,
                "anio_lectivo": year,
                "pupils_in_closed": total(closed, "total_estudiantes") or 0,
            }
            | counts
        )
    return report


def enrolment_trend_forecast(tables):
    forecasts = []
    for (school_code,), rows in group_by(
        (
            row
            for row in filter_valid_school_years(kept(tables))
            if row["total_estudiantes"] > 0
        ),
        "cod_amie",
    ).items():
        xs, ys = [int(row["anio_lectivo"][:4]) for row in rows], non_null_values(
            rows, "total_estudiantes"
        )
        if len(set(xs)) >= 3:
            mean_x, mean_y = Fraction(sum(xs), len(xs)), Fraction(sum(ys), len(ys))
            slope = sum((x - mean_x) * (y - mean_y) for x, y in zip(xs, ys)) / sum(
                (x - mean_x) ** 2 for x in xs
            )
            forecast = max(mean_y + slope * (max(xs) + 1 - mean_x), 0)
            trend = {
                "slope": round_half_up(slope, 4),
                "forecast_year": max(xs) + 1,
                "forecast": round_half_up(forecast, 4),
            }
            forecasts.append(
                {"cod_amie": school_code, "observations": len(rows)} | trend
            )
    return forecasts


def registry_level_counts(tables):
    schools_by_level = group_by(
        silver.silver_school_registry(tables), "nivel_educacion"
    )
    return [
        {"nivel_educacion": level, "row_count": len(rows)}
        for (level,), rows in schools_by_level.items()
        if level
    ]


def registry_top_provinces(tables):
    schools_by_province = group_by(silver.silver_school_registry(tables), "provincia")
    ranked = sorted(
        (-(total(rows, "bach3_total") or 0), province)
        for (province,), rows in schools_by_province.items()
        if province
    )
    return [
        {"position": position, "provincia": province, "bach3_total": -negated_total}
        for position, (negated_total, province) in enumerate(ranked[:5], 1)
    ]


def deduplicate_schools(tables, *required):
    rows = sorted(silver.silver_school_registry(tables), key=lambda row: row["row_id"])
    return [
        group[0]
        for group in group_by(
            (row for row in rows if all(row[column] for column in required)), "amie"
        ).values()
    ]


def final_year_outcomes(tables):
    outcomes = ("promovidos", "no_promovidos", "abandono")
    outcome_rows = []
    for school in deduplicate_schools(tables, "amie"):
        for sex, enrolment_column, sex_abbrev in (
            ("F", "bach3_femenino", "fem"),
            ("M", "bach3_masculino", "masc"),
        ):
            counts = {"matriculados": school[enrolment_column]} | {
                outcome: school[f"bach3_{sex_abbrev}_{outcome}"] for outcome in outcomes
            }
            if None not in counts.values() and school[enrolment_column] > 0:
                outcome_rows.append(
                    counts | {"cod_provincia": school["cod_provincia"], "sexo": sex}
                )
    return [
        {"cod_provincia": province_code, "sexo": sex, "instituciones": len(rows)}
        | sum_columns(rows, "matriculados", *outcomes)
        | {
            f"pct_{outcome}": ratio(
                total(rows, outcome), total(rows, "matriculados"), 1, 100
            )
            for outcome in ("promovidos", "abandono")
        }
        for (province_code, sex), rows in group_by(
            outcome_rows, "cod_provincia", "sexo"
        ).items()
    ]


def graduates_vs_companies_from_files(tables):
    schools_by_province = group_by(
        deduplicate_schools(tables, "amie", "cod_provincia"), "cod_provincia"
    )
    companies_by_province = group_by(
        silver.silver_company_directory(tables), "pro_codigo"
    )
    report = []
    for key in {*schools_by_province, *companies_by_province} - {(None,)}:
        student_count = total(schools_by_province[key], "bach3_total") or 0
        company_count = len(
            set(non_null_values(companies_by_province[key], "expediente"))
        )
        counts = {
            "num_instituciones": len(schools_by_province[key]),
            "total_bachilleres_3ro": student_count,
            "total_empresas": company_count,
        }
        report.append(
            {
                "cod_provincia": key[0],
                "ratio_bachilleres_por_empresa": ratio(student_count, company_count, 2),
            }
            | counts
        )
    ratios = sorted(
        non_null_values(report, "ratio_bachilleres_por_empresa"), reverse=True
    )
    ranks = {value: ratios.index(value) + 1 for value in ratios}
    return [
        row | {"demand_rank": ranks.get(row["ratio_bachilleres_por_empresa"])}
        for row in report
    ]
