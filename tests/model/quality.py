"""Reference implementations of the data quality reports."""

from collections import Counter
from operator import itemgetter

from tests.model import expansion, silver
from tests.model.companies import merge_overlapping_sets
from tests.model.schools import school_year
from tests.model.values import (
    clean,
    zero_pad_code,
    normalize_text,
    group_by,
    to_integer,
    non_null_values,
    ratio,
    total,
)


def check_unique_keys(tables):
    key_extractors = {
        "company_ranking": lambda row: (
            to_integer(row["expediente"], 64),
            to_integer(row["anio"], 64),
        ),
        "company_directory": lambda row: (to_integer(row["expediente"], 64),),
        "school_history": lambda row: (
            row["codigo_institucion"],
            school_year(row["periodo"]),
        ),
    }
    report = []
    for table_name, extract_key in key_extractors.items():
        for (key,), rows in group_by(
            (
                row | {"row_id": None, "key": extract_key(row)}
                for row in tables[table_name]
            ),
            "key",
        ).items():
            if None not in key and len(rows) > 1:
                counts = {
                    "row_count": len(rows),
                    "variants": len({tuple(row.values()) for row in rows}),
                }
                report.append(
                    {
                        "table_name": table_name,
                        "key_1": str(key[0]),
                        "key_2": str(key[1]) if key[1:] else None,
                    }
                    | counts
                )
    return report


def check_foreign_keys(tables):
    province_codes = set(non_null_values(tables["province_codes"], "cod_provincia"))
    ranking_ids, directory_ids = (
        [to_integer(row["expediente"], 64) for row in tables[table_name]]
        for table_name in ("company_ranking", "company_directory")
    )
    relations = {
        "ranking_company": (ranking_ids, set(directory_ids)),
        "directory_province": (
            [
                zero_pad_code(row["pro_codigo"], 2)
                for row in tables["company_directory"]
            ],
            province_codes,
        ),
        "school_province": (
            non_null_values(tables["school_history"], "cod_provincia"),
            province_codes,
        ),
    }
    return [
        {"relation": relation, "missing_key": str(key), "row_count": count}
        for relation, (foreign_keys, parent_keys) in relations.items()
        for key, count in Counter(foreign_keys).items()
        if key is not None and key not in parent_keys
    ]


def check_required_values(tables):
    report = []
    for table_name in (
        "company_ranking",
        "company_directory",
        "school_history",
        "census_counts",
    ):
        for column in set(tables.columns(table_name)) - {"row_id"}:
            row_count, values = len(tables[table_name]), non_null_values(
                tables[table_name], column
            )
            counts = {
                "row_count": row_count,
                "null_count": row_count - len(values),
                "blank_count": sum(not clean(value) for value in values),
            }
            report.append({"table_name": table_name, "column_name": column} | counts)
    return report


def check_value_domains(tables):
    # Documented allowed values for each categorical column.
    domains = {
        "tipo_educacion": ("Ordinaria", "Especial", "Popular Permanente"),
        "sostenimiento": ("Fiscal", "Particular", "Fiscomisional", "Municipal"),
        "modallidad": ("Presencial", "Semipresencial", "A distancia"),
        "jornada": ("Matutina", "Vespertina", "Nocturna", "Completa"),
        "area": ("Urbana", "Rural"),
    }
    return [
        {"column_name": column, "bad_value": value, "row_count": count}
        for column, allowed_values in domains.items()
        for value, count in Counter(
            non_null_values(tables["school_history"], column)
        ).items()
        if value not in allowed_values
    ]


def check_text_lengths(tables):
    declared_lengths = dict(
        periodo_reporte=10,
        nombre=250,
        situacion_legal=20,
        tipo_compania=80,
        ciiu_nivel1=5,
        ciiu_nivel6=10,
        ruc=13,
    )
    companies = expansion.expand_companies(tables)
    report = []
    for column, limit in declared_lengths.items():
        lengths = [len(value) for value in non_null_values(companies, column)]
        violations = sum(
            length > limit or (column == "ruc" and length < limit) for length in lengths
        )
        counts = {
            "checked": len(lengths),
            "violations": violations,
            "max_length": max(lengths, default=None),
        }
        report.append({"column_name": column, "declared_length": limit} | counts)
    return report


def ranking_profile(tables):
    numeric_columns = (
        "expediente",
        "anio",
        "ingresos_ventas",
        "activos",
        "patrimonio",
        "utilidad_an_imp",
        "n_empleados",
    )
    rows = silver.silver_company_ranking(tables)
    report = []
    for column in tables.columns("company_ranking"):
        values = non_null_values(rows, column)
        numeric_values, text_values = (
            ([float(value) for value in values], [])
            if column in numeric_columns
            else ([], values)
        )
        report.append(
            {
                "column_name": column,
                "row_count": len(rows),
                "null_count": len(rows) - len(values),
                "distinct_count": len(set(values)),
            }
            | {
                "min_number": min(numeric_values, default=None),
                "max_number": max(numeric_values, default=None),
            }
            | {
                "min_text": min(text_values, default=None),
                "max_text": max(text_values, default=None),
            }
        )
    return report


def province_name_lookup(tables):
    province_codes = expansion.get_official_province_codes(tables)
    report = []
    for (raw_name,), rows in group_by(tables["company_directory"], "provincia").items():
        official_code = province_codes.get(normalize_text(raw_name), "90")
        conflicts = sum(
            zero_pad_code(row["pro_codigo"], 2) not in (None, official_code)
            for row in rows
        )
        report.append(
            {
                "provincia": raw_name,
                "folded": normalize_text(raw_name),
                "cod_provincia": official_code,
                "matched": normalize_text(raw_name) in province_codes,
            }
            | {"row_count": len(rows), "code_conflicts": conflicts}
        )
    return report


def within_one_edit(first, second):
    prefix_length = next(
        (index for index, pair in enumerate(zip(first, second)) if pair[0] != pair[1]),
        min(len(first), len(second)),
    )
    first, second = first[prefix_length:], second[prefix_length:]
    return first[1:] == second[1:] or first[1:] == second or first == second[1:]


def canton_spelling_groups(tables):
    normalized_rows = [
        row | {"canton": normalize_text(row["canton"])}
        for row in expansion.dim_geography_build(tables)
        if row["canton"]
    ]
    report = []
    for (province_code,), rows in group_by(normalized_rows, "cod_provincia").items():
        names = set(non_null_values(rows, "canton"))
        for name, group in merge_overlapping_sets(
            [candidate for candidate in names if within_one_edit(base_name, candidate)]
            for base_name in names
        ).items():
            canton_code = min(
                non_null_values(
                    (row for row in rows if row["canton"] in group), "cod_canton"
                ),
                default=None,
            )
            report.append(
                {
                    "cod_provincia": province_code,
                    "canton_name": name,
                    "group_name": min(group),
                    "group_size": len(group),
                    "cod_canton": canton_code,
                }
            )
    return report


def market_series_reconciliation(tables):
    quotes = expansion.oil_risk_table(expansion.oil_risk_updates(tables, missing=None))
    report = []
    observations = sorted(
        silver.observations(tables["series_lines"]), key=lambda row: row["entrega"]
    )
    for series_name, column in (("wti", "precio_wti"), ("riesgo", "riesgo_pais_pb")):
        extracted_values = {
            row["fecha"]: float(row[column])
            for row in quotes
            if row[column] is not None
        }
        file_values = {
            row["fecha"]: row["valor"]
            for row in observations
            if row["archivo"] == series_name
        }
        for quote_date in extracted_values | file_values:
            extracted_value = extracted_values.get(quote_date)
            file_value = file_values.get(quote_date)
            finding = (
                "only_file"
                if extracted_value is None
                else "only_robot" if file_value is None else "differs"
            )
            if finding != "differs" or abs(extracted_value - file_value) > 0.005 * abs(
                file_value
            ):
                report.append(
                    {
                        "archivo": series_name,
                        "fecha": quote_date,
                        "robot_valor": extracted_value,
                        "file_valor": file_value,
                        "finding": finding,
                    }
                )
    return report


def value_added_reconciliation(tables):
    canton_rows = (
        row | {"anio": row["fecha"].year}
        for row in expansion.expand_value_added(tables)
        if row["fecha"]
    )
    published_rows = silver.silver_value_added(
        {"sheet_rows": sorted(tables["sheet_rows"], key=itemgetter("fila", "row_id"))}
    )
    canton_groups, published_groups = (
        group_by(rows, "anio", "cod_provincia")
        for rows in (canton_rows, published_rows)
    )
    report = []
    for key in {*canton_groups, *published_groups}:
        computed_total = total(canton_groups[key], "vab_miles_usd")
        published_versions = (
            (row["entrega"], position, row["vab_miles_usd"])
            for position, row in enumerate(published_groups[key])
        )
        latest_delivery, _, published_total = max(
            published_versions, default=(None, None, None)
        )
        report.append(
            {
                "anio": key[0],
                "cod_provincia": key[1],
                "cantons_miles_usd": computed_total,
                "entrega": latest_delivery,
            }
            | {
                "published_miles_usd": published_total,
                "coverage_pct": ratio(computed_total, published_total, factor=100),
            }
        )
    return report
