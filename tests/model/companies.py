"""Reference implementations of the company analyses that have exact, deterministic results."""

import itertools

import regex

from tests.model import expansion, silver
from tests.model.values import (
    column_max,
    group_by,
    non_null_values,
    subtract_or_none,
    nulls_first_key,
    select_columns,
    ratio,
    total,
)

REVENUE = "ingresos_ventas"


def filings(tables, *required):
    rows = silver.silver_company_ranking(tables)
    return [
        row
        for row in rows
        if all(row[name] is not None for name in ("expediente", "anio", *required))
    ]


def max_revenue_by_key(rows, *key):
    return [
        select_columns(group[0], *key) | {REVENUE: column_max(group, REVENUE)}
        for group in group_by(rows, *key).values()
    ]


def sizes(tables):
    """Return the maximum revenue, assets and employee count for each company and year."""
    return {
        key: tuple(
            column_max(rows, name) for name in (REVENUE, "activos", "n_empleados")
        )
        for key, rows in group_by(filings(tables), "expediente", "anio").items()
    }


def revenue_concentration_by_province(tables):
    directory_by_company = group_by(
        silver.silver_company_directory(tables), "expediente"
    )
    report = []
    companies = [
        row
        | {
            "cod_provincia": min(
                non_null_values(directory_by_company[row["expediente"],], "pro_codigo"),
                default="90",
            )
        }
        for row in max_revenue_by_key(
            (row for row in filings(tables, REVENUE) if row[REVENUE] > 0),
            "expediente",
            "anio",
        )
    ]
    for (year,), year_rows in group_by(companies, "anio").items():
        for (province,), rows in group_by(year_rows, "cod_provincia").items():
            revenues, province_total = sorted(non_null_values(rows, REVENUE)), total(
                rows, REVENUE
            )
            report.append(
                {
                    "anio": year,
                    "cod_provincia": province,
                    "empresas": len(rows),
                    "ingresos": province_total,
                }
                | {
                    "share_pct": 100 * province_total / total(year_rows, REVENUE),
                    "top_ten_pct": 100 * sum(revenues[-10:]) / province_total,
                }
                | {
                    "hhi": sum(
                        (100 * revenue / province_total) ** 2 for revenue in revenues
                    )
                }
            )
    return report


def company_rank_in_activity(tables):
    companies = max_revenue_by_key(
        (row for row in filings(tables, "ciiu_n6", REVENUE) if row[REVENUE] >= 0),
        "anio",
        "ciiu_n6",
        "expediente",
    )
    return [
        row
        | {
            "revenue_rank": 1 + sum(peer[REVENUE] > row[REVENUE] for peer in peers),
            "empresas": len(peers),
        }
        | {"share_pct": ratio(row[REVENUE], total(peers, REVENUE), factor=100)}
        for peers in group_by(companies, "anio", "ciiu_n6").values()
        for row in peers
    ]


def company_revenue_trend(tables):
    annual_revenues = sorted(
        max_revenue_by_key(filings(tables, REVENUE), "expediente", "anio"),
        key=lambda row: row["anio"],
    )
    trend = []
    for history in group_by(annual_revenues, "expediente").values():
        for index, (previous, row) in enumerate(zip([{}, *history], history)):
            change = subtract_or_none(row[REVENUE], previous.get(REVENUE))
            window_rows = history[max(index - 2, 0) : index + 1]
            trend.append(
                row
                | {
                    "previous_anio": previous.get("anio"),
                    "change": change,
                    "change_pct": ratio(change, previous.get(REVENUE), factor=100),
                }
                | {
                    "mean_3": total(window_rows, REVENUE) / len(window_rows),
                    "is_latest": row is history[-1],
                }
            )
    return trend


def company_latest_filing(tables):
    filings_by_company = group_by(filings(tables), "expediente")
    report = []
    company_columns = ("ruc", "nombre", "pro_codigo")
    filing_columns = ("anio", REVENUE, "activos", "ciiu_n6")
    for key, rows in group_by(
        silver.silver_company_directory(tables), "expediente"
    ).items():
        company = min(
            rows,
            key=lambda row: [
                (row[name] is None, row[name]) for name in company_columns
            ],
        )
        latest_filing = max(
            filings_by_company[key],
            key=nulls_first_key(*filing_columns),
            default=dict.fromkeys(filing_columns),
        )
        report.append(
            select_columns(company, "expediente", *company_columns)
            | select_columns(latest_filing, *filing_columns)
            | {
                "years_filed": len(
                    set(non_null_values(filings_by_company[key], "anio"))
                )
            }
        )
    return report


def activity_year_summary(tables):
    sort_key = nulls_first_key(REVENUE, "activos", "n_empleados", "ciiu_n1")
    report = []
    deduplicated = (
        max(rows, key=sort_key)
        for rows in group_by(filings(tables), "expediente", "anio").values()
    )
    for (year, section), rows in group_by(deduplicated, "anio", "ciiu_n1").items():
        employer_rows = [
            row
            for row in rows
            if row[REVENUE] is not None and (row["n_empleados"] or 0) > 0
        ]
        report.append(
            {
                "anio": year,
                "ciiu_n1": section,
                "empresas": len(rows),
                "ingresos": total(rows, REVENUE),
            }
            | {
                "activos": total(rows, "activos"),
                "empleados": total(rows, "n_empleados"),
            }
            | {
                "ingresos_por_empleado": ratio(
                    total(employer_rows, REVENUE), total(employer_rows, "n_empleados")
                )
            }
        )
    return report


def company_status_changes(tables):
    rows = [
        row
        for row in expansion.expand_companies(tables)
        if row["expediente"] and row["periodo_reporte"]
    ]
    tracked_columns = ("situacion_legal", "cod_provincia")
    return [
        select_columns(row, "expediente", "periodo_reporte", *tracked_columns)
        | {
            "periodo_anterior": previous["periodo_reporte"],
            "situacion_anterior": previous["situacion_legal"],
        }
        | {"cod_provincia_anterior": previous["cod_provincia"]}
        for history in group_by(
            sorted(rows, key=lambda row: row["periodo_reporte"]), "expediente"
        ).values()
        for previous, row in itertools.pairwise(history)
        if select_columns(previous, *tracked_columns)
        != select_columns(row, *tracked_columns)
    ]


def merge_overlapping_sets(sets):
    """Merge overlapping sets and map each element to its connected component."""
    component_by_element = {}
    for members in sets:
        merged = set(members).union(
            *(component_by_element.get(element, ()) for element in members)
        )
        component_by_element |= dict.fromkeys(merged, merged)
    return component_by_element


def company_identity_groups(tables):
    rows = silver.silver_company_directory(tables) + expansion.expand_companies(tables)
    edges = [
        (row["expediente"], row["ruc"])
        for row in rows
        if row["expediente"] and regex.fullmatch("[0-9]{13}", row["ruc"] or "")
    ]
    report = []
    for node, component in merge_overlapping_sets(edges).items():
        company_ids = [member for member in component if isinstance(member, int)]
        if isinstance(node, int):
            counts = {
                "group_size": len(company_ids),
                "tax_numbers": len(component) - len(company_ids),
            }
            report.append({"expediente": node, "group_id": min(company_ids)} | counts)
    return report
