"""Expected contents of the streaming output tables after all input files have been processed."""

from tests.model import gold, silver
from tests.model.values import (
    column_max,
    group_by,
    get_json_value,
    parse_json,
    select_columns,
)

# The indicators that have a typed table.
EXPANDABLE_INDICATORS = """
    PRECIO_PETROLEO_WTI RIESGO_PAIS BCE_IEE_GLOBAL PIB_REAL_PER_CAPITA PIB_NOMINAL_PER_CAPITA INEC_ENEMDU_POBLACIONES
    VAB_CANTONAL_CIIU MATRIZ_EMPLEO_VAB MATRIZ_EMPLEO_TOTAL CENSO_RAMA_ACTIVIDAD CENSO_GRUPO_OCUPACION
    MINEDUC_AMIE_COSTA SUPERCIAS_DIRECTORIO
""".split()


def extraction_status(tables):
    daily_groups = group_by(
        (
            row | {"dia": row["fecha_extraccion"].date()}
            for row in tables["landing_records"]
        ),
        "indicador",
        "dia",
    )
    return [
        {
            "indicador": indicator,
            "dia": day,
            "necesitan_respaldo": sum(row["necesita_respaldo"] != 0 for row in rows),
        }
        | gold.status_counts(rows)
        for (indicator, day), rows in daily_groups.items()
    ]


def refresh_log(tables):
    records_by_indicator = {
        indicator: rows
        for (indicator,), rows in group_by(
            tables["landing_records"], "indicador"
        ).items()
    }
    records_by_indicator["TODOS"] = [
        row for row in tables["landing_records"] if row["estado"] == "COMPLETO"
    ]
    log = []
    for call in tables["refresh_calls"]:
        indicator = get_json_value(parse_json(call["cuerpo"]), "indicador")
        indicator = indicator if type(indicator) is str else "TODOS"
        selected = records_by_indicator.get(indicator, [])
        status = (
            "refreshed"
            if any(row["indicador"] in EXPANDABLE_INDICATORS for row in selected)
            else "no_table" if selected else "no_records"
        )
        log.append(
            select_columns(call, "call_id", "recibido")
            | {
                "indicador": indicator,
                "records_selected": len(selected),
                "status": status,
            }
        )
    return log


def current_series(tables):
    latest_delivery_by_file = {
        name: column_max(lines, "entrega")
        for (name,), lines in group_by(tables["series_lines"], "archivo").items()
    }
    lines = (
        line
        for line in tables["series_lines"]
        if line["entrega"] == latest_delivery_by_file[line["archivo"]]
    )
    return [
        select_columns(row, "archivo", "fila", "entrega", "fecha", "valor")
        for row in silver.observations(lines)
    ]
