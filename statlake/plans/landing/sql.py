"""DuckDB SQL for dump loading and the hash audit."""

from statlake.plans.landing.statements import RECORD_COLUMNS
from statlake.plans.sql_terms import count_if, trim_whitespace

_VALUE_PATTERN = r"''(?:[^'']|'''')*''|to_date\s*\([^()]*\)|[^''(),\s]+"
_VALUE_LIST_PATTERN = rf"(?is)values\s*\(((?:\s*(?:{_VALUE_PATTERN})\s*,)+\s*(?:{_VALUE_PATTERN}))\s*\)\s*;?\s*$"


def _parse_literal(position: int) -> str:
    token = f"tokens[{position}]"
    return f"""CASE WHEN {token} LIKE '''%' THEN nullif(replace({token}[2:-2], '''''', ''''), '')
                    WHEN lower({token}) <> 'null' THEN {token} END"""


_VALIDATED_LINES = rf"""
    WITH listed AS (
        SELECT *, regexp_extract(linea, '{_VALUE_LIST_PATTERN}', 1) AS list
        FROM dump_lines
    ), split AS (
        SELECT *, regexp_extract_all(list, '(?i){_VALUE_PATTERN}') AS tokens FROM listed
    ), texts AS (
        SELECT row_id, archivo, linea, len(tokens) AS value_count,
            {_parse_literal(2)} AS indicador,
            regexp_extract(tokens[3], '\(\s*''(\d\d)/(\d\d)/(\d\d)''', ['d', 'm', 'y']) AS short,
            regexp_extract(tokens[3], '^''(\d{{4}}-\d\d-\d\d)''$', 1) AS long,
            coalesce({_parse_literal(4)}, 'COMPLETO') AS estado,
            coalesce({_parse_literal(5)}, '0') AS flag,
            {_parse_literal(6)} AS detalle_error,
            {trim_whitespace(_parse_literal(7))} AS packed,
            {_parse_literal(8)} AS dato_clave,
            coalesce({_parse_literal(9)}, '') AS hash_contenido
        FROM split
    ), typed AS (
        SELECT *,
            TRY_CAST(
                if(long <> '', long, if(short.y <= '49', '20', '19') || concat_ws('-', short.y, short.m, short.d))
                AS TIMESTAMP
            ) AS fecha_extraccion,
            TRY_CAST(regexp_extract(flag, '^[+-]?\d+$') AS SMALLINT) AS necesita_respaldo,
            replace(regexp_replace(packed, '(?s)^(?:\\"(.*)\\"|"(.*)")$', '\1\2'), '\"', '"') AS datos_json
        FROM texts
    )
    SELECT *, CASE
        WHEN NOT starts_with(lower({trim_whitespace("linea")}), 'insert into tab_consolidado') THEN 'ignored'
        WHEN value_count < 9 THEN 'syntax'
        WHEN NOT coalesce(json_valid(datos_json), false) OR trim(datos_json) = 'null' THEN 'json'
        WHEN indicador IS NULL OR dato_clave IS NULL THEN 'key'
        WHEN fecha_extraccion IS NULL THEN 'date'
        WHEN estado NOT IN ('COMPLETO', 'INCOMPLETO') THEN 'state'
        WHEN necesita_respaldo IS NULL THEN 'flag'
        WHEN length(indicador) > 50 OR length(detalle_error) > 4000 OR length(dato_clave) > 200
            OR length(hash_contenido) > 32 THEN 'length'
    END AS reason
    FROM typed
"""

_RECORD_COLUMN_LIST = ", ".join(RECORD_COLUMNS)

PARSED_RECORDS = f"SELECT row_id, {_RECORD_COLUMN_LIST} FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"

REJECTED_LINES = f"SELECT row_id, archivo, linea, reason FROM ({_VALIDATED_LINES}) WHERE reason <> 'ignored'"

_VERSIONS = f"""
    SELECT *, row_number() OVER turns AS turn, lag(hash_contenido) OVER turns AS held
    FROM (SELECT NULL AS row_id, {_RECORD_COLUMN_LIST} FROM landing_records UNION ALL {PARSED_RECORDS})
    WINDOW turns AS (PARTITION BY indicador, dato_clave ORDER BY row_id NULLS FIRST)
"""

LOADED_LANDING = f"""
    SELECT indicador,
        last(fecha_extraccion ORDER BY turn) AS fecha_extraccion,
        first(estado ORDER BY turn) AS estado,
        first(necesita_respaldo ORDER BY turn) AS necesita_respaldo,
        first(detalle_error ORDER BY turn) AS detalle_error,
        last(datos_json ORDER BY turn) AS datos_json,
        dato_clave,
        last(hash_contenido ORDER BY turn) AS hash_contenido
    FROM ({_VERSIONS})
    WHERE held IS DISTINCT FROM hash_contenido
    GROUP BY indicador, dato_clave
"""

OUTCOMES_PER_FILE = f"""
    SELECT archivo, count(*) AS line_count,
        {count_if("reason IS NULL AND held IS NULL")} AS inserted,
        {count_if("held <> versions.hash_contenido")} AS updated,
        {count_if("held = versions.hash_contenido")} AS unchanged,
        {count_if("reason <> 'ignored'")} AS rejected,
        {count_if("reason = 'ignored'")} AS ignored
    FROM ({_VALIDATED_LINES}) LEFT JOIN ({_VERSIONS}) AS versions USING (row_id)
    GROUP BY archivo
"""

HASH_MISMATCHES = """
    SELECT id, indicador, dato_clave, hash_contenido, md5(datos_json) AS computed_hash,
        CASE lower(hash_contenido) WHEN '' THEN 'empty' WHEN md5(datos_json) THEN 'case' ELSE 'different' END AS finding
    FROM landing_records
    WHERE hash_contenido <> md5(datos_json)
"""
