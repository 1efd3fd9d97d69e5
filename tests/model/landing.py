"""Reference implementations of line-by-line SQL dump ingestion and the landing table audits."""

import hashlib
from collections import Counter
from datetime import datetime, time

import regex

from tests.model.values import (
    WHITESPACE_PATTERN,
    RawJsonNumber,
    InvalidJson,
    group_by,
    make_date,
    parse_json,
    select_columns,
    trim,
)

COLUMNS = "indicador fecha_extraccion estado necesita_respaldo detalle_error datos_json dato_clave hash_contenido".split()


def split_values(line):
    """Tokenize the VALUES clause character by character, returning an empty list if it is missing or malformed."""
    values_match = regex.search("values", line, regex.IGNORECASE)
    clause = trim(line[values_match.end() :]) if values_match else ""
    if not clause.startswith("("):
        return []
    values, depth, in_quotes = [""], 0, False
    for position, character in enumerate(clause[1:], start=2):
        in_quotes ^= character == "'"
        depth += 0 if in_quotes else (character == "(") - (character == ")")
        if depth < 0:
            values = [trim(value) for value in values]
            value_pattern = rf"(?is)'([^']|'')*'|to_date{WHITESPACE_PATTERN}*\(.*\)|[^'(){WHITESPACE_PATTERN}]+"
            all_valid = all(regex.fullmatch(value_pattern, value) for value in values)
            return values if all_valid and trim(clause[position:]) in ("", ";") else []
        if character == "," and not in_quotes and not depth:
            values.append("")
        else:
            values[-1] += character
    return []


def literal(value):
    if value.startswith("'"):
        return value[1:-1].replace("''", "'") or None
    return None if value.lower() == "null" else value


def parse_extraction_time(value):
    parsed_date = None
    if to_date_match := regex.match(
        r"(?i)to_date\s*\(\s*'(\d\d)/(\d\d)/(\d\d)'", value
    ):
        parsed_date = make_date(
            int(to_date_match[3]) + (2000 if int(to_date_match[3]) < 50 else 1900),
            to_date_match[2],
            to_date_match[1],
        )
    elif iso_match := regex.fullmatch(r"'(\d{4})-(\d\d)-(\d\d)'", value):
        parsed_date = make_date(*iso_match.groups())
    return parsed_date and datetime.combine(parsed_date, time())


def unescape_text(text):
    text = trim(text or "")
    for quote in ('\\"', '"'):
        if (
            len(text) >= 2 * len(quote)
            and text.startswith(quote)
            and text.endswith(quote)
        ):
            return text[len(quote) : -len(quote)].replace('\\"', '"')
    return text.replace('\\"', '"')


def parse_line(line):
    """Parse a dump line into a record, or return a reason code if the line is ignored or rejected."""
    if not trim(line).lower().startswith("insert into tab_consolidado"):
        return "ignored"
    values = split_values(line)
    if len(values) < 9:
        return "syntax"
    record = dict(zip(COLUMNS, map(literal, values[1:])))
    backup_flag = record["necesita_respaldo"] or "0"
    record |= {
        "fecha_extraccion": parse_extraction_time(values[2]),
        "estado": record["estado"] or "COMPLETO",
        "datos_json": unescape_text(record["datos_json"]),
        "hash_contenido": record["hash_contenido"] or "",
    }
    max_lengths = {
        "indicador": 50,
        "detalle_error": 4000,
        "dato_clave": 200,
        "hash_contenido": 32,
    }
    violations = {
        "json": parse_json(record["datos_json"]) in (None, InvalidJson),
        "key": not record["indicador"] or not record["dato_clave"],
        "date": not record["fecha_extraccion"],
        "state": record["estado"] not in ("COMPLETO", "INCOMPLETO"),
        "flag": not regex.fullmatch("[+-]?[0-9]+", backup_flag)
        or not -32768 <= int(backup_flag) <= 32767,
        "length": any(
            len(record[column] or "") > limit for column, limit in max_lengths.items()
        ),
    }
    return next(
        (reason for reason, failed in violations.items() if failed), None
    ) or record | {"necesita_respaldo": int(backup_flag)}


def dump_parse_records(tables):
    parsed_lines = ((line, parse_line(line["linea"])) for line in tables["dump_lines"])
    return [
        select_columns(line, "row_id") | record
        for line, record in parsed_lines
        if isinstance(record, dict)
    ]


def dump_quarantine(tables):
    parsed_lines = ((line, parse_line(line["linea"])) for line in tables["dump_lines"])
    return [
        line | {"reason": reason}
        for line, reason in parsed_lines
        if isinstance(reason, str) and reason != "ignored"
    ]


def load(tables):
    """Upsert dump records and return the final landing rows and per-line outcomes. Inserted rows have a null id."""
    records_by_key = {
        (row["indicador"], row["dato_clave"]): dict(row)
        for row in tables["landing_records"]
    }
    outcomes = []
    for line in sorted(tables["dump_lines"], key=lambda line: line["row_id"]):
        record = parse_line(line["linea"])
        if isinstance(record, str):
            outcome = "ignored" if record == "ignored" else "rejected"
        elif (key := (record["indicador"], record["dato_clave"])) not in records_by_key:
            records_by_key[key], outcome = {"id": None} | record, "inserted"
        elif records_by_key[key]["hash_contenido"] == record["hash_contenido"]:
            outcome = "unchanged"
        else:
            records_by_key[key] |= select_columns(
                record, "datos_json", "fecha_extraccion", "hash_contenido"
            )
            outcome = "updated"
        outcomes.append({"archivo": line["archivo"], "outcome": outcome})
    return list(records_by_key.values()), outcomes


def loaded_without_ids(tables):
    return [select_columns(row, *COLUMNS) for row in load(tables)[0]]


def dump_load_report(tables):
    report = []
    for (file_name,), lines in group_by(load(tables)[1], "archivo").items():
        counts = Counter(line["outcome"] for line in lines)
        outcome_counts = select_columns(
            counts, "inserted", "updated", "unchanged", "rejected", "ignored"
        )
        report.append({"archivo": file_name, "line_count": len(lines)} | outcome_counts)
    return report


def landing_hash_audit(tables):
    findings = []
    for row in tables["landing_records"]:
        stored_hash = row["hash_contenido"]
        computed_hash = hashlib.md5(row["datos_json"].encode()).hexdigest()
        if stored_hash != computed_hash:
            finding = (
                "empty"
                if not stored_hash
                else "case" if stored_hash.lower() == computed_hash else "different"
            )
            record_fields = select_columns(
                row, "id", "indicador", "dato_clave", "hash_contenido"
            )
            findings.append(
                record_fields | {"computed_hash": computed_hash, "finding": finding}
            )
    return findings


def walk_json(path, value):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
    }
    yield path, json_types.get(type(value), "invalid")
    for name, child in value.items() if isinstance(value, dict) else ():
        yield from walk_json(f"{path}.{name}", child)


def payload_field_profile(tables):
    field_occurrences = [
        row | {"path": path, "json_type": json_type}
        for row in tables["landing_records"]
        for path, json_type in set(walk_json("$", parse_json(row["datos_json"])))
    ]
    group_columns = ("indicador", "path", "json_type")
    profile = []
    for rows in group_by(field_occurrences, *group_columns).values():
        timestamps = [row["fecha_extraccion"] for row in rows]
        profile.append(
            select_columns(rows[0], *group_columns)
            | {
                "records": len(rows),
                "first_seen": min(timestamps),
                "last_seen": max(timestamps),
            }
        )
    return profile
