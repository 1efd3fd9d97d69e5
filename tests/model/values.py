"""Helpers for cleaning and parsing raw strings, and for grouping and aggregating lists of rows."""

import csv
import json
import math
import unicodedata
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

import regex

WHITESPACE_PATTERN = r"\p{White_Space}"


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


class InvalidJson:
    """Sentinel returned by ``parse_json`` when the input is not valid JSON."""


def trim(text):
    return (
        None
        if text is None
        else regex.sub(rf"\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\Z", "", text)
    )


def clean(text):
    text = trim(text)
    return None if text is None or text.lower() in ("", "nan") else text


def exact(text):
    if isinstance(text, str) and regex.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trim(text)
    ):
        return Fraction(Decimal(trim(text)))
    return None


def to_double(text):
    return (
        float(trim(text))
        if exact(text) is not None and math.isfinite(float(trim(text)))
        else None
    )


def to_integer(text, bits=32):
    value = exact(text)
    return (
        int(value)
        if value is not None and -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1)
        else None
    )


def round_half_up(value, scale):
    if value is None:
        return None
    unscaled = int(abs(Fraction(value)) * 10**scale + Fraction(1, 2))
    return Decimal(f"{'-' if value < 0 else ''}{unscaled}e-{scale}")


def to_decimal(text, precision, scale):
    value = round_half_up(exact(text), scale)
    return (
        value if value is not None and abs(value) < 10 ** (precision - scale) else None
    )


def ratio(numerator, denominator, scale=None, factor=1):
    if numerator is None or not denominator:
        return None
    value = factor * Fraction(numerator) / Fraction(denominator)
    return float(value) if scale is None else round_half_up(value, scale)


def make_date(year, month, day):
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def day(text):
    patterns = (
        r"(\d{4})-(\d\d)-(\d\d)(?:[ T]\d\d:\d\d:\d\d)?",
        r"(\d{4})/(\d\d)/(\d\d)",
        r"(\d{4})-(\d\d)()",
    )
    for pattern in patterns if isinstance(text, str) else ():
        if match := regex.fullmatch(pattern, trim(text), regex.ASCII):
            return make_date(match[1], match[2], match[3] or 1)
    return None


def to_year_start(text):
    year = to_integer(text)
    return date(year, 1, 1) if year is not None and 1900 <= year <= 9999 else None


def zero_pad_code(text, width):
    return None if clean(text) is None else clean(text).split(".")[0].rjust(width, "0")


def title(text):
    return (
        None
        if text is None
        else regex.sub(r"\p{L}+", lambda match: match[0].capitalize(), text)
    )


def normalize_text(text):
    return (
        None
        if clean(text) is None
        else regex.sub(r"\p{M}", "", unicodedata.normalize("NFD", clean(text).upper()))
    )


def fields(line):
    return next(csv.reader([line], delimiter=";"), [])


def element_at(cells, position):
    return cells[position - 1] if position <= len(cells) else None


def parse_json(text):
    def reject_constant(name):
        raise ValueError(name)

    try:
        return json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return InvalidJson


def get_json_value(payload, *paths, missing=None):
    for path in paths:
        value = payload
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        if value is not None and value != "":
            return value
    return missing


def get_json_text(payload, path):
    value = get_json_value(payload, path)
    return str(value) if isinstance(value, str) else None


def group_by(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def select_columns(row, *columns):
    return {column: row[column] for column in columns}


def non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def total(rows, column):
    values = non_null_values(rows, column)
    return sum(values) if values else None


def column_max(rows, column):
    return max(non_null_values(rows, column), default=None)


def nulls_first_key(*columns):
    return lambda row: [(row[column] is not None, row[column]) for column in columns]


def subtract_or_none(left, right):
    return None if left is None or right is None else left - right
