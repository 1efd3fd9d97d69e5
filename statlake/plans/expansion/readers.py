"""Readers that convert JSON payload fields to typed columns.

Fields are addressed by dot-separated paths. A reader with several paths coalesces them in order, and ``missing`` is
the default string to parse when all of them are missing.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from statlake.functions.dates import to_date, year_start
from statlake.functions.numbers import to_decimal, to_double, to_integer
from statlake.functions.payload import scalar_text_or_json, scalar_text
from statlake.functions.text import padded_code, title_case


@dataclass(frozen=True)
class PayloadField:
    """A field of a JSON payload. With ``as_text``, values other than strings and numbers are read as null."""

    path: str
    as_text: bool = False

    def text(self, value: Column) -> Column:
        return scalar_text(value) if self.as_text else scalar_text_or_json(value)


@dataclass(frozen=True)
class Reader:
    """A column reader. ``convert`` maps one string column per payload field (null if missing) to ``data_type``."""

    data_type: str
    members: tuple[PayloadField, ...]
    convert: Callable[..., Column]


def _coalesce_reader(
    paths: Sequence[str],
    missing: str | None,
    data_type: str,
    convert: Callable[[Column], Column],
    as_text: bool = False,
) -> Reader:
    def read(*values: Column) -> Column:
        candidates = values if missing is None else (*values, F.lit(missing))
        return convert(
            F.coalesce(*candidates) if len(candidates) > 1 else candidates[0]
        )

    return Reader(data_type, tuple(PayloadField(path, as_text) for path in paths), read)


def text(*paths: str, missing: str | None = None) -> Reader:
    return _coalesce_reader(paths, missing, "string", lambda value: value, as_text=True)


def title(*paths: str, missing: str | None = None) -> Reader:
    return _coalesce_reader(paths, missing, "string", title_case, as_text=True)


def code(width: int, *paths: str, missing: str | None = None) -> Reader:
    return _coalesce_reader(
        paths, missing, "string", lambda value: padded_code(value, width), as_text=True
    )


def integer(*paths: str, missing: str | None = None) -> Reader:
    return _coalesce_reader(paths, missing, "int", to_integer)


def bigint(*paths: str, missing: str | None = None) -> Reader:
    return _coalesce_reader(
        paths, missing, "bigint", lambda value: to_integer(value, "bigint")
    )


def double(*paths: str, missing: str | None = None) -> Reader:
    return _coalesce_reader(paths, missing, "double", to_double)


def decimal(
    precision: int, scale: int, *paths: str, missing: str | None = None
) -> Reader:
    return _coalesce_reader(
        paths,
        missing,
        f"decimal({precision},{scale})",
        lambda value: to_decimal(value, precision, scale),
    )


def date(*paths: str, missing: str | None = None) -> Reader:
    return _coalesce_reader(paths, missing, "date", to_date)


def year(*paths: str, missing: str | None = None) -> Reader:
    """Return a reader that converts a year to the date of 1 January of that year."""
    return _coalesce_reader(
        paths, missing, "date", lambda value: year_start(to_integer(value))
    )


def constant(value: object, data_type: str) -> Reader:
    return Reader(data_type, (), lambda: F.lit(value).cast(data_type))


def tag(labels: Mapping[str, str]) -> Reader:
    """Return a reader that maps each record's source indicator to a label."""

    def read() -> Column:
        return F.coalesce(
            *(
                F.when(F.col("indicador") == indicator, label)
                for indicator, label in labels.items()
            )
        )

    return Reader("string", (), read)


# Maps each type name allowed in a declaration to its reader factory and number of type arguments.
_READERS_BY_TYPE = {
    "text": (text, 0),
    "title": (title, 0),
    "code": (code, 1),
    "int": (integer, 0),
    "bigint": (bigint, 0),
    "double": (double, 0),
    "decimal": (decimal, 2),
    "date": (date, 0),
    "year": (year, 0),
}


def from_type_name(type_name: str, *paths: str, missing: str | None = None) -> Reader:
    """Return the reader for a declared type such as ``date``, ``code(4)`` or ``decimal(16,2)``."""
    type_args = [int(digits) for digits in re.findall(r"\d+", type_name)]
    reader_factory, expected_arg_count = _READERS_BY_TYPE.get(
        type_name.partition("(")[0], (None, None)
    )
    if len(type_args) != expected_arg_count:
        raise ValueError(
            f"unknown type {type_name!r}; the types are {', '.join(_READERS_BY_TYPE)}"
        )
    return reader_factory(*type_args, *paths, missing=missing)
