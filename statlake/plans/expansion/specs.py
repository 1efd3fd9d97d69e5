"""Typed table specs: source indicators, fields, key and merge rules."""

import dataclasses
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from pyspark.sql import Column

from statlake.operators.merge import FIRST_RUN, LAST_RUN, ColumnGroup
from statlake.plans.expansion import readers
from statlake.plans.expansion.readers import Reader

LOCATION_KEY = ("cod_provincia", "canton_key")
# Columns that identify a landing record, followed by the column names reserved for internal use.
RECORD_ID_COLUMNS = ("id", "indicador", "dato_clave", "fecha_extraccion")
_RESERVED_COLUMNS = {*RECORD_ID_COLUMNS, FIRST_RUN, LAST_RUN}
_RESERVED_COLUMNS |= {
    "datos_json",
    "entries",
    "reason",
    "is_complete",
    "first_record",
    "last_record",
    "partition",
}


class SkipPolicy(StrEnum):
    """The condition under which a field causes its whole record to be skipped."""

    NEVER = "never"
    IF_NULL = "if_null"
    IF_UNREADABLE = "if_unreadable"


@dataclass(frozen=True)
class Field:
    """A column definition. The value comes from the last record per key, or the first if ``refresh`` is false.

    In a table with several indicators, ``fed_by`` names the only indicator that populates this column.
    """

    name: str
    reader: Reader
    skip: SkipPolicy = SkipPolicy.NEVER
    refresh: bool = True
    fed_by: str | None = None


@dataclass(frozen=True)
class ExplodeSpec:
    """A payload object to explode into one row per entry, with the entry's name and value as columns."""

    path: str
    name: str
    value: str
    value_type: str

    @property
    def reader(self) -> Reader:
        return readers.from_type_name(self.value_type, self.path)

    def read(self, value: Column) -> Column:
        (payload_field,) = self.reader.members
        return self.reader.convert(payload_field.text(value))


@dataclass(frozen=True)
class LocationSpec:
    """Payload paths of a record's location fields. Without ``province_code``, the province is looked up by name."""

    province: str
    canton: str
    province_code: str | None = None
    canton_code: str | None = None
    refresh: bool = True


@dataclass(frozen=True)
class TableSpec:
    """The definition of a typed table.

    ``dated`` links ``fecha`` to the time dimension, and ``place`` links the table to the geography dimension. ``large``
    marks a source that makes up much of the landing table. ``partitioned_by`` is a string key column, such as a period,
    with few distinct values per batch; an upsert leaves rows with any other value untouched.
    """

    name: str
    indicators: tuple[str, ...]
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    entries: ExplodeSpec | None = None
    place: LocationSpec | None = None
    dated: bool = False
    large: bool = False
    partitioned_by: str | None = None

    def __post_init__(self) -> None:
        names = [field.name for field in self.fields] + (
            [self.entries.name, self.entries.value] if self.entries else []
        )
        if invalid_names := [
            name
            for name in (self.name, *names)
            if not name.isidentifier() or name in _RESERVED_COLUMNS
        ]:
            raise ValueError(f"{invalid_names} can't name a table or column")
        if unknown_indicators := {field.fed_by for field in self.fields} - {
            None,
            *self.indicators,
        }:
            raise ValueError(
                f"{self.name} has columns fed by {unknown_indicators}, which aren't among its indicators"
            )
        missing_key_cols = set(self.key) - set(self.types)
        if missing_key_cols or not self.key:
            raise ValueError(
                f"the key of {self.name} must be made of its columns, but is {self.key}"
            )
        if self.dated and ("fecha" not in self.key or self.types["fecha"] != "date"):
            raise ValueError(
                f"{self.name} links to the time dimension, so its key needs the date fecha"
            )
        if self.partitioned_by not in (
            None,
            *(name for name in self.key if self.types[name] == "string"),
        ):
            raise ValueError(
                f"{self.name} can be partitioned only by a text column of its key"
            )

    @property
    def types(self) -> dict[str, str]:
        """The data type of each business column."""
        types = dict.fromkeys(LOCATION_KEY, "string") if self.place else {}
        types |= {field.name: field.reader.data_type for field in self.fields}
        if self.entries:
            types |= {
                self.entries.name: "string",
                self.entries.value: self.entries.reader.data_type,
            }
        return types | {"fecha_extraccion": "timestamp_ntz"}

    @property
    def columns(self) -> list[str]:
        """The business column names, key columns first."""
        return [*self.key, *(name for name in self.types if name not in self.key)]

    @property
    def dimension_ids(self) -> list[str]:
        return ["id_tiempo"] * self.dated + ["id_geo"] * bool(self.place)

    @property
    def merge_groups(self) -> dict[ColumnGroup, str | None]:
        """Non-key columns grouped by merge rule. Each group maps to its source indicator, or None if unrestricted."""
        rules = {field.name: (field.refresh, field.fed_by) for field in self.fields}
        if self.place:
            rules |= dict.fromkeys(LOCATION_KEY, (self.place.refresh, None))
        columns_by_rule: dict[tuple[bool, str | None], list[str]] = {}
        for name in self.columns[len(self.key) :]:
            columns_by_rule.setdefault(rules.get(name, (True, None)), []).append(name)
        groups = {}
        for (refresh, indicator), names in columns_by_rule.items():
            origin_col = ("last_record" if refresh else "first_record") + (
                f"_of_{names[0]}" if indicator else ""
            )
            groups[ColumnGroup(tuple(names), origin_col, refresh)] = indicator
        return groups

    @property
    def stored_schema(self) -> str:
        """The DDL schema: dimension IDs, business columns, and one origin (source record) column per merge group."""
        id_cols = [f"{name} bigint" for name in self.dimension_ids]
        business_cols = [f"`{name}` {self.types[name]}" for name in self.columns]
        return ", ".join(
            [
                *id_cols,
                *business_cols,
                *(f"`{group.origin}` string" for group in self.merge_groups),
            ]
        )

    def only(self, *columns: str) -> "TableSpec":
        """Return a column-pruned spec that yields the same rows, so reports avoid parsing unused fields."""
        required_cols = {*self.key, *columns}
        fields = tuple(
            field
            for field in self.fields
            if field.name in required_cols or field.skip != SkipPolicy.NEVER
        )
        return dataclasses.replace(
            self,
            fields=fields,
            place=self.place if required_cols & set(LOCATION_KEY) else None,
        )

    def without_entries(self) -> "TableSpec":
        """Return a spec that doesn't explode entries, for reports at record grain rather than the table's grain."""
        key = tuple(
            name for name in self.key if not self.entries or name != self.entries.name
        )
        return dataclasses.replace(self, key=key, entries=None)

    @classmethod
    def from_declaration(cls, declaration: Mapping[str, Any]) -> "TableSpec":
        """Build a table from plain data, such as the content of a JSON file like ``remittances.json``."""
        entries = declaration.get("entries")
        location = declaration.get("place")
        return cls(
            name=declaration["table"],
            indicators=tuple(declaration["indicators"]),
            key=tuple(declaration["key"]),
            fields=tuple(map(_parse_field_declaration, declaration["fields"])),
            entries=ExplodeSpec(**entries) if entries else None,
            place=LocationSpec(**location) if location else None,
            dated=declaration.get("dated", False),
            partitioned_by=declaration.get("partitioned_by"),
        )


def _parse_field_declaration(field: Mapping[str, Any]) -> Field:
    if unknown_keys := field.keys() - {
        "name",
        "type",
        "members",
        "missing",
        "skip",
        "refresh",
        "fed_by",
    }:
        raise ValueError(
            f"field {field['name']} has unknown settings: {sorted(unknown_keys)}"
        )
    paths = field.get("members", [field["name"]])
    default = field.get("missing")
    return Field(
        name=field["name"],
        reader=readers.from_type_name(
            field["type"], *paths, missing=None if default is None else str(default)
        ),
        skip=SkipPolicy(field.get("skip", SkipPolicy.NEVER)),
        refresh=field.get("refresh", True),
        fed_by=field.get("fed_by"),
    )
