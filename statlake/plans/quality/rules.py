"""Documented unique key, foreign key, domain and length constraints for the sources, and their violation reports."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.numbers import to_integer
from statlake.functions.text import padded_code
from statlake.operators.checks import (
    LengthConstraint,
    find_orphan_keys,
    find_duplicate_keys,
)
from statlake.operators.reshape import union_tagged
from statlake.plans.schools.star import school_year


@dataclass(frozen=True)
class KeyColumn:
    """A raw key column with an optional parser that is applied before values are compared."""

    name: str
    read: Callable[[Column], Column] | None = None

    def value(self) -> Column:
        return self.read(F.col(self.name)) if self.read else F.col(self.name)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    child_column: KeyColumn
    parent: str
    parent_column: KeyColumn


_to_bigint = partial(to_integer, data_type="bigint")
_COMPANY_KEY = KeyColumn("expediente", _to_bigint)
_PROVINCE_KEY = KeyColumn("cod_provincia")

TABULAR_SOURCES = (
    "company_ranking",
    "company_directory",
    "school_history",
    "census_counts",
)

UNIQUE_KEYS = {
    "company_ranking": (_COMPANY_KEY, KeyColumn("anio", _to_bigint)),
    "company_directory": (_COMPANY_KEY,),
    "school_history": (
        KeyColumn("codigo_institucion"),
        KeyColumn("periodo", school_year),
    ),
}

FOREIGN_KEYS = {
    "ranking_company": ForeignKey(
        "company_ranking", _COMPANY_KEY, "company_directory", _COMPANY_KEY
    ),
    "directory_province": ForeignKey(
        "company_directory",
        KeyColumn("pro_codigo", partial(padded_code, width=2)),
        "province_codes",
        _PROVINCE_KEY,
    ),
    "school_province": ForeignKey(
        "school_history", _PROVINCE_KEY, "province_codes", _PROVINCE_KEY
    ),
}

# Documented allowed values for the school history's categorical columns.
SCHOOL_DOMAINS = {
    "tipo_educacion": ("Ordinaria", "Especial", "Popular Permanente"),
    "sostenimiento": ("Fiscal", "Particular", "Fiscomisional", "Municipal"),
    "modallidad": ("Presencial", "Semipresencial", "A distancia"),
    "jornada": ("Matutina", "Vespertina", "Nocturna", "Completa"),
    "area": ("Urbana", "Rural"),
}

# Declared string length constraints for the expanded company table.
COMPANY_LENGTHS = {
    "periodo_reporte": LengthConstraint(10),
    "ruc": LengthConstraint(13, exact=True),
    "nombre": LengthConstraint(250),
    "situacion_legal": LengthConstraint(20),
    "tipo_compania": LengthConstraint(80),
    "ciiu_nivel1": LengthConstraint(5),
    "ciiu_nivel6": LengthConstraint(10),
}


def unique_key_report(
    load_table: Callable[[str], DataFrame], keys: Mapping[str, Sequence[KeyColumn]]
) -> DataFrame:
    """Report duplicate keys per table, with the key values as strings in ``key_1``, ``key_2`` and so on.

    ``variants`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    aliases = [f"key_{i + 1}" for i in range(max(map(len, keys.values())))]

    def report_duplicates(df: DataFrame, key_columns: Sequence[KeyColumn]) -> DataFrame:
        key_exprs = {
            alias: column.value() for alias, column in zip(aliases, key_columns)
        }
        duplicates_df = find_duplicate_keys(
            df, key_exprs, compared=[name for name in df.columns if name != "row_id"]
        )
        key_strings = [
            (F.col(alias) if alias in key_exprs else F.lit(None))
            .cast("string")
            .alias(alias)
            for alias in aliases
        ]
        return duplicates_df.select(*key_strings, "row_count", "variants")

    return union_tagged(
        {name: report_duplicates(load_table(name), key) for name, key in keys.items()},
        "table_name",
    )


def foreign_key_report(
    load_table: Callable[[str], DataFrame], foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Report the values of each foreign key that have no matching row in the parent table."""

    def report_orphans(fk: ForeignKey) -> DataFrame:
        orphans_df = find_orphan_keys(
            load_table(fk.child),
            fk.child_column.value(),
            load_table(fk.parent),
            fk.parent_column.value(),
        )
        return orphans_df.withColumn("missing_key", F.col("missing_key").cast("string"))

    return union_tagged(
        {name: report_orphans(fk) for name, fk in foreign_keys.items()}, "relation"
    )
