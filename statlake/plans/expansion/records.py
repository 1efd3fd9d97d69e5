"""Transformations from landing records to the rows of a typed table. This module performs no I/O."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.payload import (
    object_entries,
    deduplicate_entries,
    with_json_fields,
)
from statlake.functions.text import folded, padded_code
from statlake.operators.columns import prevent_filter_pushdown
from statlake.operators.joins import semi_join
from statlake.operators.keys import date_key, hashed_key
from statlake.operators.merge import FIRST_RUN, LAST_RUN, merge_rows_by_key
from statlake.plans.expansion import readers
from statlake.plans.expansion.readers import PayloadField, Reader
from statlake.plans.expansion.specs import (
    LOCATION_KEY,
    RECORD_ID_COLUMNS,
    Field,
    LocationSpec,
    SkipPolicy,
    TableSpec,
)
from statlake.plans.landing.table import COMPLETE, select_records
from statlake.plans.provinces import with_province_code
from statlake.session import repartition_for_parsing

# Placeholder codes for records with no province or canton.
NO_PROVINCE, NO_CANTON = "00", "0000"


def read_records(
    landing: DataFrame, table: TableSpec, province_codes: DataFrame | None = None
) -> DataFrame:
    """Return one typed row per landing record of the table's indicators, parsing each payload once.

    Records that must be skipped have the invalid field's name in ``reason`` and retain their ``datos_json``.
    """
    records = select_records(landing, table.indicators).withColumn(
        "is_complete", F.col("estado") == COMPLETE
    )
    records = prevent_filter_pushdown(
        _parse_typed_fields(
            repartition_for_parsing(records) if table.large else records, table
        )
    )
    if table.place and not table.place.province_code:
        if province_codes is None:
            raise ValueError(
                f"{table.name} knows provinces by name only, so it needs the table of province codes"
            )
        return with_province_code(records, province_codes).drop("folded", "matched")
    return records


def usable(records: DataFrame) -> DataFrame:
    return records.filter(F.isnull("reason"))


def get_skipped_records(records: DataFrame) -> DataFrame:
    return records.filter(F.isnotnull("reason")).select(
        *RECORD_ID_COLUMNS, "datos_json", "reason"
    )


def build_candidate_rows(records: DataFrame, table: TableSpec) -> DataFrame:
    """Build rows from valid records, with the origin columns that determine merge precedence. Keys may repeat."""
    df = _explode_entries(usable(records), table)
    record_key = F.concat_ws("/", "indicador", "dato_clave")
    origin_cols = [
        (
            F.when(F.col("indicador") == indicator, record_key)
            if indicator
            else record_key
        ).alias(group.origin)
        for group, indicator in table.merge_groups.items()
    ]
    return df.select(
        *table.columns,
        *origin_cols,
        *(name for name in (FIRST_RUN, LAST_RUN) if name in df.columns),
    )


def contenders(records: DataFrame, table: TableSpec) -> DataFrame:
    """Return the records that could still change the table if they were upserted again.

    Runs filter records by indicator and completeness, so within each such group only the last record per key can take
    precedence, and it can be overwritten only if the key also occurs in another group. A record with entries explodes
    into several keys, so tables with entries need the last record of every key.
    """
    valid_df = usable(records)
    group_cols = ("indicador", "is_complete")
    last_df = (
        _explode_entries(valid_df, table)
        .groupBy(*table.key, *group_cols)
        .agg(F.max("dato_clave").alias("dato_clave"))
    )
    if table.entries:
        return semi_join(valid_df, last_df, [*group_cols, "dato_clave"])
    conflicts_df = last_df.withColumn(
        "_kinds", F.count("*").over(Window.partitionBy(*table.key))
    ).filter("_kinds > 1")
    return semi_join(valid_df, conflicts_df, last_df.columns)


def build_deduplicated_rows(records: DataFrame, table: TableSpec) -> DataFrame:
    """Build the table's business columns from these records only, deduplicated to one row per key."""
    return merge_rows_by_key(
        build_candidate_rows(records, table), table.key, list(table.merge_groups)
    ).select(*table.columns)


def expand(
    landing: DataFrame, table: TableSpec, province_codes: DataFrame | None = None
) -> DataFrame:
    """Build a typed table directly from landing records, as one lazy plan with a single shuffle by key."""
    return build_deduplicated_rows(read_records(landing, table, province_codes), table)


def with_dimension_ids(df: DataFrame, table: TableSpec) -> DataFrame:
    """Project rows to the table's stored schema. Dimension IDs are derived from natural keys, so no join is needed."""
    id_exprs = {
        "id_tiempo": date_key(F.col("fecha")),
        "id_geo": hashed_key(*LOCATION_KEY),
    }
    origin_cols = [group.origin for group in table.merge_groups]
    return df.select(
        *(id_exprs[name].alias(name) for name in table.dimension_ids),
        *table.columns,
        *origin_cols,
    )


def _explode_entries(df: DataFrame, table: TableSpec) -> DataFrame:
    if entries := table.entries:
        df = df.select(
            "*",
            F.inline(deduplicate_entries(F.col("entries"))).alias(
                entries.name, entries.value
            ),
        )
        df = df.withColumn(entries.value, entries.read(F.col(entries.value)))
    return df


def _parse_typed_fields(records: DataFrame, table: TableSpec) -> DataFrame:
    """Parse payloads into typed columns, extracting each payload field once even if several expressions use it."""
    fields = [
        *table.fields,
        *(_build_location_fields(table.place) if table.place else ()),
    ]
    payload_fields = dict.fromkeys(
        member for field in fields for member in field.reader.members
    )
    aliases = {
        member: f"_member_{index}" for index, member in enumerate(payload_fields)
    }
    entries = {"entries": table.entries.path} if table.entries else {}
    raw_df = with_json_fields(
        records,
        "datos_json",
        {name: member.path for member, name in aliases.items()} | entries,
    )
    raw_df = raw_df.withColumns(
        {name: member.text(F.col(name)) for member, name in aliases.items()}
    )

    def get_input_cols(field: Field) -> list[Column]:
        return [F.col(aliases[member]) for member in field.reader.members]

    def is_invalid(field: Field) -> Column:
        is_null = F.isnull(field.name)
        return (
            is_null
            if field.skip == SkipPolicy.IF_NULL
            else is_null & F.coalesce(*get_input_cols(field)).isNotNull()
        )

    typed_cols = {
        field.name: field.reader.convert(*get_input_cols(field)) for field in fields
    }
    typed_cols |= {name: object_entries(F.col(name)) for name in entries}
    skip_reasons = [
        F.when(is_invalid(field), field.name)
        for field in fields
        if field.skip != SkipPolicy.NEVER
    ]
    reason = F.coalesce(*skip_reasons, F.lit(None).cast("string"))
    payload_if_skipped = F.when(reason.isNotNull(), F.col("datos_json")).alias(
        "datos_json"
    )
    typed_df = raw_df.withColumns(typed_cols)
    return typed_df.select(
        *RECORD_ID_COLUMNS,
        "is_complete",
        *typed_cols,
        reason.alias("reason"),
        payload_if_skipped,
    )


def _build_location_fields(location: LocationSpec) -> list[Field]:
    """Build location fields. Cantons with no code are keyed by normalised name to stay distinct within a province."""
    canton = readers.text(location.canton)
    canton_code = (
        readers.code(4, location.canton_code)
        if location.canton_code
        else readers.constant(None, "string")
    )

    def to_canton_key(name: Column, *code: Column) -> Column:
        return F.coalesce(canton_code.convert(*code), folded(name), F.lit(NO_CANTON))

    def to_province_code(code: Column) -> Column:
        return F.coalesce(padded_code(code, 2), F.lit(NO_PROVINCE))

    fields = [
        Field("provincia", readers.text(location.province)),
        Field("canton", canton),
        Field("cod_canton", canton_code),
        Field(
            "canton_key",
            Reader("string", canton.members + canton_code.members, to_canton_key),
        ),
    ]
    if location.province_code:
        fields.append(
            Field(
                "cod_provincia",
                Reader(
                    "string",
                    (PayloadField(location.province_code, as_text=True),),
                    to_province_code,
                ),
            )
        )
    return fields
