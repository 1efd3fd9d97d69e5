"""Audit extracted records for payload schema drift and hash mismatches that would break change detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.payload import (
    object_entries,
    json_type,
    deduplicate_entries,
    mask_values,
    with_root_type,
)
from statlake.operators.merge import content_hash
from statlake.operators.reshape import union_all
from statlake.sources.scratch import stage_with_metrics

_LAYOUT_COLUMNS = ("layout", "indicador", "records", "first_seen", "last_seen")
LEVELS_PER_PASS = 6


def find_hash_mismatches(landing_df: DataFrame) -> DataFrame:
    """Return records whose stored hash differs from the computed payload hash, with the mismatch type."""
    stored_hash = F.col("hash_contenido")
    computed_hash = F.col("computed_hash")
    mismatch_type = (
        F.when(stored_hash == "", "empty")
        .when(F.lower(stored_hash) == computed_hash, "case")
        .otherwise("different")
    )
    return (
        landing_df.withColumn("computed_hash", content_hash(F.col("datos_json")))
        .filter(stored_hash != computed_hash)
        .select(
            "id",
            "indicador",
            "dato_clave",
            stored_hash,
            computed_hash,
            mismatch_type.alias("finding"),
        )
    )


def profile_payload_fields(landing_df: DataFrame) -> DataFrame:
    """Return the record count and first and last extraction times per indicator, field path and JSON type.

    Records are first grouped by payload structure, so only the few distinct layouts are parsed. These are
    flattened several levels per pass until no nested objects remain.
    """
    layouts_df = (
        landing_df.groupBy("indicador", mask_values(F.col("datos_json")).alias("value"))
        .agg(
            F.count("*").alias("records"),
            F.min("fecha_extraccion").alias("first_seen"),
            F.max("fecha_extraccion").alias("last_seen"),
        )
        .withColumns({"layout": F.sha2("value", 256), "path": F.lit("$")})
    )
    roots_df = with_root_type(layouts_df, "value", "json_type")
    fields_df = roots_df.select(
        *_LAYOUT_COLUMNS,
        "path",
        "json_type",
        _object_or_null(F.col("value"), F.col("json_type"))
    )
    staged_dfs = []
    while True:
        for _ in range(LEVELS_PER_PASS):
            fields_df = _explode_objects(fields_df)
        staged_df, metrics = stage_with_metrics(fields_df, objects=F.count("unopened"))
        staged_dfs.append(staged_df.drop("unopened"))
        if not metrics["objects"]:
            break
        fields_df = staged_df.filter(F.isnotnull("unopened"))
    # A field named "a.b" and a field b nested in a share a path, so deduplicate to count each record once.
    return (
        union_all(staged_dfs)
        .distinct()
        .groupBy("indicador", "path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _object_or_null(value: Column, value_type: Column) -> Column:
    return F.when(value_type == "object", value).alias("unopened")


def _explode_objects(fields_df: DataFrame) -> DataFrame:
    """Explode each JSON object in ``unopened`` into one row per field, keeping all input rows."""

    def build_child_row(entry: Column) -> Column:
        path = F.concat_ws(".", "path", entry["key"])
        value_type = json_type(entry["value"])
        return F.struct(
            path.alias("path"),
            value_type.alias("json_type"),
            _object_or_null(entry["value"], value_type),
        )

    parent_row = F.struct(
        "path", "json_type", F.lit(None).cast("string").alias("unopened")
    )
    child_rows = F.transform(deduplicate_entries(F.col("members")), build_child_row)
    parsed_df = fields_df.withColumn("members", object_entries(F.col("unopened")))
    return parsed_df.select(
        *_LAYOUT_COLUMNS,
        F.inline(
            F.coalesce(F.array_prepend(child_rows, parent_row), F.array(parent_row))
        )
    )
