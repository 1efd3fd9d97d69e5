"""Link the ten silver tables to the conformed dimensions, so that sources can be joined by date and location."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.concurrency import run_concurrently
from statlake.functions.dates import year_start
from statlake.functions.text import folded
from statlake.operators.checks import key_violations, assert_no_violations
from statlake.operators.joins import join_lookup
from statlake.operators.keys import date_key, hashed_key
from statlake.operators.reshape import union_all, union_tagged
from statlake.plans.expansion import dimensions
from statlake.plans.expansion.dimensions import DIMENSION_BY_ID_COLUMN, GEOGRAPHY, TIME
from statlake.plans.expansion.records import NO_CANTON, NO_PROVINCE
from statlake.plans.expansion.specs import LOCATION_KEY
from statlake.plans.provinces import UNASSIGNED, with_province_code
from statlake.plans.silver.job import (
    CENTRAL_BANK,
    SilverTableSpec,
    build_silver_table_specs,
    read_sources,
)
from statlake.sources.scratch import scratch_block, stage
from statlake.sources.tables import read_table
from statlake.sources.warehouse import Warehouse

# Appended to a silver table's name to form the name of its linked table.
LINKED_SUFFIX = "_linked"
DIRECTORY_TABLE = "silver_company_directory"
_GEOGRAPHY_COLUMNS = (*LOCATION_KEY, "canton", "cod_canton")


def load_linked_tables(warehouse: Warehouse, data_dir: str, as_of: date) -> None:
    """Extend the dimensions, then overwrite the linked tables (silver columns plus ``id_tiempo`` and/or ``id_geo``).

    Surrogate keys are derived deterministically from dates and locations, so no dimension lookup is needed and
    existing keys remain stable. The transaction commits only if all primary and foreign key checks pass.
    """
    spark = warehouse.spark
    tables = build_silver_table_specs(as_of)
    with scratch_block(spark), warehouse.transaction():
        raw_dfs = read_sources(spark, data_dir, tables.values())
        province_codes = read_table(spark, data_dir, "province_codes")
        cleaned_dfs = {
            name: df
            for name, table in tables.items()
            if (df := table.clean(raw_dfs[table.source])) is not None
        }

        def enrich_and_stage(name: str) -> DataFrame:
            return stage(
                _with_location(
                    name,
                    _with_date(tables[name], cleaned_dfs[name]),
                    cleaned_dfs[DIRECTORY_TABLE],
                    province_codes,
                )
            )

        enriched_dfs = dict(
            zip(
                cleaned_dfs,
                run_concurrently(
                    spark, (partial(enrich_and_stage, name) for name in cleaned_dfs)
                ),
            )
        )
        run_concurrently(
            spark,
            [
                partial(_extend_time_dimension, warehouse, enriched_dfs),
                partial(
                    _extend_geography_dimension, warehouse, enriched_dfs, province_codes
                ),
            ],
        )
        run_concurrently(
            spark,
            (
                partial(
                    warehouse.replace,
                    name + LINKED_SUFFIX,
                    _with_dimension_keys(enriched_dfs[name]),
                )
                for name in enriched_dfs
            ),
        )
        stored_dfs = {"linked tables": _read_dimension_keys(warehouse)} | {
            name: warehouse.read(name) for name in (TIME, GEOGRAPHY)
        }
        primary_keys = {name: [key] for key, name in DIMENSION_BY_ID_COLUMN.items()}
        assert_no_violations(
            key_violations(
                stored_dfs, primary_keys, {"linked tables": DIMENSION_BY_ID_COLUMN}
            )
        )


def count_rows_by_date_and_location(warehouse: Warehouse) -> DataFrame:
    """Count each linked table's rows by date and location, with nulls for dimensions the table doesn't reference."""
    return (
        _read_dimension_keys(warehouse)
        .groupBy("table_name", *DIMENSION_BY_ID_COLUMN)
        .agg(F.count("*").alias("row_count"))
        .join(warehouse.read(TIME), "id_tiempo", "left")
        .join(warehouse.read(GEOGRAPHY), "id_geo", "left")
        .select("table_name", "fecha", *LOCATION_KEY, "row_count")
    )


def _column_or_null(df: DataFrame, name: str, data_type: str = "string") -> Column:
    return (
        F.col(name) if name in df.columns else F.lit(None).cast(data_type).alias(name)
    )


def _with_date(table: SilverTableSpec, df: DataFrame) -> DataFrame:
    """Add ``_day`` to a time series. The central bank's annual values are dated 1 January."""
    if "fecha" in df.columns:
        return df.withColumn("_day", F.col("fecha"))
    return (
        df.withColumn("_day", year_start(F.col("anio")))
        if table.group == CENTRAL_BANK
        else df
    )


def _with_location(
    table_name: str, df: DataFrame, directory_df: DataFrame, province_codes: DataFrame
) -> DataFrame:
    """Add the ``_place`` struct to a table with location data. Filings get their province from the company directory."""
    match table_name:
        case "silver_value_added" | "silver_school_registry":
            with_province_df = df
            province_code = F.coalesce("cod_provincia", F.lit(NO_PROVINCE))
        case "silver_company_directory":
            with_province_df = df
            province_code = F.coalesce("pro_codigo", F.lit(UNASSIGNED))
        case "silver_company_ranking":
            company_provinces_df = directory_df.select(
                "expediente", F.col("pro_codigo").alias("_seat")
            )
            with_province_df = join_lookup(
                df, company_provinces_df, "expediente", "_seat", UNASSIGNED
            )
            province_code = F.col("_seat")
        case "silver_census" if "provincia" in df.columns:
            with_province_df = with_province_code(df, province_codes)
            province_code = F.col("cod_provincia")
        case _:
            return df
    canton = _column_or_null(df, "canton")
    canton_code = _column_or_null(df, "cod_canton")
    fields = (
        province_code,
        F.coalesce(canton_code, folded(canton), F.lit(NO_CANTON)),
        canton,
        canton_code,
    )
    location = F.struct(
        *(field.alias(name) for field, name in zip(fields, _GEOGRAPHY_COLUMNS))
    )
    return with_province_df.select(df["*"], location.alias("_place"))


def _extend_time_dimension(
    warehouse: Warehouse, enriched_dfs: Mapping[str, DataFrame]
) -> None:
    date_dfs = [
        df.select(F.col("_day").alias("fecha"))
        for df in enriched_dfs.values()
        if "_day" in df.columns
    ]
    dimensions.extend_time(warehouse, date_dfs)


def _extend_geography_dimension(
    warehouse: Warehouse,
    enriched_dfs: Mapping[str, DataFrame],
    province_codes: DataFrame,
) -> None:
    """Insert new locations with the official province name, since spellings vary across source files."""
    locations_df = union_all(
        df.select("_place.*") for df in enriched_dfs.values() if "_place" in df.columns
    ).distinct()
    named_locations_df = join_lookup(
        locations_df,
        province_codes,
        "cod_provincia",
        "provincia",
        dimensions.UNNAMED_PROVINCE,
    )
    dimensions.extend_geography(
        warehouse, [named_locations_df.withColumn("dato_clave", F.lit(""))]
    )


def _with_dimension_keys(df: DataFrame) -> DataFrame:
    key_exprs = {
        "_day": date_key(F.col("_day")).alias("id_tiempo"),
        "_place": hashed_key(*(f"_place.{name}" for name in LOCATION_KEY)).alias(
            "id_geo"
        ),
    }
    return df.select(
        *(
            expr
            for source_column, expr in key_exprs.items()
            if source_column in df.columns
        ),
        "*",
    ).drop(*key_exprs)


def _read_dimension_keys(warehouse: Warehouse) -> DataFrame:
    """Return the silver table name and both dimension keys for every row of the stored linked tables."""

    def select_keys(df: DataFrame) -> DataFrame:
        return df.select(
            *(_column_or_null(df, key, "bigint") for key in DIMENSION_BY_ID_COLUMN)
        )

    table_names = [name for name in warehouse.names() if name.endswith(LINKED_SUFFIX)]
    return union_tagged(
        {
            name.removesuffix(LINKED_SUFFIX): select_keys(warehouse.read(name))
            for name in table_names
        },
        "table_name",
    )
