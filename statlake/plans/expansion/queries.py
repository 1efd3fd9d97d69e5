"""Expansion queries over a directory of raw tables. Each populates a temporary warehouse and reads the result back."""

import json
from collections.abc import Mapping
from datetime import date
from importlib import resources
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators.joins import join_null_safe
from statlake.operators.merge import merge_actions
from statlake.plans.expansion import catalog, dimensions
from statlake.plans.expansion.job import (
    expand_landing,
    stage_records,
    table_counts,
    upsert_records,
)
from statlake.plans.expansion.records import usable
from statlake.plans.expansion.specs import LOCATION_KEY, TableSpec
from statlake.plans.landing.load import load_dump
from statlake.plans.landing.table import LANDING, create_seeded_warehouse
from statlake.sources.tables import read_table
from statlake.sources.warehouse import Warehouse


def _extracted_before(day: date) -> Column:
    return F.col("fecha_extraccion") < F.lit(day.isoformat()).cast("timestamp_ntz")


def _parse_table_declaration(declaration: Mapping[str, Any] | None) -> TableSpec:
    if declaration is None:
        declaration = json.loads(
            resources.files(__package__).joinpath("remittances.json").read_text("utf-8")
        )
    return TableSpec.from_declaration(declaration)


def _expand_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    needs_province_lookup = table.place and not table.place.province_code
    province_codes = (
        read_table(spark, data_dir, "province_codes") if needs_province_lookup else None
    )
    warehouse = Warehouse.temporary(spark)
    upsert_records(
        warehouse,
        stage_records(read_table(spark, data_dir, LANDING), [table], province_codes),
    )
    return warehouse.read(table.name).select(*table.columns)


def landing_expand_all(
    spark: SparkSession,
    data_dir: str,
    indicator: str | None = None,
    complete_only: bool = False,
) -> DataFrame:
    """Expand the landing table into two dimensions and eleven typed tables, and return their row counts."""
    warehouse = Warehouse.temporary(spark)
    landing = read_table(spark, data_dir, LANDING)
    province_codes = read_table(spark, data_dir, "province_codes")
    expand_landing(
        warehouse,
        landing,
        province_codes,
        [indicator] if indicator else None,
        complete_only,
    )
    return table_counts(warehouse)


def landing_expand_complete_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routine refresh, which excludes records whose extraction failed."""
    return landing_expand_all(spark, data_dir, complete_only=True)


def landing_expand_one_indicator(
    spark: SparkSession, data_dir: str, loaded_until: date = date(2026, 4, 1)
) -> DataFrame:
    """Refresh only country risk in a previously loaded table, leaving its oil prices unchanged."""
    warehouse = Warehouse.temporary(spark)
    landing = read_table(spark, data_dir, LANDING)
    table = catalog.OIL_RISK
    expand_landing(
        warehouse,
        landing.filter(_extracted_before(loaded_until)),
        indicators=table.indicators,
    )
    expand_landing(warehouse, landing, indicators=["RIESGO_PAIS"])
    return warehouse.read(table.name).select(*table.columns)


def companies_merge_batch(
    spark: SparkSession, data_dir: str, loaded_until: date = date(2026, 5, 4)
) -> DataFrame:
    """Upsert newer company records into a table of older ones, and return each row with its merge action."""
    warehouse = Warehouse.temporary(spark)
    table = catalog.COMPANIES
    landing = read_table(spark, data_dir, LANDING)
    province_codes = read_table(spark, data_dir, "province_codes")
    records = stage_records(landing, [table], province_codes)[table]
    upsert_records(warehouse, {table: records.filter(_extracted_before(loaded_until))})
    existing_df = warehouse.read(table.name)
    batch_df = records.filter(~_extracted_before(loaded_until))
    upsert_records(warehouse, {table: batch_df})
    merged_df = warehouse.read(table.name).select(*table.columns)
    return join_null_safe(
        merged_df, merge_actions(existing_df, usable(batch_df), table.key), table.key
    )


def dim_time_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension shared by daily, monthly and annual indicators."""
    warehouse = Warehouse.temporary(spark)
    sources = [
        table.only().without_entries() for table in catalog.TABLES if table.dated
    ]
    records = stage_records(read_table(spark, data_dir, LANDING), sources)
    dimensions.extend_time(warehouse, list(map(usable, records.values())))
    return warehouse.read(dimensions.TIME)


def dim_geography_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the province and canton dimension shared by the value-added, census, school and company tables."""
    warehouse = Warehouse.temporary(spark)
    sources = [
        table.only(*LOCATION_KEY).without_entries()
        for table in catalog.TABLES
        if table.place
    ]
    landing = read_table(spark, data_dir, LANDING)
    province_codes = read_table(spark, data_dir, "province_codes")
    dimensions.extend_geography(
        warehouse,
        list(map(usable, stage_records(landing, sources, province_codes).values())),
    )
    return warehouse.read(dimensions.GEOGRAPHY)


def expand_oil_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily oil price and country risk, one row per date."""
    return _expand_table(spark, data_dir, catalog.OIL_RISK)


def expand_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five monthly business expectations indexes."""
    return _expand_table(spark, data_dir, catalog.EXPECTATIONS)


def expand_gdp_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual real GDP, population and growth."""
    return _expand_table(spark, data_dir, catalog.GDP_REAL)


def expand_gdp_nominal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual nominal GDP per capita."""
    return _expand_table(spark, data_dir, catalog.GDP_NOMINAL)


def expand_labour_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly labour indicators. A later extraction updates only the national, urban and rural values."""
    return _expand_table(spark, data_dir, catalog.LABOUR_SURVEY)


def expand_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value added by year, canton and sector."""
    return _expand_table(spark, data_dir, catalog.VALUE_ADDED)


def expand_employment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the value-added and employment matrices by year and industry, tagged by source."""
    return _expand_table(spark, data_dir, catalog.EMPLOYMENT_MATRIX)


def expand_census_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employment counts by canton, sex, age band and branch of economic activity."""
    return _expand_table(spark, data_dir, catalog.CENSUS_ACTIVITY)


def expand_census_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employment counts by canton, sex, age band and occupation group."""
    return _expand_table(spark, data_dir, catalog.CENSUS_OCCUPATION)


def expand_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schools by school year, with their final-year enrolment."""
    return _expand_table(spark, data_dir, catalog.SCHOOLS)


def expand_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly company directory, with province names resolved to codes."""
    return _expand_table(spark, data_dir, catalog.COMPANIES)


def expand_declared_source(
    spark: SparkSession, data_dir: str, declaration: Mapping[str, Any] | None = None
) -> DataFrame:
    """Expand an indicator defined by a declaration rather than in code. Defaults to the remittances declaration."""
    return _expand_table(spark, data_dir, _parse_table_declaration(declaration))


def declared_sources_refresh(
    spark: SparkSession, data_dir: str, declaration: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a full expansion, load the dumps, run a routine refresh, and return the declared table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    table = _parse_table_declaration(declaration)
    province_codes = read_table(spark, data_dir, "province_codes")
    expand_landing(warehouse, province_codes=province_codes, declared=[table])
    load_dump(warehouse, read_table(spark, data_dir, "dump_lines"))
    expand_landing(
        warehouse, province_codes=province_codes, complete_only=True, declared=[table]
    )
    return warehouse.read(table.name).select(*table.columns)
