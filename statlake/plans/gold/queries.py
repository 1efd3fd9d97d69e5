"""Dashboard views computed directly from a directory of raw tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.concurrency import run_concurrently
from statlake.plans.edition import AS_OF
from statlake.plans.expansion import catalog, dimensions
from statlake.plans.expansion.job import create_tables, expand_landing, stage_records
from statlake.plans.expansion.records import expand, build_deduplicated_rows, usable
from statlake.plans.expansion.specs import LOCATION_KEY, TableSpec
from statlake.plans.landing.load import load_dump
from statlake.plans.landing.table import (
    LANDING,
    extraction_status,
    ensure_landing_table,
    replace_landing,
    create_seeded_warehouse,
)
from statlake.session import create_isolated_session
from statlake.sources.database import Database
from statlake.sources.scratch import stage
from statlake.sources.tables import read_table
from statlake.sources.warehouse import Warehouse


def _materialize_inputs(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize a view's inputs to avoid recomputation, since views read them more than once."""
    return run_concurrently(dfs[0].sparkSession, (partial(stage, df) for df in dfs))


def _build_typed_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    landing_df = read_table(spark, data_dir, LANDING)
    return _materialize_inputs(*(expand(landing_df, spec) for spec in specs))


def gold_last_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest extraction time and the complete and failed record counts for each indicator."""
    return extraction_status(read_table(spark, data_dir, LANDING))
