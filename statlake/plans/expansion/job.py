"""Job that upserts landing records into the dimension tables and typed tables."""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.concurrency import run_concurrently
from statlake.operators.merge import merge_rows_by_key, upsert
from statlake.operators.reshape import union_tagged
from statlake.plans.expansion import dimensions
from statlake.plans.expansion.catalog import TABLES
from statlake.plans.expansion.records import (
    build_candidate_rows,
    read_records,
    get_skipped_records,
    usable,
    with_dimension_ids,
)
from statlake.plans.expansion.specs import RECORD_ID_COLUMNS, TableSpec
from statlake.plans.landing.table import (
    LANDING,
    LANDING_STATUS,
    partition_seed,
    select_records,
)
from statlake.sources.scratch import scratch_block, stage, stage_partitioned
from statlake.sources.warehouse import Warehouse, hash_partition_id

log = logging.getLogger(__name__)

SKIPPED_RECORDS = "skipped_records"
MAX_SEPARATE_SCANS = 2
TABLE_NAMES = (*dimensions.SCHEMAS, *(table.name for table in TABLES))


class UpsertError(Exception):
    """Raised when the upsert into a typed table fails."""

    def __init__(self, table: TableSpec, cause: Exception):
        super().__init__(f"{table.name}: {cause}")
        self.table = table


def get_table_specs(declared: Sequence[TableSpec] = ()) -> tuple[TableSpec, ...]:
    """Return the built-in table specs followed by the declared ones, rejecting duplicate table names."""
    names = [
        LANDING,
        LANDING_STATUS,
        SKIPPED_RECORDS,
        *TABLE_NAMES,
        *(table.name for table in declared),
    ]
    if duplicate_names := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"there are tables named {duplicate_names} already")
    return (*TABLES, *declared)


def get_indicators(tables: Sequence[TableSpec]) -> list[str]:
    return [indicator for table in tables for indicator in table.indicators]


def create_tables(warehouse: Warehouse, tables: Sequence[TableSpec] = TABLES) -> None:
    """Create the two dimensions and the given tables as empty tables if they don't exist."""
    with warehouse.transaction():
        for name, schema in dimensions.SCHEMAS.items():
            warehouse.create(name, schema)
        for table in tables:
            warehouse.create(
                table.name, table.stored_schema, partitioned_by=table.partitioned_by
            )


def expand_landing(
    warehouse: Warehouse,
    landing: DataFrame | None = None,
    province_codes: DataFrame | None = None,
    indicators: Collection[str] | None = None,
    complete_only: bool = False,
    batch_is_later: bool = True,
    declared: Sequence[TableSpec] = (),
) -> None:
    """Expand the given indicators (default: all) into the built-in and declared tables, creating any missing tables.

    Records are read from the warehouse's landing table unless ``landing`` is provided.
    """
    tables = get_table_specs(declared)
    source = warehouse if landing is None else landing
    affected_tables = [
        table
        for table in tables
        if indicators is None or set(table.indicators) & set(indicators)
    ]
    with scratch_block(warehouse.spark), warehouse.transaction():
        if landing is None:
            partition_seed(warehouse)
        records = stage_records(
            source, affected_tables, province_codes, indicators, complete_only
        )
        upsert_records(warehouse, records, batch_is_later)
        create_tables(warehouse, tables)


def find_expandable_indicators(df: DataFrame, tables: Sequence[TableSpec]) -> list[str]:
    """Return the sorted, distinct ``indicador`` values in ``df`` that are a source for any of the tables."""
    indicators_df = (
        select_records(df, get_indicators(tables)).select("indicador").distinct()
    )
    return sorted(row.indicador for row in indicators_df.collect())


def stage_records(
    landing: DataFrame | Warehouse,
    tables: Sequence[TableSpec],
    province_codes: DataFrame | None = None,
    indicators: Collection[str] | None = None,
    complete_only: bool = False,
) -> dict[TableSpec, DataFrame]:
    """Parse and stage each table's records once, for reuse by the dimension, table and quarantine writes.

    With a warehouse as the source, each table reads only its own partitions. With a DataFrame and many small tables,
    a single scan first stages their records partitioned by indicator, so they don't each rescan the large sources.
    """

    def select_table_records(
        source: DataFrame | Warehouse, specs: Sequence[TableSpec]
    ) -> DataFrame:
        selected_indicators = [
            name
            for name in get_indicators(specs)
            if indicators is None or name in indicators
        ]
        return select_records(source, selected_indicators, complete_only)

    is_warehouse = isinstance(landing, Warehouse)
    small_tables, small_source = [table for table in tables if not table.large], landing
    if not is_warehouse and len(small_tables) > MAX_SEPARATE_SCANS:
        small_df = select_table_records(landing, small_tables).select(
            *RECORD_ID_COLUMNS, "estado", "datos_json"
        )
        small_source = stage_partitioned(small_df, "indicador")

    def parse_and_stage(table: TableSpec) -> DataFrame:
        return stage(
            read_records(
                select_table_records(landing if table.large else small_source, [table]),
                table,
                province_codes,
            )
        )

    spark = landing.spark if is_warehouse else landing.sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, (partial(parse_and_stage, table) for table in tables)
            ),
        )
    )


def upsert_records(
    warehouse: Warehouse,
    records: Mapping[TableSpec, DataFrame],
    batch_is_later: bool = True,
) -> None:
    """Extend the dimensions and quarantine skipped records, then upsert the tables, all in one transaction.

    See :func:`statlake.operators.merge.upsert` for ``batch_is_later``.
    """
    if not records:
        return
    date_dfs = [usable(df) for table, df in records.items() if table.dated]
    location_dfs = [usable(df) for table, df in records.items() if table.place]
    pre_upsert_tasks = [
        partial(dimensions.extend_time, warehouse, date_dfs),
        partial(dimensions.extend_geography, warehouse, location_dfs),
        partial(_quarantine_skipped_records, warehouse, records),
    ]
    upsert_tasks = [
        partial(_upsert_table, warehouse, table, df, batch_is_later)
        for table, df in records.items()
    ]
    with warehouse.transaction():
        num_dates, num_locations, num_skipped = run_concurrently(
            warehouse.spark, pre_upsert_tasks
        )
        run_concurrently(warehouse.spark, upsert_tasks)
    names = ", ".join(table.name for table in records)
    log.info(
        "expanded %s: %d new dates, %d new places, %d records quarantined",
        names,
        num_dates,
        num_locations,
        num_skipped,
    )


def table_counts(warehouse: Warehouse, declared: Sequence[TableSpec] = ()) -> DataFrame:
    """Return the row count and latest extraction time of each dimension and typed table."""

    def get_table_stats(name: str) -> DataFrame:
        latest = (
            F.lit(None).cast("timestamp_ntz")
            if name in dimensions.SCHEMAS
            else F.max("fecha_extraccion")
        )
        return warehouse.read(name).agg(
            F.count("*").alias("row_count"), latest.alias("ultima_extraccion")
        )

    names = [*TABLE_NAMES, *(table.name for table in declared)]
    return union_tagged({name: get_table_stats(name) for name in names}, "table_name")


def _upsert_table(
    warehouse: Warehouse, table: TableSpec, records: DataFrame, batch_is_later: bool
) -> None:
    batch_df = build_candidate_rows(records, table)
    groups = list(table.merge_groups)

    def merge_batch(existing_df: DataFrame) -> DataFrame:
        return with_dimension_ids(
            upsert(existing_df, batch_df, table.key, groups, batch_is_later), table
        )

    try:
        if table.name not in warehouse:
            initial_df = with_dimension_ids(
                merge_rows_by_key(batch_df, table.key, groups), table
            )
            warehouse.replace(table.name, initial_df, table.partitioned_by)
        elif (
            affected_partitions := batch_df.select(
                hash_partition_id(table.partitioned_by)
            )
            .distinct()
            .collect()
        ):
            warehouse.rewrite(
                table.name,
                {partition for (partition,) in affected_partitions},
                merge_batch,
            )
    except Exception as error:
        raise UpsertError(table, error) from error


def _quarantine_skipped_records(
    warehouse: Warehouse, records: Mapping[TableSpec, DataFrame]
) -> int:
    skipped_df = union_tagged(
        {table.name: get_skipped_records(df) for table, df in records.items()},
        "table_name",
    )
    return warehouse.insert_unseen(
        SKIPPED_RECORDS,
        skipped_df.hint("rebalance"),
        ["table_name", "indicador", "dato_clave", "datos_json"],
    )
