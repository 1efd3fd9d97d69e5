"""Streaming jobs that load dumps into the landing table, upsert records into typed tables and track their status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statlake.operators.joins import semi_join, anti_join
from statlake.plans.expansion import job
from statlake.plans.expansion.catalog import TABLES
from statlake.plans.expansion.specs import TableSpec
from statlake.plans.landing.load import load_dump
from statlake.plans.landing.table import KEY, LANDING, record_counts, select_records
from statlake.sources.scratch import stage
from statlake.sources.warehouse import Warehouse
from statlake.streaming.inbox import Inbox

EXTRACTION_STATUS = "extraction_status"


def watch_dumps(
    warehouse: Warehouse,
    inbox: Inbox,
    province_codes: DataFrame,
    changed_records_only: bool = False,
    declared: Sequence[TableSpec] = (),
) -> StreamingQuery:
    """Load dump files as they arrive, and re-expand the affected indicators.

    The load and the expansion commit in one transaction. Otherwise, a batch replayed after a failure between the two
    would see its records as unchanged and never expand them.

    Once the typed tables are populated, ``changed_records_only`` makes each batch parse only the records it changed.
    The one difference is that rows no longer produced by a changed record stay stale until the next full expansion.
    """
    table_specs = job.get_table_specs(declared)

    def process_batch(batch_df: DataFrame) -> None:
        changed_keys_df = load_dump(
            warehouse, inbox.rows_of(batch_df, "dump_lines")
        ).changed_keys
        indicators = job.find_expandable_indicators(changed_keys_df, table_specs)
        if changed_records_only:
            records_df = stage(
                semi_join(select_records(warehouse, indicators), changed_keys_df, KEY)
            )
            job.expand_landing(
                warehouse,
                records_df,
                province_codes,
                indicators,
                batch_is_later=False,
                declared=declared,
            )
        else:
            job.expand_landing(
                warehouse,
                province_codes=province_codes,
                indicators=indicators,
                declared=declared,
            )

    return inbox.start(
        "dumps", inbox.read(warehouse.spark, "dump_lines"), warehouse, process_batch
    )


def watch_records(
    warehouse: Warehouse,
    inbox: Inbox,
    province_codes: DataFrame,
    table_specs: Sequence[TableSpec] = TABLES,
) -> StreamingQuery:
    """Incrementally upsert new landing records into typed tables, without rereading earlier records.

    Stored rows track the source records of their columns, so a late-arriving record gets the same precedence as it
    would in a single run. No watermark is needed and no record is dropped.
    """
    job.create_tables(warehouse, table_specs)

    def upsert_batch(batch_df: DataFrame) -> None:
        job.upsert_records(
            warehouse,
            job.stage_records(batch_df, table_specs, province_codes),
            batch_is_later=False,
        )

    records_df = select_records(
        inbox.read(warehouse.spark, LANDING), job.get_indicators(table_specs)
    )
    return inbox.start("records", records_df, warehouse, upsert_batch)


def watch_extraction_status(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Maintain a table of complete and failed record counts per indicator and day.

    Spark's state store holds the running counts, one row per indicator and day. The state is small enough to keep
    without a watermark, so late-arriving records are always counted.
    """
    key_cols = ["indicador", "dia"]
    status_df = (
        inbox.read(warehouse.spark, LANDING)
        .groupBy("indicador", F.col("fecha_extraccion").cast("date").alias("dia"))
        .agg(
            *record_counts(),
            F.count_if(F.col("necesita_respaldo") != 0).alias("necesitan_respaldo"),
            F.max("fecha_extraccion").alias("ultima_extraccion"),
        )
    )
    warehouse.create(EXTRACTION_STATUS, status_df.schema.toDDL())

    def upsert_batch(batch_df: DataFrame) -> None:
        updates_df = stage(batch_df)
        warehouse.replace(
            EXTRACTION_STATUS,
            anti_join(warehouse.read(EXTRACTION_STATUS), updates_df, key_cols)
            .union(updates_df)
            .hint("rebalance"),
        )

    return inbox.start("status", status_df, warehouse, upsert_batch, mode="update")
