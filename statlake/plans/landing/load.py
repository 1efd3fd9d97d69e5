"""Upsert dump records into the landing table, using content hashes to skip unchanged records."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.concurrency import run_concurrently
from statlake.operators.joins import scalar_aggregate
from statlake.operators.merge import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    detect_changes_by_hash,
)
from statlake.plans.landing.statements import (
    get_valid_records,
    is_record_line,
    parse_statements,
    rejected,
)
from statlake.plans.landing.table import (
    KEY,
    LANDING,
    LANDING_STATUS,
    ensure_landing_table,
    store_status,
)
from statlake.sources import files
from statlake.sources.delimited import read_lines
from statlake.sources.scratch import stage, stage_with_metrics
from statlake.sources.tables import as_dump_lines
from statlake.sources.warehouse import Warehouse, hash_partition_id

log = logging.getLogger(__name__)

REJECTED_LINES = "rejected_dump_lines"
ACTIONS = (INSERTED, UPDATED, UNCHANGED)
# Updates overwrite UPDATE_COLUMNS; INSERT_ONLY_COLUMNS keep their values from the initial insert.
UPDATE_COLUMNS = ("fecha_extraccion", "datos_json", "hash_contenido")
INSERT_ONLY_COLUMNS = ("estado", "necesita_respaldo", "detalle_error")


@dataclass(frozen=True)
class LoadResult:
    """Record line counts by outcome, and the keys that were inserted or updated."""

    inserted: int
    updated: int
    unchanged: int
    rejected: int
    changed_keys: DataFrame


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a dump file, or from all files in a directory in filename order."""
    return as_dump_lines(read_lines(spark, files.require_path(spark, path, "dump")))


def load_dump(warehouse: Warehouse, lines_df: DataFrame) -> LoadResult:
    """Upsert dump lines as if applied sequentially in ``row_id`` order, and quarantine invalid lines.

    Lines are parsed once. Change detection compares only keys and hashes; a payload is fetched only if it is written.
    Reads are pruned to the partitions of the dump's indicators, and only partitions with updated records are rewritten.
    The per-indicator status is then written to ``landing_status``.
    """
    partition_id = hash_partition_id("indicador")
    statements_df, parse_metrics = stage_with_metrics(
        parse_statements(lines_df),
        rejected=F.count("reason"),
        start=F.min("row_id"),
        partitions=F.collect_set(F.when(F.isnull("reason"), partition_id)),
    )
    records_df = get_valid_records(statements_df)
    metric_exprs = {name: F.sum(name) for name in ACTIONS}
    metric_exprs["outdated"] = F.collect_set(
        F.when(F.isnotnull("row_id") & F.isnull("inserted_at"), partition_id)
    )
    with warehouse.transaction():
        ensure_landing_table(warehouse)
        existing_df = warehouse.read(LANDING, parse_metrics["partitions"])
        (net_changes_df, change_metrics), _ = run_concurrently(
            warehouse.spark,
            [
                lambda: stage_with_metrics(
                    _compute_net_changes(existing_df, records_df), **metric_exprs
                ),
                lambda: quarantine_lines(warehouse, statements_df),
            ],
        )
        changes_df = net_changes_df.filter(F.isnotnull("row_id"))
        if change_metrics[INSERTED] or change_metrics[UPDATED]:
            # As with a database sequence, IDs follow load order and may have gaps.
            ids_df = warehouse.read(
                LANDING_STATUS if LANDING_STATUS in warehouse else LANDING
            )
            first_id = scalar_aggregate(ids_df, F.greatest(F.max("id"), F.lit(0)) + 1)
            changes_with_ids_df = changes_df.withColumn(
                "id", F.col("inserted_at") - parse_metrics["start"] + first_id
            )
            warehouse.rewrite(
                LANDING,
                change_metrics["outdated"],
                lambda df: _apply_changes(df, changes_with_ids_df, records_df),
            )
        if (
            change_metrics[INSERTED]
            or change_metrics[UPDATED]
            or LANDING_STATUS not in warehouse
        ):
            store_status(warehouse, parse_metrics["partitions"])
    result = LoadResult(
        *(change_metrics[name] or 0 for name in ACTIONS),
        parse_metrics["rejected"],
        changes_df.select(*KEY),
    )
    log.info(
        "dump loaded: %d inserted, %d updated, %d unchanged, %d rejected",
        result.inserted,
        result.updated,
        result.unchanged,
        result.rejected,
    )
    return result


def quarantine_lines(warehouse: Warehouse, statements_df: DataFrame) -> int:
    """Append new rejected lines to the quarantine table. ``position`` distinguishes duplicate lines from reloads."""
    return warehouse.insert_unseen(
        REJECTED_LINES, rejected(statements_df), ["archivo", "position", "linea"]
    )


def preview_load_by_file(existing_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Dry-run a load and return line counts by outcome for each dump file."""
    statements_df = stage(
        parse_statements(lines_df).select(
            "row_id", "archivo", "reason", *KEY, "hash_contenido"
        )
    )
    classified_df = detect_changes_by_hash(
        existing_df, get_valid_records(statements_df), KEY, "hash_contenido", "row_id"
    )
    outcomes_df = (
        classified_df.select("archivo", "action")
        .union(
            statements_df.filter(F.isnotnull("reason")).select(
                "archivo", F.lit("rejected")
            )
        )
        .union(lines_df.filter(~is_record_line()).select("archivo", F.lit("ignored")))
    )
    count_exprs = [
        F.count_if(F.col("action") == name).alias(name)
        for name in (*ACTIONS, "rejected", "ignored")
    ]
    return outcomes_df.groupBy("archivo").agg(
        F.count("*").alias("line_count"), *count_exprs
    )


def _compute_net_changes(existing_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each key's action counts and the row IDs of its insert (``inserted_at``) and last change (``row_id``)."""
    classified_df = detect_changes_by_hash(
        existing_df,
        records_df.select("row_id", *KEY, "hash_contenido", *INSERT_ONLY_COLUMNS),
        KEY,
        "hash_contenido",
        "row_id",
    )
    action = F.col("action")
    return classified_df.groupBy(*KEY).agg(
        *(F.count_if(action == name).alias(name) for name in ACTIONS),
        F.max(F.when(action != UNCHANGED, F.col("row_id"))).alias("row_id"),
        F.max(F.when(action == INSERTED, F.col("row_id"))).alias("inserted_at"),
        *(
            F.max(F.when(action == INSERTED, F.col(name))).alias(name)
            for name in INSERT_ONLY_COLUMNS
        ),
    )


def _apply_changes(
    existing_df: DataFrame, changes_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    payloads_df = records_df.select("row_id", *UPDATE_COLUMNS)
    inserts_df = changes_df.filter(F.isnotnull("inserted_at")).join(
        payloads_df, "row_id"
    )
    updates_df = changes_df.filter(F.isnull("inserted_at")).join(payloads_df, "row_id")
    update = F.col("update")
    merged_df = existing_df.join(
        updates_df.select(*KEY, F.struct(*UPDATE_COLUMNS).alias("update")),
        list(KEY),
        "left",
    ).withColumns(
        {
            name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
            for name in UPDATE_COLUMNS
        }
    )
    return merged_df.select(*existing_df.columns).union(
        inserts_df.select(*existing_df.columns)
    )
