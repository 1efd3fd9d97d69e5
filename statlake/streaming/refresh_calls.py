"""Run the expansions requested by the robots on completion. Requests arrive as files; no port is opened."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statlake.concurrency import run_concurrently
from statlake.functions.measures import zero_if_null
from statlake.functions.payload import scalar_text, with_json_fields
from statlake.operators.dedup import min_row_per_key
from statlake.operators.joins import anti_join
from statlake.operators.merge import FIRST_RUN, LAST_RUN
from statlake.plans.expansion import dimensions, job
from statlake.plans.expansion.records import contenders
from statlake.plans.expansion.specs import TableSpec
from statlake.plans.landing.table import LANDING, partition_seed, select_records
from statlake.sources import files
from statlake.sources.scratch import kept_block, stage
from statlake.sources.warehouse import Warehouse
from statlake.streaming.inbox import Inbox, on_termination

log = logging.getLogger(__name__)

RUN_LOG = "refresh_log"
FAILED_RUNS = "failed_runs"
_CALL_SCHEMA = "call_id bigint, recibido timestamp_ntz, indicador string"
SCHEMAS = {
    RUN_LOG: f"{_CALL_SCHEMA}, records_selected bigint, status string",
    FAILED_RUNS: f"{_CALL_SCHEMA}, error string",
}
# Sentinel indicator name that requests the complete records of all indicators.
ALL_INDICATORS = "TODOS"
MAX_ERROR_LENGTH = 200


class RefreshRequest(NamedTuple):
    """An indicator requested in a micro-batch, with the IDs of the first and last calls that requested it."""

    name: str
    first_call: int
    last_call: int

    def concerns(self, table: TableSpec) -> bool:
        return self.name in (ALL_INDICATORS, *table.indicators)


def watch_refresh_calls(
    warehouse: Warehouse,
    inbox: Inbox,
    province_codes: DataFrame,
    declared_tables: Sequence[TableSpec] = (),
) -> StreamingQuery:
    """Start a stream that expands the requested records from the stored landing table and logs each call once.

    Processing a micro-batch is equivalent to running its calls sequentially in ``call_id`` order. A call whose run
    raises changes nothing and is written to the failed runs table instead of the run log; other calls are unaffected.

    Record parsing and province lookups run on first use and are cached until the records change.
    """
    tables = job.get_table_specs(declared_tables)
    with warehouse.transaction():
        partition_seed(warehouse)
        job.create_tables(warehouse, tables)
        for name, schema in SCHEMAS.items():
            warehouse.create(name, schema)
    cache = _ParsedRecordCache(warehouse, province_codes)
    indicators = job.get_indicators(tables)
    runner = _RefreshRunner(warehouse, tables, cache)

    def process_batch(batch_df: DataFrame) -> None:
        calls = stage(
            anti_join(parse_requests(batch_df), read_all_runs(warehouse), ["call_id"])
        )
        calls_by_indicator = select_records(
            calls, [ALL_INDICATORS, *indicators]
        ).groupBy("indicador")
        requests = [
            RefreshRequest(*row)
            for row in calls_by_indicator.agg(
                F.min("call_id"), F.max("call_id")
            ).collect()
        ]
        errors = runner.serve(requests)
        is_failed = F.col("indicador").isin(*errors)
        if errors:
            error = F.map_from_arrays(
                F.lit(list(errors)), F.lit(list(errors.values()))
            )[F.col("indicador")]
            warehouse.append(
                FAILED_RUNS, calls.filter(is_failed).withColumn("error", error)
            )
        warehouse.append(
            RUN_LOG,
            build_run_log_entries(
                calls.filter(~is_failed), warehouse.read(LANDING), indicators
            ),
        )

    query = inbox.start(
        "refresh_calls",
        inbox.read(warehouse.spark, "refresh_calls"),
        warehouse,
        process_batch,
    )
    on_termination(query, cache.discard)
    return query


def parse_requests(calls: DataFrame) -> DataFrame:
    """Extract each call's requested indicator, defaulting to all indicators, and deduplicate by ``call_id``."""
    parsed_calls = with_json_fields(
        calls, "cuerpo", {"indicador": "indicador"}, numbers_as_text=False
    )
    requests = parsed_calls.withColumn(
        "indicador", F.coalesce(scalar_text(F.col("indicador")), F.lit(ALL_INDICATORS))
    )
    return min_row_per_key(requests, ["call_id"], ["recibido", "indicador"])


def build_run_log_entries(
    calls: DataFrame, landing: DataFrame, expandable_indicators: Collection[str]
) -> DataFrame:
    """Build a log entry per call with its selected record count and a status showing whether any are expandable."""
    aggregates = (
        F.count("*").alias("records"),
        F.bool_or(F.col("indicador").isin(*expandable_indicators)).alias("has_table"),
    )
    indicator_stats = (
        landing.filter(F.col("indicador") != ALL_INDICATORS)
        .groupBy("indicador")
        .agg(*aggregates)
    )
    overall_stats = select_records(landing, complete_only=True).agg(
        F.lit(ALL_INDICATORS).alias("indicador"), *aggregates
    )
    record_count = zero_if_null("records")
    status = (
        F.when(record_count == 0, "no_records")
        .when(F.col("has_table"), "refreshed")
        .otherwise("no_table")
    )
    return calls.join(indicator_stats.union(overall_stats), "indicador", "left").select(
        "call_id",
        "recibido",
        "indicador",
        record_count.alias("records_selected"),
        status.alias("status"),
    )


def read_all_runs(warehouse: Warehouse) -> DataFrame:
    """Return the union of the run log and the failed runs, which have status ``failed`` and an ``error`` message."""
    failed_runs = warehouse.read(FAILED_RUNS).withColumn("status", F.lit("failed"))
    return warehouse.read(RUN_LOG).unionByName(failed_runs, allowMissingColumns=True)


def read_recent_runs(warehouse: Warehouse, limit: int = 20) -> DataFrame:
    """Return the most recent calls and their outcomes."""
    return read_all_runs(warehouse).orderBy(F.desc("call_id")).limit(limit)


@dataclass
class _CacheEntry:
    """A table's parsed records, their source and staged file paths, and the requests already served from them."""

    records: DataFrame
    folders: list[files.TemporaryFolder]
    paths: set[str]
    served: set[str] = field(default_factory=set)
    contenders: DataFrame | None = None


class _ParsedRecordCache:
    """Caches each table's parsed landing records across micro-batches.

    Warehouse files are immutable, so an entry stays valid as long as the landing partitions consist of the same files
    and none of its staged files are missing.
    """

    def __init__(self, warehouse: Warehouse, province_codes: DataFrame):
        self._warehouse = warehouse
        self._province_codes = province_codes
        self._copies: dict[TableSpec, _CacheEntry] = {}

    def to_upsert(self, tables: Sequence[TableSpec]) -> dict[TableSpec, DataFrame]:
        """Return each table's current records, excluding previously upserted ones that can't affect the result."""
        actions = (partial(self._to_upsert, table) for table in tables)
        return dict(zip(tables, run_concurrently(self._warehouse.spark, actions)))

    def note_served(self, requests: Sequence[RefreshRequest]) -> None:
        for table, entry in self._copies.items():
            entry.served |= {
                request.name for request in requests if request.concerns(table)
            }

    def forget_served(self) -> None:
        for entry in self._copies.values():
            entry.served.clear()

    def discard(self) -> None:
        for table in list(self._copies):
            self._discard(table)

    def _to_upsert(self, table: TableSpec) -> DataFrame:
        entry = self._current(table)
        if not entry.served:
            return entry.records
        if entry.contenders is None:
            with kept_block(self._warehouse.spark) as folder:
                entry.contenders = stage(contenders(entry.records, table))
            entry.folders.append(folder)
            entry.paths = self._paths(table, entry.folders)
        already_upserted = reduce(or_, map(_request_filter, sorted(entry.served)))
        return entry.records.filter(~already_upserted).unionByName(
            entry.contenders.filter(already_upserted)
        )

    def _current(self, table: TableSpec) -> _CacheEntry:
        entry = self._copies.get(table)
        if entry and entry.paths != self._paths(table, entry.folders):
            self._discard(table)
        if table not in self._copies:
            with kept_block(self._warehouse.spark) as folder:
                records = job.stage_records(
                    self._warehouse, [table], self._province_codes
                )[table]
                self._copies[table] = _CacheEntry(
                    records, [folder], self._paths(table, [folder])
                )
        return self._copies[table]

    def _paths(
        self, table: TableSpec, folders: Sequence[files.TemporaryFolder]
    ) -> set[str]:
        landing_paths = select_records(self._warehouse, table.indicators).inputFiles()
        staged_paths = (
            files.matches(self._warehouse.spark, f"{folder.path}/*/*.parquet")
            for folder in folders
        )
        return set(landing_paths).union(*staged_paths)

    def _discard(self, table: TableSpec) -> None:
        for folder in self._copies.pop(table).folders:
            folder.remove()


class _RefreshRunner:
    """Runs the refresh requests of successive micro-batches and isolates the requests that cause errors."""

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Sequence[TableSpec],
        cache: _ParsedRecordCache,
    ):
        self._warehouse = warehouse
        self._tables = tables
        self._parsed = cache
        self._suspects: Sequence[TableSpec] = ()
        self._left_behind: list[list[str]] = []

    def serve(self, pending: Sequence[RefreshRequest]) -> dict[str, str]:
        """Run the pending requests and return error messages for those that fail, keyed by request name.

        If the combined run fails, each request is dry-run in isolation against the failing tables, and the run is
        retried without the requests that fail there. Outages tend to persist, so the next batch starts with that dry
        run. An error that no single request reproduces is retried once before all remaining requests are marked failed.
        """
        if self._written_folders() != self._left_behind:
            self._parsed.forget_served()
        errors, unattributed_failures = self._blame(pending), 0
        while pending := [request for request in pending if request not in errors]:
            batch_error = self._try(pending, self._tables, rehearsal=False)
            if not batch_error:
                self._parsed.note_served(pending)
                self._left_behind = self._written_folders()
                break
            self._suspects = (
                [batch_error.table]
                if isinstance(batch_error, job.UpsertError)
                else self._tables
            )
            request_errors = self._blame(pending)
            unattributed_failures += not request_errors
            errors |= (
                dict.fromkeys(pending, batch_error)
                if unattributed_failures > 1
                else request_errors
            )
        return {request.name: _format_error(error) for request, error in errors.items()}

    def _written_folders(self) -> list[list[str]]:
        """List each output table's folders. A change since the last run means another job has modified the table."""
        table_names = [
            *dimensions.SCHEMAS,
            job.SKIPPED_RECORDS,
            *(table.name for table in self._tables),
        ]
        return [self._warehouse.folders(name) for name in table_names]

    def _blame(
        self, requests: Sequence[RefreshRequest]
    ) -> dict[RefreshRequest, Exception]:
        errors = {
            request: error
            for request in requests
            if (error := self._try([request], self._suspects, rehearsal=True))
        }
        if not errors:
            self._suspects = ()
        return errors

    def _try(
        self,
        requests: Sequence[RefreshRequest],
        tables: Sequence[TableSpec],
        rehearsal: bool,
    ) -> Exception | None:
        affected_tables = [
            table
            for table in tables
            if any(request.concerns(table) for request in requests)
        ]
        try:
            parsed_records = self._parsed.to_upsert(affected_tables)
            records = {
                table: _select_requested_records(parsed_records[table], table, requests)
                for table in affected_tables
            }
            with self._warehouse.transaction(rehearsal):
                job.upsert_records(self._warehouse, records)
        except Exception as error:
            log.warning(
                "the run for %s failed: %s",
                ", ".join(request.name for request in requests),
                _format_error(error),
            )
            log.debug("in full", exc_info=True)
            return error
        return None


def _request_filter(name: str) -> Column:
    return (
        F.col("is_complete").eqNullSafe(True)
        if name == ALL_INDICATORS
        else F.col("indicador") == name
    )


def _select_requested_records(
    records: DataFrame, table: TableSpec, requests: Sequence[RefreshRequest]
) -> DataFrame:
    """Select requested records and tag each with its first and last matching call ID, so one pass covers many runs."""
    conditions = {
        request: _request_filter(request.name)
        for request in requests
        if request.concerns(table)
    }
    first_call_ids = F.array(
        *(
            F.when(condition, request.first_call)
            for request, condition in conditions.items()
        )
    )
    last_call_ids = F.array(
        *(
            F.when(condition, request.last_call)
            for request, condition in conditions.items()
        )
    )
    run_columns = {
        FIRST_RUN: F.array_min(first_call_ids),
        LAST_RUN: F.array_max(last_call_ids),
    }
    return records.withColumns(run_columns).filter(F.isnotnull(FIRST_RUN))


def _format_error(error: Exception) -> str:
    return " ".join(f"{type(error).__name__}: {error}".split())[:MAX_ERROR_LENGTH]
