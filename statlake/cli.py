"""Run the warehouse's jobs. Each command prints the report that its job returns."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from statlake.operators.checks import ConstraintError, row_counts
from statlake.operators.profile import preview, profile
from statlake.plans import edition
from statlake.plans.companies import queries as company_queries
from statlake.plans.expansion import queries as expansion_queries
from statlake.plans.expansion.job import (
    expand_landing,
    get_table_specs,
    stage_records,
    table_counts,
    upsert_records,
)
from statlake.plans.expansion.specs import TableSpec
from statlake.plans.gold import queries as gold_queries
from statlake.plans.gold.publish import publish_warehouse
from statlake.plans.gold.refresh import refresh, register_views
from statlake.plans.landing import queries as landing_queries
from statlake.plans.landing.load import load_dump, read_dump
from statlake.plans.landing.table import LANDING_STATUS, ensure_landing_table
from statlake.plans.quality import queries as quality_queries
from statlake.plans.schools import queries as school_queries
from statlake.plans.schools.load import PRIMARY_KEYS, load_star, stored_reports
from statlake.plans.silver import queries as silver_queries
from statlake.plans.silver.job import GROUPS, refresh_group
from statlake.plans.silver.star import (
    load_linked_tables,
    count_rows_by_date_and_location,
)
from statlake.plans.silver.statistics_office import CENSUS_COLUMNS
from statlake.session import build_session
from statlake.sources.database import Database
from statlake.sources.tables import read_table
from statlake.sources.warehouse import Warehouse
from statlake.streaming.inbox import Inbox
from statlake.streaming.landing import (
    watch_dumps,
    watch_extraction_status,
    watch_records,
)
from statlake.streaming.refresh_calls import read_recent_runs, watch_refresh_calls
from statlake.streaming.series import watch_series

QUERY_MODULES = (
    landing_queries,
    expansion_queries,
    gold_queries,
    silver_queries,
    school_queries,
    company_queries,
    quality_queries,
)


def get_report_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a directory of raw tables, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text("utf-8"))


OPTIONS = {
    "--warehouse": dict(required=True, help="folder of the stored tables"),
    "--input": dict(
        required=True, help="folder of the raw tables, province_codes among them"
    ),
    "--dump": dict(required=True, help="SQL dump file, or folder of them"),
    "--seed": dict(
        help="Parquet that the landing table starts from if the warehouse has none yet"
    ),
    "--as-of": dict(
        type=date.fromisoformat,
        default=date.today(),
        help="the day that counts as today",
    ),
    "--indicator": dict(
        action="append", help="expand only this indicator; may be repeated"
    ),
    "--complete-only": dict(
        action="store_true", help="leave out records whose extraction failed"
    ),
    "--declaration": dict(
        required=True, type=_json_file, help="JSON file that declares the table"
    ),
    "--declare": dict(
        action="append",
        default=[],
        help="also keep the table current that this JSON file declares",
    ),
    "--group": dict(choices=GROUPS, help="refresh only this agency's tables"),
    "--census-columns": dict(
        type=_json_file,
        default=CENSUS_COLUMNS,
        help="JSON file mapping clean to raw columns",
    ),
    "--school-year": dict(default=edition.SCHOOL_YEAR),
    "--province": dict(default=edition.FEATURED_PROVINCE),
    "--url": dict(required=True, help="JDBC URL of the database"),
    "--properties": dict(
        type=_json_file,
        default={},
        help="JSON file with user, password and other JDBC properties",
    ),
    "--writers": dict(
        type=int,
        help="the most connections per table; by default one for each of its splits",
    ),
    "--inbox": dict(required=True, help="folder to watch"),
    "--format": dict(
        default="parquet",
        choices=("parquet", "json", "text"),
        help="text is for dumps and series",
    ),
    "--poll": dict(
        help="keep running and look for files at this interval, such as '1 minute'"
    ),
    "--files-per-batch": dict(type=int),
    "stream": dict(choices=("dumps", "records", "status", "calls", "series")),
    "report": dict(
        choices=sorted(get_report_queries()),
        metavar="report",
        help="one of %(choices)s",
    ),
    "statement": dict(help="Spark SQL"),
    "table": dict(),
}


def _open_warehouse_with_landing(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    ensure_landing_table(warehouse, args.seed)
    return warehouse


def _province_codes(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.input, "province_codes")


def _load_table_specs(args: Namespace) -> list[TableSpec]:
    return [TableSpec.from_declaration(_json_file(path)) for path in args.declare]


def _count_table_rows(
    warehouse: Warehouse, table_names: Sequence[str]
) -> DataFrame | None:
    return (
        row_counts({name: warehouse.read(name) for name in table_names})
        if table_names
        else None
    )


def _load_dump(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load SQL dumps into the landing table."""
    lines = read_dump(spark, args.dump)
    warehouse = _open_warehouse_with_landing(spark, args)
    load_dump(warehouse, lines)
    return warehouse.read(LANDING_STATUS).drop("id").orderBy("indicador")


def _expand(spark: SparkSession, args: Namespace) -> DataFrame:
    """Expand the landing table into the dimensions and typed tables."""
    warehouse = _open_warehouse_with_landing(spark, args)
    specs = _load_table_specs(args)
    expand_landing(
        warehouse,
        None,
        _province_codes(spark, args),
        args.indicator,
        args.complete_only,
        declared=specs,
    )
    return table_counts(warehouse, specs)


def _expand_declared(spark: SparkSession, args: Namespace) -> DataFrame:
    """Expand a new indicator into its own table, as defined by a JSON table spec."""
    spec = TableSpec.from_declaration(args.declaration)
    warehouse = _open_warehouse_with_landing(spark, args)
    upsert_records(
        warehouse, stage_records(warehouse, [spec], _province_codes(spark, args))
    )
    return _count_table_rows(warehouse, [spec.name])


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load SQL dumps, expand them and check the dashboard's views."""
    return refresh(
        _open_warehouse_with_landing(spark, args),
        args.dump,
        _province_codes(spark, args),
        args.as_of,
        _load_table_specs(args),
    )


def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the silver tables from the agencies' source files."""
    return refresh_group(
        Warehouse(spark, args.warehouse),
        args.input,
        args.as_of,
        args.group,
        args.census_columns,
    )


def _link(spark: SparkSession, args: Namespace) -> DataFrame:
    """Link the agencies' silver tables to the shared time and geography dimensions."""
    warehouse = Warehouse(spark, args.warehouse)
    load_linked_tables(warehouse, args.input, args.as_of)
    return count_rows_by_date_and_location(warehouse)


def _load_schools(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the school star schema from the school history table."""
    warehouse = Warehouse(spark, args.warehouse)
    load_star(warehouse, read_table(spark, args.input, "school_history"))
    return _count_table_rows(warehouse, list(PRIMARY_KEYS))


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL against the warehouse tables, dashboard views and enrolment reports."""
    warehouse = Warehouse(spark, args.warehouse)
    register_views(warehouse, args.as_of)
    for name, report in stored_reports(
        warehouse, args.school_year, args.province
    ).items():
        report.createOrReplaceTempView(name)
    return spark.sql(args.statement)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the warehouse tables and views to a relational database."""
    database = Database(spark, args.url, args.properties, args.writers)
    return publish_warehouse(Warehouse(spark, args.warehouse), database, args.as_of)


def _watch(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Process the files that have arrived in a folder since the last run."""
    warehouse = _open_warehouse_with_landing(spark, args)
    inbox = Inbox(args.inbox, args.format, args.files_per_batch, args.poll)
    specs = _load_table_specs(args)
    streams = {
        "dumps": lambda: watch_dumps(
            warehouse, inbox, _province_codes(spark, args), declared=specs
        ),
        "records": lambda: watch_records(
            warehouse, inbox, _province_codes(spark, args), get_table_specs(specs)
        ),
        "calls": lambda: watch_refresh_calls(
            warehouse, inbox, _province_codes(spark, args), specs
        ),
        "status": lambda: watch_extraction_status(warehouse, inbox),
        "series": lambda: watch_series(warehouse, inbox),
    }
    streams[args.stream]().awaitTermination()
    return _count_table_rows(warehouse, warehouse.names())


def _runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the most recent refresh requests and their outcomes."""
    return read_recent_runs(Warehouse(spark, args.warehouse), args.rows)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report query directly on the raw tables."""
    return get_report_queries()[args.report](spark, args.input)


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preview a warehouse table and profile its columns."""
    df = Warehouse(spark, args.warehouse).read(args.table)
    print(*preview(df), sep="\n")
    return profile(df)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files and list the warehouse's orphaned folders."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.compact(args.table)
    print(*warehouse.unused_folders(), sep="\n")


COMMANDS = {
    "load-dump": (_load_dump, "--warehouse --dump --seed"),
    "expand": (
        _expand,
        "--warehouse --input --seed --indicator --complete-only --declare",
    ),
    "expand-declared": (_expand_declared, "--warehouse --input --seed --declaration"),
    "refresh": (_refresh, "--warehouse --input --dump --seed --as-of --declare"),
    "clean": (_clean, "--warehouse --input --group --as-of --census-columns"),
    "link": (_link, "--warehouse --input --as-of"),
    "load-schools": (_load_schools, "--warehouse --input"),
    "sql": (_sql, "statement --warehouse --as-of --school-year --province"),
    "publish": (_publish, "--warehouse --url --properties --writers --as-of"),
    "watch": (
        _watch,
        "stream --warehouse --input --inbox --format --poll --files-per-batch --seed --declare",
    ),
    "runs": (_runs, "--warehouse"),
    "report": (_report, "report --input"),
    "profile": (_profile, "table --warehouse"),
    "compact": (_compact, "table --warehouse"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="statlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
        subparser.add_argument(
            "--rows", type=int, default=30, help="how many rows of the result to print"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder instead"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("statlake").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(), args)
    except (FileNotFoundError, ValueError, ConstraintError) as error:
        print(f"statlake: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=60)
    return 0
