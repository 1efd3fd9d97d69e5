"""Batch job that overwrites the silver tables from a directory of deliveries and validates the output."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.concurrency import run_concurrently
from statlake.operators.checks import ConstraintError
from statlake.operators.profile import Summary, summarize
from statlake.operators.reshape import create_literal_df
from statlake.plans.silver import (
    central_bank,
    company_registry,
    education,
    statistics_office,
)
from statlake.sources.tables import read_table
from statlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

GROUPS = CENTRAL_BANK, STATISTICS_OFFICE, COMPANY_REGISTRY, EDUCATION = (
    "central_bank",
    "statistics_office",
    "company_registry",
    "education",
)


@dataclass(frozen=True)
class SilverTableSpec:
    """Specification for building a silver table from a raw table.

    ``figures`` holds extra SQL aggregates for the table summary, and ``rejects`` returns the raw rows to quarantine.
    For each column in ``counted_by``, a ``<name>_by_<column>`` table stores the row count per distinct value.
    """

    name: str
    group: str
    source: str
    clean: Callable[[DataFrame], DataFrame | None]
    figures: Mapping[str, str] = field(default_factory=dict)
    rejects: Callable[[DataFrame], DataFrame] | None = None
    counted_by: Sequence[str] = ()

    @property
    def quarantine(self) -> str:
        return f"rejected_{self.source}"


def build_silver_table_specs(
    as_of: date, census_columns: Mapping[str, str] = statistics_office.CENSUS_COLUMNS
) -> dict[str, SilverTableSpec]:
    """Return the specs of the ten silver tables, keyed by table name."""
    tables = [
        SilverTableSpec(
            "silver_gdp_real", CENTRAL_BANK, "sheet_rows", central_bank.gdp_real
        ),
        SilverTableSpec(
            "silver_gdp_nominal", CENTRAL_BANK, "series_lines", central_bank.gdp_nominal
        ),
        SilverTableSpec(
            "silver_value_added", CENTRAL_BANK, "sheet_rows", central_bank.value_added
        ),
        SilverTableSpec(
            "silver_oil_risk",
            CENTRAL_BANK,
            "series_lines",
            partial(central_bank.oil_risk, as_of=as_of),
        ),
        SilverTableSpec(
            "silver_expectations", CENTRAL_BANK, "sheet_rows", central_bank.expectations
        ),
        SilverTableSpec(
            "silver_labour_survey",
            STATISTICS_OFFICE,
            "sheet_rows",
            statistics_office.labour_survey,
            figures={
                "indicators": "count(DISTINCT indicador)",
                "first_date": "min(fecha)",
                "last_date": "max(fecha)",
            },
        ),
        SilverTableSpec(
            "silver_census",
            STATISTICS_OFFICE,
            "census_counts",
            partial(statistics_office.census, columns=census_columns),
        ),
        SilverTableSpec(
            "silver_company_ranking",
            COMPANY_REGISTRY,
            "company_ranking",
            company_registry.filings,
            figures={"first_year": "min(anio)", "last_year": "max(anio)"},
            counted_by=["anio"],
        ),
        SilverTableSpec(
            "silver_company_directory",
            COMPANY_REGISTRY,
            "company_directory",
            company_registry.directory,
            figures={"provinces": "count(DISTINCT provincia)"},
            rejects=company_registry.directory_rejects,
        ),
        SilverTableSpec(
            "silver_school_registry",
            EDUCATION,
            "registry_lines",
            education.school_registry,
        ),
    ]
    return {table.name: table for table in tables}


def replace_table(
    warehouse: Warehouse, table: SilverTableSpec, raw_df: DataFrame
) -> Summary | None:
    """Overwrite a silver table, committing only if the row count read back matches the row count written."""
    cleaned_df = table.clean(raw_df)
    if cleaned_df is None:
        log.warning(
            "%s has none of the wanted columns, so %s stays as it is",
            table.source,
            table.name,
        )
        return None
    with warehouse.transaction():
        rows_written = warehouse.replace(table.name, cleaned_df)
        summary = summarize(
            warehouse.read(table.name),
            **{name: F.expr(sql) for name, sql in table.figures.items()},
        )
        if summary.rows != rows_written:
            raise ConstraintError(
                f"{table.name} reads back with {summary.rows} rows, but {rows_written} were written"
            )
        for name in table.counted_by:
            counts_df = (
                warehouse.read(table.name)
                .groupBy(name)
                .agg(F.count("*").alias("row_count"))
            )
            warehouse.replace(f"{table.name}_by_{name}", counts_df)
        if table.rejects:
            summary.figures["rejected"] = replace_rejects(warehouse, table, raw_df)
    log.info("%s: %s", table.name, summary)
    return summary


def replace_rejects(
    warehouse: Warehouse, table: SilverTableSpec, raw_df: DataFrame
) -> dict[str, int]:
    """Overwrite the quarantine table with the rejected raw rows and return their counts by reason.

    Each reason is prefixed with the name of the invalid field.
    """
    warehouse.replace(table.quarantine, table.rejects(raw_df))
    counts_by_reason = dict(
        warehouse.read(table.quarantine).groupBy("reason").count().collect()
    )
    counts_by_field = Counter()
    for reason, row_count in counts_by_reason.items():
        counts_by_field[reason.partition("_")[0]] += row_count
    log.info(
        "%s: rows with an invalid field: %s; by reason: %s",
        table.source,
        dict(counts_by_field),
        counts_by_reason,
    )
    return counts_by_reason


def read_sources(
    spark: SparkSession, data_dir: str, tables: Iterable[SilverTableSpec]
) -> dict[str, DataFrame]:
    """Read the raw source tables for the given specs, keyed by source name."""
    sources = sorted({table.source for table in tables})
    return dict(
        zip(
            sources,
            run_concurrently(
                spark, (partial(read_table, spark, data_dir, name) for name in sources)
            ),
        )
    )


def refresh_tables(
    warehouse: Warehouse, data_dir: str, tables: Sequence[SilverTableSpec]
) -> DataFrame:
    """Overwrite the tables in a single transaction and report each table's row and null counts."""
    spark = warehouse.spark
    raw_dfs = read_sources(spark, data_dir, tables)
    with warehouse.transaction():
        summaries = run_concurrently(
            spark,
            (
                partial(replace_table, warehouse, table, raw_dfs[table.source])
                for table in tables
            ),
        )
    report = [
        {
            "table_name": table.name,
            "source_group": table.group,
            "row_count": F.lit(summary and summary.rows).cast("bigint"),
            "null_cells": F.lit(summary and sum(summary.nulls.values())).cast("bigint"),
        }
        for table, summary in zip(tables, summaries)
    ]
    return create_literal_df(spark, report)


def refresh_group(
    warehouse: Warehouse,
    data_dir: str,
    as_of: date,
    group: str | None = None,
    census_columns: Mapping[str, str] = statistics_office.CENSUS_COLUMNS,
) -> DataFrame:
    """Refresh only the tables of one source group (agency), or all tables if ``group`` is ``None``."""
    if group is not None and group not in GROUPS:
        raise ValueError(
            f"unknown source group {group!r}; the groups are {', '.join(GROUPS)}"
        )
    tables = build_silver_table_specs(as_of, census_columns).values()
    return refresh_tables(
        warehouse, data_dir, [table for table in tables if group in (None, table.group)]
    )
