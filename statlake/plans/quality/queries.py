"""Data quality reports over a directory of raw tables. Checks default to the documented rules and accept overrides."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statlake.operators.checks import (
    LengthConstraint,
    length_violations,
    count_missing_values,
    domain_violations,
)
from statlake.operators.profile import profile
from statlake.operators.reshape import union_tagged
from statlake.plans.expansion import catalog, dimensions
from statlake.plans.expansion.job import stage_records
from statlake.plans.expansion.records import expand, usable
from statlake.plans.expansion.specs import LOCATION_KEY
from statlake.plans.landing.table import LANDING
from statlake.plans.quality import reconciliation, rules
from statlake.plans.quality.rules import ForeignKey, KeyColumn
from statlake.plans.silver.central_bank import value_added_cells
from statlake.plans.silver.company_registry import filings
from statlake.plans.silver.series import parse_observations
from statlake.sources.tables import read_table


def check_unique_keys(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping[str, Sequence[KeyColumn]] = rules.UNIQUE_KEYS,
) -> DataFrame:
    """Report duplicate business keys and whether their rows conflict."""
    return rules.unique_key_report(partial(read_table, spark, data_dir), keys)


def check_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    foreign_keys: Mapping[str, ForeignKey] = rules.FOREIGN_KEYS,
) -> DataFrame:
    """Report foreign key values with no matching company or province."""
    return rules.foreign_key_report(partial(read_table, spark, data_dir), foreign_keys)


def check_required_values(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = rules.TABULAR_SOURCES
) -> DataFrame:
    """Count null and blank values in every string column."""
    return union_tagged(
        {
            name: count_missing_values(read_table(spark, data_dir, name))
            for name in tables
        },
        "table_name",
    )


def check_value_domains(
    spark: SparkSession,
    data_dir: str,
    table: str = "school_history",
    domains: Mapping[str, Sequence[str]] = rules.SCHOOL_DOMAINS,
) -> DataFrame:
    """Report values outside the allowed set for each categorical column."""
    return domain_violations(read_table(spark, data_dir, table), domains)


def check_text_lengths(
    spark: SparkSession,
    data_dir: str,
    lengths: Mapping[str, LengthConstraint] = rules.COMPANY_LENGTHS,
) -> DataFrame:
    """Report length constraint violations in the expanded company table."""
    landing = read_table(spark, data_dir, LANDING)
    province_codes = read_table(spark, data_dir, "province_codes")
    return length_violations(
        expand(landing, catalog.COMPANIES.only(*lengths), province_codes), lengths
    )


def ranking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the cleaned filings: row, null and distinct counts, plus min and max."""
    return profile(filings(read_table(spark, data_dir, "company_ranking")))


def expansion_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count used and skipped landing records by target table, indicator and the field that caused the skip."""
    specs = [spec.only().without_entries() for spec in catalog.TABLES]
    return reconciliation.count_record_outcomes(
        stage_records(read_table(spark, data_dir, LANDING), specs)
    )


def market_series_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report oil price and country risk mismatches between the bot extracts and the central bank's files."""
    quotes = expand(
        read_table(spark, data_dir, LANDING),
        catalog.build_oil_risk_spec(missing_value=None),
    )
    return reconciliation.reconcile_market_series(
        quotes, parse_observations(read_table(spark, data_dir, "series_lines"))
    )


def value_added_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile canton-level value added against the central bank's published province totals."""
    canton_df = expand(read_table(spark, data_dir, LANDING), catalog.VALUE_ADDED)
    return reconciliation.reconcile_value_added(
        canton_df, value_added_cells(read_table(spark, data_dir, "sheet_rows"))
    )
