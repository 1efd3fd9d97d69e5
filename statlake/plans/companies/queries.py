"""Entry points that run the company analyses on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from statlake.plans.companies import estimates, identity, models, revenue
from statlake.plans.expansion.catalog import COMPANIES
from statlake.plans.expansion.records import expand
from statlake.plans.landing.table import LANDING
from statlake.plans.silver import company_registry
from statlake.sources.tables import read_table


def _read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_registry.filings(read_table(spark, data_dir, "company_ranking"))


def _read_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_registry.directory(read_table(spark, data_dir, "company_directory"))


def _read_monthly_directory(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return expand(
        read_table(spark, data_dir, LANDING),
        COMPANIES.only(*columns),
        read_table(spark, data_dir, "province_codes"),
    )


def revenue_concentration_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue concentration per province and year."""
    return revenue.concentration_by_province(
        _read_filings(spark, data_dir), _read_directory(spark, data_dir)
    )


def company_rank_in_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's revenue rank and market share within its activity and year."""
    return revenue.rank_in_activity(_read_filings(spark, data_dir))


def company_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's yearly revenue trend."""
    return revenue.revenue_trend(_read_filings(spark, data_dir))


def company_latest_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company in the directory with its latest filing, if any."""
    return revenue.latest_filing(
        _read_filings(spark, data_dir), _read_directory(spark, data_dir)
    )


def activity_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate company count, revenue, assets and employee count per activity section and year."""
    return revenue.activity_summary(_read_filings(spark, data_dir))


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct company counts per activity section."""
    return estimates.estimate_distinct_companies(_read_filings(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue quantiles per activity code."""
    return estimates.revenue_quantiles(_read_filings(spark, data_dir))


def company_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in legal status or province between monthly directory snapshots."""
    return identity.status_changes(
        _read_monthly_directory(spark, data_dir, "situacion_legal", "cod_provincia")
    )


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company IDs by shared tax IDs."""
    return identity.identity_groups(
        _read_directory(spark, data_dir),
        _read_monthly_directory(spark, data_dir, "ruc"),
    )


def employee_count_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict employee counts from revenue and assets, and log the holdout error."""
    return models.impute_staff(_read_filings(spark, data_dir))[0]


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five size segments, and log the cluster sizes and centroids."""
    return models.cluster_companies_by_size(_read_filings(spark, data_dir))[0]
