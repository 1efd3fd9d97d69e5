"""Queries for the school star schema and school reports over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.plans.edition import FEATURED_PROVINCE, FIRST_SCHOOL_YEAR, SCHOOL_YEAR
from statlake.plans.schools import enrolment, registry
from statlake.plans.silver import company_registry, education
from statlake.sources.scratch import stage
from statlake.sources.tables import read_table
from statlake.sources.warehouse import Warehouse


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return education.school_registry(read_table(spark, data_dir, "registry_lines"))


def registry_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count school registry rows per education level."""
    return registry.level_counts(_read_registry(spark, data_dir))


def registry_top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five provinces by final-year enrolment."""
    return registry.top_provinces(_read_registry(spark, data_dir))


def final_year_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final-year pass and dropout rates by province and gender."""
    return registry.final_year_outcomes(_read_registry(spark, data_dir))


def graduates_vs_companies_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by final-year pupils per company, using the agencies' source files."""
    directory = company_registry.directory(
        read_table(spark, data_dir, "company_directory")
    )
    return registry.graduates_per_company(_read_registry(spark, data_dir), directory)
