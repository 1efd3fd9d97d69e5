"""Silver queries over a directory of raw tables. Load jobs write to a temporary warehouse and read the result back."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from statlake.plans.edition import AS_OF
from statlake.plans.silver import education, job, series, star, statistics_office
from statlake.plans.silver.statistics_office import CENSUS_COLUMNS, CENSUS_SCHEMA
from statlake.sources.tables import read_table
from statlake.sources.warehouse import Warehouse


def _build_silver_table(
    spark: SparkSession, data_dir: str, name: str, as_of: date = AS_OF
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    table = job.build_silver_table_specs(as_of)[name]
    job.replace_table(warehouse, table, read_table(spark, data_dir, table.source))
    return warehouse.read(name)


def silver_refresh_all(
    spark: SparkSession, data_dir: str, group: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Refresh the silver tables of one or all four source groups, and report each table's row and null counts."""
    return job.refresh_group(Warehouse.temporary(spark), data_dir, as_of, group)


def silver_star_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Link the ten silver tables to the conformed dimensions, and count their rows by date and location."""
    warehouse = Warehouse.temporary(spark)
    star.load_linked_tables(warehouse, data_dir, as_of)
    return star.count_rows_by_date_and_location(warehouse)


def silver_gdp_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the annual GDP sheet, removing its preamble, footnotes and provisional markers."""
    return _build_silver_table(spark, data_dir, "silver_gdp_real")


def silver_gdp_nominal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load nominal GDP per capita from a file that uses decimal commas."""
    return _build_silver_table(spark, data_dir, "silver_gdp_nominal")


def silver_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load provincial value added, unpivoting the year columns into rows."""
    return _build_silver_table(spark, data_dir, "silver_value_added")


def silver_oil_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the oil price, local crude price and country risk by date."""
    return _build_silver_table(spark, data_dir, "silver_oil_risk", as_of)


def silver_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the expectations sheet, removing notes, out-of-range values and duplicate dates."""
    return _build_silver_table(spark, data_dir, "silver_expectations")


def silver_labour_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labour survey sheet, parsing its periods as dates."""
    return _build_silver_table(spark, data_dir, "silver_labour_survey")


def silver_census(
    spark: SparkSession, data_dir: str, columns: Mapping[str, str] = CENSUS_COLUMNS
) -> DataFrame:
    """Load the census using a target-to-source column mapping. The result is empty if no mapped column exists."""
    warehouse = Warehouse.temporary(spark)
    table = job.build_silver_table_specs(AS_OF, columns)["silver_census"]
    if (
        job.replace_table(warehouse, table, read_table(spark, data_dir, table.source))
        is None
    ):
        return spark.createDataFrame([], CENSUS_SCHEMA)
    return warehouse.read(table.name)


def silver_company_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the annual company filings with typed columns."""
    return _build_silver_table(spark, data_dir, "silver_company_ranking")


def silver_company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company directory, excluding rows without a valid tax ID."""
    return _build_silver_table(spark, data_dir, "silver_company_directory")


def silver_school_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 24 typed columns from the wide school registry, plus the total of final-year students."""
    return _build_silver_table(spark, data_dir, "silver_school_registry")


def directory_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the directory rows that fail validation, and return them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    table = job.build_silver_table_specs(AS_OF)["silver_company_directory"]
    job.replace_rejects(warehouse, table, read_table(spark, data_dir, table.source))
    return warehouse.read(table.quarantine)


def labour_survey_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labour rates with one row per period, indicator and population group."""
    return statistics_office.labour_survey_long(
        read_table(spark, data_dir, "sheet_rows")
    )


def registry_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and field count mismatches for each registry file."""
    return education.check_schema(read_table(spark, data_dir, "registry_lines"))


def series_calendar_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a moving average over 30 calendar days for each delivery and series."""
    return series.calendar_average(read_table(spark, data_dir, "series_lines"))


def series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revisions to published values between consecutive deliveries."""
    return series.revisions(read_table(spark, data_dir, "series_lines"))
