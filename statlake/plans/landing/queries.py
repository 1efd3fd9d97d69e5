"""Dump loading and landing audit queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from statlake.plans.landing import audit, load, statements
from statlake.plans.landing.table import LANDING, create_seeded_warehouse
from statlake.sources.tables import read_table
from statlake.sources.warehouse import Warehouse


def dump_parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid dump line into a typed landing record."""
    return statements.get_valid_records(
        statements.parse_statements(read_table(spark, data_dir, "dump_lines"))
    ).drop("archivo")


def dump_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid dump lines and return them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    load.quarantine_lines(
        warehouse,
        statements.parse_statements(read_table(spark, data_dir, "dump_lines")),
    )
    return warehouse.read(load.REJECTED_LINES).drop("position")


def dump_load_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps into the landing table and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    load.load_dump(warehouse, read_table(spark, data_dir, "dump_lines"))
    return warehouse.read(LANDING)


def dump_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each dump file that would be inserted, updated, unchanged, rejected or ignored."""
    return load.preview_load_by_file(
        read_table(spark, data_dir, LANDING), read_table(spark, data_dir, "dump_lines")
    )


def landing_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing records whose stored hash is empty, has the wrong case or does not match the payload."""
    return audit.find_hash_mismatches(read_table(spark, data_dir, LANDING))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each indicator's payload fields, including their JSON types and when they were first and last seen."""
    return audit.profile_payload_fields(read_table(spark, data_dir, LANDING))
