"""The landing table: one JSON payload per indicator and record key, partitioned by indicator."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.sources.tables import SCHEMAS, parquet_path
from statlake.sources.warehouse import Warehouse, hash_partition_id, get_partition_ids

LANDING = "landing_records"
LANDING_STATUS = "landing_status"
KEY = ("indicador", "dato_clave")
COMPLETE, INCOMPLETE = "COMPLETO", "INCOMPLETO"


def ensure_landing_table(warehouse: Warehouse, seed: str | None = None) -> None:
    """Create the landing table if it doesn't exist, either empty or from the Parquet data at ``seed``."""
    warehouse.create(LANDING, SCHEMAS[LANDING], seed, partitioned_by="indicador")


def partition_seed(warehouse: Warehouse) -> None:
    """Partition the landing table by indicator if it is still backed by its seed, as the first write would."""
    warehouse.compact(LANDING, partitions=())


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with its landing table seeded from ``data_dir``."""
    warehouse = Warehouse.temporary(spark)
    ensure_landing_table(warehouse, seed=parquet_path(data_dir, LANDING))
    return warehouse


def replace_landing(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite the landing table with ``records`` and refresh the status table in one transaction."""
    with warehouse.transaction():
        warehouse.replace(LANDING, records, partitioned_by="indicador")
        store_status(warehouse)


def store_status(
    warehouse: Warehouse, partitions: Collection[int] | None = None
) -> None:
    """Write each indicator's extraction status and maximum id to the status table.

    If the status table exists and the changed ``partitions`` are given, only those partitions are rescanned.
    """
    if LANDING_STATUS not in warehouse:
        partitions = None
    status = extraction_status(
        warehouse.read(LANDING, partitions), F.max("id").alias("id")
    )
    if partitions is not None:
        is_changed = hash_partition_id("indicador").isin(*partitions)
        status = (
            status.filter(is_changed)
            .union(warehouse.read(LANDING_STATUS).filter(~is_changed))
            .hint("rebalance")
        )
    warehouse.replace(LANDING_STATUS, status)


def select_records(
    landing: DataFrame | Warehouse,
    indicators: Collection[str] | None = None,
    complete_only: bool = False,
) -> DataFrame:
    """Return landing records, optionally filtered by indicator and to successful extractions.

    Both filters are pushed down to the Parquet scan. Reading from a warehouse also prunes partitions by indicator.
    """
    if isinstance(landing, Warehouse):
        landing = landing.read(
            LANDING, None if indicators is None else get_partition_ids(indicators)
        )
    if indicators is not None:
        landing = landing.filter(F.col("indicador").isin(*indicators))
    return landing.filter(F.col("estado") == COMPLETE) if complete_only else landing


def record_counts() -> list[Column]:
    """Return aggregate expressions for the total, complete and failed record counts."""
    return [
        F.count("*").alias("total_registros"),
        F.count_if(F.col("estado") == COMPLETE).alias("registros_ok"),
        F.count_if(F.col("estado") == INCOMPLETE).alias("registros_error"),
    ]


def extraction_status(landing: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest extraction time and the total, complete and failed record counts per indicator."""
    last_extracted_at = F.max("fecha_extraccion").alias("ultima_extraccion")
    return landing.groupBy("indicador").agg(
        last_extracted_at, *record_counts(), *extra_aggs
    )
