"""Append-only time and geography dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.dates import calendar_parts
from statlake.functions.text import clean, title_case
from statlake.operators.keys import date_key, hashed_key
from statlake.operators.merge import FIRST_RUN
from statlake.operators.reshape import union_all
from statlake.plans.expansion.specs import LOCATION_KEY
from statlake.sources.warehouse import Warehouse

TIME, GEOGRAPHY = "dim_tiempo", "dim_geografia"
DIMENSION_BY_ID_COLUMN = {"id_tiempo": TIME, "id_geo": GEOGRAPHY}
SCHEMAS = {
    TIME: "id_tiempo bigint, fecha date, anio int, mes int, trimestre int",
    GEOGRAPHY: (
        "id_geo bigint, cod_provincia string, canton_key string, provincia string, canton string, cod_canton string"
    ),
}
UNNAMED_PROVINCE = "Sin Dato"

_PLACE_COLUMNS = (*LOCATION_KEY, "provincia", "canton", "cod_canton")


def build_time_dimension(sources: Sequence[DataFrame]) -> DataFrame:
    """Build one dimension row per distinct non-null ``fecha`` in the sources."""
    date_column = F.col("fecha")
    dates = (
        union_all(df.select(date_column) for df in sources)
        .filter(date_column.isNotNull())
        .distinct()
    )
    return dates.select(
        date_key(date_column).alias("id_tiempo"), date_column
    ).withColumns(calendar_parts(date_column))


def build_new_geography_rows(
    sources: Sequence[DataFrame], existing_df: DataFrame | None = None
) -> DataFrame:
    """Build one row per source location not in ``existing_df``, using the names from its first record.

    Within a run, records are ranked by source order, then by record key. A single aggregation by ID selects the
    names, excludes existing locations and checks for hash collisions.
    """

    def select_candidates(df: DataFrame, priority: int, key: Column) -> DataFrame:
        first_run = F.col(FIRST_RUN) if FIRST_RUN in df.columns else F.lit(0)
        sort_key = F.struct(
            F.lit(priority > 0).alias("new"),
            first_run.alias("run"),
            F.lit(priority).alias("turn"),
            key.alias("key"),
        )
        return df.select(sort_key.alias("rank"), *_PLACE_COLUMNS)

    candidates = [
        select_candidates(df, priority, F.col("dato_clave"))
        for priority, df in enumerate(sources, start=1)
    ]
    if existing_df is not None:
        candidates.append(select_candidates(existing_df, 0, F.lit("")))
    location_key = F.struct(*LOCATION_KEY)
    first_record = F.when(
        F.min(location_key) == F.max(location_key),
        F.min(F.struct("rank", *_PLACE_COLUMNS)),
    ).otherwise(F.raise_error("two places hash to the same id_geo"))
    deduplicated_df = (
        union_all(candidates)
        .groupBy(hashed_key(*LOCATION_KEY).alias("id_geo"))
        .agg(first_record.alias("first"))
    )
    new_locations = (
        deduplicated_df.select("id_geo", "first.*")
        .filter("rank.new")
        .select("id_geo", *_PLACE_COLUMNS)
    )
    return new_locations.withColumns(
        {
            "provincia": F.coalesce(
                title_case(clean(F.col("provincia"))), F.lit(UNNAMED_PROVINCE)
            ),
            "canton": title_case(clean(F.col("canton"))),
        }
    )


def extend_time(warehouse: Warehouse, sources: Sequence[DataFrame]) -> int:
    """Insert new dates from the sources into the time dimension table."""
    return (
        warehouse.insert_unseen(TIME, build_time_dimension(sources), ["fecha"])
        if sources
        else 0
    )


def extend_geography(warehouse: Warehouse, sources: Sequence[DataFrame]) -> int:
    """Insert new locations from the sources into the geography dimension table."""
    existing_df = warehouse.read(GEOGRAPHY) if GEOGRAPHY in warehouse else None
    return (
        warehouse.append(GEOGRAPHY, build_new_geography_rows(sources, existing_df))
        if sources
        else 0
    )
