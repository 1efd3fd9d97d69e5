"""Read raw tables from an input directory.

Each table is either ``<name>.parquet`` or the original source files, in ``<name>.csv`` or under ``<name>/``.
Series and sheets are stored as ``<name>/<delivery>/<series or sheet>.csv``, where the delivery is a number or a date.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statlake.functions.fields import split_fields, unquoted
from statlake.operators.columns import column
from statlake.operators.keys import date_key
from statlake.sources import files
from statlake.sources.delimited import (
    number_lines,
    read_lines,
    scan_csv,
    drop_source_metadata,
)

# Tables with a fixed schema. All others take their columns from the source files, as strings.
SCHEMAS = {
    "landing_records": (
        "id bigint, indicador string, fecha_extraccion timestamp_ntz, estado string, necesita_respaldo smallint, "
        "detalle_error string, datos_json string, dato_clave string, hash_contenido string"
    ),
    "province_codes": "provincia string, cod_provincia string",
    "dump_lines": "row_id bigint, archivo string, linea string",
    "refresh_calls": "call_id bigint, recibido timestamp_ntz, cuerpo string",
    "sheet_rows": "row_id bigint, entrega bigint, hoja string, fila int, celdas array<string>",
    "series_lines": "row_id bigint, entrega bigint, archivo string, fila int, linea string",
    "registry_lines": "row_id bigint, lote bigint, fila int, linea string",
}


def _delivery_number() -> Column:
    """Parse the directory name as a number or date (to ``yyyymmdd``). Other names raise, to avoid mixing deliveries."""
    dir_name = F.regexp_extract("source_file", r"/([^/]+)/[^/]+\z", 1)
    delivery_date = F.when(
        dir_name.rlike(r"\A[0-9]{4}(?:-[0-9]{1,2}){2}\z"), dir_name
    ).try_cast("date")
    delivery_number = F.when(dir_name.rlike(r"\A[0-9]+\z"), dir_name).try_cast("bigint")
    error_message = F.format_string(
        "%s lies in no delivery's folder, whose name is a number or a date",
        "source_file",
    )
    return F.coalesce(
        delivery_number, date_key(delivery_date), F.raise_error(error_message)
    ).alias("entrega")


def _file_stem() -> Column:
    return F.url_decode(F.regexp_extract("source_file", r"/([^/.]+)[^/]*\z", 1))


def as_dump_lines(lines_df: DataFrame) -> DataFrame:
    """Convert numbered lines of SQL dumps to the ``dump_lines`` schema, plus the ``fila`` line number."""
    return lines_df.select(
        "row_id", F.col("source_file").alias("archivo"), "fila", "linea"
    )


def as_series_lines(lines_df: DataFrame) -> DataFrame:
    """Convert numbered lines of series files to the ``series_lines`` schema."""
    return lines_df.select(
        "row_id",
        _delivery_number(),
        _file_stem().alias("archivo"),
        F.col("fila").cast("int"),
        "linea",
    )


def as_sheet_rows(lines_df: DataFrame) -> DataFrame:
    """Convert numbered lines of semicolon-delimited sheet exports to the ``sheet_rows`` schema."""
    cells = F.transform(
        split_fields(F.col("linea")), lambda field: F.when(field != "", unquoted(field))
    )
    return lines_df.select(
        "row_id",
        _delivery_number(),
        _file_stem().alias("hoja"),
        F.col("fila").cast("int"),
        cells.alias("celdas"),
    )


def as_registry_lines(lines_df: DataFrame) -> DataFrame:
    """Convert numbered lines of school registry files to the ``registry_lines`` schema."""
    return lines_df.select(
        "row_id", F.col("file_number").alias("lote"), F.col("fila").cast("int"), "linea"
    )


# Tables delivered as plain text, mapped to the function that converts numbered lines to their schema.
LINE_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dump_lines": as_dump_lines,
    "series_lines": as_series_lines,
    "sheet_rows": as_sheet_rows,
    "registry_lines": as_registry_lines,
}
# CSV tables with a header whose row order must be preserved, because deduplication keeps the first occurrence.
_ORDERED_TABLES = ("school_history",)


def parquet_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a raw table from Parquet if available, otherwise from its text or CSV source files."""
    if files.exists(spark, parquet_path(input_dir, name)):
        return _read_parquet(spark, parquet_path(input_dir, name), name)
    path = files.require_path(
        spark, f"{input_dir}/{name}{{,.csv}}", f"raw table {name}"
    )
    if name in LINE_TABLES:
        return LINE_TABLES[name](read_lines(spark, path))
    source_df = scan_csv(spark, path)
    df = drop_source_metadata(source_df)
    if name in SCHEMAS:
        return df.select(
            [
                column(field.name).cast(field.dataType)
                for field in StructType.fromDDL(SCHEMAS[name])
            ]
        )
    if name in _ORDERED_TABLES and "row_id" not in df.columns:
        return number_lines(source_df).select("row_id", *map(column, df.columns))
    return df


def _read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    df = spark.read.parquet(path)
    cols_to_cast = [
        field
        for field, data_type in df.dtypes
        if data_type != "string" and field != "row_id"
    ]
    return (
        df.withColumns({field: column(field).cast("string") for field in cols_to_cast})
        if cols_to_cast
        else df
    )
