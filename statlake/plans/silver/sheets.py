"""Extract header and data rows from spreadsheets that start with titles and notes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.operators.columns import columns_from_array
from statlake.operators.dedup import first_per_key


def get_header_rows(
    sheets_df: DataFrame, sheet_name: str, header_row: int
) -> DataFrame:
    """Return the sheet's header row for each delivery that has one."""
    return first_per_key(
        sheets_df.filter((F.col("hoja") == sheet_name) & (F.col("fila") == header_row)),
        ["entrega"],
        "row_id",
    )


def get_data_rows(
    sheets_df: DataFrame, sheet_name: str, header_row: int, column_names: Sequence[str]
) -> DataFrame:
    """Return the rows below the header in all deliveries, mapping leading cells to ``column_names`` by position."""
    return sheets_df.filter(
        (F.col("hoja") == sheet_name) & (F.col("fila") > header_row)
    ).select("*", *columns_from_array("celdas", column_names))
