"""Select and rename columns from sources with unreliable schemas."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it because file headers may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def missing_columns(df: DataFrame, required_cols: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``df``. Matching is case-insensitive, as elsewhere in Spark."""
    existing_cols = {name.lower() for name in df.columns}
    return [name for name in required_cols if name.lower() not in existing_cols]


def select_existing(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a target-to-source mapping, skipping missing source columns."""
    missing_cols = missing_columns(df, column_mapping.values())
    if missing_cols:
        log.warning("columns not found and left out: %s", missing_cols)
    return df.select(
        [
            column(source).alias(name)
            for name, source in column_mapping.items()
            if source not in missing_cols
        ]
    )


def select_required(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Select the required columns, adding any missing ones as null string columns and logging a warning."""
    missing_cols = missing_columns(df, required_cols)
    if missing_cols:
        log.warning("required columns not found and read as null: %s", missing_cols)
    return df.select(
        [
            (
                F.lit(None).cast("string") if name in missing_cols else column(name)
            ).alias(name)
            for name in required_cols
        ]
    )


def columns_from_array(array_col: str, names: Sequence[str]) -> list[Column]:
    """Extract the leading array elements as named columns. Extra elements are ignored and missing ones are null."""
    return [F.get(array_col, index).alias(name) for index, name in enumerate(names)]


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier that blocks filter pushdown, leaving the rows unchanged.

    Catalyst pushes a filter below a projection by inlining the expressions it references, so a filter on parsed columns
    would parse each row several times. Filters are not pushed below a generator, and this one needs no shuffle.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
