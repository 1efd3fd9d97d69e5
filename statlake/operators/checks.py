"""Data quality checks that report violations of database-style constraints on any table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.text import is_blank
from statlake.operators.columns import column, prevent_filter_pushdown
from statlake.operators.joins import anti_join
from statlake.operators.reshape import explode_records, union_tagged


class ConstraintError(Exception):
    """Raised when a table violates a constraint that must hold before it is published."""


@dataclass(frozen=True)
class LengthConstraint:
    """A maximum string length in code points, or the required length if ``exact`` is set."""

    limit: int
    exact: bool = False


def find_duplicate_keys(
    df: DataFrame, key_exprs: Mapping[str, Column], compared: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that appear in more than one row, ignoring keys that contain nulls.

    ``row_count`` is the number of rows per key, and ``variants`` is the number of distinct value combinations in the
    ``compared`` columns. Those columns are reduced to a 128-bit fingerprint to avoid shuffling whole rows.
    """
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_inputs = [
        expr for name in compared for expr in (column(name).isNull(), column(name))
    ]
    fingerprint = [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"_fingerprint_{seed}")
        for seed in (1, 2)
    ]
    keyed_df = prevent_filter_pushdown(
        df.select(*(expr.alias(name) for name, expr in key_exprs.items()), *fingerprint)
    )
    keyed_df = keyed_df.dropna(subset=list(key_exprs))
    variants_df = keyed_df.groupBy(*keyed_df.columns).count()
    totals_df = variants_df.groupBy(*key_exprs).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variants")
    )
    return totals_df.filter(F.col("row_count") > 1)


def find_orphan_keys(
    child_df: DataFrame, foreign_key: Column, parent_df: DataFrame, primary_key: Column
) -> DataFrame:
    """Return each non-null foreign key with no parent row as ``missing_key``, with its ``row_count``."""
    child_keys_df = child_df.groupBy(foreign_key.alias("missing_key")).agg(
        F.count("*").alias("row_count")
    )
    parent_keys_df = parent_df.select(primary_key.alias("missing_key"))
    return anti_join(
        prevent_filter_pushdown(child_keys_df).filter(F.isnotnull("missing_key")),
        parent_keys_df,
        ["missing_key"],
    )


def count_missing_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count rows, nulls and blanks per column in a single pass. Defaults to all string columns."""
    if columns is None:
        columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return _aggregate_per_column(
        df,
        {
            name: {
                "row_count": F.count("*"),
                "null_count": F.count_if(column(name).isNull()),
                "blank_count": F.count_if(
                    column(name).isNotNull() & is_blank(column(name).cast("string"))
                ),
            }
            for name in columns
        },
    )


def domain_violations(df: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return each non-null ``bad_value`` outside its column's domain, with its ``row_count``, in a single pass."""
    exploded_values = explode_records(
        {
            "column_name": F.lit(name),
            "bad_value": F.when(
                ~column(name).isin(*allowed), column(name).cast("string")
            ),
        }
        for name, allowed in domains.items()
    )
    invalid_df = df.select(exploded_values).filter(F.isnotnull("bad_value"))
    return invalid_df.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("row_count")
    )


def length_violations(
    df: DataFrame, constraints: Mapping[str, LengthConstraint]
) -> DataFrame:
    """Count the checked values and length violations per column in a single pass."""

    def build_metrics(name: str, constraint: LengthConstraint) -> dict[str, Column]:
        length = F.length(column(name))
        return {
            "declared_length": F.lit(constraint.limit),
            "checked": F.count(length),
            "violations": F.count_if(
                length != constraint.limit
                if constraint.exact
                else length > constraint.limit
            ),
            "max_length": F.max(length),
        }

    return _aggregate_per_column(
        df,
        {
            name: build_metrics(name, constraint)
            for name, constraint in constraints.items()
        },
    )


def _aggregate_per_column(
    df: DataFrame, metrics_by_column: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    metric_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(expr.alias(metric_name) for metric_name, expr in metrics.items()),
        )
        for name, metrics in metrics_by_column.items()
    ]
    return df.agg(F.array(*metric_structs).alias("rows")).select(F.inline("rows"))


def row_counts(
    tables: Mapping[str, DataFrame], tag_col: str = "table_name"
) -> DataFrame:
    """Return the ``row_count`` of each table, including 0 for empty tables."""
    return union_tagged(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
        tag_col,
    )


def assert_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Raise :class:`ConstraintError` if any violation report is non-empty."""
    failed_rules = (
        row_counts(violations, "rule").filter(F.col("row_count") > 0).collect()
    )
    if failed_rules:
        raise ConstraintError(
            "; ".join(f"{row.rule}: {row.row_count} violations" for row in failed_rules)
        )


def key_violations(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, Sequence[str]] | None = None,
    foreign_keys: Mapping[str, Mapping[str, str]] | None = None,
    unique_keys: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Build a named violation report for each primary, foreign and unique key constraint.

    A foreign key references the column of the same name in its parent table. Unique keys may contain nulls, which
    compare as equal.
    """
    reports = {
        f"unique key of {name}": tables[name]
        .groupBy(*key)
        .count()
        .filter(F.col("count") > 1)
        for name, key in (unique_keys or {}).items()
    }
    for name, key in (primary_keys or {}).items():
        has_null = F.array_contains(F.array(*map(F.isnull, key)), True)
        reports[f"primary key of {name}"] = (
            tables[name].groupBy(*key).count().filter((F.col("count") > 1) | has_null)
        )
    for name, parents in (foreign_keys or {}).items():
        for key, parent in parents.items():
            reports[f"{name}.{key} in {parent}"] = find_orphan_keys(
                tables[name], F.col(key), tables[parent], F.col(key)
            )
    return reports
