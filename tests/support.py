"""Test helpers for loading raw tables as Python objects and comparing query results with expected rows."""

import io
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from functools import partial
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from statlake.concurrency import run_concurrently


class Dataset(dict):
    """A mapping from table name to row dicts, lazily loaded from a directory of raw Parquet tables."""

    def __init__(self, folder: Path):
        super().__init__()
        self.folder = str(folder)

    def __missing__(self, name):
        self[name] = pq.read_table(self.path(name)).to_pylist()
        return self[name]

    def __repr__(self):
        return f"Dataset({self.folder})"

    def path(self, name):
        return f"{self.folder}/{name}.parquet"

    def columns(self, name):
        return pq.read_schema(self.path(name)).names


def rows_of(df):
    return [row.asDict() for row in df.collect()]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance, all other values exactly."""
    actual, expected = (
        rows if isinstance(rows, list) else rows_of(rows) for rows in (actual, expected)
    )
    if actual and expected:
        assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(next(iter(actual + expected), {}), key=float_columns.__contains__)

    def sort_key(row):
        return [(row[name] is not None, row[name]) for name in columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not differences
        ), f"found and expected differ in {differences} of {actual_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(query, tables):
    with duckdb.connect() as connection:
        for path in Path(tables.folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_equals_sql(actual, query, tables):
    """Assert that an Arrow table's column names, types and rows match DuckDB's result for a query."""
    expected = run_sql(query, tables)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def tuples(df):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def snapshot_tables(warehouse):
    """Return the rows of every warehouse table, keyed by table name."""
    table_names = warehouse.names()
    return dict(
        zip(
            table_names,
            run_concurrently(
                warehouse.spark,
                (partial(tuples, warehouse.read(name)) for name in table_names),
            ),
        )
    )


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def submit_selected_cases(request, test_name, param_name, run_case):
    """Submit ``run_case`` for each selected case of a parametrized test, and return futures keyed by parameter value.

    Query planning dominates the runtime on tiny tables, so running cases concurrently makes the suite much faster.
    """
    executor = ThreadPoolExecutor(4)
    request.addfinalizer(partial(executor.shutdown, cancel_futures=True))
    values = [
        item.callspec.params[param_name]
        for item in request.session.items
        if item.originalname == test_name
    ]
    return {value: executor.submit(run_case, value) for value in values}
