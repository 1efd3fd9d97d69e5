"""Tests comparing each exact query with its brute-force reference implementation on edge-case data."""

import pytest

from statlake.cli import get_report_queries
from tests.model import companies, expansion, gold, landing, quality, schools, silver
from tests.support import assert_same_rows, rows_of, submit_selected_cases

QUERIES = get_report_queries()
MODELS = {
    name: getattr(module, name)
    for module in (landing, expansion, gold, silver, schools, companies, quality)
    for name in QUERIES
    if hasattr(module, name)
} | {"dump_load_landing": landing.loaded_without_ids}
# Surrogate keys only need to be positive and unique, so their exact values are not compared.
SURROGATE_KEY_COLUMNS = {
    "dump_load_landing": "id",
    "dim_time_build": "id_tiempo",
    "dim_geography_build": "id_geo",
}


@pytest.fixture(scope="module")
def results(request, spark, odd):
    return submit_selected_cases(
        request,
        "test_equals_brute_force",
        "name",
        lambda name: rows_of(QUERIES[name](spark, odd.folder)),
    )


@pytest.mark.parametrize("name", MODELS)
def test_equals_brute_force(name, results, odd):
    actual = results[name].result()
    expected = MODELS[name](odd)
    if name in SURROGATE_KEY_COLUMNS:
        surrogate_keys = {row.pop(SURROGATE_KEY_COLUMNS[name]) for row in actual}
        assert len(surrogate_keys) == len(actual) and min(surrogate_keys) > 0
    assert expected
    assert_same_rows(actual, expected)
