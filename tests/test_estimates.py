"""Tests for sketches and ML models, validated against exact results and holdout data."""

import bisect

import numpy as np
import pytest
from pyspark.sql import functions as F

from statlake.plans.companies import estimates, models, queries
from tests.model import companies, silver
from tests.model.values import group_by, non_null_values
from tests.support import tuples

SCHEMA = "expediente long, anio int, ingresos_ventas double, activos double, n_empleados double"


@pytest.fixture(params=["odd", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    filings = group_by(companies.filings(tables), "ciiu_n1", "anio")
    actual = queries.approx_distinct_companies(spark, tables.folder).collect()
    assert {(row.ciiu_n1, row.anio): row.filings for row in actual} == {
        key: len(rows) for key, rows in filings.items()
    }
    for row in actual:
        filings_to_date = [
            filing
            for (section, year), rows in filings.items()
            for filing in rows
            if section == row.ciiu_n1 and year <= row.anio
        ]
        for estimate, rows in (
            (row.companies, filings[row.ciiu_n1, row.anio]),
            (row.companies_to_date, filings_to_date),
        ):
            assert estimate == pytest.approx(
                len(set(non_null_values(rows, "expediente"))), rel=0.05, abs=2
            )


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    year = (F.col("id") % 3).cast("int")
    filings_df = spark.range(900_000).select(
        (F.floor(F.col("id") / 3) + year * 100_000).alias("expediente"),
        year.alias("anio"),
        F.lit("G").alias("ciiu_n1"),
    )
    for row in estimates.estimate_distinct_companies(filings_df).collect():
        assert (row.companies, row.companies_to_date) == pytest.approx(
            (300_000, 300_000 + 100_000 * row.anio), rel=0.03
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    revenues = {
        code: sorted(non_null_values(rows, "ingresos_ventas"))
        for (code,), rows in group_by(
            silver.silver_company_ranking(tables), "ciiu_n6"
        ).items()
    }
    actual = queries.approx_revenue_quantiles(spark, tables.folder).collect()
    assert {row.ciiu_n6: row.filings for row in actual} == {
        code: len(values) for code, values in revenues.items() if values
    }
    for row in actual:
        values, tolerance = revenues[row.ciiu_n6], 0.005 * row.filings + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.filings
                <= max_rank + tolerance
            )


def test_imputation_is_no_worse_than_least_squares_on_holdout(spark, tables):
    sizes = {
        key: size
        for key, size in companies.sizes(tables).items()
        if all(value is not None and value >= 0 for value in size[:2])
    }
    actual = {
        (row.expediente, row.anio): row
        for row in queries.employee_count_imputation(spark, tables.folder).collect()
    }
    splits = {
        key: (
            "missing"
            if size[2] is None or size[2] < 0
            else "train" if key[0] % 5 else "holdout"
        )
        for key, size in sizes.items()
    }
    assert {key: row.split for key, row in actual.items()} == splits
    assert all(0 <= row.predicted < np.inf for row in actual.values())
    train, holdout = (
        np.log1p([(np.e - 1, *sizes[key]) for key in sizes if splits[key] == name])
        for name in ("train", "holdout")
    )
    coefficients = np.linalg.lstsq(train[:, :3], train[:, 3])[0]
    predicted = np.log1p(
        [actual[key].predicted for key in sizes if splits[key] == "holdout"]
    )
    assert np.linalg.norm(predicted - holdout[:, 3]) <= 1.000001 * np.linalg.norm(
        holdout[:, :3] @ coefficients - holdout[:, 3]
    )


def test_imputation_avoids_holdout_leakage_and_handles_collinear_features(spark):
    train = [(i, 2020, 10.0**i, 10.0**i, float(i)) for i in range(1, 5)]
    runs = [
        models.impute_staff(
            spark.createDataFrame(
                [*train, (5, 2020, 50.0, 50.0, employee_count)], SCHEMA
            )
        )
        for employee_count in (2.0, 900.0)
    ]
    first, second = ([row[-1] for row in tuples(imputed_df)] for imputed_df, _ in runs)
    assert first == pytest.approx(second) and runs[0][1] < runs[1][1]


def test_imputation_predicts_zero_without_training_data(spark):
    imputed_df, error = models.impute_staff(
        spark.createDataFrame([(1, 2020, 5.0, 5.0, -1.0)], SCHEMA)
    )
    assert (tuples(imputed_df), error) == ([(1, 2020, "missing", None, 0.0)], None)


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2), centroids


def test_segments_converge_and_are_no_worse_than_revenue_buckets(spark, tables):
    sizes = {
        key: size
        for key, size in companies.sizes(tables).items()
        if all(value is not None and value >= 0 for value in size)
    }
    segments = {
        (row.expediente, row.anio): row.segment
        for row in queries.company_segments(spark, tables.folder).collect()
    }
    assert segments.keys() == sizes.keys() and set(segments.values()) == {1, 2, 3, 4, 5}
    keys = sorted(sizes, key=lambda key: (sizes[key][0], key))
    points = np.log1p([sizes[key] for key in keys])
    labels = np.array([segments[key] - 1 for key in keys])
    indices = np.arange(len(keys))
    distances, centroids = squared_distances(points, labels)
    revenue_buckets = indices * 5 // len(keys)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        distances[indices, labels].sum()
        <= squared_distances(points, revenue_buckets)[0][indices, revenue_buckets].sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, distinct):
    sizes = [0.0] * 40 * bool(distinct) + [10.0**power for power in range(1, distinct)]
    filings_df = spark.createDataFrame(
        [(i, 2020, size, 1.0, 1.0) for i, size in enumerate(sizes)], SCHEMA
    )
    segments_df, clusters = models.cluster_companies_by_size(filings_df)
    assert [row[-1] for row in tuples(segments_df)] == [
        sorted(set(sizes)).index(size) + 1 for size in sizes
    ]
    assert sum(cluster.size for cluster in clusters) == len(sizes)
