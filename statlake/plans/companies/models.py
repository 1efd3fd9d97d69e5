"""Company size models fitted on log-transformed revenue, assets and employee counts."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.numbers import null_if_out_of_range
from statlake.operators.clustering import Cluster, k_means
from statlake.operators.ordering import with_row_number
from statlake.plans.companies.revenue import (
    COMPANY_YEAR_KEY,
    REVENUE_COLUMN,
    select_valid_filings,
)
from statlake.sources.scratch import stage, stage_with_count

log = logging.getLogger(__name__)

FINANCIAL_COLUMNS = (REVENUE_COLUMN, "activos")
STAFF_COLUMN = "n_empleados"
# Hold out all years of every fifth company so the model is evaluated on unseen companies.
HOLDOUT_EVERY = 5
# Cap log-scale predictions so exponentiation doesn't overflow a double.
_MAX_LOG_VALUE = 700.0


def _sizes(filings: DataFrame) -> DataFrame:
    """Return the maximum revenue, assets and employee count per company and year. Negative values become null."""
    metric_columns = (*FINANCIAL_COLUMNS, STAFF_COLUMN)
    return (
        select_valid_filings(filings, *metric_columns)
        .groupBy(*COMPANY_YEAR_KEY)
        .agg(
            *(
                null_if_out_of_range(F.max(name), 0).alias(name)
                for name in metric_columns
            )
        )
    )


def impute_staff(filings: DataFrame) -> tuple[DataFrame, float | None]:
    """Predict each company's employee count from its revenue and assets, for imputing missing values.

    Returns the predictions and the root mean squared logarithmic error (RMSLE) on the holdout set.
    """
    split = (
        F.when(F.isnull(STAFF_COLUMN), "missing")
        .when(F.col("expediente") % HOLDOUT_EVERY == 0, "holdout")
        .otherwise("train")
    )
    size_metrics = stage(
        _sizes(filings)
        .dropna(subset=list(FINANCIAL_COLUMNS))
        .withColumn("split", split)
    )
    log_prediction = _fit_linear_regression(
        size_metrics.filter(F.col("split") == "train"),
        [F.log1p(name) for name in FINANCIAL_COLUMNS],
        F.log1p(STAFF_COLUMN),
    )
    prediction = F.expm1(
        F.least(F.greatest(log_prediction, F.lit(0.0)), F.lit(_MAX_LOG_VALUE))
    )
    predictions_df = size_metrics.select(
        *COMPANY_YEAR_KEY, "split", STAFF_COLUMN, prediction.alias("predicted")
    )
    squared_log_error = F.pow(F.log1p("predicted") - F.log1p(STAFF_COLUMN), 2)
    (rmsle,) = (
        predictions_df.filter(F.col("split") == "holdout")
        .agg(F.sqrt(F.avg(squared_log_error)))
        .first()
    )
    log.info(
        "staff model: root mean squared logarithmic error on held-out companies is %s",
        rmsle,
    )
    return predictions_df, rmsle


def _fit_linear_regression(
    train_df: DataFrame, features: list[Column], target: Column
) -> Column:
    """Fit a least-squares model and return its prediction expression, or a literal 0 if there are no training rows.

    The covariances are computed in a single scan. Constant or collinear features yield the minimum-norm solution
    instead of an error.
    """
    variables = [*features, target]
    covariances = F.array(
        *(
            F.array(*(F.covar_pop(feature, variable) for variable in variables))
            for feature in features
        )
    )
    means, covariance_matrix = train_df.agg(
        F.array(*map(F.avg, variables)), covariances
    ).first()
    if means[-1] is None:
        return F.lit(0.0)
    augmented_matrix = np.array(covariance_matrix)
    coefficients = np.linalg.lstsq(
        augmented_matrix[:, :-1], augmented_matrix[:, -1], rcond=1e-12
    )[0].tolist()
    return sum(
        (
            coefficient * (feature - mean)
            for coefficient, feature, mean in zip(coefficients, features, means)
        ),
        F.lit(means[-1]),
    )


def cluster_companies_by_size(
    filings: DataFrame, num_segments: int = 5
) -> tuple[DataFrame, list[Cluster]]:
    """Cluster companies into size segments across all years, numbered by ascending revenue.

    Returns the segment for each company and year, and the clusters. K-means is initialized from equal-frequency
    revenue bins, so the result is deterministic and fits at least as well as those bins.
    """
    feature_columns = [*FINANCIAL_COLUMNS, STAFF_COLUMN]
    features_df, row_count = stage_with_count(
        _sizes(filings)
        .dropna()
        .withColumns({name: F.log1p(name) for name in feature_columns})
    )
    if not row_count:
        return features_df.select(*COMPANY_YEAR_KEY, F.lit(1).alias("segment")), []
    ranked_df = stage(
        with_row_number(
            features_df, [REVENUE_COLUMN, *COMPANY_YEAR_KEY], "position"
        ).select(*feature_columns, "position")
    )
    label, clusters = k_means(
        ranked_df,
        feature_columns,
        F.expr(f"(position - 1) * {num_segments} div {row_count}"),
        num_segments,
    )
    clusters.sort(key=lambda cluster: cluster.mean)
    for segment, cluster in enumerate(clusters, start=1):
        log.info(
            "segment %d: %d company years, mean logarithms %s",
            segment,
            cluster.size,
            dict(zip(feature_columns, cluster.mean)),
        )
    segment = F.array_position(
        F.lit([cluster.label for cluster in clusters]), label
    ).cast("int")
    return features_df.select(*COMPANY_YEAR_KEY, segment.alias("segment")), clusters
