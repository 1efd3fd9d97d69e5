"""Approximate aggregates using mergeable sketches: one scan, with shuffle size independent of the filing count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.operators.columns import prevent_filter_pushdown
from statlake.plans.companies.revenue import REVENUE_COLUMN, select_valid_filings

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def estimate_distinct_companies(filings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate the yearly and cumulative number of distinct companies that filed in each activity section.

    The cumulative count merges the yearly HyperLogLog sketches. At ``lg_config_k=14`` the standard error is below 1%.
    """
    yearly_sketches = (
        select_valid_filings(filings, "ciiu_n1")
        .groupBy("ciiu_n1", "anio")
        .agg(
            F.count("*").alias("filings"),
            F.hll_sketch_agg("expediente", lg_config_k).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("ciiu_n1").orderBy("anio")
    )
    estimates = {
        "companies": F.hll_sketch_estimate("sketch"),
        "companies_to_date": F.hll_sketch_estimate(cumulative_sketch),
    }
    return yearly_sketches.withColumns(estimates).drop("sketch")


def revenue_quantiles(filings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate revenue quantiles per activity code, as observed values with relative rank error <= ``rank_error``."""
    revenues = prevent_filter_pushdown(
        filings.select("ciiu_n6", REVENUE_COLUMN)
    ).filter(F.isnotnull(REVENUE_COLUMN))
    quantiles_df = revenues.groupBy("ciiu_n6").agg(
        F.count("*").alias("filings"),
        F.percentile_approx(
            REVENUE_COLUMN, list(QUANTILES.values()), round(1 / rank_error)
        ).alias("quantiles"),
    )
    return quantiles_df.select(
        "ciiu_n6",
        "filings",
        *(F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES))
    )
