"""Revenue reports built from cleaned filings. Multiple filings for the same company and year are deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.measures import zero_if_null, percent
from statlake.functions.series import change, is_latest, trailing_rows
from statlake.operators.columns import prevent_filter_pushdown
from statlake.operators.dedup import max_row_per_key, min_row_per_key
from statlake.operators.ordering import rank_descending
from statlake.plans.provinces import UNASSIGNED
from statlake.sources.scratch import stage

COMPANY_YEAR_KEY = ("expediente", "anio")
REVENUE_COLUMN = "ingresos_ventas"


def select_valid_filings(filings: DataFrame, *columns: str) -> DataFrame:
    """Select the key and the given columns from filings with a non-null company ID and year."""
    return prevent_filter_pushdown(filings.select(*COMPANY_YEAR_KEY, *columns)).dropna(
        subset=list(COMPANY_YEAR_KEY)
    )


def _aggregate_yearly_revenue(
    filings: DataFrame, condition: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum revenue per company, year and ``by`` columns among filings matching ``condition``."""
    return (
        select_valid_filings(filings, *by, REVENUE_COLUMN)
        .filter(condition)
        .groupBy(*COMPANY_YEAR_KEY, *by)
        .agg(F.max(REVENUE_COLUMN).alias(REVENUE_COLUMN))
    )


def concentration_by_province(
    filings: DataFrame, directory: DataFrame, top_n: int = 10
) -> DataFrame:
    """Compute total revenue, the top companies' share and the Herfindahl-Hirschman index per year and province.

    Spark keeps only the ``top_n`` rows per group in each task before shuffling for the ranking window, so even the
    largest province sends few rows to a single partition.
    """
    revenue = F.col(REVENUE_COLUMN)
    group_columns = ["anio", "cod_provincia"]
    company_provinces = directory.groupBy("expediente").agg(
        F.min("pro_codigo").alias("cod_provincia")
    )
    revenue_with_province = (
        _aggregate_yearly_revenue(filings, revenue > 0)
        .join(company_provinces, "expediente", "left")
        .fillna({"cod_provincia": UNASSIGNED})
    )
    companies = stage(revenue_with_province.select(*group_columns, revenue))
    totals = companies.groupBy(*group_columns).agg(
        F.count("*").alias("empresas"),
        F.sum(revenue).alias("ingresos"),
        F.sum(revenue * revenue).alias("squares"),
    )
    top_n_totals = (
        companies.withColumn(
            "position",
            F.row_number().over(
                Window.partitionBy(*group_columns).orderBy(revenue.desc())
            ),
        )
        .filter(F.col("position") <= top_n)
        .groupBy(*group_columns)
        .agg(F.sum(revenue).alias("largest"))
    )
    total_revenue = F.col("ingresos")
    return totals.join(top_n_totals, group_columns).select(
        *group_columns,
        "empresas",
        total_revenue,
        percent(
            total_revenue, F.sum(total_revenue).over(Window.partitionBy("anio"))
        ).alias("share_pct"),
        F.least(percent(F.col("largest"), total_revenue), F.lit(100)).alias(
            "top_ten_pct"
        ),
        F.least(
            F.try_divide("squares", total_revenue * total_revenue) * 10000, F.lit(10000)
        ).alias("hhi"),
    )


def rank_in_activity(filings: DataFrame) -> DataFrame:
    """Compute each company's revenue rank and market share per activity and year. Exact for groups of any size."""
    group_columns = ["anio", "ciiu_n6"]
    companies = stage(
        _aggregate_yearly_revenue(
            filings,
            F.isnotnull("ciiu_n6") & (F.col(REVENUE_COLUMN) >= 0),
            by=["ciiu_n6"],
        )
    )
    return rank_descending(
        companies, group_columns, REVENUE_COLUMN, "expediente"
    ).select(
        *group_columns,
        "expediente",
        REVENUE_COLUMN,
        F.col("rank").alias("revenue_rank"),
        F.col("group_rows").alias("empresas"),
        percent(F.col(REVENUE_COLUMN), F.col("group_sum")).alias("share_pct"),
    )


def revenue_trend(filings: DataFrame) -> DataFrame:
    """Return each company's yearly revenue, its change and its moving average over the last three filed years."""
    revenue = F.col(REVENUE_COLUMN)
    company_window = Window.partitionBy("expediente").orderBy("anio")
    return _aggregate_yearly_revenue(filings, revenue.isNotNull()).withColumns(
        {
            "previous_anio": F.lag("anio").over(company_window),
            "change": change(revenue, company_window),
            "change_pct": percent(
                change(revenue, company_window), F.lag(revenue).over(company_window)
            ),
            "mean_3": F.avg(revenue).over(trailing_rows(company_window, 3)),
            "is_latest": is_latest(F.col("anio"), company_window),
        }
    )


def latest_filing(filings: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each company in the directory with its latest filing and number of years filed (0 if it never filed)."""
    value_columns = [REVENUE_COLUMN, "activos", "ciiu_n6"]
    filing_summaries = (
        max_row_per_key(
            select_valid_filings(filings, *value_columns),
            COMPANY_YEAR_KEY,
            value_columns,
        )
        .groupBy("expediente")
        .agg(
            F.max(F.struct("anio", *value_columns)).alias("latest"),
            F.count("*").alias("years_filed"),
        )
    )
    companies = min_row_per_key(
        directory, ["expediente"], ["ruc", "nombre", "pro_codigo"]
    )
    return companies.join(filing_summaries, "expediente", "left").select(
        *companies.columns, "latest.*", zero_if_null("years_filed").alias("years_filed")
    )


def activity_summary(filings: DataFrame) -> DataFrame:
    """Aggregate company count, revenue, assets and employee count per year and activity section."""
    value_columns = [REVENUE_COLUMN, "activos", "n_empleados", "ciiu_n1"]
    revenue = F.col(REVENUE_COLUMN)
    employee_count = F.col("n_empleados")
    has_revenue_and_employees = revenue.isNotNull() & (employee_count > 0)
    return (
        max_row_per_key(
            select_valid_filings(filings, *value_columns),
            COMPANY_YEAR_KEY,
            value_columns,
        )
        .groupBy("anio", "ciiu_n1")
        .agg(
            F.count("*").alias("empresas"),
            F.sum(revenue).alias("ingresos"),
            F.sum("activos").alias("activos"),
            F.sum(employee_count).alias("empleados"),
            (
                F.sum(F.when(has_revenue_and_employees, revenue))
                / F.sum(F.when(has_revenue_and_employees, employee_count))
            ).alias("ingresos_por_empleado"),
        )
    )
