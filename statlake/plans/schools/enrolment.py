"""Reports on the enrolment fact table.

The grain is one row per school and year, so a row count within a year equals the number of distinct schools. Reports
that use a dimension attribute expect it to be joined onto the fact table, with its value from the school's latest year
(SCD Type 1): if a school moved or changed funding type, its full history is reported under the current value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.measures import zero_if_null, rounded_percent, rounded_ratio


def _pupils_per_teacher() -> Column:
    """Compute the pupil-teacher ratio as a ratio of sums, not an average of per-school ratios."""
    return rounded_ratio(F.sum("total_estudiantes"), F.sum("total_docentes"), 22, 1)


def _share_of_pupils(col_name: str) -> Column:
    return rounded_percent(F.sum(col_name), F.sum("total_estudiantes"), 22, 1)


def _sum_column(col_name: str) -> Column:
    return F.sum(col_name).alias(col_name)


def _filter_school_year(fact_df: DataFrame, school_year: str) -> DataFrame:
    return fact_df.filter(F.col("anio_lectivo") == school_year)


def _filter_regular_years(fact_df: DataFrame) -> DataFrame:
    return fact_df.filter(F.col("anio_lectivo").rlike(r"\A[0-9]{4}-[0-9]{4}\z"))


def national_kpi(fact_df: DataFrame, school_year: str) -> DataFrame:
    """Compute national KPIs for a school year. Always returns exactly one row."""
    return _filter_school_year(fact_df, school_year).agg(
        F.sum("total_estudiantes").alias("matricula_nacional"),
        F.sum("total_docentes").alias("docentes_nacional"),
        F.count("*").alias("instituciones_activas"),
        _pupils_per_teacher().alias("ratio_nacional"),
    )


def national_history(fact_df: DataFrame) -> DataFrame:
    """Aggregate school count, enrolment and pupil-teacher ratio by school year."""
    return fact_df.groupBy("anio_lectivo").agg(
        F.count("*").alias("instituciones_nacional"),
        F.sum("total_estudiantes").alias("matricula_nacional"),
        _pupils_per_teacher().alias("ratio_nacional"),
    )


def teacher_load(fact_df: DataFrame, school_year: str) -> DataFrame:
    """Compute the pupil-teacher ratio per province for a school year, highest first."""
    return (
        _filter_school_year(fact_df, school_year)
        .groupBy("provincia")
        .agg(
            _pupils_per_teacher().alias("ratio_est_docente"),
            _sum_column("total_estudiantes"),
            _sum_column("total_docentes"),
            F.count("*").alias("num_instituciones"),
        )
        .orderBy(F.desc_nulls_last("ratio_est_docente"), "provincia")
    )


def gender_gap(fact_df: DataFrame, school_year: str) -> DataFrame:
    """Compute enrolment shares by gender per education level, lowest female share first.

    Rows whose gender counts don't sum to the total are excluded.
    """
    return (
        _filter_school_year(fact_df, school_year)
        .filter(F.col("inconsistente_genero") == 0)
        .groupBy("nivel_educacion")
        .agg(
            F.sum("estudiantes_f").alias("mujeres"),
            F.sum("estudiantes_m").alias("hombres"),
            F.sum("total_estudiantes").alias("total"),
            _share_of_pupils("estudiantes_f").alias("pct_mujeres"),
            _share_of_pupils("estudiantes_m").alias("pct_hombres"),
        )
        .orderBy(F.asc_nulls_last("pct_mujeres"), "nivel_educacion")
    )


def province_history(fact_df: DataFrame, province: str, start_year: str) -> DataFrame:
    """Aggregate a province's enrolment, teacher count and female share by school year, from ``start_year`` onward."""
    return (
        fact_df.filter(
            (F.col("anio_lectivo") >= start_year) & (F.col("provincia") == province)
        )
        .groupBy("anio_lectivo")
        .agg(
            F.count("*").alias("instituciones_activas"),
            _sum_column("total_estudiantes"),
            _sum_column("estudiantes_f"),
            _sum_column("estudiantes_m"),
            _share_of_pupils("estudiantes_f").alias("pct_mujeres"),
            _sum_column("total_docentes"),
            _pupils_per_teacher().alias("ratio_est_docente"),
        )
    )


def by_funding(fact_df: DataFrame) -> DataFrame:
    """Aggregate enrolment, pupil-teacher ratio and share of annual enrolment by school year and funding type."""
    funding_df = fact_df.groupBy("anio_lectivo", "sostenimiento").agg(
        F.count("*").alias("instituciones"),
        _sum_column("total_estudiantes"),
        _sum_column("total_docentes"),
        _pupils_per_teacher().alias("ratio_est_docente"),
    )
    pupil_count = F.col("total_estudiantes")
    year_total = F.sum(pupil_count).over(Window.partitionBy("anio_lectivo"))
    return funding_df.withColumn(
        "pct_matricula", rounded_percent(pupil_count, year_total, 22, 1)
    )


def openings_and_closures(fact_df: DataFrame) -> DataFrame:
    """Count active, opened (first seen) and closed (last seen) schools per province and year.

    Openings in the dataset's first year and closures in its last year can't be inferred, so they are reported as zero.
    """
    year = F.col("anio_lectivo")
    school_window = Window.partitionBy("cod_amie")
    global_window = Window.partitionBy()
    counts_df = (
        _filter_regular_years(fact_df)
        .withColumns(
            {
                "opens": year == F.min(year).over(school_window),
                "closes": year == F.max(year).over(school_window),
            }
        )
        .groupBy("provincia", year)
        .agg(
            F.count("*").alias("active"),
            F.count_if("opens").alias("opened"),
            F.count_if("closes").alias("closed"),
            F.sum(F.when(F.col("closes"), F.col("total_estudiantes"))).alias(
                "pupils_in_closed"
            ),
        )
    )
    after_start = year > F.min(year).over(global_window)
    before_end = year < F.max(year).over(global_window)
    conditions = {
        "opened": after_start,
        "closed": before_end,
        "pupils_in_closed": before_end,
    }
    return counts_df.withColumns(
        {
            name: zero_if_null(F.when(cond, F.col(name)))
            for name, cond in conditions.items()
        }
    )


def trend_forecast(fact_df: DataFrame) -> DataFrame:
    """Fit a least-squares enrolment trend per school and forecast the next year.

    Only schools with at least three years of positive enrolment are included. All schools are fitted in a single
    aggregation of integer sums, so the results are exact.
    """
    observations = _filter_regular_years(fact_df).filter(F.col("total_estudiantes") > 0)
    x = F.substring("anio_lectivo", 1, 4).try_cast("bigint")
    y = F.col("total_estudiantes")
    agg_exprs = {
        "n": F.count("*"),
        "x": F.sum(x),
        "y": F.sum(y),
        "xx": F.sum(x * x),
        "xy": F.sum(x * y),
    }
    # collect_set is bounded: four-digit years have at most 10,000 distinct values.
    stats_df = observations.groupBy("cod_amie").agg(
        *(expr.cast("decimal(38,0)").alias(name) for name, expr in agg_exprs.items()),
        F.size(F.collect_set(x)).alias("years"),
        (F.max(x) + 1).cast("int").alias("forecast_year"),
    )
    n = F.col("n")
    sum_x = F.col("x")
    sum_y = F.col("y")
    slope_numerator = n * F.col("xy") - sum_x * sum_y
    slope_denominator = n * F.col("xx") - sum_x * sum_x
    forecast_numerator = sum_y * slope_denominator + slope_numerator * (
        n * F.col("forecast_year") - sum_x
    )
    return stats_df.filter(F.col("years") >= 3).select(
        "cod_amie",
        n.cast("bigint").alias("observations"),
        rounded_ratio(slope_numerator, slope_denominator, 20, 4).alias("slope"),
        "forecast_year",
        rounded_ratio(
            F.greatest(forecast_numerator, F.lit(0)), n * slope_denominator, 20, 4
        ).alias("forecast"),
    )
