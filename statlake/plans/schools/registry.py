"""Reports on the cleaned school registry for a single school year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.measures import zero_if_null, rounded_percent, rounded_ratio
from statlake.operators.columns import prevent_filter_pushdown
from statlake.operators.dedup import first_per_key
from statlake.operators.reshape import explode_records

OUTCOMES = ("promovidos", "no_promovidos", "abandono")


def level_counts(registry: DataFrame) -> DataFrame:
    """Count rows per education level as a sanity check after cleaning."""
    levels_df = prevent_filter_pushdown(registry.select("nivel_educacion")).dropna()
    return levels_df.groupBy("nivel_educacion").agg(F.count("*").alias("row_count"))


def top_provinces(registry: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` provinces by final-year enrolment."""
    valid_df = prevent_filter_pushdown(
        registry.select("provincia", "bach3_total")
    ).filter(F.isnotnull("provincia"))
    sort_cols = (F.desc("bach3_total"), F.asc("provincia"))
    top_df = (
        valid_df.groupBy("provincia")
        .agg(zero_if_null(F.sum("bach3_total")).alias("bach3_total"))
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*"
    )


def _deduplicate_schools(
    registry: DataFrame, required_cols: list[str], extra_cols: list[str]
) -> DataFrame:
    """Drop rows with nulls in ``required_cols``, then keep the first row per school."""
    valid_df = prevent_filter_pushdown(
        registry.select("row_id", *required_cols, *extra_cols)
    ).dropna(subset=required_cols)
    return first_per_key(valid_df, ["amie"], "row_id")


def final_year_outcomes(registry: DataFrame) -> DataFrame:
    """Compute final-year pass and dropout rates by province and gender, excluding records with missing counts."""

    def build_outcome_record(
        gender: str, enrolled_col: str, prefix: str
    ) -> dict[str, Column]:
        return {"sexo": F.lit(gender), "matriculados": F.col(enrolled_col)} | {
            name: F.col(f"{prefix}_{name}") for name in OUTCOMES
        }

    count_cols = ["matriculados", *OUTCOMES]
    schools_df = _deduplicate_schools(
        registry,
        ["amie"],
        [
            "cod_provincia",
            *(name for name in registry.columns if name.startswith("bach3_")),
        ],
    )
    outcomes_df = schools_df.select(
        "cod_provincia",
        explode_records(
            [
                build_outcome_record("F", "bach3_femenino", "bach3_fem"),
                build_outcome_record("M", "bach3_masculino", "bach3_masc"),
            ]
        ),
    )
    return (
        outcomes_df.dropna(subset=count_cols)
        .filter(F.col("matriculados") > 0)
        .groupBy("cod_provincia", "sexo")
        .agg(
            F.count("*").alias("instituciones"),
            *(F.sum(name).alias(name) for name in count_cols),
            rounded_percent(F.sum("promovidos"), F.sum("matriculados"), 22, 1).alias(
                "pct_promovidos"
            ),
            rounded_percent(F.sum("abandono"), F.sum("matriculados"), 22, 1).alias(
                "pct_abandono"
            ),
        )
    )


def graduates_per_company(registry: DataFrame, directory: DataFrame) -> DataFrame:
    """Rank provinces by final-year pupils per company in the directory."""
    graduates_df = (
        _deduplicate_schools(registry, ["amie", "cod_provincia"], ["bach3_total"])
        .groupBy("cod_provincia")
        .agg(
            F.count("*").alias("num_instituciones"),
            F.sum("bach3_total").alias("total_bachilleres_3ro"),
        )
    )
    company_counts_df = (
        directory.filter(F.isnotnull("pro_codigo"))
        .groupBy(F.col("pro_codigo").alias("cod_provincia"))
        .agg(F.count_distinct("expediente").alias("total_empresas"))
    )
    ratio = F.col("ratio_bachilleres_por_empresa")
    return (
        graduates_df.join(company_counts_df, "cod_provincia", "full")
        .fillna(0)
        .withColumn(
            "ratio_bachilleres_por_empresa",
            rounded_ratio(
                F.col("total_bachilleres_3ro"), F.col("total_empresas"), 22, 2
            ),
        )
        .withColumn(
            "demand_rank",
            F.when(
                ratio.isNotNull(),
                F.rank().over(Window.orderBy(ratio.desc_nulls_last())),
            ),
        )
    )
