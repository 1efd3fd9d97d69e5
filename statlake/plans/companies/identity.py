"""Track businesses across changes in legal status, province and company ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.operators.columns import prevent_filter_pushdown
from statlake.operators.components import connected_components, link_by_shared_token
from statlake.plans.silver.company_registry import TAX_ID_PATTERN
from statlake.sources.scratch import stage

# Sentinel assigned to payloads without a company ID. It does not identify a real company.
UNKNOWN_COMPANY = 0


def status_changes(companies: DataFrame) -> DataFrame:
    """Return the monthly directory rows whose legal status or province differs from the company's previous row."""
    state = F.struct("situacion_legal", "cod_provincia")
    company_window = Window.partitionBy("expediente").orderBy("periodo_reporte")
    return (
        companies.filter(
            (F.col("expediente") != UNKNOWN_COMPANY) & F.isnotnull("periodo_reporte")
        )
        .withColumns(
            {
                "periodo_anterior": F.lag("periodo_reporte").over(company_window),
                "before": F.lag(state).over(company_window),
            }
        )
        .filter(F.isnotnull("periodo_anterior") & ~state.eqNullSafe(F.col("before")))
        .select(
            "expediente",
            "periodo_reporte",
            "periodo_anterior",
            "situacion_legal",
            F.col("before.situacion_legal").alias("situacion_anterior"),
            "cod_provincia",
            F.col("before.cod_provincia").alias("cod_provincia_anterior"),
        )
    )


def identity_groups(directory: DataFrame, companies: DataFrame) -> DataFrame:
    """Group company IDs linked by shared tax IDs, directly or transitively, so each business is counted once.

    Connected components are computed only for companies that share a tax ID; all others form singleton groups.
    """
    valid_companies = companies.filter(F.col("ruc").rlike(rf"\A{TAX_ID_PATTERN}\z"))
    id_pairs = prevent_filter_pushdown(directory.select("expediente", "ruc")).union(
        valid_companies.select("expediente", "ruc")
    )
    company_tax_ids = stage(
        id_pairs.filter(F.col("expediente") != UNKNOWN_COMPANY).distinct()
    )
    component_members = connected_components(
        link_by_shared_token(company_tax_ids, "expediente", "ruc")
    ).withColumnRenamed("node", "expediente")
    group_stats = (
        company_tax_ids.join(component_members, "expediente")
        .groupBy("component")
        .agg(
            F.min("expediente").alias("group_id"),
            F.count_distinct("expediente").alias("group_size"),
            F.count_distinct("ruc").alias("tax_numbers"),
        )
    )
    return (
        company_tax_ids.groupBy("expediente")
        .count()
        .join(
            component_members.join(stage(group_stats), "component"),
            "expediente",
            "left",
        )
        .select(
            "expediente",
            F.coalesce("group_id", "expediente").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce("tax_numbers", "count").alias("tax_numbers"),
        )
    )
