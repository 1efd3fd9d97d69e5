"""Tests for physical plan properties that affect query scalability."""

import re
from pathlib import Path

import pytest

from statlake.cli import get_report_queries
from statlake.plans.expansion.catalog import COMPANIES, GDP_REAL
from statlake.plans.expansion.records import expand
from statlake.plans.landing.table import select_records
from statlake.plans.silver.education import school_registry
from statlake.session import PARSE_TASKS_SETTING, create_isolated_session
from statlake.sources.tables import read_table
from tests.support import Dataset, get_physical_plan, tuples


@pytest.fixture
def plan_of(spark, odd, written_plans):
    """Return a function that collects the physical plans of a query's staging writes, table writes and result."""

    def explain(name, tables=odd):
        written_plans.clear()
        result_plan = get_physical_plan(
            get_report_queries()[name](spark, tables.folder)
        )
        return "\n".join([*written_plans, result_plan])

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "dump_load_report",
        "company_rank_in_activity",
        "company_latest_filing",
        "series_revisions",
        "check_unique_keys",
    ],
)
def test_plans_avoid_single_partitions_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython|InPandas", plan_of(name)
    )


def test_expansion_pushes_down_filters_parses_once_and_shuffles_once(spark, odd):
    landing_df = select_records(
        read_table(spark, odd.folder, "landing_records"), complete_only=True
    )
    plan = get_physical_plan(expand(landing_df, GDP_REAL))
    assert (
        "EqualTo(indicador,PIB_REAL_PER_CAPITA)" in plan
        and "EqualTo(estado,COMPLETO)" in plan
    )
    assert "detalle_error" not in plan
    assert (plan.count("from_json"), count_plan_nodes(plan, "Exchange")) == (1, 1)


def test_company_expansion_uses_partial_aggregation_and_broadcast_join(spark, odd):
    plan = get_physical_plan(
        expand(
            read_table(spark, odd.folder, "landing_records"),
            COMPANIES,
            read_table(spark, odd.folder, "province_codes"),
        )
    )
    assert "partial_max" in plan and (
        count_plan_nodes(plan, "BroadcastHashJoin"),
        count_plan_nodes(plan, "SortMergeJoin"),
    ) == (1, 0)


def test_dump_lines_are_parsed_once_without_a_shuffle(plan_of, sample):
    plan = plan_of(
        "dump_parse_records", Dataset(Path(sample.folder).with_name("sf0.1"))
    )
    assert (
        plan.count("regexp_extract_all"),
        plan.count("from_json"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 1, 0)


@pytest.mark.parametrize("name", ["dump_parse_records", "expand_companies"])
def test_parse_tasks_setting_repartitions_before_parsing_without_changing_results(
    spark, odd, written_plans, name
):
    session = create_isolated_session(spark)
    session.conf.set(PARSE_TASKS_SETTING, "3")
    repartitioned_df = get_report_queries()[name](session, odd.folder)
    plan = "\n".join([*written_plans, get_physical_plan(repartitioned_df)])
    assert plan.index("RoundRobinPartitioning(3)") < plan.index("from_json")
    assert tuples(repartitioned_df) == tuples(
        get_report_queries()[name](spark, odd.folder)
    )


def test_wide_registry_lines_are_split_once_without_a_shuffle(spark, odd):
    plan = get_physical_plan(
        school_registry(read_table(spark, odd.folder, "registry_lines"))
    )
    assert (plan.count("regexp_extract_all"), count_plan_nodes(plan, "Exchange")) == (
        1,
        0,
    )


@pytest.mark.parametrize(
    "name", ["revenue_concentration_by_province", "final_year_outcomes"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("series_revisions", "series_lines"),
    ],
)
def test_reports_scan_their_input_once(plan_of, name, table):
    assert plan_of(name).count(f"{table}.parquet") == 1


@pytest.mark.parametrize("name", ["dim_geography_build", "expansion_skip_report"])
def test_unused_nested_objects_are_not_parsed(plan_of, name):
    assert not re.search("sectores|ramas_actividad|grupos_ocupacion", plan_of(name))
