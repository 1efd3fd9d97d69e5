"""End-to-end tests for the CLI."""

from importlib import resources

import pytest

from statlake.cli import main
from tests.model import expansion, gold
from tests.support import assert_same_rows

PAYLOAD = '{"fecha_fiscal":"2026-07","valor":812}'
STATEMENT = f"insert into tab_consolidado values (1,RIESGO_PAIS,'2026-07-01',null,0,null,'{PAYLOAD}',a,h)"


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(*args, status=0):
        assert main([*map(str, args), "--warehouse", warehouse.root], spark) == status
        return "".join(capsys.readouterr())

    return run_command


def test_pipeline_runs_from_sql_dump_to_gold_view(run, odd, tmp_path):
    (tmp_path / "dump.sql").write_text(STATEMENT)
    assert "RIESGO_PAIS" in run("load-dump", "--dump", tmp_path / "dump.sql")
    assert "petroleo_riesgo" in run(
        "expand", "--input", odd.folder, "--indicator", "RIESGO_PAIS", "--complete-only"
    )
    query = "SELECT riesgo_promedio_30d FROM gold_oil_moving_average"
    assert "812.0" in run("sql", query, "--as-of", "2026-07-15")
    assert "812.0" not in run("sql", query, "--as-of", "2028-01-01")
    assert "distinct_count" in run("profile", "petroleo_riesgo")
    assert "/landing_records/" in run("compact", "landing_records")


@pytest.mark.parametrize(
    "command",
    [
        "expand-declared --declaration",
        "expand --indicator REMESAS_CANTONALES --declare",
    ],
)
def test_expands_declared_source(run, warehouse, odd, command):
    declaration = resources.files("statlake.plans.expansion") / "remittances.json"
    output = run(
        *command.split(),
        declaration,
        "--input",
        odd.folder,
        "--seed",
        odd.path("landing_records"),
    )
    assert "remesas_cantonales" in output
    assert_same_rows(
        warehouse.read("remesas_cantonales").drop("last_record"),
        expansion.expand_declared_source(odd),
    )


def test_runs_batch_and_streaming_jobs(run, odd, tmp_path):
    assert "silver_census" in run(
        "clean", "--input", odd.folder, "--group", "statistics_office"
    )
    (tmp_path / "inbox").mkdir()
    assert "refresh_log" in run(
        "watch", "calls", "--input", odd.folder, "--inbox", tmp_path / "inbox"
    )
    assert "records_selected" in run("runs")


def test_reports_missing_inputs(run, tmp_path):
    assert "dump not found" in run(
        "load-dump", "--dump", tmp_path / "nothing.sql", status=1
    )
    assert "school_history not found" in run(
        "load-schools", "--input", tmp_path, status=1
    )


def test_rejects_unsupported_stream_format(run, tmp_path):
    args = (
        "watch",
        "status",
        "--input",
        tmp_path,
        "--inbox",
        tmp_path,
        "--format",
        "text",
    )
    assert "lines of text" in run(*args, status=1)


def test_writes_full_report_to_parquet(spark, odd, tmp_path):
    assert (
        main(
            [
                "report",
                "gold_last_extraction",
                "--input",
                odd.folder,
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), gold.gold_last_extraction(odd)
    )
