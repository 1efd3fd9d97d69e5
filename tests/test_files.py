"""Tests for ingesting raw delivery files. The corrupt bytes are synthetic test data."""

import csv
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from statlake.plans.edition import AS_OF
from statlake.plans.silver.job import (
    build_silver_table_specs,
    refresh_group,
    replace_table,
)
from statlake.plans.silver.queries import (
    directory_rejects,
    silver_census,
    silver_company_directory,
)
from statlake.sources.delimited import read_lines, scan_delimited
from statlake.sources.tables import read_table
from tests.model import silver
from tests.model.values import group_by, non_null_values
from tests.support import assert_same_rows, rows_of, tuples


def write_csv(path, rows, delimiter=","):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, delimiter=delimiter).writerows(rows)


def values_by_line(rows, column, fill_value):
    values = {row["fila"]: row[column] for row in rows}
    return [
        values.get(line_number, fill_value) for line_number in range(1, max(values) + 1)
    ]


@pytest.fixture(scope="module")
def deliveries(sample, tmp_path_factory):
    """Write the sample tables in the agencies' source file formats and return the root directory."""
    root_dir = tmp_path_factory.mktemp("deliveries")
    for name in (
        "company_ranking",
        "company_directory",
        "census_counts",
        "school_history",
    ):
        header = [column for column in sample.columns(name) if column != "row_id"]
        rows = [
            [row[column] for column in header]
            for row in sorted(sample[name], key=lambda row: row.get("row_id", 0))
        ]
        header = (
            [column.title() for column in header]
            if name == "school_history"
            else header
        )
        write_csv(root_dir / name / "1.csv", [header, *rows[:100]])
        write_csv(root_dir / name / "2.csv", [header, *rows[100:]])
    for (delivery, sheet), rows in group_by(
        sample["sheet_rows"], "entrega", "hoja"
    ).items():
        write_csv(
            root_dir / f"sheet_rows/{delivery}/{sheet}.csv",
            values_by_line(rows, "celdas", []),
            ";",
        )
    for name, key_columns in (
        ("series_lines", ("entrega", "archivo")),
        ("registry_lines", ("lote",)),
    ):
        for path_parts, lines in group_by(sample[name], *key_columns).items():
            path = root_dir.joinpath(name, *map(str, path_parts)).with_suffix(".csv")
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("\r\n".join(values_by_line(lines, "linea", "")), "utf-8")
    return str(root_dir)


def test_csv_ingestion_produces_expected_silver_tables(warehouse, deliveries, sample):
    def normalize_rows(rows):
        """Drop file-dependent IDs and convert empty strings to null, since CSV cannot distinguish the two."""
        return [
            {
                name: None if value == "" else value
                for name, value in row.items()
                if name not in ("row_id", "lote")
            }
            for row in rows
        ]

    refresh_group(warehouse, deliveries, AS_OF)
    for name in build_silver_table_specs(AS_OF):
        assert_same_rows(
            normalize_rows(rows_of(warehouse.read(name))),
            normalize_rows(getattr(silver, name)(sample)),
        )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    for name, row_count in (("a", 300), ("b", 1), ("c", 0)):
        write_csv(
            tmp_path / f"{name}.csv",
            [
                ["note"],
                [],
                ["h1", "h2"],
                *([f"{row:04}", f' {name}|"x"', ""] for row in range(row_count)),
            ],
            "|",
        )
    result_df = scan_delimited(
        session,
        str(tmp_path),
        ["code", "name", "empty", "absent"],
        "|",
        preamble_lines=2,
    )
    expected = [
        (row + 4, f"{row:04}", f' {name}|"x"', None, None)
        for name, row_count in (("a", 300), ("b", 1))
        for row in range(row_count)
    ]
    assert [row[1:] for row in tuples(result_df)] == expected


def test_multiline_fields_are_parsed_and_other_files_remain_splittable(spark, tmp_path):
    header = ["expediente", "ruc", "nombre", "tipo", "pro_codigo", "provincia"]
    names_by_file = {
        "[a] 100%.csv": ['ACME "A",\nHOLDING', "NEXT"],
        "b.csv": ['5" DISK, SA', *["PLAIN"] * 400],
    }
    for filename, names in names_by_file.items():
        rows = [["1", "0" * 13, name, "SA", "9", "VALDORIA"] for name in names]
        write_csv(tmp_path / "company_directory" / filename, [header, *rows])
    actual = tuples(
        silver_company_directory(spark, str(tmp_path)).select("nombre", "provincia")
    )
    assert actual == sorted(
        (name.title(), "Valdoria") for names in names_by_file.values() for name in names
    )
    assert directory_rejects(spark, str(tmp_path)).isEmpty()
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    assert (
        read_table(session, str(tmp_path), "company_directory").rdd.getNumPartitions()
        > 5
    )


@pytest.mark.parametrize("unfit", ["julio", "2026-02-30"])
def test_delivery_directory_names_must_be_numbers_or_valid_dates(
    spark, tmp_path, unfit
):
    for folder in ("2026-7-1", "2026-06-30", "12"):
        write_csv(tmp_path / f"series_lines/{folder}/wti.csv", [["Fecha"]])
    deliveries_df = read_table(spark, str(tmp_path), "series_lines").select("entrega")
    assert tuples(deliveries_df) == [(12,), (20260630,), (20260701,)]
    write_csv(tmp_path / f"series_lines/{unfit}/wti.csv", [["Fecha"]])
    with pytest.raises(PySparkException, match=f"{unfit}/wti.csv lies in no delivery"):
        read_table(spark, str(tmp_path), "series_lines").collect()


def test_census_without_mapped_columns_warns_and_returns_empty_dataframe(
    spark, odd, caplog
):
    unmapped_df = silver_census(spark, odd.folder, {"provincia": "absent"})
    assert (
        unmapped_df.isEmpty()
        and unmapped_df.dtypes == silver_census(spark, odd.folder).dtypes
    )
    assert "none of the wanted columns" in caplog.text


def test_undecodable_bytes_are_replaced(spark, tmp_path):
    (tmp_path / "a.sql").write_bytes(b"\xef\xbb\xbffirst\r\nPe\xf1a\n")
    assert tuples(
        read_lines(spark, str(tmp_path / "a.sql")).select("row_id", "linea")
    ) == [
        (1, "first"),
        (2, "Pe\N{REPLACEMENT CHARACTER}a"),
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw table school_history"):
        read_table(spark, str(tmp_path), "school_history")


def test_refresh_group_is_idempotent_and_leaves_other_groups_unchanged(warehouse, odd):
    first_result = tuples(
        refresh_group(warehouse, odd.folder, AS_OF, "statistics_office")
    )
    refresh_group(warehouse, odd.folder, AS_OF, "education")
    registry_files = warehouse.read("silver_school_registry").inputFiles()
    assert (
        tuples(refresh_group(warehouse, odd.folder, AS_OF, "statistics_office"))
        == first_result
    )
    assert warehouse.read("silver_school_registry").inputFiles() == registry_files


def test_census_column_mapping_tolerates_missing_source_columns(
    spark, warehouse, caplog
):
    raw_df = spark.createDataFrame([(" valdoria", "7")], ["PROV.", "N"])
    assert (
        replace_table(
            warehouse, build_silver_table_specs(AS_OF)["silver_census"], raw_df
        )
        is None
    )
    assert warehouse.names() == [] and "none of the wanted columns" in caplog.text
    replace_table(
        warehouse,
        build_silver_table_specs(
            AS_OF, {"provincia": "PROV.", "sexo": "SEX", "personas": "N"}
        )["silver_census"],
        raw_df,
    )
    assert rows_of(warehouse.read("silver_census")) == [
        {"provincia": "Valdoria", "personas": 7.0, "anio_censo": 2022}
    ]


def test_company_directory_summary_reports_reject_and_province_counts(
    spark, warehouse, odd
):
    spec = build_silver_table_specs(AS_OF)["silver_company_directory"]
    summary = replace_table(warehouse, spec, read_table(spark, odd.folder, spec.source))
    assert summary.figures == {
        "provinces": len(
            set(non_null_values(silver.silver_company_directory(odd), "provincia"))
        ),
        "rejected": Counter(non_null_values(silver.directory_rejects(odd), "reason")),
    }
    assert summary.rows + warehouse.read(spec.quarantine).count() == len(
        odd[spec.source]
    )


def test_company_ranking_preserves_extra_columns_and_reports_counts_by_year(
    spark, warehouse
):
    raw_df = spark.createDataFrame(
        [("1", "2019.0", "5", None, "007"), ("2", "20190", "5", "6", "x")],
        "expediente string, anio string, ingresos_ventas string, activos string, extra string",
    )
    summary = replace_table(
        warehouse, build_silver_table_specs(AS_OF)["silver_company_ranking"], raw_df
    )
    assert summary.nulls == {"activos": 1}
    assert tuples(warehouse.read("silver_company_ranking_by_anio")) == [
        (2019, 1),
        (20190, 1),
    ]
    assert tuples(warehouse.read("silver_company_ranking")) == [
        (1, 2019, 5.0, None, "007"),
        (2, 20190, 5, 6, "x"),
    ]
