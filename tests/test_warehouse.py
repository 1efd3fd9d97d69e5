"""Tests for warehouse tables and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from statlake.concurrency import run_concurrently
from statlake.operators.joins import anti_join
from statlake.sources import files, scratch
from statlake.sources.warehouse import Warehouse, get_partition_ids
from tests.support import get_physical_plan, snapshot_tables, tuples


def test_reads_use_snapshot_isolation(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    snapshot_df = warehouse.read("t")
    warehouse.replace("t", snapshot_df.select((snapshot_df.id + 5).alias("id")))
    assert (tuples(snapshot_df), tuples(warehouse.read("t"))) == ([(0,)], [(5,)])


def test_writes_are_invisible_to_other_readers_until_commit(spark, warehouse):
    other_reader = Warehouse(spark, warehouse.root)
    with warehouse.transaction():
        warehouse.replace("a", spark.range(1))
        warehouse.replace("b", warehouse.read("a"))
        assert other_reader.names() == []
    assert other_reader.names() == ["a", "b"]


def test_failed_write_rolls_back_transaction(spark, warehouse):
    warehouse.replace("a", spark.range(1))
    with pytest.raises(PySparkException), warehouse.transaction():
        warehouse.replace("a", spark.range(3))
        warehouse.replace(
            "b", spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert snapshot_tables(warehouse) == {"a": [(0,)]}


def test_concurrent_writers_conflict_only_on_the_same_table(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    with warehouse.transaction():
        warehouse.create("mine", "id long")
        other_writer.create("theirs", "id long")
    with pytest.raises(RuntimeError, match="another job"), warehouse.transaction():
        warehouse.append("mine", spark.range(5))
        other_writer.append("mine", spark.range(1))
    assert snapshot_tables(warehouse) == {"mine": [(0,)], "theirs": []}


def test_failed_or_dry_run_nested_transaction_does_not_affect_outer_transaction(
    spark, warehouse
):
    with warehouse.transaction():
        warehouse.create("kept", "id long")
        with pytest.raises(InterruptedError), warehouse.transaction():
            warehouse.append("kept", spark.range(1))
            raise InterruptedError
        with warehouse.transaction(rehearsal=True):
            warehouse.create("rehearsed", "id long")
    assert snapshot_tables(warehouse) == {"kept": []}


def test_rewrite_affects_only_selected_partitions_with_arbitrary_values(
    spark, warehouse
):
    values = [None, "", "2026-01", "2026-02", "../a/b=%2F", "ñ" * 5000]
    df = spark.createDataFrame(
        [(value, False) for value in values], "period string, rewritten boolean"
    )
    warehouse.replace("t", df.coalesce(1), partitioned_by="period")
    original_files = set(warehouse.read("t").inputFiles())
    warehouse.rewrite(
        "t",
        get_partition_ids(values[-2:]),
        lambda df: df.withColumn("rewritten", F.lit(True)),
    )
    assert (
        len(original_files - set(warehouse.read("t").inputFiles()))
        == len(warehouse.unused_folders())
        == 2
    )
    warehouse.compact("t")
    assert set(tuples(warehouse.read("t"))) == {
        (value, value in values[-2:]) for value in values
    }
    assert [Path(folder).parent.name for folder in warehouse.unused_folders()] == [
        "t",
        "t",
    ]


def test_frequent_appends_trigger_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr("statlake.sources.warehouse.MAX_FOLDERS", 2)
    for i in range(4):
        warehouse.append("t", spark.range(i, i + 1, numPartitions=1))
    assert (len(warehouse.read("t").inputFiles()), warehouse.read("t").count()) == (
        2,
        4,
    )


def test_latest_commit_is_found_without_listing_all_commits(
    spark, warehouse, monkeypatch
):
    for i in range(70):
        warehouse.create(f"t{i}", "id long")
    probed_paths, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda session, path: probed_paths.append(path)
        or original_exists(session, path),
    )
    monkeypatch.delattr(files, "matches")
    assert (
        len(Warehouse(spark, warehouse.root).names()) == 70 and len(probed_paths) < 25
    )


def test_insert_unseen_is_idempotent_with_null_keys(spark, warehouse):
    df = spark.createDataFrame([(None,), (1,)], "key int")
    assert [warehouse.insert_unseen("t", df, ["key"]) for _ in range(2)] == [2, 0]


def test_join_with_empty_table_is_optimized_away(spark, warehouse):
    warehouse.create("t", "id long")
    assert "Join" not in get_physical_plan(
        anti_join(spark.range(3), warehouse.read("t"), ["id"])
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.create("t", "id string")
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.append("t", spark.range(1))


def test_scratch_block_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "of_another_job").mkdir()
    with scratch.scratch_block(session):
        (staged_df,) = run_concurrently(
            session, [lambda: scratch.stage(session.range(3))]
        )
        assert tmp_path in Path(urlparse(staged_df.inputFiles()[0]).path).parents
    assert [path.name for path in tmp_path.iterdir()] == ["of_another_job"]


def test_large_single_file_partition_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    warehouse = Warehouse(session, str(tmp_path))
    df = session.range(300_000, numPartitions=1).selectExpr(
        "'a' AS kind", "sha2(string(id), 256) AS payload"
    )
    warehouse.replace("records", df, partitioned_by="kind")
    stored_df = warehouse.read("records")
    rows_per_task = [
        row_count
        for _, row_count in stored_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        len(stored_df.inputFiles()) == 1
        and sum(rows_per_task) == 300_000
        and max(rows_per_task) < 150_000
    )
