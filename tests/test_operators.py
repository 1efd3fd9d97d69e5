"""Tests for the generic operators, using Spark's single-task windows, joins or plain Python as the reference."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from statlake.operators import (
    checks,
    columns,
    components,
    dedup,
    joins,
    keys,
    merge,
    ordering,
    profile,
    reshape,
)
from statlake.operators.clustering import k_means
from statlake.operators.merge import ColumnGroup
from tests.model.companies import merge_overlapping_sets
from tests.support import get_physical_plan, tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half the rows share one key and a third share one value."""
    noise = F.pmod(F.xxhash64("id"), F.lit(900))
    value = F.when(noise < 150, 0.0).when(noise < 300, -0.0).otherwise(noise - 400.0)
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 37)
    return spark.range(-1000, 2000, numPartitions=5).select(
        "id", key.alias("key"), value.alias("value")
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).withColumn("order", F.xxhash64("id") % 7)
    expected_df = df.withColumn(
        "number", F.row_number().over(Window.orderBy("order", "id"))
    )
    assert tuples(ordering.with_row_number(df, ["order", "id"], "number")) == tuples(
        expected_df
    )


@pytest.mark.parametrize("block_length", [1, 64, 10_000])
def test_with_lag_matches_window_lag_across_blocks(skewed, block_length):
    df = skewed.withColumn("value", F.nullif("value", F.lit(0)))
    expected_df = df.withColumn(
        "before", F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert tuples(
        ordering.with_lag(
            df, ["key"], "id", "value", "before", block_length=block_length
        )
    ) == tuples(expected_df)


@pytest.mark.parametrize("bands", [1, 16])
def test_bucketed_rank_matches_window_rank(skewed, bands):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.rank().over(window.orderBy(F.desc("value"))),
        F.count("*").over(window),
        F.sum("value").over(window),
    )
    assert tuples(
        ordering.rank_descending(skewed, ["key"], "value", "id", bands)
    ) == tuples(expected_df)


def test_first_per_key_deduplicates_before_shuffle(skewed):
    deduped_df = dedup.first_per_key(skewed, ["key"], "id")
    assert tuples(deduped_df.select("key", "id")) == tuples(
        skewed.groupBy("key").agg(F.min("id"))
    )
    assert "row_number(), 1, Partial" in get_physical_plan(deduped_df)


def test_max_and_min_row_per_key_prefer_non_null_values(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 5, None), (1, 5, "b"), (1, 7, None)],
        "key int, x int, y string",
    )
    assert tuples(dedup.max_row_per_key(df, ["key"], ["x", "y"])) == [(1, 7, None)]
    assert tuples(dedup.min_row_per_key(df, ["key"], ["x", "y"])) == [(1, 5, "b")]


@pytest.mark.parametrize("slice_rows", [1, 4, 512])
def test_align_series_matches_full_outer_join_for_any_hot_key_slice_size(
    spark, slice_rows
):
    row_counts = {
        (1, "a"): 9,
        (1, "b"): 6,
        (2, "a"): 11,
        (3, "b"): 1,
        (3, "c"): 1,
        (4, "a"): 2,
        (4, "b"): 5,
        (4, "c"): 3,
    }
    rows = [
        (key, name, line, line % 4)
        for (key, name), row_count in row_counts.items()
        for line in range(row_count)
    ]
    df = spark.createDataFrame(rows, "key int, series string, line int, value int")
    a_df, b_df, c_df = (
        df.filter(df.series == name).select("key", df.value.alias(name))
        for name in "abc"
    )
    aligned_df = reshape.align_series(
        df,
        ["key"],
        "series",
        "value",
        {name: name for name in "abc"},
        "line",
        slice_rows,
    )
    assert tuples(aligned_df) == tuples(
        a_df.join(b_df, "key", "full").join(c_df, "key", "full")
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(1000, 2000), 200)
    item_tokens = [
        (item, f"t{index + step}")
        for index, item in enumerate(chain)
        for step in (0, 1)
    ]
    item_tokens += [(item, "hub") for item in range(300)] + [
        (5000, "x"),
        (5001, "x"),
        (5001, "x"),
        (6000, "alone"),
    ]
    edges_df = components.link_by_shared_token(
        spark.createDataFrame(item_tokens, "item long, token string"), "item", "token"
    )
    assert edges_df.count() <= len(item_tokens)
    components_df = (
        components.connected_components(edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
    )
    expected = {
        tuple(sorted(item for item in group if isinstance(item, int)))
        for group in merge_overlapping_sets(item_tokens).values()
    }
    assert {tuple(row[1]) for row in components_df.collect()} == expected - {(6000,)}


class TestUpsert:
    GROUPS = [
        ColumnGroup(("name",), "first", refresh=False),
        ColumnGroup(("state",), "last"),
    ]
    SCHEMA = "key int, name string, first string, state string, last string"

    def merged(self, spark, **options):
        target_df = spark.createDataFrame(
            [(None, None, "k5", "old", "k5"), (1, "kept", "k1", "kept", "k1")],
            self.SCHEMA,
        )
        batch_df = spark.createDataFrame(
            [
                (None, "late", "k2", None, "k2"),
                (1, "x", None, "x", None),
                (2, "new", "k9", "new", "k9"),
            ],
            self.SCHEMA,
        )
        return tuples(
            merge.upsert(target_df, batch_df, ["key"], self.GROUPS, **options).select(
                "key", "name", "state"
            )
        )

    def test_later_batch_overwrites_only_refreshable_columns_even_with_null(
        self, spark
    ):
        assert self.merged(spark) == [
            (None, None, None),
            (1, "kept", "kept"),
            (2, "new", "new"),
        ]

    def test_late_arriving_rows_are_merged_in_source_order(self, spark):
        assert self.merged(spark, batch_is_later=False) == [
            (None, "late", "old"),
            (1, "kept", "kept"),
            (2, "new", "new"),
        ]

    def test_reverted_hash_change_counts_as_two_updates(self, spark):
        target_df = spark.createDataFrame([("a", "h1")], "key string, hash string")
        rows = [
            (1, "a", "h1"),
            (2, "a", "h2"),
            (3, "b", ""),
            (10**6, "a", "h1"),
            (10**7, "b", ""),
        ]
        changes_df = merge.detect_changes_by_hash(
            target_df,
            spark.createDataFrame(rows, "line long, key string, hash string"),
            ["key"],
            "hash",
            "line",
        )
        assert [row[-1] for row in tuples(changes_df)] == [
            "unchanged",
            "updated",
            "inserted",
            "updated",
            "unchanged",
        ]


def test_new_surrogate_keys_start_after_existing_max(spark):
    existing_df = spark.createDataFrame([(7, None), (3, "a")], "id long, name string")
    df = spark.createDataFrame(
        [(1, "z"), (2, None), (3, "b"), (4, "z"), (5, "a")], "line long, name string"
    )
    assert tuples(
        keys.assign_surrogate_keys(df, ["name"], "line", "id", existing_df)
    ) == [(8, "z"), (9, "b")]


def test_lookup_join_does_not_fan_out_on_duplicate_keys(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "name string")
    lookup_df = spark.createDataFrame(
        [("a", "2"), ("a", "1"), (None, "3")], "name string, code string"
    )
    assert tuples(joins.join_lookup(df, lookup_df, "name", "code", "90")) == [
        (None, "90", False),
        ("a", "1", True),
        ("b", "90", False),
    ]


def test_missing_columns_are_logged(spark, caplog):
    df = spark.createDataFrame([("x", "y")], ["Cod.", "Zona"])
    assert columns.select_existing(df, {"code": "Cod.", "area": "Area"}).columns == [
        "code"
    ]
    assert tuples(columns.select_required(df, ["zona", "jornada"])) == [("y", None)]
    assert "Area" in caplog.text and "jornada" in caplog.text


def test_constraint_error_lists_key_violations(spark):
    tables = {
        "parent": spark.createDataFrame([(1,), (1,)], "id int"),
        "child": spark.createDataFrame([(2,), (None,)], "id int"),
    }
    with pytest.raises(checks.ConstraintError) as exc_info:
        checks.assert_no_violations(
            checks.key_violations(
                tables, {"parent": ["id"], "child": ["id"]}, {"child": {"id": "parent"}}
            )
        )
    rules = ["primary key of parent", "primary key of child", "child.id in parent"]
    assert str(exc_info.value).split("; ") == [
        f"{rule}: 1 violations" for rule in rules
    ]


def test_profile_supports_mixed_column_types(spark):
    df = spark.sql(
        "VALUES (9007199254740992, 0D, DATE'2020-01-02'), (9007199254740993, -0D, NULL)"
    ).toDF("a.b", "x", "day")
    stats = {row.column_name: row for row in profile.profile(df).collect()}
    assert [stats[name].distinct_count for name in df.columns] == [2, 1, 1]
    assert (
        stats["day"].null_count,
        stats["day"].min_text,
        stats["day"].min_number,
    ) == (1, "2020-01-02", None)
    assert tuples(profile.profile(df.limit(0)).select("row_count")) == [(0,)] * 3
    assert profile.summarize(df) == profile.Summary(2, 3, {"day": 1}, {})


def test_k_means_raises_when_not_converged(spark):
    points_df = spark.range(100).select((F.col("id") ** 3).alias("x"))
    with pytest.raises(RuntimeError, match="still moving"):
        k_means(points_df, ["x"], (F.col("x") % 3).cast("int"), k=3, max_passes=2)


def test_components_update_incrementally_with_new_edges(spark):
    def create_edges_df(*pairs):
        return spark.createDataFrame(pairs, "node int, neighbour int")

    initial_df = components.connected_components(
        create_edges_df((1, 2), (3, 4), (5, 6))
    )
    updated_df = components.update_components(
        initial_df, create_edges_df((2, 3), (6, 5), (4, 7), (8, 9))
    )
    components_df = (
        updated_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert tuples(components_df) == [([1, 2, 3, 4, 7],), ([5, 6],), ([8, 9],)]
