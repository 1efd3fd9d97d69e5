"""Tests for JDBC publishing, using an in-process embedded database."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from statlake.operators.checks import ConstraintError
from statlake.plans.expansion.job import create_tables
from statlake.sources.database import URL_SETTING, WRITERS_SETTING, Database, Relation
from tests.support import tuples


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def make_parent_child_relations(spark, parent_rows, child_rows):
    return [
        Relation(
            "child",
            spark.createDataFrame(child_rows, "code string, note string"),
            foreign_keys={"code": "parent"},
        ),
        Relation(
            "parent",
            spark.createDataFrame(parent_rows, "code string"),
            primary_key=("code",),
        ),
    ]


def table_names(database):
    return {
        row.TABLENAME
        for row in database.read("sys.systables").filter("tabletype = 'T'").collect()
    }


def test_replace_all_loads_parents_first_and_overwrites_existing_rows(spark, database):
    database.replace_all(make_parent_child_relations(spark, [("a",)], [("a", "old")]))
    assert list(
        database.replace_all(
            make_parent_child_relations(spark, [("b",)], [("b", None), (None, "ñ")])
        ).items()
    ) == [
        ("parent", 1),
        ("child", 2),
    ]
    assert tuples(database.read("child")) == [(None, "ñ"), ("b", None)]


def test_foreign_key_violation_rolls_back_all_tables(spark, database):
    database.replace_all(make_parent_child_relations(spark, [("a",)], [("a", "old")]))
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.replace_all(
            make_parent_child_relations(spark, [("b",)], [("nobody", "new")])
        )
    assert (tuples(database.read("parent")), tuples(database.read("child"))) == (
        [("a",)],
        [("a", "old")],
    )
    assert table_names(database) == {"PARENT", "CHILD"}


def test_duplicates_from_task_retries_are_not_published(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2, 1])
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda *args: [original_jdbc(*args) for _ in range(next(write_counts))],
    )
    assert database.replace_all([Relation("numbers", spark.range(3))]) == {"numbers": 3}


def test_oversized_key_raises_instead_of_truncating(spark, database):
    with pytest.raises(Py4JJavaError, match="truncation"):
        database.replace_all(make_parent_child_relations(spark, [("k" * 1001,)], []))
    assert table_names(database) == set()


def test_write_parallelism_is_configurable(spark):
    session = spark.newSession()
    session.conf.set(URL_SETTING, "jdbc:unused")
    assert "numPartitions" not in Database.configured(session).write_options
    session.conf.set(WRITERS_SETTING, "48")
    assert Database.configured(session).write_options["numPartitions"] == "48"
    assert (
        Database(spark, "jdbc:unused", {"numPartitions": "7"}, writers=2).write_options[
            "numPartitions"
        ]
        == "7"
    )
