"""Publish tables to a relational database over JDBC.

The executors load staging tables in parallel. One transaction inside the database then swaps their rows into the
live tables, so the dashboard sees either the old or the new state of all of them.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from graphlib import TopologicalSorter
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from statlake.concurrency import run_concurrently
from statlake.session import is_local
from statlake.sources.scratch import scratch_path

URL_SETTING = "spark.statlake.database.url"
WRITERS_SETTING = "spark.statlake.database.writers"
MAX_STAGING_ATTEMPTS = 3
# Databases can only index text of a bounded length. A longer key fails the load instead of being truncated.
KEY_TEXT_TYPE = "VARCHAR(1000)"


@dataclass(frozen=True)
class Relation:
    """A table to publish. ``foreign_keys`` maps a column to the parent table that uses it as its primary key."""

    name: str
    rows: DataFrame
    primary_key: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def text_keys(self) -> set[str]:
        string_columns = {
            name for name, data_type in self.rows.dtypes if data_type == "string"
        }
        return string_columns & {*self.primary_key, *self.foreign_keys}


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds additional connection properties, such as user and password.

    Each table is written by one task per partition, unless ``writers`` limits the connections per table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    writers: int | None = None

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Return the database set in the Spark config. Local sessions fall back to an embedded database."""
        url = spark.conf.get(URL_SETTING, None)
        writers = spark.conf.get(WRITERS_SETTING, None)
        return (
            cls(spark, url, writers=int(writers) if writers else None)
            if url
            else cls.embedded(spark)
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a temporary in-process Derby database for dry runs. Other processes can't access it."""
        if not is_local(spark):
            raise RuntimeError(
                f"executors can't reach an embedded database; set {URL_SETTING}"
            )
        db_path = urlparse(scratch_path(spark, "database")).path
        # A temporary database needs no durability, so skip the disk sync on commit.
        derby_properties = {
            "stream.error.file": f"{db_path}.log",
            "system.durability": "test",
        }
        for name, value in derby_properties.items():
            spark._jvm.System.setProperty(f"derby.{name}", value)
        return cls(spark, f"jdbc:derby:{db_path};create=true", writers=1)

    @property
    def write_options(self) -> dict[str, str]:
        """Options for Spark's JDBC writer. Values in ``properties`` take precedence."""
        partition_options = {"numPartitions": str(self.writers)} if self.writers else {}
        return {"batchsize": "10000", **partition_options, **self.properties}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, name, properties={**self.properties, "preferTimestampNTZ": "true"}
        )

    def replace_all(self, relations: Sequence[Relation]) -> dict[str, int]:
        """Atomically overwrite all relations, creating missing tables with their key constraints.

        Returns the row count of each table in load order, parents before children.
        """
        by_name = {relation.name: relation for relation in relations}
        dependencies = {
            name: relation.foreign_keys.values() for name, relation in by_name.items()
        }
        load_order = [
            by_name[name]
            for name in TopologicalSorter(dependencies).static_order()
            if name in by_name
        ]
        created_tables: list[str] = []
        with self._connect() as connection:
            try:
                staging_tables = run_concurrently(
                    self.spark,
                    (
                        partial(self._stage, relation, created_tables)
                        for relation in load_order
                    ),
                )
                return self._swap(connection, load_order, staging_tables)
            finally:
                connection.rollback()
                for name in created_tables:
                    _execute_update(connection, f"DROP TABLE {name}")
                connection.commit()

    def _stage(self, relation: Relation, created_tables: list[str]) -> str:
        """Load a new staging table and return its name.

        Each task commits independently, so if an executor is lost right after its commit, the retried task writes
        duplicate rows. A row count check detects this, and the load is retried in a new staging table.
        """
        expected = relation.rows.count()
        definitions = ", ".join(
            self._column_definitions(Relation(relation.name, relation.rows))
        )
        with self._connect() as connection:
            for _ in range(MAX_STAGING_ATTEMPTS):
                staging_table = f"staging_{uuid.uuid4().hex}"
                _execute_update(
                    connection, f"CREATE TABLE {staging_table} ({definitions})"
                )
                connection.commit()
                created_tables.append(staging_table)
                relation.rows.write.jdbc(
                    self.url, staging_table, "append", self.write_options
                )
                if _count(connection, staging_table) == expected:
                    return staging_table
        raise RuntimeError(
            f"{relation.name} didn't arrive with its {expected} rows in {MAX_STAGING_ATTEMPTS} attempts"
        )

    def _swap(
        self, connection, load_order: Sequence[Relation], staging_tables: Sequence[str]
    ) -> dict[str, int]:
        for relation in load_order:
            if not _table_exists(connection, relation.name):
                definitions = [
                    *self._column_definitions(relation),
                    *self._key_definitions(relation),
                ]
                _execute_update(
                    connection,
                    f"CREATE TABLE {relation.name} ({', '.join(definitions)})",
                )
        for relation in reversed(load_order):
            _execute_update(connection, f"DELETE FROM {relation.name}")
        row_counts = {
            relation.name: _execute_update(
                connection, self._copy(relation, staging_table)
            )
            for relation, staging_table in zip(load_order, staging_tables)
        }
        connection.commit()
        return row_counts

    def _copy(self, relation: Relation, staging_table: str) -> str:
        columns = self._quoted(*relation.rows.columns)
        return f"INSERT INTO {relation.name} ({columns}) SELECT {columns} FROM {staging_table}"

    def _column_definitions(self, relation: Relation) -> list[str]:
        definitions = []
        for column in relation.rows.schema:
            sql_type = (
                KEY_TEXT_TYPE
                if column.name in relation.text_keys
                else self._sql_type(column.dataType)
            )
            null_constraint = " NOT NULL" if column.name in relation.primary_key else ""
            definitions.append(
                f"{self._quoted(column.name)} {sql_type}{null_constraint}"
            )
        return definitions

    def _sql_type(self, data_type: DataType) -> str:
        """Map a Spark data type to a SQL column type using Spark's JDBC dialect for this database."""
        spark_sql = self.spark._jvm.org.apache.spark.sql
        jvm_type = spark_sql.types.DataType.fromJson(data_type.json())
        jdbc_type = spark_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            jvm_type, self._dialect
        )
        return jdbc_type.databaseTypeDefinition()

    def _key_definitions(self, relation: Relation) -> list[str]:
        pk_constraint = (
            [f"PRIMARY KEY ({self._quoted(*relation.primary_key)})"]
            if relation.primary_key
            else []
        )
        return pk_constraint + [
            f"FOREIGN KEY ({self._quoted(name)}) REFERENCES {parent_table} ({self._quoted(name)})"
            for name, parent_table in relation.foreign_keys.items()
        ]

    @property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quoted(self, *names: str) -> str:
        return ", ".join(map(self._dialect.quoteIdentifier, names))

    @contextmanager
    def _connect(self) -> Iterator:
        """Open a connection with auto-commit off, using Spark's connection factory so that ``--jars`` applies."""
        jvm = self.spark._jvm
        jdbc_params = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "unused"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jdbc_params
        )
        connection = self._dialect.createConnectionFactory(options).apply(-1)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _execute_update(connection, sql: str) -> int:
    statement = connection.createStatement()
    try:
        return statement.executeLargeUpdate(sql)
    finally:
        statement.close()


def _count(connection, table: str) -> int:
    statement = connection.createStatement()
    try:
        result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
        result_set.next()
        return result_set.getLong(1)
    finally:
        statement.close()


def _table_exists(connection, table: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    result_set = metadata.getTables(
        connection.getCatalog(), connection.getSchema(), stored_name, None
    )
    try:
        return result_set.next()
    finally:
        result_set.close()
