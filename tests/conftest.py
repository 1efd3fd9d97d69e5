import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from statlake.session import build_session
from statlake.sources.warehouse import Warehouse
from tests.odd_tables import write_tables
from tests.support import Dataset, get_physical_plan

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Executors often run without a locale, so force ASCII to check that accented characters are still preserved.
    "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII -XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("statlake-tests", "local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """The realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01",
            pytrace=False,
        )
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Synthetic tables in which nearly every row is an edge case."""
    return Dataset(write_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Dataset(write_tables(tmp_path_factory.mktemp("empty"), empty=True))


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse whose path requires URL encoding."""
    return Warehouse(spark, str(tmp_path / "warehouse 100%"))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame staged or stored during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans
