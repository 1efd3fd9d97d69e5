"""Materialize intermediate results in the cluster's shared checkpoint directory, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from statlake.session import is_local
from statlake.sources.files import TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return checkpoint_dir or f"file://{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, good until the application or :func:`scratch_block` ends."""
    scratch_root = _get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, scratch_root)
    temp_dir = _block_folder.get() or _application_folders.get(cache_key)
    if temp_dir is None:
        temp_dir = _application_folders.setdefault(
            cache_key, TemporaryFolder(spark, scratch_root)
        )
    return f"{temp_dir.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete the data staged inside the block on exit, so that a long-running stream doesn't fill the disk."""
    temp_dir = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _block_folder.set(temp_dir)
    try:
        yield
    finally:
        _block_folder.reset(token)
        temp_dir.remove()


@contextmanager
def kept_block(spark: SparkSession) -> Iterator[TemporaryFolder]:
    """Stage data in a directory that outlives any enclosing :func:`scratch_block`. The caller must clean it up.

    If the block raises, the directory is deleted immediately.
    """
    temp_dir = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _block_folder.set(temp_dir)
    try:
        yield temp_dir
    except BaseException:
        temp_dir.remove()
        raise
    finally:
        _block_folder.reset(token)


def write_with_metrics(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
    **metric_exprs: Column,
) -> dict[str, Any]:
    """Write Parquet to a new path with the given writer ``options``, and return metrics observed in the same pass."""
    options = options or {}
    if not metric_exprs:
        df.write.options(**options).parquet(path, partitionBy=partition_by)
        return {}
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    observed_df.write.options(**options).parquet(path, partitionBy=partition_by)
    return observation.get


def stage_with_metrics(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also return the aggregate metrics observed during the write."""
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    metrics = write_with_metrics(df, path, **metric_exprs)
    return spark.read.schema(df.schema).parquet(path), metrics


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also return the row count."""
    staged_df, metrics = stage_with_metrics(df, rows=F.count("*"))
    return staged_df, metrics["rows"]


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table.

    This truncates the lineage, enables column pruning downstream, and gives the planner accurate size statistics:
    a staged DataFrame is broadcast in a join if it is small enough and shuffled otherwise.
    """
    return stage_with_metrics(df)[0]


def stage_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Like :func:`stage`, but partition by a low-cardinality column to enable partition pruning."""
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path, partitionBy=partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path)
