"""Spark session helpers and default settings tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Data can be heavily skewed by canton, activity or file. Split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh compiles several hundred generated classes, and streaming reuses the same ones in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
PARSE_TASKS_SETTING = "spark.statlake.parse.tasks"


def build_session(
    app_name: str = "statlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but its own temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition into ``spark.statlake.parse.tasks`` partitions, or return ``df`` unchanged if that is unset.

    The shuffle is worthwhile for non-splittable inputs, such as a gzipped dump or a Parquet file with one row group.
    """
    num_partitions = df.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return df.repartition(int(num_partitions)) if num_partitions else df


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
