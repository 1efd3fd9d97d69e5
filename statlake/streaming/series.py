"""Keep each time series at its latest delivered version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statlake.plans.silver.series import parse_observations
from statlake.sources.warehouse import Warehouse
from statlake.streaming.inbox import Inbox

EDITIONS = "series_editions"
CURRENT_SERIES = "current_series"
_VERSION_KEY = ["archivo", "entrega"]


def watch_series(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Replace a series whenever a newer version of its file arrives, ignoring late-arriving older versions.

    A version may span micro-batches. Versions are tracked in a separate table because a version with no parseable
    lines still supersedes the previous one.
    """
    warehouse.create(EDITIONS, "archivo string, entrega bigint")
    warehouse.create(
        CURRENT_SERIES,
        "archivo string, entrega bigint, row_id bigint, fila int, fecha date, valor double",
    )

    def process_batch(batch_df: DataFrame) -> None:
        lines = inbox.rows_of(batch_df, "series_lines")
        seen_versions = warehouse.read(EDITIONS).union(lines.select(*_VERSION_KEY))
        warehouse.replace(
            EDITIONS,
            seen_versions.groupBy("archivo").agg(F.max("entrega").alias("entrega")),
        )
        latest_versions = warehouse.read(EDITIONS)
        retained_observations = warehouse.read(CURRENT_SERIES).join(
            latest_versions, _VERSION_KEY, "left_semi"
        )
        new_observations = parse_observations(
            lines.join(latest_versions, _VERSION_KEY, "left_semi")
        )
        warehouse.replace(
            CURRENT_SERIES,
            retained_observations.unionByName(new_observations).distinct(),
        )

    return inbox.start(
        "series", inbox.read(warehouse.spark, "series_lines"), warehouse, process_batch
    )
