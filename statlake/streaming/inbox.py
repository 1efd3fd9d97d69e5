"""The file source and micro-batch runner shared by all streaming jobs.

Spark's checkpoint tracks processed files and replays the last micro-batch after a restart. Each micro-batch is one
idempotent warehouse transaction, so every file takes effect exactly once.
"""

import threading
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from statlake.sources.delimited import number_lines, scan_text
from statlake.sources.scratch import scratch_block
from statlake.sources.tables import LINE_TABLES, SCHEMAS
from statlake.sources.warehouse import Warehouse

TEXT_FORMAT = "text"


@dataclass(frozen=True)
class Inbox:
    """An input directory that is monitored for new files.

    ``file_format`` is ``text`` for original source files, or a format such as ``parquet`` or ``json`` for rows of a
    raw table. Without ``poll_interval`` (e.g. ``"1 minute"``), the query processes the available files and stops.
    """

    folder: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream new files using the table's declared schema, or as raw lines for the text format."""
        reader = spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.file_format == TEXT_FORMAT:
            if table not in LINE_TABLES:
                raise ValueError(
                    f"{table} doesn't come as lines of text; use a format such as json or parquet"
                )
            return scan_text(reader, self.folder)
        return reader.load(
            self.folder, self.file_format, SCHEMAS[table], recursiveFileLookup=True
        )

    def rows_of(self, batch_df: DataFrame, table: str) -> DataFrame:
        """Convert a micro-batch to the raw table's schema. Text lines can only be numbered once the batch is known."""
        return (
            LINE_TABLES[table](number_lines(batch_df))
            if self.file_format == TEXT_FORMAT
            else batch_df
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        warehouse: Warehouse,
        process_batch: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that applies each micro-batch to the warehouse, checkpointing to ``<root>/_streams/<name>``."""

        def process_in_transaction(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_block(warehouse.spark), warehouse.transaction():
                process_batch(batch_df)

        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_in_transaction)
            .outputMode(mode)
            .trigger(**trigger)
            .start(checkpointLocation=f"{warehouse.root}/_streams/{name}")
        )


def on_termination(query: StreamingQuery, callback: Callable[[], None]) -> None:
    """Run ``callback`` in a background thread when the query ends. Callers awaiting the query still get its error."""

    def wait_and_run_callback() -> None:
        with suppress(StreamingQueryException):
            query.awaitTermination()
        callback()

    threading.Thread(target=wait_and_run_callback, daemon=True).start()
