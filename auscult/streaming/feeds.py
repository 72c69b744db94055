"""Streaming file sources backed by landing folders."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from auscult.operators.execution import partition_count
from auscult.session import STATE_DEFAULTS, defaults
from auscult.sources.storage import is_write_complete
from auscult.sources.tables import read_table

# By default Spark skips files over a week older than the newest, but a late file may keep its original mtime.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileFeed:
    """A landing folder and the settings for streaming from it.

    With a trigger ``interval`` such as '1 minute' the query keeps polling; otherwise it clears the backlog and stops.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(
        self, spark: SparkSession, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Return a streaming DataFrame over the files in the landing folder."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": MAX_FILE_AGE,
        }
        return (
            spark.readStream.format(file_format)
            .schema(schema)
            .options(**options)
            .load(self.folder)
        )

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_dir: str,
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its id. The last batch may be replayed after a restart."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        with defaults(df.sparkSession, STATE_DEFAULTS):
            return writer.start(checkpointLocation=f"{output_dir}/checkpoint")


def create_replay_feed(
    spark: SparkSession,
    table_name: str,
    data_dir: str,
    output_dir: str,
    n_batches: int = 3,
) -> FileFeed:
    """Create a feed that replays a stored table in several micro-batches, e.g. for a backfill.

    A table with at least ``n_batches`` files is streamed in place; otherwise it is first copied into smaller files.
    """
    df = read_table(spark, data_dir, table_name)
    folder = f"{data_dir}/{table_name}.parquet"
    if len(df.inputFiles()) < n_batches:
        folder = f"{output_dir}/landing"
        if not is_write_complete(spark, folder):
            rows_per_file = math.ceil(
                df.count() / n_batches / max(partition_count(df), 1)
            )
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                folder, mode="overwrite"
            )
    n_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return FileFeed(folder, max(round(n_files / n_batches), 1))
