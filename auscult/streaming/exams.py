"""Streaming ingestion and deduplication of exam records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auscult.catalog import job
from auscult.clinical import EXAM_COLUMNS
from auscult.functions.columns import alias_columns
from auscult.operators.cleaning import nan_as_null
from auscult.operators.execution import cached
from auscult.operators.summaries import collect_summary
from auscult.sources.exam_files import (
    DELIVERY_SCHEMA,
    IngestionResult,
    explode_delivery_lines,
    ingest_files,
    ingest_lines,
)
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import EXAM_SCHEMA
from auscult.streaming.feeds import FileFeed, create_replay_feed
from auscult.streaming.tables import MergedTable, append_batch, read_committed_batches

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@job
def start_file_ingestion(
    spark: SparkSession, feed: FileFeed, output_dir: str
) -> StreamingQuery:
    """Ingest each new CSV or Parquet file exactly once into ``raw_exams``, quarantining bad input in ``set_aside``.

    The stream is used only for file discovery, and large files are split across tasks. Spark treats a name starting
    with ``_`` or ``.`` as an upload in progress, and picks up the file once it has been renamed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [
            row.path for row in collect_summary(batch_df, feed.files_per_batch)
        ]:
            _append_ingested_batch(
                ingest_files(batch_df.sparkSession, paths), output_dir, batch_id
            )

    return feed.start(
        feed.read(spark, _LISTING_SCHEMA, "binaryFile").select("path"),
        process_batch,
        output_dir,
    )


@job
def start_delivery_ingestion(
    spark: SparkSession, feed: FileFeed, output_dir: str
) -> StreamingQuery:
    """Like :func:`start_file_ingestion`, for CSV files that arrive bundled as rows of Parquet files."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_ingested_batch(
            ingest_lines(explode_delivery_lines(batch_df)), output_dir, batch_id
        )

    return feed.start(feed.read(spark, DELIVERY_SCHEMA), process_batch, output_dir)


@job
def stream_ingest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored files through :func:`start_delivery_ingestion` and return per-file statistics."""
    folder = resolve_output_folder(spark, output_dir, "file-stream")
    start_delivery_ingestion(
        spark, create_replay_feed(spark, "exam_files", data_dir, folder), folder
    ).awaitTermination()
    agg_exprs = {
        "n_rows": F.count("*"),
        "n_with_pressure": F.count("ap_hi"),
        "mean_ap_hi": F.avg("ap_hi"),
    }
    return (
        read_committed_batches(spark, f"{folder}/raw_exams")
        .groupBy("file_id")
        .agg(*alias_columns(agg_exprs))
    )


@job
def start_exam_deduplication(
    spark: SparkSession, feed: FileFeed, output_dir: str
) -> StreamingQuery:
    """Deduplicate incoming exams, tracking the minimum id and running occurrence count of each distinct record."""
    exams_df = nan_as_null(feed.read(spark, EXAM_SCHEMA), EXAM_COLUMNS).selectExpr(
        "id", *EXAM_COLUMNS, "1L AS n_copies"
    )
    return feed.start(
        exams_df, _distinct_exams_table(output_dir).merge_batch, output_dir
    )


def read_distinct_exams(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the distinct exam records processed so far."""
    return (
        _distinct_exams_table(output_dir)
        .read(spark)
        .select("id", "n_copies", *EXAM_COLUMNS)
    )


@job
def stream_dedup_exams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored exams through :func:`start_exam_deduplication` and return the distinct records."""
    folder = resolve_output_folder(spark, output_dir, "exam-stream")
    start_exam_deduplication(
        spark, create_replay_feed(spark, "exams", data_dir, folder), folder
    ).awaitTermination()
    return read_distinct_exams(spark, folder)


def _append_ingested_batch(
    result: IngestionResult, output_dir: str, batch_id: int
) -> None:
    with cached(result.parsed):
        append_batch(result.rows, f"{output_dir}/raw_exams", batch_id)
        append_batch(result.set_aside, f"{output_dir}/set_aside", batch_id)


def _distinct_exams_table(output_dir: str) -> MergedTable:
    return MergedTable(
        f"{output_dir}/distinct_exams", EXAM_COLUMNS, {"id": F.min, "n_copies": F.sum}
    )
