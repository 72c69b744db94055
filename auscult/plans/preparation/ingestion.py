"""Ingestion of exam files and scoring requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.clinical import FEATURES
from auscult.errors import MissingInputError
from auscult.sources.exam_files import (
    IngestionResult,
    audit_lines,
    explode_delivery_lines,
    ingest_files,
    ingest_lines,
)
from auscult.sources.requests import (
    parse_payloads,
    read_distinct_requests,
    with_defaults,
)
from auscult.sources.sinks import write_parquet
from auscult.sources.storage import checkpoint_dataframe, exists, resolve_output_folder
from auscult.sources.tables import drop_id, read_file, read_table


@job
def audit_exam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file can be loaded, along with its layout and malformed line count."""
    return audit_lines(_read_delivered_lines(spark, data_dir))


@job
def ingest_exam_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV files stored in the ``exam_files`` table into one typed raw table, dropping their id column.

    Writes ``deliveries.parquet``. The ``reason=ok`` partition is the raw table; the other partitions hold the invalid
    files and rejected lines.
    """
    return _write_deliveries(
        ingest_lines(_read_delivered_lines(spark, data_dir)).parsed, output_dir
    ).rows


@job
def ingest_exam_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: Sequence[str] = (),
) -> DataFrame:
    """Ingest the CSV and Parquet files in a folder into one typed raw table, and report the status of each file.

    Writes the same output as :func:`ingest_exam_files`, with files identified by name. Returns each file's status and a
    summary of its stored rows. Files listed in ``expected`` but not found are reported as 'absent'.
    """
    if not exists(spark, data_dir):
        raise MissingInputError(f"No deliveries at {data_dir}")
    return _write_deliveries(
        ingest_files(spark, [data_dir], expected).parsed.drop("file_id"), output_dir
    ).by_file()


@job
def convert_raw_file(
    spark: SparkSession, data_dir: str, file_name: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a CSV or Parquet file with any schema to ``raw.parquet``, dropping its id column."""
    table = drop_id(read_file(spark, f"{data_dir}/{file_name}"))
    return write_parquet(
        table, f"{resolve_output_folder(spark, output_dir, 'ingest')}/raw.parquet"
    )


@job
def normalize_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each scoring request into a numeric feature row, filling missing features with defaults.

    Requests whose payload is not a JSON object are written to ``unreadable_requests.parquet``.
    """
    parsed = parse_payloads(read_distinct_requests(spark, data_dir))
    parsed = checkpoint_dataframe(
        parsed.withColumn("payload", F.when(~F.col("readable"), F.col("payload")))
    )
    malformed = parsed.where("NOT readable").select("request_id", "payload")
    write_parquet(
        malformed,
        f"{resolve_output_folder(spark, output_dir, 'requests')}/unreadable_requests.parquet",
    )
    return with_defaults(parsed.where("readable").select("request_id", *FEATURES))


def _read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_delivery_lines(
        read_table(spark, data_dir, "exam_files", ("file_id", "file_name", "body"))
    )


def _write_deliveries(parsed: DataFrame, output_dir: str | None) -> IngestionResult:
    folder = resolve_output_folder(parsed.sparkSession, output_dir, "ingest")
    return IngestionResult(
        write_parquet(parsed, f"{folder}/deliveries.parquet", partition_by="reason")
    )
