"""Writers for tables and reports. All writers overwrite existing output at the target path."""

import json
import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from auscult.errors import MissingInputError
from auscult.sources.storage import exists, read_text, write_text

logger = logging.getLogger(__name__)


def write_parquet(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that downstream steps do not recompute it."""
    _create_writer(frame, path).parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a folder of UTF-8 CSV files, each with a header."""
    _create_writer(frame, path).csv(
        path, mode="overwrite", header=True, encoding="UTF-8", escape='"'
    )


def write_json(frame: DataFrame, path: str) -> None:
    """Write a folder of JSON Lines files, including null fields."""
    _create_writer(frame, path).json(path, mode="overwrite", ignoreNullFields=False)


def write_report(spark: SparkSession, path: str, report: Mapping) -> None:
    """Write a small nested report as a single JSON document with a ``created_at`` timestamp."""
    logger.info("Writing %s", path)
    document = {"created_at": datetime.now(UTC).isoformat(), **report}
    write_text(
        spark,
        path,
        json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n",
    )


def read_report(spark: SparkSession, path: str) -> dict:
    """Read a report written by :func:`write_report`."""
    if not exists(spark, path):
        raise MissingInputError(f"No report at {path}")
    return json.loads(read_text(spark, path))


def _create_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer, coalescing a local DataFrame so that it produces one file instead of one per core."""
    logger.info("Writing %s", path)
    return (frame.coalesce(1) if frame.isLocal() else frame).write
