"""Ingest clinic exam files that vary in delimiter and column order and may contain malformed records.

Spark's CSV reader assumes one delimiter and column order for all files. Here each line is tagged with the
layout from its file's header, so thousands of files with different layouts can be parsed in a single scan.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import EXAM_COLUMNS
from auscult.functions.columns import evaluate_once, finite_or_null, count_true, sum_of
from auscult.functions.parsing import parse_decimal_field, split_fields, unquote
from auscult.operators.summaries import create_local_dataframe
from auscult.sources import folders
from auscult.sources.storage import checkpoint_dataframe

DELIVERY_SCHEMA = "file_id bigint, clinic_id bigint, file_name string, received_at timestamp, body string"

# File bodies are split into chunks of this many lines for parallel parsing.
LINES_PER_CHUNK = 2000

_FILE_METADATA_SCHEMA = (
    "first_line string, data_start long, verdict string, n_row_groups int"
)


class IngestionResult(NamedTuple):
    """One row per valid record, rejected ``line`` or invalid file, distinguished by ``reason`` ('ok' if valid)."""

    parsed: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The valid, typed records with their ``file_id``."""
        return self.parsed.where("reason = 'ok'").select("file_id", *EXAM_COLUMNS)

    @property
    def set_aside(self) -> DataFrame:
        """The rejected files and lines, with the rejection reason."""
        return self.parsed.where("reason != 'ok'").select(
            "file_id", "file_name", "reason", "line"
        )

    def by_file(self) -> DataFrame:
        """Summarise by ``file_name``: status, rejected and valid row counts, and count and sum of non-null values."""
        reason = F.col("reason")
        status = F.when(reason == "too_many_fields", "ok").otherwise(reason)
        return self.parsed.groupBy("file_name", status.alias("status")).agg(
            F.count_if(reason == "too_many_fields").alias("n_rejected"),
            F.count_if(reason == "ok").alias("n_rows"),
            F.sum(count_true(map(F.isnotnull, EXAM_COLUMNS))).alias("n_values"),
            F.sum(sum_of(map(F.zeroifnull, EXAM_COLUMNS))).alias("value_sum"),
        )


def explode_delivery_lines(deliveries_df: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into one row per data ``line``, tagged with the file's layout.

    A file with no usable lines yields one row with a null line and the reason in ``status``. Bodies are scanned
    once and their lines repartitioned in small chunks, so a large file is parsed by many tasks.
    """
    body = F.col("body")
    text = F.when(
        body.startswith("\N{BYTE ORDER MARK}"), F.substr(body, F.lit(2))
    ).otherwise(body)
    lines = F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    files_df = _with_layout(
        deliveries_df.select("file_id", "file_name", lines.alias("lines")),
        header_line=F.get("lines", 0),
        has_data=F.get("lines", 1).isNotNull(),
    )
    starts = F.sequence(F.lit(2), F.size("lines"), F.lit(LINES_PER_CHUNK))
    chunks = F.when(
        F.col("status") == "ok",
        F.transform(starts, lambda start: F.slice("lines", start, LINES_PER_CHUNK)),
    )
    chunks_df = files_df.select(
        "*", F.posexplode_outer(chunks).alias("run_no", "run")
    ).drop("lines")
    return (
        chunks_df.repartition("file_id", "run_no")
        .withColumn("line", F.explode_outer("run"))
        .drop("run_no", "run")
    )


def audit_lines(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its status and, for valid files, its layout and line counts."""
    layout_columns = ("field_separator", "had_id", "n_absent_columns")
    is_valid = F.col("status") == "ok"
    return (
        lines_df.withColumn(
            "overlong", F.size(_fields(F.col("line"))) > F.col("n_columns")
        )
        .groupBy("file_id", "status", *layout_columns)
        .agg(
            F.count_if("overlong").alias("n_rejected"),
            F.count_if(~F.col("overlong")).alias("n_rows"),
        )
        .withColumns(
            {
                name: F.when(is_valid, F.col(name))
                for name in (*layout_columns, "n_rejected", "n_rows")
            }
        )
    )


def ingest_lines(lines_df: DataFrame) -> IngestionResult:
    """Parse lines into typed clinical columns. Missing fields become null; lines with extra fields are rejected."""
    reason = F.when(F.size("fields") > F.col("n_columns"), "too_many_fields").otherwise(
        F.col("status")
    )
    flagged_df = lines_df.withColumn(
        "fields", evaluate_once(_fields(F.col("line")))
    ).withColumn("reason", reason)
    is_valid = F.col("reason") == "ok"
    numbers = F.when(
        is_valid,
        F.transform(
            "positions", lambda position: parse_decimal_field(F.get("fields", position))
        ),
    )
    value_columns = [
        finite_or_null(F.get("numbers", index)).alias(name)
        for index, name in enumerate(EXAM_COLUMNS)
    ]
    rejected_line = F.when(~is_valid, F.col("line")).alias("line")
    return IngestionResult(
        flagged_df.withColumn("numbers", numbers).select(
            "file_id", "file_name", "reason", rejected_line, *value_columns
        )
    )


def ingest_files(
    spark: SparkSession, paths: Sequence[str], expected_files: Sequence[str] = ()
) -> IngestionResult:
    """Ingest CSV and Parquet files from the given file or folder paths, rejecting all other file types.

    ``file_id`` is a hash of the file's path. Missing paths and missing ``expected_files`` are reported as 'absent'.
    """
    files_df = _with_layout(
        folders.expand_rows(
            folders.list_files(spark, paths), _read_file_metadata, _FILE_METADATA_SCHEMA
        ),
        header_line=F.col("first_line"),
        has_data=F.isnotnull("data_start"),
    ).withColumns(
        {"file_id": F.xxhash64("path"), "status": F.coalesce("verdict", "status")}
    )
    files_df = checkpoint_dataframe(files_df.drop("first_line", "verdict"))

    valid_df = files_df.where("status = 'ok'")
    invalid_df = files_df.where("status != 'ok'")
    expected_df = create_local_dataframe(
        spark, zip(set(expected_files)), "file_name string"
    )
    parsed_df = ingest_lines(
        folders.read_lines(valid_df.where("n_row_groups IS NULL"))
    ).parsed
    for df in (
        _read_parquet_records(valid_df.where("n_row_groups IS NOT NULL")),
        invalid_df.selectExpr("file_id", "file_name", "status AS reason"),
        expected_df.join(files_df, "file_name", "anti").withColumn(
            "reason", F.lit("absent")
        ),
    ):
        parsed_df = parsed_df.unionByName(df, allowMissingColumns=True)
    return IngestionResult(parsed_df)


def _with_layout(
    files_df: DataFrame, header_line: Column, has_data: Column
) -> DataFrame:
    """Add metadata derived from each file's header: delimiter, status and clinical column positions (-1 if missing)."""
    expected_columns = F.lit(list(EXAM_COLUMNS))
    status = (
        F.when(~F.lower("file_name").endswith(".csv"), "unsupported")
        .when(~has_data, "empty")
        .when(~F.arrays_overlap("header", expected_columns), "unknown_columns")
        .otherwise("ok")
    )
    return (
        files_df.withColumn(
            "field_separator", F.when(header_line.contains(";"), ";").otherwise(",")
        )
        .withColumn("header", F.transform(_fields(header_line), unquote))
        .withColumns(
            {
                "status": status,
                "n_columns": F.size("header"),
                "positions": F.transform(
                    expected_columns,
                    lambda name: F.array_position("header", name).cast("int") - 1,
                ),
                "n_absent_columns": F.size(F.array_except(expected_columns, "header")),
                "had_id": F.exists("header", lambda name: F.lower(name) == "id"),
            }
        )
        .drop("header")
    )


def _fields(line: Column) -> Column:
    return F.when(F.col("field_separator") == ";", split_fields(line, ";")).otherwise(
        split_fields(line, ",")
    )


def _read_file_metadata(file: dict) -> Iterator[pa.Table]:
    """Read file metadata from the CSV header or Parquet footer."""
    metadata = dict.fromkeys(["first_line", "data_start", "verdict", "n_row_groups"])
    if file["size"] is None:
        metadata["verdict"] = "absent"
    elif file["file_name"].lower().endswith(".csv"):
        metadata["first_line"], metadata["data_start"] = folders.read_header_line(
            file["path"]
        )
    elif file["file_name"].lower().endswith(".parquet"):
        metadata["verdict"], metadata["n_row_groups"] = (
            _inspect_parquet_file(file["path"]) if file["size"] else ("empty", None)
        )
    yield pa.Table.from_pylist([metadata])


def _inspect_parquet_file(path: str) -> tuple[str, int | None]:
    with folders.open_file(path) as source:
        try:
            reader = pq.ParquetFile(source)
        except pa.ArrowInvalid:
            return "damaged", None
    if not reader.metadata.num_rows:
        return "empty", None
    return (
        "unknown_columns"
        if set(EXAM_COLUMNS).isdisjoint(reader.schema_arrow.names)
        else "ok"
    ), reader.num_row_groups


def _read_parquet_records(files_df: DataFrame) -> DataFrame:
    """Read each Parquet row group independently, so the files may have different schemas."""

    def read_row_group(row_group: dict) -> Iterator[pa.Table]:
        with folders.open_file(row_group["path"]) as source:
            reader = pq.ParquetFile(source)
            available_columns = [
                name for name in EXAM_COLUMNS if name in reader.schema_arrow.names
            ]
            for batch in reader.iter_batches(
                row_groups=[row_group["start"]], columns=available_columns
            ):
                null_columns = dict.fromkeys(EXAM_COLUMNS, pa.nulls(len(batch)))
                yield pa.table(
                    null_columns
                    | {name: _cast_to_double(batch[name]) for name in available_columns}
                )

    row_group_index = F.explode(F.sequence(F.lit(0), F.col("n_row_groups") - 1)).alias(
        "start"
    )
    row_groups_df = folders.repartition_file_splits(
        files_df.select("file_id", "file_name", "path", row_group_index), files_df
    )
    records_df = folders.expand_rows(
        row_groups_df,
        read_row_group,
        ", ".join(f"{name} double" for name in EXAM_COLUMNS),
    )
    return records_df.drop("path", "start").withColumns(
        {"reason": F.lit("ok")} | {n: finite_or_null(n) for n in EXAM_COLUMNS}
    )


def _cast_to_double(values: pa.Array) -> pa.Array:
    """Cast numbers, booleans and numeric strings to double. All other values become null."""
    if (
        pa.types.is_floating(values.type)
        or pa.types.is_integer(values.type)
        or pa.types.is_boolean(values.type)
    ):
        return values.cast(pa.float64(), safe=False)
    if pa.types.is_nested(values.type):
        return pa.nulls(len(values))
    strings = pc.ascii_trim(values.cast(pa.string(), safe=False), " ")
    is_number = pc.match_substring_regex(
        strings, r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
    )
    return pc.if_else(is_number, strings, None).cast(pa.float64())
