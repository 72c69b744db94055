"""List and read all files in a folder, regardless of name or size.

Spark's built-in readers silently skip names starting with ``_`` or ``.``, even when given the full path. Tasks
therefore list and read files directly through Arrow's filesystem API, splitting large files into byte ranges.
"""

import io
import math
import posixpath
import urllib.parse
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auscult.operators.execution import core_count
from auscult.operators.summaries import create_local_dataframe
from auscult.sources.storage import qualify_path

RANGE_BYTES = 8 << 20
TASK_BYTES = 128 << 20

# Map Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3"}


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow filesystem and the path within it."""
    scheme, _, rest = path.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{urllib.parse.quote(rest, '/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, location = resolve_filesystem(path)
    return file_system.open_input_file(location)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List files recursively with ``path``, ``file_name`` (relative to its root) and ``size`` (null if missing)."""

    def list_root(row: dict) -> Iterator[pa.Table]:
        file_system, location = resolve_filesystem(row["root"])
        root_info = file_system.get_file_info(location)
        if root_info.type != pyarrow.fs.FileType.Directory:
            yield pa.table(
                {
                    "path": [row["root"]],
                    "file_name": [root_info.base_name],
                    "size": [root_info.size],
                }
            )
            return
        entries = file_system.get_file_info(
            pyarrow.fs.FileSelector(location, recursive=True)
        )
        for files in batched((entry for entry in entries if entry.is_file), 10_000):
            names = [posixpath.relpath(file.path, location) for file in files]
            file_paths = [f"{row['root']}/{name}" for name in names]
            yield pa.table(
                {
                    "path": file_paths,
                    "file_name": names,
                    "size": [file.size for file in files],
                }
            )

    roots_df = create_local_dataframe(
        spark, [(qualify_path(spark, path),) for path in paths], "root string"
    )
    files_df = expand_rows(
        roots_df, list_root, "path string, file_name string, size long"
    ).drop("root")
    return files_df.repartition(core_count(files_df), "path")


def expand_rows(
    df: DataFrame, expand_fn: Callable[[dict], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Flat-map each row with ``expand_fn``, appending the columns of the resulting tables to the input columns."""
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                for table in expand_fn(row):
                    columns = [
                        *batch.take(pa.repeat(index, len(table))).columns,
                        *table.cast(arrow_schema).columns,
                    ]
                    yield from pa.table(
                        columns, batch.schema.names + arrow_schema.names
                    ).to_batches()

    return df.mapInArrow(expand_batches, StructType([*df.schema, *added_schema]))


def repartition_file_splits(splits_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Repartition file splits by ``path`` and ``start``, scaling the partition count with total file size."""
    n_partitions = math.ceil((files_df.agg(F.sum("size")).first()[0] or 0) / TASK_BYTES)
    return splits_df.repartition(
        max(n_partitions, core_count(files_df)), "path", "start"
    )


def read_header_line(path: str) -> tuple[str | None, int | None]:
    """Return a text file's first non-empty line and the byte offset of the second, each None if missing."""
    with io.BufferedReader(open_file(path)) as file:
        if file.read(3) != "\N{BYTE ORDER MARK}".encode():
            file.seek(0)
        non_empty_lines = (
            (line, file.tell() - len(line))
            for line in file
            if line not in (b"\n", b"\r\n")
        )
        (header, _), (_, data_start) = (
            next(non_empty_lines, (None, None)) for _ in range(2)
        )
        return header and _decode_lines(header)[0], data_start


def read_lines(files_df: DataFrame) -> DataFrame:
    """Expand a materialised file listing into one row per non-empty ``line``, starting at offset ``data_start``."""
    range_bytes = RANGE_BYTES

    def read_split(split: dict) -> Iterator[pa.Table]:
        """Read the lines that start within this split's byte range, even if they end past it."""
        with io.BufferedReader(open_file(split["path"])) as file:
            file.seek(split["start"] - 1)
            file.readline()
            text = file.read(max(split["start"] + range_bytes - file.tell(), 0))
            yield pa.table(
                {
                    "lines": [
                        _decode_lines(
                            text
                            if text[-1:] in (b"", b"\n")
                            else text + file.readline()
                        )
                    ]
                }
            )

    splits_df = files_df.withColumn(
        "start",
        F.explode(F.sequence("data_start", F.col("size") - 1, F.lit(range_bytes))),
    )
    chunks_df = expand_rows(
        repartition_file_splits(splits_df, files_df), read_split, "lines array<string>"
    )
    return chunks_df.select(*files_df.columns, F.explode("lines").alias("line"))


def _decode_lines(text: bytes) -> list[str]:
    return [
        line
        for line in text.decode(errors="replace").replace("\r\n", "\n").split("\n")
        if line
    ]
