"""Helpers for Hadoop-compatible file systems and for the folder shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from auscult.errors import AuscultError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
RESULTS_SETTING = "spark.auscult.results.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``.

    Only a local session, whose tasks share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(f"{qualify_path(spark, configured_dir)}/")
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise AuscultError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="auscult-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the results root.

    The root is ``spark.auscult.results.dir``. If unset, it defaults to the warehouse directory on a cluster, which
    outlives the checkpoints, and to the shared folder in local mode.
    """
    if output_dir:
        return output_dir
    root = spark.conf.get(RESULTS_SETTING, None)
    if not root and not spark.sparkContext.master.startswith("local"):
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/auscult"
    return f"{root or get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def temporary_checkpoint(spark: SparkSession, rdd: RDD) -> Iterator[None]:
    """Checkpoint a cached RDD and delete the checkpoint on exit."""
    get_shared_folder(spark)
    rdd.checkpoint()
    rdd.count()
    fs, checkpoint_path = _resolve_hadoop_path(spark, rdd.getCheckpointFile())
    try:
        yield
    finally:
        fs.delete(checkpoint_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint_files(spark: SparkSession, path: str) -> dict:
    """Return a table's file count, total size, and a hash of file paths, sizes and mtimes. Reads metadata only."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    digest_expr = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
    stats = files_df.selectExpr(
        "count(*) AS n_files", "sum(length) AS n_bytes", digest_expr
    ).first()
    return {"path": qualify_path(spark, path), **stats.asDict()}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent folders as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
