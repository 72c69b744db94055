"""Spark execution helpers for parallelism, code generation, caching and concurrent jobs."""

import gc
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from auscult.functions.columns import evaluate_once


def partition_count(frame: DataFrame) -> int:
    """Return the number of partitions in a scan, or in a cached or checkpointed DataFrame."""
    return frame.rdd.getNumPartitions()


def core_count(frame: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's session."""
    return frame.sparkSession.sparkContext.defaultParallelism


def split_codegen_stage(frame: DataFrame) -> DataFrame:
    """Split the generated code into separate methods at this point, leaving the rows unchanged.

    Spark fuses a chain of projections into one method, which the JVM will not JIT-compile if it exceeds 8,000 bytes.
    A generator expression starts a new method, regardless of the configuration of the session that runs the plan.
    """
    return frame.withColumn("_apart", evaluate_once(F.lit(0))).drop("_apart")


def freeze_imports() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker. Call this inside a task.

    A worker runs GC after every task, and traversing numpy, pandas and Arrow objects takes longer than a short task.
    """
    if not gc.get_freeze_count():
        gc.freeze()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost partitions are recomputed from its lineage."""
    frame.cache()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently[Result](
    spark: SparkSession, actions: Iterable[Callable[[], Result]], parallelism: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
