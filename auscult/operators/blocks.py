"""Distributed matrix aggregations for iterative algorithms that scan the same rows many times.

Serialising rows to Python costs more than most of these aggregations, so rows are converted once, through Arrow,
and cached in blocks of thousands of rows. As in Spark ML's estimators, each pass runs on the RDD of these blocks:
there are thousands of passes with nothing to optimise, and planning each as a query would double its fixed overhead.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from operator import add
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from auscult.functions.arrays import to_matrix
from auscult.operators.execution import freeze_imports
from auscult.sources.storage import temporary_checkpoint

BLOCK_ROWS = 50_000

# Partial sums from up to this many tasks are collected directly to the driver. With more tasks, they
# are first tree-reduced on the executors, merging ``FAN_IN`` partitions per group at each level.
MAX_COLLECT_TASKS = 8
FAN_IN = 32

# Also collect directly if all partial sums are known to fit in this many elements, since a shuffle would be slower.
MAX_COLLECT_ELEMENTS = 2_000_000

Arrays = Sequence[np.ndarray]
Finaliser = Callable[[int, np.ndarray], Any]


@dataclass(frozen=True)
class Blocks:
    """A table stored as blocks of NumPy arrays. Block functions receive the arrays as positional arguments."""

    spark: SparkSession
    rdd: RDD[Arrays]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        prepare: Callable[[np.ndarray], Arrays] = lambda matrix: [matrix],
    ) -> "Blocks":
        """Convert numeric columns to blocks. ``prepare`` builds each from an (n_cols, n_rows) matrix, nulls as NaN."""

        def serialise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"arrays": [pickle.dumps(list(prepare(matrix)))]})
                for matrix in _iter_matrices(batches)
            )

        return cls(
            df.sparkSession,
            df.mapInArrow(serialise_blocks, "arrays binary")
            .rdd.flatMap(tuple)
            .map(pickle.loads),
        )

    @property
    def n_tasks(self) -> int:
        """The number of tasks in a pass, one per partition."""
        return self.rdd.getNumPartitions()

    @contextmanager
    def cached(self) -> Iterator["Blocks"]:
        """Cache the blocks on the executors until the context exits. Lost blocks are recomputed from lineage."""
        self.rdd.cache()
        try:
            yield self
        finally:
            self.rdd.unpersist()

    @contextmanager
    def checkpointed(self) -> Iterator["Blocks"]:
        """Like :meth:`cached`, but recover lost blocks from a checkpoint on shared storage instead of lineage."""
        with self.cached(), temporary_checkpoint(self.spark, self.rdd):
            yield self

    def map(self, transform: Callable[..., Arrays]) -> "Blocks":
        """Return new blocks by applying ``transform`` to each block."""
        return Blocks(self.spark, self.rdd.map(lambda arrays: list(transform(*arrays))))

    def sums(self, aggregate_fn: Callable[..., Arrays]) -> list[np.ndarray]:
        """Sum the arrays returned by ``aggregate_fn`` across blocks, by position. Empty input gives an empty list."""
        totals = self.sums_by_key(
            lambda *arrays: dict(enumerate(aggregate_fn(*arrays)))
        )
        return [totals[position] for position in range(len(totals))]

    def sums_by_key(
        self,
        aggregate_fn: Callable[..., Mapping[int, np.ndarray]],
        finalise_fn: Finaliser = lambda _, total: total,
        max_elements: float = math.inf,
    ) -> dict[int, Any]:
        """Sum the arrays returned by ``aggregate_fn`` across blocks, by key.

        ``finalise_fn`` maps a key and its total to the result, and runs wherever the final merge does (driver or
        executor). ``max_elements`` is an upper bound on the total size of the arrays returned for one block.
        """

        def sum_partition(blocks: Iterable[Arrays]) -> Iterable[tuple[int, np.ndarray]]:
            freeze_imports()
            return _sum_by_key(
                item for arrays in blocks for item in aggregate_fn(*arrays).items()
            )

        def merge_and_finalise(
            sums: Iterable[tuple[int, np.ndarray]],
        ) -> list[tuple[int, Any]]:
            return [(key, finalise_fn(key, total)) for key, total in _sum_by_key(sums)]

        sums, n_tasks = self.rdd.mapPartitions(sum_partition), self.n_tasks
        if 1 < n_tasks <= max(MAX_COLLECT_TASKS, MAX_COLLECT_ELEMENTS / max_elements):
            return dict(merge_and_finalise(sums.collect()))
        while n_tasks > 1:
            n_tasks = math.ceil(n_tasks / FAN_IN)
            sums = _sums_in_groups(sums, n_tasks)
        return dict(sums.mapPartitions(merge_and_finalise).collect())


def _iter_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk Arrow batches into matrices of fewer than ``2 * BLOCK_ROWS`` records each."""
    buffer, n_rows = [], 0
    for chunk in (
        batch[start : start + BLOCK_ROWS]
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    ):
        buffer.append(to_matrix(chunk.columns))
        n_rows += chunk.num_rows
        if n_rows >= BLOCK_ROWS:
            yield np.hstack(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield np.hstack(buffer)


def _sum_by_key(
    items: Iterable[tuple[int, np.ndarray]],
) -> Iterable[tuple[int, np.ndarray]]:
    totals = {}
    for key, array in items:
        totals[key] = totals[key] + array if key in totals else np.asarray(array)
    return totals.items()


def _sums_in_groups(sums: RDD, n_groups: int) -> RDD:
    """Reduce to one sum per key and task group. The last group is partitioned by key to finalise keys in parallel."""
    keyed_rdd = sums.mapPartitionsWithIndex(
        lambda index, items: (((key, index % n_groups), arr) for key, arr in items)
    )
    n_partitions, field = (n_groups, 1) if n_groups > 1 else (MAX_COLLECT_TASKS, 0)
    return keyed_rdd.reduceByKey(add, n_partitions, lambda pair: pair[field]).map(
        lambda item: (item[0][0], item[1])
    )
