"""Size-limited Arrow batch processing for operators that run Python on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from auscult.operators.execution import freeze_imports

BATCH_SIZE = 1 << 20

# Spark's 64 MB default is too large: each task holds several copies of a batch during JVM-to-Python transfer.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 4_000_000

type BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
type ColumnFunction = Callable[[pa.Array], Sequence[pa.Array]]


def find_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end index of each run of equal values."""
    if len(values):
        yield from pairwise(
            [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so a string or list column holds at most ``max_size`` bytes or elements, plus one row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in find_runs(end_offsets // max_size):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, batch_fn: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows, setting the session's ``TRANSFER_SETTING`` to ``TRANSFER_BYTES`` if unset."""
    if df.sparkSession.conf.get(TRANSFER_SETTING, None) is None:
        df.sparkSession.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batch_fn(batches)
        release_memory()
        freeze_imports()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused Arrow memory to the OS so reused workers do not hold it while idle."""
    pa.default_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame, input_col: str, setup_fn: Callable[[], ColumnFunction], schema: str
) -> DataFrame:
    """Append the columns in ``schema``, computed from ``input_col``, replacing existing columns of the same name.

    ``setup_fn`` is called once per task and returns the function to apply to each batch.
    """
    added_schema = StructType.fromDDL(schema)
    names = [name.lower() for name in df.columns]
    keep_indices = [i for i, name in enumerate(names) if name not in added_schema.names]
    renamed_df = df.toDF(
        *(f"_{i}" for i in range(len(names)))
    )  # mapInArrow does not support dots in column names
    output_schema = StructType(
        [*(renamed_df.schema[i] for i in keep_indices), *added_schema]
    )
    input_alias = f"_{names.index(input_col)}"

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in split_batches_by_size(batches, input_alias, BATCH_SIZE):
            compute = compute or setup_fn()
            yield pa.record_batch(
                [*batch.select(keep_indices).columns, *compute(batch[input_alias])],
                output_schema.names,
            )

    return map_batches(renamed_df, append_columns, output_schema).toDF(
        *(df.columns[i] for i in keep_indices), *added_schema.names
    )
