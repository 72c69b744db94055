"""Parquet tables with exactly-once streaming writes: each micro-batch is written to its own folder."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.errors import MissingInputError
from auscult.operators.summaries import MAX_SUMMARY_ROWS
from auscult.sources.storage import list_child_names, is_write_complete, size_in_bytes

# A segment is compacted only once the total size of all newer segments reaches this fraction of its size.
COMPACTION_RATIO = 0.5


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to an append-only table idempotently. A replayed batch overwrites its previous output."""
    batch_df.write.parquet(f"{path}/batch_id={batch_id}", mode="overwrite")


def read_committed_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all committed batches of an append-only table."""
    folders = [
        f"{path}/{name}"
        for name in list_child_names(spark, path)
        if is_write_complete(spark, f"{path}/{name}")
    ]
    if not folders:
        raise MissingInputError(f"No batch has been stored in {path} yet")
    return spark.read.parquet(*folders)


class _Segment(NamedTuple):
    """A folder holding the merged rows of a contiguous range of batches."""

    first_batch: int
    last_batch: int
    folder: str


@dataclass(frozen=True)
class MergedTable:
    """A table with one row per key, into which batches are upserted using aggregates such as sum or max.

    The aggregates are commutative and associative, so the table can be stored as a few segments of decreasing size.
    Small batches are compacted only with each other, and each row is rewritten O(log n) times. Folders are named after
    their last and first batch ids; a folder superseded by a later one is never read again and may be expired.
    """

    path: str
    keys: Sequence[str]
    merge: Mapping[str, Callable[[str], Column]]

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, compacting segments as needed. A batch that is already committed is skipped."""
        spark = batch_df.sparkSession
        segments = self._runs(batch_df.sparkSession)
        if segments and segments[-1].last_batch >= batch_id:
            return
        sizes = [size_in_bytes(spark, segment.folder) for segment in segments]
        to_compact = next(
            (
                segments[i:]
                for i, size in enumerate(sizes)
                if sum(sizes[i + 1 :]) >= COMPACTION_RATIO * size
            ),
            [],
        )
        merged_df = batch_df.select(*self.keys, *self.merge)
        if to_compact:
            merged_df = merged_df.unionByName(
                spark.read.parquet(*(segment.folder for segment in to_compact))
            )
        first_batch = to_compact[0].first_batch if to_compact else batch_id
        self._fold(merged_df).write.parquet(
            f"{self.path}/{batch_id:012d}-from-{first_batch:012d}", mode="overwrite"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch. The base segment is not shuffled if the deltas are small."""
        folders = [segment.folder for segment in self._runs(spark)]
        if not folders:
            raise MissingInputError(f"No batch has been stored in {self.path} yet")
        base_df = spark.read.parquet(folders[0])
        if len(folders) == 1:
            return base_df
        delta_df = spark.read.schema(base_df.schema).parquet(*folders[1:])
        if delta_df.count() > MAX_SUMMARY_ROWS:
            return self._fold(base_df.union(delta_df))
        join_key = F.struct(*self.keys)
        delta_keys_df = F.broadcast(delta_df.select(join_key.alias("changed_key")))
        unmatched_df, matched_df = (
            base_df.join(delta_keys_df, join_key == F.col("changed_key"), how)
            for how in ("anti", "semi")
        )
        return unmatched_df.union(self._fold(matched_df.union(delta_df)))

    def _fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[agg_func(name).alias(name) for name, agg_func in self.merge.items()]
        )

    def _runs(self, spark: SparkSession) -> list[_Segment]:
        """List the committed segments that together cover each batch exactly once, oldest first."""
        segments = []
        for name in reversed(list_child_names(spark, self.path)):
            last_batch, first_batch = map(int, name.split("-from-"))
            if (
                not segments or last_batch < segments[0].first_batch
            ) and is_write_complete(spark, f"{self.path}/{name}"):
                segments.insert(
                    0, _Segment(first_batch, last_batch, f"{self.path}/{name}")
                )
        return segments
