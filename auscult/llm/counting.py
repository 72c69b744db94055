"""Build hash-partitioned n-gram count tables and join them with document n-grams.

One Spark row per n-gram would be ten times the size of the text, so each dataset packs its records into columnar
binary values:

* chunks ``(chunk, rows)``: a few megabytes of documents each;
* exploded n-grams ``(chunk, partition, keys, counts)``: the distinct n-grams per chunk and partition;
* the count table ``(partition, keys, counts)``: n-gram counts summed over all chunks.

N-grams are pre-aggregated per chunk before the shuffle, so frequent words, lines and duplicates cause no skew.
The partition count scales with the corpus, so no task holds more than a few million n-grams.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.llm.batches import (
    split_batches_by_size,
    map_batches,
    release_memory,
    find_runs,
)

CHUNK_BYTES = 4 << 20
NGRAMS_PER_PARTITION = 2_000_000
BYTES_PER_WORD = 5

# Extra key bits beyond those needed to enumerate all n-grams, giving a collision rate of about one in a million.
SPARE_KEY_BITS = 20
MIN_KEY_BITS = 48

type CountOf = Callable[[np.ndarray], np.ndarray]


class PartitionLayout(NamedTuple):
    """Maps hashes to keys and partitions: a key is a hash prefix, and a partition is a range of keys."""

    key_bits: int
    n_partitions: int

    @classmethod
    def fitting(cls, chunks: DataFrame, ngrams_per_word: int = 1) -> Self:
        """Return a layout sized for the estimated number of n-grams in the chunks."""
        estimated_ngrams = (
            (chunks.agg(F.sum("n_bytes")).first()[0] or 0)
            // BYTES_PER_WORD
            * ngrams_per_word
        )
        key_bits = min(
            max(estimated_ngrams.bit_length() + SPARE_KEY_BITS, MIN_KEY_BITS), 64
        )
        return cls(key_bits, estimated_ngrams // NGRAMS_PER_PARTITION + 1)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the key for each hash."""
        return hashes >> (64 - self.key_bits)

    def partitions(self, keys: np.ndarray) -> np.ndarray:
        """Return the partition id for each key."""
        return ((keys >> (self.key_bits - 32)) * self.n_partitions >> 32).astype(
            np.int64
        )


def chunk_documents(documents: DataFrame) -> DataFrame:
    """Serialise ``doc_id`` and ``text`` into compressed chunks.

    Materialise the result so that all downstream consumers see the same chunks.
    """

    def serialise_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
        for chunk_id, batch in enumerate(
            split_batches_by_size(batches, "text", CHUNK_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write(batch)
            n_bytes = pc.sum(pc.binary_length(batch["text"]), min_count=0).as_py()
            yield pa.record_batch(
                {
                    "chunk": [chunk_id],
                    "n_bytes": [n_bytes],
                    "rows": [sink.getvalue().to_pybytes()],
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(texts, serialise_chunks, "chunk long, n_bytes long, rows binary")


def explode_ngrams(
    chunks: DataFrame,
    layout: PartitionLayout,
    ngram_hash_fn: Callable[[pa.Array], np.ndarray],
) -> DataFrame:
    """Count n-grams per chunk and partition. ``ngram_hash_fn`` maps texts to one hash per occurrence to count."""

    def explode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, rows in zip(batch["chunk"].to_pylist(), batch["rows"]):
                keys, counts = np.unique(
                    layout.keys(ngram_hash_fn(_deserialise_batch(rows)["text"])),
                    return_counts=True,
                )
                partitions = layout.partitions(keys)
                records = [
                    {
                        "chunk": chunk_id,
                        "partition": partitions[start],
                        **_pack_counts(keys[start:end], counts[start:end]),
                    }
                    for start, end in find_runs(partitions)
                ]
                if records:
                    yield pa.RecordBatch.from_pylist(records)

    ngrams = map_batches(
        chunks, explode_chunks, "chunk long, partition long, keys binary, counts binary"
    )
    return ngrams.repartition("partition")


def build_count_table(ngrams: DataFrame, min_count: int = 1) -> DataFrame:
    """Return the total count of each n-gram that occurs at least ``min_count`` times."""

    def sum_counts(group: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            np.concatenate([_unpack_keys(cell) for cell in group["keys"]]),
            return_inverse=True,
        )
        totals = np.bincount(key_indices, _unpack_and_concat(group["counts"])).astype(
            np.uint64
        )
        is_frequent = totals >= min_count
        return pa.Table.from_pylist(
            [
                {
                    "partition": group["partition"][0],
                    **_pack_counts(keys[is_frequent], totals[is_frequent]),
                }
            ]
        )

    return ngrams.groupBy("partition").applyInArrow(
        sum_counts, "partition long, keys binary, counts binary"
    )


def join_counts(ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left join exploded n-grams to a count table, returning ``(chunk, partition, totals)``; unmatched keys get 0."""

    def join_partition(ngram_group: pa.Table, count_group: pa.Table) -> pa.Table:
        table_keys = np.cumsum(_unpack_and_concat(count_group["keys"]))
        totals = _unpack_and_concat(count_group["counts"])

        def lookup_totals(keys: np.ndarray) -> np.ndarray:
            if not len(table_keys):
                return np.zeros_like(keys)
            indices = np.searchsorted(table_keys[:-1], keys)
            return np.where(table_keys[indices] == keys, totals[indices], 0)

        packed_totals = pa.array(
            [
                _pack_integers(lookup_totals(_unpack_keys(cell)))
                for cell in ngram_group["keys"]
            ],
            pa.binary(),
        )
        return ngram_group.select(["chunk", "partition"]).append_column(
            "totals", packed_totals
        )

    cogrouped = ngrams.groupBy("partition").cogroup(count_table.groupBy("partition"))
    return cogrouped.applyInArrow(
        join_partition, "chunk long, partition long, totals binary"
    )


def summarise_per_document(
    chunks: DataFrame,
    joined_counts: DataFrame,
    layout: PartitionLayout,
    summarise_fn: Callable[[pa.RecordBatch, CountOf], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup joined counts with their source chunks and apply ``summarise_fn`` to produce each chunk's result rows.

    ``summarise_fn`` receives the chunk's rows and a function that maps hashes to total counts. That function must be
    called with exactly the hashes that were exploded from the chunk.
    """

    def summarise_chunk(chunk: pa.Table, count_group: pa.Table) -> pa.Table:
        totals = _unpack_and_concat(count_group.sort_by("partition")["totals"]).view(
            np.int64
        )

        def lookup_totals(hashes: np.ndarray) -> np.ndarray:
            return totals[np.unique(layout.keys(hashes), return_inverse=True)[1]]

        summary = summarise_fn(_deserialise_batch(chunk["rows"][0]), lookup_totals)
        release_memory()
        return summary

    return (
        chunks.groupBy("chunk")
        .cogroup(joined_counts.groupBy("chunk"))
        .applyInArrow(summarise_chunk, schema)
    )


def _deserialise_batch(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Compress keys and counts, delta-encoding the ascending keys to reduce their size."""
    return {
        "keys": _pack_integers(np.diff(keys, prepend=np.uint64(0))),
        "counts": _pack_integers(counts),
    }


def _unpack_keys(cell: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpack_integers(cell))


def _pack_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress integers. Grouping bytes by position makes zero high bytes compress well."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack_integers(cell: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(cell.as_py()), np.uint8)
    return byte_planes.reshape(8, len(byte_planes) // 8).T.flatten().view("<u8")


def _unpack_and_concat(cells: Iterable[pa.Scalar]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *map(_unpack_integers, cells)])
