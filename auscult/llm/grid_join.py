"""Exact near-duplicate detection for embeddings using an epsilon grid order join (Böhm et al., 2001).

For unit vectors, cosine similarity >= t is equivalent to distance <= epsilon = sqrt(2 - 2t), and projection never
increases distance. Vectors are sorted by their cell in an epsilon-wide grid over the leading principal components,
then split into blocks. Intervals of the sorted sequence are joined recursively: pairs whose bounding boxes are more
than epsilon apart are pruned, and the rest are split. Down to the block level, the recursion is a chain of Spark
joins on bounding boxes; below that, it continues within the task that holds the two blocks.

Pruning depends on the data: it works well when a few dimensions dominate the variance, and poorly when none do.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.errors import InvalidInputError
from auscult.llm.batches import (
    BATCH_SIZE,
    split_batches_by_size,
    map_batches,
    find_runs,
    with_computed_columns,
)
from auscult.llm.components import (
    TILE_SUMMARY_SCHEMA,
    node_aggregates,
    summarise_tile,
    with_components,
)
from auscult.llm.tables import scratch_tables, stored
from auscult.llm.vectors import (
    to_list_array,
    to_padded_matrix,
    normalise_rows,
    is_valid_vector,
    meets_cosine_threshold,
    get_embedding_shape,
)

GRID_DIMENSIONS = 16
BLOCK_ROWS = 1_024
LEAF_ROWS = 128
INTERVAL_PARTS = 32

# Added to epsilon so that rounding errors in the projection cannot prune a matching pair.
DISTANCE_TOLERANCE = 1e-7


class Grid(NamedTuple):
    """Grid parameters: the leading principal axes (one per column) and the cosine similarity threshold."""

    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        """The maximum distance between two linked unit vectors."""
        return math.sqrt(2 - 2 * self.threshold) + DISTANCE_TOLERANCE

    def points(self, vectors: pa.ListArray) -> np.ndarray:
        """Normalise the vectors and project them onto the principal axes."""
        return normalise_rows(to_padded_matrix(vectors, len(self.axes))) @ self.axes


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, within: str | None = None
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, computed in double precision, is at least ``threshold``.

    If ``within`` is set, only rows with the same non-null value in that column are compared.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows directly linked), ``component_id``
    (the minimum id in the connected component) and ``kept`` (whether the row has that id). Rows with a null id, or
    with a vector that is null, zero or contains null or non-finite values, have no links and are kept. Shorter vectors
    are zero-padded. Rows with duplicate ids are counted separately. Other columns are ignored, and empty input
    returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise InvalidInputError("A cosine threshold lies between -1 and 1")
    group_key = F.lit("") if within is None else F.col(within).cast("string")
    df = embeddings.select(
        F.col("vec_id").cast("long"), group_key.alias("group"), "embedding"
    )
    is_comparable = (
        F.col("vec_id").isNotNull()
        & F.col("group").isNotNull()
        & is_valid_vector("embedding")
    )
    hash_parts = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "group", "embedding")), 16, "0")
        for seed in range(2)
    ]
    with scratch_tables(embeddings.sparkSession) as store:
        df = df.withColumn(
            "fingerprint", F.when(is_comparable, F.unhex(F.concat(*hash_parts)))
        )
        vectors = df.where(is_comparable)
        grid = Grid(_compute_principal_axes(vectors), threshold)
        blocks = store(_build_sorted_blocks(_build_grid_nodes(vectors, grid), grid))
        summaries = store(
            map_batches(
                _tiles(blocks, grid),
                partial(_compare_tiles, grid=grid),
                TILE_SUMMARY_SCHEMA,
            )
        )
        components = with_components(
            df.select("vec_id", "fingerprint"), "vec_id", summaries, store
        )
        is_representative = F.col("vec_id").eqNullSafe(F.col("component_id"))
        return stored(
            components.select(
                "vec_id", "n_links", "component_id", is_representative.alias("kept")
            )
        )


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the leading principal axes. Each task emits one partial moment matrix, which Spark sums element-wise."""
    augmented_dim = get_embedding_shape(vectors)[1] + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((augmented_dim, augmented_dim))
        for batch in split_batches_by_size(batches, "embedding", BATCH_SIZE):
            augmented = normalise_rows(
                to_padded_matrix(batch["embedding"], augmented_dim)
            )
            augmented[:, -1] = 1
            sums += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = map_batches(
        vectors.select("embedding"), compute_moments, "cell long, part double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    sums = np.bincount(
        totals["cell"].to_numpy(), totals["total"].to_numpy(), augmented_dim**2
    ).reshape(augmented_dim, augmented_dim)
    scatter_matrix = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    return (
        np.linalg.eigh(scatter_matrix).eigenvectors[:, ::-1][:, :GRID_DIMENSIONS].copy()
    )


def _build_grid_nodes(vectors: DataFrame, grid: Grid) -> DataFrame:
    """Deduplicate each group's vectors into weighted nodes with a grid ``cell``, pre-aggregating before the shuffle."""

    def compute_cells(embeddings: pa.ListArray) -> list[pa.Array]:
        return [
            to_list_array(
                np.floor(grid.points(embeddings) / grid.epsilon).astype(np.int32)
            )
        ]

    vectors_with_cells = with_computed_columns(
        vectors, "embedding", lambda: compute_cells, "cell array<int>"
    )
    passthrough_aggs = [
        F.any_value(name).alias(name) for name in ("group", "embedding", "cell")
    ]
    return (
        vectors_with_cells.groupBy("fingerprint")
        .agg(*node_aggregates("vec_id"), *passthrough_aggs)
        .drop("fingerprint")
    )


def _build_sorted_blocks(nodes: DataFrame, grid: Grid) -> DataFrame:
    """Sort nodes into single-group blocks, each with a bounding box and a ``(range, number)`` sort position."""

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_numbers = count()
        for batch in batches:
            for start, end in find_runs(
                batch["group"].dictionary_encode().indices.to_numpy()
            ):
                for block_start in range(start, end, BLOCK_ROWS):
                    members = batch[block_start : min(block_start + BLOCK_ROWS, end)]
                    points = grid.points(members["embedding"])
                    yield pa.record_batch(
                        {
                            "range": [TaskContext.get().partitionId()],
                            "number": [next(block_numbers)],
                            "group": members["group"][:1],
                            "low": [points.min(axis=0)],
                            "high": [points.max(axis=0)],
                            "members": pa.ListArray.from_arrays(
                                [0, len(members)], members.to_struct_array()
                            ),
                        }
                    )

    sort_keys = ("group", "cell", "node")
    sorted_nodes = (
        nodes.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("cell")
    )
    bbox_schema = "low array<double>, high array<double>"
    members_schema = f"members array<{sorted_nodes.schema.simpleString()}>"
    return map_batches(
        sorted_nodes,
        split_into_blocks,
        f"range long, number long, group string, {bbox_schema}, {members_schema}",
    )


def _tiles(blocks: DataFrame, grid: Grid) -> DataFrame:
    """Return the ``(left, right)`` members of each candidate block pair; ``right`` is null for diagonal tiles."""
    n_ranges, max_blocks_per_range = (
        (max_index or 0) + 1
        for max_index in blocks.agg(F.max("range"), F.max("number")).first()
    )
    blocks = blocks.withColumn(
        "position", F.col("range") * max_blocks_per_range + F.col("number")
    )
    dimensions = range(grid.axes.shape[1])

    def sum_squared_gaps(low_col: str, high_col: str) -> Column:
        """Sum the squared gaps over the axes where one box's lower bound exceeds the other's upper bound."""
        gaps = F.zip_with(
            low_col, high_col, lambda low, high: F.greatest(low - high, F.lit(0.0))
        )
        return F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)

    def build_intervals(span: int) -> DataFrame:
        """Group blocks into intervals of ``span`` positions and compute their bounding boxes."""
        if span == 1:
            return blocks.select(
                "group", F.col("position").alias("part"), "low", "high"
            )
        return blocks.groupBy(
            "group", F.floor(F.col("position") / span).alias("part")
        ).agg(
            F.array(*(F.min(F.col("low")[axis]) for axis in dimensions)).alias("low"),
            F.array(*(F.max(F.col("high")[axis]) for axis in dimensions)).alias("high"),
        )

    def expand_pairs(pairs: DataFrame, side: str, subintervals: DataFrame) -> DataFrame:
        """Replace the interval on the given side of each pair with its subintervals."""
        subintervals = subintervals.toDF("group", "part", f"{side}_low", f"{side}_high")
        subintervals = subintervals.withColumn(
            side, F.floor(F.col("part") / INTERVAL_PARTS)
        )
        return (
            pairs.join(subintervals, ["group", side])
            .drop(side)
            .withColumnRenamed("part", side)
        )

    def prune_pairs(pairs: DataFrame) -> DataFrame:
        squared_distance = sum_squared_gaps(
            "first_low", "second_high"
        ) + sum_squared_gaps("second_low", "first_high")
        return (
            pairs.where("first <= second")
            .where(squared_distance <= grid.epsilon**2)
            .select("group", "first", "second")
        )

    span = 1
    while span * INTERVAL_PARTS < n_ranges * max_blocks_per_range:
        span *= INTERVAL_PARTS
    top_intervals = build_intervals(span)  # At most INTERVAL_PARTS intervals per group
    first_df, second_df = (
        top_intervals.toDF("group", side, f"{side}_low", f"{side}_high")
        for side in ("first", "second")
    )
    pairs = prune_pairs(first_df.join(second_df, "group"))
    while span := span // INTERVAL_PARTS:
        subintervals = build_intervals(span)
        pairs = prune_pairs(
            expand_pairs(
                expand_pairs(pairs, "first", subintervals), "second", subintervals
            )
        )

    members = blocks.select("position", "members")
    off_diagonal_tiles = pairs.where("first < second").join(
        members.toDF("first", "left"), "first"
    )
    off_diagonal_tiles = off_diagonal_tiles.join(
        members.toDF("second", "right"), "second"
    ).select("left", "right")
    return off_diagonal_tiles.unionByName(
        members.select(F.col("members").alias("left")), allowMissingColumns=True
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], grid: Grid
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            other_block = right if right.is_valid else left
            adjacency = _find_links(
                left.values.field("embedding"),
                other_block.values.field("embedding"),
                grid,
            )
            yield summarise_tile(left.values, right.values, adjacency)


def _find_links(left: pa.ListArray, right: pa.ListArray, grid: Grid) -> np.ndarray:
    """Return the boolean adjacency matrix between the vectors of two blocks.

    Recursively bisect the longer interval until the pair can be pruned or is small enough to compare directly.
    """
    left_vectors = to_padded_matrix(left, len(grid.axes))
    right_vectors = to_padded_matrix(right, len(grid.axes))
    left_points = grid.points(left)
    right_points = grid.points(right)
    adjacency = np.zeros((len(left), len(right)), bool)

    def join_intervals(left_idx: np.ndarray, right_idx: np.ndarray) -> None:
        left_subset = left_points[left_idx]
        right_subset = right_points[right_idx]
        gaps = np.maximum(
            left_subset.min(axis=0) - right_subset.max(axis=0),
            right_subset.min(axis=0) - left_subset.max(axis=0),
        )
        if np.linalg.norm(np.maximum(gaps, 0)) > grid.epsilon:
            return
        if max(len(left_idx), len(right_idx)) <= LEAF_ROWS:
            adjacency[np.ix_(left_idx, right_idx)] = meets_cosine_threshold(
                left_vectors[left_idx], right_vectors[right_idx], grid.threshold
            )
        elif len(left_idx) >= len(right_idx):
            for half in np.array_split(left_idx, 2):
                join_intervals(half, right_idx)
        else:
            for half in np.array_split(right_idx, 2):
                join_intervals(left_idx, half)

    join_intervals(np.arange(len(left)), np.arange(len(right)))
    return adjacency
