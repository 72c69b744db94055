"""Binned and k-nearest-neighbour estimators of mutual information between a feature and the label, in nats."""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.clinical import SEED
from auscult.functions.classification import class_counts
from auscult.functions.columns import positive_part, sum_of
from auscult.operators.execution import core_count
from auscult.operators.histograms import compute_equal_frequency_bins
from auscult.operators.reshaping import unpivot_finite_by_index, with_feature_names
from auscult.operators.summaries import broadcast_if_small
from auscult.sources.storage import checkpoint_dataframe

# Target number of points sorted per task in the neighbour search. Tasks are smaller if cores would otherwise be idle.
POINTS_PER_TASK = 2_000_000

# Maximum number of points per range. Each task holds one range in memory at a time.
POINTS_PER_RANGE = 200_000

_SCAN_FIELDS = (
    "range_no int, label int, value double, noise double, closer bigint, n bigint"
)


def binned_mutual_information(
    df: DataFrame, columns: Sequence[str], label_col: str, max_bins: int = 20
) -> DataFrame:
    """Compute the plug-in estimate per ``feature`` over equal-frequency bins (one per value at low cardinality)."""
    feature_window = Window.partitionBy("feature")
    terms = []
    for count_col in ("pos", "neg"):
        joint_prob = F.col(count_col) / F.sum("n").over(feature_window)
        lift = (
            F.col(count_col)
            / F.col("n")
            / F.try_divide(
                F.sum(count_col).over(feature_window), F.sum("n").over(feature_window)
            )
        )
        terms.append(
            F.when(F.col(count_col) > 0, joint_prob * F.ln(lift)).otherwise(0.0)
        )
    return (
        compute_equal_frequency_bins(
            df,
            unpivot_finite_by_index(df, columns, [label_col]),
            columns,
            max_bins,
            class_counts(label_col),
        )
        .withColumn("information", sum_of(terms))
        .groupBy("feature")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").cast("int").alias("n_bins"),
            F.sum("information").alias("mutual_info"),
        )
    )


def knn_mutual_information(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    key_col: str,
    k: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Compute the Ross (2014) estimate for each ``feature``. Ties are broken by a hash of the row key.

    The estimate is null for a feature with ``k`` or fewer rows in either class.
    """
    noise = F.shiftright(F.xxhash64(F.lit(seed), key_col, "feature"), 16).cast("double")
    points_df = unpivot_finite_by_index(df, columns, [key_col, label_col]).select(
        "feature",
        "value",
        F.col(label_col).cast("int").alias("label"),
        noise.alias("noise"),
    )
    class_stats_df = (
        compute_neighbour_counts(points_df, k)
        .groupBy("feature", "label")
        .agg(
            F.sum("n").alias("size"),
            F.sum(F.col("n") * _digamma(F.col("closer"))).alias("crowding"),
        )
    )
    size, n_rows = F.col("size"), F.sum("size")
    estimate = (
        _digamma(n_rows)
        + _digamma(F.lit(k))
        - F.sum(size * _digamma(size) + F.col("crowding")) / n_rows
    )
    is_defined = (F.count("*") == 2) & (F.min(size) > k)
    estimates_df = class_stats_df.groupBy("feature").agg(
        n_rows.alias("n_rows"),
        F.when(is_defined, positive_part(estimate)).alias("mutual_info"),
    )
    return with_feature_names(estimates_df, columns)


def compute_neighbour_counts(
    points_df: DataFrame, k: int, points_per_range: int = POINTS_PER_RANGE
) -> DataFrame:
    """Count the points ``closer`` to each point than its k-th same-class neighbour; ``n`` is the count's frequency.

    Points are ordered by ``value``, then ``noise``, so the noise acts as infinitesimal jitter and lets
    any number of tied values be split across tasks. Each sorted range resolves its interior points
    locally. Only the ``k`` points at either end of each class can have neighbours in other ranges. These
    few boundary points are resolved by a join with the ranges their neighbourhoods overlap.
    """
    sorted_df, n_ranges = _in_ranges(points_df, points_per_range)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _group_batches_by_range(batches):
            for feature in table["feature"].unique():
                yield from _scan_range(
                    table.filter(pc.equal(table["feature"], feature)), k
                )

    feature_type = dict(points_df.dtypes)["feature"]
    scanned_df = checkpoint_dataframe(
        sorted_df.mapInArrow(scan_partition, f"feature {feature_type}, {_SCAN_FIELDS}")
    )
    interior_df = scanned_df.where("closer IS NOT NULL").select(
        "feature", "label", "closer", "n"
    )
    return interior_df.unionByName(
        _resolve_boundary_points(
            scanned_df.where("closer IS NULL"), sorted_df, k, n_ranges
        )
    )


def _in_ranges(points_df: DataFrame, points_per_range: int) -> tuple[DataFrame, int]:
    """Return the sorted, checkpointed points with an ascending ``range_no``, and its exclusive upper bound."""
    n_tasks = max(math.ceil(points_df.count() / POINTS_PER_TASK), core_count(points_df))
    sorted_df = points_df.repartitionByRange(
        n_tasks, "feature", "value", "noise"
    ).sortWithinPartitions("value", "noise")
    row_in_partition = F.monotonically_increasing_id() % 2**33
    id_columns = {
        "task": F.spark_partition_id(),
        "piece": (row_in_partition / points_per_range).cast("int"),
    }
    checkpointed_df = checkpoint_dataframe(sorted_df.withColumns(id_columns))
    ranges_per_task = (checkpointed_df.agg(F.max("piece")).first()[0] or 0) + 1
    return (
        checkpointed_df.withColumn(
            "range_no", F.col("task") * ranges_per_task + F.col("piece")
        ).drop(*id_columns),
        n_tasks * ranges_per_task,
    )


def _group_batches_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Lazily regroup a partition's batches into one table per range."""
    slices = (
        (range_no, batch.slice(start, size))
        for batch in batches
        for range_no, start, size in zip(
            *np.unique(batch["range_no"], return_index=True, return_counts=True)
        )
    )
    for _, range_slices in groupby(slices, itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in range_slices])


def _scan_range(table: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """Yield neighbour counts for a sorted range's interior points, plus the ``2k`` points at either end of each class.

    Of those ``2k``, the outer ``k`` are unresolved and have ``n`` = 1; the rest are only candidate neighbours.
    Positions are encoded as complex numbers because numpy orders them by real, then imaginary part.
    """
    positions = table["value"].to_numpy() + 1j * table["noise"].to_numpy()
    labels = table["label"].to_numpy()
    for label in np.unique(labels):
        class_indices = np.flatnonzero(labels == label)
        edge_offset = np.minimum(
            np.arange(len(class_indices)), np.arange(len(class_indices))[::-1]
        )
        neighbour_counts, frequencies = np.unique(
            _count_points_within_radius(positions, class_indices, k), return_counts=True
        )
        boundary_points = positions[class_indices[edge_offset < 2 * k]]
        n_rows = len(neighbour_counts) + len(boundary_points)
        yield pa.record_batch(
            {
                "feature": pa.repeat(table["feature"][0], n_rows),
                "range_no": pa.repeat(table["range_no"][0], n_rows),
                "label": np.full(n_rows, label),
                "value": np.r_[np.zeros(len(neighbour_counts)), boundary_points.real],
                "noise": np.r_[np.zeros(len(neighbour_counts)), boundary_points.imag],
                "closer": pa.array(
                    [*neighbour_counts, *[None] * len(boundary_points)], pa.int64()
                ),
                "n": np.r_[frequencies, edge_offset[edge_offset < 2 * k] < k],
            }
        )


def _count_points_within_radius(
    positions: np.ndarray, class_indices: np.ndarray, k: int
) -> np.ndarray:
    """Count the points within the k-NN radius of each class member that has ``k`` members on both sides."""
    class_points = positions[class_indices]
    interior = np.arange(k, len(class_indices) - k)
    centre = class_points[interior]
    radii = [
        np.maximum(
            centre - class_points[interior - n_left],
            class_points[interior + k - n_left] - centre,
        )
        for n_left in range(k + 1)
    ]
    n_left = np.argmin(radii, axis=0)
    first = class_indices[interior - n_left]
    last = class_indices[interior + k - n_left]
    first_is_farthest = centre - positions[first] >= positions[last] - centre
    opposite_bound = centre + (
        centre - positions[np.where(first_is_farthest, first, last)]
    )
    count_from_first = (
        np.maximum(np.searchsorted(positions, opposite_bound, "left"), last + 1)
        - first
        - 1
    )
    count_from_last = last - np.minimum(
        np.searchsorted(positions, opposite_bound, "right"), first
    )
    return np.where(first_is_farthest, count_from_first, count_from_last)


def _resolve_boundary_points(
    boundary_df: DataFrame, points_df: DataFrame, k: int, n_ranges: int
) -> DataFrame:
    """Compute each unresolved point's k-NN radius from the boundary points, then count all points within it."""
    class_window = Window.partitionBy("feature", "label").orderBy("value", "noise")
    value, noise = F.col("value"), F.col("noise")

    def distance_to(offset: int) -> Column:
        sign = math.copysign(1, offset)
        value_distance = F.coalesce(
            sign * (F.lead(value, offset).over(class_window) - value), F.lit(math.inf)
        )
        return F.array(
            value_distance, sign * (F.lead(noise, offset).over(class_window) - noise)
        )

    radii = [
        F.greatest(distance_to(-n_left), distance_to(k - n_left))
        for n_left in range(k + 1)
    ]
    neighbourhoods_df = checkpoint_dataframe(
        boundary_df.select(
            "feature",
            "label",
            "n",
            value.alias("centre"),
            noise.alias("centre_noise"),
            F.least(*radii).alias("radius"),
            F.lag("range_no", k, 0).over(class_window).alias("first_range"),
            F.lead("range_no", k, n_ranges - 1).over(class_window).alias("last_range"),
        )
        .where("n = 1")
        .withColumn("range_no", F.explode(F.sequence("first_range", "last_range")))
    )
    offset = value - F.col("centre")
    noise_offset = noise - F.col("centre_noise")
    radius = F.col("radius")
    noise_distance = F.when(offset == 0, F.abs(noise_offset)).otherwise(
        F.signum(offset) * noise_offset
    )
    return (
        points_df.drop("label")
        .join(
            broadcast_if_small(neighbourhoods_df, neighbourhoods_df.count()),
            ["feature", "range_no"],
        )
        .where(
            (F.abs(offset) < radius[0])
            | ((F.abs(offset) == radius[0]) & (noise_distance < radius[1]))
        )
        .groupBy("feature", "label", "centre", "centre_noise", "n")
        .agg(F.count("*").alias("closer"))
        .select("feature", "label", "closer", "n")
    )


def _digamma(x: Column) -> Column:
    """Approximate digamma for ``x >= 1`` using six recurrence steps followed by the asymptotic series."""
    shifted = x + 6.0
    series = (
        F.ln(shifted)
        - 0.5 / shifted
        - F.pow(shifted, -2) / 12
        + F.pow(shifted, -4) / 120
        - F.pow(shifted, -6) / 252
    )
    return series - sum_of(1 / (x + step) for step in range(6))
