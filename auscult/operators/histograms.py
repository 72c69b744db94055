"""Equal-width histograms, equal-frequency binning and kernel density estimation.

Bins are fitted per feature and per group from a fixed list, so the bin table is small enough to broadcast.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.functions.classification import class_counts
from auscult.functions.columns import (
    alias_columns,
    columns_by_name,
    count_true,
    positive_part,
    safe_divide,
    has_multiple_values,
)
from auscult.operators.quantiles import (
    evenly_spaced_levels,
    compute_exact_quantiles,
    compute_order_statistics,
    value_mask,
)
from auscult.operators.reshaping import unpivot_finite_by_index, with_feature_names
from auscult.operators.summaries import create_local_dataframe, materialise_summary

# Density estimation uses bins 1/40 of a bandwidth wide, and truncates the kernel at 9 bandwidths.
CELLS_PER_BANDWIDTH = 40
KERNEL_CUTOFF_BANDWIDTHS = 9


def compute_histograms(
    values_df: DataFrame, keys: list[str], n_bins: Column
) -> DataFrame:
    """Compute equal-width histograms of ``value`` between each group's min and max, including empty bins.

    ``n_bins`` is an expression over the keys.
    """
    padding = F.when(has_multiple_values("value"), 0.0).otherwise(0.5)
    agg_exprs = {
        "n_values": F.count("*"),
        "low": F.min("value") - padding,
        "high": F.max("value") + padding,
    }
    bounds_df = materialise_summary(
        values_df.groupBy(*keys)
        .agg(*alias_columns(agg_exprs))
        .withColumn("n_bins", n_bins)
    )
    counts_df = (
        values_df.join(F.broadcast(bounds_df), keys)
        .groupBy(*keys, _equal_width_bin(F.col("n_bins")).alias("bin_no"))
        .agg(F.count("*").alias("n_rows"))
    )
    return (
        bounds_df.withColumn(
            "bin_no", F.explode(F.sequence(F.lit(0), F.col("n_bins") - 1))
        )
        .join(counts_df, [*keys, "bin_no"], "left")
        .fillna(0, "n_rows")
        .selectExpr(
            *keys,
            "bin_no",
            "low + bin_no * (high - low) / n_bins AS lower_edge",
            "if(bin_no = n_bins - 1, high, low + (bin_no + 1) * (high - low) / n_bins) AS upper_edge",
            "n_rows",
            "try_divide(n_rows / n_values, (high - low) / n_bins) AS density",
        )
    )


def compute_quantile_bins(
    df: DataFrame, columns: Sequence[str], n_bins: int, label_col: str
) -> DataFrame:
    """Compute each column's class counts in right-closed quantile bins, numbered from 1.

    Bin edges are deduplicated, so a column with many ties has fewer bins.
    """
    quantiles = compute_exact_quantiles(
        df, columns_by_name(columns), evenly_spaced_levels(n_bins)
    )
    edges = {name: sorted(set(values)) for name, values in quantiles.items()}
    counts_df = (
        _with_bin_edges(
            unpivot_finite_by_index(df, columns, [label_col]), columns, edges
        )
        .withColumn("bin_no", 1 + _count_edges_below(range(1, n_bins)))
        .groupBy(
            "feature",
            "bin_no",
            F.element_at("edges", F.col("bin_no")).alias("lower_edge"),
            F.coalesce(F.get("edges", "bin_no"), F.get("edges", 0)).alias("upper_edge"),
        )
        .agg(*alias_columns(class_counts(label_col)))
    )
    return with_feature_names(counts_df, columns)


def compute_equal_frequency_bins(
    df: DataFrame,
    values_df: DataFrame,
    columns: Sequence[str],
    max_bins: int,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Compute totals per ``feature`` and equal-frequency bin, or per value given at most ``max_bins`` distinct values.

    The bins are fitted on ``df``. ``values_df`` is its :func:`unpivot_finite_by_index` output, with any columns that
    ``sum_exprs`` need. A value's bin depends on the fraction of strictly smaller values, so ties share a bin.
    """

    def get_edge_ranks(size: int) -> list[int]:
        return [(step * size - 1) // max_bins for step in range(1, max_bins)]

    order_stats = compute_order_statistics(
        df, columns_by_name(columns), lambda _, size: get_edge_ranks(size)
    )
    edges = {
        name: [stats.at[rank] for rank in get_edge_ranks(stats.size)]
        for name, stats in order_stats.items()
    }
    low_cardinality_candidates = [
        columns.index(name)
        for name, stats in order_stats.items()
        if stats.min_distinct <= max_bins
    ]
    binned_df = _with_bin_edges(values_df, columns, edges).withColumns(
        {
            "bin_no": _count_edges_below(range(max_bins - 1)),
            "maybe_few": F.col("feature").isin(low_cardinality_candidates),
        }
    )
    return with_feature_names(
        _aggregate_by_value_or_bin(binned_df, ["feature"], max_bins, sum_exprs), columns
    )


def compute_value_profiles(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    max_distinct: int = 15,
    n_bins: int = 10,
) -> DataFrame:
    """Count a 0/1 ``label`` per column and group: by value if cardinality is low, otherwise by equal-width bin."""
    keys = [group_col, "feature"]
    values_df = unpivot_finite_by_index(df, columns, [group_col, "label"])
    agg_exprs = {
        "low": F.min("value"),
        "high": F.max("value"),
        "maybe_few": F.bit_count(value_mask()) <= max_distinct,
    }
    bounds_df = F.broadcast(
        materialise_summary(values_df.groupBy(*keys).agg(*alias_columns(agg_exprs)))
    )
    binned_df = values_df.join(bounds_df, keys).withColumn(
        "bin_no", _equal_width_bin(F.lit(n_bins))
    )

    is_bin = F.col("listed").isNull()
    low = F.col("low")
    high = F.col("high")
    value_index = F.row_number().over(Window.partitionBy(*keys).orderBy("listed")) - 1
    profiles_df = (
        _aggregate_by_value_or_bin(binned_df, keys, max_distinct, class_counts("label"))
        .join(bounds_df, keys)
        .select(
            *keys,
            F.when(is_bin, F.col("bin_no")).otherwise(value_index).alias("bucket_no"),
            F.when(is_bin, "bin").otherwise("value").alias("kind"),
            F.coalesce("listed", low + F.col("bin_no") * (high - low) / n_bins).alias(
                "bucket_start"
            ),
            F.col("neg").alias("n_healthy"),
            F.col("pos").alias("n_disease"),
        )
    )
    return with_feature_names(profiles_df, columns)


def compute_density_curves(
    values_df: DataFrame, keys: list[str], smoothing: Column, n_points: int = 200
) -> DataFrame:
    """Estimate the Gaussian kernel density of ``value`` per group, on a grid extending 3 bandwidths past its range.

    The bandwidth is Scott's rule multiplied by ``smoothing``, an expression over the keys. Values are grouped
    into narrow bins represented by their mean, so the kernel is evaluated per bin rather than per row.
    """
    low = F.col("low")
    high = F.col("high")
    bandwidth = F.col("bandwidth")
    agg_exprs = {
        "n_values": F.count("*"),
        "low": F.min("value"),
        "high": F.max("value"),
        "std": F.stddev("value"),
    }
    kde_params_df = materialise_summary(
        values_df.groupBy(*keys)
        .agg(*alias_columns(agg_exprs))
        .where(low < high)
        .withColumn("bandwidth", F.col("std") * F.pow("n_values", -0.2) * smoothing)
        .withColumns(
            {
                "start": low - 3 * bandwidth,
                "step": (high - low + 6 * bandwidth) / (n_points - 1),
            }
        )
    )
    kernel_sums_df = _compute_kernel_sums(
        values_df.join(F.broadcast(kde_params_df), keys), keys, n_points
    )
    return (
        kde_params_df.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        .join(kernel_sums_df, [*keys, "point_no"], "left")
        .select(
            *keys,
            "point_no",
            "bandwidth",
            (F.col("start") + F.col("point_no") * F.col("step")).alias("grid_value"),
            (
                F.zeroifnull("height")
                / (F.col("n_values") * bandwidth * math.sqrt(2 * math.pi))
            ).alias("density"),
        )
    )


def _compute_kernel_sums(
    values_df: DataFrame, keys: Sequence[str], n_points: int
) -> DataFrame:
    """Sum the kernels at each grid point into ``height``. Positions are measured in bandwidths from the grid start."""
    position = F.col("position")
    stride = F.col("stride")
    bins_df = (
        values_df.withColumn(
            "position", (F.col("value") - F.col("start")) / F.col("bandwidth")
        )
        .groupBy(*keys, F.floor(position * CELLS_PER_BANDWIDTH))
        .agg(
            *alias_columns(
                {
                    "n": F.count("*"),
                    "position": F.avg(position),
                    "stride": F.max(safe_divide("step", "bandwidth")),
                }
            )
        )
    )
    first_point = positive_part(
        F.floor((position - KERNEL_CUTOFF_BANDWIDTHS) / stride)
    ).cast("int")
    last_point = F.least(
        F.ceil((position + KERNEL_CUTOFF_BANDWIDTHS) / stride), F.lit(n_points - 1)
    ).cast("int")
    return (
        bins_df.withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .groupBy(*keys, "point_no")
        .agg(
            F.sum(
                F.col("n") * F.exp((F.col("point_no") * stride - position) ** 2 / -2)
            ).alias("height")
        )
    )


def _equal_width_bin(n_bins: Column) -> Column:
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    return F.least(
        F.floor(safe_divide((value - low) * n_bins, high - low)), n_bins - 1
    ).cast("int")


def _with_bin_edges(
    values_df: DataFrame, columns: Sequence[str], edges: Mapping[str, list[float]]
) -> DataFrame:
    rows = [
        (columns.index(name), feature_edges) for name, feature_edges in edges.items()
    ]
    edges_df = create_local_dataframe(
        values_df.sparkSession, rows, "feature int, edges array<double>"
    )
    return values_df.join(F.broadcast(edges_df), "feature")


def _count_edges_below(edge_indices: range) -> Column:
    """Count the edges below ``value``. The comparisons are unrolled because Spark has no codegen for array filters."""
    value = F.col("value")
    return count_true(value > F.get("edges", index) for index in edge_indices)


def _aggregate_by_value_or_bin(
    binned_df: DataFrame,
    keys: list[str],
    max_distinct: int,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by value (``listed``) in groups with at most ``max_distinct`` distinct values, otherwise by ``bin_no``.

    Only groups flagged ``maybe_few`` are first aggregated by value. The flag comes from :func:`value_mask`, which
    never misses a low-cardinality group and rules out high-cardinality ones, so the distinct values of a
    continuous measure are not shuffled.
    """
    bucket_keys = [*keys, "bin_no", "listed"]
    is_low_cardinality = (
        F.count("listed").over(Window.partitionBy(*keys)) <= max_distinct
    )
    return (
        binned_df.withColumn("listed", F.when(F.col("maybe_few"), F.col("value")))
        .groupBy(*bucket_keys)
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *alias_columns(sum_exprs),
        )
        .withColumn("listed", F.when(is_low_cardinality, F.col("listed")))
        .groupBy(*bucket_keys)
        .agg(
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            *[F.sum(name).alias(name) for name in sum_exprs],
        )
    )
