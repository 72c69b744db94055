"""Feature redundancy metrics: pairwise linear regressions, correlations and variance inflation factors."""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.arrays import to_matrix
from auscult.functions.columns import (
    all_of,
    column,
    finite_or_null,
    is_finite,
    safe_divide,
    explode_records,
    has_multiple_values,
)
from auscult.operators.execution import partition_count
from auscult.operators.summaries import create_local_dataframe

# A feature is treated as collinear if its residual sum of squares is at most this fraction of its total.
COLLINEARITY_TOLERANCE = 1e-12

# Maximum number of R factors merged by a single task or on the driver.
FACTORS_PER_TASK = 256


def compute_pairwise_regressions(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    with_diagonal: bool = False,
) -> DataFrame:
    """Compute the linear regression of y on x and Pearson's r for each group and ordered column pair.

    Only rows where both values are finite are used. Each unordered pair is aggregated once and then
    reported in both directions.
    """
    values = {name: finite_or_null(name) for name in columns}
    pairs = [
        *combinations(columns, 2),
        *(zip(columns, columns) if with_diagonal else ()),
    ]
    moments_df = (
        df.select(
            *keys,
            explode_records(
                {"a_name": a, "b_name": b, "a": values[a], "b": values[b]}
                for a, b in pairs
            ),
        )
        .dropna(subset=["a", "b"])
        .groupBy(*keys, "a_name", "b_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.covar_pop("a", "b").alias("covariance"),
            *[F.avg(side).alias(f"{side}_mean") for side in "ab"],
            *[
                F.when(has_multiple_values(side), F.var_pop(side)).alias(
                    f"{side}_variance"
                )
                for side in "ab"
            ],
        )
    )
    on_diagonal = F.col("a_name") == F.col("b_name")
    r = safe_divide("covariance", F.sqrt(F.col("a_variance") * F.col("b_variance")))
    return (
        moments_df.withColumn(
            "pearson_r", F.when(on_diagonal, F.signum(r)).otherwise(r)
        )
        .select(
            "*",
            explode_records(
                [
                    _regression_line_columns("a", "b") | {"mirrored": False},
                    _regression_line_columns("b", "a") | {"mirrored": True},
                ]
            ),
        )
        .where(~(on_diagonal & F.col("mirrored")))
        .select(
            *keys, "x_feature", "y_feature", "n_rows", "slope", "intercept", "pearson_r"
        )
    )


def compute_vif(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's uncentred variance inflation factor over rows where all columns are finite.

    The regressions are solved on the R factor of a QR decomposition. Unlike sums of squares, it keeps
    enough precision to distinguish near from exact collinearity.
    """
    n_rows, r_factor = _compute_r_factor(
        df.where(all_of(map(is_finite, columns))), columns
    )
    norms = np.linalg.norm(r_factor, axis=0)
    normalised = r_factor / np.where(norms > 0, norms, 1)

    def compute_column_vif(index: int) -> float | None:
        predictors = np.delete(normalised, index, axis=1)
        target = normalised[:, index]
        residual_ss = float(
            np.sum(
                (
                    target
                    - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-12)[0]
                )
                ** 2
            )
        )
        return (
            max(1 / residual_ss, 1.0) if residual_ss > COLLINEARITY_TOLERANCE else None
        )

    rows = [
        (name, n_rows, compute_column_vif(index)) for index, name in enumerate(columns)
    ]
    return create_local_dataframe(
        df.sparkSession, rows, "feature string, n_rows bigint, vif double"
    )


def _regression_line_columns(x: str, y: str) -> dict[str, Column]:
    slope = safe_divide("covariance", f"{x}_variance")
    intercept = F.col(f"{y}_mean") - F.col(f"{x}_mean") * slope
    return {
        "x_feature": F.col(f"{x}_name"),
        "y_feature": F.col(f"{y}_name"),
        "slope": slope,
        "intercept": intercept,
    }


def _compute_r_factor(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray]:
    """Return the row count and the R factor of a tall-skinny QR decomposition.

    An R factor can replace its input rows, so per-partition factors are merged by stacking them and
    decomposing again. The first column tracks the input row count.
    """
    column_names = ["n_rows", *[f"value_{index}" for index in range(len(columns))]]

    def decompose_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows = 0.0
        r_factor = np.empty((0, len(columns)))
        for batch in batches:
            matrix = to_matrix(batch.columns)
            n_rows += matrix[0].sum()
            r_factor = np.linalg.qr(np.vstack([r_factor, matrix[1:].T]), mode="r")
        yield pa.record_batch(
            [np.where(np.arange(len(r_factor)) == 0, n_rows, 0.0), *r_factor.T],
            column_names,
        )

    values_df = df.select(
        F.lit(1.0), *[column(name).cast("double") for name in columns]
    ).toDF(*column_names)
    factors_df = values_df.mapInArrow(decompose_partition, values_df.schema)
    n_partitions = partition_count(values_df)
    while n_partitions > FACTORS_PER_TASK:
        n_partitions = math.ceil(n_partitions / FACTORS_PER_TASK)
        repartitioned_df = (
            factors_df.withColumn("task", F.spark_partition_id())
            .repartitionById(n_partitions, "task")
            .drop("task")
        )
        factors_df = repartitioned_df.mapInArrow(decompose_partition, values_df.schema)
    stacked_factors = np.array(factors_df.collect() or [[0.0] * len(column_names)])
    return int(stacked_factors[:, 0].sum()), np.linalg.qr(
        stacked_factors[:, 1:], mode="r"
    )
