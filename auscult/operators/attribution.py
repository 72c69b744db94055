"""Exact Shapley contributions of features to every patient's margin, and their summaries."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auscult.functions.arrays import to_matrix
from auscult.functions.columns import (
    alias_columns,
    column,
    is_finite,
    number,
    positive_part,
    safe_divide,
    explode_records,
    sum_of,
)
from auscult.models.logistic import LogisticModel
from auscult.models.package import ModelPackage
from auscult.operators.histograms import compute_equal_frequency_bins
from auscult.operators.reshaping import aggregate_to_rows


def tree_contributions(
    df: DataFrame, package: ModelPackage, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each row's ``base_value`` and ``phi_<feature>`` contributions, which sum to its ``margin``.

    Contributions are precomputed for every leaf of each tree, so each row only needs table lookups.
    """
    features = package.feature_names
    shap_tables = [(tree, tree.shapley_values()) for tree in package.ensemble.trees]
    out_cols = ["margin", *[f"phi_{feature}" for feature in features]]

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_matrix = package.completed(
                to_matrix(batch.columns[len(keep_cols) :])
            )
            margins = np.full(batch.num_rows, package.ensemble.bias)
            contributions = np.zeros_like(feature_matrix)
            for tree, shap_by_feature in shap_tables:
                leaf_indices = tree.leaves(feature_matrix).astype(np.intp)
                margins += tree.leaf_values.take(leaf_indices)
                for feature, shap_by_leaf in shap_by_feature.items():
                    contributions[feature] += shap_by_leaf.take(leaf_indices)
            yield pa.record_batch(
                [*batch.columns[: len(keep_cols)], margins, *contributions],
                [*keep_cols, *out_cols],
            )

    input_df = df.select(
        *keep_cols,
        *[column(name).alias(f"input_{index}") for index, name in enumerate(features)],
    )
    schema = df.select(
        *keep_cols, *alias_columns(dict.fromkeys(out_cols, number(None)))
    ).schema
    base_value = F.lit(package.ensemble.expected_margin()).alias("base_value")
    return input_df.mapInArrow(explain_batches, schema).select(
        *keep_cols, base_value, *out_cols
    )


def linear_contributions(
    df: DataFrame, model: LogisticModel, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`tree_contributions`, for a linear model: coefficient times deviation from the mean over ``df``."""
    weights = model.coefficients
    means = dict(
        zip(
            weights,
            df.agg(*[F.zeroifnull(F.avg(column(name))) for name in weights]).first(),
        )
    )
    base_value = F.lit(
        model.intercept + sum(weights[name] * means[name] for name in weights)
    )
    terms = {
        f"phi_{name}": weights[name] * (column(name) - means[name]) for name in weights
    }
    margin = base_value + sum_of(terms.values())
    return df.select(
        *keep_cols,
        base_value.alias("base_value"),
        margin.alias("margin"),
        *alias_columns(terms),
    )


def importance_ranking(
    contributions_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Rank features by mean absolute contribution, broken down into positive and negative impact on risk."""
    impact_aggs = {
        feature: {
            "importance": F.avg(F.abs(f"phi_{feature}")),
            "positive_impact": F.avg(positive_part(f"phi_{feature}")),
            "negative_impact": F.avg(F.least(f"phi_{feature}", F.lit(0))),
        }
        for feature in features
    }
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return aggregate_to_rows(contributions_df, "feature", impact_aggs).withColumn(
        "importance_rank", rank
    )


def contributions_by_value(
    df: DataFrame, package: ModelPackage, max_bins: int
) -> DataFrame:
    """Aggregate each feature's contributions over equal-frequency bins of its value, numbered from 1.

    Rows with a missing value are excluded for that feature only.
    """
    features = package.feature_names
    phi = F.col("phi")
    feature_records = explode_records(
        {
            "feature": index,
            "value": column(name).cast("double"),
            "phi": column(f"phi_{name}"),
        }
        for index, name in enumerate(features)
    )
    long_df = (
        tree_contributions(df, package, features)
        .select(feature_records)
        .where(is_finite("value"))
    )
    aggs = {
        "n_rows": F.count("*"),
        "total": F.sum(phi),
        "size": F.sum(F.abs(phi)),
        "n_raised": F.count_if(phi > 0),
    }
    return compute_equal_frequency_bins(df, long_df, features, max_bins, aggs).select(
        "feature",
        F.row_number()
        .over(Window.partitionBy("feature").orderBy("min_value"))
        .alias("bin_no"),
        "min_value",
        "max_value",
        "n_rows",
        safe_divide("total", "n_rows").alias("mean_contribution"),
        safe_divide("size", "n_rows").alias("importance"),
        safe_divide("n_raised", "n_rows").alias("raised_share"),
    )
