"""Column profiling: data quality metrics, summary statistics and category counts."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.functions.columns import (
    alias_columns,
    columns_by_name,
    finite_or_null,
    number,
    percent,
    recode,
    explode_records,
    has_multiple_values,
)
from auscult.operators.execution import partition_count
from auscult.operators.quantiles import QUARTILES, compute_exact_quantiles
from auscult.operators.reshaping import (
    complete_key_combinations,
    unpivot_finite_by_index,
    unpivot,
    with_feature_names,
)
from auscult.operators.summaries import create_local_dataframe
from auscult.operators.validation import is_missing_cell

# Sketch sizes for a rank error well below 0.1% and a distinct count within about 1%.
QUANTILE_SKETCH_SIZE = 8192
DISTINCT_SKETCH_BITS = 14


def missing_count_aggregates(df: DataFrame) -> dict:
    """Build aggregates for the row count and the per-column ``missing`` value counts of any DataFrame."""
    missing = {name: F.count_if(is_missing_cell(df, name)) for name in df.columns}
    return {"n_rows": F.count("*"), "missing": missing}


def build_shape_report(df: DataFrame, n_rows: int, missing: Mapping[str, int]) -> dict:
    """Build the shape, data type and missing value sections of a data quality report."""
    return {
        "shape": {"rows": n_rows, "columns": len(df.columns)},
        "types": dict(df.dtypes),
        "missing_values": {"total": sum(missing.values()), "by_column": missing},
    }


def profile_column_quality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's type, missing count and exact distinct count, ranked by most missing values."""
    aggregates = {"n_finite": F.sum("count"), "n_distinct": F.count("*")}
    counts_df = (
        unpivot_finite_by_index(df, columns)
        .groupBy("feature", "value")
        .count()
        .groupBy("feature")
        .agg(*alias_columns(aggregates))
    )
    n_rows = F.lit(df.count()).cast("bigint")
    n_missing = n_rows - F.col("n_finite")
    return complete_key_combinations(
        with_feature_names(counts_df, columns), {"feature": columns}, zero=aggregates
    ).select(
        F.col("feature").alias("column_name"),
        recode("feature", dict(df.dtypes)).alias("data_type"),
        n_rows.alias("n_rows"),
        n_missing.alias("n_missing"),
        percent(n_missing, n_rows).alias("missing_pct"),
        "n_distinct",
        F.row_number()
        .over(Window.orderBy("n_finite", "feature"))
        .alias("missing_rank"),
    )


def describe(
    df: DataFrame,
    columns: Mapping[tuple[str, ...], Column],
    keys: Sequence[str],
    quantiles: Sequence[str] = tuple(QUARTILES),
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of finite values.

    Returns one row per expression. Each expression's name is a tuple that populates the ``keys`` columns.
    """
    quantile_values = compute_exact_quantiles(
        df, columns, [QUARTILES[name] for name in quantiles]
    )
    aliases = {name: f"value_{index}" for index, name in enumerate(columns)}
    summaries = explode_records(
        {
            **dict(zip(keys, name)),
            "n_values": F.count(value_col),
            "mean_value": F.avg(value_col),
            "std_value": F.stddev(value_col)
            * has_multiple_values(value_col).cast("int"),
            "min_value": F.min(value_col),
            **dict(
                zip(
                    quantiles,
                    map(number, quantile_values.get(name, [None] * len(quantiles))),
                )
            ),
            "max_value": F.max(value_col),
        }
        for name, value_col in aliases.items()
    )
    return df.select(
        *[
            finite_or_null(columns[name]).alias(value_col)
            for name, value_col in aliases.items()
        ]
    ).agg(summaries)


def sketch_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact count, min and max per column, with approximate quartiles (KLL) and distinct counts (HLL).

    Only sketches are shuffled, and they are merged in two stages so that no task receives all of them.
    """
    sketches = explode_records(
        {
            "column_name": name,
            "n": F.count(value),
            "low": F.min(value),
            "high": F.max(value),
            "ranks": F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE),
            "distinct_values": F.hll_sketch_agg(
                F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
            ),
        }
        for name, value in columns_by_name(columns).items()
    )
    n_shards = math.isqrt(partition_count(df)) + 1
    kll_sketch = F.call_function(
        "kll_merge_agg_double", F.col("ranks"), F.lit(QUANTILE_SKETCH_SIZE)
    )
    merged_df = (
        df.withColumns(
            {name: finite_or_null(name) for name in columns}
            | {"shard": F.spark_partition_id() % n_shards}
        )
        .groupBy("shard")
        .agg(sketches)
        .where("n > 0")
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_values"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            *[
                F.kll_sketch_get_quantile_double(kll_sketch, number(level)).alias(name)
                for name, level in QUARTILES.items()
            ],
            F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias(
                "n_distinct"
            ),
        )
    )
    return complete_key_combinations(
        merged_df, {"column_name": columns}, zero=["n_values", "n_distinct"]
    )


def value_counts(
    df: DataFrame, expected_labels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute value counts and percentages for string columns, including nulls and expected labels with no rows."""
    keys = ["column_name", "category"]
    observed_df = (
        unpivot(df, columns_by_name(expected_labels), *keys).groupBy(*keys).count()
    )
    expected_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, label, 0, order)
            for name, labels in expected_labels.items()
            for order, label in enumerate(labels, 1)
        ],
        "column_name string, category string, count bigint, label_order int",
    )
    return (
        observed_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_rows"),
            percent(F.sum("count"), F.lit(df.count())).alias("pct"),
            F.max("label_order").alias("label_order"),
        )
    )


def compute_outcome_crosstab(
    df: DataFrame, keys: Sequence[str], label_col: str = "target"
) -> DataFrame:
    """Cross-tabulate groups against a binary outcome, as counts and row percentages."""
    n_healthy = F.count_if(F.col(label_col) == 0)
    n_diseased = F.count_if(F.col(label_col) == 1)
    return df.groupBy(*keys).agg(
        n_healthy.alias("n_no_disease"),
        n_diseased.alias("n_disease"),
        percent(n_healthy, F.count("*")).alias("pct_no_disease"),
        percent(n_diseased, F.count("*")).alias("pct_disease"),
    )
