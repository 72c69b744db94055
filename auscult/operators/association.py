"""Significance tests and effect sizes for the association between features and the outcome."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.functions.bins import Bins
from auscult.functions.classification import class_counts
from auscult.functions.columns import (
    alias_columns,
    finite_or_null,
    positive_part,
    safe_divide,
    has_multiple_values,
    integer_divide,
)
from auscult.functions.distributions import (
    chi_square_upper,
    correlation_two_sided,
    normal_two_sided,
    p_value,
)
from auscult.operators.distribution import Distribution
from auscult.operators.reshaping import (
    aggregate_to_rows,
    explode_by_factor,
    complete_key_combinations,
)

# Conventional effect size labels for Cliff's delta and Cramer's V, and significance stars for p-values.
DOMINANCE_EFFECTS = Bins.cut_at(
    (0.147, 0.33, 0.474), ("negligible", "small", "medium", "large")
)
ASSOCIATION_EFFECTS = Bins.cut_at(
    (0.1, 0.3, 0.5), ("Negligible", "Small", "Medium", "Large")
)
SIGNIFICANCE_STARS = Bins.cut_at((0.001, 0.01, 0.05), ("***", "**", "*", ""))


def rank_sum_tests(
    df: DataFrame, columns: Sequence[str], label_col: str, min_class_size: int = 5
) -> DataFrame:
    """Compute the Mann-Whitney U test and Cliff's delta (healthy vs. diseased) for each ``feature``."""
    rank_stats_df = (
        Distribution.of_columns(df, columns, label_col)
        .cumulative("pos", "neg")
        .groupBy("feature")
        .agg(
            F.sum("neg").alias("n_healthy"),
            F.sum("pos").alias("n_disease"),
            _class_median("neg").alias("median_healthy"),
            _class_median("pos").alias("median_disease"),
            F.sum(F.col("neg") * (F.col("pos_below") + F.col("pos") / 2)).alias(
                "u_statistic"
            ),
            _rank_sum_of_squares(F.sum("n"), F.sum(_cube(F.col("n")))).alias(
                "rank_scatter"
            ),
        )
        .where(F.least("n_healthy", "n_disease") >= min_class_size)
    )
    n_healthy = F.col("n_healthy").cast("double")
    n_disease = F.col("n_disease")
    u = F.col("u_statistic")
    n_pairs = n_healthy * n_disease
    n = n_healthy + n_disease
    z = safe_divide(
        F.abs(u - n_pairs / 2) - 0.5,
        F.sqrt(n_pairs / n / (n - 1) * F.col("rank_scatter")),
        undefined=0,
    )
    effect_size = F.abs("cliffs_delta")
    return (
        rank_stats_df.withColumns(
            {
                "p_value": p_value(normal_two_sided, z),
                "cliffs_delta": (2 * u - n_pairs) / n_pairs,
            }
        )
        .withColumns(
            {
                "effect": DOMINANCE_EFFECTS.label(effect_size),
                "effect_rank": F.row_number().over(
                    Window.orderBy(effect_size.desc(), "feature")
                ),
                "stars": SIGNIFICANCE_STARS.label("p_value"),
            }
        )
        .drop("rank_scatter")
    )


def class_separation(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute mean-based and rank-based class separation metrics for each ``feature``.

    ``cohens_d`` uses the unweighted mean of the two class variances; ``pooled_d`` weights them by class size.
    """
    ranks_df = Distribution.of_columns(df, columns, label_col).concordance(
        n_rows=F.col("n"), tie_cubes=_cube(F.col("n"))
    )
    moments_df = aggregate_to_rows(
        df,
        "feature",
        {
            name: _class_moments(finite_or_null(name), F.col(label_col))
            for name in columns
        },
    )

    n = F.col("n_rows")
    n_pos = F.col("pos").cast("double")
    n_neg = F.col("neg")
    label_ss = n_pos * n_neg / n
    rank_ss = _rank_sum_of_squares(n, F.col("tie_cubes"))
    mean_diff = F.when(rank_ss > 0, F.col("pos_mean") - F.col("neg_mean")).otherwise(
        0.0
    )
    within_ss = F.col("pos_scatter") + F.col("neg_scatter")
    mean_variance = (
        safe_divide("pos_scatter", n_pos - 1) + safe_divide("neg_scatter", n_neg - 1)
    ) / 2
    return ranks_df.join(moments_df, "feature").select(
        "feature",
        "n_rows",
        safe_divide(mean_diff, F.sqrt(mean_variance)).alias("cohens_d"),
        safe_divide(mean_diff, F.sqrt(safe_divide(within_ss, n - 2))).alias("pooled_d"),
        "auc",
        safe_divide(
            F.col("concordant") - n_pos * n_neg / 2, F.sqrt(rank_ss * label_ss)
        ).alias("spearman_r"),
        safe_divide(
            mean_diff * F.sqrt(label_ss), F.sqrt(within_ss + label_ss * mean_diff**2)
        ).alias("point_biserial_r"),
    )


def with_correlation_test(
    df: DataFrame, correlation_col: str, count_col: str = "n_rows"
) -> DataFrame:
    """Add the ``p_value`` of the two-sided t-test of a correlation."""
    dof = F.when(F.col(count_col) > 2, F.col(count_col) - 2)
    return df.withColumn(
        "p_value", p_value(correlation_two_sided, correlation_col, dof)
    )


def chi_square_tests(
    df: DataFrame, categories: Mapping[str, Column], label: Column
) -> DataFrame:
    """Compute Pearson's chi-square test and Cramer's V for each named categorical expression against a 0/1 label.

    For 2x2 tables, Yates's correction is applied to the test statistic but not to the effect size.
    """
    factor_window = Window.partitionBy("factor")
    crosstab_df = (
        explode_by_factor(
            df.withColumn("label", label).where("label IN (0, 1)"),
            categories,
            ["label"],
        )
        .groupBy("factor", "group_name")
        .agg(*alias_columns(class_counts("label")))
        .withColumn(
            "rate", F.sum("pos").over(factor_window) / F.sum("n").over(factor_window)
        )
    )
    expected = F.col("n") * F.col("rate")
    deviation = F.abs(F.col("pos") - expected)
    variance = expected * (1 - F.col("rate"))
    is_testable = (F.count("*") > 1) & (F.max(variance) > 0)
    stats_df = crosstab_df.groupBy(F.col("factor").alias("feature")).agg(
        F.sum("n").alias("n_rows"),
        F.when(is_testable, F.count("*") - 1).cast("int").alias("dof"),
        F.when(is_testable, F.sum(safe_divide(deviation**2, variance))).alias("plain"),
        F.sum(safe_divide(positive_part(deviation - 0.5) ** 2, variance)).alias(
            "corrected"
        ),
    )
    chi2 = F.when(F.col("dof") == 1, F.col("corrected")).otherwise(F.col("plain"))
    cramers_v = F.sqrt(safe_divide("plain", "n_rows"))
    return complete_key_combinations(
        stats_df, {"feature": list(categories)}, zero=["n_rows"]
    ).select(
        "feature",
        "n_rows",
        "dof",
        chi2.alias("chi2"),
        p_value(chi_square_upper, chi2, "dof").alias("p_value"),
        cramers_v.alias("cramers_v"),
        ASSOCIATION_EFFECTS.label(cramers_v).alias("effect"),
    )


def _class_moments(value: Column, label: Column) -> dict[str, Column]:
    """Build aggregate expressions for each class's mean and sum of squared deviations (``<class>_scatter``)."""
    moments = {}
    for prefix, class_label in (("pos", 1), ("neg", 0)):
        masked = F.when(label == class_label, value)
        moments[f"{prefix}_mean"] = F.avg(masked)
        moments[f"{prefix}_scatter"] = F.when(
            has_multiple_values(masked), F.var_pop(masked) * F.count(masked)
        ).otherwise(0.0)
    return moments


def _class_median(count_col: str) -> Column:
    """Build an aggregate over a cumulative distribution for the median weighted by ``count_col``."""
    has_rows = F.col(count_col) > 0
    n_below = F.col(f"{count_col}_below")
    total = F.col(f"{count_col}_total")
    low, high = (
        F.max(
            F.when(
                has_rows & (n_below <= integer_divide(doubled_rank, 2)), F.col("value")
            )
        )
        for doubled_rank in (total - 1, total)
    )
    return low + (high - low) / 2


def _cube(count: Column) -> Column:
    return count.cast("double") * count * count


def _rank_sum_of_squares(n_rows: Column, tie_cubes: Column) -> Column:
    """Compute the sum of squared deviations of mid-ranks from the row count and the sum of cubed tie group sizes."""
    return (_cube(n_rows) - tie_cubes) / 12
