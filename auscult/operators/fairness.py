"""Fairness and performance metrics for patient subgroups. Inputs have a ``score`` and a 0/1 ``label``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auscult.clinical import PRESSURES
from auscult.functions.bins import Bins
from auscult.functions.classification import (
    CONFUSION_CELLS,
    ERROR_TYPES,
    confusion_counts,
    percentages,
    rates,
)
from auscult.functions.columns import alias_columns, encode, percent, explode_records
from auscult.functions.groups import (
    AGE_GROUPS,
    RISK_LEVELS,
    measured_pressure_category,
    standard_label,
)
from auscult.operators.curves import performance, score_distribution
from auscult.operators.reshaping import explode_by_factor, complete_key_combinations

PROTECTED_FACTORS = ("sex", "age_group", "bp_category")

# Rating bands for a risk group's accuracy.
ACCURACY_RATINGS = Bins.cut_at((0.65, 0.75), ("Review", "Good", "Excellent"))

# A factor passes if the false negative rate gap between its groups is below this, in percentage points.
MAX_MISS_RATE_GAP = 5.0

# Groups of this size or smaller are too small to evaluate.
MIN_GROUP_SIZE = 20


def explode_protected_groups(patients_df: DataFrame) -> DataFrame:
    """Return one row per scored patient and protected ``factor`` for which they have a ``group_name``."""
    group_exprs = (
        standard_label("sex"),
        AGE_GROUPS.label("age_years"),
        measured_pressure_category(*PRESSURES),
    )
    return explode_by_factor(
        patients_df, dict(zip(PROTECTED_FACTORS, group_exprs)), ["score", "label"]
    )


def error_rates_by_group(patients_df: DataFrame, threshold: float) -> DataFrame:
    """Compute confusion counts per protected group, with prevalence, sensitivity, FNR and FPR as percentages."""
    return (
        explode_protected_groups(patients_df)
        .groupBy("factor", "group_name")
        .agg(F.count("*").alias("n_rows"), *alias_columns(confusion_counts(threshold)))
        .withColumns(
            percentages("prevalence", "sensitivity", "fnr", "fpr", undefined=0)
        )
    )


def compute_miss_rate_gaps(
    group_rates_df: DataFrame, max_gap: float = MAX_MISS_RATE_GAP
) -> DataFrame:
    """Compute each factor's FNR gap from :func:`error_rates_by_group` output, and whether it is below ``max_gap``."""
    gap = F.max("fnr_pct") - F.min("fnr_pct")
    has_multiple_groups = F.count("*") > 1
    agg_exprs = {
        "fnr_gap": gap,
        "worst_group": F.min_by(
            "group_name", F.struct(F.negative("fnr_pct"), "group_name")
        ),
        "best_group": F.min_by("group_name", F.struct("fnr_pct", "group_name")),
        "passed": gap < max_gap,
    }
    gaps_df = (
        group_rates_df.where("tp + fn > 0")
        .groupBy("factor")
        .agg(
            F.count("*").cast("int").alias("n_groups"),
            *[
                F.when(has_multiple_groups, expr).alias(name)
                for name, expr in agg_exprs.items()
            ],
        )
    )
    return complete_key_combinations(
        gaps_df, {"factor": PROTECTED_FACTORS}, zero=["n_groups"]
    )


def compute_subgroup_performance(
    scored_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute size, AUC, Brier score, sensitivity and specificity per group.

    The metrics are null for small or single-class groups.
    """
    is_evaluable = (F.col("n_rows") > MIN_GROUP_SIZE) & F.col("auc").isNotNull()
    return performance(score_distribution(scored_df, keys), threshold).select(
        *keys,
        "n_rows",
        (F.col("tp") + F.col("fn")).alias("n_disease"),
        *[
            F.when(is_evaluable, F.col(name)).alias(name)
            for name in ("auc", "brier", "sensitivity", "specificity")
        ],
    )


def compute_risk_level_metrics(
    scored_df: DataFrame, threshold: float, levels: Sequence[str] = RISK_LEVELS.labels
) -> DataFrame:
    """Compute size, prevalence, diagnostic rates and an accuracy rating per ``risk_level``, including empty levels."""
    agg_exprs = {
        "n_rows": F.count("*"),
        "mean_score": F.avg("score"),
        **confusion_counts(threshold),
    }
    counts_df = complete_key_combinations(
        scored_df.groupBy("risk_level").agg(*alias_columns(agg_exprs)),
        {"risk_level": levels},
        zero=agg_exprs,
    )
    metrics_df = counts_df.select(
        "risk_level",
        "n_rows",
        percent(
            "n_rows", F.sum("n_rows").over(Window.partitionBy()), undefined=0
        ).alias("pct_rows"),
        *alias_columns(percentages("prevalence", undefined=0)),
        "mean_score",
        *CONFUSION_CELLS,
        *alias_columns(
            rates("sensitivity", "specificity", "ppv", "npv", "accuracy", undefined=0)
        ),
    )
    rank = F.row_number().over(
        Window.orderBy(F.desc("accuracy"), encode("risk_level", levels))
    )
    return metrics_df.withColumns(
        {"rating": ACCURACY_RATINGS.label("accuracy"), "accuracy_rank": rank}
    )


def compute_error_breakdown(
    scored_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return three rows per group: count and percentage of correct predictions, false positives and false negatives."""
    counts_df = scored_df.groupBy(*keys).agg(
        F.count("*").alias("total"), *alias_columns(confusion_counts(threshold))
    )
    outcome_counts = (F.col("tp") + F.col("tn"), F.col("fp"), F.col("fn"))
    records = (
        {"error_type": error_type, "n_rows": n, "pct": percent(n, "total")}
        for error_type, n in zip(ERROR_TYPES, outcome_counts)
    )
    return counts_df.select(*keys, explode_records(records))
