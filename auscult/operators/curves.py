"""Evaluation curves and threshold selection for a risk score. Inputs have a ``score`` and a 0/1 ``label``."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auscult.clinical import MIN_SENSITIVITY
from auscult.functions.bins import Grid
from auscult.functions.classification import (
    CONFUSION_CELLS,
    class_counts,
    net_benefit,
    rate,
    rates,
    summed_squared_error,
)
from auscult.functions.columns import (
    alias_columns,
    number,
    positive_part,
    safe_divide,
    has_multiple_values,
)
from auscult.operators.distribution import Distribution
from auscult.operators.summaries import broadcast_if_small
from auscult.sources.storage import checkpoint_dataframe

PERCENT_GRID = Grid(size=101, divisor=100)

# 100 evenly spaced thresholds from 0.05 to 0.95.
SWEEP_GRID = Grid(size=100, divisor=220, start=11, step=2)


def score_distribution(scored_df: DataFrame, keys: Sequence[str] = ()) -> Distribution:
    """Return the class counts for each distinct score."""
    return Distribution.of(scored_df, "score", keys, "label")


def performance(
    scores: Distribution, threshold: float, undefined: float | None = None
) -> DataFrame:
    """Compute confusion counts, AUC, Brier score and diagnostic rates per group."""
    score = F.col("value")
    pos = F.col("pos")
    neg = F.col("neg")
    totals_df = scores.concordance(
        tp=F.when(score >= threshold, pos),
        fp=F.when(score >= threshold, neg),
        squared_error=summed_squared_error(score, pos, neg),
    )
    return totals_df.select(
        *scores.keys,
        (pos + neg).alias("n_rows"),
        "tp",
        "fp",
        (neg - F.col("fp")).alias("tn"),
        (pos - F.col("tp")).alias("fn"),
        "auc",
        safe_divide("squared_error", pos + neg).alias("brier"),
    ).withColumns(
        rates(
            "accuracy",
            "f1",
            "sensitivity",
            "specificity",
            "ppv",
            "npv",
            "fnr",
            "fpr",
            undefined=undefined,
        )
    )


def operating_points(scores: Distribution) -> DataFrame:
    """Compute confusion counts using each distinct score as the ``threshold``, plus the class counts at that score."""
    return scores.cumulative("pos", "neg").selectExpr(
        *scores.keys,
        "pos",
        "neg",
        "value AS threshold",
        "pos_total - pos_below AS tp",
        "neg_total - neg_below AS fp",
        "neg_below AS tn",
        "pos_below AS fn",
    )


def ranking_quality(scores: Distribution) -> DataFrame:
    """Compute AUC and average precision per group. Both are null if either class is missing."""
    pos, neg = F.col("pos"), F.col("neg")
    return (
        operating_points(scores)
        .groupBy(*scores.keys)
        .agg(
            F.sum(pos + neg).alias("n_rows"),
            safe_divide(
                F.sum(pos * (F.col("tn") + neg / 2)),
                F.sum(pos).cast("double") * F.sum(neg),
            ).alias("auc"),
            F.when(
                F.sum(neg) > 0, safe_divide(F.sum(pos * rate("ppv")), F.sum(pos))
            ).alias("average_precision"),
        )
    )


def roc_points(scores: Distribution) -> DataFrame:
    """Return one ROC curve point per distinct score."""
    roc_rates = {"tpr": rate("sensitivity"), "fpr": rate("fpr")}
    return operating_points(scores).select(
        *scores.keys, "threshold", "tp", "fp", *alias_columns(roc_rates)
    )


def precision_recall_points(scores: Distribution) -> DataFrame:
    """Return one precision-recall point per distinct score, with its contribution to average precision."""
    return operating_points(scores).select(
        *scores.keys,
        "threshold",
        (F.col("tp") + F.col("fp")).alias("n_flagged"),
        *alias_columns(rates("ppv", "sensitivity")),
        (rate("ppv") * safe_divide("pos", F.col("tp") + F.col("fn"))).alias(
            "ap_contribution"
        ),
    )


def best_threshold(
    scores: Distribution, min_sensitivity: float = MIN_SENSITIVITY
) -> DataFrame:
    """Select the threshold with the highest Youden index among those that meet ``min_sensitivity``.

    Candidates are compared using integer arithmetic, and ties go to the higher threshold. Returns one row,
    or no rows if either class is missing.
    """
    min_ratio = Fraction(str(min_sensitivity))
    tp, fp, tn, fn = (F.col(name).cast("decimal(18)") for name in CONFUSION_CELLS)
    n_pos, n_neg = tp + fn, fp + tn
    metrics = rates(
        "sensitivity", "specificity", "fnr", "ppv", "npv", "f1", "accuracy", undefined=0
    )
    return (
        operating_points(scores)
        .where(
            (n_pos > 0)
            & (n_neg > 0)
            & (tp * min_ratio.denominator >= n_pos * min_ratio.numerator)
        )
        .orderBy((tp * n_neg - fp * n_pos).desc(), F.desc("threshold"))
        .limit(1)
        .select("threshold", *CONFUSION_CELLS, *alias_columns(metrics))
        .withColumn("youden_j", F.col("sensitivity") + F.col("specificity") - 1)
    )


def confusion_on_grid(scored_df: DataFrame, grid: Grid) -> DataFrame:
    """Compute confusion counts at each threshold in a grid.

    Each row is counted once, at the highest threshold it meets. Cumulative sums over the grid give the totals.
    """
    binned_df = scored_df.select(grid.last_up_to("score").alias("step_no"), "label")
    steps_df = scored_df.sparkSession.range(0, grid.size, numPartitions=1).selectExpr(
        "int(id) AS step_no"
    )
    asc_window = Window.orderBy("step_no")
    desc_window = Window.orderBy(F.desc("step_no"))
    return (
        binned_df.unionByName(steps_df, allowMissingColumns=True)
        .groupBy("step_no")
        .agg(*alias_columns(class_counts("label")))
        .select(
            "step_no",
            grid.point("step_no").alias("threshold"),
            F.sum("pos").over(desc_window).alias("tp"),
            F.sum("neg").over(desc_window).alias("fp"),
            (F.sum("neg").over(asc_window) - F.col("neg")).alias("tn"),
            (F.sum("pos").over(asc_window) - F.col("pos")).alias("fn"),
        )
        .where("step_no >= 0")
    )


def threshold_trade_offs(scored_df: DataFrame, grid: Grid = SWEEP_GRID) -> DataFrame:
    """Compute confusion counts, sensitivity, specificity and F1 at each threshold in a grid."""
    return confusion_on_grid(scored_df, grid).withColumns(
        rates("sensitivity", "specificity", "f1", undefined=0)
    )


def net_benefit_curve(scored_df: DataFrame, grid: Grid = PERCENT_GRID) -> DataFrame:
    """Compute the net benefit of the score and of the treat-all baseline at each threshold.

    ``treat_all_weighted`` penalises the baseline for its false positives; ``treat_all_flat`` does not.
    """
    threshold = F.col("threshold")
    prevalence = F.col("prevalence")
    benefit = net_benefit(
        safe_divide("tp", "n_rows"), safe_divide("fp", "n_rows"), threshold
    )
    return (
        confusion_on_grid(scored_df, grid)
        .withColumns(
            {"n_rows": F.expr("tp + fp + tn + fn"), "prevalence": rate("prevalence")}
        )
        .where("n_rows > 0")
        .withColumns(
            {
                "net_benefit": benefit,
                "net_benefit_floored": positive_part(benefit),
                "treat_all_flat": F.when(threshold <= prevalence, prevalence).otherwise(
                    0.0
                ),
                "treat_all_weighted": net_benefit(
                    prevalence, 1 - prevalence, threshold
                ),
            }
        )
    )


def bounded_auc(
    scored_df: DataFrame,
    keys: Sequence[str],
    max_width: float = 0.002,
    n_bins: int = 4096,
) -> DataFrame:
    """Estimate each group's AUC from a histogram, with guaranteed bounds at most ``max_width`` apart.

    The histogram orders all pairs of rows except those in the same bin. Rows are ranked exactly only in
    dense bins, and only when their unordered pairs would make the bounds too wide.
    """
    bin_keys = [*keys, "cell"]
    binned_df = scored_df.withColumn("cell", (F.col("score") * n_bins).cast("int"))
    bins_df = checkpoint_dataframe(_score_cells(binned_df, keys, max_width))

    dense_bins_df = bins_df.where("crowded").select(*bin_keys)
    if n_dense_bins := dense_bins_df.count():
        dense_rows_df = binned_df.join(
            broadcast_if_small(dense_bins_df, n_dense_bins), bin_keys, "left_semi"
        )
        concordance_df = score_distribution(dense_rows_df, bin_keys).concordance()
        bins_df = bins_df.join(
            concordance_df.select(*bin_keys, "concordant"), bin_keys, "left"
        )
    else:
        bins_df = bins_df.withColumn("concordant", number(None))

    pos = F.col("pos").cast("double")
    neg = F.col("neg")
    n_pairs = F.sum(pos) * F.sum(neg)
    concordant = F.sum(
        pos * F.col("neg_below") + F.coalesce("concordant", pos * neg / 2)
    )
    error_bound = F.sum(F.when(F.col("crowded"), 0).otherwise(F.col("unordered"))) / 2
    return bins_df.groupBy(*keys).agg(
        F.sum("pos").alias("n_disease"),
        F.sum("neg").alias("n_healthy"),
        safe_divide(concordant, n_pairs).alias("auc"),
        safe_divide(concordant - error_bound, n_pairs).alias("auc_low"),
        safe_divide(concordant + error_bound, n_pairs).alias("auc_high"),
    )


def _score_cells(
    binned_df: DataFrame, keys: Sequence[str], max_width: float
) -> DataFrame:
    """Count classes and ``unordered`` pairs per score bin.

    A bin is flagged ``crowded`` when both the bin and its group exceed their error budget (``allowance``).
    """
    group_window = Window.partitionBy(*keys)
    pos = F.col("pos").cast("double")
    excess_pairs = F.col("unordered") - F.col("allowance")
    return (
        binned_df.groupBy(*keys, "cell")
        .agg(
            *alias_columns(class_counts("label")),
            has_multiple_values("score").alias("mixed"),
        )
        .withColumns(
            {
                "neg_below": F.sum("neg").over(group_window.orderBy("cell"))
                - F.col("neg"),
                "unordered": F.when(F.col("mixed"), pos * F.col("neg")).otherwise(0.0),
                "allowance": 0.99 * max_width * pos * F.sum("neg").over(group_window),
            }
        )
        .withColumn(
            "crowded", (excess_pairs > 0) & (F.sum(excess_pairs).over(group_window) > 0)
        )
    )
