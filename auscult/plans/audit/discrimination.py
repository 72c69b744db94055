"""Jobs for discrimination metrics, threshold selection and bootstrap confidence intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.clinical import DECISION_THRESHOLD, MIN_SENSITIVITY, SEED
from auscult.operators import bootstrap, curves
from auscult.sources.tables import read_candidate_scores, read_outcomes


@job
def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate models on each holdout by exact AUC, and report their average precision."""
    distribution = curves.score_distribution(
        read_candidate_scores(spark, data_dir), ["model_name", "holdout"]
    )
    rank_window = Window.partitionBy("holdout").orderBy(
        F.desc_nulls_last("auc"), "model_name"
    )
    return curves.ranking_quality(distribution).withColumn(
        "auc_rank", F.row_number().over(rank_window)
    )


@job
def approx_candidate_auc(
    spark: SparkSession, data_dir: str, max_width: float = 0.002
) -> DataFrame:
    """Compute AUC bounds per candidate model from a histogram, which avoids sorting a very large score table."""
    return curves.bounded_auc(
        read_candidate_scores(spark, data_dir), ["model_name"], max_width
    )


@job
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve at every distinct score."""
    return curves.roc_points(curves.score_distribution(read_outcomes(spark, data_dir)))


@job
def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score; the contributions sum to the average precision."""
    return curves.precision_recall_points(
        curves.score_distribution(read_outcomes(spark, data_dir))
    )


@job
def choose_threshold(
    spark: SparkSession, data_dir: str, min_sensitivity: float = MIN_SENSITIVITY
) -> DataFrame:
    """Select the threshold that best separates the outcomes, subject to a minimum sensitivity."""
    return curves.best_threshold(
        curves.score_distribution(read_outcomes(spark, data_dir)), min_sensitivity
    )


@job
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between sensitivity, specificity and F1 at 100 thresholds."""
    return curves.threshold_trade_offs(read_outcomes(spark, data_dir))


@job
def decision_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the net benefit of the model with a treat-all strategy, at threshold steps of 1%."""
    return curves.net_benefit_curve(read_outcomes(spark, data_dir)).drop(
        "tn", "fn", "n_rows", "prevalence"
    )


@job
def bootstrap_replicates(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DECISION_THRESHOLD,
    n_replicates: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Compute the key metrics on bootstrap resamples stratified by outcome, to show their variability."""
    distribution = curves.score_distribution(read_outcomes(spark, data_dir))
    return bootstrap.replicate_metrics(
        distribution, threshold, n_replicates, seed=seed
    ).drop("fnr", "f1")


@job
def bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DECISION_THRESHOLD,
    n_replicates: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Compute each key metric with its bias-corrected and accelerated (BCa) 95% confidence interval."""
    distribution = curves.score_distribution(read_outcomes(spark, data_dir))
    metrics = ("auc", "sensitivity", "specificity", "fnr", "brier")
    return bootstrap.evaluate(
        distribution, threshold, metrics, n_replicates, seed=seed
    ).interval_table(spark)
