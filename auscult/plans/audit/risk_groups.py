"""Risk stratification jobs: score cutoffs, patient profiles and model performance for Low, Moderate and High risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.clinical import DECISION_THRESHOLD, FEATURES
from auscult.functions.bins import Grid
from auscult.functions.classification import confusion_counts
from auscult.functions.columns import alias_columns
from auscult.functions.groups import OVERALL, RISK_LEVELS, label_conditions
from auscult.operators import fairness, histograms, outliers, profiling
from auscult.operators.curves import score_distribution
from auscult.operators.execution import cached
from auscult.operators.reshaping import complete_key_combinations
from auscult.operators.strata import StrataSettings, fit_strata
from auscult.operators.summaries import materialise_summary, collect_as_dict
from auscult.sources.sinks import write_csv, write_parquet, write_report
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import read_outcomes, read_patient_outcomes


@job
def fit_risk_strata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StrataSettings = StrataSettings(),
) -> DataFrame:
    """Fit the score cutoffs that best separate the outcomes, and label the resulting strata.

    Writes the cutoffs and labels to ``risk_strata.parquet``.
    """
    strata_df = materialise_summary(
        fit_strata(score_distribution(read_outcomes(spark, data_dir)), settings)
    )
    write_parquet(
        strata_df,
        f"{resolve_output_folder(spark, output_dir, 'strata')}/risk_strata.parquet",
    )
    return strata_df.drop("group_rows", "group_prevalence", "group_mean_score")


@job
def risk_group_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Report and rate the model's performance in each risk level. Writes ``risk_groups.csv`` and ``.json``."""
    outcomes_df = read_outcomes(spark, data_dir).withColumn(
        "risk_level", RISK_LEVELS.label("score")
    )
    metrics_df = fairness.compute_risk_level_metrics(outcomes_df, threshold)
    return write_level_metrics(
        metrics_df, resolve_output_folder(spark, output_dir, "risk-groups")
    )


def write_level_metrics(metrics_df: DataFrame, folder: str) -> DataFrame:
    """Write a table with one row per risk level as CSV and as JSON keyed by level."""
    metrics_df = materialise_summary(metrics_df)
    write_csv(metrics_df, f"{folder}/risk_groups.csv")
    write_report(
        metrics_df.sparkSession,
        f"{folder}/risk_groups.json",
        {"risk_groups": collect_as_dict(metrics_df, "risk_level")},
    )
    return metrics_df


@job
def risk_level_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of every feature by risk level and outcome."""
    outcomes_df = read_patient_outcomes(spark, data_dir).withColumn(
        "risk_level", RISK_LEVELS.label("score")
    )
    with cached(outcomes_df.select("risk_level", "label", *FEATURES)) as patients_df:
        return materialise_summary(
            histograms.compute_value_profiles(patients_df, FEATURES, "risk_level")
        )


@job
def score_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the risk score overall and by outcome, risk level and sex."""
    score = F.col("score")
    risk_level = RISK_LEVELS.label("score")
    factors = {
        "all": {OVERALL: F.lit(True)},
        "outcome": label_conditions("target"),
        "risk_level": {name: risk_level == name for name in RISK_LEVELS.labels},
        "sex": label_conditions("sex"),
    }
    scores_by_group = {
        (factor, name): F.when(conditions[name], score)
        for factor, conditions in factors.items()
        for name in conditions
    }
    with cached(
        read_patient_outcomes(spark, data_dir).selectExpr(
            "score", "label AS target", "sex"
        )
    ) as outcomes_df:
        summary_df = materialise_summary(
            profiling.describe(
                outcomes_df, scores_by_group, ["factor", "group_name"], ["median_value"]
            )
        )
    stat_columns = [
        F.col(f"{name}_value").alias(f"{name}_score")
        for name in ("mean", "median", "std", "min", "max")
    ]
    return summary_df.where("n_values > 0").select(
        "factor", "group_name", F.col("n_values").alias("n_rows"), *stat_columns
    )


@job
def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the risk score by risk level and by sex."""
    level_conditions = {
        name: RISK_LEVELS.label("score") == name for name in RISK_LEVELS.labels
    }
    with cached(
        read_patient_outcomes(spark, data_dir).select("score", "sex")
    ) as outcomes_df:
        box_stats_df = materialise_summary(
            outliers.compute_box_plot_statistics(
                outcomes_df, ["score"], level_conditions | label_conditions("sex")
            )
        )
    factor = F.when(
        F.col("group_name").isin(*level_conditions), "risk_level"
    ).otherwise("sex")
    return (
        box_stats_df.where("n_rows > 0")
        .select(factor.alias("factor"), "*")
        .drop("feature", "n_values")
    )


@job
def score_histograms(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DECISION_THRESHOLD,
    n_bins: int = 49,
) -> DataFrame:
    """Count outcomes, false positives and false negatives in shared equal-width score bins."""
    edges = Grid(size=n_bins, divisor=n_bins)
    aggregates = confusion_counts(threshold)
    counts_df = (
        read_outcomes(spark, data_dir)
        .groupBy(edges.last_up_to("score").alias("bin_no"))
        .agg(*alias_columns(aggregates))
    )
    return complete_key_combinations(
        counts_df, {"bin_no": range(n_bins)}, zero=aggregates
    ).select(
        "bin_no",
        edges.point("bin_no").alias("lower_edge"),
        edges.point(F.col("bin_no") + 1).alias("upper_edge"),
        (F.col("tn") + F.col("fp")).alias("n_healthy"),
        (F.col("tp") + F.col("fn")).alias("n_disease"),
        F.col("fp").alias("n_false_positive"),
        F.col("fn").alias("n_false_negative"),
    )
