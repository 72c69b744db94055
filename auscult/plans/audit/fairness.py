"""Jobs for fairness metrics and error analysis across patient groups and clinics."""

from pyspark.sql import DataFrame, SparkSession

from auscult.catalog import job
from auscult.clinical import DECISION_THRESHOLD, PRESSURES
from auscult.functions import groups
from auscult.functions.classification import error_conditions
from auscult.operators import fairness
from auscult.operators.curves import performance, score_distribution
from auscult.operators.execution import cached
from auscult.operators.outliers import compute_box_plot_statistics
from auscult.operators.reshaping import complete_key_combinations
from auscult.operators.summaries import materialise_summary
from auscult.sources.tables import read_outcomes, read_patient_outcomes, read_table


@job
def fairness_by_group(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compare true positive, false negative and false positive rates by sex, age group and blood pressure category."""
    return fairness.error_rates_by_group(
        read_patient_outcomes(spark, data_dir), threshold
    )


@job
def fairness_gaps(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Pass or fail each factor on the false negative rate gap between its worst and best groups."""
    return fairness.compute_miss_rate_gaps(
        fairness_by_group(spark, data_dir, threshold)
    )


@job
def diagnostics_by_group(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compare discrimination and predictive values across the protected groups.

    Equal AUCs with unequal false negative rates suggest the cause is the shared threshold, not the model.
    """
    exploded_df = fairness.explode_protected_groups(
        read_patient_outcomes(spark, data_dir)
    )
    metrics_df = performance(
        score_distribution(exploded_df, ["factor", "group_name"]), threshold
    )
    return metrics_df.select(
        "factor",
        "group_name",
        "n_rows",
        "auc",
        "brier",
        "sensitivity",
        "specificity",
        "ppv",
        "npv",
    )


@job
def subgroup_matrix(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute AUC and sensitivity by age group and systolic pressure class to find underperforming subgroups."""
    dimensions = {
        "age_group": groups.SUBGROUP_AGES.label("age_years"),
        "bp_class": groups.SYSTOLIC_CLASSES.label("systolic_bp"),
    }
    outcomes_df = (
        read_patient_outcomes(spark, data_dir)
        .withColumns(dimensions)
        .dropna(subset=list(dimensions))
    )
    key_values = {
        "age_group": groups.SUBGROUP_AGES.labels,
        "bp_class": groups.SYSTOLIC_CLASSES.labels,
    }
    metrics_df = fairness.compute_subgroup_performance(
        outcomes_df, list(key_values), threshold
    ).drop("brier", "specificity")
    return complete_key_combinations(
        metrics_df, key_values, zero=["n_rows", "n_disease"]
    )


@job
def clinic_validation(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Evaluate discrimination, calibration and sensitivity for every clinic in the ``clinics`` table."""
    outcomes_df = read_outcomes(spark, data_dir).where("clinic_id IS NOT NULL")
    metrics_df = fairness.compute_subgroup_performance(
        outcomes_df, ["clinic_id"], threshold
    )
    clinics_df = read_table(spark, data_dir, "clinics").select("clinic_id", "area")
    return clinics_df.join(metrics_df, "clinic_id", "left").fillna(
        0, ["n_rows", "n_disease"]
    )


@job
def error_rates_by_risk_level(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Summarise correct predictions, false positives and false negatives, overall and per risk level."""
    risk_level = groups.RISK_LEVELS.label("score")
    outcomes_df = read_outcomes(spark, data_dir).withColumn(
        "risk_level", groups.explode_with_overall(risk_level)
    )
    return fairness.compute_error_breakdown(outcomes_df, ["risk_level"], threshold)


@job
def error_feature_profile(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute box plot statistics of age and blood pressure for correct, false positive and false negative cases."""
    columns = ("age_years", *PRESSURES)
    with cached(
        read_patient_outcomes(spark, data_dir).select("score", "label", *columns)
    ) as patients_df:
        box_stats_df = materialise_summary(
            compute_box_plot_statistics(
                patients_df, columns, error_conditions(threshold)
            )
        )
    return box_stats_df.where("n_rows > 0").selectExpr(
        "group_name AS error_type", "* EXCEPT (group_name)"
    )
