"""Model audit report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from auscult.catalog import job
from auscult.clinical import DECISION_THRESHOLD
from auscult.operators import curves
from auscult.operators.execution import cached
from auscult.plans.audit import calibration, discrimination, fairness, risk_groups
from auscult.plans.reporting import section_of, write_sections
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import read_patient_outcomes


@job
def responsible_ai_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Audit production scores: fairness, errors, risk groups, calibration, discrimination and clinical utility.

    Writes one folder per section and returns the table of contents. Predictions are joined to
    patients once, and Spark reuses the cached join for every job.
    """
    folder = resolve_output_folder(spark, output_dir, "audit")
    build_section = partial(section_of, spark, data_dir)
    build_threshold_section = partial(build_section, threshold=threshold)
    with cached(read_patient_outcomes(spark, data_dir)) as outcomes_df:
        distribution = curves.score_distribution(outcomes_df).stored()
        sections = {
            "fairness": build_section(fairness.subgroup_matrix)
            | build_threshold_section(
                fairness.fairness_by_group,
                fairness.fairness_gaps,
                fairness.diagnostics_by_group,
            ),
            "errors": build_threshold_section(
                fairness.error_feature_profile, fairness.error_rates_by_risk_level
            ),
            "risk_groups": build_section(
                risk_groups.risk_level_profiles, risk_groups.score_distribution_summary
            )
            | build_section(risk_groups.score_box_stats)
            | build_threshold_section(risk_groups.score_histograms)
            | build_threshold_section(
                risk_groups.risk_group_metrics, output_dir=f"{folder}/risk_groups"
            ),
            "calibration": build_section(
                calibration.calibration_curves_by_group,
                calibration.probability_loss_by_group,
            ),
            "discrimination": {
                "roc_curve": lambda: curves.roc_points(distribution),
                "precision_recall_curve": lambda: curves.precision_recall_points(
                    distribution
                ),
                "choose_threshold": lambda: curves.best_threshold(distribution),
            },
            "clinical_utility": build_section(
                discrimination.decision_curve, discrimination.threshold_sweep
            ),
        }
        return write_sections(spark, sections, folder)
