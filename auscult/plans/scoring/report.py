"""Generate the audit report for a saved model."""

from pyspark.sql import DataFrame, SparkSession

from auscult.catalog import job
from auscult.clinical import PRESSURES
from auscult.operators import calibration, curves, fairness
from auscult.operators.execution import cached
from auscult.operators.scoring import score_rows
from auscult.operators.summaries import materialise_summary
from auscult.plans.reporting import write_sections
from auscult.sources.packages import load_latest_package
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import read_labelled_features


@job
def saved_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Audit the latest model before release: discrimination, calibration, clinical utility, risk groups and fairness.

    Labelled patients are scored once and evaluated using the model's own threshold and risk groups.
    Writes one folder per section and returns the table of contents.
    """
    package = load_latest_package(spark, model_dir or data_dir)
    patients_df = score_rows(read_labelled_features(spark, data_dir), package)
    columns = (
        "score",
        "target AS label",
        "risk_group AS risk_level",
        "sex",
        "age_years",
        *PRESSURES,
    )
    with cached(patients_df.selectExpr(*columns)) as scored_df:
        distribution = curves.score_distribution(scored_df).stored()
        group_rates_df = materialise_summary(
            fairness.error_rates_by_group(scored_df, package.threshold)
        )
        sections = {
            "discrimination": {
                "performance": lambda: curves.performance(
                    distribution, package.threshold
                ),
                "roc_curve": lambda: curves.roc_points(distribution),
                "precision_recall_curve": lambda: curves.precision_recall_points(
                    distribution
                ),
            },
            "calibration": {
                "calibration_curve": lambda: calibration.reliability_curve(
                    scored_df, keys=()
                )
            },
            "clinical_utility": {
                "threshold_sweep": lambda: curves.threshold_trade_offs(scored_df),
                "decision_curve": lambda: curves.net_benefit_curve(scored_df),
            },
            "risk_groups": {
                "metrics": lambda: fairness.compute_risk_level_metrics(
                    scored_df, package.threshold, package.risk_groups
                ),
                "error_rates": lambda: fairness.compute_error_breakdown(
                    scored_df, ["risk_level"], package.threshold
                ),
            },
            "fairness": {
                "by_group": lambda: group_rates_df,
                "gaps": lambda: fairness.compute_miss_rate_gaps(group_rates_df),
            },
        }
        return write_sections(
            spark, sections, resolve_output_folder(spark, output_dir, "model-audit")
        )
