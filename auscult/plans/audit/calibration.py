"""Jobs that evaluate the probability calibration of scores and fit calibrators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.functions import groups
from auscult.functions.classification import log_loss, squared_error
from auscult.operators import calibration
from auscult.operators.reshaping import explode_by_factor
from auscult.operators.summaries import materialise_summary
from auscult.sources.sinks import write_parquet, write_report
from auscult.sources.storage import checkpoint_dataframe, resolve_output_folder
from auscult.sources.tables import read_candidate_scores, read_patient_outcomes


@job
def fit_isotonic_calibrator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an isotonic regression per candidate model and apply it to each distinct test score.

    Writes the curves' breakpoints to ``isotonic_curves.parquet``.
    """
    calibration_df, test_df = _split_holdout_counts(
        calibration.score_counts(read_candidate_scores(spark, data_dir), ["holdout"])
    )
    path = f"{resolve_output_folder(spark, output_dir, 'calibration')}/isotonic_curves.parquet"
    curves_df = write_parquet(calibration.fit_isotonic(calibration_df), path)
    calibrated_df = calibration.apply_isotonic(test_df, curves_df, "calibrated")
    return calibrated_df.selectExpr(
        "model_name", "score AS base_score", "n AS n_rows", "calibrated"
    )


@job
def fit_beta_calibrator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the three beta calibration parameters per candidate model. Writes ``beta_parameters.parquet``."""
    scores_df = read_candidate_scores(spark, data_dir).where("holdout = 'cal'")
    parameters_df = calibration.fit_beta(
        scores_df.selectExpr("model_name", "score", "label AS pos", "1 AS n")
    )
    write_parquet(
        parameters_df,
        f"{resolve_output_folder(spark, output_dir, 'calibration')}/beta_parameters.parquet",
    )
    return parameters_df


@job
def select_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare candidate models by Brier score, uncalibrated and with isotonic and beta calibration.

    Writes the selected model and calibrator to ``calibrator.json``.
    """
    counts_df = checkpoint_dataframe(
        calibration.score_counts(read_candidate_scores(spark, data_dir), ["holdout"])
    )
    calibration_df, test_df = _split_holdout_counts(counts_df)
    calibrators = calibration.FittedCalibrators.fit(calibration_df)
    comparison_df = materialise_summary(
        calibration.brier_comparison(calibrators.apply(test_df))
    )
    if best_row := comparison_df.where("selected").first():
        best_calibrator = calibrators.calibrator(
            best_row.model_name, best_row.calibration_method
        )
        path = (
            f"{resolve_output_folder(spark, output_dir, 'calibration')}/calibrator.json"
        )
        write_report(
            spark,
            path,
            {
                "model_name": best_row.model_name,
                "brier": best_row.brier,
                **best_calibrator._asdict(),
            },
        )
    return comparison_df


@job
def calibration_curve_quantile(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compare each candidate model's mean test score with the observed disease rate in quantile bins."""
    scores_df = read_candidate_scores(spark, data_dir).where("holdout = 'test'")
    return calibration.quantile_reliability_curve(scores_df, ["model_name"], n_bins)


@job
def calibration_curves_by_group(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed risk in equal-width bins, overall and by sex, risk level and age."""
    factors = _basic_factors() | {"age_group": groups.LIFE_STAGES.label("age_years")}
    exploded_df = explode_by_factor(
        read_patient_outcomes(spark, data_dir), factors, ["score", "label"]
    )
    return calibration.reliability_curve(exploded_df, ["factor", "group_name"], n_bins)


@job
def probability_loss_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score and log loss overall, by sex and by risk level."""
    return (
        explode_by_factor(
            read_patient_outcomes(spark, data_dir), _basic_factors(), ["score", "label"]
        )
        .groupBy("factor", "group_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(squared_error()).alias("brier"),
            F.avg(log_loss()).alias("log_loss"),
        )
    )


def _basic_factors() -> dict[str, Column]:
    return {
        "all": F.lit(groups.OVERALL),
        "sex": groups.standard_label("sex"),
        "risk_level": groups.RISK_LEVELS.label("score"),
    }


def _split_holdout_counts(counts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return counts_df.where("holdout = 'cal'"), counts_df.where("holdout = 'test'")
