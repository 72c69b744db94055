"""Batch scoring of raw clinic exams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.clinical import SCORES
from auscult.operators import features
from auscult.operators.cleaning import decode_exams
from auscult.operators.execution import split_codegen_stage
from auscult.operators.scoring import score_rows
from auscult.sources.fitted import load_scaler
from auscult.sources.packages import load_latest_package
from auscult.sources.requests import with_defaults
from auscult.sources.sinks import write_report
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import read_cohort, read_exams


@job
def score_raw_exams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scaling_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Repair each exam, derive the same features as in training, and score it with the latest model.

    The four scores are scaled using ``scaler.json`` in ``scaling_dir``. If ``scaling_dir`` is not given, the scaler is
    fitted on ``cohort`` and written to the output folder for later runs. Features that cannot be derived fall back to
    the model's defaults, so each exam is scored independently of the others.
    """
    package = load_latest_package(spark, model_dir or data_dir)
    if scaling_dir is None:
        scaling_dir = resolve_output_folder(spark, output_dir, "exam-scoring")
        scaler = features.fit_score_scaler(
            features.build_unscaled_features(read_cohort(spark, data_dir), "patient_id")
        )
        write_report(spark, f"{scaling_dir}/scaler.json", scaler.to_dict())
    decoded = decode_exams(read_exams(spark, data_dir))
    unscaled = features.build_unscaled_features(split_codegen_stage(decoded))
    scaled = load_scaler(spark, scaling_dir).transform(split_codegen_stage(unscaled))
    scored = score_rows(
        with_defaults(scaled, dict(zip(package.feature_names, package.defaults))),
        package,
    )
    return scored.select(
        "id",
        *SCORES,
        "n_defaulted",
        F.col("score").alias("probability"),
        "prediction",
        "risk_group",
    )
