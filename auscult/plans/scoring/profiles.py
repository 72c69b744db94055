"""Build per-patient risk profiles and export them in human-readable form."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.clinical import FEATURES, PRESSURES
from auscult.functions import groups
from auscult.functions.columns import decode
from auscult.operators.execution import run_concurrently
from auscult.operators.fairness import compute_risk_level_metrics
from auscult.operators.scoring import score_rows
from auscult.plans.audit.risk_groups import write_level_metrics
from auscult.sources.packages import load_latest_package
from auscult.sources.sinks import write_csv, write_parquet
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import (
    select_evaluable_rows,
    read_features,
    read_labelled_features,
    read_table,
)


@job
def build_risk_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every labelled patient with the latest model and flag whether the prediction is correct.

    Writes ``risk_profiles.parquet`` (including the features), ``risk_groups.csv`` and ``risk_groups.json``.
    """
    package = load_latest_package(spark, model_dir or data_dir)
    folder = resolve_output_folder(spark, output_dir, "profiles")
    profiles_df = score_rows(
        read_labelled_features(spark, data_dir), package
    ).selectExpr(
        "patient_id",
        "score AS risk_score",
        "risk_group AS risk_level",
        "threshold",
        "prediction AS predicted_disease",
        "int(target) AS actual_disease",
        "int(prediction = target) AS correct",
        *FEATURES,
    )
    saved_df = write_parquet(profiles_df, f"{folder}/risk_profiles.parquet")
    evaluable_df = select_evaluable_rows(saved_df, "risk_score", "actual_disease")
    write_level_metrics(
        compute_risk_level_metrics(
            evaluable_df, package.threshold, package.risk_groups
        ),
        folder,
    )
    return saved_df.drop(*FEATURES)


@job
def export_decoded_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export scored patients with codes mapped to labels and measurements binned into clinical groups.

    Writes ``profiles.parquet``, ``all.csv`` and one CSV folder per risk level, such as ``low.csv``.
    """
    predictions_df = read_table(spark, data_dir, "predictions").where(
        F.col("risk_score").between(0.0, 1.0)
    )
    coded_columns = ("sex", "smoking_status", "alcohol_intake", "physical_activity")
    profiles_df = predictions_df.join(
        read_features(spark, data_dir), "patient_id"
    ).select(
        "patient_id",
        "risk_score",
        "actual_disease",
        groups.RISK_LEVELS.label("risk_score").alias("risk_level"),
        *[groups.standard_label(name).alias(name) for name in coded_columns],
        decode("cholesterol_level", groups.CHOLESTEROL_CATEGORIES).alias(
            "cholesterol_category"
        ),
        decode("glucose_level", groups.GLUCOSE_CATEGORIES).alias("glucose_category"),
        groups.pressure_category(*PRESSURES).alias("bp_category"),
        groups.AGE_GROUPS.label("age_years").alias("age_group"),
        groups.BMI_GROUPS.label("bmi").alias("bmi_group"),
    )
    folder = resolve_output_folder(spark, output_dir, "export")
    saved_df = write_parquet(profiles_df, f"{folder}/profiles.parquet")
    dfs_by_level = {
        level.lower(): saved_df.where(F.col("risk_level") == level)
        for level in groups.RISK_LEVELS.labels
    }
    exports = {"all": saved_df} | dfs_by_level
    run_concurrently(
        spark,
        [
            partial(write_csv, df, f"{folder}/{name}.csv")
            for name, df in exports.items()
        ],
    )
    return saved_df
