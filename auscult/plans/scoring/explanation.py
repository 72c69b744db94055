"""Explain model predictions using per-feature contributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.clinical import DISPLAY_NAMES, FEATURES, SEED, STANDARD_LABELS
from auscult.errors import InvalidInputError
from auscult.functions.columns import recode
from auscult.operators.attribution import (
    contributions_by_value,
    importance_ranking,
    tree_contributions,
)
from auscult.operators.cleaning import coerce_numeric
from auscult.operators.scoring import score_rows
from auscult.operators.splitting import uniform_sample
from auscult.operators.summaries import materialise_summary, collect_as_dict
from auscult.sources.packages import load_latest_package
from auscult.sources.sinks import write_csv, write_report
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import read_features


@job
def explain_patients(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose each patient's margin under the latest model into a base value and per-feature contributions."""
    package = load_latest_package(spark, model_dir or data_dir)
    contributions_df = tree_contributions(
        read_features(spark, data_dir), package, ["patient_id"]
    )
    return contributions_df.select(
        "patient_id",
        "base_value",
        "margin",
        *[f"phi_{feature}" for feature in FEATURES],
    )


@job
def explain_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the latest model's features by their mean absolute contribution over all patients.

    Writes ``feature_importance.csv`` with display names, and the top ten features to ``top_features.json``.
    """
    ranking_df = materialise_summary(
        importance_ranking(explain_patients(spark, data_dir, model_dir), FEATURES)
    )
    display_df = ranking_df.withColumn("display_name", recode("feature", DISPLAY_NAMES))
    folder = resolve_output_folder(spark, output_dir, "importance")
    write_csv(display_df.coalesce(1), f"{folder}/feature_importance.csv")
    top_features = collect_as_dict(display_df.where("importance_rank <= 10"), "feature")
    write_report(spark, f"{folder}/top_features.json", {"top_features": top_features})
    return ranking_df


@job
def explain_by_feature_value(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, max_bins: int = 10
) -> DataFrame:
    """Summarise the latest model's contributions by binned feature value, showing how each feature affects risk.

    This is a tabular alternative to a beeswarm plot that covers all patients instead of a sample.
    """
    package = load_latest_package(spark, model_dir or data_dir)
    return contributions_by_value(read_features(spark, data_dir), package, max_bins)


@job
def explain_patient(
    spark: SparkSession, data_dir: str, patient_id: int, model_dir: str | None = None
) -> dict:
    """Explain one patient's score using display labels, with features sorted by descending absolute contribution."""
    package = load_latest_package(spark, model_dir or data_dir)
    patient_df = coerce_numeric(
        read_features(spark, data_dir).where(F.col("patient_id") == patient_id),
        FEATURES,
    )
    scored_df = score_rows(patient_df, package)
    row = tree_contributions(scored_df, package, scored_df.columns).first()
    if row is None:
        raise InvalidInputError(f"There is no patient {patient_id}")

    def decode_value(column: str, value: float | None) -> str | float | None:
        return dict(enumerate(STANDARD_LABELS.get(column, ()))).get(value, value)

    contributions = [
        {
            "feature": DISPLAY_NAMES[name],
            "value": decode_value(name, row[name]),
            "contribution": row[f"phi_{name}"],
        }
        for name in FEATURES
    ]
    return {
        "patient_id": patient_id,
        "probability": row.score,
        "risk_group": row.risk_group,
        "prediction": decode_value("target", row.prediction),
        "outcome": decode_value("target", row.target),
        "correct": row.prediction == row.target if row.target in (0, 1) else None,
        "base_value": row.base_value,
        "margin": row.margin,
        "contributions": sorted(
            contributions, key=lambda entry: -abs(entry["contribution"])
        ),
    }


@job
def sample_for_explanation(
    spark: SparkSession, data_dir: str, size: int = 6000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of patients that is small enough to plot."""
    patients_df = read_features(spark, data_dir).select(
        "patient_id", *FEATURES, "target"
    )
    return uniform_sample(patients_df, size, seed=seed)
