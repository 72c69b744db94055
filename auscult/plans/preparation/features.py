"""Feature engineering jobs, one per feature group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.clinical import LABEL_COLUMNS, MEASURES, PRESSURES, STANDARD_LABELS
from auscult.functions import groups, risk_scores
from auscult.functions.columns import alias_columns, all_of, is_finite
from auscult.operators import features
from auscult.operators.scaling import fit_scaler
from auscult.sources.tables import read_cohort, read_features


@job
def encode_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categorical labels as model codes and laboratory values, and derive BMI from height and weight."""
    lab_columns = risk_scores.laboratory_values()
    records = features.with_bmi(read_cohort(spark, data_dir), fill=True).withColumns(
        lab_columns
    )
    return features.with_model_codes(records).select(
        "patient_id", *LABEL_COLUMNS, *lab_columns, "bmi"
    )


@job
def pressure_age_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply systolic and diastolic risk by age risk, and apply robust scaling to both interaction terms."""
    interactions = risk_scores.pressure_age_risks()
    unscaled = (
        read_cohort(spark, data_dir)
        .where(all_of(map(is_finite, ("age_years", *PRESSURES))))
        .select(
            "patient_id",
            risk_scores.age_risk().alias("age_risk"),
            *alias_columns(interactions)
        )
    )
    return fit_scaler(unscaled, dict.fromkeys(interactions, "robust")).transform(
        unscaled
    )


@job
def metabolic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum metabolic syndrome indicators into a continuous score, and scale it with a method chosen by skewness."""
    score_column = "metabolic_syndrome_score"
    unscaled = (
        _read_fully_measured_patients(spark, data_dir)
        .where(
            all_of(
                F.col(column).isin(*STANDARD_LABELS[column])
                for column in ("cholesterol_level", "glucose_level")
            )
        )
        .select("patient_id", risk_scores.metabolic_burden().alias("raw_score"))
        .withColumn(score_column, F.col("raw_score"))
    )
    scaler = fit_scaler(unscaled, {score_column: "by_skew"}, pin_ends=False)
    method = (
        scaler.scales[score_column].rule if scaler.scales[score_column] else "standard"
    )
    return scaler.transform(unscaled).select(
        "patient_id", "raw_score", F.lit(method).alias("scaling"), score_column
    )


@job
def paradox_score(
    spark: SparkSession, data_dir: str, with_habits: bool = True
) -> DataFrame:
    """Sum clinical and lifestyle points to identify patients with many mild risks, then log-transform and scale."""
    unscaled = (
        _read_fully_measured_patients(spark, data_dir)
        .select("patient_id", risk_scores.additive_risk(with_habits).alias("raw_score"))
        .withColumn("low_risk_paradox_score", F.log1p("raw_score"))
    )
    return fit_scaler(unscaled, {"low_risk_paradox_score": "robust"}).transform(
        unscaled
    )


@job
def assign_clinical_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient an age band, a BMI class and a blood pressure category."""
    return read_features(spark, data_dir).select(
        "patient_id",
        groups.AGE_BANDS.label("age_years").alias("age_group"),
        groups.OBESITY_CLASSES.label("bmi").alias("bmi_group"),
        groups.pressure_category(*PRESSURES, groups.HYPERTENSION_STAGES).alias(
            "bp_group"
        ),
    )


def _read_fully_measured_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_bmi(
        read_cohort(spark, data_dir)
        .where(all_of(map(is_finite, MEASURES)))
        .where("height > 0")
    )
