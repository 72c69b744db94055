"""Distributions of measures, categories and scores, overall and by outcome."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.clinical import (
    MAIN_MEASURES,
    PRESSURES,
    RISK_FACTORS,
    SCORES,
    STANDARD_LABELS,
)
from auscult.functions import groups
from auscult.functions.columns import columns_by_name, encode, is_finite, recode
from auscult.operators import histograms, outliers, profiling
from auscult.operators.reshaping import explode_by_factor, unpivot_finite_by_name
from auscult.sources.tables import read_cohort, read_features, read_labelled_features

# The pressure-by-age interactions are stepwise, so the default bandwidth would oversmooth them.
BANDWIDTH_FACTORS = {"systolic_age_risk": 0.6, "diastolic_age_risk": 0.6}


@job
def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each categorical column to reveal missing values, nonstandard spellings and unused labels."""
    return profiling.value_counts(read_cohort(spark, data_dir), STANDARD_LABELS)


@job
def outcome_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each standard label of each risk factor with the outcome."""
    cohort = read_cohort(spark, data_dir).withColumn(
        "target", encode("target", STANDARD_LABELS["target"])
    )
    labels = {name: groups.standard_label_or_null(name) for name in RISK_FACTORS}
    exploded = explode_by_factor(cohort.dropna(subset="target"), labels, ["target"])
    crosstabs = profiling.compute_outcome_crosstab(exploded, ["factor", "group_name"])
    return crosstabs.withColumnsRenamed(
        {"factor": "column_name", "group_name": "category"}
    )


@job
def clinical_group_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients with and without disease by age band, BMI class and blood pressure category."""
    factors = {
        "age_group": groups.AGE_BANDS.label("age_years"),
        "bmi_group": groups.OBESITY_CLASSES.label("bmi"),
        "bp_group": groups.measured_pressure_category(
            *PRESSURES, groups.HYPERTENSION_STAGES
        ),
    }
    exploded = explode_by_factor(
        read_labelled_features(spark, data_dir), factors, ["target"]
    )
    return profiling.compute_outcome_crosstab(exploded, ["factor", "group_name"]).drop(
        "pct_no_disease"
    )


@job
def histograms_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each main measure per outcome: 20 bins for age and 30 for the others."""
    values = _read_values_by_outcome(spark, data_dir, MAIN_MEASURES)
    return histograms.compute_histograms(values, ["feature", "target"], _n_bins()).drop(
        "upper_edge"
    )


@job
def population_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each main measure over all patients, including those with an unknown outcome."""
    values = unpivot_finite_by_name(read_features(spark, data_dir), MAIN_MEASURES)
    return histograms.compute_histograms(values, ["feature"], _n_bins()).drop("density")


@job
def box_stats_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each main measure, overall and per outcome."""
    group_conditions = {groups.OVERALL: F.lit(True)} | groups.label_conditions("target")
    box_stats = outliers.compute_box_plot_statistics(
        read_features(spark, data_dir), MAIN_MEASURES, group_conditions
    )
    return box_stats.where("n_values > 0").drop("n_rows")


@job
def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each engineered score per outcome, evaluated at 200 points."""
    bandwidth_factor = recode("feature", BANDWIDTH_FACTORS, otherwise=1.0)
    return histograms.compute_density_curves(
        _read_values_by_outcome(spark, data_dir, SCORES),
        ["feature", "target"],
        bandwidth_factor,
    )


@job
def score_quintile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disease rate per quintile of each engineered score; it should increase for a predictive score."""
    bins = histograms.compute_quantile_bins(
        read_labelled_features(spark, data_dir), SCORES, 5, "target"
    )
    return bins.selectExpr(
        "feature",
        "bin_no",
        "lower_edge",
        "upper_edge",
        "n AS n_rows",
        "pos / n AS disease_rate",
    )


@job
def score_means_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean additive score and disease rate by cholesterol and glucose level; both should increase."""
    score_column = "low_risk_paradox_score"
    patients = read_labelled_features(spark, data_dir).where(is_finite(score_column))
    return (
        explode_by_factor(
            patients,
            columns_by_name(["cholesterol_level", "glucose_level"]),
            [score_column, "target"],
        )
        .groupBy("factor", F.col("group_name").cast("int").alias("level_code"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(score_column).alias("mean_score"),
            F.avg("target").alias("disease_rate"),
        )
    )


def _n_bins() -> Column:
    return recode("feature", {"age_years": 20}, otherwise=30)


def _read_values_by_outcome(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> DataFrame:
    patients = read_labelled_features(spark, data_dir).withColumn(
        "target", F.col("target").cast("int")
    )
    return unpivot_finite_by_name(patients, columns, ["target"])
