"""Feature correlation, association with the outcome, and multicollinearity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.clinical import (
    FEATURES,
    MAIN_MEASURES,
    RISK_FACTORS,
    SCORES,
    STANDARD_LABELS,
)
from auscult.functions import groups
from auscult.functions.columns import encode
from auscult.operators import association, information, redundancy
from auscult.operators.execution import run_concurrently
from auscult.operators.imputation import fill_missing, fit_medians
from auscult.operators.reshaping import complete_key_combinations
from auscult.operators.summaries import materialise_summary
from auscult.sources.sinks import write_csv
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import read_cohort, read_features, read_labelled_features


@job
def pair_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression for every ordered pair of main measures, overall and per outcome."""
    outcome = groups.standard_label("target")
    patients = read_features(spark, data_dir).withColumn(
        "group_name", groups.explode_with_overall(outcome)
    )
    regressions = redundancy.compute_pairwise_regressions(
        patients, MAIN_MEASURES, ["group_name"]
    ).drop("pearson_r")
    key_values = {
        "x_feature": MAIN_MEASURES,
        "y_feature": MAIN_MEASURES,
        "group_name": (groups.OVERALL, *STANDARD_LABELS["target"]),
    }
    return complete_key_combinations(regressions, key_values, zero=["n_rows"]).where(
        "x_feature != y_feature"
    )


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of main measures, using pairwise-complete rows."""
    regressions = redundancy.compute_pairwise_regressions(
        read_features(spark, data_dir), MAIN_MEASURES, with_diagonal=True
    )
    matrix = complete_key_combinations(
        regressions,
        {"x_feature": MAIN_MEASURES, "y_feature": MAIN_MEASURES},
        zero=["n_rows"],
    )
    return matrix.selectExpr(
        "x_feature AS feature_a", "y_feature AS feature_b", "n_rows", "pearson_r"
    )


@job
def rank_sum_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each main measure between outcome classes with a rank-sum test and an effect size."""
    return association.rank_sum_tests(
        read_labelled_features(spark, data_dir), MAIN_MEASURES, "target"
    )


@job
def chi_square_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each categorical risk factor against the outcome, and rate the association strength."""
    labels = {name: groups.standard_label_or_null(name) for name in RISK_FACTORS}
    outcome = encode("target", STANDARD_LABELS["target"])
    return association.chi_square_tests(read_cohort(spark, data_dir), labels, outcome)


@job
def score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate class separation metrics for each engineered score."""
    separation = association.class_separation(
        read_labelled_features(spark, data_dir), SCORES, "target"
    )
    return complete_key_combinations(
        separation.drop("pooled_d", "point_biserial_r"),
        {"feature": SCORES},
        zero=["n_rows"],
    )


@job
def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF); higher values indicate stronger multicollinearity."""
    return redundancy.compute_vif(read_features(spark, data_dir), FEATURES)


@job
def mutual_information_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mutual information between each feature and the outcome, using up to 20 quantile bins."""
    estimates = information.binned_mutual_information(
        read_labelled_features(spark, data_dir), FEATURES, "target"
    )
    return complete_key_combinations(
        estimates, {"feature": FEATURES}, zero=["n_rows", "n_bins"]
    )


@job
def mutual_information_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mutual information between each engineered score and the outcome, using k-nearest neighbours."""
    patients = read_labelled_features(spark, data_dir)
    estimates = information.knn_mutual_information(
        patients, SCORES, "target", "patient_id"
    )
    return complete_key_combinations(estimates, {"feature": SCORES}, zero=["n_rows"])


@job
def feature_screening_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the engineered scores by AUC, with their effect size, correlation and VIF.

    Missing values are imputed with the median first. Writes ``feature_screening.csv``, which adds mutual information.
    """
    patients = read_labelled_features(spark, data_dir)
    imputed = fill_missing(patients, fit_medians(patients, SCORES))
    separation, vif, mutual_info = run_concurrently(
        spark,
        [
            lambda: materialise_summary(
                association.class_separation(imputed, SCORES, "target")
            ),
            lambda: redundancy.compute_vif(imputed, SCORES).drop("n_rows"),
            lambda: materialise_summary(
                information.binned_mutual_information(imputed, SCORES, "target").drop(
                    "n_rows"
                )
            ),
        ],
    )
    metrics = vif.join(separation, "feature", "left").join(
        mutual_info, "feature", "left"
    )
    report = association.with_correlation_test(metrics, "point_biserial_r").selectExpr(
        "feature",
        "greatest(auc, 1 - auc) AS auc",
        "pooled_d AS cohens_d",
        "point_biserial_r",
        "p_value",
        "vif",
        "mutual_info",
    )
    rank_window = Window.orderBy(F.desc_nulls_last("auc"), "feature")
    ranked = materialise_summary(
        report.withColumn("auc_rank", F.row_number().over(rank_window))
    )
    write_csv(
        ranked,
        f"{resolve_output_folder(spark, output_dir, 'screening')}/feature_screening.csv",
    )
    return ranked.drop("mutual_info")
