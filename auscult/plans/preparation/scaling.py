"""Outlier capping, scaling and encoding. Each job saves its fitted parameters for reuse on new data."""

from pyspark.sql import DataFrame, SparkSession

from auscult.catalog import job
from auscult.clinical import FEATURES, LABEL_COLUMNS, MEASURES, SCORES
from auscult.operators import outliers, scaling
from auscult.operators.encoding import LabelEncoder, fit_label_table
from auscult.sources.sinks import write_parquet, write_report
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import read_cohort, read_features


@job
def cap_outliers_iqr(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reach: float = outliers.DEFAULT_IQR_FACTOR,
) -> DataFrame:
    """Cap each feature at ``reach`` times the IQR below Q1 and above Q3, and return a capping summary.

    Writes the capped table to ``capped.parquet``.
    """
    patients = read_features(spark, data_dir)
    caps = outliers.fit_caps(patients, FEATURES, reach)
    write_parquet(
        outliers.apply_caps(patients, caps),
        f"{resolve_output_folder(spark, output_dir, 'capping')}/capped.parquet",
    )
    return outliers.summarise_capping(patients, caps)


@job
def scale_robust(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale measures using their median and IQR, setting missing values to 0. Writes ``scaler.json``."""
    return _scale_columns(
        read_cohort(spark, data_dir), MEASURES, "robust", output_dir, fill=True
    )


@job
def scale_standard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise measures to z-scores using the population standard deviation. Writes ``scaler.json``."""
    return _scale_columns(
        read_cohort(spark, data_dir), MEASURES, "standard", output_dir
    )


@job
def scale_quantile_normal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quantile-transform the four skewed scores to a standard normal distribution. Writes ``scaler.json``."""
    return _scale_columns(
        read_features(spark, data_dir), SCORES, "quantile", output_dir
    )


@job
def scale_by_skew(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale each measure with a method chosen by skewness. Writes each method and skewness to ``scaler.json``."""
    return _scale_columns(read_cohort(spark, data_dir), MEASURES, "by_skew", output_dir)


@job
def label_encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode each categorical column in alphabetical order. Writes the mappings to ``labels.parquet``."""
    labels = read_cohort(spark, data_dir).select("patient_id", *LABEL_COLUMNS)
    path = f"{resolve_output_folder(spark, output_dir, 'encoding')}/labels.parquet"
    return LabelEncoder.of(
        write_parquet(fit_label_table(labels, LABEL_COLUMNS), path)
    ).encode(labels, LABEL_COLUMNS)


def _scale_columns(
    patients: DataFrame,
    columns: tuple[str, ...],
    method: str,
    output_dir: str | None,
    fill: bool = False,
) -> DataFrame:
    spark = patients.sparkSession
    scaler = scaling.fit_scaler(patients, dict.fromkeys(columns, method), fill)
    write_report(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'scaling')}/scaler.json",
        scaler.to_dict(),
    )
    return scaler.transform(patients.select("patient_id", *columns))
