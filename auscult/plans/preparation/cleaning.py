"""Record cleaning and missing value imputation."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from auscult.catalog import job
from auscult.clinical import LABEL_COLUMNS, MEASURES
from auscult.operators.cleaning import clean_exams
from auscult.operators.execution import run_concurrently
from auscult.operators.features import impute_records
from auscult.operators.imputation import fill_missing, fit_medians, fit_modes
from auscult.operators.summaries import ObservedMetrics, collect_as_dict
from auscult.operators.validation import Validation, clip_to_ranges, validate_ranges
from auscult.sources.sinks import write_parquet, write_report
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import read_cohort, read_exams


@job
def clean_exam_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate exams, repair data entry errors, set implausible measures to null and decode categorical codes.

    Writes ``cleaned.parquet``, and ``cleaning.json`` with the number of rows and values affected by each rule.
    """
    folder = resolve_output_folder(spark, output_dir, "cleaning")
    cleaned, report = clean_and_write_exams(read_exams(spark, data_dir), folder)
    write_report(spark, f"{folder}/cleaning.json", report)
    return cleaned


def clean_and_write_exams(exams: DataFrame, folder: str) -> tuple[DataFrame, dict]:
    """Clean exams, write them to ``cleaned.parquet`` and validate them. Returns the table and a cleaning report."""
    metrics = ObservedMetrics()
    validation = Validation(clean_exams(exams, metrics))
    cleaned = write_parquet(validation.rows, f"{folder}/cleaned.parquet")
    return cleaned, metrics.result() | {"validation": validation.require_passed()}


@job
def clip_to_clinical_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move every measure into its clinical range. Writes the changes per column to ``clipping.json``."""
    measures = read_cohort(spark, data_dir).select("patient_id", *MEASURES)
    checks = collect_as_dict(validate_ranges(measures), "measure")
    clipped_counts = {
        measure: check["n_below"] + check["n_above"]
        for measure, check in checks.items()
    }
    write_report(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'clipping')}/clipping.json",
        {"clipped": clipped_counts},
    )
    return clip_to_ranges(measures)


@job
def impute_median_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute measures with the median and categorical columns with the mode. Writes ``fill_values.json``."""
    cohort = read_cohort(spark, data_dir)
    medians, modes = run_concurrently(
        spark,
        [
            lambda: fit_medians(cohort, MEASURES),
            lambda: fit_modes(cohort, LABEL_COLUMNS),
        ],
    )
    fill_values = dict.fromkeys(MEASURES + LABEL_COLUMNS) | medians | modes
    write_report(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'imputation')}/fill_values.json",
        {"fills": fill_values},
    )
    return fill_missing(cohort, fill_values)


@job
def impute_chained(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing or implausible measures and invalid labels using chained regressions on all other columns.

    Writes ``imputed.parquet``, and ``imputation.json`` with missing counts, the fitted imputer and validation results.
    """
    imputed, imputer = impute_records(read_cohort(spark, data_dir))
    validation = Validation(imputed, without_gaps=imputer.columns)
    folder = resolve_output_folder(spark, output_dir, "imputation")
    written = write_parquet(validation.rows, f"{folder}/imputed.parquet")
    write_report(
        spark,
        f"{folder}/imputation.json",
        {"validation": validation.require_passed(), **asdict(imputer)},
    )
    return written
