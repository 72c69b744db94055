"""Data quality reports for raw and decoded records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.clinical import EXAM_COLUMNS, PRESSURES
from auscult.functions.columns import recode
from auscult.functions.groups import OVERALL
from auscult.operators import cleaning, profiling
from auscult.operators.imputation import fit_medians
from auscult.operators.reshaping import unpivot
from auscult.operators.summaries import materialise_summary
from auscult.operators.validation import (
    is_implausible,
    is_incomplete,
    is_late,
    validate_ranges,
)
from auscult.sources.sinks import write_report
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import read_cohort, read_exams, read_table


@job
def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each raw column's type, missing values and distinct values. Writes ``data_quality.json``."""
    exams = read_exams(spark, data_dir).select(*EXAM_COLUMNS)
    profile = materialise_summary(profiling.profile_column_quality(exams, EXAM_COLUMNS))
    column_stats = profile.collect()
    report = profiling.build_shape_report(
        exams,
        column_stats[0].n_rows,
        {row.column_name: row.n_missing for row in column_stats},
    )
    write_report(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'quality')}/data_quality.json",
        report,
    )
    return profile


@job
def describe_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the raw columns to reveal invalid values."""
    columns = {(name,): F.col(name) for name in EXAM_COLUMNS}
    return profiling.describe(read_exams(spark, data_dir), columns, ["column_name"])


@job
def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns in a single scan, with sketches for quartiles and distinct counts."""
    return profiling.sketch_columns(read_exams(spark, data_dir), EXAM_COLUMNS)


@job
def pressure_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, mistyped, rescaled, swapped, rejected and valid raw blood pressure readings."""
    return cleaning.repair_counts(read_exams(spark, data_dir), PRESSURES).selectExpr(
        "measure",
        "n_missing AS n_null",
        "n_nonpositive",
        "n_extreme",
        "n_decimal",
        "n_single_digit",
        "n_rescaled",
        "n_swapped",
        "n_too_low + n_too_high AS n_out_of_range",
        "n_valid",
        "mean_valid",
    )


@job
def body_measure_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw heights, weights and ages that are repaired or rejected, and summarise the valid values."""
    exams = read_exams(spark, data_dir)
    measures = ("height", "weight", "age_years")
    medians = fit_medians(cleaning.valid_measures(exams, measures), measures)
    return cleaning.repair_counts(exams, measures).select(
        "measure",
        "n_missing",
        "n_nonpositive",
        "n_rescaled",
        "n_too_low",
        "n_too_high",
        "n_valid",
        "mean_valid",
        recode("measure", medians).cast("double").alias("median_valid"),
        "std_valid",
    )


@job
def range_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each cohort measure against its clinical range; all must pass before modelling."""
    return validate_ranges(read_cohort(spark, data_dir))


@job
def clinic_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, implausible, duplicate and late exams by clinic, by area and overall.

    Duplicates are counted as total minus deduplicated exams, which avoids shuffling all copies of a row to one
    partition. Clinic names are joined only after aggregation.
    """
    exams = read_exams(spark, data_dir)
    totals = exams.groupBy("clinic_id").agg(
        F.count("*").alias("n_exams"),
        F.count_if(is_incomplete(exams)).alias("n_incomplete"),
        F.count_if(is_implausible()).alias("n_implausible"),
        F.count_if(is_late()).alias("n_late"),
    )
    deduplicated_counts = (
        cleaning.nan_as_null(exams, EXAM_COLUMNS)
        .groupBy(*EXAM_COLUMNS)
        .agg(F.min_by("clinic_id", "id").alias("clinic_id"))
        .groupBy("clinic_id")
        .agg(F.count("*").alias("n_original"))
    )
    counts = totals.unionByName(deduplicated_counts, allowMissingColumns=True)
    clinics = read_table(spark, data_dir, "clinics")
    enriched_counts = counts.join(clinics, "clinic_id", "left").fillna(
        "Unknown", ["clinic_name", "area"]
    )
    scopes = {
        "clinic": F.col("clinic_name"),
        "area": F.col("area"),
        "all": F.lit(OVERALL),
    }
    return (
        unpivot(enriched_counts, scopes, "scope", "group_name", keep=counts.columns)
        .groupBy("scope", "group_name")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_exams", "n_incomplete", "n_implausible")
            ],
            (F.sum("n_exams") - F.zeroifnull(F.sum("n_original"))).alias("n_duplicate"),
            F.sum("n_late").alias("n_late"),
        )
    )
