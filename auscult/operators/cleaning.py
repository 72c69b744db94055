"""Clean and decode raw exams: deduplication, unit repairs and data quality metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.clinical import (
    CLINICAL_RANGES,
    EXAM_CODES,
    EXAM_COLUMNS,
    MEASURES,
    PRESSURES,
    STANDARD_LABELS,
)
from auscult.functions.columns import (
    alias_columns,
    column,
    finite_or_null,
    null_outside,
    recode,
)
from auscult.functions.parsing import parse_decimal
from auscult.functions.repairs import REPAIRS
from auscult.operators.reshaping import aggregate_to_rows
from auscult.operators.summaries import ObservedMetrics


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string or numeric columns to double. Unparseable and non-finite values become null."""
    string_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    parsed_df = df.withColumns(
        {name: parse_decimal(column(name)) for name in string_cols}
    )
    return parsed_df.withColumns({name: finite_or_null(name) for name in columns})


def nan_as_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null so that both are treated as the same missing value."""
    float_cols = [
        name
        for name, dtype in df.dtypes
        if name in columns and dtype in ("float", "double")
    ]
    return df.withColumns(
        {name: F.nanvl(column(name), F.lit(None)) for name in float_cols}
    )


def deduplicate_records(
    df: DataFrame, columns: Sequence[str] = EXAM_COLUMNS, key: str = "id"
) -> DataFrame:
    """Deduplicate on ``columns``, returning each group's smallest key and its row count as ``n_copies``.

    Partial aggregation collapses duplicates before the shuffle, so heavily repeated records do not create hot keys.
    """
    return (
        nan_as_null(df, columns)
        .groupBy(*columns)
        .agg(F.min(key).alias(key), F.count("*").alias("n_copies"))
    )


def clean_exams(
    exams_df: DataFrame, metrics: ObservedMetrics | None = None
) -> DataFrame:
    """Deduplicate exams, repair their measures, null out implausible values and map codes to labels.

    Once the result is written, ``metrics`` holds the counts of rows kept and dropped and of values affected per rule.
    """
    repaired_df = _with_repairs(deduplicate_records(exams_df), MEASURES)
    if metrics:
        row_counts = {
            "kept": F.count("*"),
            "dropped_as_duplicates": F.zeroifnull(F.sum(F.col("n_copies") - 1)),
        }
        repaired_df = metrics.watch(
            repaired_df,
            {
                "rows": row_counts,
                "repairs": {name: _rule_counts(name) for name in MEASURES},
            },
        )
    return _decode_repaired_exams(repaired_df)


def decode_exams(exams_df: DataFrame) -> DataFrame:
    """Like :func:`clean_exams`, but without deduplication."""
    return _decode_repaired_exams(_with_repairs(exams_df, MEASURES))


def _decode_repaired_exams(repaired_df: DataFrame) -> DataFrame:
    labels = {
        name: recode(raw, dict(zip(codes, STANDARD_LABELS[name])))
        for name, (raw, codes) in EXAM_CODES.items()
    }
    return repaired_df.select(
        "id",
        *[F.col(f"{name}_valid").alias(name) for name in MEASURES],
        *alias_columns(labels),
    )


def valid_measures(
    exams_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the cleaned measures for every raw exam."""
    return _with_repairs(exams_df, measures).select(
        *[F.col(f"{name}_valid").alias(name) for name in measures]
    )


def repair_counts(exams_df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return one row per measure, with reading counts by magnitude and cleaning rule, and stats for valid values."""
    aggs = {}
    for name in measures:
        reading = F.col(f"{name}_read")
        aggs[name] = {
            "n_extreme": F.count_if(reading >= 1000),
            "n_decimal": F.count_if((reading >= 300) & (reading < 1000)),
            "n_single_digit": F.count_if((reading >= 1) & (reading < 10)),
            **_rule_counts(name),
            "mean_valid": F.avg(f"{name}_valid"),
            "std_valid": F.stddev(f"{name}_valid"),
        }
    return aggregate_to_rows(_with_repairs(exams_df, measures), "measure", aggs)


def _with_repairs(exams_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add a column per repair step for each measure: ``<measure>_read``, ``_rescaled``, ``_repaired`` and ``_valid``.

    Blood pressures are repaired as a pair: if systolic is below diastolic, they are exchanged and flagged ``swapped``.
    """
    has_pressure = any(name in PRESSURES for name in measures)
    reading_cols = {}
    rescaled_cols = {}
    repaired_cols = {}
    for name in dict.fromkeys([*measures, *(PRESSURES if has_pressure else ())]):
        rule = REPAIRS[name]
        reading = F.col(f"{name}_read")
        reading_cols[f"{name}_read"] = rule.reading()
        rescaled_cols[f"{name}_rescaled"] = rule.rescaled(reading)
        repaired_cols[f"{name}_repaired"] = F.coalesce(
            f"{name}_rescaled", null_outside(reading, *rule.kept)
        )
    repaired_df = (
        exams_df.withColumns(reading_cols)
        .withColumns(rescaled_cols)
        .withColumns(repaired_cols)
    )

    if has_pressure:
        systolic = F.col("systolic_bp_repaired")
        diastolic = F.col("diastolic_bp_repaired")
        is_swapped = systolic < diastolic
        repaired_df = repaired_df.withColumns(
            {
                "swapped": is_swapped,
                "systolic_bp_repaired": F.when(is_swapped, diastolic).otherwise(
                    systolic
                ),
                "diastolic_bp_repaired": F.when(is_swapped, systolic).otherwise(
                    diastolic
                ),
            }
        )
    valid_cols = {
        f"{name}_valid": null_outside(f"{name}_repaired", *CLINICAL_RANGES[name])
        for name in measures
    }
    return repaired_df.withColumns(valid_cols)


def _rule_counts(name: str) -> dict[str, Column]:
    """Build aggregates over :func:`_with_repairs` output that count a measure's readings affected by each rule."""
    reading, repaired, (low, high) = (
        F.col(f"{name}_read"),
        F.col(f"{name}_repaired"),
        CLINICAL_RANGES[name],
    )
    return {
        "n_missing": F.count_if(F.isnull(reading)),
        "n_nonpositive": F.count_if(reading <= 0),
        "n_rescaled": F.count(f"{name}_rescaled"),
        "n_swapped": F.count_if("swapped" if name in PRESSURES else F.lit(False)),
        "n_too_low": F.count_if(repaired < low),
        "n_too_high": F.count_if(repaired > high),
        "n_valid": F.count(f"{name}_valid"),
    }
