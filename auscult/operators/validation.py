"""Clinical range validation: flag, nullify or clip out-of-range values, and reject invalid tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.clinical import CLINICAL_RANGES, EXAM_COLUMNS, MEASURES
from auscult.errors import InvalidInputError
from auscult.functions.columns import (
    any_of,
    clip,
    column,
    finite_or_null,
    count_true,
    is_missing,
    null_outside,
)
from auscult.functions.repairs import REPAIRS
from auscult.operators.reshaping import aggregate_to_rows
from auscult.operators.summaries import ObservedMetrics

Ranges = Mapping[str, tuple[float, float]]

LATE_AFTER_HOURS = 24


def is_missing_cell(df: DataFrame, name: str) -> Column:
    """Flag missing values in a column of any data type."""
    is_floating_point = df.schema[name].dataType.simpleString() in ("float", "double")
    return is_missing(name) if is_floating_point else F.isnull(column(name))


def is_incomplete(exams_df: DataFrame) -> Column:
    """Flag raw exams with at least one missing clinical value."""
    return any_of(is_missing_cell(exams_df, name) for name in EXAM_COLUMNS)


def is_implausible(measures: Sequence[str] = MEASURES) -> Column:
    """Flag rows where a finite raw reading of any of the measures is outside its clinical range."""
    return any_of(
        ~REPAIRS[name].reading().between(*CLINICAL_RANGES[name]) for name in measures
    )


def is_late() -> Column:
    """Flag exams received more than ``LATE_AFTER_HOURS`` after they took place."""
    return (
        F.unix_micros("received_at") - F.unix_micros("examined_at")
        > LATE_AFTER_HOURS * 3600 * 10**6
    )


def nullify_out_of_range(df: DataFrame, ranges: Ranges = CLINICAL_RANGES) -> DataFrame:
    """Replace missing and out-of-range values with null."""
    return df.withColumns(
        {name: null_outside(name, *bounds) for name, bounds in ranges.items()}
    )


def clip_to_ranges(df: DataFrame, ranges: Ranges = CLINICAL_RANGES) -> DataFrame:
    """Clip finite values to their ranges, counting clipped values in ``n_clipped``. Missing values become null."""
    values = {name: finite_or_null(name) for name in ranges}
    clipped = {name: clip(values[name], *bounds) for name, bounds in ranges.items()}
    return df.withColumns(
        clipped
        | {"n_clipped": count_true(clipped[name] != values[name] for name in ranges)}
    )


def validate_ranges(df: DataFrame, ranges: Ranges = CLINICAL_RANGES) -> DataFrame:
    """Count missing and out-of-range values, one row per measure. A measure passes if it has neither."""
    checks = {}
    for name, (low, high) in ranges.items():
        value = finite_or_null(name)
        checks[name] = {
            "min_allowed": float(low),
            "max_allowed": float(high),
            "n_missing": F.count_if(value.isNull()),
            "n_below": F.count_if(value < low),
            "n_above": F.count_if(value > high),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }
    return aggregate_to_rows(df, "measure", checks).withColumn(
        "passed", F.expr("n_missing + n_below + n_above = 0")
    )


class Validation:
    """Range and completeness checks evaluated while ``rows`` is written.

    Measures must be in range, and the ``without_gaps`` columns must have no missing values.
    """

    def __init__(
        self,
        df: DataFrame,
        without_gaps: Sequence[str] = (),
        ranges: Ranges = CLINICAL_RANGES,
    ):
        checks = {
            name: {
                "n_missing": F.count_if(is_missing_cell(df, name)),
                "n_outside": (
                    F.count_if(~column(name).between(*ranges[name]))
                    if name in ranges
                    else 0
                ),
            }
            for name in df.columns
            if name in ranges or name in without_gaps
        }
        self._without_gaps = without_gaps
        self._figures = ObservedMetrics()
        self.rows = self._figures.watch(df, checks)

    def require_passed(self) -> dict:
        """Return the counts per column, or raise if any check failed. Call after ``rows`` has been written."""
        counts_by_column = self._figures.result()
        failures = {
            name: counts
            for name, counts in counts_by_column.items()
            if counts["n_outside"]
            or (name in self._without_gaps and counts["n_missing"])
        }
        if failures:
            raise InvalidInputError(f"Validation failed: {failures}")
        return counts_by_column
