"""Outlier detection and capping using Tukey's fences, a multiple of the interquartile range beyond the quartiles."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.columns import (
    any_of,
    columns_by_name,
    clip,
    column,
    finite_or_null,
    number,
    explode_records,
)
from auscult.operators.quantiles import QUARTILES, compute_exact_quantiles
from auscult.operators.reshaping import aggregate_to_rows

DEFAULT_IQR_FACTOR = 1.5

# A value must lie more than this beyond its fence to be an outlier, so rounding errors are not flagged.
FENCE_TOLERANCE = 1e-9


class Fences(NamedTuple):
    """A column's quartiles and Tukey fences. All fields are None if the column has no finite values."""

    q1: float | None = None
    median_value: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(
        cls, quartiles: Sequence[float], iqr_factor: float = DEFAULT_IQR_FACTOR
    ) -> "Fences":
        """Build fences ``iqr_factor`` interquartile ranges below Q1 and above Q3."""
        q1, median, q3 = quartiles
        return cls(
            q1, median, q3, q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1)
        )

    def as_caps(self) -> "Fences":
        """Return the capping limits, unset if the IQR is zero because capping would make the column constant."""
        return self if self.q1 != self.q3 else self._replace(lower=None, upper=None)

    def outlier_tests(self, value: Column) -> tuple[Column, Column]:
        """Return the predicates for outliers below the lower fence and above the upper fence."""
        return (
            number(self.lower) - value > FENCE_TOLERANCE,
            value - number(self.upper) > FENCE_TOLERANCE,
        )


def fit_fences[Name](
    df: DataFrame,
    columns: Mapping[Name, Column],
    iqr_factor: float = DEFAULT_IQR_FACTOR,
) -> dict[Name, Fences]:
    """Compute the fences of each named expression from the exact quartiles of its finite values."""
    quartiles = compute_exact_quantiles(df, columns, QUARTILES.values())
    return {
        name: (
            Fences.around(quartiles[name], iqr_factor)
            if name in quartiles
            else Fences()
        )
        for name in columns
    }


def fit_caps(
    df: DataFrame, columns: Sequence[str], iqr_factor: float = DEFAULT_IQR_FACTOR
) -> dict[str, Fences]:
    """Compute the capping limits for each column."""
    return {
        name: fences.as_caps()
        for name, fences in fit_fences(df, columns_by_name(columns), iqr_factor).items()
    }


def apply_caps(df: DataFrame, caps: Mapping[str, Fences]) -> DataFrame:
    """Clip outliers to their caps, leaving missing values and other columns unchanged."""
    capped_columns = {
        name: F.coalesce(
            clip(finite_or_null(name), limits.lower, limits.upper), column(name)
        )
        for name, limits in caps.items()
        if limits.lower is not None
    }
    return df.withColumns(capped_columns)


def capped_count_aggregates(caps: Mapping[str, Fences]) -> dict[str, Column]:
    """Build an aggregate per column that counts the values that would be capped."""
    return {
        name: F.count_if(any_of(limits.outlier_tests(finite_or_null(name))))
        for name, limits in caps.items()
    }


def summarise_capping(df: DataFrame, caps: Mapping[str, Fences]) -> DataFrame:
    """Return one row per ``feature`` with its caps, capped value counts, and mean before and after capping."""
    aggregates = {}
    for name, limits in caps.items():
        value, (q1, _, q3, lower, upper) = finite_or_null(name), map(number, limits)
        too_low, too_high = limits.outlier_tests(value)
        aggregates[name] = {
            "q1": q1,
            "q3": q3,
            "lower_cap": lower,
            "upper_cap": upper,
            "n_raised": F.count_if(too_low),
            "n_lowered": F.count_if(too_high),
            "mean_before": F.avg(value),
            "mean_after": F.avg(
                F.when(too_low, lower).when(too_high, upper).otherwise(value)
            ),
        }
    return aggregate_to_rows(df, "feature", aggregates)


def compute_box_plot_statistics(
    df: DataFrame, columns: Sequence[str], groups: Mapping[str, Column]
) -> DataFrame:
    """Compute box plot statistics per ``feature`` and ``group_name``. ``groups`` maps names to row predicates.

    The whiskers are the minimum and maximum within the fences. ``n_rows`` counts a group's rows, and
    ``n_values`` counts those with a finite value.
    """
    values = {name: finite_or_null(name) for name in columns}
    group_values = {
        (name, group): F.when(groups[group], values[name])
        for name in columns
        for group in groups
    }
    box_stats = []
    for (name, group), fences in fit_fences(df, group_values).items():
        value = group_values[name, group]
        inlier = F.when(~any_of(fences.outlier_tests(value)), value)
        box_stats.append(
            {
                "feature": name,
                "group_name": group,
                "n_rows": F.count_if(groups[group]),
                "n_values": F.count(value),
                **{
                    quartile: number(getattr(fences, quartile))
                    for quartile in QUARTILES
                },
                "whisker_low": F.min(inlier),
                "whisker_high": F.max(inlier),
                "n_outliers": F.count(value) - F.count(inlier),
            }
        )
    return df.agg(explode_records(box_stats))
