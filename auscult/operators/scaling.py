"""Feature scaling. All columns are fitted in shared scans; applying a fitted scaler is a projection."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from auscult.errors import InvalidInputError
from auscult.functions.columns import (
    columns_by_name,
    finite_or_null,
    number,
    safe_divide,
    has_multiple_values,
)
from auscult.functions.distributions import normal_quantile
from auscult.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    OrderStatistics,
    evenly_spaced_levels,
    compute_order_statistics,
    interpolation_ranks,
)
from auscult.operators.reshaping import unpivot_finite_by_name
from auscult.operators.summaries import collect_summary

SCALING_RULES = ("standard", "robust", "quantile", "by_skew")

REFERENCE_QUANTILE_LEVELS = evenly_spaced_levels(999)

# Quantile levels are clipped this far from 0 and 1, where the normal quantile is infinite.
QUANTILE_LEVEL_EPSILON = 1e-7

# Absolute skewness thresholds: standard scaling below the first, robust scaling up to the second.
MILD_SKEW, STRONG_SKEW = 0.5, 1.0


@dataclass(frozen=True)
class ColumnScale:
    """Scaling parameters for one column.

    'standard' and 'robust' are linear; 'quantile' uses the reference quantiles in ``landmarks``.
    """

    rule: str
    centre: float = 0.0
    divisor: float = 1.0
    landmarks: Sequence[float] = ()
    skewness: float | None = None

    @classmethod
    def robust(
        cls, stats: OrderStatistics, skewness: float | None = None
    ) -> "ColumnScale":
        """Build a scale that centres on the median and divides by the IQR, or by 1 if the IQR is zero."""
        q1, median, q3 = stats.quartiles()
        return cls("robust", median, (q3 - q1) or 1.0, skewness=skewness)


@dataclass(frozen=True)
class Scaler:
    """Fitted scaling parameters by column. A column that had no values maps to None and is scaled to null.

    ``fill`` imputes missing values of linearly scaled columns with the centre instead of leaving them
    null. ``pin_ends`` maps a quantile-scaled column's minimum and maximum to the lowest and highest
    quantile levels, even when they are tied.
    """

    scales: Mapping[str, ColumnScale | None]
    fill: bool = False
    pin_ends: bool = True

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns of a DataFrame with their scaled values."""
        return df.withColumns(
            {
                name: self._scaled(finite_or_null(name), scale)
                for name, scale in self.scales.items()
            }
        )

    def _scaled(self, value: Column, scale: ColumnScale | None) -> Column:
        if scale is None:
            return number(None)
        if scale.landmarks:
            return _normal_scores(value, scale.landmarks, self.pin_ends)
        scaled = (value - scale.centre) / scale.divisor
        return F.zeroifnull(scaled) if self.fill else scaled

    def to_dict(self) -> dict:
        """Convert the scaler to a JSON-serialisable dictionary."""
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping) -> "Scaler":
        """Restore a scaler from the output of :meth:`to_dict`."""
        scales = {
            column: scale and ColumnScale(**scale)
            for column, scale in data["scales"].items()
        }
        return cls(scales, data["fill"], data["pin_ends"])


def fit_scaler(
    df: DataFrame, rules: Mapping[str, str], fill: bool = False, pin_ends: bool = True
) -> Scaler:
    """Fit a scaler using the given scaling rule for each column.

    'standard' centres on the mean and divides by the population standard deviation. 'robust' centres on
    the median and divides by the interquartile range; with ``fill``, the quartiles account for median
    imputation. 'quantile' maps the column to a standard normal distribution. 'by_skew' selects 'standard'
    for a nearly symmetric column, 'robust' for a moderately skewed one and 'quantile' for a highly skewed one.
    """
    if unknown_rules := set(rules.values()) - set(SCALING_RULES):
        raise InvalidInputError(
            f"Unknown scaling rules {sorted(unknown_rules)}: expected {', '.join(SCALING_RULES)}"
        )
    moments = _compute_moments(
        df, [name for name, rule in rules.items() if rule in ("standard", "by_skew")]
    )
    skewness = {name: row.skewness for name, row in moments.items()}
    rules = {
        name: _select_scaling_rule(skewness.get(name)) if rule == "by_skew" else rule
        for name, rule in rules.items()
    }
    n_rows = df.count() if fill else None

    def get_required_ranks(name: str, n_values: int) -> set[int]:
        if rules[name] == "quantile":
            return interpolation_ranks(REFERENCE_QUANTILE_LEVELS, n_values)
        return _ranks_before_imputation(n_values, n_rows or n_values)

    order_stats = compute_order_statistics(
        df,
        columns_by_name(name for name, rule in rules.items() if rule != "standard"),
        get_required_ranks,
    )
    scales = dict.fromkeys(rules)
    for name, rule in rules.items():
        if rule == "standard" and name in moments:
            scales[name] = ColumnScale(
                rule,
                moments[name].mean,
                moments[name].std or 1.0,
                skewness=skewness[name],
            )
        elif rule == "robust" and name in order_stats:
            stats = (
                _statistics_after_imputation(order_stats[name], n_rows)
                if fill
                else order_stats[name]
            )
            scales[name] = ColumnScale.robust(stats, skewness.get(name))
        elif rule == "quantile" and name in order_stats:
            reference_quantiles = [
                order_stats[name].quantile(level) for level in REFERENCE_QUANTILE_LEVELS
            ]
            scales[name] = ColumnScale(
                rule, landmarks=reference_quantiles, skewness=skewness.get(name)
            )
    return Scaler(scales, fill, pin_ends)


def _compute_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Compute ``mean``, population ``std`` and bias-corrected sample ``skewness`` for each column with finite values."""
    if not columns:
        return {}
    n = F.count("*").cast("double")
    has_variance = has_multiple_values("value")
    moments_df = (
        unpivot_finite_by_name(df, columns)
        .groupBy("feature")
        .agg(
            F.when(has_variance, F.avg("value"))
            .otherwise(F.min("value"))
            .alias("mean"),
            F.when(has_variance, F.stddev_pop("value")).alias("std"),
            F.when(
                has_variance,
                F.skewness("value") * safe_divide(F.sqrt(n * (n - 1)), n - 2),
            ).alias("skewness"),
        )
    )
    return {row.feature: row for row in collect_summary(moments_df)}


def _select_scaling_rule(skewness: float | None) -> str:
    abs_skewness = abs(skewness or 0)
    if abs_skewness > STRONG_SKEW:
        return "quantile"
    return "robust" if abs_skewness >= MILD_SKEW else "standard"


def _ranks_before_imputation(n_values: int, n_rows: int) -> set[int]:
    """Return the ranks of the observed values needed for the quartiles after median imputation to ``n_rows``."""
    imputed_ranks = interpolation_ranks(QUARTILES.values(), n_rows)
    unshifted_ranks = {min(rank, n_values - 1) for rank in imputed_ranks}
    return (
        interpolation_ranks([MEDIAN], n_values)
        | unshifted_ranks
        | {max(rank - (n_rows - n_values), 0) for rank in imputed_ranks}
    )


def _statistics_after_imputation(
    stats: OrderStatistics, n_rows: int
) -> OrderStatistics:
    """Derive the order statistics for the quartiles after median imputation.

    Values below the median keep their rank; values above it shift up by the number of imputed values.
    """
    median = stats.quantile(MEDIAN)
    n_missing = n_rows - stats.size

    def get_value_at(rank: int) -> float:
        return max(
            min(stats.at[min(rank, stats.size - 1)], median),
            stats.at[max(rank - n_missing, 0)],
        )

    return OrderStatistics(
        n_rows,
        {
            rank: get_value_at(rank)
            for rank in interpolation_ranks(QUARTILES.values(), n_rows)
        },
    )


def _normal_scores(
    value: Column, reference_quantiles: Sequence[float], pin_ends: bool
) -> Column:
    """Map values to normal scores by interpolating between reference quantiles, using the middle level for ties."""
    quantiles = np.array(reference_quantiles)
    last_index = len(reference_quantiles) - 1

    def compute_scores(column: pa.Array) -> pa.Array:
        values = column.fill_null(quantiles[0]).to_numpy()
        clipped = np.clip(values, quantiles[0], quantiles[-1])
        upper_index = np.searchsorted(quantiles, clipped, "left")
        lower_index = np.searchsorted(quantiles, clipped, "right") - 1
        width = quantiles[upper_index] - quantiles[lower_index]
        fraction = np.divide(
            clipped - quantiles[lower_index],
            width,
            out=np.full(len(values), 0.5),
            where=width > 0,
        )
        boundary_masks = (
            [values <= quantiles[0], values >= quantiles[-1]]
            if pin_ends
            else [values < quantiles[0], values > quantiles[-1]]
        )
        levels = np.select(
            boundary_masks,
            [0, 1],
            (lower_index + fraction * (upper_index - lower_index)) / last_index,
        )
        scores = normal_quantile(
            np.clip(levels, QUANTILE_LEVEL_EPSILON, 1 - QUANTILE_LEVEL_EPSILON)
        )
        return pa.array(scores, mask=column.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(compute_scores, "double")(value)
