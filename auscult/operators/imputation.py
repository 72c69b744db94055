"""Missing value imputation using medians, modes or chained regressions."""

import logging
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.arrays import solve_normal_equations
from auscult.functions.columns import (
    columns_by_name,
    column,
    finite_or_null,
    is_missing,
    sum_of,
)
from auscult.operators.blocks import Blocks
from auscult.operators.quantiles import (
    MEDIAN,
    compute_exact_quantiles,
    compute_order_statistics,
    interpolation_ranks,
)
from auscult.operators.reshaping import unpivot
from auscult.operators.summaries import collect_summary

logger = logging.getLogger(__name__)

UNBOUNDED = (-sys.float_info.max, sys.float_info.max)

# The regressions have converged when no prediction changes by more than this fraction of its column's scale.
CONVERGENCE_TOLERANCE = 1e-11


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column's finite values, omitting columns that have none."""
    return {
        name: median
        for name, (median,) in compute_exact_quantiles(
            df, columns_by_name(columns), [MEDIAN]
        ).items()
    }


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, omitting all-null columns. Ties resolve to the smallest value."""
    if not columns:
        return {}
    counts = (
        unpivot(df, columns_by_name(columns), "feature", "value")
        .dropna()
        .groupBy("feature", "value")
        .count()
    )
    modes = counts.groupBy("feature").agg(
        F.min_by("value", F.struct(F.negative("count"), "value"))
    )
    return dict(collect_summary(modes))


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    """Replace null strings and null or non-finite numbers with a constant per column."""
    dtypes = dict(df.dtypes)
    valid_values = {
        name: column(name) if dtypes[name] == "string" else finite_or_null(name)
        for name in fill_values
    }
    return df.withColumns(
        {
            name: F.coalesce(valid_values[name], F.lit(fill))
            for name, fill in fill_values.items()
        }
    )


class Regression(NamedTuple):
    """One imputation step: weights that predict a column from median-centred values, with the intercept last."""

    target: int
    weights: tuple[float, ...]


@dataclass(frozen=True)
class ChainedImputer:
    """Initialises missing values to the column median, then updates them with a sequence of linear regressions.

    ``gaps`` holds the number of missing values per column in the training data.
    """

    columns: tuple[str, ...]
    medians: tuple[float, ...]
    bounds: tuple[tuple[float, float], ...]
    steps: tuple[Regression, ...] = ()
    gaps: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, data: Mapping) -> "ChainedImputer":
        """Deserialise an imputer saved in a job's JSON report."""
        steps = tuple(
            Regression(target, tuple(weights)) for target, weights in data["steps"]
        )
        return cls(
            data["columns"], data["medians"], data["bounds"], steps, data["gaps"]
        )

    def transform(
        self, df: DataFrame, outputs: Sequence[str] | None = None
    ) -> DataFrame:
        """Impute all fitted columns, or only ``outputs``. Only incomplete rows are sent to Python."""
        medians = self.medians
        bounds = self.bounds
        steps = self.steps
        indices = {
            name: index
            for index, name in enumerate(self.columns)
            if outputs is None or name in outputs
        }
        if not steps:
            return fill_missing(
                df, {name: medians[index] for name, index in indices.items()}
            )

        def impute_batch(rows: pa.Array) -> pa.Array:
            state = _ImputationState(
                rows.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(medians))
                .T,
                medians,
                bounds,
            )
            for step in steps:
                state.refill(*step)
            end_offsets = np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
            return pa.ListArray.from_arrays(
                np.r_[0, end_offsets], state.filled().T.ravel()
            )

        values = [column(name).cast("double") for name in self.columns]
        incomplete_row = F.when(is_missing(sum_of(values)), F.array(*values))
        imputed = {
            name: F.coalesce(F.get("_estimates", index), values[index])
            for name, index in indices.items()
        }
        estimates_df = df.withColumn(
            "_estimates", F.arrow_udf(impute_batch, "array<double>")(incomplete_row)
        )
        return estimates_df.withColumns(imputed).drop("_estimates")


def fit_chained_imputer(
    df: DataFrame,
    columns: Sequence[str],
    bounds: Mapping[str, tuple[float, float]] | None = None,
    max_sweeps: int = 10,
    tolerance: float = 1e-3,
) -> ChainedImputer:
    """Iteratively regress each incomplete column on the current values of the others, fewest missing first.

    Fitting stops after ``max_sweeps``, or after a sweep in which every value changed by less than ``tolerance``
    times the largest observed magnitude. Columns with no observed values are excluded.

    Each regression depends on the preceding imputations, so sequential fitting would need one pass per step.
    Instead, each pass replays the whole chain with the current weights and aggregates the statistics for all
    steps at once. Each pass scales the error by roughly the missing rate, and step k is exact after at most
    k passes, so a few passes over the incomplete rows reproduce the sequential result.
    """
    column_stats = compute_order_statistics(
        df,
        columns_by_name(columns),
        lambda _, size: interpolation_ranks([MEDIAN], size),
    )
    medians = tuple(stats.quantile(MEDIAN) for stats in column_stats.values())
    column_bounds = tuple((bounds or {}).get(name, UNBOUNDED) for name in column_stats)
    imputer = ChainedImputer(tuple(column_stats), medians, column_bounds)
    if not column_stats or max_sweeps == 0:
        return imputer

    max_abs = max(
        abs(extreme) for stats in column_stats.values() for extreme in stats.extremes
    )
    features_df = df.select(*map(column, column_stats))
    with Blocks.of(
        features_df, partial(_compute_gram_and_incomplete_rows, np.array(medians))
    ).cached() as blocks:
        (gram,) = blocks.sums(lambda block_gram, _: [block_gram])
        if not np.isfinite(gram).all():
            raise np.linalg.LinAlgError("the sums of squares overflow")
        n_rows = int(gram[-1, -1])
        n_missing = {name: n_rows - stats.size for name, stats in column_stats.items()}
        order = [
            imputer.columns.index(name)
            for name in sorted(n_missing, key=n_missing.get)
            if n_missing[name]
        ]
        steps = (
            _fit_until_converged(
                blocks, imputer, gram, order, max_sweeps, tolerance * max_abs
            )
            if order
            else []
        )
    logger.info(
        "Fitted %d chained regressions for %d gaps in %d rows",
        len(steps),
        sum(n_missing.values()),
        n_rows,
    )
    return replace(
        imputer, steps=tuple(steps), gaps=dict.fromkeys(columns, n_rows) | n_missing
    )


class _ImputationState:
    """A block of rows being imputed, stored as median-centred values."""

    def __init__(
        self,
        block: np.ndarray,
        medians: Sequence[float],
        bounds: Sequence[tuple[float, float]],
    ):
        self.block = block
        self.medians = np.array(medians)[:, None]
        self.bounds = np.array(bounds)
        self.gaps = [np.flatnonzero(~np.isfinite(values)) for values in block]
        self.design = _build_design_matrix(block, np.array(medians))

    def refill(
        self, target: int, weights: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one regression. Return the affected rows before the update and the change in each imputed value."""
        previous_rows = self.design[self.gaps[target]]
        predicted = np.clip(
            previous_rows @ np.array(weights),
            *(self.bounds[target] - self.medians[target])
        )
        self.design[self.gaps[target], target] = predicted
        return previous_rows, predicted - previous_rows[:, target]

    def filled(self) -> np.ndarray:
        estimates = np.clip(
            self.design[:, :-1].T + self.medians, self.bounds[:, :1], self.bounds[:, 1:]
        )
        return np.where(np.isfinite(self.block), self.block, estimates)


class _StepStatistics(NamedTuple):
    """Per step: the Gram matrix of the imputed rows, its delta, and the number of changes at or above tolerance."""

    refilled: np.ndarray
    change: np.ndarray
    n_moved: np.ndarray


def _build_design_matrix(block: np.ndarray, medians: np.ndarray) -> np.ndarray:
    """Build a median-centred design matrix with 0 for missing values and a trailing intercept column."""
    design = np.ones((block.shape[1], len(medians) + 1))
    design[:, :-1] = np.where(np.isfinite(block), block - medians[:, None], 0).T
    return design


def _compute_gram_and_incomplete_rows(
    medians: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the median-imputed block's Gram matrix and the incomplete rows, which are all that later passes need."""
    design = _build_design_matrix(block, medians)
    return design.T @ design, block[:, ~np.isfinite(block).all(axis=0)]


def _replay_steps(
    steps: Sequence[Regression],
    medians: Sequence[float],
    bounds: Sequence[tuple[float, float]],
    small_move: float,
    _gram: np.ndarray,
    gap_rows: np.ndarray,
) -> _StepStatistics:
    state = _ImputationState(gap_rows, medians, bounds)
    n_terms = len(medians) + 1
    imputed_grams, gram_deltas = np.zeros((2, len(steps), n_terms, n_terms))
    n_changed = np.zeros(len(steps))
    for index, (target, weights) in enumerate(steps):
        previous_rows, delta = state.refill(target, weights)
        imputed_grams[index] = previous_rows.T @ previous_rows
        gram_deltas[index, target] = delta @ previous_rows
        gram_deltas[index] += gram_deltas[index].T.copy()
        gram_deltas[index, target, target] += delta @ delta
        n_changed[index] = np.count_nonzero(np.abs(delta) >= small_move)
    return _StepStatistics(imputed_grams, gram_deltas, n_changed)


def _fit_until_converged(
    blocks: Blocks,
    imputer: ChainedImputer,
    gram: np.ndarray,
    order: list[int],
    max_sweeps: int,
    small_move: float,
) -> list[Regression]:
    """Replay and refit the chain until its weights converge. Sweeps well past the stopping point are skipped."""
    scale = np.sqrt(np.diag(gram))
    steps = [_fit_regression(gram, target, scale) for target in order] * max_sweeps
    max_steps = len(steps)

    for _ in range(max_steps + max_sweeps):
        stats = _StepStatistics(
            *blocks.sums(
                partial(
                    _replay_steps, steps, imputer.medians, imputer.bounds, small_move
                )
            )
        )
        observed_grams = (
            gram + np.cumsum(stats.change, axis=0) - stats.change - stats.refilled
        )
        new_steps = [
            _fit_regression(step_gram, step.target, scale)
            for step_gram, step in zip(observed_grams, steps)
        ]

        converged_sweeps = np.flatnonzero(
            stats.n_moved.reshape(-1, len(order)).sum(axis=1) == 0
        )
        n_steps = (
            (int(converged_sweeps[0]) + 1) * len(order)
            if len(converged_sweeps)
            else max_steps
        )
        if n_steps <= len(steps) and all(
            np.abs(np.subtract(new.weights, old.weights)) @ scale
            <= CONVERGENCE_TOLERANCE * scale[new.target]
            for new, old in zip(new_steps[:n_steps], steps)
        ):
            break
        steps = (new_steps + new_steps[-len(order) :] * max_sweeps)[
            : min(n_steps + len(order), max_steps)
        ]
    return new_steps[:n_steps]


def _fit_regression(gram: np.ndarray, target: int, scale: np.ndarray) -> Regression:
    """Fit least squares with an intercept from a Gram matrix. Constant predictors get zero weight."""
    means = gram[-1, :-1] / gram[-1, -1]
    scatter = gram[:-1, :-1] - gram[-1, -1] * np.outer(means, means)
    is_predictor = np.diag(scatter) > 1e-12 * scale[:-1] ** 2
    is_predictor &= scale[:-1] > 0
    is_predictor[target] = False
    slopes = np.zeros(len(means))
    slopes[is_predictor] = solve_normal_equations(
        scatter[np.ix_(is_predictor, is_predictor)], scatter[is_predictor, target]
    )
    return Regression(target, (*slopes.tolist(), float(means[target] - slopes @ means)))
