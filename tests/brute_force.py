"""Brute-force reference implementations of the library's distributed computations."""

import csv
import functools
import re
from itertools import permutations
from statistics import NormalDist

import numpy as np
import pandas as pd

from auscult.clinical import EXAM_COLUMNS


def auc(scores, labels) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    negatives = scores[labels == 0]
    return np.mean(
        [
            np.mean(score > negatives) + np.mean(score == negatives) / 2
            for score in scores[labels == 1]
        ]
    )


def robust_scale(column: pd.Series) -> pd.Series:
    q1, median, q3 = column.quantile([0.25, 0.5, 0.75])
    return (column - median) / ((q3 - q1) or 1)


def normal_scores(column: pd.Series, pin_ends: bool = True) -> pd.Series:
    sorted_vals = np.sort(column.dropna())
    ranks, remainders = np.divmod(np.arange(1000) * (len(sorted_vals) - 1), 999)
    quantiles = sorted_vals[ranks] + (
        sorted_vals[ranks + (remainders > 0)] - sorted_vals[ranks]
    ) * (remainders / 999)
    probs = np.arange(1000) / 999

    def to_normal_score(value):
        prob = (
            probs[quantiles == value].mean()
            if value in quantiles
            else np.interp(value, quantiles, probs)
        )
        if pin_ends and value in (quantiles[0], quantiles[-1]):
            prob = float(value != quantiles[0])
        return NormalDist().inv_cdf(min(max(prob, 1e-7), 1 - 1e-7))

    return column.map(to_normal_score, na_action="ignore")


def scaled_by_skew(column: pd.Series, pin_ends: bool = True) -> tuple[str, pd.Series]:
    if abs(column.skew()) > 1:
        return "quantile", normal_scores(column, pin_ends)
    if abs(column.skew()) >= 0.5:
        return "robust", robust_scale(column)
    return "standard", (column - column.mean()) / (column.std(ddof=0) or 1)


def chained_impute(df: pd.DataFrame, bounds: dict | None = None) -> pd.DataFrame:
    """Impute missing values by chained equations, running sequential least-squares fits on the full table."""
    null_mask = df.isna()
    imputed_df = df.fillna(df.median())
    impute_order = [
        column
        for column in null_mask.sum().sort_values(kind="stable").index
        if null_mask[column].any()
    ]
    for _ in range(10):
        previous_df = imputed_df.copy()
        for column in impute_order:
            design = imputed_df.drop(columns=column).assign(intercept=1.0)
            missing = null_mask[column]
            coefs = np.linalg.lstsq(design[~missing], imputed_df[column][~missing])[0]
            imputed_df.loc[missing, column] = (design[missing] @ coefs).clip(
                *(bounds or {}).get(column, (None, None))
            )
        if (imputed_df - previous_df).abs().max().max() < 1e-3 * df.abs().max().max():
            break
    return imputed_df


def isotonic_curve(scores, labels) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their fitted values, using the pool adjacent violators algorithm (PAVA)."""
    label_stats = (
        pd.Series(np.asarray(labels)).groupby(np.asarray(scores)).agg(["sum", "count"])
    )
    pools = []
    for total, count in label_stats.to_numpy():
        pools.append(np.array([total, count, 1]))
        while (
            len(pools) > 1
            and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return label_stats.index.to_numpy(), np.concatenate(
        [[total / count] * int(width) for total, count, width in pools]
    )


def tree_expected_value(
    tree, record, coalition, level: int = 0, node: int = 0
) -> float:
    """Return the expected leaf value below a node, following the record at splits on features in ``coalition``."""
    if level == len(tree.features):
        return tree.leaf_values[node]
    feature = tree.features[level]
    children = [2 * node, 2 * node + 1]
    if feature in coalition:
        return tree_expected_value(
            tree,
            record,
            coalition,
            level + 1,
            children[int(record[feature] > tree.borders[level])],
        )
    weights = tree.leaf_weights.reshape(2 ** (level + 1), -1).sum(axis=1)[children]
    return np.average(
        [
            tree_expected_value(tree, record, coalition, level + 1, child)
            for child in children
        ],
        weights=weights,
    )


def shapley_values(tree, record) -> np.ndarray:
    """Compute each feature's marginal contribution, averaged over all feature permutations."""
    coalition_value = functools.cache(
        lambda coalition: tree_expected_value(tree, record, coalition)
    )
    orders = list(permutations(set(tree.features)))
    values = np.zeros(len(record))
    for order in orders:
        for i, feature in enumerate(order):
            values[feature] += coalition_value(
                frozenset(order[: i + 1])
            ) - coalition_value(frozenset(order[:i]))
    return values / len(orders)


def parse_exam_file(file_name: str, content: str | None) -> tuple[list[tuple], int]:
    """Parse an exam file with Python's CSV reader and return the typed rows and the number of rejected lines."""
    lines = [
        line
        for line in re.split(
            r"\r?\n", (content or "").removeprefix("\N{BYTE ORDER MARK}")
        )
        if line
    ]
    if not file_name.lower().endswith(".csv") or len(lines) < 2:
        return [], 0
    delimiter = ";" if ";" in lines[0] else ","
    # Mask delimiters inside any quotes, since csv.reader only honours quotes at the start of a field.
    masked_lines = [
        re.sub('"[^"]*"', lambda match: match[0].replace(delimiter, "?"), line)
        for line in lines
    ]
    header, *records = csv.reader(masked_lines, delimiter=delimiter)
    if not set(header) & set(EXAM_COLUMNS):
        return [], 0
    valid_rows = [
        dict(zip(header, record)) for record in records if len(record) <= len(header)
    ]
    return [
        tuple(_parse_finite_float(row.get(column, "")) for column in EXAM_COLUMNS)
        for row in valid_rows
    ], len(records) - len(valid_rows)


def _parse_finite_float(text: str) -> float | None:
    try:
        return float(text) if np.isfinite(float(text)) else None
    except ValueError:
        return None
