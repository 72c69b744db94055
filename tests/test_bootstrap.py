"""Bootstrap replicates match the analytical standard errors and do not depend on partitioning."""

import json

import numpy as np
import pandas as pd
import pytest

from auscult.catalog import get_equivalent_sql
from auscult.clinical import DECISION_THRESHOLD
from auscult.operators.curves import score_distribution
from auscult.plans.audit.discrimination import bootstrap_intervals, bootstrap_replicates
from auscult.plans.scoring.evaluation import evaluate_saved_model
from auscult.plans.scoring.profiles import build_risk_profiles
from tests.comparing import to_pandas


def estimates_and_standard_errors(
    scores: pd.Series, labels: pd.Series, threshold: float
) -> dict[str, tuple[float, float]]:
    """Return each metric and its standard error under class-stratified sampling, using DeLong's method for AUC."""

    def variance_of_mean(values):
        return values.var() / len(values)

    diseased = scores[labels == 1]
    healthy = scores[labels == 0]
    diseased_placements = (scores.rank()[labels == 1] - diseased.rank()) / len(healthy)
    healthy_placements = (scores.rank()[labels == 0] - healthy.rank()) / len(diseased)
    is_true_positive = diseased >= threshold
    is_true_negative = healthy < threshold
    squared_errors = (scores - labels) ** 2
    return {
        "auc": (
            diseased_placements.mean(),
            np.sqrt(
                variance_of_mean(diseased_placements)
                + variance_of_mean(healthy_placements)
            ),
        ),
        "sensitivity": (
            is_true_positive.mean(),
            np.sqrt(variance_of_mean(is_true_positive)),
        ),
        "specificity": (
            is_true_negative.mean(),
            np.sqrt(variance_of_mean(is_true_negative)),
        ),
        "brier": (
            squared_errors.mean(),
            np.sqrt(
                variance_of_mean(
                    squared_errors - squared_errors.groupby(labels).transform("mean")
                )
            ),
        ),
    }


@pytest.fixture(scope="module")
def theory(table):
    valid_predictions = table("predictions").query(
        "0 <= risk_score <= 1 and actual_disease in (0, 1)"
    )
    return estimates_and_standard_errors(
        valid_predictions.risk_score,
        valid_predictions.actual_disease,
        DECISION_THRESHOLD,
    )


@pytest.fixture(scope="module")
def replicates(spark, data_dir):
    return to_pandas(bootstrap_replicates(spark, data_dir), "replicate_no")


def test_replicates_match_analytical_estimate_and_standard_error(replicates, theory):
    assert list(replicates.index) == list(range(1, 1001))
    for metric, (estimate, std_error) in theory.items():
        assert replicates[metric].mean() == pytest.approx(estimate, abs=0.2 * std_error)
        assert replicates[metric].std() == pytest.approx(std_error, rel=0.1)
        assert abs(replicates[metric].autocorr()) < 0.15


def test_replicates_do_not_depend_on_range_partitioning(
    spark, data_dir, replicates, many_ranges
):
    repartitioned = to_pandas(bootstrap_replicates(spark, data_dir), "replicate_no")
    pd.testing.assert_frame_equal(repartitioned, replicates, rtol=1e-12)


def test_confidence_interval_half_widths_are_about_two_standard_errors(
    spark, data_dir, theory
):
    intervals = to_pandas(bootstrap_intervals(spark, data_dir), "metric")
    for metric, (estimate, std_error) in theory.items():
        actual = intervals.loc[metric]
        assert actual.estimate == pytest.approx(estimate, rel=1e-12)
        assert [estimate - actual.ci_low, actual.ci_high - estimate] == pytest.approx(
            [1.96 * std_error] * 2, rel=0.25
        )
    assert intervals.estimate["fnr"] == pytest.approx(
        1 - intervals.estimate["sensitivity"]
    )


def test_saved_model_evaluation(spark, data_dir, duck, tmp_path):
    (actual,) = evaluate_saved_model(spark, data_dir, str(tmp_path)).collect()
    scored = duck.sql(get_equivalent_sql(build_risk_profiles)).df()
    confusion_matrix = pd.crosstab(
        scored.actual_disease, scored.predicted_disease
    ).to_numpy()
    assert [actual.tn, actual.fp, actual.fn, actual.tp] == list(
        confusion_matrix.ravel()
    )
    expected = estimates_and_standard_errors(
        scored.risk_score, scored.actual_disease, actual.threshold
    )
    for metric in ("auc", "brier"):
        estimate, std_error = expected[metric]
        assert actual[metric] == pytest.approx(estimate, rel=1e-7)
        half_widths = [
            estimate - actual[f"{metric}_low"],
            actual[f"{metric}_high"] - estimate,
        ]
        assert half_widths == pytest.approx([1.96 * std_error] * 2, rel=0.3)
    assert actual.f1_low < actual.f1 < actual.f1_high
    assert (
        json.loads((tmp_path / "evaluation.json").read_text())["confusion_matrix"]["tp"]
        == actual.tp
    )
