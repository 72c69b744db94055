"""Calibrators converge to their optimum regardless of how the scores are partitioned."""

import json

import numpy as np
import pandas as pd
import pytest
from auscult.plans.audit.calibration import (
    fit_beta_calibrator,
    fit_isotonic_calibrator,
    select_calibration,
)
from tests.comparing import to_pandas


@pytest.fixture(scope="module")
def candidates(table):
    """Return the sample candidates plus synthetic ones: inverted, single-class, and without calibration rows."""
    scores = (
        table("candidate_scores")
        .query("0 <= base_score <= 1 and target in (0, 1)")
        .astype({"target": "int32"})
    )
    model_scores = scores[scores.model_name == scores.model_name.iloc[0]]
    inverted = model_scores.assign(
        model_name="inverted", base_score=1 - model_scores.base_score
    )
    single_class = model_scores.assign(model_name="one class").query(
        "holdout == 'test' or target == 1"
    )
    return pd.concat(
        [
            scores,
            inverted,
            single_class,
            model_scores.query("holdout == 'test'").assign(model_name="untried"),
        ]
    )


@pytest.fixture(scope="module")
def candidates_dir(candidates, tmp_path_factory):
    folder = tmp_path_factory.mktemp("candidates")
    candidates.reset_index().to_parquet(folder / "candidate_scores.parquet")
    return str(folder)


def holdout(candidates, model_name, holdout_name):
    return candidates[
        (candidates.model_name == model_name) & (candidates.holdout == holdout_name)
    ]


def beta_design_matrix(scores):
    clipped = scores.clip(2**-52, 1 - 2**-52)
    return np.column_stack(
        [np.log(clipped), -np.log(1 - clipped), np.ones(len(scores))]
    )


def test_beta_parameters_satisfy_optimality_conditions(
    spark, candidates, candidates_dir
):
    fits = to_pandas(fit_beta_calibrator(spark, candidates_dir), "model_name")
    assert set(fits.index) == set(candidates.model_name) - {"one class", "untried"}
    assert min(fits.a["inverted"], fits.b["inverted"]) == 0
    for model_name, fit in fits.iterrows():
        rows = holdout(candidates, model_name, "cal")
        weights = fit[["a", "b", "m"]].to_numpy()
        log_odds = beta_design_matrix(rows.base_score) @ weights
        gradient = (
            (1 / (1 + np.exp(-log_odds)) - rows.target)
            @ beta_design_matrix(rows.base_score)
            / len(rows)
        )
        assert np.where(weights == 0, gradient > -1e-9, abs(gradient) < 1e-9).all()
        assert fit.log_loss == pytest.approx(
            np.mean(np.logaddexp(0, log_odds) - rows.target * log_odds), abs=1e-9
        )
