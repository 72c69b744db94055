"""Loading and applying a job's saved artifacts reproduces the job's result."""

import pytest

from auscult.clinical import LABEL_COLUMNS
from auscult.errors import MissingInputError
from auscult.operators.imputation import fill_missing
from auscult.plans.audit.calibration import select_calibration
from auscult.plans.audit.risk_groups import fit_risk_strata
from auscult.plans.preparation.cleaning import impute_median_mode
from auscult.plans.preparation.scaling import label_encode_categories
from auscult.sources import fitted
from auscult.sources.tables import read_cohort
from tests.comparing import assert_same_rows


def test_saved_fill_values_reproduce_imputation(spark, data_dir, tmp_path):
    expected = impute_median_mode(spark, data_dir, str(tmp_path))
    actual = fill_missing(
        read_cohort(spark, data_dir), fitted.load_fill_values(spark, str(tmp_path))
    )
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_saved_label_encoder_round_trips_table(spark, data_dir, tmp_path):
    encoded_df = label_encode_categories(spark, data_dir, str(tmp_path))
    decoded_df = fitted.load_label_encoder(spark, str(tmp_path)).decode(
        encoded_df, LABEL_COLUMNS
    )
    assert_same_rows(
        decoded_df.toArrow(),
        read_cohort(spark, data_dir).select(*encoded_df.columns).toArrow(),
    )


def test_saved_calibrator_reproduces_brier_score(spark, data_dir, table, tmp_path):
    selected = (
        select_calibration(spark, data_dir, str(tmp_path)).where("selected").first()
    )
    model_name, calibrator = fitted.load_calibrator(spark, str(tmp_path))
    rows = table("candidate_scores").query(
        "holdout == 'test' and 0 <= base_score <= 1 and target in (0, 1)"
    )
    model_rows = rows[rows.model_name == model_name]
    assert (
        (calibrator.apply(model_rows.base_score.to_numpy()) - model_rows.target) ** 2
    ).mean() == pytest.approx(selected.brier)


def test_missing_artifact_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="scaler.json"):
        fitted.load_scaler(spark, str(tmp_path))
