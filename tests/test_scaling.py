"""Tests for feature scaling and label encoding."""

import math

import numpy as np
import pytest

from auscult.clinical import CHOLESTEROL_MG_DL, GLUCOSE_MG_DL, MEASURES, SCORES
from auscult.operators.encoding import LabelEncoder, fit_label_table
from auscult.operators.scaling import fit_scaler
from auscult.operators.summaries import create_local_dataframe
from auscult.plans.preparation.features import metabolic_score
from auscult.plans.preparation.scaling import scale_by_skew, scale_quantile_normal
from auscult.sources.fitted import load_scaler
from auscult.sources.storage import checkpoint_dataframe
from tests import brute_force
from tests.comparing import to_pandas


def test_quantile_scaling(spark, data_dir, table):
    scaled = to_pandas(scale_quantile_normal(spark, data_dir), "patient_id")
    patients = table("patient_features")
    for score in SCORES:
        np.testing.assert_allclose(
            scaled[score], brute_force.normal_scores(patients[score]), atol=1e-9
        )


def test_skewness_selects_rule_and_saved_scaler_reproduces_output(
    spark, data_dir, table, tmp_path
):
    scaled = to_pandas(scale_by_skew(spark, data_dir, str(tmp_path)), "patient_id")
    scaler = load_scaler(spark, str(tmp_path))
    for measure in MEASURES:
        rule, expected = brute_force.scaled_by_skew(table("cohort")[measure])
        assert scaler.scales[measure].rule == rule
        np.testing.assert_allclose(scaled[measure], expected, atol=1e-9)
    reproduced = to_pandas(
        scaler.transform(spark.read.parquet(f"{data_dir}/cohort.parquet")), "patient_id"
    )
    assert reproduced[scaled.columns].equals(scaled)


def test_metabolic_score(spark, data_dir, table):
    cohort = table("cohort")
    labs_mg_dl = {
        "chol": cohort.cholesterol_level.map(CHOLESTEROL_MG_DL),
        "gluc": cohort.glucose_level.map(GLUCOSE_MG_DL),
    }
    valid = (
        cohort.assign(**labs_mg_dl)
        .dropna(subset=[*MEASURES, *labs_mg_dl])
        .query("height > 0")
    )
    risk_terms = [
        0.04 * (valid.weight / (valid.height / 100) ** 2 - 25),
        0.019 * (valid.systolic_bp - 120),
        0.038 * (valid.diastolic_bp - 75).abs(),
        0.005 * (valid.chol - 180),
        0.007 * (valid.gluc - 100),
        0.02 * (valid.age_years - 50),
    ]
    raw_score = sum(np.log(1 + np.exp(term.clip(lower=0))) for term in risk_terms)
    rule, expected = brute_force.scaled_by_skew(raw_score, pin_ends=False)
    actual = to_pandas(metabolic_score(spark, data_dir), "patient_id")
    assert set(actual.scaling) == {rule}
    np.testing.assert_allclose(
        actual[["raw_score", "metabolic_syndrome_score"]].T,
        [raw_score, expected],
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "rule, constant",
    [("standard", 0), ("robust", 0), ("by_skew", 0), ("quantile", -5.1993376)],
)
def test_constant_and_empty_columns(spark, rule, constant):
    df = create_local_dataframe(
        spark,
        [(0.1, None), (0.1, math.nan), (0.1, math.inf)],
        "same double, unseen double",
    )
    scaled = fit_scaler(df, {"same": rule, "unseen": rule}).transform(df).collect()
    assert [tuple(row) for row in scaled] == [(pytest.approx(constant), None)] * 3


@pytest.mark.parametrize("n_rare", [3, 3000])
def test_label_encoder_uses_code_point_order_and_decodes_estimates(spark, n_rare):
    values = [
        "",
        "Z",
        "a",
        "é",
        "\N{FULLWIDTH LATIN SMALL LETTER A}",
        "😀",
        "it's",
        None,
        *["common"] * n_rare,
    ]
    values += [f"rare {i}" for i in range(n_rare)]
    df = create_local_dataframe(spark, enumerate(values), "id int, ward string")
    labels = sorted(set(values) - {None})
    encoder = LabelEncoder.of(checkpoint_dataframe(fit_label_table(df, ["ward"])))
    encoded_df = encoder.encode(df, ["ward"])
    codes = {label: code for code, label in enumerate(labels)}
    assert [row.ward for row in sorted(encoded_df.collect())] == [
        codes.get(value) for value in values
    ]

    estimates_df = create_local_dataframe(
        spark, enumerate([-4.0, 0.5, 1.5, 2.2, 1e9, None]), "id int, ward double"
    )
    decoded = [
        row.ward for row in sorted(encoder.decode(estimates_df, ["ward"]).collect())
    ]
    assert decoded == [labels[0], labels[0], labels[2], labels[2], labels[-1], None]
