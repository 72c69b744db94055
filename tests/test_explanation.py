"""Test Shapley values against a brute-force reference, along with the summaries derived from them."""

import numpy as np
import pytest

from auscult.clinical import DISPLAY_NAMES, FEATURES
from auscult.errors import InvalidInputError
from auscult.models.trees import SymmetricTree
from auscult.plans.scoring import explanation
from auscult.sources.packages import load_latest_package
from tests import brute_force
from tests.comparing import read_csv, read_json, to_pandas


@pytest.fixture(scope="module")
def explained(spark, data_dir):
    return to_pandas(explanation.explain_patients(spark, data_dir), "patient_id")


def test_feature_split_at_multiple_levels_gets_one_shapley_value():
    rng = np.random.default_rng(0)
    tree = SymmetricTree(
        (1, 0, 1, 3, 0), tuple(rng.normal(size=5)), rng.normal(size=32), rng.random(32)
    )
    for record in rng.normal(size=(10, 4)):
        (leaf,) = tree.leaves(record[:, None])
        actual = [
            tree.shapley_values().get(feature, np.zeros(32))[leaf]
            for feature in range(4)
        ]
        np.testing.assert_allclose(
            actual, brute_force.shapley_values(tree, record), atol=1e-12
        )


def test_contributions_match_brute_force_and_are_additive(
    spark, data_dir, table, explained
):
    np.testing.assert_allclose(
        explained.base_value + explained.filter(like="phi_").sum(axis=1),
        explained.margin,
    )
    package = load_latest_package(spark, data_dir)
    feature_names = list(package.feature_names)
    missing_bmi_row = table("patient_features").query("bmi.isna()").iloc[0]
    record = (
        missing_bmi_row[feature_names]
        .fillna(dict(zip(feature_names, package.defaults)))
        .to_numpy()
    )
    expected = sum(
        brute_force.shapley_values(tree, record) for tree in package.ensemble.trees
    )
    np.testing.assert_allclose(
        explained.loc[missing_bmi_row.name, [f"phi_{name}" for name in feature_names]],
        expected,
        atol=1e-12,
    )


def test_feature_importance_is_ranked_and_written(spark, data_dir, explained, tmp_path):
    ranking = to_pandas(
        explanation.explain_feature_importance(spark, data_dir, str(tmp_path)),
        "importance_rank",
    )
    contributions = explained["phi_" + ranking.feature]
    np.testing.assert_allclose(ranking.importance, contributions.abs().mean())
    np.testing.assert_allclose(
        ranking.negative_impact, contributions.clip(upper=0).mean()
    )
    assert ranking.importance.is_monotonic_decreasing
    assert set(read_csv(tmp_path / "feature_importance.csv").display_name) == set(
        DISPLAY_NAMES.values()
    )
    assert list(read_json(tmp_path / "top_features.json")["top_features"]) == list(
        ranking.feature.head(10)
    )


def test_contributions_by_feature_value(spark, data_dir, table, explained):
    actual = to_pandas(
        explanation.explain_by_feature_value(spark, data_dir), "feature", "bin_no"
    )
    for feature, values in table("patient_features")[list(FEATURES)].items():
        bins = (
            values
            if values.nunique() <= 10
            else (values.rank(method="min") - 1) * 10 // values.count()
        )
        expected = explained[f"phi_{feature}"].groupby(bins).agg(["size", "mean"])
        np.testing.assert_allclose(
            actual.loc[feature][["n_rows", "mean_contribution"]], expected, atol=1e-12
        )
        np.testing.assert_array_equal(
            actual.max_value[feature], values.groupby(bins).max()
        )


def test_single_patient_explanation_is_human_readable(
    spark, data_dir, usable, explained
):
    patient_id = int(usable.query("sex == 1 and target == 1").index[0])
    patient_explanation = explanation.explain_patient(spark, data_dir, patient_id)
    entries_by_feature = {
        entry["feature"]: entry for entry in patient_explanation["contributions"]
    }
    assert (patient_explanation["outcome"], entries_by_feature["Sex"]["value"]) == (
        "Disease",
        "Male",
    )
    assert entries_by_feature["Body Mass Index"]["contribution"] == pytest.approx(
        explained.phi_bmi[patient_id]
    )
    with pytest.raises(InvalidInputError, match="no patient"):
        explanation.explain_patient(spark, data_dir, int(explained.index.min()) - 1)
