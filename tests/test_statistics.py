"""Tests for hypothesis tests, estimators and sketches that have no SQL equivalent."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from auscult.clinical import (
    EXAM_COLUMNS,
    FEATURES,
    MAIN_MEASURES,
    RISK_FACTORS,
    SCORES,
    STANDARD_LABELS,
)
from auscult.functions.columns import columns_by_name
from auscult.operators import association, redundancy
from auscult.operators.information import (
    _in_ranges,
    _group_batches_by_range,
    compute_neighbour_counts,
)
from auscult.operators.summaries import create_local_dataframe
from auscult.plans.exploration import associations
from auscult.plans.exploration.distributions import density_curves
from auscult.plans.preparation.quality import approx_column_profile
from tests import brute_force
from tests.comparing import to_pandas


@pytest.fixture(scope="module")
def labelled(table):
    return table("patient_features").query("target in (0, 1)")


def expected_vif(pdf: pd.DataFrame, column: str) -> float:
    return (pdf[column] ** 2).sum() / np.linalg.lstsq(
        pdf.drop(columns=column), pdf[column]
    )[1][0]


def test_rank_sum_test(spark, labelled, tmp_path):
    sample = labelled.head(150)
    sample.reset_index().to_parquet(tmp_path / "patient_features.parquet")
    actual = to_pandas(associations.rank_sum_effects(spark, str(tmp_path)), "feature")
    for feature in MAIN_MEASURES:
        healthy, diseased = (
            sample[feature][sample.target == label].dropna().to_numpy()
            for label in (0, 1)
        )
        signs = np.sign(healthy[:, None] - diseased)
        ties = sample[feature].value_counts()
        variance = (
            signs.size
            / 12
            * (
                ties.sum()
                + 1
                - (ties**3 - ties).sum() / (ties.sum() * (ties.sum() - 1))
            )
        )
        p_value = math.erfc((abs(signs.sum()) / 2 - 0.5) / math.sqrt(2 * variance))
        expected = [
            np.median(healthy),
            np.median(diseased),
            (signs + 1).sum() / 2,
            min(p_value, 1),
            signs.mean(),
        ]
        assert list(
            actual.loc[feature, "median_healthy":"cliffs_delta"]
        ) == pytest.approx(expected, rel=1e-9)
        assert actual.stars[feature] == "*" * sum(
            p_value < alpha for alpha in (0.001, 0.01, 0.05)
        )
    assert actual.sort_values("effect_rank").cliffs_delta.abs().is_monotonic_decreasing


def test_chi_square_test(spark, data_dir, table):
    actual = to_pandas(associations.chi_square_associations(spark, data_dir), "feature")
    cohort = table("cohort")
    for factor in RISK_FACTORS:
        crosstab = pd.crosstab(cohort[factor], cohort.target)
        observed = crosstab.loc[
            list(STANDARD_LABELS[factor]), list(STANDARD_LABELS["target"])
        ].to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        uncorrected_chi2 = ((observed - expected) ** 2 / expected).sum()
        dof = len(observed) - 1
        chi2 = (
            ((abs(observed - expected) - 0.5).clip(0) ** 2 / expected).sum()
            if dof == 1
            else uncorrected_chi2
        )
        p_value = math.erfc(math.sqrt(chi2 / 2)) if dof == 1 else math.exp(-chi2 / 2)
        expected_stats = [
            observed.sum(),
            dof,
            chi2,
            p_value * (p_value >= 1e-12),
            math.sqrt(uncorrected_chi2 / observed.sum()),
        ]
        assert list(actual.loc[factor, :"cramers_v"]) == pytest.approx(
            expected_stats, rel=1e-9, abs=0
        )


def test_chi_square_requires_two_categories_per_variable(spark):
    rows = [("x", "x", None, 1), ("x", "y", None, 1), ("x", None, None, 0)]
    df = create_local_dataframe(spark, rows, "a string, b string, c string, y int")
    result_df = association.chi_square_tests(df, columns_by_name("abc"), df.y)
    assert sorted(map(tuple, result_df.collect())) == [
        (name, n, *[None] * 5) for name, n in zip("abc", (3, 2, 0))
    ]


def test_variance_inflation(spark, data_dir, table):
    actual = to_pandas(associations.variance_inflation(spark, data_dir), "feature")
    complete = table("patient_features")[list(FEATURES)].dropna()
    assert set(actual.n_rows) == {len(complete)}
    np.testing.assert_allclose(
        actual.vif,
        [expected_vif(complete, feature) for feature in actual.index],
        rtol=1e-9,
    )


def test_vif_is_null_for_perfectly_collinear_columns(spark):
    a, b, c = np.random.default_rng(3).normal(size=(3, 50))
    schema = "a double, b double, mix double, c double, zero double"
    df = create_local_dataframe(spark, zip(a, b * 1e6, a + b, c, 0 * c), schema)
    vifs = to_pandas(redundancy.compute_vif(df, df.columns), "feature").vif
    assert vifs.dropna().to_dict() == {
        "c": pytest.approx(expected_vif(pd.DataFrame({"a": a, "b": b, "c": c}), "c"))
    }


def test_screening_report(spark, data_dir, labelled, tmp_path):
    actual = to_pandas(
        associations.feature_screening_report(spark, data_dir, str(tmp_path)), "feature"
    )
    imputed = labelled[list(SCORES)].fillna(labelled.median())
    for score in SCORES:
        by_class = imputed[score].groupby(labelled.target)
        auc = brute_force.auc(imputed[score], labelled.target)
        pooled_std = math.sqrt(
            (by_class.var() * (by_class.size() - 1)).sum() / (len(imputed) - 2)
        )
        cohens_d = by_class.mean().diff()[1] / pooled_std
        correlation = imputed[score].corr(labelled.target)
        expected = [
            max(auc, 1 - auc),
            cohens_d,
            correlation,
            0,
            expected_vif(imputed, score),
        ]
        assert list(actual.loc[score, :"vif"]) == pytest.approx(expected, rel=1e-9)
    assert "mutual_info" in pd.read_csv(
        next((tmp_path / "feature_screening.csv").glob("*.csv"))
    )


def test_density_curves_approximate_exact_kde(spark, data_dir, labelled):
    curves = to_pandas(density_curves(spark, data_dir), "feature", "target", "point_no")
    assert len(curves) == len(SCORES) * 2 * 200
    for (score, label), curve in curves.groupby(["feature", "target"]):
        values = labelled[score][labelled.target == label].dropna().to_numpy()
        bandwidth = (
            values.std(ddof=1)
            * len(values) ** -0.2
            * (0.6 if score.endswith("age_risk") else 1)
        )
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        density = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(curve.grid_value, grid, atol=1e-9)
        np.testing.assert_allclose(curve.density, density, atol=1e-4 * density.max())


def test_neighbour_counts_are_exact_across_ranges(spark):
    rng = np.random.default_rng(4)
    values = np.r_[np.zeros(100), rng.integers(-60, 60, 200)]
    noise = rng.random(300)
    labels = np.r_[rng.random(100) < 0.4, rng.random(200) < 0.05].astype(int)
    positions = values + noise * 1e-4
    expected = Counter()
    for position, label in zip(positions, labels):
        distances = abs(positions - position)
        expected[label, (distances < np.sort(distances[labels == label])[3]).sum()] += 1

    schema = "feature string, value double, label int, noise double"
    points_df = create_local_dataframe(
        spark, zip(["x"] * 300, values, labels, noise), schema
    )
    actual = Counter()
    for row in compute_neighbour_counts(points_df, k=3, points_per_range=25).collect():
        actual[row.label, row.closer] += row.n
    assert actual == expected


def test_neighbour_search_task_buffers_one_range_at_a_time(spark):
    points_df = spark.range(5000).selectExpr(
        "0 AS feature", "double(id % 2) AS value", "sin(id) AS noise"
    )
    sorted_df, n_ranges = _in_ranges(points_df, points_per_range=40)
    batches = iter(sorted_df.toArrow().to_batches(max_chunksize=33))
    table_iter = _group_batches_by_range(batches)
    assert len(next(table_iter)) <= 40 and sum(map(len, batches)) > 4900

    range_tables = list(
        _group_batches_by_range(sorted_df.toArrow().to_batches(max_chunksize=33))
    )
    range_ids = [
        range_id
        for range_table in range_tables
        for range_id in range_table["range_no"].unique().to_pylist()
    ]
    assert max(map(len, range_tables)) == 40 and sum(map(len, range_tables)) == 5000
    assert (
        range_ids == sorted(set(range_ids))
        and len(range_ids) == len(range_tables)
        and range_ids[-1] < n_ranges
    )


def test_knn_mutual_information_is_close_to_binned_estimate(spark, data_dir):
    knn = to_pandas(
        associations.mutual_information_neighbors(spark, data_dir), "feature"
    )
    binned = to_pandas(
        associations.mutual_information_binned(spark, data_dir), "feature"
    ).loc[knn.index]
    assert knn.n_rows.equals(binned.n_rows)
    np.testing.assert_allclose(knn.mutual_info, binned.mutual_info, atol=0.015)


def test_approx_column_profile_is_within_error_bounds(spark, data_dir, table):
    profile = to_pandas(approx_column_profile(spark, data_dir), "column_name")
    exams = table("exams")
    for column in EXAM_COLUMNS:
        values = np.sort(exams[column].dropna())
        actual = profile.loc[column]
        assert list(actual[:3]) == [len(values), values[0], values[-1]]
        assert actual.n_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)
        for level, estimate in zip((0.25, 0.5, 0.75), actual[3:6]):
            assert (
                values[int((level - 0.001) * len(values))]
                <= estimate
                <= values[int((level + 0.001) * len(values))]
            )
