"""Test jobs on small inputs against hand-computed results: ties, boundary values, a single class and empty groups."""

import math
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from auscult.catalog import jobs
from auscult.clinical import FEATURES
from tests.comparing import read_json

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a function that runs a job on tables given as lists of partial rows. Omitted columns are null."""

    def run_job(job_name, columns, options=None, **tables):
        for name, rows in tables.items():
            fields = [
                field.with_nullable(True)
                for field in pq.read_schema(f"{small_dir}/{name}.parquet")
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(fields)),
                tmp_path / f"{name}.parquet",
            )
        df = jobs()[job_name](spark, str(tmp_path), **(options or {})).select(
            columns.split()
        )
        return [pytest.approx(tuple(row)) for row in df.orderBy(df.columns).collect()]

    return run_job


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [
        {"patient_id": patient_id, **dict(zip(columns.split(), row))}
        for patient_id, row in enumerate(rows)
    ]


def outcomes(*rows: tuple) -> list[dict]:
    return make_rows("risk_score actual_disease", *rows)


def make_candidate_rows(model_name: str, *rows: tuple) -> list[dict]:
    return [
        row | {"model_name": model_name, "holdout": "test"}
        for row in make_rows("base_score target", *rows)
    ]


def make_package_row(model_id: int, **overrides) -> dict:
    feature_fields = {
        "feature_names": FEATURES,
        "feature_defaults": [0.0] * len(FEATURES),
    }
    return {
        "model_id": model_id,
        "created_at": NOON,
        "bias": 0.0,
        **feature_fields,
        **overrides,
    }


def make_stump_row(
    model_id: int, tree_no: int, low_bmi_value: float, high_bmi_value: float
) -> dict:
    split = {"split_features": ["bmi"], "split_borders": [30.0]}
    leaves = {
        "leaf_values": [low_bmi_value, high_bmi_value],
        "leaf_weights": [1.0, 1.0],
    }
    return {
        "tree_id": 100 * model_id + tree_no,
        "model_id": model_id,
        "tree_no": tree_no,
        **split,
        **leaves,
    }


def test_precision_recall_counts_scores_at_threshold_as_positive(run):
    columns = "threshold n_flagged ppv sensitivity ap_contribution"
    predictions = outcomes((1.0, 1), (0.5, 1), (0.5, 0), (0.0, 0), (1.1, 1), (0.5, 9))
    expected = [(0, 4, 1 / 2, 1, 0), (0.5, 3, 2 / 3, 1, 1 / 3), (1, 1, 1, 1 / 2, 1 / 2)]
    assert run("precision_recall_curve", columns, predictions=predictions) == expected
    assert run("precision_recall_curve", columns, predictions=outcomes((0.3, 0))) == [
        (0.3, 1, 0, None, None)
    ]


def test_candidates_rank_by_auc_then_name_with_single_class_last(run):
    scores = (0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)
    rows = (
        make_candidate_rows("c", *scores)
        + make_candidate_rows("b", *scores)
        + make_candidate_rows("a", (0.9, 1))
    )
    actual = run(
        "rank_candidates",
        "auc_rank model_name auc average_precision",
        candidate_scores=rows,
    )
    assert actual == [
        (1, "b", 3.5 / 4, 5 / 6),
        (2, "c", 3.5 / 4, 5 / 6),
        (3, "a", None, None),
    ]


def test_score_on_quantile_edge_falls_in_lower_bin(run):
    rows = make_candidate_rows(
        "m", (0.1, 0), (0.2, 0), (0.2, 1), (0.2, 1), (0.6, 0), (0.9, 1)
    )
    actual = run(
        "calibration_curve_quantile",
        "bin_no n_rows mean_score disease_rate",
        candidate_scores=rows,
    )
    assert actual == [
        (0, 1, 0.1, 0),
        (1, 3, 0.2, 2 / 3),
        (7, 1, 0.6, 0),
        (9, 1, 0.9, 1),
    ]


def test_quintiles_drop_duplicate_edges(run):
    values = (
        (1, 7, 0),
        (1, 7, 1),
        (1, 7, 1),
        (2, 7, 0),
        (3, 7, 1),
        (4, 7, 0),
        (99, 99, None),
    )
    patients = make_rows("systolic_age_risk diastolic_age_risk target", *values)
    actual = run(
        "score_quintile_rates",
        "lower_edge upper_edge bin_no n_rows disease_rate",
        patient_features=patients,
    )
    assert actual == [
        (1, 2, 1, 4, 0.5),
        (2, 3, 2, 1, 1),
        (3, 4, 3, 1, 0),
        (7, 7, 1, 6, 0.5),
    ]


def test_only_last_histogram_bin_includes_upper_edge(run):
    patients = make_rows(
        "age_years target",
        (40, 0),
        (41, 0),
        (60, 0),
        (50, 1),
        (80, None),
        (math.nan, 1),
    )
    healthy_bins = [
        (0, bin_no, 40 + bin_no, int(bin_no in (0, 1, 19))) for bin_no in range(20)
    ]
    diseased_bins = [
        (1, bin_no, 49.5 + bin_no / 20, int(bin_no == 10)) for bin_no in range(20)
    ]
    by_outcome = run(
        "histograms_by_outcome",
        "target bin_no lower_edge n_rows",
        patient_features=patients,
    )
    assert by_outcome == healthy_bins + diseased_bins
    population_bins = [
        (40 + 2 * bin_no, 42 + 2 * bin_no, {0: 2, 5: 1, 10: 1, 19: 1}.get(bin_no, 0))
        for bin_no in range(20)
    ]
    assert (
        run("population_histograms", "lower_edge upper_edge n_rows") == population_bins
    )


def test_only_scores_beyond_iqr_fences_are_outliers(run):
    scores = 0.0, 0.35, 0.45, 0.55, 0.85, 0.65
    tables = {
        "predictions": outcomes(*zip(scores, [1] * 6)),
        "patient_features": make_rows("sex", *[(0,)] * 5),
    }
    assert run(
        "score_box_stats",
        "group_name n_rows q1 q3 whisker_low whisker_high n_outliers",
        **tables,
    ) == [
        ("Female", 5, 0.35, 0.55, 0.35, 0.85, 1),
        ("High", 1, 0.85, 0.85, 0.85, 0.85, 0),
        ("Low", 2, 0.0875, 0.2625, 0, 0.35, 0),
        ("Moderate", 3, 0.5, 0.6, 0.45, 0.65, 0),
    ]


def test_profiles_bin_only_above_fifteen_distinct_values(run):
    tables = {
        "predictions": outcomes(*[(0.35, 0)] * 15, *[(0.65, 1)] * 16, (0.9, 1)),
        "patient_features": make_rows("bmi", *zip([*range(15), *range(16)])),
    }
    unbinned = [("Low", value, "value", 1, 0) for value in range(15)]
    binned = [
        ("Moderate", 1.5 * bin_no, "bin", 0, n)
        for bin_no, n in enumerate([2, 1, 2, 1, 2, 1, 2, 1, 2, 2])
    ]
    assert (
        run(
            "risk_level_profiles",
            "risk_level bucket_start kind n_healthy n_disease",
            **tables,
        )
        == unbinned + binned
    )


def test_clinic_quality_rollup_on_boundary_values(run):
    measurements = {
        "age": 18_000,
        "height": 230,
        "weight": 40,
        "ap_hi": 250,
        "ap_lo": 40,
    }
    codes = dict.fromkeys(
        ["gender", "cholesterol", "gluc", "smoke", "alco", "active", "cardio"], 1
    )
    exam = (
        measurements
        | codes
        | {"examined_at": NOON, "received_at": NOON + timedelta(hours=24)}
    )
    exams = [
        exam | {"id": 1, "clinic_id": 1},
        exam | {"id": 2, "clinic_id": 2, "examined_at": NOON - timedelta(seconds=1)},
        exam
        | {
            "id": 3,
            "clinic_id": 9,
            "height": 230.5,
            "weight": None,
            "examined_at": None,
        },
    ]
    clinics = [
        {"clinic_id": 1, "clinic_name": "A", "area": "North"},
        {"clinic_id": 2, "clinic_name": "B"},
    ]
    columns = "scope group_name n_exams n_incomplete n_implausible n_duplicate n_late"
    assert run("clinic_quality_rollup", columns, exams=exams, clinics=clinics) == [
        ("all", "All", 3, 1, 1, 1, 1),
        ("area", "North", 1, 0, 0, 0, 0),
        ("area", "Unknown", 2, 1, 1, 1, 1),
        ("clinic", "A", 1, 0, 0, 0, 0),
        ("clinic", "B", 1, 0, 0, 1, 1),
        ("clinic", "Unknown", 1, 1, 1, 0, 0),
    ]


def test_saved_models_are_compared_with_latest_using_per_model_thresholds(run):
    tables = {
        "patient_features": make_rows("bmi target", (30, 0), (None, 1), (31, 1)),
        "model_packages": [make_package_row(2, threshold=0.6), make_package_row(1)],
        "model_trees": [
            make_stump_row(model_id, 1, 0.0, math.log(3)) for model_id in (1, 2)
        ],
    }
    columns = "model_id mean_probability brier sensitivity specificity n_other_prediction n_other_group"
    expected = [(1, 1.75 / 3, 0.1875, 1, 0, 2, 0), (2, 1.75 / 3, 0.1875, 0.5, 1, 0, 0)]
    assert run("compare_saved_models", columns, **tables) == expected


def test_early_stopping_does_not_count_equal_loss_as_improvement(run):
    trees = [
        make_stump_row(
            1, tree_no, 0.0, {1: math.log(3), 42: math.log(3)}.get(tree_no, 0.0)
        )
        for tree_no in range(1, 43)
    ]
    tables = {
        "patient_features": make_rows("bmi target", (31, 1)),
        "model_packages": [make_package_row(1)],
        "model_trees": trees,
    }
    expected = [
        (tree_no, math.log(4 / 3), True, tree_no == 1) for tree_no in range(1, 42)
    ]
    expected.append((42, math.log(10 / 9), False, False))
    assert (
        run("boosting_loss_curve", "tree_no log_loss reached is_best", **tables)
        == expected
    )


def test_decision_summary_floors_threshold_to_grid_and_requires_positive_improvement(
    run,
):
    tables = {
        "patient_features": make_rows("bmi target", (20, 0), (40, 1)),
        "model_packages": [make_package_row(1, threshold=0.375)],
        "model_trees": [make_stump_row(1, 1, -5.0, 0.0)],
    }
    columns = "grid_threshold net_benefit improvement is_useful improvement_weighted is_useful_weighted"
    assert run("decision_summary", columns, **tables) == [
        (0.37, 0.5, 0, False, 0.5 * 37 / 63, True)
    ]


def test_clipping_reports_only_out_of_range_values(run, tmp_path):
    cohort = make_rows("height", (129,), (130,), (230,), (231,), (None,))
    actual = run(
        "clip_to_clinical_ranges",
        "height",
        {"output_dir": str(tmp_path)},
        cohort=cohort,
    )
    assert actual == [(None,), (130,), (130,), (230,), (230,)]
    assert {
        name: n
        for name, n in read_json(tmp_path / "clipping.json")["clipped"].items()
        if n
    } == {"height": 2}
