"""Tests for loosely typed request payloads, the model registry and scoring job outputs."""

import json
import shutil

import numpy as np
import pandas as pd
import pytest

from auscult.clinical import FEATURES, SCORES
from auscult.errors import MissingInputError
from auscult.operators.summaries import create_local_dataframe
from auscult.plans.preparation import features
from auscult.plans.preparation.cleaning import clean_exam_records
from auscult.plans.preparation.ingestion import normalize_requests
from auscult.plans.scoring.exams import score_raw_exams
from auscult.plans.scoring.profiles import build_risk_profiles, export_decoded_profiles
from auscult.plans.scoring.requests import score_record, score_request_batch
from auscult.sources.packages import (
    MAX_PACKAGES,
    load_latest_package,
    load_packages,
    save_package,
)
from auscult.sources.tables import EXAM_SCHEMA
from tests.comparing import read_csv, read_json, to_pandas

# Synthetic payloads mapped to the expected parsed BMI. The default is 25.
VALID_PAYLOADS = {
    "{}": 25,
    '{"bmi": 31}': 31,
    ' {"note": {"bmi": 1}, "bmi": " 3.15e1 "} ': 31.5,
    '{"BMI": 31}': 25,
    '{"bmi": "27,5"}': 25,
    '{"bmi": "NaN"}': 25,
    '{"bmi": 1e999}': 25,
    '{"bmi": true}': 25,
    '{"bmi": [31]}': 25,
    '{"bmi": null}': 25,
}

# Synthetic, deliberately malformed payloads.
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "31",
    '[{"bmi": 31}]',
    '{"bmi": 31',
    '{"bmi": 31}}',
    "{} {}",
    "{'bmi': 31}",
    '"{}"',
]


def write_requests(spark, folder, rows):
    requests_df = create_local_dataframe(
        spark, rows, "request_id bigint, model_id bigint, payload string"
    )
    requests_df.write.parquet(f"{folder}/score_requests.parquet")


def test_strict_parsing_quarantines_invalid_payloads(spark, tmp_path):
    write_requests(
        spark,
        tmp_path,
        [
            (i, None, payload)
            for i, payload in enumerate([*VALID_PAYLOADS, *INVALID_PAYLOADS])
        ]
        * 2,
    )
    normalized = to_pandas(
        normalize_requests(spark, str(tmp_path), str(tmp_path)), "request_id"
    )
    assert list(normalized.bmi) == list(VALID_PAYLOADS.values())
    assert list(normalized.n_defaulted) == [
        14 - (bmi != 25) for bmi in VALID_PAYLOADS.values()
    ]
    assert len(pd.read_parquet(tmp_path / "unreadable_requests.parquet")) == len(
        INVALID_PAYLOADS
    )


def test_single_record_response_matches_batch_response(spark, data_dir, tmp_path):
    record = {"systolic_bp": "165", "age_years": 63, "bmi": None}
    write_requests(
        spark, tmp_path, [(1, None, json.dumps(record)), (2, -5, "{}"), (3, -5, "")]
    )
    batch_results = to_pandas(
        score_request_batch(spark, str(tmp_path), str(tmp_path), data_dir), "request_id"
    )
    assert list(batch_results.status) == ["ok", "unknown_model", "bad_payload"]

    lines = [
        line
        for path in (tmp_path / "responses.json").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    responses = {
        response.pop("request_id"): response for response in map(json.loads, lines)
    }
    assert score_record(spark, data_dir, record | {"bmi": np.nan}) == responses[1]
    assert responses[1]["result"]["probability"] == batch_results.probability[1]


def test_registry_retains_and_round_trips_all_packages(spark, data_dir, tmp_path):
    saved = [
        save_package(spark, package, str(tmp_path))
        for package in load_packages(spark, data_dir)
    ]
    assert [package.model_id for package in saved] == list(range(1, len(saved) + 1))
    np.testing.assert_equal(load_packages(spark, str(tmp_path)), saved)
    np.testing.assert_equal(load_latest_package(spark, str(tmp_path)), saved[-1])
    assert pd.read_parquet(tmp_path / "model_trees.parquet").tree_id.is_unique


def test_scoring_raises_without_a_model_package(spark, data_dir, tmp_path):
    with pytest.raises(MissingInputError, match="model_packages"):
        score_request_batch(spark, data_dir, model_dir=str(tmp_path))
    empty_packages_df = spark.read.parquet(f"{data_dir}/model_packages.parquet").where(
        "false"
    )
    empty_packages_df.write.parquet(f"{tmp_path}/model_packages.parquet")
    with pytest.raises(MissingInputError, match="no saved model package"):
        score_request_batch(spark, data_dir, model_dir=str(tmp_path))


def test_profiles_are_stored_with_their_group_metrics(spark, data_dir, tmp_path):
    by_level = to_pandas(build_risk_profiles(spark, data_dir, str(tmp_path))).groupby(
        "risk_level"
    )
    assert "bmi" in pd.read_parquet(tmp_path / "risk_profiles.parquet")
    csv_metrics = (
        read_csv(tmp_path / "risk_groups.csv").set_index("risk_level").sort_index()
    )
    np.testing.assert_allclose(csv_metrics.accuracy, by_level.correct.mean())
    json_metrics = read_json(tmp_path / "risk_groups.json")["risk_groups"]
    assert {
        level: metrics["n_rows"] for level, metrics in json_metrics.items()
    } == by_level.size().to_dict()


def test_union_of_risk_level_exports_equals_full_export(spark, data_dir, tmp_path):
    n_profiles = export_decoded_profiles(spark, data_dir, str(tmp_path)).count()
    full_export, *level_exports = (
        read_csv(tmp_path / f"{name}.csv")
        for name in ("all", "low", "moderate", "high")
    )
    assert len(full_export) == n_profiles and "High (≥240)" in set(
        full_export.cholesterol_category
    )
    assert [set(pdf.risk_level) for pdf in level_exports] == [
        {"Low"},
        {"Moderate"},
        {"High"},
    ]
    pd.testing.assert_frame_equal(
        *(
            pdf.set_index("patient_id").sort_index()
            for pdf in (full_export, pd.concat(level_exports))
        )
    )


def test_large_registry_loads_only_requested_packages(spark, small_dir, tmp_path):
    packages_df = spark.read.parquet(f"{small_dir}/model_packages.parquet")
    oldest_df = packages_df.orderBy("created_at").limit(1).drop("model_id")
    copies_df = oldest_df.selectExpr(
        "*", f"explode(sequence(-1000L - {2 * MAX_PACKAGES}, -1000L)) AS model_id"
    )
    packages_df.unionByName(copies_df).write.parquet(
        f"{tmp_path}/model_packages.parquet"
    )
    shutil.copyfile(
        f"{small_dir}/model_trees.parquet", tmp_path / "model_trees.parquet"
    )
    results = [
        score_request_batch(spark, small_dir, model_dir=folder)
        for folder in (small_dir, str(tmp_path))
    ]
    pd.testing.assert_frame_equal(*(to_pandas(df, "request_id") for df in results))


def test_raw_exam_features_match_training_features(spark, data_dir, table, tmp_path):
    cleaned_df = clean_exam_records(spark, data_dir).withColumnRenamed(
        "id", "patient_id"
    )
    cleaned_df.write.parquet(f"{tmp_path}/cohort.parquet")
    shutil.copyfile(f"{data_dir}/exams.parquet", tmp_path / "exams.parquet")
    scored = to_pandas(
        score_raw_exams(spark, str(tmp_path), str(tmp_path), model_dir=data_dir), "id"
    )
    assert scored.index.equals(table("exams").index)

    steps = (
        features.encode_model_inputs,
        features.pressure_age_risk,
        features.metabolic_score,
        features.paradox_score,
    )
    measures = to_pandas(cleaned_df, "patient_id").select_dtypes("number")
    inputs = pd.concat(
        [
            measures,
            *(to_pandas(step(spark, str(tmp_path)), "patient_id") for step in steps),
        ],
        axis=1,
    )
    inputs = (
        inputs[list(FEATURES)]
        .assign(bmi=measures.weight / (measures.height / 100) ** 2)
        .astype(float)
    )
    actual = scored.loc[inputs.index]
    np.testing.assert_allclose(
        actual[list(SCORES)], inputs[list(SCORES)].fillna(0), atol=1e-9
    )
    assert (
        actual.n_defaulted.max() > 0
        and (actual.n_defaulted == inputs.isna().sum(axis=1)).all()
    )
    np.testing.assert_allclose(
        actual.probability,
        load_latest_package(spark, data_dir).probabilities(inputs.to_numpy().T),
    )

    spark.read.parquet(f"{data_dir}/exams.parquet").limit(3).write.parquet(
        f"{tmp_path}/few/exams.parquet"
    )
    subset = to_pandas(
        score_raw_exams(
            spark, f"{tmp_path}/few", scaling_dir=str(tmp_path), model_dir=data_dir
        ),
        "id",
    )
    pd.testing.assert_frame_equal(subset, scored.loc[subset.index])


def test_raw_exam_scoring_handles_nulls_duplicates_and_empty_input(
    spark, small_dir, tmp_path
):
    # Synthetic exam records.
    complete = (
        1,
        20_000,
        1,
        170.0,
        80.0,
        140,
        90,
        2,
        1,
        0,
        0,
        1,
        None,
        None,
        None,
        None,
    )
    unknown_level = (2, *complete[1:7], 9, *complete[8:])
    missing_weight = (3, *complete[1:4], np.nan, *complete[5:])
    exams_df = spark.createDataFrame(
        [complete, complete, unknown_level, missing_weight, (None,) * len(complete)],
        EXAM_SCHEMA,
    )
    exams_df.write.parquet(f"{tmp_path}/exams.parquet")
    shutil.copyfile(f"{small_dir}/cohort.parquet", tmp_path / "cohort.parquet")
    scored = (
        score_raw_exams(spark, str(tmp_path), str(tmp_path), model_dir=small_dir)
        .orderBy("id")
        .collect()
    )
    assert [(row.id, row.n_defaulted) for row in scored] == [
        (None, 14),
        (1, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]
    assert scored[1] == scored[2] and all(0 <= row.probability <= 1 for row in scored)

    exams_df.limit(0).write.parquet(f"{tmp_path}/none/exams.parquet")
    assert (
        score_raw_exams(
            spark, f"{tmp_path}/none", scaling_dir=str(tmp_path), model_dir=small_dir
        ).collect()
        == []
    )
