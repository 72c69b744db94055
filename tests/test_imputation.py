"""Tests for chained imputation and the jobs that use it, checked against a sequential regression reference."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa

from auscult.catalog import get_equivalent_sql
from auscult.clinical import (
    CLINICAL_RANGES,
    FEATURES,
    LABEL_COLUMNS,
    MEASURES,
    SCORES,
    STANDARD_LABELS,
)
from auscult.operators.imputation import ChainedImputer, fit_chained_imputer
from auscult.operators.summaries import create_local_dataframe
from auscult.plans.preparation import features
from auscult.plans.preparation.cleaning import clean_exam_records, impute_chained
from auscult.plans.preparation.tables import (
    build_processed_table,
    prepare_feature_table,
    prepare_zone_file,
)
from tests import brute_force
from tests.comparing import to_pandas


def expected_imputed_records(records: pd.DataFrame) -> pd.DataFrame:
    numeric = pd.DataFrame(
        {
            c: records[c].where(records[c].between(*bounds))
            for c, bounds in CLINICAL_RANGES.items()
        }
    )
    label_maps = {
        column: dict(enumerate(sorted(labels)))
        for column, labels in STANDARD_LABELS.items()
    }
    for column, labels in label_maps.items():
        numeric[column] = records[column].map(
            {label: float(code) for code, label in labels.items()}
        )
    code_ranges = {
        column: (0, len(labels) - 1) for column, labels in label_maps.items()
    }
    imputed = brute_force.chained_impute(numeric, CLINICAL_RANGES | code_ranges)
    decoded = {
        column: imputed[column].round().map(labels)
        for column, labels in label_maps.items()
    }
    return imputed.assign(**decoded, n_imputed=numeric.isna().sum(axis=1))


def test_cohort_imputation_matches_sequential_regressions(
    spark, data_dir, table, tmp_path
):
    imputed = to_pandas(impute_chained(spark, data_dir, str(tmp_path)), "patient_id")
    pd.testing.assert_frame_equal(
        imputed, expected_imputed_records(table("cohort")), check_dtype=False, rtol=1e-9
    )
    assert (
        sum(json.loads((tmp_path / "imputation.json").read_text())["gaps"].values())
        == imputed.n_imputed.sum()
    )


def test_imputer_handles_sparse_constant_and_all_null_columns(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(600, 1)) + rng.normal(size=(600, 3)) / 2
    values[rng.random(values.shape) < 0.35] = np.nan
    pdf = pd.DataFrame(values, columns=["a", "b b", "c"]).assign(constant=3.0)
    bounds = {"a": (-0.5, 0.5)}
    df = spark.createDataFrame(
        pa.table(pdf.assign(unseen=np.nan).reset_index())
    ).repartition(20)
    imputer = fit_chained_imputer(df, [*pdf.columns, "unseen"], bounds)
    imputed = to_pandas(imputer.transform(df), "index")
    np.testing.assert_allclose(
        imputed[pdf.columns], brute_force.chained_impute(pdf, bounds), atol=1e-8
    )
    assert imputed.unseen.isna().all()


def test_imputer_is_noop_without_missing_values(spark):
    df = create_local_dataframe(spark, [(1.0, 5.0), (2.0, 3.0)], "a double, b double")
    assert fit_chained_imputer(df, ["a", "b"]).transform(df).collect() == df.collect()


def test_feature_table_is_imputed_capped_and_scaled(spark, data_dir, table, tmp_path):
    prepared = to_pandas(
        prepare_feature_table(spark, data_dir, str(tmp_path)), "patient_id"
    )
    patients = table("patient_features").astype(float)
    imputed = brute_force.chained_impute(patients)
    n_capped = 0
    for feature in FEATURES:
        q1, q3 = imputed[feature].quantile([0.25, 0.75])
        capped = (
            imputed[feature].clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
            if q3 > q1
            else imputed[feature]
        )
        n_capped += ((capped - imputed[feature]).abs() > 1e-9).sum()
        expected = capped if feature in SCORES else brute_force.robust_scale(capped)
        np.testing.assert_allclose(
            prepared[feature], expected, atol=1e-8, err_msg=feature
        )
    np.testing.assert_array_equal(prepared.target, patients.target)

    quality = json.loads((tmp_path / "quality.json").read_text())
    assert quality["capped_values"]["total"] == n_capped
    assert quality["missing_values"]["total"] == patients.target.isna().sum()
    loaded_imputer = ChainedImputer.from_dict(
        json.loads((tmp_path / "parameters.json").read_text())["imputer"]
    )
    reimputed_df = loaded_imputer.transform(
        spark.read.parquet(f"{data_dir}/patient_features.parquet")
    )
    np.testing.assert_allclose(
        to_pandas(reimputed_df, "patient_id").bmi, imputed.bmi, atol=1e-8
    )


def test_zone_file_falls_back_to_medians_when_regressions_overflow(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "few.csv").write_text(
        "id;huge;small;ward\n1;1e200;1;B\n2;;2;A\n3;-1e200;;\n4;0;3;B\n"
    )
    prepared = to_pandas(
        prepare_zone_file(spark, str(tmp_path), "raw", "few.csv"), "id"
    )
    assert (prepared.huge[2], prepared.small[3], prepared.ward[3]) == (0, 0, "B")


def test_processed_table_matches_individual_steps(spark, data_dir, duck, tmp_path):
    processed = to_pandas(build_processed_table(spark, data_dir), "id")
    imputed = expected_imputed_records(
        duck.sql(get_equivalent_sql(clean_exam_records))
        .df()
        .set_index("id")
        .sort_index()
    )
    imputed[[*MEASURES, *LABEL_COLUMNS]].rename_axis(
        "patient_id"
    ).reset_index().to_parquet(tmp_path / "cohort.parquet")
    steps = (
        features.encode_model_inputs,
        features.pressure_age_risk,
        features.metabolic_score,
        features.paradox_score,
    )
    results = [to_pandas(step(spark, str(tmp_path)), "patient_id") for step in steps]
    expected = pd.concat([imputed[list(MEASURES)], *results], axis=1)[
        [*FEATURES, "target"]
    ]
    assert processed.notna().all().all()
    pd.testing.assert_frame_equal(
        processed, expected, check_names=False, rtol=1e-7, atol=1e-7
    )
