"""Tests for jobs that write multiple tables or a JSON report in one run."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from auscult.catalog import get_equivalent_sql, jobs
from auscult.plans.audit.report import responsible_ai_report
from auscult.plans.exploration.report import exploration_report
from auscult.plans.preparation.quality import data_quality_report
from auscult.plans.preparation.scaling import cap_outliers_iqr
from auscult.plans.scoring.profiles import build_risk_profiles
from auscult.plans.scoring.report import saved_model_report
from tests import brute_force
from tests.comparing import assert_same_rows, read_json, to_pandas


@pytest.mark.parametrize("report", [exploration_report, responsible_ai_report])
def test_report_tables_match_job_results(spark, data_dir, duck, tmp_path, report):
    jobs_by_name = jobs()
    for entry in report(spark, data_dir, str(tmp_path)).collect():
        actual = pq.read_table(tmp_path / entry.location)
        assert actual.num_rows == entry.n_rows > 0
        if sql := get_equivalent_sql(jobs_by_name[entry.table_name]):
            assert_same_rows(actual, duck.sql(sql).to_arrow_table())


def test_saved_model_report_matches_scored_patients(
    spark, data_dir, duck, table, tmp_path
):
    manifest = saved_model_report(spark, data_dir, str(tmp_path)).collect()
    tables = {
        entry.table_name: pd.read_parquet(tmp_path / entry.location)
        for entry in manifest
    }
    scored = (
        duck.sql(get_equivalent_sql(build_risk_profiles))
        .df()
        .join(table("patient_features").sex, on="patient_id")
    )
    auc = brute_force.auc(scored.risk_score, scored.actual_disease)
    roc = tables["roc_curve"].sort_values("threshold", ascending=False)
    assert [
        tables["performance"].auc[0],
        np.trapezoid([0, *roc.tpr], [0, *roc.fpr]),
    ] == pytest.approx([auc, auc])
    assert tables["calibration_curve"].n_rows.sum() == len(scored)

    accuracy = tables["metrics"].set_index("risk_level").accuracy
    assert accuracy.to_dict() == pytest.approx(
        scored.groupby("risk_level").correct.mean().to_dict()
    )
    sensitivity_pct = (
        tables["by_group"].set_index("group_name").sensitivity_pct["Female"]
    )
    assert sensitivity_pct == pytest.approx(
        100 * scored.query("sex == 0 and actual_disease == 1").correct.mean()
    )


def test_quality_report_includes_shape_and_missing_counts(
    spark, data_dir, table, tmp_path
):
    quality = to_pandas(data_quality_report(spark, data_dir, str(tmp_path)))
    report = read_json(tmp_path / "data_quality.json")
    assert report["shape"] == {"rows": len(table("exams")), "columns": 12}
    assert report["missing_values"]["total"] == quality.n_missing.sum()
    assert pd.Timestamp(report["created_at"]).tzinfo is not None


def test_outlier_capping_preserves_missing_values_and_target(
    spark, data_dir, table, tmp_path
):
    caps = to_pandas(cap_outliers_iqr(spark, data_dir, str(tmp_path)), "feature").loc[
        "bmi"
    ]
    capped = (
        pd.read_parquet(tmp_path / "capped.parquet")
        .set_index("patient_id")
        .sort_index()
    )
    patients = table("patient_features")
    expected = patients.bmi.clip(caps.lower_cap, caps.upper_cap)
    pd.testing.assert_series_equal(
        capped.bmi.where(capped.bmi.abs() < float("inf")), expected
    )
    pd.testing.assert_series_equal(capped.target, patients.target)
