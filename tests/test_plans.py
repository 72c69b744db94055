"""Tests that physical plans avoid unnecessary shuffles, sorts and scans, which are costly on large tables."""

import re

import pytest

from auscult.catalog import jobs
from auscult.sources.exam_files import explode_delivery_lines, ingest_lines


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(name):
        jobs()[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["assign_clinical_groups", "scale_robust", "explain_patients", "score_raw_exams"],
)
def test_fitted_transforms_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("fairness_by_group")
    columns_read = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ]
    assert columns_read == [
        ["patient_id", "risk_score", "actual_disease"],
        ["patient_id", "systolic_bp", "diastolic_bp", "age_years", "sex"],
    ]
    assert "LessThanOrEqual(risk_score,1.0)" in plan_text


def test_roc_curve_avoids_single_partition_sort_and_extra_shuffle(plan, many_ranges):
    nodes = plan("roc_curve").split("\n\n")
    shuffle_or_sort_nodes = [
        node for node in nodes if re.match(r"\(\d+\) (\w*Exchange|Window|Sort)", node)
    ]
    assert shuffle_or_sort_nodes and not any(
        "value#" in node for node in shuffle_or_sort_nodes
    )


def test_exam_file_bodies_are_scanned_once(spark, small_dir, capsys):
    ingest_lines(
        explode_delivery_lines(spark.read.parquet(f"{small_dir}/exam_files.parquet"))
    ).parsed.explain("formatted")
    assert len(re.findall("ReadSchema: .*body", capsys.readouterr().out)) == 1
