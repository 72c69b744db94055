"""Tasks stay balanced and generated code stays JIT-compilable, regardless of storage layout and session config."""

import re

import pytest

from auscult.clinical import SCORES
from auscult.operators import quantiles
from auscult.operators.scaling import ColumnScale, Scaler
from auscult.plans.preparation import tables
from auscult.plans.scoring.exams import score_raw_exams
from auscult.sources.sinks import write_report

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_COMPILED_BYTES = 8000


@pytest.fixture
def largest_method(spark, capsys):
    """Unset the method size limit and yield a helper that measures a DataFrame's largest generated method in bytes."""

    def get_max_method_size(df):
        df.explain("codegen")
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )

    original_limit = spark.conf.get(METHOD_LIMIT_SETTING)
    spark.conf.unset(METHOD_LIMIT_SETTING)
    yield get_max_method_size
    spark.conf.set(METHOD_LIMIT_SETTING, original_limit)


def test_feature_derivation_sets_and_restores_huge_method_limit(
    spark, small_dir, tmp_path, monkeypatch
):
    limits = {}
    original_write = tables.write_parquet
    original_limit = spark.conf.get(METHOD_LIMIT_SETTING)

    def record_limit_and_write(df, path):
        limits[path.rpartition("/")[2]] = spark.conf.get(METHOD_LIMIT_SETTING)
        return original_write(df, path)

    monkeypatch.setattr(tables, "write_parquet", record_limit_and_write)
    spark.conf.unset(METHOD_LIMIT_SETTING)
    try:
        tables.build_processed_table(spark, small_dir, str(tmp_path))
        assert (
            limits["unscaled.parquet"] == "8000"
            and spark.conf.get(METHOD_LIMIT_SETTING, None) is None
        )
    finally:
        spark.conf.set(METHOD_LIMIT_SETTING, original_limit)


@pytest.mark.parametrize(
    "scale",
    [
        ColumnScale("robust", 4.5, 0.5),
        ColumnScale("quantile", landmarks=(4.0, 5.0, 9.0)),
    ],
)
def test_raw_exam_scoring_codegen_stays_under_jit_limit(
    spark, small_dir, tmp_path, largest_method, scale
):
    scales = dict.fromkeys(SCORES, ColumnScale("robust", 1.0, 2.0)) | {
        "metabolic_syndrome_score": scale
    }
    write_report(spark, f"{tmp_path}/scaler.json", Scaler(scales).to_dict())
    assert (
        largest_method(score_raw_exams(spark, small_dir, scaling_dir=str(tmp_path)))
        < MAX_COMPILED_BYTES
    )
    assert spark.conf.get(METHOD_LIMIT_SETTING, None) is None


def test_score_scaler_fit_codegen_stays_under_jit_limit(
    spark, small_dir, tmp_path, largest_method, monkeypatch
):
    method_sizes = []

    def collect_and_record_size(df, _limit):
        rows = df.collect()
        method_sizes.append(largest_method(df))
        return rows

    monkeypatch.setattr(quantiles, "collect_summary", collect_and_record_size)
    score_raw_exams(spark, small_dir, str(tmp_path))
    assert method_sizes and max(method_sizes) < MAX_COMPILED_BYTES
