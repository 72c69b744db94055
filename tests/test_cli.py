"""Test the command-line interface."""

import json

import pandas as pd
import pytest

from auscult import cli
from auscult.catalog import jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"auscult {name}" in capsys.readouterr().out


def test_settings_fields_are_exposed_as_options(small_dir, tmp_path):
    options = [
        "--depth",
        "1",
        "--min-leaf-rows",
        "10",
        "--result",
        f"{tmp_path}/result",
    ]
    assert cli.main(["fit_risk_strata", "--data-dir", small_dir, *options]) == 0
    assert len(pd.read_parquet(tmp_path / "result")) == 2


def test_score_record_prints_json(small_dir, capsys):
    assert (
        cli.main(
            [
                "score_record",
                "--model-dir",
                small_dir,
                "--record",
                '{"systolic_bp": 170}',
            ]
        )
        == 0
    )
    assert 0 < json.loads(capsys.readouterr().out)["result"]["probability"] < 1


def test_result_does_not_overwrite_existing_folder(small_dir, tmp_path):
    (tmp_path / "precious.txt").touch()
    assert (
        cli.main(["roc_curve", "--data-dir", small_dir, "--result", str(tmp_path)]) == 1
    )
    assert (tmp_path / "precious.txt").exists()


def test_missing_table_is_reported_without_traceback(tmp_path, capsys):
    assert cli.main(["clean_exam_records", "--data-dir", str(tmp_path)]) == 1
    assert capsys.readouterr().err == f"error: No table at {tmp_path}/exams.parquet\n"
