"""Tests for the jobs that tune, train and package boosted models, evaluated on held-out data."""

import math
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from auscult.errors import InvalidInputError, MissingInputError
from auscult.plans.training import end_to_end
from tests.comparing import read_csv, to_pandas


def best_threshold(scores: pd.Series, labels: pd.Series) -> float:
    positives = scores[labels == 1].to_numpy()
    negatives = scores[labels == 0].to_numpy()
    candidates = [
        score
        for score in set(scores)
        if 5 * (positives >= score).sum() >= 4 * len(positives)
    ]
    return max(
        candidates,
        key=lambda t: (
            (positives >= t).sum() * len(negatives)
            + (negatives < t).sum() * len(positives),
            t,
        ),
    )


def test_resume_rejects_changed_input(
    spark, small_dir, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(end_to_end, "split_stage", lambda *_: 1 / 0)
    for source, error, message in (
        (small_dir, ZeroDivisionError, "zero"),
        (data_dir, InvalidInputError, "the input"),
    ):
        shutil.copyfile(f"{source}/exams.parquet", tmp_path / "exams.parquet")
        with pytest.raises(error, match=message):
            end_to_end.raw_exams_to_model(spark, str(tmp_path), f"{tmp_path}/run")


def test_stage_raises_when_upstream_output_is_missing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="processed.parquet"):
        end_to_end.split_stage(spark, str(tmp_path), seed=1)
