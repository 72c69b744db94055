"""Tests that splits have exact sizes and depend only on the keys and seed."""

import json
import math

import pandas as pd
import pytest
from auscult.plans.scoring.explanation import sample_for_explanation
from tests.comparing import to_pandas


def test_samples_have_exact_sizes_and_are_nested(spark, data_dir, table):
    small_ids, large_ids, all_ids = (
        set(to_pandas(sample_for_explanation(spark, data_dir, size)).patient_id)
        for size in (10, 6000, 10**6)
    )
    assert (len(small_ids), len(large_ids)) == (10, 6000)
    assert small_ids < large_ids < all_ids == set(table("patient_features").index)
