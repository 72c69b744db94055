"""Tests that count-based quantiles are exact for tied, clustered and extreme values, over any number of scans."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from auscult.functions.columns import columns_by_name
from auscult.operators import quantiles
from auscult.operators.histograms import compute_value_profiles
from auscult.operators.information import binned_mutual_information
from auscult.operators.scaling import fit_scaler
from tests.comparing import to_pandas

N_ROWS = 3000


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(0)
    return {
        "tied": np.r_[np.full(N_ROWS // 3, 0.25), rng.random(N_ROWS * 2 // 3)],
        "crowded": np.r_[-1e6, 0.5 + rng.random(N_ROWS - 1) * 1e-9],
        "wide": rng.choice([-1, 1], N_ROWS) * 10 ** rng.uniform(-320, 305, N_ROWS),
        "zeros": rng.choice([-0.0, 0.0, 5e-324], N_ROWS),
        "gappy": np.where(
            rng.random(N_ROWS) < 0.6,
            rng.choice([np.nan, np.inf], N_ROWS),
            rng.normal(size=N_ROWS),
        ),
        "pair": np.r_[0.1, 0.9, np.full(N_ROWS - 2, np.nan)],
        "single": np.r_[0.3, np.full(N_ROWS - 1, np.nan)],
        "unseen": np.full(N_ROWS, np.nan),
    }


@pytest.fixture(scope="module")
def frame(spark, columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("max_listed", [quantiles.MAX_LISTED_VALUES, 0])
def test_order_statistics_match_sorted_values(frame, columns, monkeypatch, max_listed):
    monkeypatch.setattr(quantiles, "MAX_LISTED_VALUES", max_listed)
    actual = quantiles.compute_order_statistics(
        frame, columns_by_name(columns), lambda _, size: range(0, size, 37)
    )
    assert set(columns) - set(actual) == {"unseen"}
    for name, statistics in actual.items():
        ordered = np.sort(columns[name][np.isfinite(columns[name])])
        assert statistics.at == {
            rank: ordered[rank]
            for rank in [*range(0, len(ordered), 37), len(ordered) - 1]
        }
        assert 1 <= statistics.min_distinct <= len(np.unique(ordered))


def test_quantiles_are_interpolated_linearly(frame, columns):
    for name, actual in quantiles.compute_exact_quantiles(
        frame, columns_by_name(columns), quantiles.evenly_spaced_levels(37)
    ).items():
        expected = np.quantile(
            columns[name][np.isfinite(columns[name])], np.arange(38) / 37
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-12, err_msg=name)


@pytest.mark.parametrize("gap_share", [0.1, 0.45, 0.8])
def test_scaler_derives_post_imputation_quartiles_from_raw_data(spark, gap_share):
    rng = np.random.default_rng(1)
    values = np.where(rng.random(202) < gap_share, np.nan, rng.exponential(size=202))
    q1, median, q3 = np.quantile(
        np.nan_to_num(values, nan=np.nanmedian(values)), [0.25, 0.5, 0.75]
    )
    scale = fit_scaler(
        spark.createDataFrame(pa.table({"x": values})), {"x": "robust"}, fill=True
    ).scales["x"]
    assert (scale.centre, scale.divisor) == pytest.approx((median, (q3 - q1) or 1))


def test_low_cardinality_detection_is_exact(spark):
    feature_exprs = {
        f"n{n_distinct}": 1 + F.col("id") % n_distinct * 1e-12
        for n_distinct in (1, 15, 16, 20, 21)
    }
    df = spark.range(1680).withColumns(
        {"ward": F.lit("all"), "label": F.col("id") % 2, **feature_exprs}
    )
    kinds = (
        to_pandas(compute_value_profiles(df, list(feature_exprs), "ward"))
        .groupby("feature")
        .kind.agg(["first", "size"])
    )
    assert kinds.loc[["n1", "n15", "n16"]].to_numpy().tolist() == [
        ["value", 1],
        ["value", 15],
        ["bin", 10],
    ]
    n_bins = to_pandas(
        binned_mutual_information(df, list(feature_exprs), "label"), "feature"
    ).n_bins
    assert n_bins.to_dict() == {"n1": 1, "n15": 15, "n16": 16, "n20": 20, "n21": 20}
