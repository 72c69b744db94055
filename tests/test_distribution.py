"""Test ranks and AUC across range partition boundaries, with heavy ties and tightly clustered scores."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from auscult.operators.curves import (
    best_threshold,
    bounded_auc,
    ranking_quality,
    score_distribution,
)
from auscult.operators.distribution import Distribution
from auscult.operators.summaries import create_local_dataframe
from auscult.plans.audit.discrimination import approx_candidate_auc
from tests import brute_force
from tests.comparing import to_pandas


@pytest.fixture(scope="module")
def scores():
    """Return four score groups: one with a third of its rows tied, one tightly clustered, and two very small ones."""
    rng = np.random.default_rng(0)
    scores_by_group = {
        "tied": np.r_[np.full(1000, 0.25), rng.random(2000)],
        "crowded": 0.5 + rng.random(1500) * 1e-9,
        "pair": [0.1, 0.9],
        "single": [0.3],
    }
    pdf = pd.concat(
        pd.DataFrame({"name": name, "score": values})
        for name, values in scores_by_group.items()
    )
    return pdf.assign(
        label=(rng.random(len(pdf)) < pdf.groupby("name").score.rank(pct=True)).astype(
            int
        )
    )


def to_spark_dataframe(spark, scores):
    return spark.createDataFrame(pa.Table.from_pandas(scores, preserve_index=False))


@pytest.mark.parametrize("summarise", [Distribution.concordance, ranking_quality])
def test_auc_is_exact_across_range_partitions(spark, many_ranges, scores, summarise):
    summary = to_pandas(
        summarise(score_distribution(to_spark_dataframe(spark, scores), ["name"])),
        "name",
    )
    for name, rows in scores.groupby("name"):
        if rows.label.nunique() == 2:
            assert summary.auc[name] == pytest.approx(
                brute_force.auc(rows.score, rows.label), abs=1e-12
            )
    assert np.isnan(summary.auc["single"])


def test_ranks_are_exact_across_range_partitions(spark, many_ranges, scores):
    ranked = to_pandas(
        score_distribution(to_spark_dataframe(spark, scores), ["name"]).cumulative("n"),
        "name",
        "value",
    )
    counts = scores.groupby(["name", "score"]).size()
    np.testing.assert_array_equal(
        ranked.n_below, counts.groupby("name").cumsum() - counts
    )
    np.testing.assert_array_equal(
        ranked.n_total, counts.groupby("name").transform("sum")
    )


def test_large_groups_are_split_across_range_partitions(spark, many_ranges, scores):
    counts = to_pandas(
        score_distribution(to_spark_dataframe(spark, scores), ["name"]).counts
    )
    assert counts.groupby("range_no").size().max() < len(counts) / 4


def test_empty_input_has_no_groups(spark):
    empty_df = create_local_dataframe(spark, [], "name string, value double, label int")
    distribution = Distribution.of(empty_df, "value", ["name"], "label")
    assert distribution.concordance().isEmpty()
    assert distribution.cumulative("n").isEmpty()


def test_auc_bounds_stay_tight_for_clustered_scores(spark, scores):
    bounds = to_pandas(bounded_auc(to_spark_dataframe(spark, scores), ["name"]), "name")
    for name in ("tied", "crowded"):
        rows = scores[scores.name == name]
        actual = bounds.loc[name]
        assert (
            actual.auc_low - 1e-12
            <= brute_force.auc(rows.score, rows.label)
            <= actual.auc_high + 1e-12
        )
        assert actual.auc_low <= actual.auc <= actual.auc_high <= actual.auc_low + 0.002
    assert np.isnan(bounds.auc["single"])


def test_candidate_auc_bounds_contain_exact_auc(spark, data_dir, table):
    bounds = to_pandas(approx_candidate_auc(spark, data_dir), "model_name")
    valid_scores = table("candidate_scores").query(
        "0 <= base_score <= 1 and target in (0, 1)"
    )
    for name, rows in valid_scores.groupby("model_name"):
        actual = bounds.loc[name]
        assert (actual.n_disease, actual.n_healthy) == (
            rows.target.sum(),
            (1 - rows.target).sum(),
        )
        assert (
            actual.auc_low
            <= brute_force.auc(rows.base_score, rows.target)
            <= actual.auc_high
            <= actual.auc_low + 0.002
        )


def test_best_threshold_picks_highest_on_tie(spark):
    rows = [(0.9, 1)] * 4 + [(0.5, 0), (0.4, 1)] + [(0.1, 0)] * 4
    scored_df = create_local_dataframe(spark, rows, "score double, label int")
    assert best_threshold(score_distribution(scored_df)).first().threshold == 0.9
    assert best_threshold(score_distribution(scored_df.where("label = 1"))).isEmpty()


def test_cumulative_sums_span_arrow_batches_and_reset_per_group(spark, many_ranges):
    df = spark.range(600).selectExpr("id % 5 AS cohort", "id DIV 10 AS score")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        sums = Distribution.of(df, "score", ["cohort"]).cumulative("n").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(sums) == 300 and all(
        (row.n_below, row.n_total) == (2 * row.value, 120) for row in sums
    )
