"""Block aggregations count every row exactly once, regardless of the number of tasks."""

import numpy as np
import pytest

from auscult.operators import blocks, redundancy
from auscult.operators.blocks import Blocks
from tests.comparing import to_pandas


@pytest.mark.parametrize("n_tasks", [1, 21])
def test_tree_aggregation_merges_partial_sums(spark, monkeypatch, n_tasks):
    monkeypatch.setattr(blocks, "FAN_IN", 4)
    table = Blocks.of(
        spark.range(0, 50_000, 1, n_tasks)
        .where("id >= 5000")
        .selectExpr("id", "id % 3")
    )
    sums = table.sums_by_key(
        lambda matrix: {
            int(key): matrix[0][matrix[1] == key].sum() for key in set(matrix[1])
        }
    )
    assert sums == {
        key: sum(i for i in range(5000, 50_000) if i % 3 == key) for key in range(3)
    }


def test_empty_input_returns_no_sums(spark):
    assert Blocks.of(spark.range(0)).sums(lambda matrix: [matrix.sum()]) == []


@pytest.mark.parametrize("n_tasks", [1, 3, 21])
def test_finaliser_is_applied_exactly_once(spark, n_tasks):
    table = Blocks.of(spark.range(0, 100, 1, n_tasks))
    assert table.sums_by_key(
        lambda matrix: {7: matrix.sum()}, lambda key, total: [key, total]
    ) == {7: [7, 4950]}


def test_tree_aggregation_merges_triangular_factors(spark, monkeypatch):
    def compute_partitioned_vif(n_partitions):
        df = spark.range(0, 500, 1, n_partitions).selectExpr(
            "sin(id) AS a", "sin(id) + cos(id) AS b", "id AS c"
        )
        return to_pandas(
            redundancy.compute_vif(df.where("c > 60"), df.columns), "feature"
        )

    monkeypatch.setattr(redundancy, "FACTORS_PER_TASK", 3)
    np.testing.assert_allclose(
        compute_partitioned_vif(20), compute_partitioned_vif(1), rtol=1e-10
    )


@pytest.mark.parametrize(
    "n_sums, n_shuffles", [(1, 0), (blocks.MAX_COLLECT_ELEMENTS, 1)]
)
def test_shuffles_only_when_partial_sums_exceed_collect_limit(
    spark, monkeypatch, n_sums, n_shuffles
):
    shuffle_calls = []
    original_sums_in_groups = blocks._sums_in_groups
    monkeypatch.setattr(
        blocks,
        "_sums_in_groups",
        lambda *args: shuffle_calls.append(1) or original_sums_in_groups(*args),
    )
    table = Blocks.of(spark.range(0, 100, 1, 12))
    assert table.sums_by_key(
        lambda matrix: {7: matrix.sum()}, lambda _, total: total, n_sums
    ) == {7: 4950}
    assert len(shuffle_calls) == n_shuffles
