"""Test embedding similarity search and deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from auscult.llm import grid_join, neighbours
from auscult.llm.grid_join import find_near_duplicate_vectors
from auscult.llm.neighbours import (
    exact_neighbours,
    nearest_neighbours,
    pseudo_rotate,
    recall,
)
from auscult.llm.queries import duplicate_embeddings, nearest_embeddings
from auscult.llm.vectors import cosine_similarities, meets_cosine_threshold
from tests.llm.brute_force import (
    as_multiset,
    links_and_components,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]
EDGE_CASE_ROWS = [
    *((100 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS * 2)),
    (None, [1.0, 0.0], 0),
    (1, [1.0, 0.0], 0),
    (1, [1.0, 0.0], 0),
    (2, [2.0**1000, 0.0], 0),
    (3, [2.0**-1000], 0),
    (4, [1.0, 0.0], None),
    (5, [1.0, 0.0], None),
    (6, [1.0, 0.0], 1),
    (7, [1.0, 0.2], 0),
    (8, [1.0, 0.4], 0),
    (9, [-1.0, 0.0], 0),
]


def normalise_vector(vector, n_dims):
    if (
        vector is None
        or None in vector
        or not np.isfinite(vector).all()
        or not any(vector)
    ):
        return np.full(n_dims, np.nan)
    scaled = np.pad(vector, (0, n_dims - len(vector))) / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)


def pairwise_cosine_similarities(rows):
    n_dims = max(len(row[1] or []) for row in rows)
    unit_vectors = np.array([normalise_vector(row[1], n_dims) for row in rows])
    return np.array([(unit_vectors * vector).sum(axis=1) for vector in unit_vectors])


def expected_neighbours(rows, query_stride):
    rows = list({row[0]: row for row in rows if row[0] is not None}.values())
    expected = []
    for (query_id, *_), scores in zip(rows, pairwise_cosine_similarities(rows)):
        if query_id % query_stride == 0:
            ranked = sorted(
                (-score, row[0])
                for row, score in zip(rows, scores)
                if row[0] != query_id and score > -2
            )
            expected += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(ranked[:5], 1)
            ]
    return sorted(expected)


def expected_groups(rows, threshold=0.98):
    is_similar = pairwise_cosine_similarities(rows) >= threshold
    ids = [row[0] for row in rows]
    assignments = links_and_components(
        ids,
        lambda a, b: is_similar[a, b]
        and rows[a][2] is not None
        and rows[a][2] == rows[b][2],
    )
    return [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, (n_links, component) in zip(ids, assignments)
    ]


def assert_rows_match(result, expected):
    assert sorted(map(tuple, result.collect())) == [
        pytest.approx(row, abs=1e-12) for row in expected
    ]


@pytest.fixture(scope="module")
def sample_rows(plain_dir):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{plain_dir}/embeddings.parquet").to_pylist()
    ]


def test_nearest_neighbours_on_sample_table(spark, plain_dir, sample_rows):
    expected = {
        (row[0], row[2]): row[3] for row in expected_neighbours(sample_rows, 50)
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in nearest_embeddings(spark, plain_dir).collect()
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in actual.keys() & expected.keys()
    )


def test_out_of_sample_recall_with_skewed_bucket(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 100)
    vectors = np.random.default_rng(1).normal(size=(3_000, 24))
    vectors[1_000:2_000] = vectors[0]
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    embeddings = spark.createDataFrame(rows, SCHEMA)
    is_query = F.col("vec_id") % 5 == 0
    approx_df = nearest_neighbours(embeddings, is_query, max_sample=100)
    exact_df = exact_neighbours(embeddings, is_query)
    assert_rows_match(exact_df, expected_neighbours(rows, 5))
    assert 0.9 <= recall(approx_df, exact_df) < 1
    duplicates = sorted(approx_df.where("query_id = 1000").collect())
    assert [row.vec_id for row in duplicates] == [0, 1_001, 1_002, 1_003, 1_004]


def test_nearest_neighbours_on_edge_case_rows(spark):
    embeddings = with_clashing_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA), "score", "rank", "bucket", "asks"
    )
    assert_rows_match(
        nearest_neighbours(embeddings, F.lit(True), target_recall=1),
        expected_neighbours(EDGE_CASE_ROWS, 1),
    )


def test_query_with_too_few_candidates_falls_back_to_exact_search(spark):
    rows = [(0, [1.0, 0.5], 0), (1, [1.0, 0.5], 0), (2, [-1.0, -0.5], 0)]
    actual = nearest_neighbours(
        spark.createDataFrame(rows, SCHEMA), F.lit(True), target_recall=0.1
    )
    assert_rows_match(actual, expected_neighbours(rows, 1))


def test_pseudo_rotation_preserves_angles():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(5, 16))
    rotated = pseudo_rotate(vectors, rng.choice([-1.0, 1.0], (3, 16)))
    np.testing.assert_allclose(rotated @ rotated.T, vectors @ vectors.T)
    assert not np.allclose(np.abs(rotated), np.abs(vectors))


def test_cosine_threshold_is_exact_and_inclusive():
    left, right = np.random.default_rng(4).normal(size=(2, 12, 64))
    similarities = cosine_similarities(left, right)
    for threshold in (
        0.1,
        1.0,
        *similarities.ravel(),
        *np.nextafter(similarities.ravel(), 2),
    ):
        assert (
            meets_cosine_threshold(left, right, threshold)
            == (similarities >= threshold)
        ).all()


def test_near_duplicates_on_sample_table(spark, plain_dir, sample_rows):
    assert as_multiset(duplicate_embeddings(spark, plain_dir)) == as_multiset(
        expected_groups(sample_rows)
    )


def test_near_duplicates_on_edge_case_rows(spark):
    embeddings = with_clashing_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA), "kept", "group", "fingerprint"
    )
    assert (8, 1, 1, False) in expected_groups(EDGE_CASE_ROWS)
    assert as_multiset(
        find_near_duplicate_vectors(embeddings, within="label")
    ) == as_multiset(expected_groups(EDGE_CASE_ROWS))


def test_block_pruning_preserves_all_matching_pairs(spark, monkeypatch, many_ranges):
    for name, value in {"BLOCK_ROWS": 16, "LEAF_ROWS": 4, "INTERVAL_PARTS": 6}.items():
        monkeypatch.setattr(grid_join, name, value)
    tile_counts, original_tiles = [], grid_join._tiles
    monkeypatch.setattr(
        grid_join,
        "_tiles",
        lambda *args: tile_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1_500, 20)) * np.array([1.0] * 3 + [0.03] * 17)
    vectors[:500] = (
        vectors[0] + rng.normal(size=(500, 20)) * 0.02 * (np.arange(500) % 2)[:, None]
    )
    rows = [
        (int(vec_id), vector.tolist(), int(vec_id) % 2)
        for vec_id, vector in zip(rng.permutation(1_500), vectors)
    ]
    assert as_multiset(
        find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), within="label")
    ) == as_multiset(expected_groups(rows))
    blocks_per_label = 1_250 / 2 / 16
    assert tile_counts[0] < 0.5 * blocks_per_label**2


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0], 0)]])
def test_empty_or_single_row_input(spark, rows):
    embeddings = spark.createDataFrame(rows, SCHEMA)
    assert nearest_neighbours(embeddings, F.lit(True)).collect() == []
    assert as_multiset(find_near_duplicate_vectors(embeddings)) == as_multiset(
        (0, 0, 0, True) for _ in rows
    )
