"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each hash function applies a pseudo-random rotation (three rounds of random sign flips and a fast Hadamard transform)
and returns the closest signed axis. A bucket id concatenates one or more hashes, depending on the row count. Each row
is indexed in one bucket per hash table, and queries also probe the next-best buckets. Rows and probes are cogrouped by
bucket, and candidates are ranked by exact cosine similarity. Skewed buckets are split into tiles, never truncated.

The number of probes needed for a given recall depends on the data, so it is calibrated against brute-force results for
a bounded sample of queries. The smallest probe count that reaches the target recall is then used for all queries.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from auscult.errors import InvalidInputError
from auscult.llm.batches import find_runs
from auscult.llm.tables import Store, broadcast_if_small, scratch_tables, stored
from auscult.llm.vectors import (
    to_list_array,
    to_padded_matrix,
    cosine_similarities,
    normalise_rows,
    is_valid_vector,
    get_embedding_shape,
)

logger = logging.getLogger(__name__)

ROWS_PER_BUCKET = 64
MAX_PROBES = 4_096
TILE_ROWS = 1_024
ELEMENTS_PER_BATCH = 2_000_000


class CrossPolytopeLSH(NamedTuple):
    """Cross-polytope hash functions for a set of LSH tables."""

    signs: np.ndarray  # shape: (tables, hashes, rotation rounds, dimensions)
    widths: list[int]  # number of axes used by each hash function

    @classmethod
    def fitting(cls, n_rows: int, n_dimensions: int, n_tables: int, seed: int) -> Self:
        """Create hash tables sized for about ``ROWS_PER_BUCKET`` rows per bucket. The last hash may use fewer axes."""
        padded_dim = 1 << (n_dimensions - 1).bit_length()
        n_full, extra_bits = divmod(
            round(math.log2(max(n_rows / ROWS_PER_BUCKET, 2))), padded_dim.bit_length()
        )
        widths = [padded_dim] * n_full + ([1 << (extra_bits - 1)] if extra_bits else [])
        return cls(
            np.random.default_rng(seed).choice(
                [-1.0, 1.0], (n_tables, len(widths), 3, padded_dim)
            ),
            widths,
        )

    def buckets(self, vectors: pa.ListArray, n_probes: int) -> np.ndarray:
        """Return each vector's top ``n_probes`` bucket ids per table, best first. Ids are unique across tables."""
        unit_vectors = normalise_rows(to_padded_matrix(vectors, self.signs.shape[-1]))
        return np.stack(
            [
                self._probe(unit_vectors, table, n_probes)
                for table in range(len(self.signs))
            ],
            axis=1,
        )

    def rows_per_step(self, n_probes: int) -> int:
        """Return the batch size that keeps the memory usage of :meth:`buckets` bounded."""
        return max(
            1,
            ELEMENTS_PER_BATCH
            // (n_probes * (2 * self.signs.shape[-1] + len(self.signs))),
        )

    def _probe(self, unit_vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        rows = np.arange(len(unit_vectors))[:, None]
        scores = np.zeros(rows.shape)
        buckets = np.full(rows.shape, table)
        for sign_flips, width in zip(self.signs[table], self.widths):
            rotated = pseudo_rotate(unit_vectors, sign_flips)[:, :width]
            projections = np.hstack([rotated, -rotated])
            axes = _top_n_indices(projections, n_probes)
            combined_scores = (
                scores[:, :, None] + projections[rows, axes][:, None, :]
            ).reshape(len(unit_vectors), -1)
            top_idx = _top_n_indices(combined_scores, n_probes)
            prefix, axis = np.divmod(top_idx, axes.shape[1])
            scores = combined_scores[rows, top_idx]
            buckets = buckets[rows, prefix] * 2 * width + axes[rows, axis]
        return buckets


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 5,
    n_tables: int = 8,
    target_recall: float = 0.97,
    max_sample: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row matching ``is_query``, excluding the row itself.

    The probe count is tuned to reach ``target_recall`` on a sample of at most ``max_sample`` queries. Queries with
    fewer than ``k`` candidates fall back to exact search, as do all queries if ``MAX_PROBES`` cannot reach the target.

    Requires ``vec_id`` and ``embedding``; other columns are ignored. Rows are dropped if the id is null, or the vector
    is null, zero or has null or non-finite components. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the lexicographically smallest vector.

    Returns ``query_id``, ``rank`` (1-based, ties broken by ascending id), ``vec_id`` and ``score`` (exact cosine
    similarity). The result is empty if there are no rows or no queries.
    """
    if min(k, n_tables, max_sample) < 1 or not 0 < target_recall <= 1:
        raise InvalidInputError(
            "k, the tables and the sample must be at least 1, and the recall in (0, 1]"
        )
    with scratch_tables(embeddings.sparkSession) as store:
        search = NeighbourSearch(embeddings, is_query, k, store)
        lsh = CrossPolytopeLSH.fitting(
            search.n_rows, search.n_dimensions, n_tables, seed
        )
        sample = store(
            search.queries.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(max_sample)
        )
        n_probes = _find_min_probes(
            lsh, _collect_ground_truth(search, sample), target_recall
        )
        if n_probes is None:
            return stored(search.exactly(search.queries))
        probes = store(_with_hash_buckets(search.queries, lsh, n_probes))
        top_k = store(
            search.in_buckets(probes, store(_with_hash_buckets(search.vectors, lsh, 1)))
        )
        complete = top_k.where(F.col("rank") == min(k, search.n_rows - 1)).select(
            "query_id"
        )
        fallback = store(search.queries.join(complete.toDF("vec_id"), "vec_id", "anti"))
        return stored(
            top_k
            if fallback.isEmpty()
            else top_k.join(complete, "query_id").union(search.exactly(fallback))
        )


def exact_neighbours(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Compute the exact equivalent of :func:`nearest_neighbours` using a tiled brute-force search."""
    with scratch_tables(embeddings.sparkSession) as store:
        search = NeighbourSearch(embeddings, is_query, k, store)
        return stored(search.exactly(search.queries))


def recall(found: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in ``found``, or 1 if the ground truth is empty."""
    n_true = ground_truth.count()
    return (
        ground_truth.join(found, ["query_id", "vec_id"], "semi").count() / n_true
        if n_true
        else 1.0
    )


def pseudo_rotate(vectors: np.ndarray, sign_flips: np.ndarray) -> np.ndarray:
    """Rotate vectors by applying a sign flip and a fast Hadamard transform for each row of ``sign_flips``.

    The vector dimension must be a power of two.
    """
    n_rows, n_dimensions = vectors.shape
    rotated = np.ascontiguousarray(vectors.T)
    for signs in sign_flips:
        rotated = rotated * (signs / math.sqrt(n_dimensions))[:, None]
        for level in range(n_dimensions.bit_length() - 1):
            halves = rotated.reshape(-1, 2, n_rows << level)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return rotated.T


class NeighbourSearch:
    """Top-k search over valid, deduplicated vectors, ranking same-bucket candidates by exact cosine similarity."""

    def __init__(self, embeddings: DataFrame, is_query: Column, k: int, store: Store):
        valid_rows = embeddings.where(
            F.col("vec_id").isNotNull() & is_valid_vector("embedding")
        )
        by_id = valid_rows.select(
            F.col("vec_id").cast("long"), "embedding", is_query.alias("asks")
        ).groupBy("vec_id")
        deduplicated = store(
            by_id.agg(
                F.min("embedding").alias("embedding"), F.max("asks").alias("asks")
            )
        )
        self.vectors = deduplicated.drop("asks")
        self.queries = deduplicated.where("asks").drop("asks")
        self.n_rows, self.n_dimensions = get_embedding_shape(deduplicated)
        self.k, self.store = k, store

    def exactly(self, queries: DataFrame) -> DataFrame:
        """Run a brute-force search by assigning all queries and rows to a single bucket."""
        return self.in_buckets(
            *(
                df.withColumn("buckets", F.array(F.lit(0)))
                for df in (queries, self.vectors)
            )
        )

    def in_buckets(self, queries: DataFrame, rows: DataFrame) -> DataFrame:
        """Return each query's top ``k`` neighbours among the rows that share at least one of its ``buckets``."""
        queries, rows = (
            df.withColumn("bucket", F.explode("buckets")).drop("buckets")
            for df in (queries, rows)
        )
        query_counts = queries.groupBy("bucket").agg(F.count("*").alias("n_queries"))
        sizes = self.store(
            query_counts.join(
                rows.groupBy("bucket").agg(F.count("*").alias("n_rows")),
                "bucket",
                "full",
            )
        )
        query_splits, row_splits = (
            F.ceil(F.coalesce(name, F.lit(1)) / TILE_ROWS)
            for name in ("n_queries", "n_rows")
        )
        shuffle_counts = sizes.agg(
            F.sum(F.col("n_queries") * row_splits),
            F.sum(F.col("n_rows") * query_splits),
        ).first()
        n_groups = (
            sum(count or 0 for count in shuffle_counts)
            * self.n_dimensions
            // ELEMENTS_PER_BATCH
            + 1
        )
        skewed_buckets = broadcast_if_small(sizes.where(query_splits * row_splits > 1))

        def group_tiles(
            df: DataFrame, own_splits: Column, other_splits: Column, tile_id: Column
        ) -> GroupedData:
            split_columns = {
                "own": F.pmod(F.xxhash64("vec_id"), own_splits),
                "other": F.explode(F.sequence(F.lit(0), other_splits - 1)),
            }
            tiles = df.join(skewed_buckets, "bucket", "left").withColumns(split_columns)
            tiles = tiles.select(
                F.pmod(tile_id, n_groups), tile_id, "vec_id", "embedding"
            )
            return tiles.toDF("group", "tile", "vec_id", "embedding").groupBy("group")

        query_groups = group_tiles(
            queries, query_splits, row_splits, F.xxhash64("bucket", "own", "other")
        )
        candidate_groups = group_tiles(
            rows, row_splits, query_splits, F.xxhash64("bucket", "other", "own")
        )
        k, n_dimensions = self.k, self.n_dimensions
        scored = query_groups.cogroup(candidate_groups).applyInArrow(
            lambda left, right: _rank_tiles(left, right, k, n_dimensions),
            "query_id long, vec_id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        deduplicated = scored.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return deduplicated.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= self.k)


def _top_n_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of each row's ``n`` largest values, largest first, with ties broken by lowest index."""
    return (
        values.argmax(axis=1)[:, None]
        if n == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :n]
    )


def _with_hash_buckets(
    vectors: DataFrame, lsh: CrossPolytopeLSH, n_probes: int
) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(lsh.rows_per_step(n_probes)):
                buckets = lsh.buckets(chunk["embedding"], n_probes)
                yield chunk.append_column(
                    "buckets", to_list_array(buckets.reshape(len(chunk), -1))
                )

    return vectors.mapInArrow(
        add_buckets, f"{vectors.schema.toDDL()}, buckets array<long>"
    )


def _collect_ground_truth(search: NeighbourSearch, sample: DataFrame) -> pa.Table:
    """Collect each sampled query vector and its exact neighbours to the driver (at most ``k + 1`` vectors each)."""
    ground_truth = search.exactly(sample).join(
        sample.toDF("query_id", "query"), "query_id"
    )
    by_query = search.vectors.join(F.broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "query"
    )
    return by_query.agg(F.collect_list("embedding").alias("neighbours")).toArrow()


def _find_min_probes(
    lsh: CrossPolytopeLSH, ground_truth: pa.Table, target_recall: float
) -> int | None:
    """Return the minimum number of probes per table that reaches ``target_recall``.

    Returns None if the ground truth is empty or ``MAX_PROBES`` is not enough.
    """
    if not ground_truth.num_rows:
        return None
    queries = ground_truth["query"].combine_chunks()
    true_buckets = [
        lsh.buckets(neighbours.values, 1) for neighbours in ground_truth["neighbours"]
    ]
    for n_probes in (MAX_PROBES >> 6, MAX_PROBES >> 3, MAX_PROBES):
        hits = [
            (lsh.buckets(queries[i : i + 1], n_probes) == ids).any(axis=1)
            for i, ids in enumerate(true_buckets)
        ]
        recalls = np.logical_or.accumulate(np.vstack(hits), axis=1).mean(axis=0)
        if recalls[-1] >= target_recall:
            min_probes = int(np.argmax(recalls >= target_recall)) + 1
            logger.info(
                "%d probes per table reach a recall of %.3f on the sample",
                min_probes,
                recalls[min_probes - 1],
            )
            return min_probes
    logger.warning(
        "%d probes reach a recall of only %.3f, so the search is exact",
        MAX_PROBES,
        recalls[-1],
    )
    return None


def _rank_tiles(
    queries: pa.Table, rows: pa.Table, k: int, n_dimensions: int
) -> pa.Table:
    """Return each query's top ``k`` distinct neighbours across all tiles in a group."""

    def split_by_tile(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        table = table.sort_by([("tile", "ascending"), ("vec_id", "ascending")])
        tile_ids = table["tile"].to_numpy()
        ids = table["vec_id"].to_numpy()
        matrix = to_padded_matrix(table["embedding"].combine_chunks(), n_dimensions)
        return {
            tile_ids[start]: (ids[start:end], matrix[start:end])
            for start, end in find_runs(tile_ids)
        }

    query_tiles = split_by_tile(queries)
    candidate_tiles = split_by_tile(rows)
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for tile_id in query_tiles.keys() & candidate_tiles.keys():
        (query_ids, query_vectors), (ids, vectors) = (
            query_tiles[tile_id],
            candidate_tiles[tile_id],
        )
        scores = cosine_similarities(query_vectors, vectors)
        top = _top_n_indices(scores, k + 1)
        results.append(
            (
                query_ids.repeat(top.shape[1]),
                ids[top].ravel(),
                np.take_along_axis(scores, top, 1).ravel(),
            )
        )
    query_ids, ids, scores = map(np.concatenate, zip(*results))
    pairs = pa.table({"query_id": query_ids, "vec_id": ids, "score": scores}).filter(
        query_ids != ids
    )
    pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    pairs = pairs.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    sorted_query_ids = pairs["query_id"].to_numpy()
    return pairs.filter(
        np.arange(len(sorted_query_ids))
        - np.searchsorted(sorted_query_ids, sorted_query_ids)
        < k
    )
