"""Exact Jaccard similarity self-join, as a blocked product of the sparse document-shingle matrix and its transpose.

1. Compute each shingle's document frequency. Shingles that occur in one document add no overlap and are pruned.
2. A row of size n needs an overlap of at least ``threshold * n``, so prune rows with fewer remaining shingles.
   Rows that are now identical, such as copies differing only in a timestamp, are deduplicated into one weighted row.
3. Partition the rows into blocks of bounded size, co-locating similar rows.
4. Apply prefix and length filters: matching rows share one of their rarest shingles and have similar sizes. Only block
   pairs (tiles) containing two such rows are candidates, so shared boilerplate does not generate extra tiles.
5. Compute each candidate tile's exact overlap counts in a single task, multiplying one dense panel at a time.

Shingles are compared by 64-bit hashes. Matching pairs stay local to the task that finds them; see ``components``.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.errors import InvalidInputError
from auscult.llm.batches import map_batches, lengths_to_offsets
from auscult.llm.components import (
    TILE_SUMMARY_SCHEMA,
    node_aggregates,
    summarise_tile,
    with_components,
)
from auscult.llm.counting import (
    CountOf,
    PartitionLayout,
    chunk_documents,
    build_count_table,
    explode_ngrams,
    join_counts,
    summarise_per_document,
)
from auscult.llm.ngrams import ngram_hashes, split_words
from auscult.llm.tables import Store, broadcast_if_small, scratch_tables, stored

BLOCK_ROWS = 1_000
BLOCK_ENTRIES = 250_000
PANEL_COLUMNS = 2_048

ROW_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, anchor long, n_rare long, columns array<long>"


def jaccard_join(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link all documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words`` words produces
    a single shingle containing all of them. The threshold is inclusive.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the row's connected
    component) and ``n_links`` (the number of other rows linked directly). Rows with a null id, null text or no words
    are never linked. Rows with duplicate ids are treated as separate documents. Columns other than ``doc_id`` and
    ``text`` are ignored. Empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise InvalidInputError(
            "Shingles need at least one word and the threshold must be in (0, 1]"
        )
    bound = Fraction(threshold).limit_denominator(1_000_000)
    with scratch_tables(documents.sparkSession) as store:
        rows = _build_matrix_rows(documents, shingle_words, bound, store)
        blocks = store(_build_blocks(store(_deduplicate_with_weights(rows))))
        summaries = store(
            map_batches(
                _tiles(blocks, bound),
                partial(_multiply_tiles, bound=bound),
                TILE_SUMMARY_SCHEMA,
            )
        )
        components = with_components(
            rows.select("doc_id", "n_shingles", "fingerprint"),
            "doc_id",
            summaries,
            store,
        )
        return stored(
            components.select("doc_id", "n_shingles", "component_id", "n_links")
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`jaccard_join` component, preserving all columns.

    Unlinked rows are retained. Rows that share a retained id are deduplicated by text.
    """
    components = jaccard_join(documents, shingle_words, threshold).where(
        "doc_id IS NOT NULL"
    )
    is_representative = F.max(F.col("doc_id") == F.col("component_id"))
    id_flags = components.groupBy("doc_id").agg(
        is_representative.alias("stays"), (F.count("*") > 1).alias("repeated")
    )
    flagged_ids = stored(id_flags.where("repeated OR NOT stays"))
    deduplicated = documents.join(
        broadcast_if_small(flagged_ids.select("doc_id")), "doc_id", "anti"
    )
    duplicate_ids = flagged_ids.where("stays").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_id_rows = documents.join(
            broadcast_if_small(duplicate_ids), "doc_id", "semi"
        )
        deduplicated = deduplicated.unionByName(
            duplicate_id_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(documents.schema)


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct matrix entries as (row indices, shingle hashes), sorted by row and then by shingle."""
    words = split_words(pc.ascii_lower(texts))
    *_, ngrams = ngram_hashes(words, shingle_words)
    is_complete = (
        words.positions >= np.minimum(words.lengths, shingle_words)[words.owners] - 1
    )
    shingles, column_indices = np.unique(ngrams[is_complete], return_inverse=True)
    packed_keys = np.sort(words.owners[is_complete] << 32 | column_indices)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    return packed_keys >> 32, shingles[packed_keys & 0xFFFFFFFF]


def _build_matrix_rows(
    documents: DataFrame, shingle_words: int, bound: Fraction, store: Store
) -> DataFrame:
    """Build one ``ROW_SCHEMA`` row per document, with a null fingerprint if the document cannot match any other."""
    with scratch_tables(documents.sparkSession) as temp_store:
        chunks = temp_store(chunk_documents(documents))
        layout = PartitionLayout.fitting(chunks)
        shingles = explode_ngrams(
            chunks, layout, lambda texts: _build_shingle_sets(texts, shingle_words)[1]
        )
        shingle_counts = join_counts(shingles, build_count_table(shingles, min_count=2))
        prune_rows = partial(_prune_rows, shingle_words=shingle_words, bound=bound)
        return store(
            summarise_per_document(
                chunks, shingle_counts, layout, prune_rows, ROW_SCHEMA
            )
        )


def _prune_rows(
    rows: pa.RecordBatch, count_of: CountOf, shingle_words: int, bound: Fraction
) -> pa.Table:
    """Fingerprint rows with enough shared shingles, emitting those shingles rarest first and once per fingerprint."""
    row_indices, shingles = _build_shingle_sets(rows["text"], shingle_words)
    frequencies = count_of(shingles)
    is_shared = frequencies > 1
    sizes = np.bincount(row_indices, minlength=len(rows))
    n_shared = np.bincount(row_indices[is_shared], minlength=len(rows))
    min_overlap = -(-sizes * bound.numerator // bound.denominator)
    prefix_lengths = n_shared - min_overlap + 1
    shingles = shingles[is_shared].view(np.int64)
    frequencies = frequencies[is_shared]
    offsets = lengths_to_offsets(n_shared)

    fingerprints, anchors, entries = ([None] * len(rows) for _ in range(3))
    seen = set()
    for row in np.flatnonzero(
        (sizes > 0) & (prefix_lengths > 0) & np.array(rows["doc_id"].is_valid())
    ):
        order = offsets[row] + np.argsort(
            frequencies[offsets[row] : offsets[row + 1]], kind="stable"
        )
        fingerprints[row] = xxhash.xxh3_128_digest(
            shingles[order].tobytes(), seed=int(sizes[row])
        )
        if fingerprints[row] not in seen:
            seen.add(fingerprints[row])
            entries[row], anchors[row] = shingles[order], _choose_anchor(
                shingles[order], frequencies[order]
            )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "anchor": pa.array(anchors, pa.int64()),
            "n_rare": prefix_lengths,
            "columns": pa.array(entries, pa.list_(pa.int64())),
        }
    )


def _choose_anchor(columns: np.ndarray, frequencies: np.ndarray) -> int:
    """Choose a blocking key that most near-duplicates share: the minimum shingle hash with near-median frequency.

    This excludes rare edits and common boilerplate. The key only affects block assignment, never which rows match.
    """
    median = frequencies[len(frequencies) // 2]
    return int(columns[(2 * frequencies >= median) & (frequencies <= 2 * median)].min())


def _deduplicate_with_weights(rows: DataFrame) -> DataFrame:
    value_aggs = [
        F.any_value(name, True).alias(name)
        for name in ("n_shingles", "anchor", "n_rare", "columns")
    ]
    return (
        rows.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(*node_aggregates("doc_id"), *value_aggs)
    )


def _build_blocks(rows: DataFrame) -> DataFrame:
    """Group rows by anchor into ``(block, members)``, salting large groups based on their row and entry counts."""
    load = F.greatest(F.size("columns") / BLOCK_ENTRIES, F.lit(1 / BLOCK_ROWS))
    block_counts = rows.groupBy("anchor").agg(F.ceil(F.sum(load)).alias("n_blocks"))
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("fingerprint"), "n_blocks"))
    member = F.struct("node", "weight", "n_shingles", "n_rare", "columns")
    return (
        rows.join(block_counts, "anchor")
        .groupBy(block_id.alias("block"))
        .agg(F.collect_list(member).alias("members"))
    )


def _tiles(blocks: DataFrame, bound: Fraction) -> DataFrame:
    """Return the ``(left, right)`` members of each candidate block pair; ``right`` is null on the diagonal."""
    prefix_index = (
        blocks.select("block", F.inline("members"))
        .select(
            "block",
            "n_shingles",
            F.explode(F.slice("columns", 1, F.col("n_rare").cast("int"))).alias(
                "column"
            ),
        )
        .groupBy("column", "block")
        .agg(
            F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
        )
    )
    candidate_pairs = (
        prefix_index.alias("a")
        .join(prefix_index.alias("b"), "column")
        .where(F.col("a.block") < F.col("b.block"))
        .where(
            F.col("a.largest") * bound.denominator
            >= F.col("b.smallest") * bound.numerator
        )
        .where(
            F.col("b.largest") * bound.denominator
            >= F.col("a.smallest") * bound.numerator
        )
        .select(F.col("a.block").alias("first"), F.col("b.block").alias("second"))
        .distinct()
    )
    off_diagonal = candidate_pairs.join(blocks.toDF("first", "left"), "first").join(
        blocks.toDF("second", "right"), "second"
    )
    diagonal = blocks.select(F.col("members").alias("left"))
    return off_diagonal.select("left", "right").unionByName(
        diagonal, allowMissingColumns=True
    )


def _multiply_tiles(
    batches: Iterator[pa.RecordBatch], bound: Fraction
) -> Iterator[pa.RecordBatch]:
    def process_tile(
        left: pa.StructArray, right: pa.StructArray | None
    ) -> pa.RecordBatch:
        other = left if right is None else right
        overlaps = _count_overlaps(left.field("columns"), other.field("columns"))
        unions = (
            np.add.outer(
                left.field("n_shingles").to_numpy(),
                other.field("n_shingles").to_numpy(),
            )
            - overlaps
        )
        return summarise_tile(
            left, right, overlaps * bound.denominator >= unions * bound.numerator
        )

    for batch in batches:
        summaries = [
            process_tile(left.values, right.values)
            for left, right in zip(batch["left"], batch["right"])
        ]
        yield from pa.Table.from_batches(summaries).combine_chunks().to_batches()


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T`` for binary matrices stored as column lists, using dense panels of shared columns."""
    common = pc.unique(left.flatten().filter(pc.is_in(left.flatten(), right.flatten())))

    def iter_panels(block: pa.ListArray) -> Iterator[np.ndarray]:
        rows = np.repeat(np.arange(len(block)), block.value_lengths())
        panel_ids, offsets = np.divmod(
            pc.index_in(block.flatten(), common).fill_null(-1).to_numpy(), PANEL_COLUMNS
        )
        for panel_id, start in enumerate(range(0, len(common), PANEL_COLUMNS)):
            panel = np.zeros(
                (len(block), min(PANEL_COLUMNS, len(common) - start)), np.float32
            )
            in_panel = panel_ids == panel_id
            panel[rows[in_panel], offsets[in_panel]] = 1
            yield panel

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for left_panel, right_panel in zip(iter_panels(left), iter_panels(right)):
        overlaps += (left_panel @ right_panel.T).astype(np.int64)
    return overlaps
