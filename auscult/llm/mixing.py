"""Mix corpus sources to target weights by capped water-filling, using only DataFrame operations.

A word budget is allocated across sources by weight. Any source that would exceed ``max_epochs`` is capped and its
excess redistributed, until no source exceeds the cap. Each document is then repeated once per full epoch of its
source. For the remaining fractional epoch, documents are sampled in seeded hash order up to a cutoff, which brings
every source within half a document of its target.

Only sizes and sampling keys are shuffled. Documents and sources are never collected to the driver, so this scales to
millions of sources.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.errors import InvalidInputError
from auscult.llm.expressions import large_literal
from auscult.llm.tables import Store, broadcast_if_small, scratch_tables, stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sampling keys have 63 bits. The top 12 select a bucket, so only 1/4096 of each source needs to be sorted.
BUCKET_SHIFT = 51

# A mapping by source (unlisted sources get weight 0), or a sequence cycled over sources in code point order, nulls last.
type Weights = Mapping[str | None, float] | Sequence[float]


def build_mixing_plan(
    documents: DataFrame,
    weights: Weights,
    total_epochs: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Compute each row's repeat count for a mix of ``total_epochs`` times the corpus word count.

    Returns one row per input row: ``doc_id``, ``size`` (word count, split on ASCII whitespace), ``source_size``,
    ``target`` (the source's target word count), ``taken`` (``size * repeats``), ``source`` and ``repeats``, which is at
    most ``max_epochs`` rounded up. Any budget remaining once all sources are capped is left unused.

    Null or empty text has size 0, and a null source forms its own group. Rows with the same id and text, including
    nulls, get the same repeat count. The result is deterministic for the given rows and seed. Only ``doc_id``, ``text``
    and ``source`` are read. Empty input produces an empty result.
    """
    sizes = stored(_compute_document_sizes(documents, seed))
    plan = _with_repeats(
        sizes, _compute_quotas(sizes, weights, total_epochs, max_epochs)
    )
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "key.source",
        "repeats",
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    total_epochs: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Resample rows according to the repeat counts from :func:`build_mixing_plan`, preserving all columns."""
    with scratch_tables(documents.sparkSession) as store:
        quotas = _compute_quotas(
            store(_compute_document_sizes(documents, seed)),
            weights,
            total_epochs,
            max_epochs,
        )
    rows = _with_repeats(
        documents.select(F.struct("*").alias("row"), *_source_and_sampling_keys(seed)),
        quotas,
    )
    return rows.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
    ).select("row.*")


def _source_and_sampling_keys(seed: int) -> list[Column]:
    """Return a null-safe join key (the source wrapped in a struct) and a seeded sampling key."""
    sampling_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    return [
        F.struct(F.col("source").cast("string").alias("source")).alias("key"),
        sampling_key.alias("draw"),
    ]


def _compute_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return documents.select(
        "doc_id", word_count.alias("size"), *_source_and_sampling_keys(seed)
    )


def _with_repeats(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    extra_repeat = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return rows.join(broadcast_if_small(quotas), "key").withColumn(
        "repeats", F.col("epochs") + extra_repeat
    )


def _compute_quotas(
    sizes: DataFrame, weights: Weights, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and fractional-epoch sampling cutoff (``last_draw``)."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= value < float("inf") for value in (*values, total_epochs, max_epochs)
    ):
        raise InvalidInputError(
            "There must be weights, and they and the epochs must be finite and not negative"
        )
    with scratch_tables(sizes.sparkSession) as store:
        sizes = sizes.withColumn("bucket", F.shiftright("draw", BUCKET_SHIFT))
        buckets = store(sizes.groupBy("key", "bucket").agg(F.sum("size").alias("size")))
        sources = store(
            _assign_source_weights(
                buckets.groupBy("key").agg(F.sum("size").alias("source_size")),
                weights,
                store,
            )
        )
        full_epochs = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        targets = _allocate_by_water_filling(
            sources, total_epochs, max_epochs
        ).withColumn("epochs", full_epochs)
        remainders = targets.select(
            "key",
            (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest"),
        )
        return stored(
            targets.join(
                _find_sampling_cutoffs(sizes, buckets, remainders, store), "key", "left"
            )
        )


def _assign_source_weights(
    sources: DataFrame, weights: Weights, store: Store
) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            {"key": {"source": source}, "weight": weight}
            for source, weight in weights.items()
        ]
        weight_rows = F.inline(
            large_literal(
                entries, "array<struct<key: struct<source: string>, weight: double>>"
            )
        )
        return sources.join(
            sources.sparkSession.range(1).select(weight_rows), "key", "left"
        ).fillna(0.0, "weight")
    order = F.col("key.source").asc_nulls_last()
    partitioned = store(
        sources.repartitionByRange(order).withColumn("range", F.spark_partition_id())
    )
    partition_counts = partitioned.groupBy(
        "range"
    ).count()  # one row per shuffle partition
    offsets = partition_counts.select(
        "range",
        (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("offset"),
    )
    rank = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = large_literal(list(weights), "array<double>")[
        (rank % len(weights)).cast("int")
    ]
    return partitioned.join(F.broadcast(offsets), "range").select(
        "key", "source_size", weight.alias("weight")
    )


def _allocate_by_water_filling(
    sources: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Compute source targets by raising the level (words per unit weight) until redistribution caps no more sources."""
    size = F.col("source_size")
    weight = F.col("weight")
    level, n_clamped = 0.0, None
    while True:
        is_clamped = weight * level >= size * max_epochs
        state = sources.agg(
            F.count_if(is_clamped).alias("n_clamped"),
            (
                total_epochs * F.sum(size)
                - max_epochs * F.sum(size * is_clamped.cast("long"))
            ).alias("free_words"),
            F.sum(F.when(~is_clamped, weight)).alias("free_weight"),
        ).first()
        if state.n_clamped == n_clamped or not state.free_weight:
            return sources.select(
                "key",
                size,
                F.least(weight * level, size * float(max_epochs)).alias("target"),
            )
        level = max(level, state.free_words / state.free_weight)
        n_clamped = state.n_clamped


def _find_sampling_cutoffs(
    sizes: DataFrame, buckets: DataFrame, remainders: DataFrame, store: Store
) -> DataFrame:
    """Find the sampling cutoff for each source with a fractional epoch, locating the boundary bucket first.

    The cutoff is the last sampling key for which at least half of the words fit in the remaining budget.
    """

    def compute_remaining_budget(order_col: str) -> Column:
        return F.col("rest") - (
            F.sum("size").over(Window.partitionBy("key").orderBy(order_col))
            - F.col("size")
        )

    bucket_budgets = buckets.join(remainders, "key").withColumn(
        "rest", compute_remaining_budget("bucket")
    )
    boundary_buckets = store(
        bucket_budgets.where("rest > 0 AND rest <= size").drop("size")
    )
    boundary_rows = sizes.join(broadcast_if_small(boundary_buckets), ["key", "bucket"])
    candidates = boundary_rows.groupBy("key", "bucket", "rest", "draw").agg(
        F.sum("size").alias("size")
    )
    previous_bucket_end = F.shiftleft("bucket", BUCKET_SHIFT) - 1
    cutoff = F.when(
        F.col("size") / 2 <= compute_remaining_budget("draw"), F.col("draw")
    ).otherwise(previous_bucket_end)
    return (
        candidates.withColumn("last", cutoff)
        .groupBy("key")
        .agg(F.max("last").alias("last_draw"))
    )
