"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) by joining against count tables.

A word's score is ``count(context + word) / count(context)`` for its longest observed context, multiplied by
``backoff`` for each context word dropped. The model is fully distributed: n-grams of all orders are counted into
hash-partitioned tables, the documents' exploded n-grams are joined to those tables, and the word log scores are
summed per document. See ``counting`` for the table definitions.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.errors import InvalidInputError
from auscult.llm.counting import (
    CountOf,
    PartitionLayout,
    chunk_documents,
    build_count_table,
    explode_ngrams,
    join_counts,
    summarise_per_document,
)
from auscult.llm.ngrams import Words, ngram_hashes, split_words
from auscult.llm.tables import scratch_tables, stored

PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

SCORE_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unknown long, log10_score double"
)


def compute_backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each row's ``text`` using n-gram counts from ``corpus``. Both DataFrames require a ``doc_id`` column.

    Without a corpus, scoring is leave-one-out: each row is scored using the counts from all other rows.
    Text is lower-cased and split on ASCII whitespace and punctuation. Leading words use whatever context is available.
    An out-of-vocabulary word scores ``backoff`` divided by the total word count, or by 1 if that count is zero.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_backed_off`` (words not seen with their full context),
    ``n_unknown``, ``log10_score`` (summed over words) and ``perplexity`` (lower is more predictable). Text that is null
    or has no words gets score 0 and null perplexity. Ids may be null or duplicated: rows are counted independently, so
    duplicate rows raise each other's scores. Other columns are ignored. Empty input produces an empty result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise InvalidInputError(
            "The order must be at least 1 and the backoff factor in (0, 1]"
        )
    with scratch_tables(documents.sparkSession) as store:
        chunks = store(chunk_documents(documents))
        corpus_chunks = None if corpus is None else store(chunk_documents(corpus))
        layout = PartitionLayout.fitting(
            chunks if corpus is None else chunks.union(corpus_chunks), order
        )

        def extract_ngrams(source: DataFrame) -> DataFrame:
            return explode_ngrams(
                source,
                layout,
                lambda texts: np.concatenate(_hash_ngrams(_tokenize(texts), order)),
            )

        ngrams = extract_ngrams(chunks)
        # Leave-one-out scoring can prune singleton n-grams, since they occur in no other row.
        counts = (
            build_count_table(ngrams, min_count=2)
            if corpus is None
            else build_count_table(extract_ngrams(corpus_chunks))
        )
        score_batch = partial(
            _sum_scores, order=order, backoff=backoff, leave_own_out=corpus is None
        )
        scores = stored(
            summarise_per_document(
                chunks, join_counts(ngrams, counts), layout, score_batch, SCORE_SCHEMA
            )
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _tokenize(texts: pa.Array) -> Words:
    lowered = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    return split_words(
        pa.array(
            [text.translate(PUNCTUATION_TO_SPACE) for text in lowered],
            pa.large_string(),
        )
    )


def _hash_ngrams(words: Words, order: int) -> list[np.ndarray]:
    """Return n-gram hashes for n from 0 to ``order``. The 0-gram occurs once per word, giving the total word count."""
    complete_ngrams = [
        hashes[words.positions >= n_context]
        for n_context, hashes in enumerate(ngram_hashes(words, order))
    ]
    return [np.zeros_like(words.hashes), *complete_ngrams]


def _count_within_document(ngrams: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return each n-gram's frequency within its own document."""
    packed_keys = doc_indices * len(ngrams) + np.unique(ngrams, return_inverse=True)[1]
    _, inverse, counts = np.unique(packed_keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _sum_scores(
    rows: pa.RecordBatch,
    count_of: CountOf,
    order: int,
    backoff: float,
    leave_own_out: bool,
) -> pa.Table:
    words = _tokenize(rows["text"])
    ngrams = _hash_ngrams(words, order)
    totals = np.split(
        count_of(np.concatenate(ngrams)), np.cumsum([len(hashes) for hashes in ngrams])
    )

    def get_ngram_counts(n: int) -> np.ndarray:
        is_complete = words.positions >= n - 1
        counts = np.zeros(len(words.hashes))
        counts[is_complete] = totals[n] - (
            _count_within_document(ngrams[n], words.owners[is_complete])
            if leave_own_out
            else 0
        )
        return counts

    counts = get_ngram_counts(1)
    is_unknown = is_backed_off = counts <= 0
    scores = np.where(is_unknown, backoff, counts) / np.maximum(get_ngram_counts(0), 1)
    for n in range(2, order + 1):
        context_counts, counts = np.roll(counts, 1), get_ngram_counts(n)
        is_unseen = (words.positions >= n - 1) & (counts <= 0)
        scores[is_unseen] *= backoff
        np.divide(
            counts, np.maximum(context_counts, counts), out=scores, where=counts > 0
        )
        is_backed_off = is_backed_off | is_unseen

    def sum_per_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(words.owners, values, rows.num_rows).astype(dtype)

    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.lengths,
            "n_backed_off": sum_per_document(is_backed_off, np.int64),
            "n_unknown": sum_per_document(is_unknown, np.int64),
            "log10_score": sum_per_document(np.log10(scores), np.float64),
        }
    )
