"""Test Stupid Backoff scores against the textbook recursion over in-memory n-gram counts."""

import math
import re
import string
from collections import Counter

import pytest

from auscult.errors import InvalidInputError
from auscult.llm import counting
from auscult.llm.language_model import compute_backoff_scores
from auscult.llm.queries import language_model_scores
from tests.llm.brute_force import split_on_whitespace, with_clashing_columns

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " ... "),
    (4, "The cat sat on the mat."),
    (5, "the cat sat, THE dog sat on a log"),
    (6, "École école cat"),
    (7, "cat"),
    (8, "unheard unheard unheard unheard"),
    (None, "on the mat"),
    (9, "a repeated row"),
    (9, "a repeated row"),
    (10, "the cat ate " * 30_000),
]


def words_of(text):
    return split_on_whitespace(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
    )


def ngram_counts(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        for end in range(1, len(words) + 1):
            counts.update(
                tuple(words[end - n : end]) for n in range(min(order, end) + 1)
            )
    return counts


def expected_scores(rows, order, corpus=None):
    corpus_counts = ngram_counts(
        [text for _, text in (rows if corpus is None else corpus)], order
    )

    def score_document(doc_id, text):
        held_out_counts = ngram_counts([text] if corpus is None else [], order)

        def count(ngram):
            return corpus_counts[ngram] - held_out_counts[ngram]

        def score(ngram):
            if not ngram:
                return 1 / max(count(()), 1)
            return (
                count(ngram) / count(ngram[:-1])
                if count(ngram)
                else 0.4 * score(ngram[1:])
            )

        words = words_of(text)
        ngrams = [
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        ]
        log10_score = sum(math.log10(score(ngram)) for ngram in ngrams)
        n_backed_off = sum(not count(ngram) for ngram in ngrams)
        n_unknown = sum(not count(ngram[-1:]) for ngram in ngrams)
        return (
            doc_id,
            len(words),
            n_backed_off,
            n_unknown,
            log10_score,
            10 ** (-log10_score / len(words)) if words else None,
        )

    return [score_document(*row) for row in rows]


def assert_scores(result, expected):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row[:2]))

    assert sort_rows(result.collect()) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_sample_corpus_across_chunks_and_partitions(
    spark, plain_dir, sample_documents, monkeypatch
):
    monkeypatch.setattr(counting, "CHUNK_BYTES", 200_000)
    monkeypatch.setattr(counting, "NGRAMS_PER_PARTITION", 50_000)
    expected = expected_scores(
        [(row["doc_id"], row["text"]) for row in sample_documents], 3
    )
    assert_scores(language_model_scores(spark, plain_dir), expected)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_edge_case_rows(documents_of, order):
    documents = with_clashing_columns(
        documents_of(EDGE_CASE_ROWS), "perplexity", "chunk", "keys"
    )
    assert_scores(
        compute_backoff_scores(documents, order=order),
        expected_scores(EDGE_CASE_ROWS, order),
    )


@pytest.mark.parametrize(
    "corpus", [[(1, "the cat sat on the log"), (2, "the dog ate")], []]
)
def test_scores_with_separate_training_corpus(documents_of, monkeypatch, corpus):
    monkeypatch.setattr(counting, "NGRAMS_PER_PARTITION", 10_000)
    result = compute_backoff_scores(documents_of(EDGE_CASE_ROWS), documents_of(corpus))
    assert_scores(result, expected_scores(EDGE_CASE_ROWS, 3, corpus))


def test_matches_hand_computed_score(documents_of):
    row = compute_backoff_scores(
        documents_of([(1, "a b a z")]), documents_of([(1, "a b c b a")])
    ).first()
    assert 10**row.log10_score == pytest.approx(
        2 / 5 * 1 / 2 * (0.4 * 1 / 2) * (0.4**3 / 5)
    )
    assert (row.n_words, row.n_backed_off, row.n_unknown) == (4, 2, 1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone")]])
def test_empty_and_single_row_inputs(documents_of, rows):
    assert_scores(compute_backoff_scores(documents_of(rows)), expected_scores(rows, 3))


def test_rejects_invalid_ngram_order(documents_of):
    with pytest.raises(InvalidInputError):
        compute_backoff_scores(documents_of([]), order=0)
