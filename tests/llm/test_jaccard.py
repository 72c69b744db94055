"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from auscult.errors import InvalidInputError
from auscult.llm import counting, jaccard, tables
from auscult.llm.components import connected_components
from auscult.llm.jaccard import drop_near_duplicates, jaccard_join
from auscult.llm.queries import similar_documents
from tests.llm.brute_force import (
    as_multiset,
    expected_jaccard_rows,
    with_clashing_columns,
)


def make_numbered_words(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "Two Words"),
    (5, "\ntwo\t\twords "),
    (6, "two words more"),
    (7, "École"),
    (8, "école"),
    (9, "two words"),
    (None, "two words"),
    (10, "repeated row"),
    (10, "repeated row"),
    (11, "one id"),
    (11, "another text"),
    (-12, "another text"),
    (13, "la " * 50),
    (14, "la " * 9),
    # An overlap of 17 of 20 shingles is exactly at the threshold; 16 of 19 is just below it.
    (20, make_numbered_words(0, 23, "a")),
    (21, make_numbered_words(0, 20, "a")),
    (22, make_numbered_words(0, 22, "b")),
    (23, make_numbered_words(0, 19, "b")),
    (30, make_numbered_words(0, 60_000)),
    (31, make_numbered_words(1_000, 61_000)),
]


def test_sample_corpus_matches_reference(spark, plain_dir, sample_documents):
    expected = expected_jaccard_rows(
        [(row["doc_id"], row["text"]) for row in sample_documents], 4, 85
    )
    assert sum(row[3] > 0 for row in expected) > 100
    assert as_multiset(similar_documents(spark, plain_dir)) == as_multiset(expected)


def test_edge_case_rows(documents_of):
    documents = with_clashing_columns(
        documents_of(EDGE_CASE_ROWS), "component_id", "fingerprint", "chunk"
    )
    expected = expected_jaccard_rows(EDGE_CASE_ROWS, 4, 85)
    assert {(21, 17, 20, 1), (23, 16, 23, 0)} <= set(expected)
    assert as_multiset(jaccard_join(documents, 4, 0.85)) == as_multiset(expected)


def test_large_clusters_chains_and_boilerplate_across_blocks(
    documents_of, monkeypatch, many_ranges
):
    monkeypatch.setattr(counting, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(counting, "NGRAMS_PER_PARTITION", 3_000)
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 25)
    monkeypatch.setattr(jaccard, "PANEL_COLUMNS", 32)
    rng = random.Random(1)

    def make_near_duplicate() -> str:
        words = make_numbered_words(0, 90).split()
        for position in rng.sample(range(90), rng.randrange(4)):
            words[position] = rng.choice(["x", "y", str(rng.random())])
        return " ".join(words)

    texts = [make_near_duplicate() for _ in range(300)]
    texts += [
        make_numbered_words(start, start + 60, "chain") for start in range(0, 400, 5)
    ]
    texts += [
        f"{make_numbered_words(0, 40, 'notice')} {make_numbered_words(0, rng.randrange(12), f'own{index}-')}"
        for index in range(150)
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    assert as_multiset(jaccard_join(documents_of(rows))) == as_multiset(
        expected_jaccard_rows(rows, 5, 80)
    )


@pytest.mark.parametrize("broadcast_rows", [tables.MAX_BROADCAST_ROWS, 0])
def test_deduplication_keeps_one_document_per_component(
    documents_of, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_rows)
    expected = [
        (1, make_numbered_words(0, 50)),
        (3, "alone"),
        (4, None),
        (5, None),
        (None, "alone"),
        (6, "twice"),
    ]
    duplicates = [
        (2, make_numbered_words(1, 51)),
        (7, make_numbered_words(0, 50)),
        (6, "twice"),
    ]
    documents = with_clashing_columns(
        documents_of(expected + duplicates).select("text", "doc_id"),
        "stays",
        "component_id",
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert as_multiset(deduplicated.select("doc_id", "text")) == as_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(documents_of, rows):
    assert as_multiset(jaccard_join(documents_of(rows))) == as_multiset(
        expected_jaccard_rows(rows, 5, 80)
    )


def test_rejects_invalid_threshold(documents_of):
    with pytest.raises(InvalidInputError):
        jaccard_join(documents_of([]), threshold=0)


def test_connected_components_converges_quickly_on_long_path(spark):
    path = random.Random(2).sample(range(1_000), 1_000)
    edges = spark.createDataFrame(
        [*zip(path, path[1:]), (2_001, 2_000), (2_002, 2_002)], "a long, b long"
    )
    checkpoints = []

    def checkpoint(df):
        checkpoints.append(tables.stored(df))
        return checkpoints[-1]

    component_by_node = dict(connected_components(edges, checkpoint).collect())
    assert component_by_node == dict.fromkeys(range(1, 1_000), 0) | {2_001: 2_000}
    assert len(checkpoints) <= 15
