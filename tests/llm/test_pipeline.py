"""Test each stage of the corpus pipeline on the output of the previous stage."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from auscult.llm.queries import get_default_tokenizer_path, read_documents
from auscult.llm.tables import stored
from tests.llm.brute_force import (
    as_multiset,
    expected_jaccard_rows,
    split_on_whitespace,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    """The sample corpus plus edge-case rows; the IP address in them is synthetic."""
    sample = read_documents(spark, small_dir)
    english = " ".join(row.text for row in sample.where("lang = 'en'").collect())
    reversed_text = " ".join(reversed(english.split()))
    edge_case_rows = [
        (9_000, None, "en", "src0", None),
        (9_001, "", None, None, 0),
        (9_002, reversed_text[:700] + " 192.0.2.77", None, None, None),
        *[(9_003, reversed_text[700:1_400], "en", "src1", 700)] * 2,
        (None, reversed_text[1_400:2_100], "en", "src2", 700),
        (9_004, english, "en", "src3", len(english)),
    ]
    combined = sample.union(spark.createDataFrame(edge_case_rows, sample.schema))
    return stored(
        with_clashing_columns(
            combined, "row", "score", "pii", "repeats", "component_id", "decoded"
        )
    )


@pytest.fixture(scope="module")
def results(spark, small_dir, documents):
    """The collected input rows, followed by the collected output of each stage."""
    dfs = [documents]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(stored(stage(spark, dfs[-1], small_dir)))
    assert all(df.dtypes == documents.dtypes for df in dfs[:-1])
    return [df.collect() for df in dfs]


def test_language_filter_drops_unidentified_documents(results):
    dropped_ids = {row[0] for row in as_multiset(results[0]) - as_multiset(results[1])}
    assert {9_000, 9_001} <= dropped_ids and len(dropped_ids) < 0.04 * len(results[0])


def test_deduplication_keeps_one_document_per_component(results):
    jaccard_rows = expected_jaccard_rows(
        [(row.doc_id, row.text) for row in results[1]], 5, 80
    )
    assert Counter(row.doc_id for row in results[2]) == Counter(
        {jaccard_row[2] for jaccard_row in jaccard_rows}
    )
    assert len(results[2]) < len(results[1]) and as_multiset(results[2]) <= as_multiset(
        results[1]
    )


def test_pseudonymisation_changes_only_pii(results):
    before, after = ({row.doc_id: row for row in rows} for rows in results[2:4])
    assert "192.0.2.77" not in after[9_002].text
    for doc_id, row in before.items():
        assert after[doc_id][2:] == row[2:] and len(after[doc_id].text) == len(row.text)
        assert after[doc_id].text == row.text or any(map(str.isdigit, row.text))


def test_mixing_resamples_documents(results):
    before, after = (
        sum(len(split_on_whitespace(row.text)) for row in rows) for rows in results[3:5]
    )
    assert set(as_multiset(results[4])) <= set(as_multiset(results[3])) and set(
        as_multiset(results[4]).values()
    ) == {1, 2}
    assert after / before == pytest.approx(1.5, abs=0.25)


def test_tokens_decode_to_mixed_documents(results):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    decoded = [
        (row.doc_id, tokenizer.decode(np.frombuffer(row.token_bytes, "<u4").tolist()))
        for row in results[5]
    ]
    assert as_multiset(decoded) == as_multiset(
        (row.doc_id, row.text) for row in results[4]
    )
    assert all(row.lossless for row in results[5])


def test_stages_handle_null_and_empty_texts(spark, small_dir, documents):
    blank = documents.where("doc_id IN (9000, 9001)")
    assert [
        len(stage(spark, blank, small_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ] == [0, 2, 2, 0, 2]


def test_empty_corpus_produces_no_tokens(spark, documents, tmp_path):
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
