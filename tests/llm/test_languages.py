"""Test compression-based language identification on held-out documents, including rejection of unknown languages."""

import zlib

import pytest
from pyspark.sql import functions as F

from auscult.llm.languages import (
    EXCERPT_CHARACTERS,
    drop_unidentified,
    fit_language_dictionaries,
    identify_languages,
)
from auscult.llm.queries import document_languages, read_documents
from tests.llm.brute_force import as_multiset, with_clashing_columns


@pytest.fixture(scope="module")
def dictionaries(spark, plain_dir):
    return fit_language_dictionaries(read_documents(spark, plain_dir))


@pytest.fixture(scope="module")
def predictions(spark, plain_dir):
    return document_languages(spark, plain_dir).collect()


def test_held_out_accuracy(predictions, sample_documents):
    languages = {row["doc_id"]: row["lang"] for row in sample_documents}
    assert sorted(row.doc_id for row in predictions) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in held_out
    ) >= 0.95 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, plain_dir, predictions, tmp_path
):
    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in predictions if row.held_out]
    )
    relabelled = read_documents(spark, plain_dir).withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert as_multiset(document_languages(spark, str(tmp_path))) == as_multiset(
        predictions
    )


def test_edge_case_rows(documents_of, dictionaries, sample_documents):
    german, french = (
        " ".join(row["text"] for row in sample_documents if row["lang"] == lang)
        for lang in ("de", "fr")
    )
    texts = [None, "", "12 + 34 = 46 🙂", "这不是任何一种学过的语言。" * 9]
    texts += [french[:900].upper(), french[:9_000] + german]
    documents = with_clashing_columns(
        documents_of([*enumerate(texts)] * 2), "score", "rejected", "row"
    )
    rows = sorted(
        identify_languages(documents, dictionaries).collect(),
        key=lambda row: row.doc_id,
    )
    assert rows[::2] == rows[1::2]
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[:6]] == [
        ("und", 0, True)
    ] * 6
    assert rows[6].rejected and rows[6].lang_pred in dictionaries
    assert [(row.lang_pred, row.rejected) for row in rows[8::2]] == [
        ("fr", False),
        ("de", False),
    ]
    assert as_multiset(drop_unidentified(documents, dictionaries)) == as_multiset(
        documents.where("doc_id >= 4")
    )


def test_breaks_ties_alphabetically(documents_of, dictionaries):
    identical_dictionaries = {"b": dictionaries["en"], "a": dictionaries["en"]}
    row = identify_languages(
        documents_of([(None, "the and of")]), identical_dictionaries
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == ("a", 0, True)


def test_single_language_and_empty_inputs(spark):
    rows = [
        ("only these few words are known", "en"),
        ("unlabelled", None),
        (None, "fr"),
        ("123", "de"),
    ]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    fitted = fit_language_dictionaries(labelled)
    assert list(fitted) == ["en"] and fit_language_dictionaries(labelled.limit(0)) == {}
    assert [row.rejected for row in identify_languages(labelled, fitted).collect()] == [
        False,
        True,
        True,
        True,
    ]
    assert {row.lang_pred for row in identify_languages(labelled, {}).collect()} == {
        "und"
    }
    assert identify_languages(labelled.limit(0), fitted).collect() == []


def test_max_excerpts_limits_dictionary_size(spark, plain_dir):
    fitted = fit_language_dictionaries(read_documents(spark, plain_dir), max_excerpts=3)
    assert len(fitted) == 4 and all(
        len(text.decode()) < 3 * (EXCERPT_CHARACTERS + 1) for text in fitted.values()
    )
