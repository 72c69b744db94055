"""Test the filtered license join against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from auscult.errors import InvalidInputError
from auscult.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from auscult.llm.licenses import find_license_blocks, license_report
from auscult.llm.queries import document_licenses
from tests.llm.brute_force import ASCII_LOWER, as_multiset, with_clashing_columns

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "..."),
    (4, "MIT License"),
    (5, "cc cc-BY by, the Apache\nlicense; mit_license and cc by"),
    (6, "gnu general public"),
    (7, "émit license, mit licenseé, MİT license"),
    (
        8,
        "# "
        + LICENSE_TEMPLATES[4][1]
        .replace(", ", ",\n# ")
        .replace("permitted", "allowed"),
    ),
    (None, "All rights reserved."),
    (9, "Released under the MIT License."),
    (9, "Released under the MIT License."),
    (9, "nothing to see"),
    (10, "the work is free " * 30_000 + "Licensed under CC BY-NC 4.0."),
]


def tokenise(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def find_matching_blocks(doc_id, text, templates, threshold_pct):
    words = tokenise(text)
    for template_id, (label, template_text) in enumerate(templates):
        template_words = set(tokenise(template_text))
        stride = next(
            size for size in (8, 16, 32, 64) if size >= len(tokenise(template_text))
        )
        for start in range(0, len(words), stride):
            block = words[start : start + 2 * stride]
            if 100 * (
                overlap := len(template_words.intersection(block))
            ) >= threshold_pct * len(template_words):
                yield doc_id, template_id, label, start, start + len(
                    block
                ) - 1, overlap / len(template_words)


def expected_report_row(doc_id, text):
    words = tokenise(text)
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    phrase_labels = {label for _, label in matches}
    blocks = list(find_matching_blocks(doc_id, text, LICENSE_TEMPLATES, 90))
    labels = ",".join(sorted(phrase_labels)), ",".join(
        sorted(phrase_labels | {block[2] for block in blocks})
    )
    score = max((block[5] for block in blocks), default=0.0)
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
        score,
    )


def test_sample_corpus_matches_reference(spark, plain_dir, sample_documents):
    expected = [
        expected_report_row(row["doc_id"], row["text"]) for row in sample_documents
    ]
    assert any(row[5] != row[6] for row in expected)
    assert as_multiset(document_licenses(spark, plain_dir)) == as_multiset(expected)


def test_edge_case_rows(documents_of):
    documents = with_clashing_columns(
        documents_of(EDGE_CASE_ROWS), "labels", "words", "score", "token"
    )
    expected = [expected_report_row(*row) for row in EDGE_CASE_ROWS]
    assert expected[7][5:7] == ("", "bsd")
    assert as_multiset(license_report(documents)) == as_multiset(expected)


@pytest.mark.parametrize("percent", [50, 70, 100])
def test_block_filters_have_no_false_negatives(documents_of, percent):
    rng = random.Random(percent)

    def make_text(length):
        return " ".join(f"w{int(rng.expovariate(0.08))}" for _ in range(length))

    templates = [
        (f"label{length}", make_text(length)) for length in (1, 3, 5, 10, 10, 17, 30)
    ]
    rows = [(doc_id, make_text(rng.randrange(150))) for doc_id in range(200)]
    expected = [
        block
        for row in rows
        for block in find_matching_blocks(*row, templates, percent)
    ]
    assert expected
    assert as_multiset(
        find_license_blocks(documents_of(rows), templates, percent / 100)
    ) == as_multiset(expected)


@pytest.mark.parametrize("percent", [50, 100])
def test_document_prefilter_has_no_false_negatives(documents_of, percent):
    templates = [("four", "one two three four"), ("pair", "five six five")]
    scattered_words = (" and" * 20 + " ").join(["one", "two", "three", "four"])
    texts = [
        None,
        "",
        "one",
        "two one",
        "four three two one",
        "six",
        "six five",
        scattered_words,
    ]
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in texts]
    expected = []
    for doc_id, text in rows:
        blocks = list(find_matching_blocks(doc_id, text, templates, percent))
        labels = sorted({block[2] for block in blocks})
        score = max((block[5] for block in blocks), default=0.0)
        expected.append(
            (doc_id, len(tokenise(text)), 0, None, None, "", ",".join(labels), score)
        )
    assert as_multiset(
        license_report(documents_of(rows), {}, templates, percent / 100)
    ) == as_multiset(expected)


def test_phrase_matches_without_template_words(documents_of):
    report = license_report(
        documents_of([(1, "Sous Licence Libérale"), (2, "LIBÉRALE")]),
        {"libérale": "free"},
    )
    assert as_multiset(report) == as_multiset(
        [(1, 3, 1, 2, 2, "free", "free", 0.0), (2, 1, 0, None, None, "", "", 0.0)]
    )


def test_report_reads_each_document_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def track_read(row):
        read_count.add(1)
        return row

    rdd = spark.sparkContext.parallelize(EDGE_CASE_ROWS, 2).map(track_read)
    assert len(
        license_report(spark.createDataFrame(rdd, "doc_id long, text string")).collect()
    ) == len(EDGE_CASE_ROWS)
    assert read_count.value == len(EDGE_CASE_ROWS)


def test_case_folding_is_ascii_only(documents_of):
    # The homoglyph spellings are synthetic test data.
    rows = list(
        enumerate(
            [
                "WORK, É",
                "WOR\N{KELVIN SIGN}",
                "MIT é",
                "MİT",
                "Réservé",
                "RÉSERVÉ",
                None,
                "",
            ]
        )
    )
    for words in (["work", "mit"], ["work", "mit", "réservé", "RÉSERVÉ"]):
        templates = [(word, word) for word in words]
        expected = [
            block
            for row in rows
            for block in find_matching_blocks(*row, templates, 100)
        ]
        assert len(expected) == len(words)
        assert as_multiset(
            find_license_blocks(documents_of(rows), templates, 1)
        ) == as_multiset(expected)


def test_word_boundaries_for_all_ascii_characters(documents_of):
    rows = [(code, f"MIT{chr(code)}License") for code in range(129)]
    assert as_multiset(license_report(documents_of(rows))) == as_multiset(
        expected_report_row(*row) for row in rows
    )


def test_invalid_utf8_bytes_are_treated_as_letters(spark):
    # The corrupted texts are synthetic test data.
    rows = list(
        enumerate(
            [
                b"\xe2 MIT License \xf0\x9f",
                b"\xc3MIT License",
                b"ALL\xe2\x84 all RIGHTS reserved \xff",
            ]
        )
    )
    documents = spark.createDataFrame(rows, "doc_id long, raw binary").selectExpr(
        "doc_id", "string(raw) AS text"
    )
    expected = [
        expected_report_row(doc_id, raw.decode(errors="replace"))
        for doc_id, raw in rows
    ]
    assert as_multiset(license_report(documents)) == as_multiset(expected)


def test_plan_omits_translate_for_ascii_templates(documents_of, capsys):
    find_license_blocks(documents_of(EDGE_CASE_ROWS[:5])).explain()
    assert "translate(" not in capsys.readouterr().out


def test_empty_input(documents_of):
    assert license_report(documents_of([])).collect() == []


def test_rejects_template_without_words(documents_of):
    with pytest.raises(InvalidInputError):
        find_license_blocks(documents_of([]), [("empty", "...")])
