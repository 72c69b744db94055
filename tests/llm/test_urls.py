"""Matching URL rules take precedence, and the model classifies all other URLs. All URLs here are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from auscult.errors import InvalidInputError
from auscult.llm.queries import URL_RULES, page_verdicts
from auscult.llm.urls import fit_url_model, classify_urls
from tests.llm.brute_force import ASCII_LOWER, as_multiset, with_clashing_columns

LABELLED_SCHEMA = "url string, blocked boolean"

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://org/",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/7#top",
    "http://example.org/ES/7",
    "http://badexample.org/es/7",
    "http://example.org/en/12?q=1",
    "http://example.org/en/21",
    "http://example.org:80/es/",
    "http://É.example.com/de/x://y",
    "http://example.telecom/de/",
    "x?y=http://a.example.com/fr/\nz",
    "http://example.net/" + "long/" * 40_000,
] * 2


def expected_rule_match(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(ASCII_LOWER), match[2]) if match else ("", "")
    suffixes = [host.split(".", n)[-1] for n in range(host.count(".") + 1)]
    matching_rules = [
        rule
        for rule in URL_RULES
        for suffix in suffixes
        if (suffix + path).startswith(rule)
    ]
    return host, path, max(matching_rules, key=len, default=None)


def assert_verdicts(rows):
    for row in rows:
        assert 0 <= row.block_probability <= 1
        assert row.verdict == URL_RULES.get(
            row.rule, "block" if row.block_probability >= 0.5 else "allow"
        )


def generate_synthetic_urls(seed, n):
    rng = random.Random(seed)
    for _ in range(n):
        blocked = rng.random() < 0.2
        name = "".join(rng.choices("abcdefghiklmnoprstu", k=6))
        topic = rng.choice(
            ["casino", "jackpot", "pills"]
            if blocked
            else ["news", "school", "garden", "museum"]
        )
        host, path_segment = (
            (name + topic, "en") if rng.random() < 0.5 else (name, topic)
        )
        yield f"https://{host}.example.net/{path_segment}/{rng.randrange(999)}", blocked


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(
        [
            *generate_synthetic_urls(1, 1_000),
            (None, True),
            ("http://example.net/", None),
        ],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_url_model(labelled, max_examples=150)


def test_held_out_accuracy(spark, model):
    classified_df = classify_urls(
        spark.createDataFrame(generate_synthetic_urls(2, 1_000), LABELLED_SCHEMA),
        model,
        {},
    )
    assert (
        classified_df.where((F.col("verdict") == "block") == F.col("blocked")).count()
        >= 990
    )


def test_classifies_edge_case_urls(spark, model):
    pages = with_clashing_columns(
        spark.createDataFrame(zip(EDGE_CASE_URLS), "url string"),
        "host",
        "rule",
        "verdict",
    )
    rows = classify_urls(pages, model, URL_RULES).collect()
    expected = [(url, *expected_rule_match(url)) for url in EDGE_CASE_URLS]
    assert as_multiset(
        (row.url, row.host, row.path, row.rule) for row in rows
    ) == as_multiset(expected)
    assert_verdicts(rows)
    assert classify_urls(pages.limit(0), model, URL_RULES).collect() == []


def test_classifies_sample_pages(spark, plain_dir, labelled):
    rows = page_verdicts(spark, plain_dir, labelled).collect()
    pages = (
        spark.read.parquet(f"{plain_dir}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    assert as_multiset(row[:4] for row in rows) == as_multiset(
        (page.page_id, *expected_rule_match(page.url)) for page in pages
    )
    assert_verdicts(rows)


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_fewer_than_two_classes(spark, labels, verdict):
    model = fit_url_model(
        spark.createDataFrame(
            [("http://example.net/", label) for label in labels], LABELLED_SCHEMA
        )
    )
    assert (
        classify_urls(spark.sql("SELECT 'http://a.example/' AS url"), model, URL_RULES)
        .first()
        .verdict
        == verdict
    )


def test_rejects_invalid_rules(labelled, model):
    with pytest.raises(InvalidInputError):
        classify_urls(labelled, model, {"example.org": "block"})
