"""Test that mixing targets match reference water-filling and seeded sampling gets as close as document sizes allow."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from auscult.errors import InvalidInputError
from auscult.llm import mixing, tables
from auscult.llm.mixing import mix_sources, build_mixing_plan
from auscult.llm.queries import MIX_CONFIG, source_mix
from tests.llm.brute_force import (
    as_multiset,
    split_on_whitespace,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_ROWS = [
    (1, None, "empty"),
    (2, "", "empty"),
    (3, "a b\tc\n", None),
    (None, "no id", None),
    (4, "twice over", "B"),
    (4, "twice over", "B"),
    (5, "long " * 100_000, "a"),
    (6, "short", "a"),
    (7, "x\u00a0y", "\uff5e"),
    (8, "x y z", "🙂"),
    (9, "one", ""),
]


def water_filling_targets(sizes, weights, budget, max_epochs):
    targets = {}
    while unallocated := [source for source in sizes if source not in targets]:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = [
            source
            for source in unallocated
            if weights[source] * level > max_epochs * sizes[source]
        ]
        targets |= {
            source: min(weights[source] * level, max_epochs * sizes[source])
            for source in capped or unallocated
        }
    return targets


def assert_valid_plan(plan, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets = water_filling_targets(sizes, weights, Fraction(3, 2) * sizes.total(), 2)
    assert as_multiset((row.doc_id, row.size) for row in plan) == as_multiset(
        (row[0], len(split_on_whitespace(row[1]))) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert all(
            row.taken == row.size * row.repeats and row.repeats <= 2
            for row in source_rows
        )
        assert (
            max(row.repeats for row in source_rows)
            - min(row.repeats for row in source_rows)
            <= 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(5)
    return [
        (doc_id, "w " * rng.randrange(40), f"s{int(rng.expovariate(0.3))}")
        for doc_id in range(3_000)
    ]


def test_sample_corpus_produces_valid_plan(spark, plain_dir, sample_documents):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in sample_documents]
    assert_valid_plan(source_mix(spark, plain_dir).collect(), rows)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []])
def test_edge_case_rows(spark, rows):
    documents = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "size", "key", "draw", "target"
    )
    assert_valid_plan(build_mixing_plan(documents, **MIX_CONFIG).collect(), rows)


def test_mix_matches_plan_regardless_of_partitioning(
    spark, skewed_rows, monkeypatch, many_ranges
):
    documents = with_clashing_columns(
        spark.createDataFrame(skewed_rows, SCHEMA), "repeats", "row"
    )
    plan = build_mixing_plan(documents, **MIX_CONFIG).collect()
    assert_valid_plan(plan, skewed_rows)
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(mixing, "BUCKET_SHIFT", 61)
    mixed = mix_sources(documents.repartition(5), **MIX_CONFIG)
    assert mixed.columns == documents.columns
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        {row.doc_id: row.repeats for row in plan}
    )


def test_per_source_weights_and_seeds(spark):
    rows = [
        (doc_id, "w", "small" if doc_id < 10 else None if doc_id < 110 else "unlisted")
        for doc_id in range(120)
    ]
    documents = spark.createDataFrame(rows, SCHEMA)
    weights = {"small": 1, None: 1, "absent": 5}
    plans = [
        build_mixing_plan(documents, weights, max_epochs=3, seed=seed).collect()
        for seed in (1, 2)
    ]
    for plan in plans:
        assert Counter(row.source for row in plan for _ in range(row.taken)) == {
            "small": 30,
            None: 90,
        }
    assert as_multiset(plans[0]) != as_multiset(plans[1])


def test_rejects_negative_weights(spark):
    with pytest.raises(InvalidInputError):
        build_mixing_plan(spark.createDataFrame([], SCHEMA), [-1])
