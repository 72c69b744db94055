"""Brute-force reference implementations of the corpus operators, and helpers for comparing results."""

import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def as_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's output or intermediate columns, and one with a dotted name."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.name")})


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def links_and_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's link count and the smallest id in its connected component by testing all row index pairs."""
    n_links = [0] * len(ids)
    components = [{index} for index in range(len(ids))]
    for left, right in combinations(
        [index for index, row_id in enumerate(ids) if row_id is not None], 2
    ):
        if is_linked(left, right):
            n_links[left] += 1
            n_links[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                for index in merged:
                    components[index] = merged
    return [
        (count, min(ids[index] for index in component))
        for count, component in zip(n_links, components)
    ]


def expected_jaccard_rows(
    rows: Sequence[tuple], shingle_words: int, threshold_pct: int
) -> list[tuple]:
    """Return the expected (doc_id, n_shingles, component_id, n_links) for each (doc_id, text) pair."""

    def build_shingles(text: str | None) -> set[tuple]:
        words = split_on_whitespace((text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - shingle_words, 0) + 1) if words else ()
        return {tuple(words[start : start + shingle_words]) for start in starts}

    def is_linked(left: int, right: int) -> bool:
        overlap = len(sets[left] & sets[right])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(sets[left]) + len(sets[right]) - overlap
        )

    ids = [row[0] for row in rows]
    sets = [build_shingles(row[1]) for row in rows]
    stats = links_and_components(ids, is_linked)
    return [
        (doc_id, len(shingles), component, n_links)
        for doc_id, shingles, (n_links, component) in zip(ids, sets, stats)
    ]
