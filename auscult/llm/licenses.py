"""Detect licence notices with an exact set-similarity join of text blocks and templates, using only SQL functions.

A block matches a template if it contains at least a given fraction of the template's distinct words, regardless of
order or gaps. Words are sorted by ascending document frequency. A candidate must share one of the template's first
few words (prefix filter), contain enough template words overall (length filter) and have enough of them remaining
after the first shared word (positional filter; Xiao et al., 2008). Candidates that pass are then verified.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.errors import InvalidInputError, SizeLimitError
from auscult.llm.expressions import ascii_lower, large_literal, let
from auscult.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from auscult.llm.tables import stored

# A word is a run of any characters except ASCII control characters, spaces, punctuation and upper-case letters.
# Separators are listed individually because Java uses a lookup table for single characters but tests ranges in sequence.
SEPARATORS = [
    rf"\x{code:02X}"
    for code in range(128)
    if not (chr(code).islower() or chr(code).isdigit())
]
WORD_PATTERN = f"[^{''.join(SEPARATORS)}]+"

MIN_STRIDE = 8
MAX_TEMPLATE_WORDS = 20_000

PREFIX_SCHEMA = """
    array<struct<template: int, label: string, stride: int, token: int, rest: int, needed: int, wanted: array<int>>>
"""

type Templates = Sequence[tuple[str, str]]


def find_license_blocks(
    documents: DataFrame,
    templates: Templates = LICENSE_TEMPLATES,
    threshold: float = 0.9,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Find all blocks of ``text`` containing at least ``threshold`` of a (label, text) template's distinct words.

    Blocks ignore line breaks and overlap by half. Their stride is the template's length, rounded up to a power of two
    of at least ``MIN_STRIDE`` words, so a notice of that length is fully contained in a block at any offset.

    Pass ``corpus`` to avoid a scan if each document's template ``words`` are already computed. It is only used to sort
    words by frequency and never affects the result.

    Returns ``doc_id``, ``template`` (its index), ``label``, the block's ``first_word`` and ``last_word`` (0-based) and
    ``containment``. Null and empty texts have no blocks, duplicate rows match separately, and other columns are ignored.
    """
    template_words = _validate_and_tokenize_templates(templates, threshold)
    search_terms = {word for words in template_words for word in words}
    tokenized = documents.select(
        "doc_id", _tokenize_column(F.col("text"), search_terms).alias("words")
    )
    vocabulary = _sort_by_document_frequency(
        tokenized if corpus is None else corpus, search_terms
    )
    prefixes = _build_template_prefixes(
        [label for label, _ in templates], template_words, vocabulary, threshold
    )
    prefix_index = documents.sparkSession.range(1, numPartitions=1).select(
        F.inline(large_literal(prefixes, PREFIX_SCHEMA))
    )

    prefix_words = sorted({vocabulary[entry["token"] - 1] for entry in prefixes})
    # Applying this condition as a filter would tokenize each text twice.
    has_prefix_word = F.exists("words", lambda word: word.isin(prefix_words))
    blocks = tokenized.select(
        "doc_id",
        F.inline(
            F.when(
                has_prefix_word,
                _build_candidate_blocks(F.col("words"), vocabulary, prefixes),
            )
        ),
    )
    probes = blocks.select(
        "*",
        F.posexplode(F.slice("tokens", 1, F.col("n_rare"))).alias("position", "token"),
    )
    overlap = F.array_intersect("tokens", "wanted")
    return (
        probes.join(F.broadcast(prefix_index), ["stride", "token"])
        .where(F.size("tokens") >= F.col("needed"))
        .where(F.least(F.size("tokens") - F.col("position"), "rest") >= F.col("needed"))
        .where(
            (F.size(overlap) >= F.col("needed"))
            & (F.array_min(overlap) == F.col("token"))
        )
        .withColumn("containment", F.size(overlap) / F.size("wanted"))
        .select("doc_id", "template", "label", "first_word", "last_word", "containment")
    )


def license_report(
    documents: DataFrame,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    templates: Templates = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Report the licences detected in ``text`` by exact phrase or template match, with one row per input row.

    Returns ``doc_id``, ``n_words``; ``n_base`` (phrase match count), ``first_word`` and ``last_word`` (minimum and
    maximum 0-based match start, or null) and ``base_labels``; ``labels``, which also includes those from
    :func:`find_license_blocks`; and ``score``, the highest containment of any matching block, or 0. Labels are
    deduplicated, sorted and comma-separated. Null text is treated as empty, ids may be null or duplicated, and other
    columns are ignored. Empty input produces an empty result. The documents are scanned once and materialised as a
    table in the session's shared directory.
    """
    prefiltered = stored(
        _prefilter_documents(
            documents,
            phrases,
            _validate_and_tokenize_templates(templates, threshold),
            threshold,
        )
    )
    candidates = prefiltered.where("suspect")
    non_candidates = prefiltered.where("NOT suspect")
    matches = find_license_blocks(
        candidates, templates, threshold, corpus=prefiltered
    ).groupBy("doc_id")
    matches = matches.agg(
        F.collect_set("label").alias("matched"), F.max("containment").alias("score")
    )
    report = candidates.join(matches, "doc_id", "left").unionByName(
        non_candidates, allowMissingColumns=True
    )
    labels = F.coalesce(F.array_union("named", "matched"), "named")
    return report.select(
        "doc_id.doc_id",
        *(
            F.col(name).cast("long")
            for name in ("n_words", "n_base", "first_word", "last_word")
        ),
        F.array_join(F.sort_array("named"), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _validate_and_tokenize_templates(
    templates: Templates, threshold: float
) -> list[list[str]]:
    """Validate the templates and threshold, and return each template's words."""
    template_words = [_tokenize_string(text) for _, text in templates]
    if not 0 < threshold <= 1 or not template_words or not all(template_words):
        raise InvalidInputError(
            "The threshold must be in (0, 1], and there must be templates, each with a word"
        )
    if sum(map(len, template_words)) > MAX_TEMPLATE_WORDS:
        raise SizeLimitError(
            f"Templates are broadcast and may hold at most {MAX_TEMPLATE_WORDS} words in all"
        )
    return template_words


def _min_overlap(words: list[str], threshold: float) -> int:
    """Return the minimum number of distinct template words required for a match."""
    return math.ceil(Fraction(threshold).limit_denominator(1_000_000) * len(set(words)))


def _prefilter_documents(
    documents: DataFrame,
    phrases: Mapping[str, str],
    template_words: list[list[str]],
    threshold: float,
) -> DataFrame:
    """Return each document's phrase matches and the distinct ``words`` it shares with templates or phrases.

    A block can only match if the full document overlaps enough with a template. Only these candidates, flagged as
    ``suspect``, retain their ``text``. A text hash is added to ``doc_id`` to distinguish documents with the same id.
    """
    search_terms = sorted(
        {
            word
            for words in (*template_words, *map(_tokenize_string, phrases))
            for word in words
        }
    )
    match_rules = large_literal(
        [
            {"wanted": sorted(set(words)), "needed": _min_overlap(words, threshold)}
            for words in template_words
        ],
        "array<struct<wanted: array<string>, needed: int>>",
    )
    is_candidate = F.exists(
        match_rules,
        lambda rule: F.size(F.array_intersect(rule["wanted"], "held"))
        >= rule["needed"],
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return (
        documents.select(
            "doc_id",
            "text",
            _tokenize_column(F.col("text"), search_terms).alias("words"),
        )
        .withColumn(
            "held",
            F.array_intersect("words", large_literal(search_terms, "array<string>")),
        )
        .withColumns(
            {
                "found": _match_phrases(F.col("words"), F.col("held"), phrases),
                "suspect": is_candidate,
            }
        )
        .withColumn("text", F.when(F.col("suspect"), F.col("text")))
        .select(
            join_key.alias("doc_id"),
            "found.*",
            F.col("held").alias("words"),
            "suspect",
            "text",
        )
    )


def _tokenize_column(text: Column, search_terms: Iterable[str]) -> Column:
    """Split text into words, lower-cased for ASCII case-insensitive matching against ``search_terms``."""
    lower = _unicode_lower if all(map(str.isascii, search_terms)) else ascii_lower
    return F.regexp_extract_all(
        lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _unicode_lower(text: Column) -> Column:
    """Lower-case text much faster than ``ascii_lower``, producing the same ASCII words in any JVM locale.

    The Kelvin sign is the only non-ASCII letter that lower-cases to plain ASCII, so it is replaced first.
    """
    masked = F.replace(
        text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}")
    )
    return F.collate(F.lower(F.collate(masked, "UNICODE")), "UTF8_BINARY")


def _tokenize_string(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _sort_by_document_frequency(corpus: DataFrame, words: set[str]) -> list[str]:
    """Sort template words by ascending document frequency. Other words cannot contribute to an overlap."""
    occurrences = corpus.select(
        F.explode(
            F.array_intersect("words", large_literal(sorted(words), "array<string>"))
        ).alias("word")
    )
    frequencies = dict(occurrences.groupBy("word").count().collect())
    return sorted(words, key=lambda word: (frequencies.get(word, 0), word))


def _build_template_prefixes(
    labels: list[str],
    template_words: list[list[str]],
    vocabulary: list[str],
    threshold: float,
) -> list[dict]:
    """Build one ``PREFIX_SCHEMA`` entry per word in each template's prefix. Tokens are 1-based vocabulary ranks."""
    token_ids = {word: token for token, word in enumerate(vocabulary, 1)}
    entries = []
    for template_id, (label, words) in enumerate(zip(labels, template_words)):
        tokens = sorted({token_ids[word] for word in words})
        min_overlap = _min_overlap(words, threshold)
        stride = max(MIN_STRIDE, 1 << (len(words) - 1).bit_length())
        template = {
            "template": template_id,
            "label": label,
            "stride": stride,
            "needed": min_overlap,
            "wanted": tokens,
        }
        for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
            entries.append(template | {"token": token, "rest": len(tokens) - position})
    return entries


def _build_candidate_blocks(
    words: Column, vocabulary: list[str], prefixes: list[dict]
) -> Column:
    """Build the blocks at each stride that have enough tokens to match a template, along with their prefix lengths."""
    vocabulary_array = large_literal(vocabulary, "array<string>")

    def encode_word(word: Column) -> Column:
        return F.when(
            word.isin(vocabulary), F.array_position(vocabulary_array, word).cast("int")
        ).otherwise(0)

    def build_blocks(tokens: Column, stride: int) -> Column:
        min_overlap = min(
            entry["needed"] for entry in prefixes if entry["stride"] == stride
        )

        def build_block(start: Column) -> Column:
            return let(
                F.sort_array(
                    F.array_distinct(
                        F.array_remove(F.slice(tokens, start + 1, 2 * stride), 0)
                    )
                ),
                lambda block_tokens: F.struct(
                    F.lit(stride).alias("stride"),
                    start.alias("first_word"),
                    (F.least(start + 2 * stride, F.size(tokens)) - 1).alias(
                        "last_word"
                    ),
                    block_tokens.alias("tokens"),
                    (F.size(block_tokens) - min_overlap + 1).alias("n_rare"),
                ),
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(tokens) - 1, F.lit(0)), F.lit(stride)
        )
        return F.filter(
            F.transform(starts, build_block), lambda block: block["n_rare"] > 0
        )

    strides = sorted({entry["stride"] for entry in prefixes})
    return let(
        F.transform(words, encode_word),
        lambda tokens: F.concat(*(build_blocks(tokens, stride) for stride in strides)),
    )


def _match_phrases(
    words: Column, matched_terms: Column, phrases: Mapping[str, str]
) -> Column:
    """Return a struct summarising the exact phrase matches in ``words``.

    ``matched_terms`` must include every phrase word present in ``words``; it lets most texts skip the search.
    """
    entries = [
        {"words": _tokenize_string(phrase), "label": label}
        for phrase, label in phrases.items()
    ]
    if not all(phrase["words"] for phrase in entries):
        raise InvalidInputError("Every phrase needs a word")
    phrase_array = large_literal(
        entries, "array<struct<words: array<string>, label: string>>"
    )
    first_words = sorted({phrase["words"][0] for phrase in entries})

    def find_matches_at(start: Column) -> Column:
        matched = F.filter(
            phrase_array,
            lambda phrase: F.slice(words, start + 1, F.size(phrase["words"]))
            == phrase["words"],
        )
        return F.transform(
            matched,
            lambda phrase: F.struct(
                start.alias("start"), phrase["label"].alias("label")
            ),
        )

    words_to_scan = F.when(
        F.arrays_overlap(matched_terms, large_literal(first_words, "array<string>")),
        words,
    ).otherwise(F.array())
    starts = F.array_compact(
        F.transform(
            words_to_scan,
            lambda word, position: F.when(word.isin(first_words), position),
        )
    )
    return let(
        F.flatten(F.transform(starts, find_matches_at)),
        lambda matches: F.struct(
            F.size(words).alias("n_words"),
            F.size(matches).alias("n_base"),
            F.array_min(matches["start"]).alias("first_word"),
            F.array_max(matches["start"]).alias("last_word"),
            F.array_distinct(matches["label"]).alias("named"),
        ),
    )
