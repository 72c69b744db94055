"""Format-preserving PII pseudonymisation using only Spark SQL functions.

Each validated value is encoded as small integers, permuted within their ranges by a keyed Feistel network, and rendered
with its original punctuation and recomputed check digits. The mapping is one-to-one and deterministic across documents
and runs, and needs no lookup table or shuffle.

Pseudonyms reveal the length and character classes of the original value. They are only as secure as the key, which is
embedded in the query plan and therefore exposed in Spark's event log.
"""

import hashlib
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.errors import InvalidInputError
from auscult.llm.expressions import let
from auscult.llm.pii_formats import DEFAULT_KINDS, FORMATS, PiiFormat, interleave

FEISTEL_ROUNDS = 10

# Every PII value or its required prefix contains one of these characters. This is much cheaper than the full regex.
PREFILTER_PATTERN = "[0-9@:=]"


def pseudonymise(
    documents: DataFrame, key: str, kinds: Collection[str] = DEFAULT_KINDS
) -> DataFrame:
    """Replace PII of the given kinds (see ``pii_formats``) in ``text`` with keyed pseudonyms.

    Returns all input rows and columns, adding or overwriting ``text`` (length preserved), ``pii`` (the kind and
    pseudonym of each replacement, in order) and ``n_pii`` (the replacement count).

    Values that fail validation are left unchanged, e.g. 30 February, or a card number with an invalid check digit
    unless the ``account`` kind is enabled. Null and empty texts pass through with an empty ``pii`` array. Rows are
    processed independently, so duplicate rows get identical results and empty input gives empty output.
    """
    if not key or not kinds or not set(kinds) <= set(FORMATS):
        raise InvalidInputError(
            f"Pseudonyms need a key and some of the kinds {', '.join(FORMATS)}"
        )
    formats = {kind: fmt for kind, fmt in FORMATS.items() if kind in kinds}
    pattern = _build_combined_pattern(formats.values())
    digest = hashlib.sha256(key.encode()).hexdigest()
    text, pii = F.col("text"), F.col("pii")

    matches, contextual = (
        F.regexp_extract_all(text, F.lit(pattern), group) for group in (0, 1)
    )
    entries = F.zip_with(
        matches,
        contextual,
        lambda value, group: _build_replacement(value, group != "", formats, digest),
    )
    rewritten_text = F.when(
        F.size(pii) > 0, interleave(F.split(text, pattern), pii["pseudonym"])
    ).otherwise(text)
    replacements = F.filter(pii, lambda entry: entry["kind"].isNotNull())
    scanned = documents.withColumn(
        "pii", F.when(text.rlike(PREFILTER_PATTERN), entries).otherwise(F.array())
    )
    return scanned.withColumns(
        {
            "text": rewritten_text,
            "pii": replacements,
            "n_pii": F.size(replacements).cast("long"),
        }
    )


def _build_combined_pattern(formats: Collection[PiiFormat]) -> str:
    """Combine all formats into one regex. Group 1 captures values identified only by their preceding context."""
    contextual, standalone = (
        "|".join(
            f"{fmt.context}(?:{fmt.pattern})"
            for fmt in formats
            if fmt.only_if_announced == needs_context
        )
        or "(?!)"
        for needs_context in (True, False)
    )
    return f"({contextual})|{standalone}"


def _build_replacement(
    value: Column, is_contextual: Column, formats: dict[str, PiiFormat], key: str
) -> Column:
    """Build the (kind, pseudonym) struct for a match. Values that fail validation are unchanged, with a null kind."""

    def matches_format(fmt: PiiFormat) -> Column:
        matches_pattern = (
            is_contextual
            if fmt.only_if_announced
            else value.rlike(f"^(?:{fmt.pattern})$")
        )
        return F.when(matches_pattern, fmt.is_valid(value))

    def replace(kind: Column) -> Column:
        def render(numbers: Column) -> Column:
            rendered = [
                F.when(kind == name, fmt.render(value, numbers))
                for name, fmt in formats.items()
            ]
            return F.struct(
                kind.alias("kind"), F.coalesce(*rendered, value).alias("pseudonym")
            )

        symbols = F.coalesce(
            *(F.when(kind == name, fmt.symbols(value)) for name, fmt in formats.items())
        )
        return let(
            let(
                symbols,
                lambda encoded: _feistel_permute(encoded, F.concat(F.lit(key), kind)),
            ),
            render,
        )

    return let(
        F.coalesce(
            *(F.when(matches_format(fmt), kind) for kind, fmt in formats.items())
        ),
        replace,
    )


def _feistel_permute(symbols: Column, key: Column) -> Column:
    """Apply a mixed-radix Feistel network, alternately shifting even and odd positions by a hash of the other half."""

    def apply_round(digits: Column, round_index: Column) -> Column:
        fixed_half = F.filter(
            digits, lambda _, index: (index + round_index) % 2 == 1
        ).cast("array<string>")

        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws(":", seed, index), 256), 1, 15), 16, 10
            ).cast("long")
            shifted = ((digit + shift) % symbols[index]["radix"]).cast("int")
            return F.when((index + round_index) % 2 == 0, shifted).otherwise(digit)

        return let(
            F.sha2(F.concat_ws(":", key, round_index, F.size(digits), fixed_half), 256),
            lambda seed: F.transform(
                digits, lambda digit, index: shift_digit(seed, digit, index)
            ),
        )

    plaintext = F.transform(symbols, lambda symbol: symbol["number"] - symbol["low"])
    ciphertext = F.aggregate(
        F.sequence(F.lit(0), F.lit(FEISTEL_ROUNDS - 1)), plaintext, apply_round
    )
    return F.zip_with(ciphertext, symbols, lambda digit, symbol: digit + symbol["low"])
