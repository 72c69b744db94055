"""Load a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library."""

import json
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from auscult.errors import InvalidInputError, SizeLimitError
from auscult.sources.storage import read_text

MAX_TOKENS = 1 << 20

# Character classes that determine word boundaries during pre-tokenization.
OTHER, LETTER, NUMBER, SPACE = range(4)

# Tokenizer files map these bytes to their own code points, and all other bytes to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary(NamedTuple):
    """A tokenizer's lookup tables, stored as plain data."""

    tokens: list[bytes]  # indexed by token id
    merges: np.ndarray  # (left, right, merged) token ids, ordered by rank
    special: dict[str, int]
    character_classes: np.ndarray  # indexed by code point


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a tokenizer from a local file or Spark-readable URI. Only plain byte-level BPE is accepted."""
    spec = json.loads(
        read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in added
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise InvalidInputError(f"{path} is not a plain byte-level BPE tokenizer")

    token_ids = model["vocab"]
    special_ids = {token["content"]: token["id"] for token in added}
    n_tokens = max((token_ids | special_ids).values()) + 1
    if n_tokens > MAX_TOKENS:
        raise SizeLimitError(
            f"A vocabulary is broadcast and may hold at most {MAX_TOKENS} tokens"
        )
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 256))
    tokens = [b""] * n_tokens
    for text, token_id in (token_ids | special_ids).items():
        tokens[token_id] = (
            text.encode()
            if text in special_ids
            else text.translate(byte_decoder).encode("latin-1")
        )

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (token_ids[left], token_ids[right], token_ids[left + right])
        for left, right in pairs
    ]
    defined_ids = {token_id for text, token_id in token_ids.items() if len(text) == 1}
    if len(defined_ids) != 256:
        raise InvalidInputError(f"{path} needs one token for each byte")
    for left, right, merged in merges:
        if left not in defined_ids or right not in defined_ids or merged in defined_ids:
            raise InvalidInputError(
                f"In {path}, every token must come from one merge of earlier tokens"
            )
        defined_ids.add(merged)
    return Vocabulary(
        tokens,
        np.array(merges, np.int64).reshape(-1, 3),
        special_ids,
        _character_classes(),
    )


@cache
def _character_classes() -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine, since Unicode versions differ between engines."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for class_id, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        for run, _ in Split(Regex(f"[^{pattern}]+"), "removed").pre_tokenize_str(
            characters
        ):
            classes[ord(run[0]) : ord(run[-1]) + 1] = class_id
    return classes
