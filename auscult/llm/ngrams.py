"""Tokenize batches of text and compute 64-bit hashes of words and word n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from auscult.llm.batches import lengths_to_offsets

# Odd multipliers taken from the SplitMix64 generator.
STEP = np.uint64(0x9E3779B97F4A7C15)
SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """Hashed words for a batch of texts, flattened in input order."""

    hashes: np.ndarray
    owners: np.ndarray  # index of the text each word belongs to
    positions: np.ndarray  # 0-based position of each word within its text
    lengths: np.ndarray  # word count per text


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash each word. Null texts are treated as empty."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    words = tokens.filter(is_word).cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    lengths = np.bincount(text_indices, minlength=len(texts))
    positions = np.arange(len(text_indices)) - lengths_to_offsets(lengths)[text_indices]
    return Words(hashes[words.indices.to_numpy()], text_indices, positions, lengths)


def ngram_hashes(words: Words, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each word, for n from 1 to ``order``.

    N-grams are truncated at the start of their text.
    """
    hashes = words.hashes
    yield hashes
    for context_length in range(1, order):
        extended = np.roll(hashes, 1) * STEP + words.hashes
        extended = (extended ^ (extended >> np.uint64(30))) * SCRAMBLE
        hashes = np.where(
            words.positions >= context_length,
            extended ^ (extended >> np.uint64(27)),
            hashes,
        )
        yield hashes
