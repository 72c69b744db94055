"""Byte-level BPE using speculation and verification, producing the same ids as the ``tokenizers`` library.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023). Each distinct word is therefore tokenized by greedy longest match, all adjacent
pairs in a batch are verified at once, and only words with an incompatible pair fall back to exact BPE.

Documents are processed independently: there is no shuffle, and each task holds one batch and a bounded word cache.
"""

import heapq
import re
from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from auscult.llm.batches import lengths_to_offsets, with_computed_columns
from auscult.llm.vocabulary import SPACE, Vocabulary, read_vocabulary

CACHED_WORDS = 300_000
MAX_CACHED_BYTES = 64

# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Sentinels (lone surrogates never occur in valid text). BREAK ends a segment; SPECIAL * n is the n-th special token.
BREAK, SPECIAL = "\udcff", "\udcfe"

NO_MERGE_RANK = 1 << 40


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``, replacing any existing column of that name.

    No tokens are added, truncated or padded; special tokens that appear in the text map to their own ids. Null or
    empty text yields no tokens. Rows are encoded independently, other columns pass through, and empty input returns
    an empty result.
    """
    return _apply_codec(
        documents,
        tokenizer_path,
        "text",
        lambda codec, texts: [codec.encode(texts)],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into ``decoded``, replacing any existing column of that name.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    return _apply_codec(
        encoded_df,
        tokenizer_path,
        "token_ids",
        lambda codec, ids: [codec.decode(ids)],
        "decoded string",
    )


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, packing ids into ``token_bytes`` as little-endian uint32."""

    def round_trip(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [
            pa.array([row.values.to_numpy().astype("<u4").tobytes() for row in ids]),
            codec.decode(ids),
        ]

    return _apply_codec(
        documents,
        tokenizer_path,
        "text",
        round_trip,
        "token_bytes binary, decoded string",
    )


def _apply_codec(
    df: DataFrame, tokenizer_path: str, source: str, compute_fn: Callable, schema: str
) -> DataFrame:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        tuple(read_vocabulary(df.sparkSession, tokenizer_path))
    )

    def make_batch_fn() -> Callable:
        codec = Codec(Vocabulary(*broadcast_vocab.value))
        return lambda values: compute_fn(codec, values)

    return with_computed_columns(df, source, make_batch_fn, schema)


class MergeRules:
    """A vocabulary's BPE merge rules, used to verify adjacent tokens and to encode words exactly."""

    def __init__(self, merges: np.ndarray, n_tokens: int):
        left, right, merged = merges.T
        self.rules = {
            (left_id, right_id): (rank, merged_id)
            for rank, (left_id, right_id, merged_id) in enumerate(merges.tolist())
        }
        self.made_at, self.left, self.right = np.full((3, n_tokens), -1)
        self.made_at[merged], self.left[merged], self.right[merged] = (
            np.arange(len(merges)),
            left,
            right,
        )
        order = np.argsort(left << 32 | right)
        self.pairs = np.append((left << 32 | right)[order], 1 << 62)
        self.ranks = np.append(order, NO_MERGE_RANK)

    def compatible(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        rank_limit: np.ndarray | int = NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below ``rank_limit``.

        The most recently merged token of each pair is split repeatedly until both are single bytes. At each step,
        the two tokens at the boundary must not have a merge that takes priority over the one just undone.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        rank_limit = np.broadcast_to(rank_limit, left_ids.shape)
        while len(pending):
            indices = np.searchsorted(self.pairs, left_ids << 32 | right_ids)
            crosses_boundary = (self.pairs[indices] == left_ids << 32 | right_ids) & (
                self.ranks[indices] < rank_limit
            )
            is_compatible[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self.made_at[left_ids], self.made_at[right_ids]) >= 0
            )
            pending = pending[is_active]
            left_ids = left_ids[is_active]
            right_ids = right_ids[is_active]
            split_left = self.made_at[left_ids] > self.made_at[right_ids]
            rank_limit = np.where(
                split_left, self.made_at[left_ids], self.made_at[right_ids] + 1
            )  # Ties merge leftmost first
            left_ids = np.where(split_left, self.right[left_ids], left_ids)
            right_ids = np.where(split_left, right_ids, self.left[right_ids])
        return is_compatible

    def apply(self, ids: list[int]) -> list[int]:
        """Apply exact BPE: merge the lowest-ranked pair, leftmost first, until no rule matches."""
        ids, rules = [*ids, None], self.rules
        next_positions = list(range(1, len(ids) + 1))
        prev_positions = list(range(-1, len(ids) - 1))
        heap = [
            (rule, pos)
            for pos, rule in enumerate(map(rules.get, zip(ids, ids[1:])))
            if rule
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            right_pos = next_positions[pos]
            if rules.get((ids[pos], ids[right_pos])) is rule:
                prev_pos = prev_positions[pos]
                next_pos = next_positions[right_pos]
                (
                    ids[pos],
                    ids[right_pos],
                    next_positions[pos],
                    prev_positions[next_pos],
                ) = (rule[1], None, next_pos, pos)
                if new_rule := rules.get((ids[prev_pos], ids[pos])):
                    heapq.heappush(heap, (new_rule, prev_pos))
                if new_rule := rules.get((ids[pos], ids[next_pos])):
                    heapq.heappush(heap, (new_rule, pos))
        return [token_id for token_id in ids if token_id is not None]


class Codec:
    """Batch BPE encoder and decoder, instantiated once per task."""

    def __init__(self, vocabulary: Vocabulary):
        tokens, merges, special_tokens, char_classes = vocabulary
        self.merges = MergeRules(merges, len(tokens))
        self.spellings = pa.array([*tokens, b""], pa.binary())
        self.classes = char_classes.copy()
        self.classes[[ord(BREAK), ord(SPECIAL)]] = SPACE + 1, SPACE + 2
        self.marks = {
            text: SPECIAL * length
            for length, text in enumerate(
                sorted(special_tokens, key=len, reverse=True), 1
            )
        }
        self.special = re.compile("|".join(map(re.escape, self.marks)) or BREAK)
        self.reserved = {
            _to_utf8_bytes(sentinel): _to_int32_bytes([special_tokens[text]])
            for text, sentinel in self.marks.items()
        }
        self.reserved[_to_utf8_bytes(BREAK)] = b""
        self.cache = dict(self.reserved)

        # Greedy matching may only use tokens that are the BPE encoding of their own bytes.
        valid_ids = {
            token_id for token_id, token in enumerate(tokens) if len(token) == 1
        }
        is_compatible = self.merges.compatible(
            merges[:, 0], merges[:, 1], np.arange(len(merges))
        )
        for left, right, merged in merges[is_compatible].tolist():
            if left in valid_ids and right in valid_ids:
                valid_ids.add(merged)
        self.prefixes = {
            tokens[token_id][:end]: -1
            for token_id in valid_ids
            for end in range(2, len(tokens[token_id]))
        }
        self.prefixes |= {tokens[token_id]: token_id for token_id in valid_ids}
        self.byte_ids = [self.prefixes[bytes([byte])] for byte in range(256)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        words, word_offsets = self._split(texts)
        words = words.dictionary_encode()
        encodings = self._encodings(words.dictionary.to_numpy(zero_copy_only=False))
        offsets = pa.array(
            lengths_to_offsets(np.fromiter(map(len, encodings), np.int64)) // 4,
            pa.int32(),
        )
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encodings), np.int32)
        ).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_token_id = len(self.spellings) - 1
        token_bytes = self.spellings.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < empty_token_id), flat_ids, empty_token_id
            )
        )
        offsets = pa.array(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes), pa.scalar(b"")
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def propose(self, word: bytes) -> list[int]:
        """Return candidate token ids for a word using greedy longest match."""
        ids, start, lookup = [], 0, self.prefixes.get
        while start < len(word):
            for end in range(start + 1, len(word) + 1):
                match_id = lookup(word[start:end])
                if match_id is None:
                    break
                if match_id >= 0:
                    token_id, match_end = match_id, end
            ids.append(token_id)
            start = match_end
        return ids

    def _encodings(self, words: np.ndarray) -> list[bytes]:
        """Return the token ids of each distinct word, packed as 32-bit integers.

        Cache misses are tokenized greedily, then re-encoded with exact BPE if they fail verification.
        """
        if len(self.cache) > CACHED_WORDS:
            self.cache = (
                dict(islice(self.cache.items(), CACHED_WORDS // 2)) | self.reserved
            )  # Words seen first tend to be frequent
        encodings = list(map(self.cache.get, words))
        cache_misses = [
            idx for idx, encoding in enumerate(encodings) if encoding is None
        ]
        candidates = [self.propose(words[idx]) for idx in cache_misses]
        flat_ids = np.fromiter(chain.from_iterable(candidates), np.int64)
        word_indices = np.repeat(
            np.arange(len(cache_misses)), np.fromiter(map(len, candidates), np.int64)
        )
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        for failed_idx in set(
            word_indices[pair_starts][
                ~self.merges.compatible(
                    flat_ids[pair_starts], flat_ids[pair_starts + 1]
                )
            ].tolist()
        ):
            candidates[failed_idx] = self.merges.apply(
                [self.byte_ids[byte] for byte in words[cache_misses[failed_idx]]]
            )
        for idx, ids in zip(cache_misses, candidates):
            encodings[idx] = _to_int32_bytes(ids)
            if len(words[idx]) <= MAX_CACHED_BYTES:
                self.cache[words[idx]] = encodings[idx]
        return encodings

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into words (as bytes) and offsets: each text's first word index, then the word count."""
        decoded_texts = (
            text.decode(errors="replace")
            for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()
        )
        marked_texts = [
            self.special.sub(lambda match: BREAK + self.marks[match[0]] + BREAK, text)
            + BREAK
            for text in decoded_texts
        ]
        joined = "".join(marked_texts)
        starts = np.flatnonzero(
            self._word_starts(
                np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
            )
        )
        data = _to_utf8_bytes(joined)
        character_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        buffers = [
            None,
            pa.py_buffer(np.append(character_offsets[starts], len(data))),
            pa.py_buffer(data),
        ]
        word_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) for text in marked_texts])
        )
        return (
            pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
            word_offsets,
        )

    def _word_starts(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where a word starts.

        A word is either a run of one character class with an optional leading space, or a contraction.
        """
        char_classes = self.classes[code_points]
        is_start = (char_classes != np.roll(char_classes, 1)) | (
            code_points == ord(BREAK)
        )
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == SPACE) & (char_classes[1:] < SPACE)
        )
        is_start[last_spaces] = True
        is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start


def _to_utf8_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def _to_int32_bytes(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()
