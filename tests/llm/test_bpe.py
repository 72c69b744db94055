"""Test speculative BPE encoding and decoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from auscult.errors import InvalidInputError
from auscult.llm import bpe
from auscult.llm.queries import get_default_tokenizer_path, token_digests
from auscult.llm.vocabulary import read_vocabulary
from tests.llm.brute_force import as_multiset, with_clashing_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's we'll I'd 'tis x''s  're they'RE '",
    "a\n\n b \t\n\nc  \u00a0d \u2003 \x1c\x85",
    "<|endoftext|>",
    "end  <|endoftext|><|endoftext|> start <|endoftext",
    "日本語 🙂👩‍👩‍👧 e\u0301 \x00\ufffd \u0558x 12½³",
    "ab" * 50_000,
    "=" * 20_001 + " " * 5_000,
    "word " * 300_000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_default_tokenizer_path())


@pytest.fixture(scope="module")
def codec(spark):
    return bpe.Codec(read_vocabulary(spark, get_default_tokenizer_path()))


def encode_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_sample_corpus_matches_reference(spark, plain_dir, sample_documents, library):
    def compute_digests(document, ids):
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        hashes = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4").tobytes(), decoded)
        )
        return document["doc_id"], len(ids), *hashes

    expected = map(
        compute_digests,
        sample_documents,
        encode_token_ids(library, [row["text"] for row in sample_documents]),
    )
    assert as_multiset(token_digests(spark, plain_dir)) == as_multiset(expected)


def test_edge_case_rows_round_trip(documents_of, library):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:4]
    documents = with_clashing_columns(
        documents_of((None, text) for text in texts), "token_ids", "Decoded"
    )
    rows = bpe.decode(
        bpe.encode(documents, get_default_tokenizer_path()),
        get_default_tokenizer_path(),
    ).collect()
    assert as_multiset([row.text] for row in rows) == as_multiset(
        [text] for text in texts
    )
    assert [row.token_ids for row in rows] == encode_token_ids(
        library, [row.text for row in rows]
    )
    assert all(
        row.decoded == (row.text or "") and row["odd.name"] == "extra" for row in rows
    )


def test_random_texts_match_reference(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 1_000)
    rng = random.Random(3)
    parts = [
        *"aaesttrlvmd'''   \n\t0011..=-é日\u00a0\u2028",
        "<|endoftext|>",
        "the",
        "ing",
        "ll",
        "re",
    ]
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2_000)]
        texts += [
            "".join(f"{chr(rng.randrange(0xE000, 0x34000))}'s" for _ in range(2_000))
        ]
        encoded = codec.encode(pa.array(texts))
        assert encoded.to_pylist() == encode_token_ids(library, texts)
        assert codec.decode(encoded).to_pylist() == texts


def test_token_pair_is_compatible_iff_merging_reproduces_it(codec):
    left_ids, right_ids = np.random.default_rng(1).integers(
        0, [[3_000], [50_000]], (2, 20_000)
    )
    left_ids[:3_000] = right_ids[:3_000] = np.arange(3_000)
    token_bytes = codec.spellings.to_pylist()
    expected = [
        codec.merges.apply(
            [codec.byte_ids[byte] for byte in token_bytes[left] + token_bytes[right]]
        )
        == [left, right]
        for left, right in zip(left_ids, right_ids)
    ]
    assert 0.5 < np.mean(expected) < 0.99
    assert codec.merges.compatible(left_ids, right_ids).tolist() == expected


def test_falls_back_to_merging_only_for_mispredicted_words(codec, library, monkeypatch):
    merge_calls = []
    original_apply = codec.merges.apply
    monkeypatch.setattr(
        codec.merges,
        "apply",
        lambda ids: merge_calls.append(ids) or original_apply(ids),
    )
    words = [
        " tokenisation",
        " speculatively",
        " onthwhing",
        " unverifiable",
        " compatibility",
    ]
    mispredicted = [
        word
        for word, ids in zip(words, encode_token_ids(library, words))
        if codec.propose(word.encode()) != ids
    ]
    codec.encode(pa.array(words))
    assert 0 < len(merge_calls) == len(mispredicted) < len(words)


def test_decodes_edge_case_ids(spark, library):
    id_lists = [None, [], [15496, None, -1, 60_000], [50256, 447]]
    decoded = bpe.decode(
        spark.createDataFrame(zip(id_lists), "token_ids array<int>"),
        get_default_tokenizer_path(),
    ).collect()
    assert [row.decoded for row in decoded] == [
        "",
        "",
        "Hello",
        library.decode(id_lists[3], skip_special_tokens=False),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(documents_of, rows):
    assert as_multiset(
        bpe.encode_and_decode(documents_of(rows), get_default_tokenizer_path())
    ) == as_multiset((*row, b"", "") for row in rows)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(InvalidInputError):
        read_vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
