"""Tests that speculative BPE matches the Hugging Face tokenizers library."""

import hashlib
import json
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfmark.llm.arrays import RaggedArray
from shelfmark.llm.bpe import BytePairCodec, decode_documents, encode_documents
from shelfmark.llm.bpe_merges import MergeTable, TokenTrie
from shelfmark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from shelfmark.llm.tables import get_tokenizer_path
from shelfmark.llm.words import all_unicode_characters
from tests.comparing import assert_same_rows

# Synthetic fragments whose combinations exercise every pre-tokenizer rule.
PIECES = [
    *"'stremvld S1é٣.!\n\t\u00a0\u2003\x1c\x85🙂",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
    " the",
]


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


def assert_encodings_match(
    codec: BytePairCodec, reference: Tokenizer, texts: list[str]
) -> None:
    encoded = codec.encode(pa.array(texts, pa.string()))
    for text, token_ids in zip(texts, encoded, strict=True):
        assert (
            token_ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        ), text[:80]
    assert codec.decode(encoded).to_pylist() == texts


def test_pre_tokenizer_rules_match_reference(codec, library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(20_000)]
    assert_encodings_match(codec, library, texts)


@settings(deadline=None, max_examples=100, database=None)
@given(st.lists(st.text(), max_size=8))
def test_encodes_arbitrary_text(codec, library, texts):
    assert_encodings_match(codec, library, texts)


def test_encodes_characters_from_all_unicode_planes(codec, library):
    assert_encodings_match(
        codec, library, [f"{char}'s{char}1" for char in all_unicode_characters()[::37]]
    )


def test_encodes_very_long_words(codec, library):
    letters = "".join(random.Random(0).choices("etaoinsh", k=20_000))
    assert_encodings_match(
        codec, library, ["a" * 100_001, "=" * 5_000, " " * 3_000, letters]
    )


@pytest.mark.parametrize("seed", range(4))
def test_handles_overlapping_merges_and_unreachable_tokens(seed):
    # Generate random merge rules over a two-letter alphabet.
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *tokens[2:]]
    reference = Tokenizer(
        models.BPE({token: i for i, token in enumerate(vocabulary)}, merges)
    )
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    words = [
        "".join(letters) for size in range(12) for letters in product("ab", repeat=size)
    ]
    assert_encodings_match(
        BytePairCodec(json.loads(reference.to_str())), reference, words
    )


def test_only_incorrect_proposals_fail_verification():
    a, b, c, bc, ab = range(5)
    trie = TokenTrie({b"a": a, b"b": b, b"c": c, b"bc": bc, b"ab": ab})
    merges = MergeTable([(b, c, bc), (a, b, ab)], 5)
    proposed = trie.propose(
        RaggedArray.of_strings(pa.array(["abab", "abc", "bca", "ababc"]))
    )
    assert [row.tolist() for row in proposed] == [
        [ab, ab],
        [ab, c],
        [bc, a],
        [ab, ab, c],
    ]
    assert merges.failing(proposed).tolist() == [1, 3]


def test_decoding_random_ids_matches_reference(codec, library):
    rows = np.random.default_rng(0).choice(
        [*range(90, 260), 50_256, 60_000], (2_000, 5)
    )
    decoded = codec.decode(RaggedArray.of_lengths(rows.ravel(), np.full(len(rows), 5)))
    assert decoded.to_pylist() == library.decode_batch(
        rows.tolist(), skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(get_tokenizer_path(WORD_TOKENIZER))


def test_handles_edge_case_rows(table, codec, library):
    texts = [None, "", "twice", "twice", "long text " * 30_000]
    rows = [(None, text, "clash", 1) for text in texts]
    docs = table("doc_id long, text string, ids string, other int", rows)
    expected = [
        (None, text, library.encode(text or "").ids, 1, text or "") for text in texts
    ]
    assert_same_rows(decode_documents(encode_documents(docs, codec), codec), expected)
    assert encode_documents(docs.limit(0), codec).collect() == []

    invalid_ids = table("ids array<long>", [(None,), ([64, None, -1, 65],)])
    assert_same_rows(
        decode_documents(invalid_ids, codec).select("decoded"), [("",), ("ab",)]
    )


def test_round_trip_report_matches_reference(spark, data_dir, given_rows, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in texts),
        )

    expected = [
        build_expected_row(row["doc_id"], row["text"])
        for row in given_rows("documents")
    ]
    assert_same_rows(bpe_round_trip(spark, data_dir), expected)
