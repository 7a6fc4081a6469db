r"""A vectorized byte-level pre-tokenizer for batches of texts.

It reproduces the matches of this regex using the class of each character and its neighbours::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from shelfmark.llm.arrays import RaggedArray, concat_ranges
from shelfmark.llm.words import (
    TokenizedTexts,
    byte_classes,
    all_unicode_characters,
    index_words,
)

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SPACE, _APOSTROPHE = b" '"

# Beyond its first four planes, Unicode has no letters, numbers or whitespace.
_NUM_CLASSIFIED_CODE_POINTS = 0x40000


def character_classes() -> np.ndarray:
    """Return the class of every code point, using the tokenizers library's Unicode version."""
    characters = all_unicode_characters()
    table = np.full(len(characters), _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_WHITE, r"\S+"),
    ):
        normalizer = normalizers.Replace(Regex(negated_pattern), "")
        members = normalizer.normalize_str(characters[:_NUM_CLASSIFIED_CODE_POINTS])
        table[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = char_class
    return table


def _find_added_tokens(
    texts: RaggedArray, added_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end byte offsets of added tokens, using leftmost-longest matching."""
    data = texts.values.tobytes()
    present_tokens = sorted(
        (token for token in added_tokens if token in data), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    spans = [
        match.span()
        for start, stop in pairwise(texts.offsets.tolist() if present_tokens else ())
        for match in pattern.finditer(data, start, stop)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def split_pretokens(
    texts: pa.Array, classes: np.ndarray, added_tokens: Collection[bytes]
) -> TokenizedTexts:
    """Split texts into pre-tokens, within which merges apply. Each added token is one pre-token."""
    utf8 = RaggedArray.of_strings(texts)
    data = utf8.values
    class_ids = byte_classes(utf8.values, classes)
    added_spans = _find_added_tokens(utf8, added_tokens)

    # The pattern never matches or looks ahead across a text or added-token boundary.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[utf8.offsets] = is_boundary[added_spans.ravel()] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= class_ids[1:] != class_ids[:-1]

    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    is_whitespace = class_ids == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace[data[last_whitespace] == _SPACE] + 1] = False
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == _APOSTROPHE) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        match_starts = apostrophes
        for i in range(1, len(contraction)):
            match_starts = match_starts[~is_boundary[match_starts + i]]
            match_starts = match_starts[data[match_starts + i] == contraction[i]]
        is_start[match_starts + 1] = False
        is_start[match_starts + len(contraction)] = True

    added_starts, added_ends = added_spans.T
    is_start[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False
    offsets = np.flatnonzero(is_start)
    return index_words(
        RaggedArray(data, offsets), np.searchsorted(offsets, utf8.offsets)
    )
