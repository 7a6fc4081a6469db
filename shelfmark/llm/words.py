"""Split texts into dictionary-encoded words, so each distinct word is processed once per batch."""

import string
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from shelfmark.llm.arrays import RaggedArray, batch_slices

LETTER, MARK = 1, 2


@dataclass(frozen=True)
class TokenizedTexts:
    """A vocabulary of distinct words, and each text encoded as indices into it."""

    vocabulary: pa.Array
    codes: RaggedArray


def text_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Batch whole texts into slices of up to ``max_bytes`` to bound per-task memory."""
    return batch_slices(np.asarray(pc.binary_length(texts)), max_bytes)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)


def all_unicode_characters() -> str:
    """Return all code points in order, replacing surrogates (invalid in UTF-8) with NUL."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    points[0xD800:0xE000] = 0
    return points.tobytes().decode("utf-32-le")


@cache
def letter_table() -> np.ndarray:
    """Build a lookup table mapping each code point to ``LETTER``, ``MARK`` or 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for match in regex.finditer(r"(\p{L}+)|\p{M}+", all_unicode_characters()):
        table[match.start() : match.end()] = LETTER if match[1] else MARK
    return table


def byte_classes(utf8: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to its character's class in ``table``."""
    classes = np.frombuffer(
        utf8.tobytes().translate(table[:256].tobytes()), np.uint8
    ).copy()
    non_ascii_indices = np.flatnonzero(utf8 >= 0x80)
    non_ascii = utf8[non_ascii_indices]
    classes[non_ascii_indices] = table[code_points(non_ascii)][
        np.cumsum(non_ascii >= 0xC0) - 1
    ]
    return classes


def index_words(words: RaggedArray, text_offsets: np.ndarray) -> TokenizedTexts:
    """Dictionary-encode ``words`` and group the codes into texts using ``text_offsets``."""
    encoded = words.to_binary().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    return TokenizedTexts(
        vocabulary, RaggedArray(np.asarray(encoded.indices), text_offsets)
    )


def _extract_words(
    texts: RaggedArray, word_mask: np.ndarray, *split_offsets: np.ndarray
) -> TokenizedTexts:
    follows_word = np.concatenate([[False], word_mask])
    follows_word[np.concatenate([texts.offsets, *split_offsets])] = False
    is_start = word_mask & ~follows_word[:-1]
    word_bytes = texts.values[word_mask]
    words = RaggedArray(
        word_bytes, np.append(np.flatnonzero(is_start[word_mask]), len(word_bytes))
    )
    return index_words(words, np.searchsorted(np.flatnonzero(is_start), texts.offsets))


def _byte_mask(utf8: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(utf8.tobytes().translate(table), bool)


def split_on_whitespace(texts: pa.Array, split_before: str = "") -> TokenizedTexts:
    """Split texts into words on ASCII whitespace.

    Each ASCII character in ``split_before`` also starts a new word if it follows an ASCII letter.
    """
    utf8 = RaggedArray.of_strings(texts)
    data, split_offsets = utf8.values, []
    if split_before:
        prev_indices = np.flatnonzero(_byte_mask(data[1:], split_before))
        split_offsets.append(
            prev_indices[_byte_mask(data[prev_indices], string.ascii_letters)] + 1
        )
    return _extract_words(
        utf8, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), *split_offsets
    )


def extract_letter_words(texts: pa.Array, char_classes: np.ndarray) -> TokenizedTexts:
    """Extract lowercased runs of letters and combining marks that contain at least one letter.

    ``char_classes`` is the lookup table from :func:`letter_table`.
    """
    utf8 = RaggedArray.of_strings(pc.utf8_lower(texts))
    classes = byte_classes(utf8.values, char_classes)
    words = _extract_words(utf8, classes != 0)
    if not (classes == MARK).any():
        return words
    vocab_utf8 = RaggedArray.of_strings(words.vocabulary)
    has_letter = (
        vocab_utf8.keep(byte_classes(vocab_utf8.values, char_classes) == LETTER).lengths
        > 0
    )
    return TokenizedTexts(
        words.vocabulary, words.codes.keep(has_letter[words.codes.values])
    )
