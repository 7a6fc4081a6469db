"""Encoding batches of texts with the tokenizers library inside a task."""

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfmark.llm.arrays import RaggedArray, lengths_to_offsets
from shelfmark.llm.words import split_on_whitespace, text_batch_slices

_TEXT_BYTES_PER_CALL = 2**16
_WORD_BYTES_PER_CALL = 2**10


class TextEncoder:
    """Encodes whole texts with a JSON-defined tokenizer, without truncation or special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        # Each task has one core, so the library's own threads would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        ids = []
        for batch_slice in text_batch_slices(texts, _TEXT_BYTES_PER_CALL):
            batch = texts[batch_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return RaggedArray.of_lists(pa.chunked_array(ids, pa.list_(pa.int32())))


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, caching up to ``memory_bytes`` of words.

    The token ids match whole-text encoding if the tokenizer drops whitespace and never merges a
    letter with the whitespace or punctuation that follows it.
    """

    def __init__(self, tokenizer_json: str, memory_bytes: int = 2**24) -> None:
        super().__init__(tokenizer_json)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._detached = "".join(
            set(string.punctuation).difference(*map(str, added_tokens))
        )
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.string())
        self._ids = RaggedArray.of_lengths(np.zeros(0, np.int32), [])

    def _encode_new(self, words: pa.Array) -> RaggedArray:
        """Encode each batch of words as a single text to amortize the per-call overhead."""
        ids, counts = [], []
        for batch_slice in text_batch_slices(words, _WORD_BYTES_PER_CALL):
            batch = words[batch_slice].to_numpy(zero_copy_only=False)
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_starts = lengths_to_offsets([len(word) + 1 for word in batch])
            token_starts = [start for start, _ in encoding.offsets]
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(np.diff(np.searchsorted(token_starts, word_starts)).tolist())
        return RaggedArray.of_lengths(
            np.concatenate([self._ids.values[:0], *ids]), [*chain(*counts)]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        words = split_on_whitespace(texts, self._detached)
        vocab_indices = np.asarray(
            pc.index_in(self._words, words.vocabulary).fill_null(-1)
        )
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[cache_hits]] = cache_hits

        new_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = self._ids.followed_by(self._encode_new(new_words))
        if self._words.nbytes + new_words.nbytes <= self._memory_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices).spell(words.codes)
