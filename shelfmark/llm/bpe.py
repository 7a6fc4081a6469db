"""Speculative byte-level BPE encoder and the corresponding decoder.

Greedy longest matching proposes tokens for each distinct word in a batch. A token sequence is the
BPE encoding of its bytes if and only if each adjacent pair is, so all pairs are verified at once,
and only words that fail fall back to the slower exact merge. Neither direction needs a shuffle.
"""

import json
from collections.abc import Iterator
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfmark.llm.arrays import RaggedArray, batch_slices
from shelfmark.llm.bpe_merges import MergeTable, TokenTrie
from shelfmark.llm.frames import (
    configure_arrow_batch_size,
    with_temp_column,
    coerce_text,
)
from shelfmark.llm.pretokens import character_classes, split_pretokens
from shelfmark.llm.words import text_batch_slices

_BYTES_AT_ONCE = 2**21
_IDS_PER_BATCH = 2**20

# Vocabulary files map these bytes to their Latin-1 characters, and all others to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation or word affixes is supported."
        )


class BytePairCodec:
    """Byte-level BPE encoder and decoder, built from a tokenizers library JSON config."""

    def __init__(self, config: dict) -> None:
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        bytes_to_id = {
            _token_to_bytes(token): token_id for token, token_id in vocab.items()
        }
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token_id: token for token, token_id in bytes_to_id.items()}
        id_to_bytes |= {token_id: token for token, token_id in self._added.items()}
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self._spellings = RaggedArray.of_strings(pa.array(token_bytes))
        self._byte_tokens = np.array(
            [bytes_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self._classes = character_classes()

        raw_merges = config["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(merges, len(token_bytes))

        # A token is unreachable if its own bytes do not merge into it, and must not be proposed.
        reachable = self._merge(self._spellings).lengths == 1
        reachable_tokens = {
            token: idx for token, idx in bytes_to_id.items() if reachable[idx]
        }
        self._trie = TokenTrie(reachable_tokens | self._added)

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer file, ignoring its truncation and padding settings."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def _merge(self, words: RaggedArray) -> RaggedArray:
        return self._merges.merge(
            RaggedArray(self._byte_tokens[words.values], words.offsets)
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids."""
        words = split_pretokens(texts, self._classes, self._added)
        word_bytes = RaggedArray.of_strings(words.vocabulary)
        proposed = self._trie.propose(word_bytes)
        failed_indices = self._merges.failing(proposed)
        merged = self._merge(word_bytes.take(failed_indices))

        encodings = RaggedArray.of_lengths(
            np.concatenate([proposed.values, merged.values]),
            np.concatenate([proposed.lengths, merged.lengths]),
        )
        encoding_indices = np.arange(len(proposed))
        encoding_indices[failed_indices] = len(proposed) + np.arange(
            len(failed_indices)
        )
        return encodings.take(encoding_indices).spell(words.codes)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._spellings))
        ids = ids if in_vocab.all() else ids.keep(in_vocab)
        byte_rows = self._spellings.spell(
            RaggedArray(ids.values.astype(np.int32), ids.offsets)
        )
        return pa.array(
            [row.tobytes().decode(errors="replace") for row in byte_rows], pa.string()
        )


def encode_documents(
    documents: DataFrame, codec: BytePairCodec, output_col: str = "ids"
) -> DataFrame:
    """Add the token ids of each untruncated ``text``, matching the tokenizers library's output.

    No special tokens are added, but any that appear in the text are encoded with their own ids.
    Null or empty text has no ids. Rows are encoded independently, so duplicates are preserved.
    Other columns pass through; an existing ``output_col`` is overwritten.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_batch_slices(texts, _BYTES_AT_ONCE):
                yield codec.encode(texts[chunk]).to_lists()

    configure_arrow_batch_size(documents)
    return documents.withColumn(output_col, encode(coerce_text()))


def decode_documents(
    documents: DataFrame, codec: BytePairCodec, output_col: str = "decoded"
) -> DataFrame:
    """Add the text decoded from each row's ``ids``, including special tokens.

    A null list decodes to an empty string, and null or unknown ids are skipped. Duplicate rows are
    preserved. Other columns pass through; an existing ``output_col`` is overwritten.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in batch_slices(
                np.asarray(ids.value_lengths().fill_null(0)), _IDS_PER_BATCH
            ):
                yield codec.decode(RaggedArray.of_lists(ids[chunk]))

    configure_arrow_batch_size(documents)
    return documents.withColumn(output_col, decode("ids"))


def encode_and_decode(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``ids`` and ``decoded`` as the two functions above would, in one Python worker."""

    @arrow_udf("ids array<int>, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_batch_slices(texts, _BYTES_AT_ONCE):
                ids = codec.encode(texts[chunk])
                columns = [ids.to_lists(), codec.decode(ids)]
                yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    def unpack(df: DataFrame, result: Column) -> DataFrame:
        return df.withColumns({"ids": result["ids"], "decoded": result["decoded"]})

    configure_arrow_batch_size(documents)
    return with_temp_column(documents, round_trip(coerce_text()), unpack)
