"""Tests for bit packing, the shard file format and packed corpus round trips."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfmark.llm.library_encoding import TextEncoder, WordEncoder
from shelfmark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, packed_token_ids
from shelfmark.llm.tables import get_tokenizer_path
from shelfmark.llm.token_packing import PackedCorpus, pack_corpus
from shelfmark.llm.token_shards import (
    BLOCK_IDS,
    ShardReader,
    ShardWriter,
    bits_needed,
    pack_ids,
    unpack_ids,
)
from tests.comparing import assert_same_rows

# Synthetic edge cases designed to break word-by-word tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's ΟΔΟΣ İstanbul\u00a0e\u0301 \u0301x 12345 漢字\u3000🙂\x0b'll",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "long word " * 20_000,
]


def spark_hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode(), seed=42), signed=True)


def expected_documents(
    rows: list[tuple], tokenizer_path: str, end_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], spark_hash(row[1] or ""))
    )
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in sorted_rows
    ]
    return list(
        zip([row[0] for row in sorted_rows], accumulate(map(len, ids), initial=0), ids)
    )


def serialize_shard(ids: np.ndarray, bits: int) -> bytes:
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, bits)
    for chunk in np.array_split(ids, 5):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_bits_needed_returns_minimum_bit_width():
    assert [bits_needed(n) for n in (0, 1, 2, 255, 256, 31_999, 49_407)] == [
        1,
        1,
        2,
        8,
        9,
        15,
        16,
    ]


@pytest.mark.parametrize("bits", range(1, 32))
def test_packing_matches_big_integer_reference(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1)
    packed_int = sum(
        int(token) << (position * bits) for position, token in enumerate(ids)
    )
    assert pack_ids(ids, bits) == packed_int.to_bytes(3 * bits, "little")
    assert unpack_ids(pack_ids(ids, bits), bits).tolist() == [*ids, 0, 0, 0]


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="do not fit"):
        pack_ids(np.array([8]), 3)


def test_shard_supports_arbitrary_range_reads():
    ids = np.random.default_rng(0).integers(0, 2**11, 3 * BLOCK_IDS + 5)
    shard = ShardReader(pa.BufferReader(serialize_shard(ids, 11)))
    offsets = [0, 1, BLOCK_IDS - 1, BLOCK_IDS, BLOCK_IDS + 1, 3 * BLOCK_IDS, len(ids)]
    for start in offsets:
        for stop in (offset for offset in offsets if offset >= start):
            assert shard.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        shard.read(0, len(ids) + 1)


def test_detects_corruption_and_reads_intact_blocks():
    ids = np.arange(2 * BLOCK_IDS)
    # Simulate corruption: flip one bit in the first block, then truncate the shard.
    corrupted = bytearray(serialize_shard(ids, 13))
    corrupted[100] ^= 1
    shard = ShardReader(pa.BufferReader(bytes(corrupted)))
    assert shard.read(BLOCK_IDS, BLOCK_IDS + 2).tolist() == [BLOCK_IDS, BLOCK_IDS + 1]
    with pytest.raises(ValueError, match="Block 0"):
        shard.read(0, 1)
    with pytest.raises(ValueError, match="finished"):
        ShardReader(pa.BufferReader(bytes(corrupted[:5_000])))


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_edge_case_rows_round_trip_in_order(
    table, many_partitions, tmp_path, name, word_by_word
):
    rows = [(40 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (None, "no id"),
        (7, "b"),
        (7, "a"),
        (7, "a"),
        (-3, "negative"),
        (2**40, "large"),
    ]
    docs_df = table("doc_id long, text string", rows).withColumn("shard", lit("clash"))
    path = get_tokenizer_path(name)
    corpus = pack_corpus(
        docs_df, f"{tmp_path}/a b", path, end_id=2, word_by_word=word_by_word
    )
    assert_same_rows(corpus.documents(), expected_documents(rows, path, 2))
    assert len(list(tmp_path.glob("a b/tokens/*.bin"))) > 1


@pytest.mark.parametrize("memory_bytes", [0, 2**20])
def test_word_encoder_matches_text_encoder(memory_bytes):
    tokenizer_json = Path(get_tokenizer_path(WORD_TOKENIZER)).read_text()
    rng = random.Random(0)
    fragments = [
        *"'stJΣé1.,<|\n \u00a0\u0301\u030c\x00\x1c🙂",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    text_encoder = TextEncoder(tokenizer_json)
    word_encoder = WordEncoder(tokenizer_json, memory_bytes)
    for batch_size in (0, 1, 2_000, 2_000):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12)))
            for _ in range(batch_size)
        ]
        texts = pa.array(texts, pa.string())
        assert (
            word_encoder.encode(texts).to_lists()
            == text_encoder.encode(texts).to_lists()
        )


def test_small_vocabulary_packs_compactly_and_supports_random_access(
    spark, documents, many_partitions, tmp_path
):
    tokenizer = Tokenizer(
        models.WordLevel({letter: n for n, letter in enumerate("abcde")}, "a")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(path := f"{tmp_path}/letters.json")
    texts = ["a b c d e " * (100 + i) for i in range(40)]
    pack_corpus(documents(texts), corpus_dir := f"{tmp_path}/corpus", path, end_id=5)
    expected = expected_documents(list(enumerate(texts)), path, 5)
    expected_ids = [token for _, _, ids in expected for token in ids]

    files = sorted(tmp_path.glob("corpus/tokens/*.bin"))
    shards = [ShardReader(pa.memory_map(str(file))) for file in files]
    assert {shard.bits for shard in shards} == {3}
    assert [
        token for shard in shards for token in shard.read(0, shard.n_ids)
    ] == expected_ids
    assert sum(file.stat().st_size for file in files) < 0.42 * len(expected_ids)

    # Simulate a partial shard left behind by a failed task.
    (tmp_path / "corpus/tokens/shard-0000000-999.bin").write_bytes(b"unfinished")
    corpus = PackedCorpus.open(spark, corpus_dir)
    assert_same_rows(corpus.documents(col("doc_id") % 3 == 1), expected[1::3])
    window = corpus.window(5_003, 9_001).orderBy("start").collect()
    assert [token for row in window for token in row.ids] == expected_ids[5_003:9_001]


def test_empty_input_creates_empty_corpus_that_is_not_overwritten(
    spark, documents, tmp_path
):
    args = (documents([]), str(tmp_path), get_tokenizer_path(WORD_TOKENIZER))
    with pytest.raises(FileNotFoundError):
        PackedCorpus.open(spark, str(tmp_path))
    assert pack_corpus(*args, end_id=2).documents().count() == 0
    with pytest.raises(FileExistsError):
        pack_corpus(*args, end_id=2)


def test_report_matches_reference_tokenizer(spark, data_dir, given_rows):
    rows = [(row["doc_id"], row["text"]) for row in given_rows("documents")]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_documents(
            rows, get_tokenizer_path(WORD_TOKENIZER), 2
        )
    ]
    assert_same_rows(packed_token_ids(spark, data_dir), expected)
