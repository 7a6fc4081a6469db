"""Write and read a corpus of bit-packed token ids.

A packed corpus is a folder with three subfolders:

``tokens/``
    One shard file per ``doc_id`` range (see :mod:`shelfmark.llm.token_shards`).
``index/``
    Parquet: each document's ``shard``, ``position`` within the shard, and ``n_tokens``.
``shards/``
    Parquet, written last: each shard's global token offset (``shard_start``) and token count.

Each task attempt writes a uniquely named shard, and the index references only the attempt that
Spark commits. Orphaned files from lost executors are therefore never read.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, xxhash64
from tokenizers import Tokenizer

from shelfmark.llm.arrays import (
    RaggedArray,
    is_run_start,
    lengths_to_offsets,
    batch_slices,
)
from shelfmark.llm.frames import coerce_text
from shelfmark.llm.library_encoding import TextEncoder, WordEncoder
from shelfmark.llm.token_shards import ShardReader, ShardWriter, bits_needed
from shelfmark.llm.words import text_batch_slices
from shelfmark.operators.bounds import broadcast_if_small
from shelfmark.sources.storage import find_paths, is_write_complete, qualified_uri

_INDEX_SCHEMA = "doc_id long, shard string, position long, n_tokens long"
_SHARD_SCHEMA = "shard string, shard_start long, shard_tokens long"

_BYTES_AT_ONCE = 2**22
_IDS_PER_READ = 2**20


def _resolve_shard_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", f"{uri}/tokens"))


def _read_ranges(
    batches: Iterator[pa.RecordBatch], uri: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Read the token ids for each index row, coalescing reads of contiguous shard ranges."""
    file_system, folder = _resolve_shard_folder(uri)
    for batch in batches:
        positions = np.asarray(batch["position"])
        lengths = np.asarray(batch["n_tokens"])
        shard_codes = np.asarray(batch["shard"].dictionary_encode().indices)
        gaps = positions - lengths_to_offsets(lengths)[:-1]
        for run_start, run_end in pairwise(
            [*np.flatnonzero(is_run_start(shard_codes, gaps)), len(batch)]
        ):
            with file_system.open_input_file(
                f"{folder}/{batch['shard'][run_start]}"
            ) as file:
                reader = ShardReader(file)
                for chunk in batch_slices(lengths[run_start:run_end], _IDS_PER_READ):
                    rows = slice(run_start + chunk.start, run_start + chunk.stop)
                    start = int(positions[rows.start])
                    ids = reader.read(start, start + int(lengths[rows].sum()))
                    ids = RaggedArray.of_lengths(
                        ids.astype("<i4", copy=False), lengths[rows]
                    )
                    ids_column = (
                        ids.to_binary().cast(pa.binary())
                        if as_bytes
                        else ids.to_lists()
                    )
                    yield batch[rows].select(["doc_id", "start"]).append_column(
                        "ids", ids_column
                    )


@dataclass(frozen=True)
class PackedCorpus:
    """A fully written corpus of packed token ids."""

    uri: str
    index: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open a corpus written by :func:`pack_corpus`, raising if the write is incomplete."""
        if not is_write_complete(spark, f"{folder}/shards"):
            raise FileNotFoundError(f"No finished packed corpus at {folder}")
        shards = broadcast_if_small(
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
        )
        index = (
            spark.read.schema(_INDEX_SCHEMA)
            .parquet(f"{folder}/index")
            .join(shards, "shard")
        )
        start = col("shard_start") + col("position")
        return cls(qualified_uri(spark, folder), index.withColumn("start", start))

    def documents(
        self, where: Column | None = None, *, as_bytes: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` per document, optionally filtered by ``where``.

        ``start`` is the document's global token offset. The predicate is applied to the index, on
        ``doc_id``, ``start`` or ``n_tokens``, so only blocks with matching documents are read.
        With ``as_bytes``, ``ids`` is a buffer of little-endian 32-bit integers instead of an array.
        """
        return self._read(
            self.index if where is None else self.index.filter(where), as_bytes
        )

    def window(self, start: int, stop: int) -> DataFrame:
        """Return the token ids in the global range ``[start, stop)``, one row per document."""
        begin = greatest("start", lit(start))
        end = least(col("start") + col("n_tokens"), lit(stop))
        clipped = {
            "position": begin - col("shard_start"),
            "n_tokens": end - begin,
            "start": begin,
        }
        return self._read(self.index.filter(begin < end).withColumns(clipped))

    def _read(self, index_rows: DataFrame, as_bytes: bool = False) -> DataFrame:
        schema = (
            f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
        )
        return (
            index_rows.select("doc_id", "start", "shard", "position", "n_tokens")
            .sortWithinPartitions("start")
            .mapInArrow(partial(_read_ranges, uri=self.uri, as_bytes=as_bytes), schema)
        )


def pack_corpus(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    n_shards: int | None = None,
    word_by_word: bool = False,
) -> PackedCorpus:
    """Tokenise each ``text``, append ``end_id``, and write all ids in ascending ``doc_id`` order.

    Ids use the minimum bit width for the vocabulary. ``folder`` must be new and accessible to both
    Spark and PyArrow from every executor: a shared mount, HDFS or an object store.

    Writes at most ``n_shards`` shards, defaulting to the number of shuffle partitions.
    ``word_by_word`` is much faster for tokenizers that support it; see :class:`WordEncoder`.

    A null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort first, ties are
    ordered by text hash, and duplicate rows are preserved. Texts are never truncated or split.
    Empty input produces a corpus with no shards. Other columns are ignored.
    """
    spark = documents.sparkSession
    if find_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty.")
    uri = qualified_uri(spark, folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    bits = bits_needed(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    encoder_cls = WordEncoder if word_by_word else TextEncoder

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        encoder = encoder_cls(tokenizer_json)
        task = TaskContext.get()
        shard_name = f"shard-{task.partitionId():07d}-{task.taskAttemptId()}.bin"
        file_system, path = _resolve_shard_folder(uri)
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{shard_name}", buffer_size=2**20
        ) as stream:
            writer = ShardWriter(stream, bits)
            for batch in chain([first_batch], batches):
                for chunk in text_batch_slices(batch["text"], _BYTES_AT_ONCE):
                    ids = encoder.encode(batch["text"][chunk])
                    terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
                    ids = RaggedArray.of_lengths(terminated_ids, ids.lengths + 1)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            "shard": pa.repeat(shard_name, len(ids)),
                            "position": writer.append(ids.values) + ids.offsets[:-1],
                            "n_tokens": ids.lengths,
                        }
                    )
            writer.finish()

    texts = documents.select(col("doc_id").cast("long"), coerce_text().alias("text"))
    n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_texts.mapInArrow(write_shard, _INDEX_SCHEMA).write.parquet(f"{folder}/index")

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    shard_sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    # The unpartitioned window has only one row per shard. Shard names sort in doc_id range order.
    start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col("shard_tokens")
    shards = shard_sizes.select("shard", start.alias("shard_start"), "shard_tokens")
    shards.write.parquet(f"{folder}/shards")
    return PackedCorpus.open(spark, folder)
