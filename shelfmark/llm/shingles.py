"""Find the word shingles that each document shares with others, in one pass and one shuffle.

Two optimisations shrink a document's shingle set without changing any overlap. A shingle unique
to one document only counts towards its set size. Shingles that occur in exactly the same documents,
such as those of a copied passage, collapse into one *token* weighted by their count.

Each task first builds an inverted index per batch, mapping each shingle to its *posting list* of
documents (usually just one), whose ID is stored as ``holder``. A shingle is emitted once per batch,
so even one that occurs in every document does not become a hot key. After the shuffle, a shingle's
posting list IDs are hashed to form its token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.llm.arrays import (
    RaggedArray,
    is_run_start,
    concat_ranges,
    splitmix64,
    window_hashes,
)
from shelfmark.llm.frames import configure_arrow_batch_size, coerce_text
from shelfmark.llm.words import hash_words, split_on_whitespace, text_batch_slices
from shelfmark.sources.storage import store

_BYTES_AT_ONCE = 2**22
_TEXT_BYTES_PER_BUCKET = 2**24
_MIN_BUCKETS = 256
_HOLDER_BITS_PER_TASK = 36
_RELEASE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_DOCUMENT = pa.struct(
    dict.fromkeys(["row", "doc_id", "text_hash", "n_shingles"], pa.int64())
)

# A shuffle record holds either shingles with their posting list IDs, or one document with the IDs
# of the posting lists containing it. IDs are relative to ``base``: even for single-document lists
# and odd for multi-document lists.
_MESSAGES = pa.schema(
    {
        "bucket": pa.int32(),
        "base": pa.int64(),
        "holders": pa.list_(pa.int32()),
        "shingles": pa.list_(pa.int64()),
        "document": _DOCUMENT,
    }
)
_ENTRIES = pa.schema(
    {
        "holder": pa.int64(),
        "token": pa.int64(),
        "weight": pa.int64(),
        "document": _DOCUMENT,
    }
)


def shingle_hashes(texts: pa.Array, width: int) -> RaggedArray:
    """Return a 64-bit hash per ``width``-word shingle. A shorter, non-blank text is one shingle."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    lengths = words.codes.lengths
    hashes = RaggedArray(
        hash_words(words.vocabulary)[words.codes.values], words.codes.offsets
    )
    hashes = hashes.padded(np.maximum(lengths, width), 0)
    counts = np.where(lengths > 0, hashes.lengths - width + 1, 0)
    shingles = window_hashes(hashes.values, width)[
        concat_ranges(hashes.offsets[:-1], counts)
    ]
    return RaggedArray.of_lengths(shingles, counts)


def _build_inverted_index(shingles: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
    """Return a batch's distinct shingles and the posting list of documents for each."""
    order = np.argsort(shingles.values, kind="stable")
    hashes = shingles.values[order]
    documents = shingles.owners[order]
    is_distinct = is_run_start(hashes, documents)
    hashes = hashes[is_distinct]
    documents = documents[is_distinct]
    starts = np.flatnonzero(is_run_start(hashes))
    return hashes[starts], RaggedArray(documents, np.append(starts, len(hashes)))


def _assign_posting_list_ids(
    posting_lists: RaggedArray, n_documents: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return each shingle's posting list ID, and the IDs of the lists containing each document."""
    list_ids = 2 * posting_lists.values[posting_lists.offsets[:-1]]
    shared_indices = np.flatnonzero(posting_lists.lengths > 1)
    shared_lists = posting_lists.take(shared_indices)
    signatures = np.add.reduceat(
        splitmix64(shared_lists.values), shared_lists.offsets[:-1]
    )
    _, unique_indices, inverse_indices = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    list_ids[shared_indices] = 2 * inverse_indices + 1

    shared_lists = shared_lists.take(unique_indices)
    doc_indices = np.concatenate([np.arange(n_documents), shared_lists.values])
    doc_list_ids = np.concatenate(
        [2 * np.arange(n_documents), 2 * shared_lists.owners + 1]
    )
    ids_by_document = doc_list_ids[np.argsort(doc_indices)].astype(np.int32)
    return list_ids.astype(np.int32), RaggedArray.of_lengths(
        ids_by_document, np.bincount(doc_indices)
    )


def _build_arrow_table(schema: pa.Schema, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Build a table from the given columns, filling the remaining schema fields with nulls."""
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )


def _emit_shuffle_records(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << _HOLDER_BITS_PER_TASK
    for input_batch in batches:
        for batch_slice in text_batch_slices(input_batch["text"], _BYTES_AT_ONCE):
            batch = input_batch[batch_slice]
            shingles, posting_lists = _build_inverted_index(
                shingle_hashes(batch["text"], width)
            )
            list_ids, memberships = _assign_posting_list_ids(posting_lists, len(batch))

            # Sort by posting list ID within each bucket so that the IDs compress well.
            buckets = (shingles % n_buckets).astype(np.int64)
            order = np.argsort(buckets << 32 | list_ids)
            starts = np.flatnonzero(is_run_start(buckets[order]))
            offsets = np.append(starts, len(order))
            yield from _build_arrow_table(
                _MESSAGES,
                bucket=buckets[order[starts]],
                base=np.full(len(starts), base_id),
                holders=RaggedArray(list_ids[order], offsets).to_lists(),
                shingles=RaggedArray(
                    shingles[order].view(np.int64), offsets
                ).to_lists(),
            ).to_batches()

            row_ids = base_id + 2 * np.arange(len(batch))
            shingle_counts = np.bincount(posting_lists.values, minlength=len(batch))
            doc_fields = [
                pa.array(row_ids),
                batch["doc_id"],
                batch["text_hash"],
                pa.array(shingle_counts),
            ]
            yield from _build_arrow_table(
                _MESSAGES,
                bucket=(splitmix64(row_ids) % n_buckets).astype(np.int64),
                base=np.full(len(batch), base_id),
                holders=memberships.to_lists(),
                document=pa.StructArray.from_arrays(doc_fields, type=_DOCUMENT),
            ).to_batches()
            base_id += 2 * (int(memberships.values.max()) // 2 + 1)


def _decode_posting_list_ids(records: pa.Table) -> RaggedArray:
    local_ids = RaggedArray.of_lists(records["holders"])
    base_ids = np.repeat(np.asarray(records["base"]), local_ids.lengths)
    return RaggedArray(base_ids + local_ids.values, local_ids.offsets)


def _match_shingles(bucket: pa.Table) -> pa.Table:
    """Compute each posting list's tokens and weights within one bucket. Documents pass through."""
    postings = bucket.filter(bucket["document"].is_null())
    shingles = RaggedArray.of_lists(postings["shingles"]).values
    order = np.argsort(shingles)
    list_ids = _decode_posting_list_ids(postings).values[order]
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1)) | (list_ids & 1 == 1)
    list_ids = list_ids[is_shared]
    starts = np.flatnonzero(is_first[is_shared])
    tokens = np.add.reduceat(splitmix64(list_ids), starts).view(np.int64)
    weights = pa.table(
        {"holder": list_ids, "token": tokens[np.cumsum(is_first[is_shared]) - 1]}
    )
    weights = weights.group_by(["holder", "token"], use_threads=False).aggregate(
        [([], "count_all")]
    )

    documents = bucket.filter(bucket["document"].is_valid())
    memberships = _decode_posting_list_ids(documents)
    member_docs = documents["document"].take(memberships.owners)
    return pa.concat_tables(
        [
            _build_arrow_table(
                _ENTRIES,
                holder=weights["holder"],
                token=weights["token"],
                weight=weights["count_all"],
            ),
            _build_arrow_table(
                _ENTRIES, holder=memberships.values, document=member_docs
            ),
        ]
    )


@dataclass(frozen=True)
class SharedShingles:
    """The result of :func:`find_shared_shingles`.

    ``documents`` has one row per input row: a unique ``row``, ``doc_id``, ``text_hash`` and
    ``n_shingles``. ``tokens`` has those columns with each ``token`` of the row and its ``weight``.
    """

    documents: DataFrame
    tokens: DataFrame


def _plan_shuffle(documents: DataFrame) -> tuple[int, int]:
    """Size the shuffle so that every task gets the same number of buckets, each of bounded size."""
    [[text_bytes]] = documents.agg(F.sum(octet_length("text"))).collect()
    spark = documents.sparkSession
    required_buckets = math.ceil((text_bytes or 0) / _TEXT_BYTES_PER_BUCKET)
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(
        max(required_buckets, spark.sparkContext.defaultParallelism), max_tasks
    )
    return n_tasks, n_tasks * math.ceil(max(required_buckets, _MIN_BUCKETS) / n_tasks)


def _store_and_release_shuffle(entries: DataFrame) -> DataFrame:
    """Materialise the entries and have Spark clean up their large shuffle files immediately."""
    conf = entries.sparkSession.conf
    previous_value = conf.get(_RELEASE_SETTING)
    conf.set(_RELEASE_SETTING, True)
    try:
        return store(entries, "shared-shingles")
    finally:
        conf.set(_RELEASE_SETTING, previous_value)


def find_shared_shingles(documents: DataFrame, width: int) -> SharedShingles:
    """Reduce each ``text`` to its number of distinct shingles and its weighted shared tokens."""
    configure_arrow_batch_size(documents)
    n_tasks, n_buckets = _plan_shuffle(documents)
    texts = documents.select(
        col("doc_id").cast("long"),
        xxhash64(coerce_text()).alias("text_hash"),
        coerce_text().alias("text"),
    )
    entries = _store_and_release_shuffle(
        # Sort so that a retried task forms the same batches and assigns the same posting list IDs.
        texts.sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(
            partial(_emit_shuffle_records, width=width, n_buckets=n_buckets),
            from_arrow_schema(_MESSAGES),
        )
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_match_shingles, from_arrow_schema(_ENTRIES))
        .groupBy("holder", "token", "document")
        .agg(F.sum("weight").alias("weight"))
    )
    memberships = entries.where(col("token").isNull()).select("holder", "document.*")
    tokens = entries.where(col("token").isNotNull()).drop("document")
    return SharedShingles(
        documents=memberships.where(col("holder") == col("row")).drop("holder"),
        tokens=memberships.join(tokens, "holder").drop("holder"),
    )
