"""Audit rendered conversations by parsing them to verify what a trainer would see."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.llm.chat_formatting import TURNS_PER_PART, format_chats, part_number
from shelfmark.llm.chat_template import DEFAULT_TEMPLATE, ChatTemplate, unescape
from shelfmark.llm.frames import configure_arrow_batch_size, split_by_keys
from shelfmark.sources.storage import store

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 4_096


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _digest_partitions(rendered: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute a digest per conversation. Its parts must be consecutive within one partition."""
    schema = StructType(
        [rendered.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            {"conv_id": conv_id} | _digest_conversation(conv_parts, template)
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    configure_arrow_batch_size(rendered)
    return rendered.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digest_batches, schema
    )


def audit_chats(
    rendered: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse each conversation's ``formatted`` text and ``loss_spans`` and compute their digests.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for all ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask. Hashing
    is sequential, so all parts of a conversation stream through one task, a batch at a time.
    """
    sorted_parts = rendered.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _digest_partitions(sorted_parts, template)


def audit_event_log(
    events: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format an event log and audit it like :func:`audit_chats`, but with less shuffling.

    Single-part conversations are audited in the task that rendered them. Only multi-part
    conversations, found by an initial pass over ids and turns, are shuffled again. Malformed and
    duplicate events are handled as in :func:`shelfmark.llm.chat_formatting.replay_events`. An empty
    log returns no rows.
    """
    # Wrap in structs so that null ids and null parts are joined and counted like other values.
    key = struct("conv_id")
    part = struct(part_number(part_turns))
    part_counts = events.groupBy(key.alias("key")).agg(
        count_distinct(part).alias("n_parts")
    )
    multi_keys = store(
        part_counts.where(col("n_parts") > 1).select("key"), "long-conversations"
    )
    multi_part, single_part = (
        format_chats(df, template, part_turns)
        for df in split_by_keys(events, key, multi_keys)
    )
    return _digest_partitions(single_part, template).union(
        audit_chats(multi_part, template)
    )
