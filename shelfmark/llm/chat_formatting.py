"""Reconstruct conversations from an event log and render them for fine-tuning.

An event has ``conv_id``, ``turn`` (the position of the message it applies to), ``seq``, ``kind``,
``role`` and ``text``. The kinds are:

``message``     creates the message with its initial text.
``delta``       appends a streamed chunk.
``edit``        replaces the text.
``regenerate``  discards the current response and starts a new one; deltas may follow.
``delete``      removes the message until it is created, edited or regenerated again.

The log is shuffled once, by conversation. Very long conversations are split into parts with a fixed
number of turns. Each part is replayed and rendered independently, so no task holds more than one.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    floor,
    length,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from shelfmark.llm.chat_template import DEFAULT_TEMPLATE, ChatTemplate
from shelfmark.llm.frames import coerce_text

# Events with the same sequence number apply in this order.
EVENT_KINDS = MESSAGE, REGENERATE, EDIT, DELTA, DELETE = (
    "message",
    "regenerate",
    "edit",
    "delta",
    "delete",
)
TURNS_PER_PART = 256

_PART_KEYS = ("conv_id", "part")


def part_number(part_turns: int) -> Column:
    """Return an event's part number within its conversation. Null turns share one part."""
    return floor(col("turn") / part_turns)


def replay_events(events: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Replay a log into its final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Events apply in ``seq`` order, regardless of arrival order. A null ``seq`` sorts first, and ties
    are broken by kind, text and role. Duplicate events and events with a null or unknown kind are
    dropped. Null text is treated as empty. A message takes the latest non-null role of its events,
    or an empty string. A null ``conv_id`` or ``turn`` is grouped like any other value. Other
    columns are ignored, and an empty log returns no messages.
    """
    log = (
        events.filter(col("kind").isin(*EVENT_KINDS))
        .select("conv_id", "turn", "seq", "kind", "role", coerce_text().alias("text"))
        .withColumn("part", part_number(part_turns))
        .repartition(*_PART_KEYS)
        .distinct()
    )
    precedence = array_position(lit(list(EVENT_KINDS)), col("kind"))
    newest_first = Window.partitionBy(*_PART_KEYS, "turn").orderBy(
        desc("seq"), precedence.desc(), desc("text"), desc("role")
    )
    # Any event other than a delta resets the text, superseding all earlier events.
    later_events = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    is_active = count_if(col("kind") != DELTA).over(later_events) == 0
    log = log.withColumns(
        {"age": row_number().over(newest_first), "in_force": is_active}
    )

    chunks = collect_list(when(col("in_force"), struct("age", "text")))
    latest_role = min_by("role", when(col("role").isNotNull(), col("age")))
    return (
        log.groupBy(*_PART_KEYS, "turn")
        .agg(
            coerce_text(latest_role).alias("role"),
            array_join(sort_array(chunks, asc=False)["text"], "").alias("text"),
            bool_or(col("in_force") & (col("kind") == DELETE)).alias("deleted"),
        )
        .filter(~col("deleted"))
        .drop("deleted")
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Render the output of :func:`replay_events` as one row per ``conv_id`` and ``part``.

    ``formatted`` holds the ``n_turns`` turns in order, with a null turn first. ``loss_spans`` is
    the loss mask: the ``start`` and ``end`` offsets, in code points, of each trained turn's text
    within ``formatted``. Concatenate the parts in order to get the full conversation.
    """
    prefix, suffix = template.frame(col("role"))
    turns = messages.select(
        *_PART_KEYS,
        "turn",
        col("role").isin(*trained_roles).alias("trained"),
        prefix.alias("opener"),
        template.escape(col("text")).alias("body"),
        suffix.alias("closer"),
    ).withColumn("rendered", concat("opener", "body", "closer"))
    running_length = F.sum(length("rendered")).over(
        Window.partitionBy(*_PART_KEYS).orderBy("turn")
    )
    turns = turns.withColumn("end", running_length - length("closer"))
    span = struct((col("end") - length("body")).alias("start"), "end")
    sorted_turns = sort_array(collect_list(struct("turn", "rendered")))
    return turns.groupBy(*_PART_KEYS).agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns["rendered"], "").alias("formatted"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay an event log and render its final messages, with a loss mask over assistant text."""
    return render_messages(replay_events(events, part_turns), template)
