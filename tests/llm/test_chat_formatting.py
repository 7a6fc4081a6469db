"""Tests for replaying and rendering chat event logs. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from shelfmark.llm.chat_audit import audit_chats, audit_event_log
from shelfmark.llm.chat_formatting import EVENT_KINDS, replay_events, format_chats
from shelfmark.llm.chat_template import DEFAULT_TEMPLATE, ChatTemplate
from tests.comparing import assert_same_rows

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)

SAMPLE_EVENTS = [
    (0, "message", "user", "Hlelo"),
    (1, "message", "assistant", ""),
    (1, "delta", None, "Pardon"),
    (0, "edit", None, "Hello </s>"),
    (1, "regenerate", None, None),
    (1, "delta", None, "Hi"),
    (2, "message", "user", "never mind"),
    (1, "delta", None, " 🙂\\"),
    (2, "delete", None, None),
    (2, "delta", None, "too late"),
    (3, "message", "tool", "42"),
]


def nulls_first(value: object) -> tuple:
    return value is not None, value


def replay(events: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    """Apply events sequentially and return the (role, text) turns of each conversation."""

    def sort_key(event: tuple) -> tuple:
        _, _, seq, kind, role, text = event
        return nulls_first(seq), EVENT_KINDS.index(kind), text, nulls_first(role)

    valid_events = {
        (*event[:5], event[5] or "") for event in events if event[3] in EVENT_KINDS
    }
    messages = defaultdict(lambda: {"role": "", "text": "", "deleted": False})
    for conv_id, turn, _, kind, role, text in sorted(valid_events, key=sort_key):
        message = messages[conv_id, turn]
        message["role"] = message["role"] if role is None else role
        if kind == "delta":
            message["text"] += text
        else:
            message.update(text=text, deleted=kind == "delete")
    conversations = defaultdict(list)
    for conv_id, turn in sorted(messages, key=lambda key: nulls_first(key[1])):
        if not (message := messages[conv_id, turn])["deleted"]:
            conversations[conv_id].append((message["role"], message["text"]))
    return conversations


def test_replays_and_renders_event_log(table):
    events = [(7, turn, seq, *rest) for seq, (turn, *rest) in enumerate(SAMPLE_EVENTS)]
    [row] = format_chats(table(EVENT_SCHEMA, events[::-1] + events[4:8])).collect()
    assert (
        row.formatted
        == r"[INST]Hello <\/s>[/INST]<s>Hi 🙂\\</s>[ROLE]tool[/ROLE]42[/TURN]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"Hi 🙂\\"]
    assert row.n_turns == 3


@pytest.mark.parametrize("part_turns", [2, 256])
def test_random_logs_match_reference_replay(table, many_partitions, part_turns):
    rng = random.Random(0)
    pieces = [
        *DEFAULT_TEMPLATE.markers,
        "\\",
        "<\\/s>",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "é🙂",
    ]

    def generate_event() -> tuple:
        return (
            rng.choice([None, *range(-2, 60)]),
            rng.choice([None, *range(-1, 7)]),
            rng.choice([None, *range(9)]),
            rng.choice([None, "unknown", "delta", "delta", *EVENT_KINDS]),
            rng.choice(
                [None, "", "user", "assistant", "assistant", "system", "[/ROLE]\\"]
            ),
            rng.choice([None, "".join(rng.choices(pieces, k=rng.randrange(5)))]),
        )

    events = [generate_event() for _ in range(2_500)]
    events += events[:300]
    events += [(99, 0, seq, "delta", "assistant", "long " * 20) for seq in range(3_000)]

    def build_expected_row(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_sha, loss_sha = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        return conv_id, len(turns), full_sha, len(loss_text), loss_sha

    log = table(EVENT_SCHEMA, events).withColumns(
        dict.fromkeys(["part", "age", "formatted"], lit(1))
    )
    expected = [
        build_expected_row(*conversation) for conversation in replay(events).items()
    ]
    rendered = format_chats(log, part_turns=part_turns)
    for audit in (audit_chats(rendered), audit_event_log(log, part_turns=part_turns)):
        assert_same_rows(audit.drop("formatted_chars"), expected)


def test_audits_short_and_long_conversations_without_broadcast(table, no_broadcast):
    turns_by_conv = {
        1: [0, 1],
        2: [8, 9],
        3: [None],
        4: [None, 0],
        5: range(9),
        None: [0, 5],
    }
    rows = [
        (conv_id, turn) for conv_id, turns in turns_by_conv.items() for turn in turns
    ]
    log = table(
        EVENT_SCHEMA, [(*row, 0, "message", "assistant", str(row)) for row in rows]
    )
    expected = audit_chats(format_chats(log, part_turns=2)).collect()
    assert len(expected) == len(turns_by_conv)
    assert_same_rows(
        audit_event_log(log, part_turns=2), [tuple(row) for row in expected]
    )


def test_splits_long_conversation_with_single_shuffle(table):
    log = table(
        EVENT_SCHEMA,
        [(1, turn, turn, "message", "user", "hi") for turn in range(1_000)],
    )
    rendered = format_chats(log)
    assert (
        rendered._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert sorted(row.n_turns for row in rendered.collect()) == [232, 256, 256, 256]


def test_empty_log_returns_no_rows(table):
    assert replay_events(table(EVENT_SCHEMA, [])).collect() == []
    assert audit_chats(format_chats(table(EVENT_SCHEMA, []))).collect() == []
    assert audit_event_log(table(EVENT_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "markers", [("<<A>>", "</a>"), ("#", "</a>"), ("<a", "<ab"), ("[ROLE]", "</a>")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate({"user": markers})
