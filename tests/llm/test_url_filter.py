"""Tests for point-in-time URL blocklist filtering. All hosts and list entries are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import unix_seconds

from shelfmark.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    flag_blocked,
    build_validity_intervals,
)
from tests.comparing import assert_same_rows

CAPTURES_SCHEMA = "url string, fetched_at timestamp"
ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp"
)


def second(epoch_seconds: int | None) -> datetime | None:
    return (
        None
        if epoch_seconds is None
        else datetime.fromtimestamp(0, UTC) + timedelta(seconds=epoch_seconds)
    )


def with_timestamps(rows: list[tuple]) -> list[tuple]:
    return [(*row[:-1], second(row[-1])) for row in rows]


def test_builds_validity_intervals_from_entries(table):
    history = [
        ("remove", 1),
        ("block", 2),
        ("block", 3),
        ("allow", 5),
        ("remove", 6),
        ("block", 9),
    ]
    entries = [("spam", "Bad.example.", *change) for change in history * 2]
    entries += [("spam", "http://bad.example/", "remove", 9)]
    entries += [("old", "a.example/x/", "block", None), ("spam", "a.example", None, 1)]
    entries += [("spam", None, "block", 1), ("spam", "/x", "block", 1)]
    intervals_df = build_validity_intervals(
        table(ENTRIES_SCHEMA, with_timestamps(entries))
    )
    assert_same_rows(
        intervals_df.select(
            "rule", "action", *map(unix_seconds, ["valid_from", "valid_to"])
        ),
        [
            ("bad.example", "block", 2, 5),
            ("bad.example", "allow", 5, 6),
            ("bad.example", "block", 9, None),
            ("a.example/x", "block", None, None),
        ],
    )


def test_rules_match_url_variants(table):
    blocked = [
        "bad.example",
        " HTTPS://user:secret@M.Bad.Example.:8080/a?b#c",
        "//bad.example",
        "http://good.example@bad.example",
        "http://bad.example\\@good.example/",
        "http://good.example//ads/1",
        "http://[::1]:80/",
        "http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000,
    ]
    allowed = [
        None,
        "",
        "?",
        "http://notbad.example",
        "http://bad.example.org",
        "good.example/adsl",
    ]
    allowed += [
        "http://bad.example@good.example",
        "http://good.example/?u=http://x@bad.example/ads",
    ]
    rules = [
        ("spam", pattern, "block", None)
        for pattern in ("bad.example", "good.example/ads", "[::1]")
    ]
    rows = [(url, second(1), "mine", "mine") for url in (blocked + allowed) * 2]
    captures_df = table(f"{CAPTURES_SCHEMA}, rule string, key string", rows)
    filtered_df = drop_blocked(captures_df, table(ENTRIES_SCHEMA, rules))
    assert filtered_df.columns == captures_df.columns
    assert_same_rows(
        filtered_df.drop("fetched_at"), [(url, "mine", "mine") for url in allowed * 2]
    )


@pytest.mark.parametrize("fixture", ["many_partitions", "no_broadcast"])
def test_applies_rules_as_of_fetch_time(table, request, fixture):
    request.getfixturevalue(fixture)
    rng = random.Random(0)
    hosts = ["test", "a.test", "m.a.test", "b.test"]
    paths = ["", "/x", "/x/y", "/z"]
    times = [None, *range(12)]
    choices = ("pq", hosts, paths, ACTIONS, times)
    entries = [tuple(map(rng.choice, choices)) for _ in range(70)]
    sorted_entries = sorted(
        entries, key=lambda entry: (times.index(entry[4]), ACTIONS.index(entry[3]))
    )

    def evaluate_rules(host: str, path: str, time: int | None) -> tuple:
        latest_actions = {}
        for name, rule_host, rule_path, action, effective_at in sorted_entries:
            matches = f".{host}".endswith(f".{rule_host}") and f"{path}/".startswith(
                f"{rule_path}/"
            )
            if matches and (None in (effective_at, time) or effective_at <= time):
                latest_actions[name, rule_host, rule_path] = action
        active_rules = [
            (
                len(rule_host),
                len(rule_path),
                action == "block",
                name,
                rule_host + rule_path,
            )
            for (name, rule_host, rule_path), action in latest_actions.items()
            if action != "remove"
        ]
        return max(active_rules, default=(0, 0, False, None, None))[2:]

    cases = [(host, path, time) for host in hosts for path in paths for time in times]
    capture_rows = with_timestamps(
        [(f"http://{host}{path}", time) for host, path, time in cases]
    )
    entry_rows = with_timestamps(
        [(name, host + path, *rest) for name, host, path, *rest in entries]
    )
    flagged_df = flag_blocked(
        table(CAPTURES_SCHEMA, capture_rows), table(ENTRIES_SCHEMA, entry_rows)
    )
    assert_same_rows(
        flagged_df.select(
            "url", unix_seconds("fetched_at"), "blocked", "list_name", "rule"
        ),
        [
            (f"http://{host}{path}", time, *evaluate_rules(host, path, time))
            for host, path, time in cases
        ],
    )


def test_handles_empty_inputs(table):
    capture = ("http://a.test", second(1))
    entry = ("spam", "a.test", "block", None)
    assert (
        not flag_blocked(table(CAPTURES_SCHEMA, [capture]), table(ENTRIES_SCHEMA, []))
        .first()
        .blocked
    )
    assert (
        flag_blocked(
            table(CAPTURES_SCHEMA, []), table(ENTRIES_SCHEMA, [entry])
        ).collect()
        == []
    )
