"""Point-in-time URL filtering in pure Spark SQL, using the rules active at each capture's fetch.

Each URL list is a change log of ``list_name``, ``pattern``, ``action`` and ``effective_at``. The
action is ``block``, ``allow`` or ``remove`` (delete the pattern from that list). A pattern is a
host with an optional path, and also matches subdomains and subpaths:
``example.com/ads`` matches ``https://m.example.com/ads/1`` but not ``https://example.com/adsl``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    lag,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
)

from shelfmark.llm.frames import content_hash, with_lookup, coerce_text
from shelfmark.operators.bounds import join_lookup
from shelfmark.sources.storage import store

# In ascending precedence, to break ties between entries with the same pattern, list and timestamp.
ACTIONS = REMOVE, ALLOW, BLOCK = "remove", "allow", "block"

# Matches scheme, credentials, host (group 1), port and path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/\\?#]*@)?"
    r"(\[[^\]/]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#\s]*)"
)


def _parse_url(url_col: str) -> list[Column]:
    """Parse a URL column into lowercase host ``labels`` and path ``segments``."""
    host, path = (
        regexp_extract(coerce_text(url_col), _URL_PATTERN, group) for group in (1, 2)
    )
    return [
        array_remove(split(lower(host), r"\."), "").alias("labels"),
        array_remove(split(path, r"[/\\]"), "").alias("segments"),
    ]


def _build_rule_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the ``action`` validity intervals (SCD Type 2) for each list and normalised ``rule``.

    Intervals are half-open, ``[valid_from, valid_to)``, with a null ``valid_to`` while still
    active. Consecutive entries with the same action are merged. A null ``effective_at`` means an
    unbounded start. Entries with no host or an unknown action are ignored.
    """
    parsed_entries = entries.filter(col("action").isin(*ACTIONS)).select(
        "list_name",
        *_parse_url("pattern"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        array_position(lit(list(ACTIONS)), col("action")).cast("int").alias("strength"),
    )
    changes = (
        parsed_entries.filter(size("labels") > 0)
        .groupBy(
            "list_name",
            _build_rule_key(col("labels"), col("segments")).alias("rule"),
            size("labels").alias("n_labels"),
            size("segments").alias("n_segments"),
            "valid_from",
        )
        .agg(element_at(lit(list(ACTIONS)), F.max("strength")).alias("action"))
    )
    rule_window = Window.partitionBy("list_name", "rule").orderBy("valid_from")
    return (
        changes.withColumn("before", lag("action", default=REMOVE).over(rule_window))
        .filter(col("action") != col("before"))
        .withColumn("valid_to", lead("valid_from").over(rule_window))
        .filter(col("action") != REMOVE)
        .select(
            "list_name",
            "rule",
            "action",
            "valid_from",
            "valid_to",
            "n_labels",
            "n_segments",
        )
    )


def _fetched_at() -> Column:
    return col("fetched_at").cast("timestamp")


def _capture_key() -> Column:
    return content_hash(coerce_text("url"), _fetched_at())


def _resolve_rule_matches(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the highest-precedence active rule for each URL and fetch time that has a match."""
    intervals = store(build_validity_intervals(entries), "url-intervals")
    # Cap lookups at the maximum rule depth, since longer host suffixes or paths cannot match.
    [[max_labels, max_segments]] = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).collect()

    def explode_depths(array_col: str, min_depth: int, max_depth: int | None) -> Column:
        return explode(
            sequence(
                lit(min_depth), least(size(array_col), lit(max_depth or min_depth))
            )
        )

    host_suffix = F.slice("labels", -col("host_depth"), col("host_depth"))
    path_prefix = F.slice("segments", 1, col("path_depth"))
    candidates = (
        captures.select(
            _capture_key().alias("key"), _fetched_at().alias("at"), *_parse_url("url")
        )
        .filter(size("labels") > 0)
        .withColumn("host_depth", explode_depths("labels", 1, max_labels))
        .withColumn("path_depth", explode_depths("segments", 0, max_segments))
        .select("key", "at", _build_rule_key(host_suffix, path_prefix).alias("rule"))
    )
    fetched_at = col("at")
    has_started = coalesce(col("valid_from") <= fetched_at, lit(True))
    not_expired = col("valid_to").isNull() | (fetched_at < col("valid_to"))
    precedence = struct(
        *("n_labels", "n_segments"),
        (col("action") == BLOCK).alias("blocks"),
        *("list_name", "rule", "valid_from", "valid_to"),
    )
    matches = join_lookup(candidates, intervals, ["rule"]).filter(
        has_started & not_expired
    )
    best_matches = (
        matches.groupBy("key")
        .agg(F.max(precedence).alias("best"))
        .select("key", "best.*")
    )
    return store(best_matches.drop("n_labels", "n_segments"), "url-verdicts")


def _is_blocked(match: Column) -> Column:
    return coalesce(match["blocks"], lit(False))


def flag_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag for each ``url`` as of ``fetched_at``, along with the matched rule.

    The match is described by ``list_name``, ``rule``, ``valid_from`` and ``valid_to``. Active rules
    are ranked by longest host, longest path, block over allow, then list name descending.
    Captures with no matching rule are not blocked.

    URLs that are null or have no host match nothing. A null ``fetched_at`` is evaluated against the
    lists' final state. Duplicate rows are preserved and other columns pass through, except that the
    five output columns are overwritten if present. Either input may be empty.
    """

    def add_match_columns(df: DataFrame, match: Column) -> DataFrame:
        rule_cols = {
            name: match[name]
            for name in ("list_name", "rule", "valid_from", "valid_to")
        }
        return df.withColumns({"blocked": _is_blocked(match), **rule_cols})

    return with_lookup(
        captures,
        _capture_key(),
        _resolve_rule_matches(captures, entries),
        add_match_columns,
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop captures that :func:`flag_blocked` would mark as blocked, leaving the rest unchanged."""

    def keep_unblocked(df: DataFrame, match: Column) -> DataFrame:
        return df.filter(~_is_blocked(match))

    return with_lookup(
        captures,
        _capture_key(),
        _resolve_rule_matches(captures, entries),
        keep_unblocked,
    )
