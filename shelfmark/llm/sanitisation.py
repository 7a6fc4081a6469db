"""Redact PII and the terms that could disclose it, using only Spark SQL.

Masking an address is not enough if the name beside it occurs nowhere else. Following Sánchez and
Batet ("C-sanitized", 2016), corpus statistics measure how much a term ``t`` reveals about an entity
``c``. Let ``p(c)`` be the fraction of all words that occur near a mention of ``c``, and ``p(c | t)``
the same fraction among the occurrences of ``t``. Then::

    disclosure(c, t) = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

is 0 for an unrelated term and 1 for a term that uniquely identifies the entity. A term at or above
the threshold is generalised if its generalised form scores below it, and is removed otherwise.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
)

from shelfmark.llm.frames import (
    content_hash,
    join_aggregate,
    with_temp_column,
    with_lookup,
    coerce_text,
)
from shelfmark.llm.personal_data import DETECTORS, Detector, find_mentions
from shelfmark.llm.spans import (
    SubstringFn,
    bind,
    with_substring_fn,
    find_entry,
    find_matches,
    replace_spans,
)
from shelfmark.operators.bounds import join_lookup
from shelfmark.sources.storage import store

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_TERM = r"[\p{L}\p{M}\p{N}]+"
_TERM_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


def first_letters(term: Column) -> Column:
    """Generalise a term to a prefix (at most two characters and half its length) plus ``*``."""
    prefix_length = least(lit(2), (F.length(term) / 2).cast("int"))
    return concat(left(term, prefix_length), lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for which entities to redact and the disclosure risk allowed per term.

    Every term within ``context_chars`` characters of a mention is scored against that entity.
    Counts cannot distinguish a name that occurs once from a rare word that is nearby by chance,
    so both are redacted. ``generalise`` maps a lowercase term to a more general form.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    context_chars: int = 200
    generalise: Callable[[Column], Column] = first_letters


DEFAULT_POLICY = RedactionPolicy()


def _with_mentions(
    policy: RedactionPolicy, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(text, mentions)`` to each row, evaluating both arguments only once."""

    def bind_mentions(text: Column) -> Column:
        return bind(
            find_mentions(text, policy.detectors), lambda mentions: func(text, mentions)
        )

    return bind(coerce_text(), bind_mentions)


def _mask_mentions(text: Column, mentions: Column) -> Column:
    """Replace mentions in ``text`` with spaces, preserving character offsets."""
    return replace_spans(text, mentions, lambda _, length: repeat(lit(" "), length))


def _terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM), 0)


def _extract_mention_contexts(
    documents: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the ``key``, all ``terms`` and the ``contexts`` of each text that has a mention.

    Each context holds the ``entity`` of one mention and the ``terms`` in its context window.
    """
    # Read one extra character on each side. A term that includes it is not fully inside the window.
    window_chars = policy.context_chars + 1
    padding = lit(" " * window_chars)

    def drop_boundary_term(tokens: Column) -> Column:
        return bind(
            tokens, lambda arr: array_remove(F.slice(arr, 1, size(arr) - 1), "")
        )

    def build_context(mention: Column, substring: SubstringFn) -> Column:
        before, after = (
            split(lower(substring(start, start + window_chars)), _TERM_SEPARATOR)
            for start in (mention["start"], mention["end"] + window_chars)
        )
        terms = concat(drop_boundary_term(reverse(before)), drop_boundary_term(after))
        return struct(mention["entity"].alias("entity"), terms.alias("terms"))

    def extract_contexts(text: Column, mentions: Column) -> Column:
        def build_record(padded: Column) -> Column:
            contexts = with_substring_fn(
                padded,
                lambda substring: transform(
                    mentions, lambda m: build_context(m, substring)
                ),
            )
            return array(
                struct(_terms(padded).alias("terms"), contexts.alias("contexts"))
            )

        padded = concat(padding, _mask_mentions(text, mentions), padding)
        return when(size(mentions) > 0, bind(padded, build_record))

    key = content_hash(coerce_text()).alias("key")
    text_contexts = documents.select(key, "text").select(
        "key", inline(_with_mentions(policy, extract_contexts))
    )
    return store(text_contexts, "entity-contexts")


def _count_terms(documents: DataFrame) -> DataFrame:
    terms = explode(_terms(coerce_text()))
    counts = (
        documents.select(terms.alias("term"))
        .groupBy("term")
        .agg(count("*").alias("total"))
    )
    return store(counts, "term-counts")


def _disclosure_risk(
    context_count_col: str, total_count_col: str, n_words: int
) -> Column:
    """Compute PMI over information content from a term's in-context and corpus-wide counts."""
    p_entity_given_term = col(context_count_col) / greatest(
        context_count_col, total_count_col
    )
    information_content = -log(
        col("entity_words") / greatest("entity_words", lit(n_words))
    )
    return coalesce(
        1 + try_divide(log(p_entity_given_term), information_content), lit(0.0)
    )


def _find_revealing_terms(
    text_contexts: DataFrame, term_counts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    contexts = text_contexts.select(inline("contexts"))
    [[n_words]] = term_counts.agg(coalesce(F.sum("total"), lit(0))).collect()
    generalised_term = policy.generalise(col("term")).alias("broader")

    entity_word_counts = contexts.groupBy("entity").agg(
        F.sum(size("terms")).alias("entity_words")
    )
    cooccurrences = store(
        contexts.select("entity", explode("terms").alias("term"))
        .groupBy("entity", "term")
        .agg(count("*").alias("near"))
        .select("*", generalised_term),
        "entity-terms",
    )
    generalised_cooccurrences = cooccurrences.groupBy("entity", "broader").agg(
        F.sum("near").alias("broader_near")
    )
    generalised_counts = term_counts.groupBy(generalised_term).agg(
        F.sum("total").alias("broader_total")
    )
    can_generalise = col("broader").isNotNull() & (
        _disclosure_risk("broader_near", "broader_total", n_words)
        < policy.max_disclosure
    )
    risky_terms = (
        join_aggregate(cooccurrences, entity_word_counts, "entity")
        .join(term_counts, "term", "left")
        .withColumn("disclosure", _disclosure_risk("near", "total", n_words))
        .filter(col("disclosure") >= policy.max_disclosure)
        .join(generalised_cooccurrences, ["entity", "broader"], "left")
    )
    return (
        join_aggregate(risky_terms, generalised_counts, "broader", "left")
        .withColumn(
            "replacement", when(can_generalise, col("broader")).otherwise(REMOVED)
        )
        .select("entity", "term", "disclosure", "replacement")
    )


def revealing_terms(
    documents: DataFrame, policy: RedactionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List for review each ``term`` that reveals an ``entity``, with its risk and replacement."""
    return _find_revealing_terms(
        _extract_mention_contexts(documents, policy), _count_terms(documents), policy
    )


def _build_replacements(text_contexts: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Return sorted ``replacements`` per ``key`` for all terms that reveal an entity in that text.

    Join on term first to limit fan-out. A term can reveal only a few entities, whereas joining on
    a hot entity would match each of its texts with the rare terms of all the others.
    """
    text_terms = text_contexts.select("key", explode("terms").alias("term")).distinct()
    text_entities = text_contexts.select(
        "key", explode("contexts.entity").alias("entity")
    ).distinct()
    lookup = store(risky_terms.drop("disclosure"), "revealing-terms")
    # Generalise only if that is safe for every entity in the text that the term reveals.
    strictest_replacement = max_by("replacement", col("replacement") == REMOVED)
    return (
        join_lookup(text_terms, lookup, ["term"])
        .join(text_entities, ["key", "entity"], "semi")
        .groupBy("key", "term")
        .agg(strictest_replacement.alias("replacement"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("term", "replacement"))).alias(
                "replacements"
            )
        )
    )


def _make_span(kind: Column, match: Column, replacement: Column) -> Column:
    return struct(
        kind.alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        replacement.alias("replacement"),
    )


def _build_redaction_spans(
    text: Column, mentions: Column, replacements: Column
) -> Column:
    def make_mention_span(mention: Column) -> Column:
        placeholder = concat(lit("["), upper(mention["kind"]), lit("]"))
        return _make_span(mention["kind"], mention, placeholder)

    def make_term_span(term: Column) -> Column:
        entry = find_entry(replacements, "term", lower(term["value"]))
        return _make_span(lit(TERM_KIND), term, entry["replacement"])

    terms = bind(
        _mask_mentions(text, mentions),
        lambda masked_text: find_matches(masked_text, _TERM),
    )
    risky_spans = F.filter(
        transform(terms, make_term_span), lambda span: span["replacement"].isNotNull()
    )
    term_spans = when(replacements.isNotNull(), risky_spans).otherwise(array())
    return concat(transform(mentions, make_mention_span), term_spans)


def _with_sensitive_spans(
    documents: DataFrame,
    policy: RedactionPolicy,
    func: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Call ``func`` with the documents and a column of their sensitive spans."""
    text_contexts = _extract_mention_contexts(documents, policy)
    risky_terms = _find_revealing_terms(text_contexts, _count_terms(documents), policy)
    replacements_by_text = store(
        _build_replacements(text_contexts, risky_terms), "term-replacements"
    )

    def apply_with_spans(df: DataFrame, entry: Column) -> DataFrame:
        spans = _with_mentions(
            policy,
            lambda text, mentions: _build_redaction_spans(
                text, mentions, entry["replacements"]
            ),
        )
        return with_temp_column(df, spans, func)

    return with_lookup(
        documents, content_hash(coerce_text()), replacements_by_text, apply_with_spans
    )


def find_sensitive_spans(
    documents: DataFrame, policy: RedactionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add a ``spans`` column listing the spans to redact across each full ``text``.

    Spans have ``kind``, ``start``, ``end`` and ``replacement``. Entities come first, ordered by
    detector and start, with placeholders such as ``[EMAIL]``. Spans of kind ``term`` follow, one
    for every occurrence of a term that reveals an entity in the same text, regardless of distance.

    A text that is null or mentions no entity has no spans. Duplicate rows are preserved, get the
    same spans, and each count as an occurrence. Only ``text`` is read. All columns pass through,
    except that an existing ``spans`` column is overwritten. Empty input produces empty output.
    """
    return _with_sensitive_spans(
        documents, policy, lambda df, spans: df.withColumn("spans", spans)
    )


def sanitise_texts(
    documents: DataFrame,
    policy: RedactionPolicy = DEFAULT_POLICY,
    length_column: str | None = None,
) -> DataFrame:
    """Redact ``text`` by replacing every span found by :func:`find_sensitive_spans`.

    If given, ``length_column`` is updated for redacted rows. All other values are unchanged.
    """

    def redact(df: DataFrame, spans: Column) -> DataFrame:
        def apply_replacements(text: Column) -> Column:
            return replace_spans(text, spans, lambda span, _: span["replacement"])

        return with_temp_column(
            df,
            when(size(spans) > 0, bind(coerce_text(), apply_replacements)),
            update_columns,
        )

    def update_columns(df: DataFrame, redacted_text: Column) -> DataFrame:
        if length_column:
            df = df.withColumn(
                length_column, coalesce(F.length(redacted_text), length_column)
            )
        return df.withColumn("text", coalesce(redacted_text, "text"))

    return _with_sensitive_spans(documents, policy, redact)
