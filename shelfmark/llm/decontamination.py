"""Detect and remove benchmark passages in training documents, using only Spark SQL.

Both inputs are normalised the same way: A-Z is lower-cased, and every non-alphanumeric ASCII
character separates words. Each benchmark item yields a window (n-gram) for every 13 consecutive
words, or a single window if it is shorter. The windows are broadcast as a hash set. Each document
probes it at every word position without a shuffle, and hash matches are verified by comparing the
actual words. Only the hits are shuffled.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    translate,
    when,
    xxhash64,
    zip_with,
)

from shelfmark.llm.frames import content_hash, with_lookup, coerce_text
from shelfmark.llm.spans import bind
from shelfmark.operators.bounds import count_broadcast_chunks
from shelfmark.sources.storage import store

WINDOW_WORDS = 13
MIN_CONTAMINATION_PERCENT = 5

# Listed individually because Java tests such a character class with a bit mask, but checks ranges
# sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_WORD_WITH_SEPARATORS = f"(?:^[{_SEPARATORS}]*+)?{_WORD}[{_SEPARATORS}]*"


def _words(text: Column) -> Column:
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _extend_hash(prefix_hash: Column, word: Column) -> Column:
    return xxhash64(prefix_hash, word)


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct word ``window`` with its ``hash`` and the ``item_ids`` containing it."""
    items = benchmark.select(
        col("item_id").cast("string"), _words(coerce_text()).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        items.select("item_id", explode(windows).alias("window"))
        .filter(size("window") > 0)
        .groupBy("window")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("hash", aggregate("window", lit(0).cast("long"), _extend_hash))
    )


def _build_probe_hashes(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """Compute a ``probe`` hash for every word position and window length in each document.

    Longer windows extend the hashes of shorter ones, so shared prefixes are hashed only once.
    """
    tokenized = documents.select(
        content_hash(coerce_text()).alias("key"), _words(coerce_text()).alias("words")
    )
    starts = sequence(lit(0), greatest(size("words") - 1, lit(0)))
    probes = tokenized.select(
        "*", explode(starts).alias("start"), lit(0).cast("long").alias("h0")
    )
    for prev_len, length in pairwise([0, *lengths]):
        words = (
            get("words", col("start") + offset) for offset in range(prev_len, length)
        )
        probes = probes.withColumn(
            f"h{length}", reduce(_extend_hash, words, col(f"h{prev_len}"))
        )
    hashes = array(*(f"h{length}" for length in lengths))
    return probes.select("key", "words", "start", explode(hashes).alias("probe"))


def _union_arrays(arrays: Column | str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    merged = hits.groupBy("key", "n_words").agg(
        _union_arrays("hit_words").alias("hit_words"),
        _union_arrays("item_ids").alias("item_ids"),
    )
    return store(merged, "benchmark-hits")


def _match_windows(probes: DataFrame, windows: DataFrame) -> DataFrame:
    start, length = col("start"), size("window")
    words_match = F.slice("words", start + 1, length) == col("window")
    hits = probes.join(broadcast(windows), (col("probe") == col("hash")) & words_match)
    hit_words = sequence(start, start + length - 1).alias("hit_words")
    return _aggregate_hits(
        hits.select("key", size("words").alias("n_words"), hit_words, "item_ids")
    )


def _is_contaminated(hits: Column, min_percent: int) -> Column:
    n_hit = size(hits["hit_words"]).cast("long")
    return hits.isNotNull() & (
        100 * n_hit >= min_percent * hits["n_words"].cast("long")
    )


def _remove_matched_words(text: Column, hits: Column) -> Column:
    """Remove matched words and their trailing separators from ``text``."""
    prev_hits = array_prepend(hits["hit_words"], -1)
    next_hits = array_append(hits["hit_words"], hits["n_words"])

    def concat_unmatched(tokens: Column) -> Column:
        spans = zip_with(
            prev_hits, next_hits, lambda lo, hi: F.slice(tokens, lo + 2, hi - lo - 1)
        )
        return array_join(flatten(spans), "")

    return bind(
        regexp_extract_all(text, lit(_WORD_WITH_SEPARATORS), 0), concat_unmatched
    )


@dataclass(frozen=True)
class ContaminationResult:
    """The input documents, with matched word positions and item ids per distinct matching text."""

    documents: DataFrame
    hits: DataFrame

    def _apply(self, transform: Callable[[DataFrame, Column], DataFrame]) -> DataFrame:
        return with_lookup(
            self.documents, content_hash(coerce_text()), self.hits, transform
        )

    def report(self, min_percent: int = MIN_CONTAMINATION_PERCENT) -> DataFrame:
        """Return ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each document.

        A document is contaminated if it has hits that cover at least ``min_percent`` percent of its
        words. ``item_ids`` are sorted as strings.
        """
        word_counts = self.documents.select(
            "doc_id",
            content_hash(coerce_text()).alias("key"),
            regexp_count(coerce_text(), lit(_WORD)).cast("long").alias("n_words"),
        )

        def build_report(df: DataFrame, hits: Column) -> DataFrame:
            return df.select(
                "doc_id",
                "n_words",
                coalesce(array_size(hits["hit_words"]), lit(0))
                .cast("long")
                .alias("n_hit"),
                coalesce(hits["item_ids"], array()).alias("item_ids"),
                _is_contaminated(hits, min_percent).alias("contaminated"),
            )

        return with_lookup(word_counts, col("key"), self.hits, build_report)

    def without_documents(
        self, min_percent: int = MIN_CONTAMINATION_PERCENT
    ) -> DataFrame:
        """Filter out contaminated documents and return the rest unchanged."""
        return self._apply(
            lambda df, hits: df.filter(~_is_contaminated(hits, min_percent))
        )

    def without_spans(self) -> DataFrame:
        """Return all documents with every matched word removed from ``text``."""

        def remove_spans(df: DataFrame, hits: Column) -> DataFrame:
            cleaned = when(hits.isNotNull(), _remove_matched_words(coerce_text(), hits))
            return df.withColumn("text", cleaned.otherwise(col("text")))

        return self._apply(remove_spans)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> ContaminationResult:
    """Find all occurrences of ``benchmark`` (item_id, text) windows in each full ``text``.

    The windows' size is checked before broadcasting. If it exceeds the limit, they are
    hash-partitioned into chunks that fit, and the documents are scanned once per chunk.

    Null text has no words, and an item without words has no windows. An item with a null id still
    matches but is omitted from ``item_ids``, and a duplicate id is listed once. A document's result
    depends only on its text, so duplicate rows and null ids need no special handling, and other
    columns pass through. An empty benchmark matches nothing.
    """
    windows = store(benchmark_windows(benchmark, window_words), "benchmark-windows")
    [[lengths]] = windows.agg(collect_set(size("window"))).collect()
    probes = _build_probe_hashes(documents, sorted(lengths) or [window_words])
    n_chunks = count_broadcast_chunks(windows)
    chunks = [
        windows.filter(pmod("hash", n_chunks) == chunk) for chunk in range(n_chunks)
    ]
    chunk_hits = [_match_windows(probes, chunk) for chunk in chunks]
    hits = (
        chunk_hits[0]
        if n_chunks == 1
        else _aggregate_hits(reduce(DataFrame.union, chunk_hits))
    )
    return ContaminationResult(documents, hits)
