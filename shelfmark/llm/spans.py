"""Find and replace text spans using built-in Spark expressions.

A span is a struct with zero-based code point offsets ``start`` (inclusive) and ``end`` (exclusive).
No operation scans the full text for each span, so these helpers scale to very long texts with
many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"

SubstringFn = Callable[[Column, Column], Column]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def _powers_of_two(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the size of ``values``."""
    exponents = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def find_entry(entries: Column, field: str, target: Column) -> Column:
    """Binary search an array sorted by ``field`` for ``target``. Return the struct, or null.

    This avoids a map, which Spark would scan linearly on every lookup.
    """

    def binary_search(key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(entries, index + step)[field] <= key, index + step
            ).otherwise(index)

        def get_match(index: Column) -> Column:
            return when(get(entries, index)[field] == key, get(entries, index))

        return aggregate(reverse(_powers_of_two(entries)), lit(0), advance, get_match)

    return bind(target, binary_search)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of non-negative numbers, doubling the stride each pass."""

    def scan(values: Column) -> Column:
        return aggregate(_powers_of_two(values), values, run_pass)

    def run_pass(totals: Column, stride: Column) -> Column:
        def update_total(total: Column, index: Column) -> Column:
            return combine(total, coalesce(get(totals, index - stride), lit(0)))

        return transform(totals, update_total)

    return bind(numbers.cast("array<int>"), scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with their ``value``."""

    def build_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = zip_with(
            values, _prefix_scan(strides, lambda left, right: left + right), make_span
        )
        return when(size(values) > 0, spans).otherwise(array())

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    return bind(regexp_extract_all(text, lit(pattern), 0), build_spans)


def with_substring_fn(text: Column, func: Callable[[SubstringFn], Column]) -> Column:
    """Call ``func`` with a function that slices ``text`` by start and end offset.

    Spark's ``substring`` scans UTF-8 from the beginning. Fixed-width UTF-32 allows random access.
    """

    def apply_to_utf32(utf32_bytes: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                utf32_bytes, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            # The decoder strips one leading BOM, so prepend one to preserve a U+FEFF in the text.
            return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return func(substring)

    return bind(encode(text, "UTF-32"), apply_to_utf32)


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement_fn(span, length)``.

    Spans may overlap. ``length`` counts the span's characters not covered by earlier spans, and a
    span that is fully covered gets no replacement of its own.
    """

    def add_sort_key(span: Column) -> Column:
        return struct(
            span["start"], (-span["end"]).alias("longest"), span.alias("span")
        )

    def rewrite(sorted_spans: Column, substring: SubstringFn) -> Column:
        def build_segment(span: Column, previous_end: Column) -> Column:
            length = span["end"] - greatest(span["start"], previous_end)
            unchanged_text = substring(
                previous_end, coalesce(span["start"], F.length(text))
            )
            return concat_ws(
                "", unchanged_text, when(length > 0, replacement_fn(span, length))
            )

        # This array has one more element than the spans, so its last entry emits the trailing text.
        previous_ends = array_prepend(_prefix_scan(sorted_spans["end"], greatest), 0)
        return array_join(zip_with(sorted_spans, previous_ends, build_segment), "")

    sorted_spans = sort_array(transform(spans, add_sort_key))["span"]
    rewritten = bind(
        sorted_spans,
        lambda bound: with_substring_fn(
            text, lambda substring: rewrite(bound, substring)
        ),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)
