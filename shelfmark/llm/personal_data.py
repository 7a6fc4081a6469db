"""Regex-based detection of personally identifiable information (PII)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmark.llm.spans import find_matches


@dataclass(frozen=True)
class Detector:
    """A detection rule for one type of PII entity.

    A match of the Java regex ``pattern`` that fails ``is_valid`` is dropped, and no other match is
    tried in its place. ``identity`` normalizes a match, and matches with the same normalized value
    are mentions of one entity. If ``clue`` is set, every match must contain one of its characters.
    This prefilter lets most texts skip the full search.
    """

    kind: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _passes_luhn(digits: Column) -> Column:
    def to_checksum_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), to_checksum_term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0


def _is_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & _passes_luhn(
        _extract_digits(value)
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


_DIGITS = "0123456789"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# The lookbehinds and possessive quantifiers do not change what matches. Without them, Java takes
# quadratic time on long runs of letters or digits, and overflows its stack on long repeated groups.
DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _DIGITS, _is_ipv4_address
    ),
    Detector(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _DIGITS, _is_card_number, _extract_digits
    ),
    Detector(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number, _extract_digits
    ),
)


def _run_detector(text: Column, detector: Detector) -> Column:
    def build_mention(match: Column) -> Column:
        entity_hash = xxhash64(lit(detector.kind), detector.identity(match["value"]))
        return struct(
            lit(detector.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            entity_hash.alias("entity"),
        )

    matches = find_matches(text, detector.pattern)
    return transform(
        F.filter(matches, lambda match: detector.is_valid(match["value"])),
        build_mention,
    )


def find_mentions(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return the spans of all entities in ``text``, ordered by detector and then by start offset.

    Each span has a ``kind`` and an ``entity`` hash, which keeps the raw value out of intermediate
    tables. Spans of different kinds may overlap.
    """
    mentions = concat(*(_run_detector(text, detector) for detector in detectors))
    if not all(detector.clue for detector in detectors):
        return mentions
    code_points = sorted(
        {ord(char) for detector in detectors for char in detector.clue}
    )
    prefilter_pattern = (
        "[" + "".join(f"\\x{{{code_point:X}}}" for code_point in code_points) + "]"
    )
    return when(text.rlike(prefilter_pattern), mentions).otherwise(array())
