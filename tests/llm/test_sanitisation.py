"""Tests for redacting PII and revealing terms. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, lower

from shelfmark.llm.personal_data import Detector
from shelfmark.llm.queries import personal_data_spans
from shelfmark.llm.sanitisation import (
    RedactionPolicy,
    revealing_terms,
    sanitise_texts,
    find_sensitive_spans,
)
from tests.comparing import assert_same_rows

CARD_NUMBER = "4111 1111-1111 1111"
FILLER_TEXTS = [f"please write to us about the zone, it is {i}" for i in range(10)] * 60


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_texts(docs_df) -> list[str]:
    return [row.text for row in docs_df.orderBy("doc_id").collect()]


def test_entity_spans_match_reference_patterns(documents):
    rng = random.Random(0)
    fragments = [*"@.+-_ (1🙂é\n", "a@b.c", "ab", "1.2.3.4", "256", "007.", "00"]
    fragments += [CARD_NUMBER, "+49 30 1234567"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)
    ] + [None]
    for row in find_sensitive_spans(documents(texts)).collect():
        actual = [tuple(span)[:3] for span in row.spans if span.kind != "term"]
        assert actual == reference_spans(row.text), row.text


def test_masks_entities_including_overlapping_spans(documents):
    cases = {
        f"🙂 ann@mail.example\ufeff, {CARD_NUMBER}.": "🙂 [EMAIL]\ufeff, [CARD].",
        "+10.20.30.40 5": "[PHONE]",
        "+1 555 0100 99@mail.example!": "[PHONE][EMAIL]!",
        "999.1.1.1 and 4111111111111112 stay": "999.1.1.1 and 4111111111111112 stay",
        "": "",
        None: None,
    }
    assert collect_texts(sanitise_texts(documents(list(cases)))) == list(cases.values())


def test_handles_long_character_runs_and_many_entities(documents):
    texts = ["1" * 200_000, "a" * 300_000 + " @", "a@" + "b." * 50_000 + "c"]
    texts.append("é 10.0.0.1; " * 5_000)
    expected = [*texts[:2], "[EMAIL]", "é [IP]; " * 5_000]
    assert collect_texts(sanitise_texts(documents(texts))) == expected


PII_TEXTS = [
    "please write to Zorblat Quixley: zq@mail.example about the gazebo",
    "ZQ@mail.example is QUIXLEY, zorblat" + " the" * 100 + " Quixley",
]


def test_revealing_terms_are_generalised_or_removed(documents):
    sanitised = collect_texts(sanitise_texts(documents(PII_TEXTS + FILLER_TEXTS)))
    # "zo*" also matches the common word "zone", while "qu*" would disclose as much as the name.
    assert sanitised[0] == "please write to zo* [REMOVED]: [EMAIL] about the [REMOVED]"
    assert sanitised[1] == "[EMAIL] is [REMOVED], zo*" + " the" * 100 + " [REMOVED]"
    assert sanitised[2:] == FILLER_TEXTS


def test_disclosure_is_mutual_information_over_information_content(documents):
    texts = ["Ann one 10.0.0.1", "ann two 10.0.0.1", "Ann ann " + "other " * 86]
    policy = RedactionPolicy(max_disclosure=0.5)

    def collect_disclosures(policy: RedactionPolicy) -> dict[str, float]:
        rows = revealing_terms(documents(texts), policy).collect()
        return {row.term: row.disclosure for row in rows}

    p_near_entity = 4 / 100
    p_near_entity_given_term = 2 / 4
    expected = math.log(p_near_entity_given_term / p_near_entity) / -math.log(
        p_near_entity
    )
    assert collect_disclosures(policy) == pytest.approx(
        {"ann": expected, "one": 1, "two": 1}
    )
    assert collect_disclosures(replace(policy, max_disclosure=expected + 0.01)) == {
        "one": 1,
        "two": 1,
    }


def test_redacts_all_revealing_terms_in_duplicate_documents(documents):
    texts = ["gazebo Wimple Quixley 10.0.0.1 is the pergola"] * 3 + FILLER_TEXTS
    expected = "[REMOVED] [REMOVED] [REMOVED] [IP] is the [REMOVED]"
    assert collect_texts(sanitise_texts(documents(texts)))[:3] == [expected] * 3


@pytest.mark.parametrize("between", ["is to write to us", " ".join(["the"] * 45)])
def test_redacts_unique_name_separated_from_single_entity_mention(documents, between):
    texts = [f"Wimple Quixley {between} zq@mail.example", *FILLER_TEXTS]
    expected = [f"[REMOVED] [REMOVED] {between} [EMAIL]", *FILLER_TEXTS]
    assert collect_texts(sanitise_texts(documents(texts))) == expected


@pytest.mark.parametrize("shuffled", [False, True])
def test_redacts_revealing_term_anywhere_in_document_with_its_entity(
    documents, request, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    padding = " the" * 100
    texts = ["Quixley zq@mail.example", "Quixley is zq@mail.example"] * 3
    texts += [
        f"Quixley{padding} zq@mail.example",
        f"Quixley{padding} other@mail.example",
    ]
    sanitised = collect_texts(sanitise_texts(documents(texts + FILLER_TEXTS)))
    assert sanitised[6:8] == [
        f"[REMOVED]{padding} [EMAIL]",
        f"Quixley{padding} [EMAIL]",
    ]


def test_generalisation_must_be_safe_for_all_entities_in_document(documents):
    texts = ["10.0.0.1 Quixley 10.0.0.2", "quince " * 20 + "10.0.0.2", *FILLER_TEXTS]
    assert collect_texts(sanitise_texts(documents(texts)))[0] == "[IP] [REMOVED] [IP]"


def test_redacts_all_names_in_long_contact_list(documents):
    contacts = "".join(f"Näme{i} user{i}@mail.example; " for i in range(3_000))
    policy = RedactionPolicy(context_chars=12, generalise=lower)
    sanitised = collect_texts(
        sanitise_texts(documents([contacts, *FILLER_TEXTS]), policy)
    )
    assert sanitised[0] == "[REMOVED] [EMAIL]; " * 3_000


def test_policy_supports_custom_detectors(documents):
    policy = RedactionPolicy(
        [Detector("illness", "(?i)dragon pox")], generalise=lambda _: lit("thing")
    )
    texts = ["the dragon pox, greenskin", "Greenskin: Dragon Pox", *FILLER_TEXTS]
    expected = ["the [ILLNESS], thing", "thing: [ILLNESS]"]
    assert collect_texts(sanitise_texts(documents(texts), policy))[:2] == expected


def test_preserves_duplicate_rows_and_extra_columns(table, no_broadcast):
    schema = "doc_id long, text string, n_chars long, key string, spans int, _work0 int"
    rows = [(1, "Quixley 10.0.0.1", 16, "k", 0, 0)] * 3 + [
        (None, None, 7, None, None, None)
    ]
    expected = [(1, "[REMOVED] [IP]", 14, "k", 0, 0)] * 3 + rows[3:]
    assert_same_rows(
        sanitise_texts(table(schema, rows), length_column="n_chars"), expected
    )


def test_handles_empty_input(documents):
    assert find_sensitive_spans(documents([])).collect() == []


def test_report_contains_reference_spans_and_term_spans(
    spark, documents, given_rows, tmp_path
):
    texts = PII_TEXTS + [row["text"] for row in given_rows("documents")]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_term for row in report[:2]] == [6, 3]
    for row, text in zip(report, texts, strict=True):
        expected_spans = ",".join(
            "{}:{}:{}".format(*span) for span in reference_spans(text)
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert list(row[1:5]) == [
            expected_spans.count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert re.fullmatch(
            rf"{expected_spans}(,term:\d+:\d+){{{row.n_term}}}", row.spans
        )
