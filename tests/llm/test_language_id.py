"""Tests for word-first language identification on two synthetic languages and held-out documents."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from shelfmark.llm.language_id import (
    identify_languages,
    filter_identified,
    fit_language_profiles,
)
from shelfmark.llm.queries import predicted_languages
from tests.comparing import assert_same_rows

LABELLED_SCHEMA = "text string, lang string"
SAMPLES = {
    "ka": "kala mako kala taka, Kalama tako kala ko pirri " * 3 + "both",
    "zü": "züri birri züs rizü; ZÜRI sirri rizzi züri irri " * 2 + "both both",
}


@pytest.fixture(scope="module")
def profiles(table):
    rows = [(text, lang) for lang, text in SAMPLES.items()] + [
        (None, "ka"),
        ("kala " * 99, None),
    ]
    return fit_language_profiles(table(LABELLED_SCHEMA, rows))


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_scores(word: str) -> list[float]:
    frequencies = {}
    for lang, text in SAMPLES.items():
        words = [token.strip(",;") for token in text.lower().split()]
        for order in range(5):
            counts = Counter(
                feature for token in words for feature in features(token, order)
            )
            frequencies[lang, order] = {
                key: n / counts.total() for key, n in counts.items()
            }
    unseen_freq = min(min(freqs.values()) for freqs in frequencies.values()) / 4
    for order in (0, 4, 3, 2, 1):
        tables = [frequencies[lang, order] for lang in SAMPLES]
        if known := [
            ngram for ngram in features(word, order) if any(ngram in t for t in tables)
        ]:
            gains = [
                [math.log(t.get(ngram, unseen_freq) / unseen_freq) for ngram in known]
                for t in tables
            ]
            return [sum(lang_gains) / len(known) for lang_gains in gains]
    return [0, 0]


@pytest.mark.parametrize(
    "word", ["kala", "both", "pirri", "kalako", "xakax", "xzüx", "xmx", "漢"]
)
def test_scores_back_off_from_words_to_shorter_ngrams(profiles, word):
    scores = profiles.score_words(pa.array(["zzz", word, "züri"]))[:, 1]
    assert scores.tolist() == pytest.approx(reference_scores(word), rel=1e-5)


def test_known_word_takes_precedence_over_ngrams(profiles, documents):
    result_df = identify_languages(documents(["pirri", "xirri"]), profiles)
    assert_same_rows(result_df.select("doc_id", "lang_pred"), [(0, "ka"), (1, "zü")])


def test_handles_edge_case_rows(profiles, table):
    unidentifiable = [None, "", "12 + 3 = 15 🙂", "\u0301", "漢字"]
    identifiable = ["KALA", "KALA", "kala " * 50_000 + "züri " * 90_000]
    rows = [(None, text, "wrong", "clash", 1) for text in unidentifiable + identifiable]
    docs_df = table(
        "doc_id long, text string, lang string, score string, _work0 int", rows
    )
    predictions = identify_languages(docs_df, profiles).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 4 + [
        "ka",
        "ka",
        "ka",
        "zü",
    ]
    assert [row.score for row in predictions[:5]] == [0] * 5
    assert all(0.9 < row.score <= 1 for row in predictions[5:])
    assert_same_rows(filter_identified(docs_df, profiles), rows[5:])
    assert identify_languages(docs_df.limit(0), profiles).collect() == []


def test_model_size_respects_max_entries(table, documents):
    labelled_df = table(
        LABELLED_SCHEMA, [(text, lang) for lang, text in SAMPLES.items()]
    )
    capped_profiles = fit_language_profiles(labelled_df, max_entries=25)
    assert 10 < len(capped_profiles.gains) <= 25
    assert (
        identify_languages(documents(["rizzi"]), capped_profiles).first().lang_pred
        == "zü"
    )


@pytest.mark.parametrize("max_entries, shuffled", [(25, False), (0, True)])
def test_max_entries_does_not_affect_results(
    profiles, table, documents, request, max_entries, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    labelled_df = table(
        LABELLED_SCHEMA, [(text, lang) for lang, text in SAMPLES.items()]
    )
    capped_profiles = fit_language_profiles(labelled_df, max_entries=max_entries)
    words = ["kala", "both", "pirri", "kalakala", "xakax", "xzüx", "xmx", "a", "漢"]
    docs_df = documents([*words, "pirri", " ".join(words * 2), None, "123"])
    actual, expected = (
        sorted(identify_languages(docs_df, model).collect())
        for model in (capped_profiles, profiles)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], rel=1e-5
    )
    assert_same_rows(
        filter_identified(docs_df, capped_profiles),
        [row[:2] for row in expected if row.score > 0.3],
    )


def test_handles_empty_training_set(table, documents):
    profiles = fit_language_profiles(table(LABELLED_SCHEMA, []))
    docs_df = documents(["words", "123"])
    assert {
        row.lang_pred for row in identify_languages(docs_df, profiles).collect()
    } == {"und"}
    assert_same_rows(filter_identified(docs_df, profiles), [(0, "words")])


def test_accuracy_on_held_out_documents(spark, data_dir, given_rows):
    labels = {row["doc_id"]: row["lang"] for row in given_rows("documents")}
    report = predicted_languages(spark, data_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in report if row.held_out]
    assert len(report) == len(labels) and sum(is_correct) / len(is_correct) > 0.98
