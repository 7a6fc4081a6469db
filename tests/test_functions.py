"""Tests for text, hashing and numeric column functions."""

import datetime
import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col, struct

from shelfmark.functions.hashing import fingerprint, seeded_bucket
from shelfmark.functions.numbers import mean_absolute, power_of_two_floor, utc_date
from shelfmark.functions.text import (
    concat_fields,
    normalize,
    normalized_length,
    strip_tags,
    tokenize,
    word_count,
    words,
)
from tests.corpora import at, reference_normalize

# Synthetic fragments covering markup, whitespace and non-ASCII characters.
TEXT_FRAGMENTS = [
    "<",
    ">",
    "<b>",
    "a",
    "Z",
    "7",
    "!",
    "é",
    "İ",
    "K",
    "🌍",
    "\xa0",
    *" \t\n\x0b\f\r",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=30, max_size=60
)


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_normalize_removes_tags_and_special_characters_without_adding_spaces(spark):
    cases = {
        "<p>Hello, World!</p>": "hello world",
        "MixedCase TEXT": "mixedcase text",
        "<p>a</p><p>b</p>": "ab",
        "<a\nhref=x>b": "b",
        "<script>var t=1;</script>hi": "var t1hi",
        "1 < 2 and 3 > 2": "1  2",
        "x &amp; y": "x amp y",
        "Caffè naïve": "caff nave",
        "state-of-the-art": "stateoftheart",
        "Don't stop": "dont stop",
        "a - b": "a  b",
        "a\xa0b": "ab",
        "a\nb": "a\nb",
        "!!!": "",
        None: None,
    }
    assert apply(spark, normalize, cases) == list(cases.values())


@settings(max_examples=8, deadline=None, database=None)
@given(texts=TEXTS)
def test_normalize_matches_python_reference(spark, texts):
    def normalize_with_stats(text):
        return struct(
            normalize(text), normalized_length(text), word_count(normalize(text))
        )

    normalized = [reference_normalize(text) for text in texts]
    expected = [(text, len(text), len(text.split())) for text in normalized]
    assert apply(spark, normalize_with_stats, texts) == expected


def test_strip_tags_handles_unclosed_brackets_in_linear_time(spark):
    text = "<b>x</b>" + "< " * 500_000
    start_time = time.monotonic()
    assert apply(spark, strip_tags, [text]) == ["x" + "< " * 500_000]
    assert time.monotonic() - start_time < 30


def test_tokenize_keeps_leading_and_inner_empty_tokens(spark):
    cases = {
        "A  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "  ": [],
        "a\nb\tc\x0bd": ["a", "b", "c", "d"],
        "The x, the.": ["the", "x,", "the."],
        None: None,
    }
    assert apply(spark, tokenize, cases) == list(cases.values())


def test_tokenize_matches_spark_ml_tokenizer(spark):
    rng = random.Random(1)
    texts = [
        ("".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7))),)
        for _ in range(3_000)
    ]
    df = Tokenizer(inputCol="text", outputCol="expected").transform(
        spark.createDataFrame(texts, "text string")
    )
    for tokens, word_tokens, expected in df.select(
        tokenize("text"), words("text"), "expected"
    ).collect():
        assert tokens == expected
        assert word_tokens == [token for token in expected if token]


def test_concat_fields_skips_nulls_but_not_empty_strings(spark):
    pairs = [["a", "b"], ["a", None], [None, "b"], [None, None], ["", ""]]
    actual = apply(
        spark, lambda pair: concat_fields(pair[0], pair[1]), pairs, "array<string>"
    )
    assert actual == ["a b", "a", "b", "", " "]


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ["ab", "c"],
        ["a", "bc"],
        ["", "abc"],
        [None, "abc"],
        ["abc", None],
        ["ab", "c"],
    ]
    hashes = apply(
        spark, lambda pair: fingerprint(pair[0], pair[1]), pairs, "array<string>"
    )
    assert len(set(map(bytes, hashes))) == 5
    assert hashes[0] == hashes[-1]


def test_seeded_buckets_are_uniformly_distributed(spark):
    sizes = spark.range(30_000).groupBy(seeded_bucket("id", 42, 3)).count().collect()
    assert sorted(bucket for bucket, _ in sizes) == [0, 1, 2]
    assert all(abs(size - 10_000) < 300 for _, size in sizes)


def test_power_of_two_floor_is_exact_at_boundaries(spark):
    cases = {
        0: 0,
        1: 1,
        2: 2,
        3: 2,
        1023: 512,
        1024: 1024,
        2**29: 2**29,
        2**31 - 1: 2**30,
    }
    assert apply(spark, power_of_two_floor, cases, "int") == list(cases.values())


def test_mean_absolute_ignores_nulls(spark):
    arrays = [[1.0, -3.0], [None, -2.0], [None], []]
    assert apply(spark, mean_absolute, arrays, "array<double>") == [
        2.0,
        2.0,
        None,
        None,
    ]


def test_utc_date_ignores_session_time_zone(spark):
    dates = apply(spark, utc_date, [at(-0.001), at(0), at(23.999)], "timestamp")
    assert dates == [datetime.date(2025, 3, day) for day in (2, 3, 3)]
