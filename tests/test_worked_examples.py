"""Test jobs on small synthetic tables against hand-calculated expected results."""

import math

import pytest

from shelfmark import plans
from tests.comparing import assert_same_rows
from tests.corpora import write_tables

JOBS = plans.discover_jobs()
STOP_WORDS = [("english", "The"), ("profile", "one"), ("french", "le")]

# Each "cat" doubles the odds of pets versus medicine, and each "ward" halves them.
MODEL = {
    "model_classes": [(1, 0, "medicine", 0.0), (1, 1, "pets", 0.0)],
    "model_terms": [
        (1, "cat", 1.0, [0.0, math.log(2)]),
        (1, "ward", 2.0, [math.log(4), 0.0]),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        return JOBS[name](
            spark, write_tables(tmp_path, stop_words=STOP_WORDS, **MODEL | tables)
        )

    return run_job


def corpus(**texts_by_category):
    labeled_texts = [
        (text, category)
        for category, texts in texts_by_category.items()
        for text in texts
    ]
    return [
        (row_id, "t", "s", text, category)
        for row_id, (text, category) in enumerate(labeled_texts)
    ]


def of_lengths(**lengths_by_category):
    return corpus(
        **{
            category: ["x" * n for n in lengths]
            for category, lengths in lengths_by_category.items()
        }
    )


def make_submission_rows(*texts):
    return [
        (submission_id, None, "t", None, text)
        for submission_id, text in enumerate(texts)
    ]


def make_prediction_log_rows(*entries):
    """Build prediction log rows from (model_id, row_id, label, prediction) tuples."""
    return [(log_id, *entry, None) for log_id, entry in enumerate(entries)]


def test_cleaning_funnel(run):
    rows = [*corpus(a=["x", "x", "X", "<b>!", None, None]), (9, "t", "s", "x", None)]
    expected = [("a", 6, 4, 3, 1, 0.5), (None, 1, 1, 0, 0, 0.0)]
    assert_same_rows(run("cleaning_funnel", articles=rows), expected)


def test_check_required_fields(run):
    rows = [(1, "", " ", "NA", "c"), (2, None, "s", "d", None)]
    expected = [(1, True, ""), (2, False, "title,categoria")]
    assert_same_rows(run("check_required_fields", articles=rows), expected)


def test_cross_filed_articles(run):
    rows = corpus(b=["x", "x", "y", "y", None], B=["x", "Y", None])
    assert_same_rows(
        run("cross_filed_articles", articles=rows), [(0, "t", 2, ["B", "b"], 3)]
    )


def test_duplicates_after_cleaning(run):
    rows = corpus(a=["x", "x", "X", "<i>x", "x "], b=["X"])
    expected = [(2, 0, "t", "a"), (3, 0, "t", "a")]
    assert_same_rows(run("duplicates_after_cleaning", articles=rows), expected)


def test_sample_balance_report(run):
    rows = corpus(b=["copy"] * 41, a=["x", "x", "y", None], **{"": ["x"]})
    expected = [("a", 1, 4, 4, 2), ("b", 2, 41, 40, 1)]
    assert_same_rows(run("sample_balance_report", articles=rows), expected)


def test_longest_and_shortest_articles(run):
    rows = corpus(a=["xx", "", "yy", "?"], b=["12345"])
    result_df = run("longest_and_shortest_articles", articles=rows)
    expected = [("a", "longest", 0, 2), ("a", "shortest", 1, 0), ("b", "longest", 4, 5)]
    assert_same_rows(result_df.drop("title"), [*expected, ("b", "shortest", 4, 5)])


def test_quartiles_of_one_to_five_articles(run):
    rows = of_lengths(**{f"n{n}": range(10, 10 * n + 1, 10) for n in range(1, 6)})
    assert_same_rows(
        run("length_spread_by_category", articles=rows),
        [
            ("n1", 1, None, 10, 10, 10),
            ("n2", 2, math.sqrt(50), 10, 10, 20),
            ("n3", 3, 10.0, 10, 20, 30),
            ("n4", 4, math.sqrt(500 / 3), 10, 20, 30),
            ("n5", 5, math.sqrt(250), 20, 30, 40),
        ],
    )


def test_exactly_four_times_the_median_is_not_an_outlier(run):
    result_df = run("length_outliers", articles=of_lengths(a=[1, 2, 8, 9, 32, 33]))
    assert_same_rows(
        result_df, [(0, "t", "a", 1, 8, "short"), (5, "t", "a", 33, 8, "long")]
    )


def test_word_cloud_weights_with_tie_at_cutoff(run):
    tied_tokens = [f"w{i}" for i in range(10, 61)]
    rows = corpus(
        a=[" ".join(tied_tokens * 2), "top " * 8 + "the one " * 9], b=["once"]
    )
    expected = [
        ("a", rank, token, 2, 0.25)
        for rank, token in enumerate(tied_tokens[:49], start=2)
    ]
    assert_same_rows(
        run("word_cloud_weights", articles=rows), [("a", 1, "top", 8, 1.0), *expected]
    )


SHARED_TOKENS_CORPUS = corpus(a=["x x x y", "x y z", "!"], b=["x x y", "the"], c=["x"])


def test_distinctive_tokens(run):
    expected = [
        ("a", 1, "x", 4, 3, 1.0),
        ("a", 2, "y", 2, 1, 1.0),
        ("b", 1, "x", 2, 5, 1 / 3),
    ]
    assert_same_rows(run("distinctive_tokens", articles=SHARED_TOKENS_CORPUS), expected)


def test_ambiguous_tokens(run):
    assert_same_rows(
        run("ambiguous_tokens", articles=SHARED_TOKENS_CORPUS),
        [("x", 2, ["a", "b"], 6)],
    )


def test_stop_word_candidates(run):
    expected = [(1, "x", 4, 4 / 6, 3), (2, "y", 3, 3 / 6, 2), (3, "z", 1, 1 / 6, 1)]
    assert_same_rows(
        run("stop_word_candidates", articles=SHARED_TOKENS_CORPUS), expected
    )


def test_tag_watched_terms(run):
    terms = [("place", "Town"), ("place", "town"), ("place", "bay"), ("ritual", "town")]
    terms += [("ritual", None), ("pastime", "town bay")]
    rows = corpus(a=["Town bay, town", "towns"])
    expected = [(0, "place", "a", 3, ["bay", "town"]), (0, "ritual", "a", 2, ["town"])]
    assert_same_rows(
        run("tag_watched_terms", articles=rows, watch_terms=terms), expected
    )


def test_top_tokens_by_language(run):
    rows = [
        (n, "The the le le Été, été, été one one", lang)
        for n, lang in enumerate(["en", "fr"])
    ]
    expected = [
        ("en", 1, "le", 2),
        ("en", 2, "été,", 2),
        ("fr", 1, "the", 2),
        ("fr", 2, "été,", 2),
    ]
    assert_same_rows(run("top_tokens_by_language", documents=rows), expected)


MISCLASSIFICATION_LOG = make_prediction_log_rows(
    (1, 0, 0, 1),
    (1, 0, 0, 1),
    (1, 1, 1, 0),
    (1, 2, 1, 1),
    (1, 3, 0, 5),
    (1, 4, 0, None),
)


def test_named_confusion_table(run):
    class_names = ["medicine", "pets"]
    expected = [
        (1, 0, "medicine", class_names, [0, 2]),
        (1, 1, "pets", class_names, [1, 1]),
    ]
    assert_same_rows(
        run("named_confusion_table", prediction_log=MISCLASSIFICATION_LOG), expected
    )


def test_most_confused_pairs(run):
    expected = [
        (1, 1, 0, 1, "medicine", "pets", 2, 1),
        (1, 2, 0, 5, "medicine", None, 1, 0),
    ]
    assert_same_rows(
        run("most_confused_pairs", prediction_log=MISCLASSIFICATION_LOG), expected
    )


def test_compare_model_versions(run):
    old_entries = [
        (1, 0, 0, 0),
        (1, 1, 0, 0),
        (1, 1, 0, 1),
        (1, 2, 0, 1),
        (1, 3, 0, 1),
        (1, 4, 0, 0),
    ]
    new_entries = [
        (2, 0, 3, 3),
        (2, 1, 3, 3),
        (2, 2, 3, 3),
        (2, 2, 3, None),
        (2, 3, 3, 0),
        (3, 9, 0, 0),
    ]
    result_df = run(
        "compare_model_versions",
        prediction_log=make_prediction_log_rows(*old_entries, *new_entries),
    )
    assert_same_rows(result_df, [(1, 2, 4, 1, 0, 2, 1, 0.5)])


def test_accuracy_by_article_length(run):
    rows = corpus(a=["!", "abcd", "abcdefg!", "abcdefgh", None])
    log_rows = make_prediction_log_rows(
        *[(1, row_id, 0, int(row_id == 2)) for row_id in range(6)]
    )
    expected = [(1, 0, 1, 1, 1.0), (1, 4, 2, 1, 0.5), (1, 8, 1, 1, 1.0)]
    assert_same_rows(
        run("accuracy_by_article_length", articles=rows, prediction_log=log_rows),
        expected,
    )


def test_vocabulary_coverage(run):
    rows = make_submission_rows("the cat  cat dog", "dog", None) * 2
    assert_same_rows(run("vocabulary_coverage", new_articles=rows), [(1, 4, 2, 0.5, 2)])


def test_unknown_submission_tokens(run):
    rows = make_submission_rows("the cat  dog eel", "dog ant") * 2
    expected = [(1, "dog", 2), (2, "ant", 1), (3, "eel", 1)]
    assert_same_rows(run("unknown_submission_tokens", new_articles=rows), expected)


def test_class_top_tokens_with_tie_at_cutoff(run):
    terms = [(1, f"w{i}", 0.0, [1.0]) for i in range(10, 31)]
    terms += [(1, "for", 1.0, [None, 2.0]), (1, "against", 1.0, [0.0, -3.0])]
    expected = [(1, 0, "medicine", rank, f"w{rank + 9}", 1.0) for rank in range(1, 21)]
    result_df = run("class_top_tokens", model_terms=terms)
    assert_same_rows(result_df, [*expected, (1, 1, "pets", 1, "for", 2.0)])


def test_influential_token_origins(run):
    rows = corpus(b=["cat cat"], a=["cat", "Cat"], c=["cat"])
    expected = [(1, "ward", 0, None, None), (2, "cat", 5, "a", 0.4)]
    assert_same_rows(run("influential_token_origins", articles=rows), expected)


def test_confidence_threshold_is_inclusive(run):
    rows = corpus(
        medicine=["cat cat", "cat"], pets=["cat cat cat"], Pets=["cat cat cat"]
    )
    expected = [(0, "t", "medicine", "pets", 0.8), (3, "t", "Pets", "pets", 8 / 9)]
    assert_same_rows(run("off_topic_audit", articles=rows), expected)
    classified_df = run(
        "file_new_articles", articles=rows, new_articles=[(7, None, "t", "cat", "cat")]
    )
    assert_same_rows(classified_df, [(7, "filed", "pets", 0.8, 2)])


def test_confidence_thresholds(run):
    rows = corpus(pets=["cat", "ward", "cat cat cat"], medicine=["ward"])
    expected = [(0.8, 1, 1, 1.0, 0.25, 1.0), (0.6, 3, 2, 2 / 3, 1.0, 0.75)]
    assert_same_rows(run("confidence_thresholds", articles=rows), expected)


def test_submission_category_mix(run):
    rows = corpus(pets=["x"], other=["x", "y", "z"])
    submission_rows = make_submission_rows("cat", "ward", "neither", None)
    expected = [
        ("pets", 1, 1, 0.25, 1 / 3),
        ("other", 3, 0, 0.75, 0.0),
        ("medicine", 0, 2, 0.0, 2 / 3),
    ]
    assert_same_rows(
        run("submission_category_mix", articles=rows, new_articles=submission_rows),
        expected,
    )


def test_explain_article_predictions(run):
    rows = make_submission_rows("cat cat cat ward", "dog", "")
    result_df = run("explain_article_predictions", new_articles=rows)
    assert_same_rows(
        result_df, [(0, 1, "pets", "medicine", math.log(4), "cat", 3, math.log(8))]
    )
