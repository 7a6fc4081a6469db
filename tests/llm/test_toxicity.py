"""Tests for the CNN toxicity classifier and its thresholds. All toxic words are synthetic."""

import os
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfmark.llm.arrays import RaggedArray
from shelfmark.llm.queries import toxicity_scores
from shelfmark.llm.tables import read_table
from shelfmark.llm.text_cnn import TextCnnConfig, TextCnn
from shelfmark.llm.toxicity import (
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.comparing import assert_same_rows

LABELS_SCHEMA = "doc_id long, toxic int"
SMALL_SETTINGS = TextCnnConfig(table_rows=2**12)


def filler(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices("abcde", k=3)) for _ in range(n_words))


def collect_scores(docs_df, model: TextCnn) -> list[float]:
    return [
        row.score for row in score_toxicity(docs_df, model).orderBy("doc_id").collect()
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = TextCnn(SMALL_SETTINGS)
    model.embeddings[:] = rng.normal(size=model.embeddings.shape)
    model.biases[:] = rng.normal(0, 0.1, len(model.biases))
    keys = rng.integers(0, 2**62, 60)
    codes = RaggedArray.of_lengths(rng.integers(0, 60, 106), np.array([0, 1, 32, 73]))
    labels = np.array([0, 1, 0, 1])
    weights = np.array([1, 2, 0.5, 1])
    dense_grads, word_grads = model.gradients(keys, codes, labels, weights)

    def estimate_gradient(param: np.ndarray, index: tuple) -> float:
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            param[index] += delta
            losses.append(
                -weights @ np.log(np.abs(1 - labels - model.predict(keys, codes)))
            )
        return (losses[0] - losses[1]) / 2e-3

    param_indices = {
        "filters": (2, 4, -1),
        "biases": (7,),
        "output": (20,),
        "intercept": (0,),
    }
    for name, index in param_indices.items():
        assert dense_grads[name][index] == pytest.approx(
            estimate_gradient(getattr(model, name), index), abs=2e-3
        )
    word_index = np.abs(word_grads[:, 0]).argmax()
    index = (0, model.rows(keys)[0][word_index], 0)
    assert word_grads[word_index, 0] == pytest.approx(
        estimate_gradient(model.embeddings, index), abs=2e-3
    )


def test_wide_filters_learn_word_order(documents, table):
    rng = random.Random(0)
    phrases = ["snarf glorp", "glorp snarf"]
    texts = [f"{filler(rng, 9)} {phrases[n % 2]} {filler(rng, 9)}" for n in range(500)]
    labels_df = table(LABELS_SCHEMA, [(n, n % 2) for n in range(400)])
    # The label depends on two words, so word dropout would remove the signal from half the examples.
    config = TextCnnConfig(table_rows=2**12, min_steps=600, word_dropout=0)
    model = train_toxicity(documents(texts), labels_df, settings=config)
    held_out_scores = np.array(collect_scores(documents(texts[400:]), model))
    assert np.mean((held_out_scores > 0.5) == np.arange(100) % 2) >= 0.95


def test_trains_on_capped_sample_and_handles_edge_case_rows(documents, table):
    rng = random.Random(1)
    texts = [
        filler(rng, rng.randrange(99)) + " glorpish" * 2 * (n % 5 == 0)
        for n in range(900)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(900)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (900, 0),
    ]
    train_kwargs = {"max_texts": 300, "max_bytes": 50_000, "settings": SMALL_SETTINGS}
    model = train_toxicity(
        documents([*texts, None]), table(LABELS_SCHEMA, labels), **train_kwargs
    )

    long_text = filler(rng, 60_000)
    cases_df = documents(
        [None, "", "abc", long_text, "GLORPISH!", "abc glorpy", f"{long_text} glorpish"]
    )
    scores = collect_scores(cases_df.withColumn("score", lit("clash")), model)
    assert scores[0] == scores[1] and max(scores[:4]) < 0.3 < min(scores[4:6])
    assert scores[6] > 5 * scores[3]

    repartitioned_df = documents([*texts, None]).repartition(5)
    retrained_model = train_toxicity(
        repartitioned_df, table(LABELS_SCHEMA, labels[::-1]), **train_kwargs
    )
    assert collect_scores(cases_df, retrained_model) == pytest.approx(scores)


def test_handles_empty_training_set(documents, table):
    model = train_toxicity(
        documents([]), table(LABELS_SCHEMA, []), settings=SMALL_SETTINGS
    )
    assert collect_scores(documents(["any", None]), model) == pytest.approx(
        [1 / 11] * 2
    )
    assert collect_scores(documents([]), model) == []


def test_calibrates_thresholds_per_language(table):
    examples = {
        "strict": (0.555, 0.9),
        "lax": (0.02, 0.125),
        "plain": (0.1, 0.9),
        None: (0.6, 0.9),
    }
    rows = [
        (lang, score, y)
        for lang, pair in examples.items()
        for y, score in enumerate(pair)
    ]
    rows = rows * 10 + [("rare", 0.6, 0), ("rare", 0.9, 1)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scored_df = table(
        "doc_id long, lang string, score double, toxic int", rows_with_ids
    )
    thresholds_df = calibrate_thresholds(scored_df, scored_df.select("doc_id", "toxic"))
    assert_same_rows(
        thresholds_df, [("strict", 0.56, 1.0), ("lax", 0.12, 1.0), ("plain", 0.3, 1.0)]
    )
    for row in flag_toxic(scored_df, thresholds_df).collect():
        assert row.flagged == (row.toxic == 1 or row.lang in (None, "rare"))


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    large_data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    report_df = toxicity_scores(spark, large_data_dir)
    n_documents = read_table(spark, large_data_dir, "documents").count()
    assert report_df.filter("score BETWEEN 0 AND 1").count() == n_documents
    held_out_df = report_df.filter("held_out").join(
        read_table(spark, large_data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
