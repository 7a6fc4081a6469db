"""Tests for classifier training, persistence, export and feature importance."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF
from pyspark.sql.functions import col

from shelfmark.models import features
from shelfmark.models.classifier import TextClassifier
from shelfmark.models.inspection import influential_tokens
from shelfmark.models.stages import build_default_stages
from shelfmark.models.stored import StoredModel, add_model_version, copy_models
from shelfmark.models.training import TrainingSet
from shelfmark.operators.evaluation import confusion_by_index
from shelfmark.plans import (
    features_sql,
    inputs,
    monitoring,
    sampling_sql,
    stored_models,
    training,
)
from shelfmark.sources.tables import read_table
from tests import corpora
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of, run_sql


@pytest.fixture
def labelled(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "content string, categoria string"
    )


@pytest.fixture(scope="module")
def examples(spark, themed_dir):
    return inputs.split_examples(spark, themed_dir)


@pytest.fixture(scope="module")
def model(examples):
    return TrainingSet.learn(examples.filter("split = 'train'")).fit()


@pytest.fixture(scope="module")
def scored(spark, themed_dir):
    return training.train_classifier(spark, themed_dir).collect()


def held_out(scored):
    return [row for row in scored if row.split == "test"]


def accuracy(scored, label_col="categoria"):
    return np.mean([row.predicted == row[label_col] for row in held_out(scored)])


def test_content_concatenates_summary_and_text(articles):
    content_df = features.assemble_content(
        articles(("t", "hello", "world", "c")).drop("row_id")
    )
    assert content_df.first().asDict() == {"categoria": "c", "content": "hello world"}


def test_classes_and_terms_are_ordered_by_frequency_then_name(labelled):
    train_df = labelled(*[("the z z y x", category) for category in "bbaaccc"])
    for df in (train_df, train_df.repartition(5)):
        training_set = TrainingSet.learn(df, vocab_size=2)
        assert list(training_set.class_sizes.items()) == [("c", 3), ("a", 2), ("b", 2)]
        assert training_set.vocabulary == ["z", "x"]


def test_truncating_vocabulary_matches_learning_with_smaller_vocab_size(examples):
    truncated = TrainingSet.learn(examples).narrowed(9)
    expected = TrainingSet.learn(examples, vocab_size=9)
    assert truncated.vocabulary == expected.vocabulary
    assert list(truncated.scaler.std) == pytest.approx(list(expected.scaler.std))
    assert_same_rows(truncated.counts, expected.counts)


def test_scaling_divides_by_sample_stddev_and_zeroes_constant_features(labelled):
    df = labelled(("a b", "1"), ("a a a b", "2"), ("b", "3"))
    scaled_df = features.scale_term_counts(
        features.count_terms(df, ["a", "b"]), ["a", "b"]
    )
    stddev = math.sqrt(7 / 3)
    expected = [
        ("1", 0, 1 / stddev),
        ("2", 0, 3 / stddev),
        *[(label, 1, 0.0) for label in "123"],
    ]
    assert_same_rows(scaled_df, expected)


def test_held_out_accuracy_exceeds_threshold(spark, data_dir):
    scored_df = training.train_classifier(spark, data_dir)
    split_df = scored_df.select("row_id", "categoria", "split")
    assert_matches_sql(split_df, data_dir, sampling_sql.TRAIN_TEST_SPLIT)
    assert accuracy(scored_df.collect()) > 0.65


def test_all_predictions_are_training_classes(scored):
    classes = {row.categoria for row in scored if row.split == "train"}
    assert all(row.predicted in classes for row in scored)
    assert all(1 / len(classes) <= row.probability <= 1 for row in scored)
    assert accuracy([row for row in scored if row.row_id >= 1_000]) > 0.95


def test_titles_and_test_labels_do_not_leak_into_model(spark, tmp_path, scored):
    tables = corpora.edge_case_tables()
    test_ids = {row.row_id for row in held_out(scored)}
    tables["articles"] += [
        (
            row_id,
            "retitled",
            summary,
            text,
            "unseen" if row_id in test_ids else category,
        )
        for row_id, _, summary, text, category in corpora.make_themed_articles()
    ]
    rescored_df = training.train_classifier(
        spark, corpora.write_tables(tmp_path, **tables)
    )
    expected = [(row.row_id, row.predicted) for row in scored if row.row_id >= 1_000]
    assert_same_rows(
        rescored_df.filter("row_id >= 1000").select("row_id", "predicted"), expected
    )


def test_metrics_and_confusion_matrix_match_scored_rows(spark, themed_dir, scored):
    metrics = training.evaluate_classifier(spark, themed_dir).first()
    assert metrics.clean_rows == metrics.train_rows + metrics.test_rows == len(scored)
    assert metrics.test_rows == len(held_out(scored))
    assert (
        metrics.accuracy == metrics.weighted_recall == pytest.approx(accuracy(scored))
    )

    counts = Counter((row.categoria, row.predicted) for row in held_out(scored))
    classes = {row.categoria for row in scored}
    expected = [
        (actual, pred, counts[actual, pred]) for actual in classes for pred in classes
    ]
    assert_same_rows(training.classifier_confusion(spark, themed_dir), expected)


def test_save_load_round_trip(model, examples, tmp_path):
    model.save(str(tmp_path / "model"))
    loaded = TextClassifier.load(str(tmp_path / "model"))
    assert (loaded.labels, loaded.vocabulary) == (model.labels, model.vocabulary)
    assert rows_of(loaded.predict(examples)) == rows_of(model.predict(examples))


def test_exported_model_matches_pipeline_predictions(
    spark, themed_dir, model, examples, tmp_path
):
    copy_models(spark, themed_dir, str(tmp_path))
    assert [add_model_version(spark, str(tmp_path), model) for _ in range(2)] == [4, 5]
    assert_same_rows(
        StoredModel.load(spark, str(tmp_path)).score(examples, ["row_id"]),
        model.predict(examples).select(
            "row_id", "prediction", "predicted", "probability"
        ),
    )


def test_registered_model_gets_next_version(spark, themed_dir):
    terms = training.register_trained_model(spark, themed_dir).collect()
    assert {row.model_id for row in terms} == {4}
    assert {"nurse", "kitten"} <= {row.token for row in terms}


def test_registered_model_supersedes_orphaned_terms_and_is_used_for_scoring(
    spark, tmp_path
):
    tables = corpora.edge_case_tables() | {"articles": corpora.make_themed_articles()}
    tables["model_terms"].append((9, "leftover", 1.0, [1.0]))
    tables["new_articles"] = [(1, None, "t", "spine splint", "bone joint cast")]
    folder = corpora.write_tables(tmp_path, **tables)
    registry_dir = str(tmp_path / "models")
    terms = training.register_trained_model(
        spark, folder, model_dir=registry_dir
    ).collect()
    assert {row.model_id for row in terms} == {10}
    assert "leftover" not in {row.token for row in terms}
    for model_dir, category in ((None, "pets"), (registry_dir, "medicine")):
        scored_df = stored_models.score_with_stored_model(
            spark, folder, model_dir=model_dir
        )
        assert scored_df.first().predicted == category


def test_thousands_of_classes_can_be_trained_stored_and_scored(
    spark, labelled, odd_dir, tmp_path
):
    train_df = labelled(
        *[(f"x{n // 45} y{n % 45}", f"class {n}") for n in range(2_001)]
    )
    model = TrainingSet.learn(train_df, []).fit(max_iterations=5)
    copy_models(spark, odd_dir, str(tmp_path))
    add_model_version(spark, str(tmp_path), model)
    sample_df = train_df.filter("endswith(categoria, '00')")
    scored_df = StoredModel.load(spark, str(tmp_path)).score(sample_df, ["categoria"])
    assert_same_rows(scored_df, model.predict(sample_df).select(scored_df.columns))
    assert scored_df.filter("predicted = categoria").count() == 20


def test_monitoring_jobs_read_logged_predictions(spark, themed_dir, scored, tmp_path):
    log_df = training.log_held_out_predictions(
        spark, themed_dir, model_id=7, log_dir=str(tmp_path)
    )
    rows = log_df.collect()
    assert_same_rows(
        log_df.select("row_id", "predicted"), [(r[0], r[3]) for r in held_out(scored)]
    )
    train_classes = {row.categoria for row in scored if row.split == "train"}
    for row in rows:
        exp_logits = np.exp(np.array(row.raw_prediction) - max(row.raw_prediction))
        assert row.probabilities == pytest.approx(exp_logits / exp_logits.sum())
        assert row.prediction == exp_logits.argmax()
        assert (row.label == row.prediction) == (row.categoria == row.predicted)
        assert (row.label is None) == (row.categoria not in train_classes)
    confusion_df = monitoring.confusion_matrix(spark, str(tmp_path))
    assert_same_rows(
        confusion_df, [(7, *cell) for cell in confusion_by_index(log_df).collect()]
    )
    is_correct = [row.label == row.prediction for row in rows if row.label is not None]
    metrics = monitoring.prediction_metrics(spark, str(tmp_path)).first()
    assert metrics.accuracy == pytest.approx(np.mean(is_correct))


def test_customising_stages_does_not_mutate_default_pipeline(model, examples):
    default = build_default_stages()
    custom = default.add("rarity", IDF(), after="counts").replace("model", NaiveBayes())
    assert list(custom.stages) == ["tokens", "counts", "rarity", "scaling", "model"]
    train_df = examples.filter("split = 'train'")
    assert accuracy(custom.fit(train_df).predict(examples).collect()) > 0.8

    default_model = default.fit(train_df)
    assert (default_model.labels, default_model.vocabulary) == (
        model.labels,
        model.vocabulary,
    )
    assert default_model.losses[:5] == pytest.approx(model.losses[:5])
    with pytest.raises(KeyError):
        default.replace("rarity", IDF())


def test_streaming_predictions_match_batch(spark, model, examples, tmp_path):
    examples.write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(examples.schema).parquet(str(tmp_path / "in"))
    writer = model.predict(stream_df).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "at")
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), model.predict(examples))


def test_prediction_is_null_only_for_submissions_without_content(spark, themed_dir):
    rows = sorted(training.categorize_new_articles(spark, themed_dir).collect())
    assert [row.submission_id for row in rows] == [1, 2, 3, 4, 5, 6, 7]
    assert [row.submission_id for row in rows if row.predicted is None] == [2, 5]
    assert [row.submission_id for row in rows if row.probability is None] == [2, 5]
    assert tuple(rows[-1]) == (7, "Long", "pets", 1.0)


def test_token_importance_is_mean_absolute_coefficient(spark, model):
    weights = np.abs(model.regression.coefficientMatrix.toArray()).mean(axis=0)
    weight_by_token = dict(zip(model.vocabulary, weights, strict=True))
    top_tokens = sorted(influential_tokens(model.term_table(spark), top_k=10).collect())
    assert [row.weight for row in top_tokens] == pytest.approx(
        sorted(weights, reverse=True)[:10]
    )
    assert all(
        row.weight == pytest.approx(weight_by_token[row.token]) for row in top_tokens
    )
    assert influential_tokens(model.term_table(spark), top_k=0).isEmpty()


def test_explain_classifier_returns_top_20_tokens_without_stop_words(spark, themed_dir):
    top_tokens = sorted(training.explain_classifier(spark, themed_dir).collect())
    assert [row.token_rank for row in top_tokens] == list(range(1, 21))
    assert not {"the", "of", "and"} & {row.token for row in top_tokens}


def test_loss_starts_at_class_prior_baseline_and_never_increases(
    spark, themed_dir, scored
):
    history = sorted(training.training_loss_history(spark, themed_dir).collect())
    iterations, losses, executed = zip(*history, strict=True)
    priors = np.array(list(Counter(row.categoria for row in scored).values())) / len(
        scored
    )
    assert iterations == tuple(range(101))
    assert -(priors * np.log(priors)).sum() <= losses[0] <= math.log(len(priors))
    assert list(losses) == sorted(losses, reverse=True)
    assert 0 <= losses[-1] < losses[0] / 2
    assert list(executed) == sorted(executed, reverse=True)
    assert set(losses[sum(executed) - 1 :]) == {losses[-1]}


@pytest.mark.parametrize("folder", ["themed_dir", "tiny_dir"])
def test_regularised_fit_converges_to_optimum(spark, request, folder):
    folder = request.getfixturevalue(folder)
    labels = {
        name: label for label, name, _ in run_sql(folder, features_sql.LABEL_INDEX)[1]
    }
    terms = {
        index: token for index, token, *_ in run_sql(folder, features_sql.VOCABULARY)[1]
    }
    articles = run_sql(folder, features_sql.MODEL_INPUT)[1]
    index_by_row_id = {row_id: i for i, (row_id, *_) in enumerate(articles)}
    x = np.zeros((len(articles), len(terms) + 1))
    x[:, -1] = 1
    for row_id, term_index, value in run_sql(folder, features_sql.SCALED_TERM_VECTORS)[
        1
    ]:
        x[index_by_row_id[row_id], term_index] = value

    weights = np.full((len(terms) + 1, len(labels)), np.nan)
    for row in training.fit_penalized_classifier(spark, folder).collect():
        assert (labels[row.categoria], terms.get(row.term_index)) == (
            row.label,
            row.token,
        )
        weights[row.term_index, row.label] = row.coefficient

    exp_logits = np.exp(x @ weights)
    y_true = np.eye(len(labels))[[labels[category] for _, category, _ in articles]]
    gradient = (
        x.T
        @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - y_true)
        / len(articles)
    )
    gradient[:-1] += 0.1 * weights[:-1]
    assert np.abs(gradient).max() <= 1e-3
    assert weights[-1].sum() == pytest.approx(0, abs=1e-9)


def test_max_gradient_detects_unconverged_fit(examples):
    training_set = TrainingSet.learn(examples)
    assert (
        training_set.steepest_slope(
            training_set.fit(penalty=0.1, max_iterations=1), 0.1
        )
        > 1e-2
    )
    converged_model = training_set.fit_to_optimum(penalty=0.1, max_slope=1e-6)
    assert training_set.steepest_slope(converged_model, 0.1) <= 1e-6


def test_fit_converges_with_long_mislabelled_articles(labelled, tmp_path):
    # Synthetic data. At the optimum, P(label) for the long articles underflows (below 1e-324).
    texts = {label: " ".join(f"{label}{n}" for n in range(100)) for label in "ab"}
    inliers = [(texts[label], label) for label in "ab"]
    outliers = [
        (" ".join([texts[label]] * 700), mislabel) for label, mislabel in ("ab", "ba")
    ]
    model = TrainingSet.learn(labelled(*inliers * 5_000, *outliers), []).fit_to_optimum(
        penalty=0.1
    )

    repeats = np.array([5_000, 5_000, 1, 1])
    term_mask = np.array(
        [[token[0] == label for token in model.vocabulary] for label in "ab"]
    )
    counts = np.vstack([term_mask, 700 * term_mask])
    x = np.c_[
        counts / np.repeat(counts, repeats, axis=0).std(axis=0, ddof=1), np.ones(4)
    ]
    regression = model.regression
    weights = np.c_[
        regression.coefficientMatrix.toArray(), regression.interceptVector.toArray()
    ].T
    logits = x @ weights
    probabilities = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
    gradient = x.T * repeats @ (probabilities - np.eye(2)[[0, 1, 1, 0]]) / repeats.sum()
    gradient[:-1] += 0.1 * weights[:-1]
    assert probabilities[2, 1] == probabilities[3, 0] == 0
    assert np.abs(gradient).max() <= 1e-3
    assert weights[-1].sum() == pytest.approx(0, abs=1e-9)

    model.save(str(tmp_path / "model"))
    scored_df = TextClassifier.load(str(tmp_path / "model")).predict(
        labelled(inliers[0])
    )
    assert scored_df.first().probabilities == pytest.approx(probabilities[0])


def test_class_weighting_removes_majority_class_bias(labelled):
    df = labelled(*[("same", "large")] * 9, ("same", "small"))
    training_set = TrainingSet.learn(df)
    baseline, balanced = (
        training_set.fit(balanced=on).predict(df).first() for on in (False, True)
    )
    assert baseline.probabilities == pytest.approx([0.9, 0.1], abs=1e-3)
    assert balanced.probabilities == pytest.approx([0.5, 0.5], abs=1e-3)


@pytest.mark.parametrize("binary", [False, True])
def test_single_class_is_predicted_with_probability_one(spark, labelled, binary):
    model = TrainingSet.learn(labelled(("a b", "only"))).fit(binary=binary)
    scored_df = model.predict(labelled(("b c", "other"), (None, None)))
    assert rows_of(scored_df.select("predicted", "probability")) == [("only", 1.0)] * 2
    assert rows_of(model.class_table(spark)) == [(0, "only", 0.0)]


def test_empty_vocabulary_predicts_majority_class(spark, labelled):
    df = labelled(("the", "a"), ("of", "b"), ("of the", "b"))
    model = TrainingSet.learn(df).fit_to_optimum(penalty=0.1)
    assert rows_of(model.predict(df).select("predicted")) == [("b",)] * 3
    assert model.term_table(spark).isEmpty()


def test_training_without_labelled_rows_raises(labelled):
    with pytest.raises(ValueError, match="no labelled rows"):
        TrainingSet.learn(labelled(("text", None)))


def test_binary_classifier(spark, themed_dir):
    rows = training.two_class_classifier(spark, themed_dir).collect()
    assert {row.categoria for row in rows} == {"medicine", "research"}
    assert all(
        (row.predicted == "medicine") == (row.medicine_probability > 0.5)
        for row in rows
    )
    assert accuracy(rows) > 0.9


@pytest.mark.parametrize(
    ("target", "other", "chance"), [("pets", "x", 1.0), ("x", "pets", 0.0)]
)
def test_binary_classifier_with_one_class_missing(
    spark, odd_dir, target, other, chance
):
    scored_df = training.two_class_classifier(
        spark, odd_dir, target=target, other=other
    )
    assert {tuple(row)[-2:] for row in scored_df.collect()} == {(chance, "pets")}


def test_classifies_table_with_custom_column_names(spark, themed_dir, tmp_path):
    folder = corpora.write_tables(tmp_path, stop_words=[])
    notes_df = read_table(spark, themed_dir, "articles").select(
        col("row_id").alias("note_id"),
        col("documents").alias("body"),
        col("categoria").alias("desk"),
    )
    notes_df.write.parquet(f"{folder}/notes.parquet")
    rows = training.classify_any_corpus(
        spark,
        folder,
        table="notes",
        id_col="note_id",
        text_col="body",
        label_col="desk",
    ).collect()
    assert len(rows) == notes_df.drop("note_id").dropna().distinct().count()
    assert accuracy(rows, "desk") > 0.85
