"""Tests for model comparison and tuning jobs, and the end-to-end CSV-to-report pipeline."""

from itertools import product

import pytest
from pyspark.sql.functions import udf

from shelfmark import analysis
from shelfmark.models import training
from shelfmark.models.classifier import TextClassifier
from shelfmark.models.experiments import (
    Hyperparameters,
    evaluate_model,
    tune_hyperparameters,
)
from shelfmark.models.training import TrainingSet
from shelfmark.operators.sampling import assign_folds
from shelfmark.plans import experiments, inputs, overviews, overviews_sql
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.corpora import HEADER, make_themed_articles, write_tables


@pytest.fixture(scope="module")
def sizes(spark, themed_dir):
    examples = inputs.split_examples(spark, themed_dir)
    return examples.count(), examples.filter("split = 'test'").count()


def test_stop_words_appear_only_in_unfiltered_vocabulary(spark, themed_dir, sizes):
    filtered, unfiltered = sorted(
        experiments.stop_word_ablation(spark, themed_dir).collect()
    )
    assert filtered[:4] == ("filtered", *sizes, 0)
    assert unfiltered[:3] == ("unfiltered", *sizes)
    assert unfiltered.stop_terms >= 3
    assert min(filtered.accuracy, unfiltered.accuracy) > 0.85


def test_text_fields_are_evaluated_on_same_rows(spark, themed_dir, sizes):
    rows = sorted(experiments.text_field_comparison(spark, themed_dir).collect())
    assert [row[:3] for row in rows] == [
        (n, *sizes) for n in ("both", "documents", "summary")
    ]
    assert all(row.accuracy > 0.8 and row.f1 > 0.8 for row in rows)


def test_recall_is_null_iff_class_has_no_test_rows(spark, themed_dir, sizes):
    rows = experiments.class_weighted_classifier(spark, themed_dir).collect()
    assert (
        sum(row.documents_cnt for row in rows),
        sum(row.test_rows for row in rows),
    ) == sizes
    for metric in ("plain_recall", "balanced_recall"):
        assert all((row[metric] is None) == (row.test_rows == 0) for row in rows)
        assert (
            sum(row[metric] * row.test_rows for row in rows if row.test_rows)
            > 0.85 * sizes[1]
        )


def test_only_best_hyperparameters_are_evaluated_on_test_set(
    spark, themed_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    rows = sorted(
        experiments.tune_classifier(spark, themed_dir, model_path=model_path).collect()
    )
    param_grid = [(1, 1_000, 0.0), (2, 1_000, 0.1), (3, 10_000, 0.0), (4, 10_000, 0.1)]
    best = max(rows, key=lambda row: row.cv_f1)
    assert [row[:3] for row in rows] == param_grid
    assert [row for row in rows if row.chosen] == [best]
    assert [row for row in rows if row.test_accuracy is not None] == [best]
    assert best.test_accuracy > 0.85
    test_df = inputs.split_examples(spark, themed_dir).filter("split = 'test'")
    reloaded_accuracy = (
        evaluate_model(TextClassifier.load(model_path), test_df).first().accuracy
    )
    assert [row.test_accuracy for row in rows if row.chosen] == [reloaded_accuracy]


def test_tuning_selects_vocab_size_that_separates_classes(spark, themed_dir):
    train_df = inputs.split_examples(spark, themed_dir)
    tuning = tune_hyperparameters(
        train_df, [], vocab_sizes=[1, 60], penalties=[0.1], folds=2
    )
    assert tuning.chosen == Hyperparameters(60, 0.1)
    assert len(tuning.model.vocabulary) == 60


def test_larger_param_grid_does_not_add_text_scans(spark, themed_dir):
    examples = inputs.split_examples(spark, themed_dir)
    reads = spark.sparkContext.accumulator(0)
    tracked_df = examples.withColumn(
        "content", udf(lambda text: reads.add(1) or text)("content")
    )
    tune_hyperparameters(tracked_df, [], vocab_sizes=[9], penalties=[1.0], folds=2)
    baseline_reads = reads.value
    tuning = tune_hyperparameters(
        tracked_df, [], vocab_sizes=[5, 9], penalties=[1.0], folds=2
    )
    assert reads.value == 2 * baseline_reads

    fold_dfs = [assign_folds(examples, 2).filter(f"fold = {fold}") for fold in range(2)]
    f1_scores = [
        evaluate_model(TrainingSet.learn(train, [], vocab_size=5).fit(penalty=1.0), val)
        .first()
        .f1
        for train, val in (fold_dfs, fold_dfs[::-1])
    ]
    assert tuning.scores[Hyperparameters(5, 1.0)] == pytest.approx(sum(f1_scores) / 2)


@pytest.mark.parametrize(("penalty", "iterations"), [(0.0, 12), (0.1, 100)])
def test_packed_fit_matches_spark_ml_at_each_iteration(
    spark, themed_dir, monkeypatch, penalty, iterations
):
    examples = inputs.split_examples(spark, themed_dir)
    training_set = TrainingSet.learn(examples.repartition(3))
    expected = training_set.fit(penalty=penalty, max_iterations=iterations)
    monkeypatch.setattr(training, "_MIN_ROWS_TO_PACK", 1)
    monkeypatch.setattr(training, "_MIN_PACKED_ROWS_PER_TASK", 1)
    monkeypatch.delattr(training, "LogisticRegression")
    packed = training_set.fit(penalty=penalty, max_iterations=iterations)
    assert packed.losses == pytest.approx(expected.losses)
    assert packed.weights == pytest.approx(expected.weights, abs=1e-6)
    preds = [
        model.predict(examples).select("row_id", "predicted")
        for model in (packed, expected)
    ]
    assert_same_rows(*preds)


def test_full_analysis_summarises_ingested_corpus(spark, data_dir):
    summary_df = overviews.full_analysis_run(spark, data_dir)
    profile_df = summary_df.select(summary_df.columns[:4])
    assert_matches_sql(profile_df, data_dir, overviews_sql.DELIVERED_CORPUS_PROFILE)
    rows = summary_df.collect()
    assert (
        sum(row.test_rows for row in rows)
        == sum(row.predicted_rows for row in rows)
        > 0
    )
    assert all(
        row.test_correct <= min(row.test_rows, row.predicted_rows) for row in rows
    )


def test_duplicates_created_by_cleaning_are_assigned_to_splits_independently(
    spark, tmp_path
):
    variants = [
        "".join(letters) for letters in product(*zip("abcdefghi", "ABCDEFGHI"))
    ][:400]
    test_row_counts = set()
    for n_files in (1, 3):
        shards = [
            [f"0,t,s,{text},c" for text in variants[n::n_files]] for n in range(n_files)
        ]
        files = [
            (n, "dump.csv", "\n".join([HEADER, *lines]))
            for n, lines in enumerate(shards)
        ]
        folder = write_tables(tmp_path, dump_files=files, stop_words=[])
        test_row_counts.add(
            overviews.full_analysis_run(spark, folder).first().test_rows
        )
    [count] = test_row_counts
    assert 40 <= count <= 120


def test_rerun_reuses_ingested_data_and_produces_same_reports(spark, tmp_path):
    lines = [",".join(map(str, row)) for row in make_themed_articles()]
    records = [HEADER, *lines, *lines, "1,t,s,once,rare", "2,t"]
    (tmp_path / "dump.csv").write_text("\n".join(records))
    initial_reports = analysis.run_analysis(
        spark, str(tmp_path / "dump.csv"), str(tmp_path / "out")
    )
    summary = analysis.summarize_reports(initial_reports).collect()
    assert [row.categoria for row in summary if row.top_token is None] == ["rare"]

    rerun_reports = analysis.run_analysis(
        spark, str(tmp_path / "gone"), str(tmp_path / "out")
    )
    assert_same_rows(analysis.summarize_reports(rerun_reports), summary)
    assert {path.name for path in (tmp_path / "out" / "reports").iterdir()} == set(
        rerun_reports
    )
    assert rows_of(rerun_reports["row_counts"]) == [(482, 241)]
    assert rerun_reports["metrics"].first().accuracy > 0.95
    assert rerun_reports["influential_tokens"].count() == 20
