"""Tests for balanced sampling, train/test splits and cross-validation folds."""

import csv
import math
from collections import Counter

import pytest

from shelfmark.operators import sampling
from tests.comparing import assert_same_rows, rows_of


@pytest.fixture
def corpus(articles):
    categories = ["alpha"] * 50 + ["beta"] * 3 + ["Beta", "", None]
    return articles(
        *[(f"t{i}", "s", None, category) for i, category in enumerate(categories)]
    )


@pytest.mark.parametrize("with_ids", [True, False])
def test_sample_sizes_are_exact_under_any_partitioning(corpus, with_ids):
    corpus = corpus if with_ids else corpus.drop("row_id")
    sample_df = sampling.balanced_sample(corpus, 5)
    sizes = {"alpha": 5, "beta": 3, "Beta": 1}
    expected = [
        (category, i + 1) for category, size in sizes.items() for i in range(size)
    ]
    assert_same_rows(sample_df.select("categoria", "draw"), expected)
    assert_same_rows(sampling.balanced_sample(corpus.repartition(7), 5), sample_df)
    assert rows_of(sampling.balanced_sample(corpus, 5, seed=1)) != rows_of(sample_df)


def test_duplicates_are_sampled_proportionally(articles):
    rows = [("hub", "s", "d", "c")] * 2_000 + [
        (f"t{i}", "s", "d", "c") for i in range(2_000)
    ]
    sample = sampling.balanced_sample(articles(*rows), 1_200).collect()
    assert sorted(row.draw for row in sample) == list(range(1, 1_201))
    assert len({row.row_id for row in sample}) == 1_200
    assert abs(sum(row.title == "hub" for row in sample) - 600) < 60


def test_duplicates_are_sampled_proportionally_without_row_ids(spark):
    df = spark.range(30_000).selectExpr(
        "'c' AS categoria", "if(id < 10000, -1, id) AS title"
    )
    title_counts = Counter(
        row.title for row in sampling.balanced_sample(df, 600).collect()
    )
    assert title_counts.total() == 600
    assert abs(title_counts.pop(-1) - 200) < 40
    assert set(title_counts.values()) == {1}


def test_written_sample_is_sorted_and_overwrites_previous_output(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "shelfmark")
    lines = [f"{i},t{i},s,d,{'beta' if i < 3 else 'alpha'}" for i in range(8)]
    (tmp_path / "full.csv").write_text(
        "\n".join(["idx,title,summary,documents,categoria", *lines])
    )
    for size in (4, 2):
        sample = sampling.write_balanced_sample(
            spark,
            str(tmp_path / "full.csv"),
            str(tmp_path / "sample"),
            rows_per_category=size,
            seed=1,
            source_format="csv",
        )
    files = sorted((tmp_path / "sample").glob("*.csv"))
    written_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert list(written_rows[0]) == ["title", "summary", "documents", "categoria"]
    assert [row["categoria"] for row in written_rows] == [
        "alpha",
        "alpha",
        "beta",
        "beta",
    ]
    assert sample.sizes.collect() == [("alpha", 2), ("beta", 2)]
    assert "Sampled 3 rows of 'beta'" in caplog.text


def test_sampling_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="missing"):
        sampling.write_balanced_sample(
            spark, str(tmp_path / "missing"), str(tmp_path / "sample")
        )


def test_split_is_disjoint_complete_and_deterministic(spark):
    df = spark.range(10_000).toDF("row_id")
    train, test = map(rows_of, sampling.get_train_test_sets(sampling.assign_split(df)))
    assert sorted(row_id for row_id, _ in train + test) == list(range(10_000))
    assert abs(len(test) - 2_000) < 2 * math.sqrt(10_000)
    assert_same_rows(sampling.assign_split(df.repartition(3)), train + test)


def test_split_uses_column_values_without_row_ids(corpus):
    df = corpus.drop("row_id")
    assert_same_rows(
        sampling.assign_split(df.repartition(4)), sampling.assign_split(df)
    )


def test_folds_divide_training_rows_evenly(spark):
    train_df, _ = sampling.get_train_test_sets(
        sampling.assign_split(spark.range(15_000).toDF("row_id"))
    )
    sizes = Counter(row.fold for row in sampling.assign_folds(train_df, 4).collect())
    assert sorted(sizes) == [0, 1, 2, 3]
    assert all(abs(size - 3_000) < 200 for size in sizes.values())
