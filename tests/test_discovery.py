"""Test subtopics with brute-force k-means checks, and topic models on well-separated topics."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfmark.models import kmeans, subtopics
from shelfmark.models.features import count_terms, learn_vocabulary
from shelfmark.models.topics import find_topics
from shelfmark.plans import discovery, features_sql, inputs
from tests import corpora
from tests.comparing import assert_same_rows, run_sql


def load_unit_vectors(folder):
    rows = run_sql(folder, features_sql.TERM_COUNT_VECTORS)[1]
    vectors = {row_id: None for row_id, *_ in rows}
    for row_id, indices, counts in rows:
        if indices:
            vectors[row_id] = np.zeros(10_000)
            vectors[row_id][indices] = counts / np.linalg.norm(counts)
    return vectors


def assert_k_means(assignments, folder):
    vectors = load_unit_vectors(folder)
    assert sorted(row.row_id for row in assignments) == sorted(vectors)
    rows_by_category = defaultdict(list)
    for row in assignments:
        assert (
            (row.subtopic is None)
            == (row.distance is None)
            == (vectors[row.row_id] is None)
        )
        if row.subtopic is not None:
            rows_by_category[row.categoria].append(row)

    n_misassigned = 0
    for rows in rows_by_category.values():
        points = np.array([vectors[row.row_id] for row in rows])
        row_ids, cluster_ids = np.array(
            [(row.row_id, row.subtopic - 1) for row in rows]
        ).T
        vector_keys = [point.astype(np.float32).tobytes() for point in points]
        k = min(3, len(set(vector_keys)))
        assert set(cluster_ids) == set(range(k))
        assert len(set(zip(vector_keys, cluster_ids, strict=True))) == len(
            set(vector_keys)
        )
        sort_keys = [
            (-(cluster_ids == i).sum(), row_ids[cluster_ids == i].min())
            for i in range(k)
        ]
        assert sort_keys == sorted(sort_keys)

        centroids = [points[cluster_ids == i].mean(axis=0) for i in range(k)]
        distances = np.array(
            [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
        )
        assigned_distances = distances[cluster_ids, np.arange(len(rows))]
        assert [row.distance for row in rows] == pytest.approx(
            assigned_distances, abs=1e-7
        )
        n_misassigned += (distances.min(axis=0) < assigned_distances - 1e-9).sum()
    assert n_misassigned <= 0.01 * sum(map(len, rows_by_category.values()))


@pytest.mark.parametrize("folder", ["data_dir", "themed_dir", "odd_dir", "empty_dir"])
def test_subtopics_satisfy_k_means_invariants(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_k_means(
        discovery.cluster_category_subtopics(spark, folder).collect(), folder
    )


def test_proportional_counts_normalise_to_same_vector(spark, tmp_path):
    texts = ["x y y", "x y y " * 3, "x y y " * 7, "z"]
    rows = [(row_id, "t", "the", text, "c") for row_id, text in enumerate(texts)]
    folder = corpora.write_tables(
        tmp_path, articles=rows, stop_words=[("english", "the")]
    )
    expected = [(0, "c", 1, 0.0), (1, "c", 1, 0.0), (2, "c", 1, 0.0), (3, "c", 2, 0.0)]
    assert_same_rows(discovery.cluster_category_subtopics(spark, folder), expected)


def test_subtopics_are_independent_of_row_order_and_file_layout(
    spark, themed_dir, tmp_path
):
    tables = corpora.edge_case_tables()
    rows = (tables["articles"] + corpora.make_themed_articles())[::-1]
    for offset in range(3):
        corpora.add_file(tmp_path, "articles", rows[offset::3])
    reordered_dir = corpora.write_tables(tmp_path, stop_words=tables["stop_words"])
    assert_same_rows(
        discovery.cluster_category_subtopics(spark, reordered_dir),
        discovery.cluster_category_subtopics(spark, themed_dir),
    )


def test_category_batching_does_not_change_subtopics(spark, data_dir):
    examples = inputs.examples(spark, data_dir)
    vocabulary = learn_vocabulary(examples, inputs.model_stop_list(spark, data_dir))
    batched_df = subtopics.cluster_subtopics(
        count_terms(examples, vocabulary),
        len(vocabulary),
        centre_cells=5 * 3 * len(vocabulary),
    )
    assert_same_rows(batched_df, discovery.cluster_category_subtopics(spark, data_dir))


def test_category_batch_read_uses_partition_pruning(spark):
    rows = [(row_id, category, [0], [1.0]) for row_id, category in enumerate("abcde")]
    df = spark.createDataFrame(
        rows, ["row_id", "categoria", "term_indices", "term_counts"]
    )
    batch_df = subtopics.store_by_category_batch(df, 2)[0].filter("turn = 1")
    assert (
        "PartitionFilters: [isnotnull(turn" in batch_df._jdf.queryExecution().toString()
    )
    assert_same_rows(
        batch_df.select("categoria", "category_index"), [("c", 0), ("d", 1)]
    )


def test_empty_cluster_is_reinitialised(spark, odd_dir, monkeypatch):
    original_seed_centres = kmeans.seed_centres

    def seed_identical_centres(*args):
        seeds = original_seed_centres(*args)
        return seeds[:, :1] * seeds.any(axis=2, keepdims=True)

    monkeypatch.setattr(kmeans, "seed_centres", seed_identical_centres)
    assert_k_means(
        discovery.cluster_category_subtopics(spark, odd_dir).collect(), odd_dir
    )


def test_find_topics_detects_cross_category_contamination(articles):
    rows = [
        *[("t", "s", "cat dog kitten puppy " * 5, "pets")] * 60,
        *[("t", "s", "ward nurse dose fever " * 5, "medicine")] * 45,
        *[("t", "s", "cat dog kitten puppy " * 5, "medicine")] * 15,
        ("t", "s", "", "blank"),
    ]
    topics_df = find_topics(articles(*rows), [], topics=2, top_k=4)
    [flagged] = topics_df.filter("contaminates").collect()
    assert (flagged.main_category, flagged.categoria) == ("pets", "medicine")
    assert set(flagged.top_tokens) == {"cat", "dog", "kitten", "puppy"}
    assert flagged.share_of_category == pytest.approx(0.25, abs=0.05)


def generate_topic_corpus():
    """Generate five topics with filler and rare words; 20% of category "b" uses topic "a"."""
    rng, rows = random.Random(0), []
    for category, topic, size in [
        *zip("abcde", "abcde", (90, 60, 50, 40, 20)),
        ("b", "a", 15),
    ]:
        for _ in range(size):
            words = [f"{topic}word{rng.randrange(40)}" for _ in range(15)]
            words += [f"filler{rng.randrange(12)}" for _ in range(40)]
            words += [f"rare{rng.randrange(5_000)}" for _ in range(15)]
            rows.append((len(rows), "t", "s", " ".join(words), category))
    return [*rows, (len(rows), "t", "s", "unheard of", "lonely")]


def test_discover_topics_finds_injected_topic_regardless_of_partitioning(
    spark, tmp_path
):
    results = []
    for n_files in (1, 5):
        folder = tmp_path / str(n_files)
        for offset in range(n_files):
            corpora.add_file(
                folder, "articles", generate_topic_corpus()[offset::n_files]
            )
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_files)
        session.conf.set("spark.sql.files.minPartitionNum", n_files)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        data_dir = corpora.write_tables(folder, stop_words=[])
        results.append(discovery.discover_topics(session, data_dir).collect())
    assert_same_rows(*results)

    [flagged] = [row for row in results[0] if row.contaminates]
    assert (flagged.main_category, flagged.categoria, flagged.articles) == (
        "a",
        "b",
        15,
    )
    assert {token[:5] for token in flagged.top_tokens} == {"aword"}
    assert not any("filler" in token for row in results[0] for token in row.top_tokens)
    assert sum(row.articles for row in results[0]) == len(generate_topic_corpus())


def test_topic_shares_sum_to_one(spark, themed_dir):
    by_category, by_topic = Counter(), Counter()
    for row in discovery.discover_topics(spark, themed_dir).collect():
        by_category[row.categoria] += row.share_of_category
        by_topic[row.topic] += row.share_of_topic
    assert 6 <= len(by_topic.keys() - {None}) <= 15
    assert all(
        total == pytest.approx(1)
        for total in [*by_category.values(), *by_topic.values()]
    )
