"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfmark.llm import shingles
from shelfmark.llm.arrays import RaggedArray
from shelfmark.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from shelfmark.llm.prefix_tree import PrefixTree
from shelfmark.llm.queries import jaccard_components
from shelfmark.llm.queries_sql import JACCARD_COMPONENTS_SQL
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.graphs import compute_degrees_and_components

DOCUMENTS_SCHEMA = "doc_id long, text string"


def get_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {b" ".join(words[start : start + width]) for start in starts}


def brute_force_jaccard_clusters(
    rows: list[tuple], width: int = 5, percent: int = 75
) -> list[tuple]:
    sets = [get_shingles(text, width) for _, text in rows]
    edges = [
        (left, right)
        for left, right in combinations(range(len(rows)), 2)
        if (overlap := len(sets[left] & sets[right]))
        and 100 * overlap >= percent * (len(sets[left]) + len(sets[right]) - overlap)
    ]
    node_stats = compute_degrees_and_components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingle_set), component_id, degree)
        for (doc_id, _), shingle_set, (degree, component_id) in zip(
            rows, sets, node_stats, strict=True
        )
    ]


def words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate synthetic near-duplicate documents using small edits and shared boilerplate."""
    rng = random.Random(seed)
    texts = [
        [f"w{rng.randrange(400)}" for _ in range(size)]
        for size in (3, 6, 12, 30, 60, 90)
    ]
    while len(texts) < 260:
        text = list(rng.choice(texts))
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(
            [[], [], [f"n{rng.randrange(9)}"], words(900, 912).split()]
        )
        text[position : position + rng.randrange(3)] = inserted
        texts.append(text)
    return list(
        zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_prefix_tree_matches_brute_force(percent):
    rng = np.random.default_rng(percent)
    membership = rng.random((150, 9)) < np.linspace(0.9, 0.2, 9)
    weights = rng.integers(1, 6, 9)
    sizes = membership @ weights + rng.integers(0, 2, 150) + ~membership.any(axis=1)
    sets = RaggedArray.of_lengths(np.nonzero(membership)[1], membership.sum(axis=1))
    overlaps = (membership * weights) @ membership.T
    expected = 100 * overlaps >= percent * (np.add.outer(sizes, sizes) - overlaps)
    assert (
        PrefixTree(sets, sizes, weights).similar(sets, sizes, percent) == expected
    ).all()


@pytest.mark.parametrize(
    ("width", "percent", "block_sets"), [(5, 75, 512), (5, 75, 7), (2, 50, 20)]
)
def test_near_duplicate_clusters_match_brute_force(
    table, many_partitions, width, percent, block_sets
):
    rows = generate_near_duplicates(block_sets)
    result_df = find_similar_documents(
        table(DOCUMENTS_SCHEMA, rows),
        shingle_words=width,
        percent=percent,
        block_sets=block_sets,
    )
    assert_same_rows(result_df, brute_force_jaccard_clusters(rows, width, percent))


def test_skipping_connected_documents_preserves_components(table):
    rows = generate_near_duplicates(3)
    deduped_df = drop_near_duplicates(
        table(DOCUMENTS_SCHEMA, rows), block_sets=4
    ).select("doc_id")
    assert_same_rows(
        deduped_df,
        {
            (component_id,)
            for _, _, component_id, _ in brute_force_jaccard_clusters(rows)
        },
    )


def test_similarity_threshold_is_inclusive(documents):
    texts = [words(0, 7), words(0, 8), words(100, 178), words(100, 203)]
    expected = [(0, 3, 0, 1), (1, 4, 0, 1), (2, 74, 2, 0), (3, 99, 3, 0)]
    assert_same_rows(find_similar_documents(documents(texts)), expected)


EDGE_CASE_ROWS = [
    *enumerate(
        [
            None,
            None,
            "",
            " \n",
            "A b",
            "a\x0bB ",
            "É",
            "é",
            "a\u00a0b",
            "x " * 9,
            "x " * 5,
        ]
    ),
    (20, words(0, 30_000)),
    (21, words(1_000, 31_000)),
    (None, "no id but a twin"),
    (22, "no id but a twin"),
    (None, "nameless pair"),
    (None, "nameless  pair"),
    (None, "nameless and alone"),
    (23, "one id"),
    (23, "two texts"),
    *[(24, "a repeated row")] * 3,
    *[(100 + i, "a hot group of copies") for i in range(300)],
]


def test_handles_edge_case_rows(table):
    docs_df = table(DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(["row", "key", "token"], lit(0))
    )
    assert_same_rows(
        find_similar_documents(docs_df), brute_force_jaccard_clusters(EDGE_CASE_ROWS)
    )


def test_deduplication_keeps_one_row_per_cluster(table, no_broadcast):
    docs_df = table(DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(["key", "_work0"], lit("mine"))
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [0, 1, 2, 3, 4, 6, 7, 8, 9, 20, 22, None, None, 23, 23, 24, 100]
    assert_same_rows(
        deduped_df.drop("text"), [(doc_id, "mine", "mine") for doc_id in expected_ids]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(documents, texts):
    assert_same_rows(
        find_similar_documents(documents(texts)),
        brute_force_jaccard_clusters(list(enumerate(texts))),
    )


def test_report_matches_all_pairs_sql(spark, data_dir, monkeypatch):
    monkeypatch.setattr(shingles, "_BYTES_AT_ONCE", 50_000)
    assert_matches_sql(
        jaccard_components(spark, data_dir), data_dir, JACCARD_COMPONENTS_SQL
    )
