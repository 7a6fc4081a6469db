"""Tests that compare sketch-based estimates with exact results."""

from collections import defaultdict

import pytest

from shelfmark.operators.estimates import estimate_frequent_tokens
from shelfmark.plans import estimates
from shelfmark.plans.inputs_sql import COMPLETE, LENGTHS, TOKEN_COUNTS, build_query
from tests.comparing import rows_of, run_sql


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact_counts(folder):
    counts = defaultdict(dict)
    for category, token, count in run_sql(
        folder, build_query(TOKEN_COUNTS, "FROM counts")
    )[1]:
        counts[category][token] = count
    return counts


def assert_estimates_close(estimated, exact):
    """Compare (category, total, distinct count) rows, allowing error only in the distinct count."""
    estimated, exact = rows_of(estimated), rows_of(exact)
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, total, estimate), (_, _, expected) in zip(estimated, exact, strict=True):
        assert 1 <= estimate <= total
        assert abs(estimate - expected) <= max(0.05 * expected, 2)


def test_distinct_articles(spark, folder):
    sql = f"""
        SELECT categoria, count(*), count(DISTINCT (title, summary, documents))
        FROM articles WHERE {COMPLETE} GROUP BY ALL
    """
    assert_estimates_close(
        estimates.approx_distinct_articles(spark, folder), run_sql(folder, sql)[1]
    )


def test_vocabulary_size(spark, folder):
    exact = [
        (name, sum(freq.values()), len(freq))
        for name, freq in exact_counts(folder).items()
    ]
    assert_estimates_close(estimates.approx_vocabulary_size(spark, folder), exact)


def test_length_quantiles(spark, folder):
    sql = "SELECT categoria, list_sort(list(documents_len)) FROM lengths GROUP BY ALL"
    lengths = dict(run_sql(folder, build_query(LENGTHS, sql))[1])
    quantiles = estimates.approx_length_quantiles(spark, folder).collect()
    assert len(quantiles) == 6 * len(lengths)
    for category, pct, length in quantiles:
        n_rows = len(lengths[category])
        ranks = [
            rank
            for rank, value in enumerate(lengths[category], start=1)
            if value == length
        ]
        assert min(abs(rank - n_rows * pct / 100) for rank in ranks) <= n_rows / 200 + 1


def test_top_tokens(spark, folder):
    ranked = defaultdict(list)
    for category, *entry in sorted(
        estimates.approx_top_tokens(spark, folder).collect()
    ):
        ranked[category].append(entry)
    counts = exact_counts(folder)
    assert ranked.keys() == counts.keys()
    for category, exact in counts.items():
        tol = 0.0002 * sum(exact.values())
        ranks, tokens, _ = zip(*ranked[category], strict=True)
        assert ranks == tuple(range(1, min(50, len(exact)) + 1))
        assert ranked[category] == sorted(
            ranked[category], key=lambda row: (-row[2], row[1])
        )
        assert all(
            abs(estimate - exact[token]) <= tol
            for _, token, estimate in ranked[category]
        )
        omitted_counts = [
            count for token, count in exact.items() if token not in tokens
        ]
        assert (
            max(omitted_counts, default=0)
            <= min(exact[token] for token in tokens) + 2 * tol
        )


def test_sketch_at_capacity_still_returns_top_k_tokens(articles):
    long_tail = " ".join(f"w{i}" for i in range(2_000))
    df = articles(
        ("t", "s", long_tail, "even"), ("t", "s", "a b c " * 900 + long_tail, "peaked")
    )
    top_tokens_df = estimate_frequent_tokens(df, [], top_k=3, error=0.05)
    plan = top_tokens_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and "LogicalRDD" not in plan
    rows = sorted(top_tokens_df.collect())
    uniform_tokens = sorted({row.token for row in rows[:3]} & set(long_tail.split()))
    assert rows[:3] == [
        ("even", rank, uniform_tokens[rank - 1], 1) for rank in (1, 2, 3)
    ]
    assert {row.token for row in rows[3:]} == {"a", "b", "c"}
    assert all(abs(row.estimate - 900) <= 0.05 * 4_700 for row in rows[3:])
