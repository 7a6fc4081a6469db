"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql.functions import lit

from shelfmark.llm.decontamination import find_contamination
from shelfmark.llm.queries import benchmark_contamination
from shelfmark.operators.bounds import BROADCAST_SETTING
from tests.comparing import assert_same_rows

DOCUMENTS = "doc_id long, text string"
BENCHMARK = "item_id long, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination_report(
    documents: list[tuple], items: list[tuple]
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    report = []
    for doc_id, text in documents:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                contaminated,
            )
        )
    return report


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def generate_random_tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)

    def generate_text(n_words: int) -> str:
        words = rng.choices(["a", "A", "b", "c", "É", "é", "x\u00a0y", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [
        (size, generate_text(size)) for size in (0, 3, 4, 5, 9, 12, 13, 14, 30, 100)
    ]
    items += [
        (None, "nameless item"),
        (30, "again"),
        (2, None),
        (11, items[8][1]),
        items[7],
    ]
    texts = [
        generate_text(rng.randrange(60)) + (rng.choice(items)[1] or "")
        for _ in range(80)
    ]
    texts += [None, "", "?!", items[9][1][:120], generate_text(20_000) + items[8][1]]
    return [*enumerate(texts), (None, texts[0]), (1, texts[1]), (1, texts[2])], items


def test_handles_edge_case_rows_and_short_items(table):
    rows, items = generate_random_tables()
    result = find_contamination(table(DOCUMENTS, rows), table(BENCHMARK, items))
    assert_same_rows(result.report(), brute_force_contamination_report(rows, items))


def test_benchmark_over_broadcast_limit_is_searched_in_shards(spark, table):
    rows, items = generate_random_tables()
    spark.conf.set(BROADCAST_SETTING, "9000")
    try:
        report = find_contamination(
            table(DOCUMENTS, rows), table(BENCHMARK, items)
        ).report()
    finally:
        spark.conf.unset(BROADCAST_SETTING)
    assert_same_rows(report, brute_force_contamination_report(rows, items))


def test_drops_documents_at_five_percent_overlap(documents, table):
    passage = make_numbered_words("q", 13)
    texts = [f"{passage} {make_numbered_words('w', n)}" for n in (247, 248)] + [
        make_numbered_words("q", 12),
        None,
    ]
    conflicting_columns = dict.fromkeys(
        ["key", "words", "hit_words", "_work0"], lit("mine")
    )
    docs = documents(texts).withColumns(conflicting_columns)
    clean_docs = find_contamination(
        docs, table(BENCHMARK, [(1, passage)])
    ).without_documents()
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs, docs.filter("doc_id > 0"))


def test_removes_matched_spans_and_preserves_remaining_text(documents, table):
    texts = [
        "(Keep this: SECRET, answer! And\tthis.) secret answer",
        "Secret answer.",
        "Ok",
        None,
    ]
    result = find_contamination(
        documents(texts), table(BENCHMARK, [(1, "secret answer")])
    )
    expected = ["(Keep this: And\tthis.) ", "", "Ok", None]
    assert_same_rows(result.without_spans(), enumerate(expected))


def test_handles_empty_tables(documents, table):
    result = find_contamination(documents(["a b"]), table(BENCHMARK, []))
    assert_same_rows(result.report(), [(0, 2, 0, [], False)])
    assert (
        find_contamination(documents([]), table(BENCHMARK, [(1, "a")])).report().count()
        == 0
    )


def test_report_matches_brute_force_search(spark, data_dir, given_rows):
    rows = [(row["doc_id"], row["text"]) for row in given_rows("documents")]
    items = [(row["item_id"], row["text"]) for row in given_rows("benchmark")]
    expected = [
        (
            *fields,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *fields, ids, contaminated in brute_force_contamination_report(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, data_dir), expected)
