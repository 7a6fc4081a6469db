"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfmark.llm.queries import BYTE_TOKENIZER
from shelfmark.llm.tables import held_out, get_tokenizer_path
from shelfmark.sources.storage import store

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, key string, ids int"


def generate_text(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "tu"], k=3)) for _ in range(n_words)
    )


@pytest.fixture
def folder(table, tmp_path) -> str:
    benchmark = table(
        "item_id long, text string", [(1, generate_text(9, 20)), (None, None)]
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_expected_rows(spark, table, folder):
    texts = {
        1: generate_text(1),
        2: None,
        3: "12345 !!!",
        4: generate_text(1).upper(),
        5: f"{generate_text(1)} kaka",
        6: f"{generate_text(6)} {generate_text(9, 20)}",
        7: f"{generate_text(7, 30_000)} {generate_text(9, 20)}",
        8: f"{generate_text(8)} someone@mail.example",
        None: generate_text(10),
    }
    rows = [
        (doc_id, text, doc_id and "ka", len(text or ""), "s", "k", 0)
        for doc_id, text in texts.items()
    ]
    docs = table(DOCUMENT_SCHEMA, rows + rows[:1])
    expected_by_stage = [
        [1, 1, 4, 5, 6, 7, 8, None],
        [1, 6, 7, 8, None],
        *[[1, 7, 8, None]] * 3,
    ]
    results = []
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=True
    ):
        docs = store(stage(spark, docs, folder), name)
        results.append(sorted(docs.collect(), key=lambda row: row.doc_id or 99))
        assert [row.doc_id for row in results[-1]] == expected_ids, name

    assert all(tuple(row) in rows for stage_rows in results[:3] for row in stage_rows)
    masked_text = f"{generate_text(8)} [EMAIL]"
    changed_rows = [tuple(row) for row in results[3] if tuple(row) not in rows]
    assert changed_rows == [(8, masked_text, "ka", len(masked_text), "s", "k", 0)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    assert [row.ids for row in results[4]] == [
        tokenizer.encode(row.text).ids for row in results[3]
    ]


def test_language_identification_trains_on_all_labelled_rows(spark, table, folder):
    [held_out_id] = spark.range(2, 99).toDF("doc_id").filter(held_out()).first()
    rows = [
        (1, generate_text(1), "ka"),
        (held_out_id, "καλο μιτυ", "el"),
        (None, "кало миту", "ru"),
    ]
    docs = table("doc_id long, text string, lang string", rows)
    filtered_docs = corpus_pipeline.identify_language(spark, docs, folder)
    assert sorted(row.lang for row in filtered_docs.collect()) == ["el", "ka", "ru"]


def test_empty_corpus_returns_no_rows(spark, table, folder):
    table(DOCUMENT_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
