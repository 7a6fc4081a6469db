"""Predefined report queries. Each applies one operator to a full table in ``data_dir``.

Reports return counts and digests instead of texts and IDs, which makes runs easy to compare.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from shelfmark.llm.bpe import BytePairCodec, encode_and_decode
from shelfmark.llm.decontamination import find_contamination
from shelfmark.llm.embedding_dedup import find_near_duplicate_vectors
from shelfmark.llm.jaccard_join import find_similar_documents
from shelfmark.llm.language_id import identify_languages, fit_language_profiles
from shelfmark.llm.personal_data import DETECTORS
from shelfmark.llm.sanitisation import TERM_KIND, find_sensitive_spans
from shelfmark.llm.tables import (
    held_out,
    read_documents,
    read_table,
    get_tokenizer_path,
)
from shelfmark.llm.token_packing import pack_corpus
from shelfmark.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    train_toxicity,
)
from shelfmark.sources.storage import new_shared_path, store, stored_bytes
from shelfmark.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
STORED_BYTES_PER_SHARD = 2**27


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token IDs, then read back and summarise each document."""
    size_bytes = stored_bytes(spark, table_path(data_dir, "documents"))
    n_shards = max(
        math.ceil(size_bytes / STORED_BYTES_PER_SHARD),
        spark.sparkContext.defaultParallelism,
    )
    corpus = pack_corpus(
        read_table(spark, data_dir, "documents"),
        new_shared_path(spark, "packed-tokens"),
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=END_OF_DOCUMENT,
        n_shards=n_shards,
        word_by_word=True,
    )
    return corpus.documents(as_bytes=True).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component within its label."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, connected component and near-duplicate count."""
    return find_similar_documents(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    report = find_contamination(read_documents(spark, data_dir), benchmark).report()
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split's labels.

    ``predicted`` uses a fixed global threshold; ``flagged`` uses the per-language threshold.
    """
    documents = read_documents(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored = score_toxicity(documents, train_toxicity(documents, train_labels))
    scored = store(scored.select("doc_id", "lang", "score"), "toxicity-scores")
    return flag_toxic(scored, calibrate_thresholds(scored, train_labels)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_documents(spark, data_dir)
    profiles = fit_language_profiles(documents.filter(~held_out()))
    predictions = identify_languages(documents, profiles)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of PII and of the terms that could disclose it."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    entity_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return find_sensitive_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        sha2(format_spans(entity_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(TERM_KIND),
    )


def compute_round_trip_digests(documents: DataFrame) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, with digests of the IDs and decoded text."""
    codec = BytePairCodec.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    return encode_and_decode(documents, codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of the token IDs and decoded text."""
    return compute_round_trip_digests(read_documents(spark, data_dir)).drop("ids")
