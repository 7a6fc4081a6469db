"""Pipeline that converts raw documents into token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.decontamination import find_contamination
from shelfmark.llm.jaccard_join import drop_near_duplicates
from shelfmark.llm.language_id import filter_identified, fit_language_profiles
from shelfmark.llm.queries import compute_round_trip_digests
from shelfmark.llm.sanitisation import sanitise_texts
from shelfmark.llm.tables import read_documents, read_table
from shelfmark.sources.storage import store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, including null texts and texts without letters.

    If no document has a ``lang`` label to train on, every text containing a letter is kept.
    """
    return filter_identified(docs, fit_language_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Other documents are unchanged."""
    return find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    ).without_documents()


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that reveal it. No rows are dropped, and nulls are preserved."""
    return sanitise_texts(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` with digests of the ids and the decoded text. Null text has no ids."""
    return compute_round_trip_digests(docs)


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii", remove_personal_data),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
