"""Article cleaning: drop incomplete rows, deduplicate and normalise text.

Deduplication compares raw values, before normalisation, so articles that differ only in case or
markup are all retained. It always uses an aggregation, so each task shuffles one row per article
regardless of the number of duplicates.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    first,
    isnull,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.columns import (
    ARTICLE_FIELDS,
    CATEGORY,
    ID,
    INDEX_COLUMNS,
    SUMMARY,
    TEXT,
    TITLE,
)
from shelfmark.functions.hashing import fingerprint
from shelfmark.functions.text import normalize, normalized_length
from shelfmark.sources.tables import write_table

log = logging.getLogger(__name__)


class StoredCorpus(NamedTuple):
    """A stored clean corpus with its row counts before and after cleaning."""

    articles: DataFrame
    raw_rows: int
    clean_rows: int


def require_columns(df: DataFrame, required: Sequence[str] = ARTICLE_FIELDS) -> None:
    """Raise ``ValueError`` if ``df`` is missing any required column."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")


def is_complete(required: Sequence[str] = ARTICLE_FIELDS) -> Column:
    """Return a predicate that is true when all required fields are non-null.

    Unlike ``dropna``, it can be pushed down to the scan.
    """
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in required))


def drop_incomplete(
    df: DataFrame, required: Sequence[str] = ARTICLE_FIELDS
) -> DataFrame:
    """Drop rows with a null in any required field. Empty strings are retained."""
    require_columns(df, required)
    return df.filter(is_complete(required))


def flag_missing_fields(
    df: DataFrame, required: Sequence[str] = ARTICLE_FIELDS
) -> DataFrame:
    """Add ``accepted`` and ``missing_fields``, a comma-separated list of null required fields."""
    require_columns(df, required)
    missing = [when(isnull(name), name) for name in required]
    return df.withColumns(
        {"accepted": is_complete(required), "missing_fields": concat_ws(",", *missing)}
    )


def drop_index(df: DataFrame) -> DataFrame:
    """Drop the ingestion metadata columns (CSV index and source file), if present."""
    return df.drop(*INDEX_COLUMNS)


def ensure_row_id(raw: DataFrame, fields: Sequence[str] = ARTICLE_FIELDS) -> DataFrame:
    """Add an id column by hashing the raw ``fields``, unless one already exists.

    Hashing raw values means that articles which become identical only after cleaning are still
    assigned to splits independently.
    """
    return raw if ID in raw.columns else raw.withColumn(ID, xxhash64(*fields))


def deduplicate_with_counts(df: DataFrame, *, id_col: str = ID) -> DataFrame:
    """Deduplicate on all columns except ``id_col``, recording each group's size in ``copies``.

    The minimum id of each group is retained. The input does not need to contain ``id_col``.
    """
    columns = df.columns
    min_id_agg = [F.min(id_col).alias(id_col)] if id_col in columns else []
    grouped = df.groupBy(*[name for name in columns if name != id_col])
    return grouped.agg(count("*").alias("copies"), *min_id_agg).select(
        *columns, "copies"
    )


def clean_articles(
    raw: DataFrame,
    *,
    id_col: str = ID,
    text_col: str = TEXT,
    required: Sequence[str] = ARTICLE_FIELDS,
) -> DataFrame:
    """Drop index columns, incomplete rows and exact duplicates, then normalise ``text_col``.

    Extra columns are passed through and included in the deduplication key.
    """
    deduplicated = deduplicate_with_counts(
        drop_incomplete(drop_index(raw), required), id_col=id_col
    )
    return deduplicated.drop("copies").withColumn(text_col, normalize(text_col))


def project_clean_articles(
    raw: DataFrame, *fields: str, **derived_cols: Column
) -> DataFrame:
    """Return one row per clean article: id, raw ``fields``, ``derived_cols`` and ``copies``.

    Use this instead of :func:`clean_articles` when the full text is not needed downstream. Derived
    columns are evaluated map-side on the raw article and rows are deduplicated by fingerprint, so
    the text itself is never shuffled.
    """
    agg_exprs = [first(expr).alias(name) for name, expr in derived_cols.items()]
    if ID in raw.columns:
        agg_exprs.insert(0, F.min(ID).alias(ID))
    grouped = drop_incomplete(raw).groupBy(
        fingerprint(*ARTICLE_FIELDS).alias("_article"), *fields
    )
    return grouped.agg(*agg_exprs, count("*").alias("copies")).drop("_article")


def clean_view(raw: DataFrame) -> DataFrame:
    """Return clean articles for ad-hoc SQL. Queries shuffle only the text columns they use."""
    text_cols = {SUMMARY: col(SUMMARY), TEXT: normalize(TEXT)}
    return project_clean_articles(raw, TITLE, CATEGORY, **text_cols).select(
        ID, *ARTICLE_FIELDS
    )


def store_clean_corpus(
    raw: DataFrame, output_path: str, *, count_copies: bool = False
) -> StoredCorpus:
    """Clean ``raw`` and write it to ``output_path``, counting input and output rows in one pass.

    If ``count_copies`` is set, include a ``copies`` column with each article's raw row count.
    """
    require_columns(raw)
    observation = Observation()
    deduplicated = deduplicate_with_counts(drop_index(raw)).observe(
        observation,
        zeroifnull(F.sum("copies")).alias("raw_rows"),
        count_if(is_complete()).alias("clean_rows"),
    )
    cleaned = deduplicated.filter(is_complete()).withColumn(TEXT, normalize(TEXT))
    stored = write_table(
        cleaned if count_copies else cleaned.drop("copies"), output_path
    )
    corpus = StoredCorpus(stored, **observation.get)
    log.info(
        "Cleaned %d rows to %d, stored at %s",
        corpus.raw_rows,
        corpus.clean_rows,
        output_path,
    )
    return corpus


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count, per category, the rows remaining after each cleaning step and those with empty text."""
    require_columns(raw)
    deduplicated = raw.groupBy(fingerprint(*ARTICLE_FIELDS), CATEGORY).agg(
        count("*").alias("copies"),
        first(when(is_complete(), normalized_length(TEXT))).alias("clean_length"),
    )
    funnel = deduplicated.groupBy(CATEGORY).agg(
        F.sum("copies").alias("raw_rows"),
        count("*").alias("distinct_rows"),
        count("clean_length").alias("clean_rows"),
        count_if(col("clean_length") == 0).alias("emptied_rows"),
    )
    return funnel.withColumn("kept_share", F.expr("clean_rows / raw_rows"))
