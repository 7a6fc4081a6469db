"""Deterministic samples, splits and folds based on the seed and data, not on partitioning."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    least,
    length,
    lit,
    md5,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)

from shelfmark.columns import ARTICLE_FIELDS, CATEGORY, ID
from shelfmark.functions.hashing import seeded_bucket, seeded_fraction, seeded_sort_key
from shelfmark.operators.bounds import broadcast_if_small
from shelfmark.operators.cleaning import deduplicate_with_counts, require_columns
from shelfmark.operators.ranking import top_per_group
from shelfmark.sources.csv_files import read_csv, write_csv
from shelfmark.sources.storage import materialize, require_disjoint_paths, store
from shelfmark.sources.tables import read_parquet

log = logging.getLogger(__name__)

SEED = 42
ROWS_PER_CATEGORY = 40
TEST_PERCENT = 20

TRAIN = "train"
TEST = "test"


class WrittenSample(NamedTuple):
    """The sampled ``rows`` and their ``sizes`` (``sampled_rows`` per category, sorted by name)."""

    rows: DataFrame
    sizes: DataFrame


def _sampling_key(df: DataFrame, id_col: str) -> Column:
    """Return the key to hash for sampling: the id if present, otherwise the whole row as JSON."""
    return col(id_col) if id_col in df.columns else to_json(struct("*"))


def _assign_random_keys_without_ids(
    df: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Add a random sort key, ``_lot``, to rows without ids, treating duplicates independently.

    Only the lowest ``max_copies`` keys per duplicate group can be sampled, so they are generated
    directly: gaps between n sorted exponential draws are exponential with rates n, n - 1, etc.
    """
    deduplicated = deduplicate_with_counts(df).withColumn(
        "_key", md5(to_json(struct("*")))
    )
    copy_indices = sequence(lit(0), least("copies", lit(max_copies)) - 1)
    candidates = deduplicated.withColumn("_copy", explode(copy_indices))

    def add_exponential_gap(acc: Column, step: Column) -> Column:
        fraction = seeded_fraction(concat_ws(":", "_key", step), seed)
        return acc - F.log(fraction) / (col("copies") - step)

    sort_key = aggregate(sequence(lit(0), "_copy"), lit(0.0), add_exponential_gap)
    return candidates.select(*df.columns, sort_key.alias("_lot"))


def balanced_sample(
    df: DataFrame,
    rows_per_category: int = ROWS_PER_CATEGORY,
    *,
    seed: int = SEED,
    category_col: str = CATEGORY,
    id_col: str = ID,
) -> DataFrame:
    """Sample exactly ``rows_per_category`` rows from each category, or all rows if it has fewer.

    Sampling is uniform, including duplicates, and ``draw`` numbers each category's rows from 1.
    Rows with a null or empty category are skipped. If the unique ``id_col`` is present, only ids
    are sampled and then joined back to the full rows, which avoids shuffling text.
    """
    if rows_per_category < 1:
        raise ValueError(
            f"rows_per_category must be positive, not {rows_per_category}."
        )
    labelled = df.filter(length(category_col) > 0)

    def take_sample(keyed: DataFrame) -> DataFrame:
        return top_per_group(
            keyed, [category_col], ["_lot"], rows_per_category, "draw"
        ).drop("_lot")

    if id_col not in df.columns:
        return take_sample(
            _assign_random_keys_without_ids(labelled, rows_per_category, seed)
        )
    keyed = labelled.select(
        id_col, category_col, seeded_sort_key(id_col, seed).alias("_lot")
    )
    sampled_ids = materialize(take_sample(keyed).drop(category_col))
    return labelled.join(broadcast_if_small(sampled_ids), id_col)


def write_balanced_sample(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    rows_per_category: int = ROWS_PER_CATEGORY,
    seed: int = SEED,
    source_format: str = "parquet",
) -> WrittenSample:
    """Write a sample of ``source`` as CSV sorted by category, and log each category's row count.

    The output contains the four article fields and overwrites any previous sample.
    ``source_format`` is ``parquet`` or ``csv``. A missing source raises ``FileNotFoundError``.
    """
    require_disjoint_paths(spark, source, destination)
    corpus = {"parquet": read_parquet, "csv": read_csv}[source_format](spark, source)
    require_columns(corpus)
    sample = materialize(balanced_sample(corpus, rows_per_category, seed=seed))
    write_csv(sample.orderBy(CATEGORY, "draw").select(*ARTICLE_FIELDS), destination)
    sizes = sample.groupBy(CATEGORY).agg(count("*").alias("sampled_rows"))
    for category, size in sizes.toLocalIterator():
        log.info("Sampled %d rows of %r into %s", size, category, destination)
    return WrittenSample(sample, sizes.orderBy(CATEGORY))


def summarize_sample_balance(raw: DataFrame, sample: DataFrame) -> DataFrame:
    """Count raw, sampled and clean sampled rows per category, sorted by category name."""
    raw_counts = raw.groupBy(CATEGORY).agg(count("*").alias("raw_rows"))
    sample_counts = sample.groupBy(CATEGORY).agg(
        count("*").alias("sampled_rows"),
        count_distinct(*ARTICLE_FIELDS).alias("clean_sampled_rows"),
    )
    name_order = row_number().over(Window.orderBy(CATEGORY)).alias("name_order")
    return (
        raw_counts.join(sample_counts, CATEGORY)
        .select(CATEGORY, name_order, "raw_rows", "sampled_rows", "clean_sampled_rows")
        .orderBy("name_order")
    )


def assign_split(
    df: DataFrame,
    *,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
    id_col: str = ID,
) -> DataFrame:
    """Add ``split``: ``test`` with probability ``test_percent / 100``, otherwise ``train``."""
    if not 0 <= test_percent <= 100:
        raise ValueError(
            f"test_percent must lie between 0 and 100, not {test_percent}."
        )
    bucket = seeded_bucket(_sampling_key(df, id_col), seed, 100)
    return df.withColumn(
        "split", when(bucket < 100 - test_percent, TRAIN).otherwise(TEST)
    )


def store_split(df: DataFrame, *, id_col: str = ID) -> DataFrame:
    """Assign ``split`` and store the rows partitioned by it, so each set can be read separately."""
    return store(assign_split(df, id_col=id_col), "examples", "split")


def get_train_test_sets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the disjoint train and test sets from the output of :func:`assign_split`."""
    return df.filter(col("split") == TRAIN), df.filter(col("split") == TEST)


def assign_folds(
    df: DataFrame, num_folds: int, *, seed: int = SEED, id_col: str = ID
) -> DataFrame:
    """Add ``fold``, from 0 to ``num_folds - 1``, independent of the split for the same seed."""
    return df.withColumn(
        "fold", seeded_bucket(_sampling_key(df, id_col), f"fold-{seed}", num_folds)
    )
