"""Column and DataFrame helpers shared by the operators."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from shelfmark.operators.bounds import broadcast_if_small
from shelfmark.sources.storage import store

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4_000_000


def configure_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    Spark's default 64 MB batches are buffered several times off-heap, in the JVM and in every
    worker. The setting must remain in place because it is read lazily, at execution time.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        conf.set(_ARROW_BATCH_CONFIG_KEY, _ARROW_BATCH_BYTES)


def coerce_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def content_hash(*cols: Column | str) -> Column:
    """Return a 128-bit hash to use as a join or grouping key in place of large values."""
    return struct(
        xxhash64(lit(0), *cols).alias("high"), xxhash64(lit(1), *cols).alias("low")
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` on a possibly skewed ``key`` to an aggregate grouped by that key.

    Adaptive query execution cannot split a skewed partition while the aggregate shares the join's
    shuffle, so the aggregate is stored first.
    """
    return df.join(store(agg_df, f"by-{key}"), key, how)


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing
    )


def with_temp_column(
    df: DataFrame, value: Column, transform: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """Call ``transform`` with ``df`` and a temporary column of ``value``, computed once per row."""
    temp_col = unique_column_name(df)
    return transform(df.withColumn(temp_col, value), col(temp_col)).drop(temp_col)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Call ``transform`` with ``df`` and a struct of each row's ``lookup`` match, or null if none.

    ``lookup`` is a stored table with one row per ``key``. If its measured size is small, it is
    broadcast to avoid shuffling ``df``. Otherwise a regular left join shuffles both sides, and
    adaptive query execution splits any skewed partitions.
    """
    temp_col = unique_column_name(df)
    entries = broadcast_if_small(lookup.select(struct("*").alias(temp_col)))
    joined = df.join(entries, key == col(temp_col)["key"], "left")
    return transform(joined, col(temp_col)).drop(temp_col)


def split_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is in ``keys_df`` and the rest.

    See :func:`with_lookup` for the join strategy.
    """
    flag = unique_column_name(df)
    flagged = with_lookup(
        df.withColumn(flag, lit(False)),
        key,
        keys_df,
        lambda joined, entry: joined.withColumn(flag, entry.isNotNull()),
    )
    return flagged.filter(col(flag)).drop(flag), flagged.filter(~col(flag)).drop(flag)
