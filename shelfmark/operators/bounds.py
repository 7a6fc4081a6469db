"""Size checks for broadcast and collect operations, and joins that handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, pmod, xxhash64

BROADCAST_SETTING = "spark.shelfmark.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64
_SALT_BUCKETS = 4_096


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return rows


def salt_bucket(df: DataFrame) -> Column:
    """Return a salt that spreads a skewed key across tasks and is deterministic across retries."""
    return pmod(xxhash64(*df.columns), _SALT_BUCKETS)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def _estimate_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated hash table size in bytes."""
    row_bytes = f"octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}"
    return tuple(df.selectExpr("count(*)", f"coalesce(sum({row_bytes}), 0)").first())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within ``spark.shelfmark.maxBroadcastBytes``.

    This triggers a Spark job, so ``df`` should be stored or materialised.
    """
    return _estimate_size(df)[1] <= _broadcast_limit(df)


def count_broadcast_chunks(df: DataFrame) -> int:
    """Return the number of equal chunks to split ``df`` into so each fits the broadcast limit."""
    n_rows, total_bytes = _estimate_size(df)
    return max(1, min(n_rows, math.ceil(total_bytes / max(_broadcast_limit(df), 1))))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit, otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    A small lookup is broadcast. Otherwise ``df`` is salted, and each lookup row is replicated only
    to the salt buckets in which its key occurs, which avoids needless copies of rare keys.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(join_keys), how)
    salted = df.withColumn("_salt", salt_bucket(df))
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")
