"""Hash expressions for article fingerprints and deterministic pseudo-random values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    conv,
    lit,
    md5,
    octet_length,
    pmod,
    sha2,
    substring,
    to_json,
    unhex,
)


def fingerprint(*fields: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest of string fields, to shuffle or store in their place.

    The input is prefixed with the field lengths, so moving text between fields changes the
    fingerprint, and null hashes differently from the empty string.
    """
    lengths = to_json(array(*[octet_length(field) for field in fields]))
    return unhex(sha2(concat_ws("", lengths, *fields), 256))


def seeded_sort_key(key: Column | str, seed: int | str) -> Column:
    """Return a pseudo-random sort key that depends only on ``seed`` and ``key``.

    Unlike ``rand(seed)``, it is stable across repartitioning and task retries.
    """
    return md5(concat_ws(":", lit(str(seed)), key))


def seeded_fraction(key: Column | str, seed: int | str) -> Column:
    """Hash ``seed`` and ``key`` to a uniformly distributed value strictly between 0 and 1."""
    hash_value = conv(substring(seeded_sort_key(key, seed), 1, 13), 16, 10).cast(
        "bigint"
    )
    return (hash_value + 0.5) / 16**13


def seeded_bucket(key: Column | str, seed: int | str, n_buckets: int) -> Column:
    """Hash ``seed`` and ``key`` to a uniformly distributed bucket from 0 to ``n_buckets - 1``."""
    hash_value = conv(substring(seeded_sort_key(key, seed), 1, 8), 16, 10).cast(
        "bigint"
    )
    return pmod(hash_value, n_buckets).cast("int")
