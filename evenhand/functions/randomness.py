"""Deterministic pseudorandom values generated by hashing a row's key.

``rand()`` depends on partitioning, so a retried task or a replayed batch may produce different
values. These functions return the same value for a row on every run, regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_sort_key(seed: int, salt: str, *keys: str | Column) -> Column:
    """Return a uniform 64-bit hash per key, for sorting rows in random order.

    Different salts produce independent orderings for the same seed.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform(seed: int, salt: str, *keys: str | Column) -> Column:
    """Return a uniform value in [0, 1) per key, using a fast hash suitable for sampling."""
    return F.shiftrightunsigned(random_sort_key(seed, salt, *keys), 11) / float(2**53)


def secure_uniform(secret: Column, salt: str, key: str) -> Column:
    """Return a uniform value in [0, 1) per key that cannot be predicted without ``secret``.

    Privacy noise needs a cryptographic hash: anyone who can reproduce the noise can remove it.
    """
    digest = F.sha2(
        F.concat(secret, F.lit(f":{salt}:"), F.col(key).cast("string")), 256
    )
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint") / float(2**48)
