"""Repeatable, layout-independent row sampling by key hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = 16 ** 8


def key_hash_sample(key: Column, seed: int, fraction: float) -> Column:
    """True for rows kept by a keyed Bernoulli sample.

    A row is kept when the first eight hex digits of MD5 of ``"<seed>:<key>"``,
    read as an unsigned integer, are below ``fraction * 16**8``. Unlike
    ``DataFrame.sample`` the outcome depends only on the key, so it is the same
    across runs, partitionings and engines.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket < F.lit(fraction * _SPACE)
