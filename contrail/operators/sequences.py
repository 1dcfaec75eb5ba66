"""Ordered scans within groups that stay parallel when one group is huge.

A window partitioned only by a group key sends the whole group to one task.
Here rows are also cut into time buckets: the scan runs per (group, bucket),
a small per-bucket summary carries the last value across buckets, and the
two are joined back. A group holding a third of all rows is therefore spread
over as many tasks as it has buckets; only the summary (one row per bucket)
is scanned per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 60


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, "left")
    return joined.drop(*[right[k] for k in keys])


def last_value_asof(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str,
                    inclusive: bool = True, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows of the same ``keys`` up to each row.

    Rows are ordered by ``order``, whose first column is a timestamp. With
    ``inclusive`` the row itself counts, otherwise only rows strictly before
    it. Keys compare null-safe (null equals null), like window partitions.
    """
    bucket_us = bucket_seconds * 1_000_000
    rows = df.withColumn("_v", value).withColumn("_b", F.floor(F.unix_micros(order[0]) / bucket_us))
    within = Window.partitionBy(*keys, "_b").orderBy(*order)
    frame = within.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    rows = rows.withColumn("_local", F.last("_v", ignorenulls=True).over(frame))
    per_bucket = (rows.groupBy(*keys, "_b")
                  .agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), F.struct(*order))).alias("_last")))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.last("_last", ignorenulls=True).over(before)).drop("_last")
    joined = _null_safe_join(rows, carry, [*keys, "_b"])
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop("_v", "_b", "_local", "_carry")
