"""Sketch-based aggregates with stated error bounds.

Both sketches merge partial states, so a hot key is summarised on the map
side and only small sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: the rank error is at most n / accuracy. 1,000 keeps
# each route's sketch small in the partial aggregates while staying ten times
# inside a 1% rank-error budget.
QUANTILE_ACCURACY = 1_000
# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01


def approx_route_delay_quantiles(flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile arrival delay per route, plus the exact count."""
    q = F.percentile_approx("ArrDelay", [0.5, 0.9], accuracy)
    return (flights.where(F.col("ArrDelay").isNotNull())
            .groupBy("Origin", "Dest")
            .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
            .select("Origin", "Dest", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_distinct_tails_by_origin(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact departures and estimated distinct airplanes per origin airport."""
    return (flights.where(F.col("Origin").isNotNull())
            .groupBy("Origin")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.approx_count_distinct("TailNum", rsd).cast("double").alias("tails")))
