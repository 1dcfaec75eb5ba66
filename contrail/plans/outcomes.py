"""Jobs that compare served predictions with what became of the flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import outcomes as ops
from contrail.plans.streams import upsert_response_table
from contrail.sources.tables import read_table


def prediction_accuracy_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the served predictions per route and month, once the flights have flown."""
    return ops.accuracy_by_route(upsert_response_table(spark, data_dir), read_table(spark, data_dir, "request_messages"),
                                 read_table(spark, data_dir, "flown_flights"))
