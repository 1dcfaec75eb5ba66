"""Readers for the project's Parquet tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.session import table_path, pin_settings
from contrail.sources.schemas import TABLE_SCHEMAS

# Tables of JSON text: decoding dominates their cost, so they are spread over all cores.
TEXT_TABLES = {"feature_lines", "distance_lines", "request_messages", "response_messages"}


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin repartition a frame that has fewer partitions than the cluster has cores."""
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    pin_settings(spark)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in TEXT_TABLES else df


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a frame to a new folder and read it from there, so that what uses it several times computes it once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_history")


def register_views(spark: SparkSession, data_dir: str, names=None) -> None:
    """Expose tables as temporary views under their own names for SQL use."""
    for name in names or TABLE_SCHEMAS:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
