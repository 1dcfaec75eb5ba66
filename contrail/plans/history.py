"""Jobs over the flight history: each reads the tables of a data folder.

Every function takes a session and the folder holding the Parquet tables and
returns the result as a DataFrame, ready to show, collect or write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import LongType, StructField, StructType

from contrail.operators import connections, features, past_delays
from contrail.operators import history as ops
from contrail.session import fresh_folder
from contrail.sources import keyed_table
from contrail.sources.schemas import FLIGHT_HISTORY
from contrail.sources.tables import flights, stored


def monthly_flight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per year and month for the totals table and chart."""
    return ops.monthly_flight_totals(flights(spark, data_dir))


def flights_per_airplane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tail number with the flights it flew in date order."""
    return ops.flights_per_airplane(flights(spark, data_dir))


def airplanes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tail numbers and fleet size per carrier (also the airline list)."""
    return ops.airplanes_per_carrier(flights(spark, data_dir))


def weather_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per weather-delay band for the delay bar chart."""
    return ops.weather_delay_histogram(flights(spark, data_dir))


def write_deduplicated_history(spark: SparkSession, data_dir: str, table_root: str) -> int:
    """Write the distinct history rows with their copy counts as a new version of ``table_root``.

    Earlier versions stay readable until the new one is committed; returns the
    version written.
    """
    existing = keyed_table.committed_versions(spark, table_root)
    version = (existing[-1] + 1) if existing else 1
    keyed_table.write_version(ops.dedupe_flight_history(flights(spark, data_dir)), table_root, version)
    return version


def dedupe_flight_history(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Distinct history rows with their copy counts, as stored in a new table version."""
    root = table_root or fresh_folder(spark, "deduplicated-history")
    version = write_deduplicated_history(spark, data_dir, root)
    schema = StructType(FLIGHT_HISTORY.fields + [StructField("copies", LongType())])
    return spark.read.schema(schema).parquet(keyed_table.version_path(root, version))


def flight_history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row counts per data-quality check of the raw history."""
    return ops.flight_history_quality_report(flights(spark, data_dir))


def carrier_monthly_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flights, cancellations, on-time arrivals and mean delay per carrier."""
    return ops.carrier_monthly_on_time(flights(spark, data_dir))


def carrier_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked each month by on-time arrival share."""
    return ops.carrier_monthly_rank(flights(spark, data_dir))


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure and arrival delay summary per directed route."""
    return ops.route_delay_summary(flights(spark, data_dir))


def airport_hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay by origin airport and scheduled hour."""
    return ops.airport_hourly_delay(flights(spark, data_dir))


def route_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per route in each arrival-delay class."""
    return ops.route_class_mix(flights(spark, data_dir))


def distance_band_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay and on-time share per distance band."""
    return ops.distance_band_delay(flights(spark, data_dir))


def rolling_route_delay_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day mean arrival delay per route and day."""
    return ops.rolling_route_delay_7d(flights(spark, data_dir))


def route_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean arrival delay per route beside the previous month's."""
    return ops.route_month_over_month(flights(spark, data_dir))


def tail_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airplane's daily legs in order with the previous leg attached."""
    return ops.tail_rotations(flights(spark, data_dir))


def tail_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, days, air time, date span and carriers per airplane."""
    return ops.tail_utilization(flights(spark, data_dir))


def airport_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and connected airports per airport."""
    return ops.airport_connectivity(flights(spark, data_dir))


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance of every directed airport pair flown."""
    return ops.route_distances(flights(spark, data_dir))


def tail_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a late inbound leg delays the airplane's next departure, per carrier."""
    return ops.tail_delay_propagation(flights(spark, data_dir))


def route_on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time share per route and its trend."""
    return ops.route_on_time_trend(flights(spark, data_dir))


def carrier_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of every route's flights, ranked within the route."""
    return ops.carrier_route_share(flights(spark, data_dir))


def past_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training flight with the delays of its route, carrier and airplane in the four weeks before."""
    distinct = past_delays.training_flights(flights(spark, data_dir))
    return past_delays.add_past_delays(stored(distinct, f"{fresh_folder(spark, 'past-delays')}/flights"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per journey with one change of plane, and how many were missed."""
    return connections.missed_connections(features.extract_training_features(flights(spark, data_dir)))
