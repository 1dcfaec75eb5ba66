"""How late a flight's route, carrier and airplane ran before it, known by the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.calendar import parse_iso_date
from contrail.operators.history import dealt_by_content

#: Groups whose past delays are added, by the prefix of their columns.
DELAY_GROUPS = {"route": ["Origin", "Dest"], "carrier": ["Carrier"], "airplane": ["TailNum"]}
#: Days before a flight that count.
PAST_DAYS = 28


def trailing_delays(arrived: DataFrame, keys: list[str], prefix: str, days: int = PAST_DAYS) -> DataFrame:
    """Flights and mean arrival delay of each group in the ``days`` days before every day it flew on.

    Only flights with an arrival delay count. They are first summed per group and day, so a window holds days, not flights.
    """
    before = Window.partitionBy(*keys).orderBy(F.unix_date("FlightDate")).rangeBetween(-days, -1)
    daily = arrived.groupBy(*keys, "FlightDate").agg(F.count("ArrDelay").alias("n"), F.sum("ArrDelay").alias("minutes"))
    return daily.select(*keys, "FlightDate", F.sum("n").over(before).alias(f"{prefix}_flights"),
                        F.try_divide(F.sum("minutes").over(before), F.sum("n").over(before)).alias(f"{prefix}_mean_delay"))


def with_past_delays(flights: DataFrame, arrived: DataFrame) -> DataFrame:
    """Add the past delays of each group of ``DELAY_GROUPS``, taken from ``arrived``, to ``flights``.

    A group without flights before, or a null key, has none and no mean. Both need ``FlightDate``
    as a date, ``arrived`` on every day that ``flights`` has for a group. Both are read once per group, so store
    them first if they are costly to compute. Carriers are few: their delays are sent to the flights.
    """
    for prefix, keys in DELAY_GROUPS.items():
        past = trailing_delays(arrived, keys, prefix)
        past = F.broadcast(past) if keys == ["Carrier"] else past
        flights = (flights.join(past, [*keys, "FlightDate"], "left")
                   .withColumn(f"{prefix}_flights", F.coalesce(f"{prefix}_flights", F.lit(0).cast("long"))))
    return flights


def dated_flights(history: DataFrame) -> DataFrame:
    """The distinct rows with a readable date, which becomes a date."""
    return (dealt_by_content(history).distinct().withColumn("FlightDate", parse_iso_date(F.col("FlightDate")))
            .where("FlightDate IS NOT NULL"))


def training_flights(history: DataFrame) -> DataFrame:
    """One row per distinct flight with both delays and a readable date."""
    return (dated_flights(history.where("DepDelay IS NOT NULL AND ArrDelay IS NOT NULL"))
            .select("FlightDate", "Carrier", "TailNum", "FlightNum", "Origin", "Dest", "CRSDepTime", "DepDelay", "ArrDelay"))


def add_past_delays(flights: DataFrame) -> DataFrame:
    """Training flights with the past delays of their groups."""
    return with_past_delays(flights, flights).select(
        *flights.columns, *[f"{prefix}_{name}" for prefix in DELAY_GROUPS for name in ("flights", "mean_delay")])


def past_delay_features(history: DataFrame) -> DataFrame:
    """One row per distinct flight with both delays and a readable date, with the past delays of its groups."""
    return add_past_delays(training_flights(history))
