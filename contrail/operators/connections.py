"""Journeys with one change of plane."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Minutes between a scheduled arrival and the scheduled departures that passengers change to.
SHORTEST_CHANGE, LONGEST_CHANGE = 30, 240


def _minute(column: str):
    return F.floor(F.unix_seconds(column) / 60)


def _departures(flights: DataFrame, span: int) -> DataFrame:
    """Every departure with the minutes from which on it is the next one to its destination.

    Passengers ready between ``opens`` and ``leaves`` take it: earlier ones have a flight before it, or would
    wait longer than ``span``. So each arrival meets one departure per destination, and none has to be dropped later.
    The window holds one row per minute of a route, however many flights there are.
    """
    route = ["Carrier", F.col("Origin").alias("Via"), "Dest"]
    leaving = (flights.where("CRSDepTime IS NOT NULL AND Dest IS NOT NULL")
               .groupBy(*route, _minute("CRSDepTime").alias("leaves")).agg(F.max("DepDelay").alias("delay")))
    before = F.lag("leaves").over(Window.partitionBy("Carrier", "Via", "Dest").orderBy("leaves"))
    return leaving.withColumn("opens", F.greatest(before + 1, F.col("leaves") - span))


def missed_connections(features: DataFrame, shortest: int = SHORTEST_CHANGE, longest: int = LONGEST_CHANGE) -> DataFrame:
    """Connections and missed ones per first airport, airport of the change and last airport.

    ``features`` are typed flights as extracted for training; equal rows count once. A connection stays with one
    carrier and does not lead back. It is missed if the onward flight really left before the first one arrived.
    Arrivals and departures meet per carrier, airport and stretch of time, so a hub is spread over many tasks.
    """
    flights, span = features.distinct(), longest - shortest
    stretches = F.sequence(F.floor(F.col("opens") / span), F.floor(F.col("leaves") / span))
    onward = _departures(flights, span).withColumn("stretch", F.explode(stretches))
    arrivals = (flights.where("CRSArrTime IS NOT NULL")
                .groupBy("Carrier", "Origin", F.col("Dest").alias("Via"), (_minute("CRSArrTime") + shortest).alias("ready"), "ArrDelay")
                .agg(F.count("*").alias("flights")).withColumn("stretch", F.floor(F.col("ready") / span)))
    met = (arrivals.join(onward, ["Carrier", "Via", "stretch"])
           .where(F.col("ready").between(F.col("opens"), F.col("leaves")) & (F.col("Origin") != F.col("Dest"))))
    left_before = F.col("leaves") + F.col("delay") < F.col("ready") - shortest + F.col("ArrDelay")
    return (met.groupBy("Origin", "Via", "Dest")
            .agg(F.sum("flights").alias("connections"), F.sum(F.when(left_before, F.col("flights")).otherwise(0)).alias("missed"))
            .withColumn("missed_share", F.col("missed") / F.col("connections")))
