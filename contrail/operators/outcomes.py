"""What became of flights: records that arrive after predictions were served, and are corrected later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.delays import delay_class
from contrail.operators import messages as msg

FLIGHT_KEY = ["Carrier", "FlightNum", "FlightDate", "Origin", "Dest"]


def latest_outcomes(flown: DataFrame) -> DataFrame:
    """One row per flight: the values of its newest record, nulls included."""
    values = [name for name in flown.columns if name not in (*FLIGHT_KEY, "record_id")]
    newest = F.max_by(F.struct(*values), "record_id").alias("newest")
    return flown.groupBy(*FLIGHT_KEY).agg(newest, F.max("record_id").alias("record_id")).select(*FLIGHT_KEY, "newest.*", "record_id")


def requested_flight_numbers(requests: DataFrame) -> DataFrame:
    """``FlightNum`` of each request id, from its latest message; null unless a string there."""
    numbered = msg.with_text(requests).select(msg.nonempty("UUID").alias("uuid"), F.struct(msg.text("FlightNum").alias("FlightNum")).alias("asked"),
                                              F.struct("timestamp", "partition", "offset").alias("sent"))
    return (numbered.where("uuid IS NOT NULL").groupBy("uuid").agg(F.max_by("asked", "sent").alias("asked"))
            .select("uuid", "asked.FlightNum"))


def accuracy_by_route(responses: DataFrame, requests: DataFrame, flown: DataFrame) -> DataFrame:
    """Compare stored ``responses`` with the class of the flight's actual delay, per route and month.

    ``requests`` is the request topic, which knows the flight number. A flight must match in all parts
    of its key exactly; predictions without a flight, or whose flight has no arrival delay, do not count.
    """
    served = (responses.where("prediction IS NOT NULL").join(requested_flight_numbers(requests), "uuid")
              .select(F.col("carrier").alias("Carrier"), "FlightNum", F.col("flightdate").alias("FlightDate"),
                      F.col("origin").alias("Origin"), F.col("dest").alias("Dest"), "prediction"))
    arrived = latest_outcomes(flown).where("ArrDelay IS NOT NULL").select(*FLIGHT_KEY, delay_class(F.col("ArrDelay")).alias("actual"))
    return (served.join(arrived, FLIGHT_KEY)
            .groupBy("Origin", "Dest", F.substring("FlightDate", 1, 7).alias("month"))
            .agg(F.count("*").alias("scored"), F.count_if(F.col("prediction") == F.col("actual")).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("scored")))
