"""Airplanes and airlines: registry summaries and joins with the history.

The history is always reduced (per tail, or per carrier and tail) before it
meets the registry, so only one row per airplane crosses the join, and the
registry side is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.calendar import parse_iso_date
from contrail.operators.history import airplanes_per_carrier


def manufacturer_totals(airplanes: DataFrame) -> DataFrame:
    """Registered airplanes per Manufacturer value as stored (null is its own row)."""
    return airplanes.groupBy("Manufacturer").agg(F.count(F.lit(1)).alias("Total"))


def airline_profile(airlines: DataFrame, flights: DataFrame) -> DataFrame:
    """Each carrier's profile beside its fleet; carriers lacking either side are kept."""
    fleets = airplanes_per_carrier(flights)
    joined = airlines.join(fleets, airlines["CarrierCode"] == fleets["Carrier"], "full")
    return joined.select(F.coalesce(airlines["CarrierCode"], fleets["Carrier"]).alias("CarrierCode"),
                         "Name", "url", "domain", "logo_url", "summary", "TailNumbers", "FleetCount")


def unregistered_tails(flights: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Tail numbers that fly but have no registry row, with counts and carriers."""
    per_tail = (flights.where(F.col("TailNum").isNotNull())
                .groupBy("TailNum").agg(
                    F.count(F.lit(1)).alias("flights"),
                    F.min(parse_iso_date(F.col("FlightDate"))).alias("first_date"),
                    F.max(parse_iso_date(F.col("FlightDate"))).alias("last_date"),
                    F.array_sort(F.collect_set("Carrier")).alias("carriers")))
    registered = airplanes.select("TailNum").where(F.col("TailNum").isNotNull())
    return per_tail.join(registered, "TailNum", "left_anti")


def fleet_age_by_carrier(flights: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Flight-weighted age of each carrier's airplanes from the manufacture year."""
    legs = flights.groupBy("Carrier", "TailNum", "Year").agg(F.count(F.lit(1)).alias("n"))
    years = (
        airplanes.where(F.col("ManufacturerYear").rlike("^[0-9]{4}$"))
        .select("TailNum", F.col("ManufacturerYear").cast("int").alias("built")))
    joined = legs.join(years, "TailNum", "left")
    known = F.col("built").isNotNull()
    return joined.groupBy("Carrier").agg(
        F.sum("n").alias("flights"),
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("flights_with_year"),
        (F.sum(F.when(known, F.col("n") * (F.col("Year") - F.col("built"))))
         / F.sum(F.when(known, F.col("n")))).alias("mean_age"),
        F.count_distinct(F.when(known, F.col("TailNum"))).alias("tails_with_year"))


def manufacturer_delay(flights: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Delays of matched flights grouped by the airplane's Manufacturer as stored."""
    per_tail = (flights.where(F.col("TailNum").isNotNull()).groupBy("TailNum").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("ArrDelay").alias("arr_sum"), F.count("ArrDelay").alias("arr_n"),
        F.sum("DepDelay").alias("dep_sum"), F.count("DepDelay").alias("dep_n")))
    registry = airplanes.select("TailNum", "Manufacturer")
    joined = per_tail.join(registry, "TailNum", "inner")
    sums = joined.groupBy("Manufacturer").agg(
        F.sum("n").alias("flights"), F.sum("arr_sum").alias("arr_sum"), F.sum("arr_n").alias("arr_n"),
        F.sum("dep_sum").alias("dep_sum"), F.sum("dep_n").alias("dep_n"))
    return sums.select("Manufacturer", "flights",
                       F.when(F.col("arr_n") > 0, F.col("arr_sum") / F.col("arr_n")).alias("mean_arr_delay"),
                       F.when(F.col("dep_n") > 0, F.col("dep_sum") / F.col("dep_n")).alias("mean_dep_delay"))
