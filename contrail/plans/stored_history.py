"""The flight history as a stored table that takes in later records and answers lookups of single flights.

``<root>/flights`` is partitioned by the month flown and sorted by carrier, date and flight number. So a lookup
reads one month, the row groups whose range holds the carrier and date, and of those only the ones whose Bloom
filter knows the flight number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.functions.calendar import iso_weekday, parse_iso_date
from contrail.operators.history import dealt_by_content
from contrail.operators.outcomes import FLIGHT_KEY
from contrail.session import fresh_folder
from contrail.sources.files import list_names, path_exists, write_marker
from contrail.sources.schemas import FLIGHT_COLUMNS, FLIGHT_HISTORY, struct_of
from contrail.sources.tables import flights, read_table

#: ``delivered`` tells rows that have the values of a delivered record; ``flown_in`` is ``undated`` without a readable date.
STORED = StructType([*FLIGHT_HISTORY.fields, *struct_of("record_id bigint, delivered boolean, flown_in string").fields])
#: What a record says of its flight, in the order that ranks the records of one flight.
RECORD = ["delivered", "record_id", "Distance", "DepDelay", "ArrDelay"]
SORTED_BY = ["flown_in", "Carrier", "FlightDate", "FlightNum"]
BLOOM_FILTER = {"parquet.bloom.filter.enabled#FlightNum": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def _month(date_text: Column) -> Column:
    return F.coalesce(F.date_format(parse_iso_date(date_text), "yyyy-MM"), F.lit("undated"))


def read_stored(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(f"{root}/flights")


def _write_months(rows: DataFrame, root: str) -> None:
    """Replace the months that ``rows`` has; other months stay as they are."""
    (rows.repartitionByRange(*SORTED_BY).sortWithinPartitions(*SORTED_BY)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**BLOOM_FILTER)
     .partitionBy("flown_in").parquet(f"{root}/flights"))


def store_history(history: DataFrame, root: str) -> None:
    """Store the distinct rows of a flight history as a new table."""
    _write_months(dealt_by_content(history).distinct().select("*", F.lit(None).cast("long").alias("record_id"), F.lit(False).alias("delivered"),
                                            _month(F.col("FlightDate")).alias("flown_in")), root)


def merged_rows(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """``stored`` rows with the values of their flight's newest record, and a row for each flight not stored yet.

    Flights are compared in all parts of their key, null equal to null. A stored row keeps its record if that is newer, so
    the order of deliveries does not matter and a repeated one changes nothing.
    """
    newest = (delivered.withColumn("delivered", F.lit(True)).groupBy(F.struct(*FLIGHT_KEY).alias("flight"))
              .agg(F.max(F.struct(*RECORD)).alias("newest")))
    known = stored.withColumn("flight", F.struct(*FLIGHT_KEY))
    updated = known.join(newest, "flight", "left").withColumn("newest", F.greatest(F.struct(*RECORD), F.col("newest")))
    day = parse_iso_date(F.col("flight.FlightDate"))
    calendar = {"Year": F.year(day), "Month": F.month(day), "DayofMonth": F.dayofmonth(day), "DayOfWeek": iso_weekday(day),
                "flown_in": _month(F.col("flight.FlightDate"))}

    def row(name: str, otherwise: Column) -> Column:
        return (F.col(f"newest.{name}") if name in RECORD else otherwise).alias(name)

    added = newest.join(known.select("flight"), "flight", "left_anti").select("*", *[value.alias(name) for name, value in calendar.items()])
    return updated.select(*[row(name, F.col(name)) for name in STORED.fieldNames()]).unionByName(added.select(
        *[row(f.name, F.col(f"flight.{f.name}") if f.name in FLIGHT_KEY else F.col(f.name) if f.name in calendar
              else F.lit(None).cast(f.dataType)) for f in STORED.fields]))


def merge_delivery(spark: SparkSession, delivered: DataFrame, root: str) -> list[str]:
    """Merge newly delivered records into the table at ``root`` and return the months rewritten.

    The merged months are first written to ``<root>/deliveries/<n>``, then put in place. A run that stops in between
    leaves them there, and the next delivery puts them in place before it reads the table.
    """
    taken = sorted((name for name in list_names(spark, f"{root}/deliveries") if name.isdigit()), key=int)
    if taken:
        _put_in_place(spark, root, taken[-1])
    months = [row.flown_in for row in delivered.select(_month(F.col("FlightDate")).alias("flown_in")).distinct().collect()]
    number = str(int(taken[-1]) + 1 if taken else 1)
    stored = read_stored(spark, root).where(F.col("flown_in").isin(months))
    merged_rows(stored, delivered).write.parquet(f"{root}/deliveries/{number}")
    _put_in_place(spark, root, number)
    return sorted(months)


def _put_in_place(spark: SparkSession, root: str, number: str) -> None:
    folder = f"{root}/deliveries/{number}"
    if path_exists(spark, f"{folder}/_SUCCESS") and not path_exists(spark, f"{folder}/_IN_PLACE"):
        _write_months(spark.read.schema(STORED).parquet(folder), root)
        write_marker(spark, f"{folder}/_IN_PLACE")


def find_stored_flight(spark: SparkSession, root: str, carrier: str, flight_date: str, flight_num: str) -> DataFrame:
    """The stored rows of one flight, with exactly this carrier, date and number."""
    return read_stored(spark, root).where(
        (F.col("flown_in") == _month(F.lit(flight_date))) & (F.col("Carrier") == carrier)
        & (F.col("FlightDate") == flight_date) & (F.col("FlightNum") == flight_num)).select(*FLIGHT_COLUMNS, "record_id")


def merge_flown_flights(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored history after the flights flown since have been merged into it."""
    root = root or fresh_folder(spark, "stored-history")
    if not path_exists(spark, f"{root}/flights/_SUCCESS"):
        store_history(flights(spark, data_dir), root)
    merge_delivery(spark, read_table(spark, data_dir, "flown_flights"), root)
    return read_stored(spark, root).select(*FLIGHT_COLUMNS, "record_id")
