"""Declared schemas of every input table and of the records the jobs write.

Reading with a declared schema skips inference, keeps types stable across
files, and lets the Parquet reader prune columns and push filters down.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """An empty DataFrame with the given columns, built inside the JVM."""
    schema = struct_of(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def struct_of(spec: str) -> StructType:
    types = {"int": IntegerType(), "bigint": LongType(), "string": StringType(),
             "double": DoubleType(), "date": DateType(), "timestamp": TimestampType(),
             "binary": BinaryType(), "boolean": BooleanType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


FLIGHT_HISTORY = struct_of(
    "Year int, Month int, DayofMonth int, DayOfWeek int, FlightDate string, Carrier string, "
    "TailNum string, FlightNum string, Origin string, Dest string, Distance double, "
    "AirTime double, DepDelay double, ArrDelay double, CRSDepTime string, CRSArrTime string, "
    "DepTime string, ArrTime string, WeatherDelay double")
FLIGHT_COLUMNS = FLIGHT_HISTORY.fieldNames()

# On-time records delivered after the history's end; of one flight, the highest record_id counts.
FLOWN_FLIGHTS = struct_of(
    "record_id bigint, FlightDate string, Carrier string, FlightNum string, Origin string, Dest string, "
    "Distance double, DepDelay double, ArrDelay double")

TEXT_LINES = struct_of("line_no bigint, value string")

AIRPLANES = struct_of(
    "TailNum string, Owner string, OwnerState string, Manufacturer string, Model string, "
    "ManufacturerYear string, SerialNumber string, EngineManufacturer string, EngineModel string")
AIRPLANE_COLUMNS = AIRPLANES.fieldNames()

AIRLINES = struct_of("CarrierCode string, Name string, url string, domain string, logo_url string, summary string")

REQUEST_FORMS = struct_of(
    "form_id bigint, received_at timestamp, channel string, Carrier string, Origin string, "
    "Dest string, FlightNum string, FlightDate string, DepDelay string")

QUEUED_REQUESTS = struct_of(
    "_id string, Carrier string, DayOfMonth int, DayOfWeek int, DayOfYear int, DepDelay double, "
    "Dest string, Distance double, FlightDate string, FlightNum string, Origin string, Timestamp string")

# A broker topic as read from Kafka: the seven columns of the Kafka source.
TOPIC_MESSAGES = struct_of(
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int")

CLIENT_WAITS = struct_of("wait_id bigint, UUID string, session_id string, mode string, at timestamp")

# Parsed rows of the training-feature export.
FEATURES = struct_of(
    "line_no bigint, ArrDelay double, CRSArrTime timestamp, CRSDepTime timestamp, Carrier string, "
    "DayOfMonth int, DayOfWeek int, DayOfYear int, DepDelay double, Dest string, Distance double, "
    "FlightDate date, FlightNum string, Origin string")

# A typed batch request as stored in a day bucket.
DAY_REQUESTS = struct_of(
    "_id string, Carrier string, DayOfMonth int, DayOfWeek int, DayOfYear int, DepDelay double, "
    "Dest string, Distance double, FlightDate date, FlightNum string, Origin string, Timestamp timestamp")

DAY_RESULTS = StructType(DAY_REQUESTS.fields + [StructField("Route", StringType()),
                                                 StructField("Prediction", DoubleType())])

# The keyed response table (one row per request id).
RESPONSES = struct_of(
    "uuid string, origin string, dayofweek int, dayofmonth int, dayofyear int, dest string, "
    "depdelay double, timestamp string, flightdate string, carrier string, distance double, "
    "route string, prediction double")

DISTANCES = struct_of("origin string, dest string, distance double")
# Stored form of the keyed distance table: the line each row came from is kept.
DISTANCE_TABLE = struct_of("origin string, dest string, distance double, line_no bigint")

TABLE_SCHEMAS = {
    "flight_history": FLIGHT_HISTORY,
    "flown_flights": FLOWN_FLIGHTS,
    "feature_lines": TEXT_LINES,
    "distance_lines": TEXT_LINES,
    "airplanes": AIRPLANES,
    "airlines": AIRLINES,
    "request_forms": REQUEST_FORMS,
    "queued_requests": QUEUED_REQUESTS,
    "request_messages": TOPIC_MESSAGES,
    "response_messages": TOPIC_MESSAGES,
    "client_waits": CLIENT_WAITS,
}
