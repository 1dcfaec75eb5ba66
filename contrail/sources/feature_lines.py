"""Decoding the training-feature export (JSON Lines text) into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from contrail.functions.calendar import utc_date
from contrail.functions.json_values import json_kind, parse_object
from contrail.sources.schemas import struct_of

# Field types as written in the export. Numbers and integers are read by the
# JSON reader, which leaves a field null when its token has another type
# (a number written as a string, a fraction where an integer is expected).
EXPORT_FIELDS = struct_of(
    "ArrDelay double, CRSArrTime string, CRSDepTime string, Carrier string, DayOfMonth int, DayOfWeek int, "
    "DayOfYear int, DepDelay double, Dest string, Distance double, FlightDate string, FlightNum string, "
    "Origin string")
# Non-numeric tokens such as NaN are not numbers.
JSON_OPTIONS = {"allowNonNumericNumbers": "false"}


def decode_feature_lines(lines: DataFrame, skipped: Observation | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the feature export, one per line that is a JSON object.

    Lines that are blank or not a JSON object are dropped (see
    :func:`skipped_feature_lines`). Each line is parsed once into a typed
    struct; a value of another type than its field's is null in that column
    only. ``CRSDepTime``/``CRSArrTime`` are offset instants; ``FlightDate`` is an
    offset instant turned into its UTC date. ``skipped`` learns the number of dropped ``lines``
    when the rows are first used, without another pass; columns in ``keep`` are passed through.
    """
    value = F.col("value")
    decoded = F.struct(parse_object(value).alias("obj"), F.from_json(value, EXPORT_FIELDS, JSON_OPTIONS).alias("s"))
    # Expanding a one-element array makes decoding a step of its own, so each
    # line is parsed once even when later filters use many of its fields.
    parsed = lines.select("line_no", *keep, F.inline(F.array(decoded)))
    if skipped:
        parsed = parsed.observe(skipped, F.count_if(F.col("obj").isNull()).alias("lines"))
    parsed = parsed.where(F.col("obj").isNotNull())

    def text(name):
        return F.when(json_kind(F.col("obj"), name) == "STRING", F.col(f"s.{name}"))

    def instant(name):
        raw = text(name)
        return F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T"), raw.try_cast("timestamp"))

    return parsed.select(
        "line_no", *keep, F.col("s.ArrDelay").alias("ArrDelay"), instant("CRSArrTime").alias("CRSArrTime"),
        instant("CRSDepTime").alias("CRSDepTime"), text("Carrier").alias("Carrier"),
        F.col("s.DayOfMonth").alias("DayOfMonth"), F.col("s.DayOfWeek").alias("DayOfWeek"),
        F.col("s.DayOfYear").alias("DayOfYear"), F.col("s.DepDelay").alias("DepDelay"),
        text("Dest").alias("Dest"), F.col("s.Distance").alias("Distance"),
        utc_date(instant("FlightDate")).alias("FlightDate"), text("FlightNum").alias("FlightNum"),
        text("Origin").alias("Origin"))


def skipped_feature_lines(lines: DataFrame) -> DataFrame:
    """Lines the decoder drops (blank or not a JSON object), with their text."""
    return lines.where(parse_object(F.col("value")).isNull())
