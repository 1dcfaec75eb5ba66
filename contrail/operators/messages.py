"""Request and response topics: decoding, validation and traffic analytics.

A topic is a DataFrame with the Kafka source's columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``). The
same functions serve a batch read and a streaming read of a topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.calendar import calendar_fields, parse_flight_date
from contrail.functions.delays import class_label, delay_class
from contrail.functions.json_values import is_json, json_kind, message_text, parse_object
from contrail.model.vocabulary import route
from contrail.operators.sequences import last_value_asof
from contrail.sources.schemas import struct_of

REJECT_REASONS = ["not_object", "missing_uuid", "bad_number", "bad_code", "bad_date"]

# Keys of request and response messages with their JSON types. The JSON reader
# leaves a field null when its token has another type (a number written as a
# string, a fraction where an integer is expected), but it reads any token as text,
# so :func:`text` checks the type. Non-numeric tokens such as "NaN" are not numbers.
MESSAGE_FIELDS = struct_of(
    "UUID string, Carrier string, Origin string, Dest string, FlightNum string, FlightDate string, "
    "Timestamp string, Route string, DepDelay double, Distance double, Prediction double, "
    "DayOfWeek int, DayOfMonth int, DayOfYear int")
_JSON_OPTIONS = {"allowNonNumericNumbers": "false"}


def with_text(topic: DataFrame) -> DataFrame:
    """Add ``text`` (the value as UTF-8), ``obj`` (the object, null unless the text is a JSON
    object) and the typed fields read by :func:`text`, :func:`number` and :func:`integer`."""
    text = message_text(F.col("value"))
    decoded = F.struct(text.alias("text"), parse_object(text).alias("obj"),
                       F.from_json(text, MESSAGE_FIELDS, _JSON_OPTIONS).alias("fields"))
    # Expanding a one-element array makes the decoding one step of its own: the
    # text is parsed once per message, and filters on the decoded fields are not
    # pushed below it (which would parse the text again for every field they use).
    return topic.select("*", F.inline(F.array(decoded)))


def text(key: str) -> Column:
    """The key's value if the message is an object and the value a JSON string, else null."""
    return F.when(json_kind(F.col("obj"), key) == "STRING", F.col(f"fields.{key}"))


def nonempty(key: str) -> Column:
    """The key's value if it is a non-empty JSON string, else null."""
    value = text(key)
    return F.when(F.length(value) > 0, value)


def number(key: str) -> Column:
    """The key's value as a double if it is a JSON number, else null."""
    return F.when(F.col("obj").isNotNull(), F.col(f"fields.{key}"))


def integer(key: str) -> Column:
    """The key's value if it is a JSON integer that fits an int, else null."""
    return F.when(F.col("obj").isNotNull(), F.col(f"fields.{key}"))


def reject_reason() -> Column:
    """First reason a decoded request message cannot be scored, null when it can."""
    bad_code = nonempty("Carrier").isNull() | nonempty("Origin").isNull() | nonempty("Dest").isNull()
    return (F.when(F.col("obj").isNull(), F.lit("not_object"))
            .when(nonempty("UUID").isNull(), F.lit("missing_uuid"))
            .when(number("DepDelay").isNull() | number("Distance").isNull(), F.lit("bad_number"))
            .when(bad_code, F.lit("bad_code"))
            .when(parse_flight_date(text("FlightDate")).isNull(), F.lit("bad_date")))


def request_messages(topic: DataFrame) -> DataFrame:
    """Every request message with its text, parsed fields and reject reason (null if valid)."""
    return with_text(topic).withColumn("reason", reject_reason())


def quarantine(topic: DataFrame) -> DataFrame:
    """Messages that cannot be scored, with the first reason they fail."""
    return (request_messages(topic).where(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "reason", F.col("text").alias("value")))


def scorable_requests(topic: DataFrame) -> DataFrame:
    """Valid request messages as typed requests; incoming DayOf fields are ignored."""
    valid = request_messages(topic).where(F.col("reason").isNull())
    day = parse_flight_date(text("FlightDate"))
    typed = valid.select(
        F.col("timestamp").alias("broker_time"), F.col("partition").alias("broker_partition"),
        F.col("offset").alias("broker_offset"),
        text("UUID").alias("UUID"), text("Carrier").alias("Carrier"),
        text("Origin").alias("Origin"), text("Dest").alias("Dest"),
        text("FlightNum").alias("FlightNum"),
        number("DepDelay").alias("DepDelay"), number("Distance").alias("Distance"),
        day.alias("FlightDate"), text("Timestamp").alias("Timestamp"))
    return typed.withColumns(calendar_fields(F.col("FlightDate")))


def response_record(scored: DataFrame, *extra: str) -> DataFrame:
    """The stored response: 13 lower-case columns, date and time as text (plus ``extra`` columns)."""
    return scored.select(
        F.col("UUID").alias("uuid"), F.col("Origin").alias("origin"), F.col("DayOfWeek").alias("dayofweek"),
        F.col("DayOfMonth").alias("dayofmonth"), F.col("DayOfYear").alias("dayofyear"),
        F.col("Dest").alias("dest"), F.col("DepDelay").alias("depdelay"), F.col("Timestamp").alias("timestamp"),
        F.date_format("FlightDate", "yyyy-MM-dd").alias("flightdate"), F.col("Carrier").alias("carrier"),
        F.col("Distance").alias("distance"), route(F.col("Origin"), F.col("Dest")).alias("route"),
        F.col("Prediction").alias("prediction"), *extra)


def response_fields(topic: DataFrame) -> DataFrame:
    """Response messages with a non-empty UUID, typed under lower-case names."""
    decoded = with_text(topic)
    return decoded.where(nonempty("UUID").isNotNull()).select(
        "partition", "offset", "timestamp",
        text("UUID").alias("uuid"), text("Origin").alias("origin"),
        integer("DayOfWeek").alias("dayofweek"), integer("DayOfMonth").alias("dayofmonth"),
        integer("DayOfYear").alias("dayofyear"), text("Dest").alias("dest"),
        number("DepDelay").alias("depdelay"), text("Timestamp").alias("timestamp_text"),
        text("FlightDate").alias("flightdate"), text("Carrier").alias("carrier"),
        number("Distance").alias("distance"), text("Route").alias("route"),
        number("Prediction").alias("prediction"))


def request_ids(topic: DataFrame) -> DataFrame:
    """(UUID, timestamp, partition, offset) of request messages with a non-empty string UUID."""
    decoded = with_text(topic)
    return decoded.select(nonempty("UUID").alias("UUID"), "timestamp", "partition",
                          "offset").where(F.col("UUID").isNotNull())


def response_ids(topic: DataFrame) -> DataFrame:
    """(UUID, timestamp, partition, offset, Prediction) of responses whose UUID is a string."""
    decoded = with_text(topic)
    return decoded.select(text("UUID").alias("UUID"), "timestamp", "partition", "offset",
                          number("Prediction").alias("Prediction")).where(F.col("UUID").isNotNull())


# ------------------------------------------------------------------ batch analytics

def pending_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Request UUIDs never answered, with first request time and message count."""
    asked = request_ids(requests).groupBy("UUID").agg(F.min("timestamp").alias("first_requested_at"),
                                                      F.count(F.lit(1)).alias("messages"))
    answered = response_ids(responses).select("UUID").distinct()
    return asked.join(answered, "UUID", "left_anti")


def replay_topic(topic: DataFrame, target: str, limit: int = 20) -> DataFrame:
    """The first ``limit`` messages by broker time, flagging JSON and mentions of ``target``."""
    order = [F.col("timestamp"), F.col("partition"), F.col("offset")]
    first = topic.orderBy(*order).limit(limit)
    text = message_text(F.col("value"))
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "partition", "offset", "timestamp", text.alias("text"),
        is_json(text).alias("is_json"),
        F.coalesce(text.contains(target), F.lit(False)).alias("matches"))


def top_requested_routes_daily(requests: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC day, the ``top`` routes with most distinct request UUIDs."""
    asked = (with_text(requests)
             .select(F.to_date("timestamp").alias("day"), nonempty("UUID").alias("UUID"),
                     nonempty("Origin").alias("o"), nonempty("Dest").alias("d"))
             .where(F.col("UUID").isNotNull() & F.col("o").isNotNull() & F.col("d").isNotNull())
             .select("day", F.concat("o", F.lit("-"), "d").alias("route"), "UUID"))
    counts = asked.groupBy("day", "route").agg(F.count_distinct("UUID").alias("requests"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("route").asc())).cast("int"))
    return ranked.where(F.col("rank") <= top).select("day", "rank", "route", "requests")


def request_funnel_daily(forms: DataFrame, requests: DataFrame, responses: DataFrame,
                         waits: DataFrame) -> DataFrame:
    """Per UTC day: forms, realtime forms, messages, valid messages, responses, answered UUIDs, waits."""
    zero = F.lit(0)
    f = forms.select(F.to_date("received_at").alias("day"), F.lit(1).alias("forms"),
                     F.when(F.col("channel") == "realtime", 1).otherwise(0).alias("realtime_forms"),
                     zero.alias("messages"), zero.alias("valid_messages"), zero.alias("responses"),
                     F.lit(None).cast("string").alias("answered"), zero.alias("waits"))
    m = request_messages(requests).select(
        F.to_date("timestamp").alias("day"), zero.alias("forms"), zero.alias("realtime_forms"),
        F.lit(1).alias("messages"), F.when(F.col("reason").isNull(), 1).otherwise(0).alias("valid_messages"),
        zero.alias("responses"), F.lit(None).cast("string").alias("answered"), zero.alias("waits"))
    r = with_text(responses).select(
        F.to_date("timestamp").alias("day"), zero.alias("forms"), zero.alias("realtime_forms"),
        zero.alias("messages"), zero.alias("valid_messages"), F.lit(1).alias("responses"),
        nonempty("UUID").alias("answered"), zero.alias("waits"))
    w = waits.select(F.to_date("at").alias("day"), zero.alias("forms"), zero.alias("realtime_forms"),
                     zero.alias("messages"), zero.alias("valid_messages"), zero.alias("responses"),
                     F.lit(None).cast("string").alias("answered"), F.lit(1).alias("waits"))
    events = f.unionByName(m).unionByName(r).unionByName(w)
    return events.groupBy("day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["forms", "realtime_forms", "messages", "valid_messages",
                                                     "responses"]],
        F.count_distinct("answered").alias("answered_uuids"),
        F.sum("waits").cast("bigint").alias("waits")).select(
        "day", "forms", "realtime_forms", "messages", "valid_messages", "responses", "answered_uuids", "waits")


def request_feature_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Departure-delay class shares of training features against real-time requests."""
    train = training.where(F.col("DepDelay").isNotNull()).select(
        F.lit("train").alias("side"), delay_class(F.col("DepDelay")).alias("class"))
    asked = with_text(requests).select(
        F.lit("request").alias("side"), delay_class(number("DepDelay")).alias("class")) \
        .where(F.col("class").isNotNull())
    both = train.unionByName(asked)
    counts = both.agg(*[F.count_if((F.col("side") == s) & (F.col("class") == k)).alias(f"{s}{k}")
                        for s in ("train", "request") for k in range(4)])
    args = ", ".join(f"{k}, train{k}, request{k}" for k in range(4))
    long = counts.selectExpr(f"stack(4, {args}) as (class, t, r)")
    everything = Window.partitionBy()
    t_total = F.sum("t").over(everything)
    r_total = F.sum("r").over(everything)
    shares = long.select(F.col("class").cast("int").alias("class"),
                         F.when(t_total > 0, F.col("t") / t_total).otherwise(0.0).alias("train_share"),
                         F.when(r_total > 0, F.col("r") / r_total).otherwise(0.0).alias("request_share"))
    return shares.withColumn("difference", F.col("request_share") - F.col("train_share"))


def poll_request_status(waits: DataFrame, responses: DataFrame) -> DataFrame:
    """Each poll answered OK with the latest prediction known by then, else WAIT.

    An as-of join: polls and responses of one UUID are merged in time order
    (a response at the poll's instant counts) and each poll takes the last
    response at or before it, so no poll-response pairs are ever formed. The
    scan is bucketed in time, so a UUID with a huge number of polls or
    responses is spread over many tasks.
    """
    answer_type = "struct<timestamp:timestamp,partition:int,offset:bigint,Prediction:double>"
    polls = waits.where(F.col("mode") == "poll").select(
        "wait_id", "UUID", F.col("at").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast("int").alias("p"), F.lit(None).cast("bigint").alias("o"),
        F.lit(None).cast(answer_type).alias("resp"))
    answers = response_ids(responses).select(
        F.lit(None).cast("bigint").alias("wait_id"), "UUID", F.col("timestamp").alias("t"), F.lit(0).alias("kind"),
        F.col("partition").alias("p"), F.col("offset").alias("o"),
        F.struct("timestamp", "partition", "offset", "Prediction").alias("resp"))
    merged = polls.unionByName(answers)
    latest = last_value_asof(merged, ["UUID"], ["t", "kind", "p", "o"], F.col("resp"), "answer")
    answered = F.col("answer").isNotNull() & F.col("UUID").isNotNull()
    return (latest.where(F.col("kind") == 1)
            .select("wait_id", "UUID", F.col("t").alias("at"),
                    F.when(answered, F.lit("OK")).otherwise(F.lit("WAIT")).alias("status"),
                    F.when(answered, F.col("answer.Prediction")).alias("prediction"),
                    F.when(answered, class_label(F.col("answer.Prediction"))).alias("label")))


def route_distance_audit(table: DataFrame, history_means: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Loaded distances against history means: not_loaded, not_flown, differs or ok."""
    t = table.select("origin", "dest", F.col("distance").alias("table_distance"), F.lit(True).alias("in_table"))
    h = history_means.select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
                             F.col("Distance").alias("history_distance"), F.lit(True).alias("in_history"))
    j = t.join(h, ["origin", "dest"], "full")
    a, b = F.col("table_distance"), F.col("history_distance")
    status = (F.when(F.col("in_table").isNull(), F.lit("not_loaded"))
              .when(F.col("in_history").isNull(), F.lit("not_flown"))
              .when(a.isNull() != b.isNull(), F.lit("differs"))
              .when(F.abs(a - b) > tolerance, F.lit("differs"))
              .otherwise(F.lit("ok")))
    return j.select("origin", "dest", "table_distance", "history_distance", status.alias("status"))


def request_route_coverage(requests: DataFrame, distances: DataFrame, routes_seen: DataFrame) -> DataFrame:
    """Per UTC day: requests, distinct routes asked for, and requests the serving data cannot cover.

    A request counts when its value is a JSON object with non-empty string
    Origin and Dest (re-sent copies count each time). ``missing_distance``
    counts requests whose exact (Origin, Dest) pair is not in the distance
    table; ``unseen_route`` those whose route is not in ``routes_seen`` (the
    model's route vocabulary). Both lookups are small tables joined after the
    requests are reduced to one row per (day, route).
    """
    asked = (with_text(requests)
             .select(F.to_date("timestamp").alias("day"), nonempty("Origin").alias("Origin"),
                     nonempty("Dest").alias("Dest"))
             .where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
             .groupBy("day", "Origin", "Dest").agg(F.count(F.lit(1)).alias("n")))
    known = distances.select(F.col("origin").alias("Origin"), F.col("dest").alias("Dest"),
                             F.lit(True).alias("has_distance")).distinct()
    seen = routes_seen.select(F.col("value").alias("route"), F.lit(True).alias("seen")).distinct()
    joined = (asked.join(known, ["Origin", "Dest"], "left")
              .withColumn("route", route(F.col("Origin"), F.col("Dest")))
              .join(seen, "route", "left"))
    return joined.groupBy("day").agg(
        F.sum("n").alias("requests"),
        F.count(F.lit(1)).alias("routes"),
        F.sum(F.when(F.col("has_distance").isNull(), F.col("n")).otherwise(0)).alias("missing_distance"),
        F.sum(F.when(F.col("seen").isNull(), F.col("n")).otherwise(0)).alias("unseen_route"))
