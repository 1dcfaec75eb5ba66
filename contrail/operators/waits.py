"""Waits of request ids for their response, settled one step of broker time after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A wait that a step leaves behind: its opening, and whether an alert was raised or the answer may still come.
SETTLED = "UUID string, requested_at timestamp, outcome string"


def settle_waits(open_waits: DataFrame, messages: DataFrame, clock: int, limit_seconds: float = 60.0) -> DataFrame:
    """Carry the open waits (``UUID``, ``requested_at``) through the next ``messages`` (``UUID``, ``timestamp``, ``is_answer``).

    A request opens a wait for its id unless one is open; an answer closes it, at equal times
    after the request. A wait still open after more than ``limit_seconds`` ends in an alert, and the
    next request opens a new one. ``clock`` is the latest broker time so far, in
    microseconds since 1970. Returns (``SETTLED``) the waits that
    ended in an ``alert`` and those still ``open``; answered ones are gone. Repeated messages are combined
    before the shuffle; one task then holds the distinct messages that one id has in the step.
    """
    limit = int(limit_seconds * 1_000_000)
    carried = open_waits.select("UUID", F.unix_micros("requested_at").alias("at"), F.lit(False).alias("is_answer"))
    arrived = messages.where(F.col("UUID").isNotNull()).select("UUID", F.unix_micros("timestamp").alias("at"), "is_answer")
    events = (carried.unionByName(arrived).groupBy("UUID")
              .agg(F.array_sort(F.collect_set(F.struct("at", "is_answer"))).alias("events")))
    waits = F.expr(f"""aggregate(events, named_struct('open', cast(null AS bigint), 'missed', cast(array() AS array<bigint>)),
        (wait, event) -> named_struct(
            'open', CASE WHEN event.is_answer THEN NULL
                         WHEN wait.open IS NULL OR event.at > wait.open + {limit} THEN event.at
                         ELSE wait.open END,
            'missed', CASE WHEN event.at > wait.open + {limit} THEN concat(wait.missed, array(wait.open)) ELSE wait.missed END))""")
    missed = events.select("UUID", waits.alias("wait")).select(
        "UUID", "wait.open", F.explode(F.concat("wait.missed", F.array("wait.open"))).alias("at")).where("at IS NOT NULL")
    overdue = (F.col("at") < F.coalesce("open", F.col("at") + 1)) | (F.lit(clock) > F.col("at") + limit)
    return missed.select("UUID", F.timestamp_micros("at").alias("requested_at"),
                         F.when(overdue, "alert").otherwise("open").alias("outcome"))
