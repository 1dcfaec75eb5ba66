"""Alerts for unanswered requests, with only the undecided ones kept between steps.

Both topics are read as one stream. Each micro-batch is settled day by day of broker time; a
step reads the waits that the step before left open, and writes its alerts and its own open waits
under ``batch=<id>/day=<day>``. A retried batch starts from the batch before it and rewrites its
own steps, so nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.calendar import utc_date
from contrail.operators import messages as msg
from contrail.operators.waits import settle_waits
from contrail.session import fresh_folder
from contrail.sources.files import list_names, path_exists
from contrail.sources.schemas import empty_frame, struct_of
from contrail.streaming.jobs import AVAILABLE_NOW

WAITS = struct_of("UUID string, requested_at timestamp")
MESSAGES = struct_of("UUID string, timestamp timestamp, is_answer boolean, day date")


def _last_step(spark: SparkSession, root: str, before: int) -> str | None:
    """Folder of the newest step of the batches before ``before``."""
    batches = sorted(name for name in list_names(spark, root) if name.startswith("batch=") and int(name[6:]) < before)
    days = sorted(name for name in list_names(spark, f"{root}/{batches[-1]}") if name.startswith("day=")) if batches else []
    return f"{root}/{batches[-1]}/{days[-1]}" if days else None


def _open_waits(spark: SparkSession, step: str | None) -> DataFrame:
    if step is None or not path_exists(spark, f"{step}/outcome=open"):
        return empty_frame(spark, WAITS)
    return spark.read.schema(WAITS).parquet(f"{step}/outcome=open")


def alert_unanswered(requests: DataFrame, responses: DataFrame, root: str, checkpoint: str, limit_seconds: float = 60.0,
                     trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Raise an alert for each wait of more than ``limit_seconds``, in the first day with a message after that.

    Messages of one topic may come in any order within a micro-batch; a batch continues
    where the one before it ended. Unreadable messages only move the clock.
    """
    both = (msg.with_text(requests).select(msg.nonempty("UUID").alias("UUID"), "timestamp", F.lit(False).alias("is_answer"))
            .unionByName(msg.with_text(responses).select(msg.nonempty("UUID").alias("UUID"), "timestamp", F.lit(True).alias("is_answer"))))

    def settle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Sorted out by day once, so that a step reads its own messages only.
        arrived = fresh_folder(spark, "waits-arrived")
        batch.withColumn("day", utc_date(F.col("timestamp"))).hint("rebalance", "day").write.partitionBy("day").parquet(arrived)
        messages = spark.read.schema(MESSAGES).parquet(arrived)
        steps = messages.groupBy("day").agg(F.max(F.unix_micros("timestamp")).alias("clock")).orderBy("day").collect()
        before = _last_step(spark, root, batch_id)
        for day, clock in steps:
            step = f"{root}/batch={batch_id:09d}/day={day}"
            (settle_waits(_open_waits(spark, before), spark.read.schema(MESSAGES).parquet(f"{arrived}/day={day}"), clock, limit_seconds)
             .write.mode("overwrite").partitionBy("outcome").parquet(step))
            before = step

    return (both.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(settle).start())


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts raised so far, with the day of the step that raised each."""
    if not path_exists(spark, root):
        return empty_frame(spark, "UUID string, requested_at timestamp, batch_day date")
    steps = spark.read.schema("UUID string, requested_at timestamp, batch int, day date, outcome string").parquet(root)
    return steps.where("outcome = 'alert'").select("UUID", "requested_at", F.col("day").alias("batch_day"))
