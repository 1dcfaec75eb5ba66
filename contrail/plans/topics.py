"""Batch jobs over the request and response topics and the client-wait log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import history as hist
from contrail.operators import messages as msg
from contrail.plans.requests import load_route_distances
from contrail.plans.requests import distance_table
from contrail.plans.training import category_vocabularies, parse_feature_lines
from contrail.sources.tables import flights, read_table

# Example text to flag when replaying the start of the request topic.
EXAMPLE_REPLAY_TARGET = "CQL"


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real-time request UUIDs that never received a response."""
    return msg.pending_requests(read_table(spark, data_dir, "request_messages"),
                                read_table(spark, data_dir, "response_messages"))


def replay_request_topic(spark: SparkSession, data_dir: str, target: str = EXAMPLE_REPLAY_TARGET) -> DataFrame:
    """The first 20 request messages, flagging JSON and mentions of ``target``."""
    return msg.replay_topic(read_table(spark, data_dir, "request_messages"), target)


def top_requested_routes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested routes of each day."""
    return msg.top_requested_routes_daily(read_table(spark, data_dir, "request_messages"))


def request_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic from forms through messages and responses to client waits."""
    return msg.request_funnel_daily(read_table(spark, data_dir, "request_forms"),
                                    read_table(spark, data_dir, "request_messages"),
                                    read_table(spark, data_dir, "response_messages"),
                                    read_table(spark, data_dir, "client_waits"))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure-delay class mix of requests against the training features."""
    return msg.request_feature_drift(parse_feature_lines(spark, data_dir),
                                     read_table(spark, data_dir, "request_messages"))


def poll_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """OK with the prediction, or WAIT, for every client poll."""
    return msg.poll_request_status(read_table(spark, data_dir, "client_waits"),
                                   read_table(spark, data_dir, "response_messages"))


def route_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded distance table checked against distances observed in the history."""
    return msg.route_distance_audit(load_route_distances(spark, data_dir),
                                    hist.route_distances(flights(spark, data_dir)))


def request_route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, requests for routes missing from the distance table or unseen by the model."""
    routes = category_vocabularies(spark, data_dir).where(F.col("field") == "Route")
    return msg.request_route_coverage(read_table(spark, data_dir, "request_messages"),
                                      distance_table(spark, data_dir), routes)
