"""Alerts with carried state, past delays, outcomes of served predictions, model versions and the whole chain."""

import datetime as dt

import pytest
from oracle import assert_matches, duck, spark_rows
from pyspark.sql import functions as F
from contrail.operators.past_delays import past_delay_features
from contrail.plans import  history, outcomes
from contrail.reference_sql import reference_sql
from contrail.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, package", [(history.past_delay_features, "contrail.operators"),
                                          (outcomes.prediction_accuracy_by_route, "contrail.plans")])
def test_results_match_reference_sql(spark, data_root, folder, job, package):
    data_dir = f"{data_root}/{folder}"
    assert_matches(job(spark, data_dir), duck(data_dir), reference_sql(package, job.__name__))


START = dt.datetime(2025, 1, 1, 23, 59, 0)


def message(uuid, seconds):
    value = b'{"UUID": "%s"}' % uuid.encode() if uuid else b"unreadable"
    return None, value, "t", 0, seconds, START + dt.timedelta(seconds=seconds), 0


#: Made up for the test: (request id, second) of both topics, in three deliveries.
DELIVERIES = [([("late", 0), ("in time", 0), ("again", 0), ("again", 30), ("night", 50)], [("in time", 60)]),
              ([("again", 61)], [("late", 61), ("night", 110), (None, 100)]),
              ([("last", 90000)], [("again", 122), (None, 90060)])]


def test_later_delays_change_no_earlier_row(spark, sf_small):
    flights = read_table(spark, sf_small, "flight_history")
    day = "2023-06-15"
    changed = flights.withColumn("ArrDelay", F.when(F.col("FlightDate") >= day, F.col("ArrDelay") + 100).otherwise(F.col("ArrDelay")))
    past = [[row for row in spark_rows(past_delay_features(rows).drop("ArrDelay")) if row[0] <= day] for rows in (flights, changed.unionByName(changed))]
    assert past[0] and past[0] == past[1]
