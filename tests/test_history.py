import pytest

from contrail.plans import history

QUERIES = ["monthly_flight_totals", "flights_per_airplane", "airplanes_per_carrier",
           "weather_delay_histogram", "dedupe_flight_history", "flight_history_quality_report",
           "carrier_monthly_on_time", "carrier_monthly_rank", "route_delay_summary",
           "airport_hourly_delay", "route_class_mix", "distance_band_delay",
           "rolling_route_delay_7d", "route_month_over_month", "tail_rotations",
           "tail_utilization", "airport_connectivity", "tail_delay_propagation", "route_on_time_trend",
           "carrier_route_share"]


def test_tail_rotations_number_repeated_legs(spark):
    from contrail.operators import history as ops
    from contrail.sources.schemas import FLIGHT_HISTORY
    # Legs are made up for the test: one leg flown three times (exact repeats), then another.
    leg = (2024, 1, 5, 5, "2024-01-05", "AA", "N1", "10", "ATL", "SFO", 2139.0, 300.0, 5.0, 12.0,
           "0800", "1105", "0805", "1117", None)
    later = (2024, 1, 5, 5, "2024-01-05", "AA", "N1", "11", "SFO", "ATL", 2139.0, 290.0, 0.0, -3.0,
             "1230", "2040", "1230", "2037", None)
    df = spark.createDataFrame([leg, leg, later, leg], FLIGHT_HISTORY)
    original = ops.COPY_CHUNK
    try:
        for chunk in (original, 2):
            ops.COPY_CHUNK = chunk
            rows = sorted(ops.tail_rotations(df).collect(), key=lambda r: r.leg_no)
            assert [r.leg_no for r in rows] == [1, 2, 3, 4]
            assert [r.prev_dest for r in rows] == [None, "SFO", "SFO", "SFO"]
            assert [r.turnaround_minutes for r in rows] == [None, 480 - 665, 480 - 665, 750 - 665]
    finally:
        ops.COPY_CHUNK = original


def _plan(df):
    """The plan's steps as text, the last to run first."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_legs_are_shuffled_once(spark, sf_small):
    assert _plan(history.tail_rotations(spark, sf_small)).count("Exchange ") == 1


def test_legs_are_shuffled_once_before_they_are_summed(spark, sf_small):
    assert _plan(history.tail_delay_propagation(spark, sf_small)).count("Exchange ") == 2  # the second has sums per carrier


def _groups_after_dealing(df):
    steps = _plan(df)
    return steps.rindex("Exchange ") > steps.rindex("HashAggregate")


def test_distinct_rows_are_grouped_after_dealing(spark, sf_small):
    from contrail.operators import history as ops
    from contrail.sources.tables import flights
    assert _groups_after_dealing(ops.dedupe_flight_history(flights(spark, sf_small)))


def test_quality_report_groups_after_dealing(spark, sf_small):
    assert _groups_after_dealing(history.flight_history_quality_report(spark, sf_small))


def test_past_delays_read_the_history_once(spark, sf_small):
    read = history.past_delay_features(spark, sf_small).inputFiles()
    assert read and not [path for path in read if "flight_history" in path]


def test_histogram_edges_are_a_parameter(spark):
    from contrail.operators.history import delay_histogram
    df = spark.createDataFrame([(-1.0,), (0.0,), (9.5,), (10.0,), (None,), (99.0,)], "ArrDelay double")
    got = {r.label: r.value for r in delay_histogram(df, "ArrDelay", (0, 10, 20.5)).collect()}
    assert got == {"<0": 1, "0-10": 2, "10-20.5": 1, "20.5+": 1}
