import pytest
from oracle import assert_matches, duck

from contrail.plans import topics
from contrail.reference_sql import reference_sql

PLANS = "contrail.plans"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["pending_requests", "top_requested_routes_daily", "request_funnel_daily",
                                  "request_feature_drift", "poll_request_status", "route_distance_audit",
                                  "request_route_coverage"])
def test_topic_queries_match_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_matches(getattr(topics, name)(spark, data_dir), duck(data_dir), reference_sql(PLANS, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches(topics.replay_request_topic(spark, data_dir), duck(data_dir),
                   reference_sql(PLANS, "replay_request_topic", target=topics.EXAMPLE_REPLAY_TARGET))


def test_poll_status_edge_cases(spark):
    import datetime as dt
    from contrail.operators.messages import poll_request_status
    from contrail.sources.schemas import CLIENT_WAITS, TOPIC_MESSAGES
    t = dt.datetime(2025, 1, 1, 0, 0, 0)
    s = dt.timedelta(seconds=1)
    waits = spark.createDataFrame([(1, "u1", "a", "poll", t), (2, "u1", "a", "poll", t + 2 * s),
                                   (3, "u1", "a", "poll", t + 5 * s), (4, None, "b", "poll", t + 5 * s),
                                   (5, "", "b", "poll", t + 5 * s), (6, "u1", "c", "socket", t + 5 * s)], CLIENT_WAITS)
    # Response values are made up for the test.
    responses = spark.createDataFrame([
        (None, b'{"UUID": "u1", "Prediction": 2.0}', "r", 0, 1, t + 2 * s, 0),
        (None, b'{"UUID": "u1", "Prediction": 3.0}', "r", 0, 2, t + 4 * s, 0),
        (None, b'{"UUID": "u1", "Prediction": 7.0}', "r", 0, 3, t + 10 * s, 0),
        (None, b'not json', "r", 0, 4, t, 0)], TOPIC_MESSAGES)
    got = {r.wait_id: (r.status, r.prediction, r.label) for r in poll_request_status(waits, responses).collect()}
    assert got == {1: ("WAIT", None, None), 2: ("OK", 2.0, "Slightly Late (0-30 Minute Delay)"),
                   3: ("OK", 3.0, "Very Late (30+ Minutes Late)"), 4: ("WAIT", None, None), 5: ("WAIT", None, None)}
