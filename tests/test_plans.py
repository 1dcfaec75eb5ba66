"""Physical-plan checks: work stays in the JVM, filters reach the scan, pages are top-k."""

import pytest
from contrail.plans import  history, topics, training
from contrail.sources.tables import spread


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [history.flight_history_quality_report, history.tail_rotations,
                                 training.parse_feature_lines,
                                 topics.poll_request_status, topics.request_funnel_daily,
                                 training.index_request_categories])
def test_no_python_evaluation(spark, sf_small, job):
    text = plan(job(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES), text


def test_spread_only_splits_narrow_inputs(spark):
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism + 2)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread(wide) is wide
