import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.operators.sequences import last_value_asof


def _rows(seed, n=400):
    rnd = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        key = rnd.choice(["a", "a", "a", "b", None])
        t = start + dt.timedelta(seconds=rnd.randint(0, 900), microseconds=rnd.choice([0, 500000]))
        value = rnd.choice([None, None, rnd.randint(0, 99)])
        rows.append((i, key, t, value))
    return rows


def test_bucketed_scan_equals_plain_window(spark):
    for seed in range(3):
        df = spark.createDataFrame(_rows(seed), "id int, k string, t timestamp, v int")
        for inclusive in (True, False):
            got = last_value_asof(df, ["k"], ["t", "id"], F.col("v"), "out", inclusive=inclusive, bucket_seconds=7)
            frame = Window.partitionBy("k").orderBy("t", "id").rowsBetween(
                Window.unboundedPreceding, Window.currentRow if inclusive else -1)
            want = df.withColumn("out", F.last("v", ignorenulls=True).over(frame))
            assert sorted(map(tuple, got.select("id", "out").collect())) == \
                sorted(map(tuple, want.select("id", "out").collect()))



_row = st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 600), st.one_of(st.none(), st.integers(0, 9)))


@settings(max_examples=25, deadline=None)
@given(st.lists(_row, min_size=1, max_size=60), st.integers(1, 120), st.booleans())
def test_bucketed_scan_property(spark, rows, bucket_seconds, inclusive):
    start = dt.datetime(2025, 1, 1)
    data = [(i, k, start + dt.timedelta(seconds=s), v) for i, (k, s, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, k string, t timestamp, v int")
    got = last_value_asof(df, ["k"], ["t", "id"], F.col("v"), "out", inclusive=inclusive,
                          bucket_seconds=bucket_seconds)
    expected = {}
    for key in {r[1] for r in data}:
        members = sorted((r for r in data if r[1] == key), key=lambda r: (r[2], r[0]))
        last = None
        for r in members:
            if inclusive and r[3] is not None:
                last = r[3]
            expected[r[0]] = last
            if not inclusive and r[3] is not None:
                last = r[3]
    assert {r.id: r.out for r in got.select("id", "out").collect()} == expected
