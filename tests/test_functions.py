import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions.calendar import parse_flight_date
from contrail.functions.delays import class_label, delay_class


def py_clock_minutes(text):
    if text is None or not re.fullmatch(r"[0-9]{3,4}", text):
        return None
    padded = text.zfill(4)
    h, m = int(padded[:2]), int(padded[2:])
    if h == 24:
        return 23 * 60 + 59
    if h <= 23 and m <= 59:
        return h * 60 + m
    return None


def py_flight_date(text):
    if text is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return dt.date.fromisoformat(text)
        if re.fullmatch(r"[0-9]{8}", text):
            return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
        if re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T", text):
            return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None
    return None


clock_text = st.one_of(st.none(), st.text(alphabet="0123456789", min_size=0, max_size=5),
                       st.sampled_from(["2400", "2430", "0005", "530", "45", "ab", "2360", "2500", "0959"]))


date_text = st.one_of(
    st.none(),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(lambda d: d.isoformat() + "T00:00:00"),
    st.sampled_from(["2025-02-30", "n/a", "", "12/25/2016", "2025-13-01", "20250230", " 2025-01-01", "2025-1-5"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=40))
def test_flight_date_parsing_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r.p for r in df.select(parse_flight_date(F.col("d")).alias("p")).collect()]
    assert got == [py_flight_date(v) for v in values]


def test_delay_classes_and_labels(spark):
    values = [-15.01, -15.0, -0.01, 0.0, -0.0, 29.99, 30.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.c for r in df.select(delay_class(F.col("x")).alias("c")).collect()]
    assert got == [0, 1, 1, 2, 2, 2, 3, None]
    labels = spark.createDataFrame([(0.0,), (3.0,), (4.0,), (None,)], "p double") \
        .select(class_label(F.col("p")).alias("l")).collect()
    assert [r.l for r in labels] == ["Early (15+ Minutes Early)", "Very Late (30+ Minutes Late)", "Unknown", "Unknown"]


def test_json_checks_cover_the_whole_text(spark):
    from contrail.functions.json_values import is_json, parse_object
    from contrail.session import pin_settings
    pin_settings(spark)
    objects = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1, "a": 2}', '{}']
    others = ['[1, 2]', '"s"', '5', '-1.5e3', 'true', 'null']
    broken = ['{"a": 4} trailing', '{"a": 4}}', '{"a": 4} junk }', '{"a": 4} {"b": 2}', '{"a": 4},{"b": 2}', '{"a": 4}],[{"b": 2}',
              '{"a": 4}},{"b":{"c": 2}', '{"a": 4},"b":{"c": 2}', '{"a": 1', '1],[2', '1,2', '[1]]', 'ping', '', '  ', '5 6', None]
    cases = objects + others + broken
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    rows = df.select("t", is_json(F.col("t")).alias("j"), parse_object(F.col("t")).isNotNull().alias("o")).collect()
    assert [r.t for r in rows if r.j] == objects + others
    assert [r.t for r in rows if r.o] == objects


def test_text_fields_take_only_json_strings(spark):
    # The messages and lines are made up for the test.
    from contrail.operators.messages import text, with_text
    from contrail.session import pin_settings
    from contrail.sources.feature_lines import decode_feature_lines
    pin_settings(spark)
    values = ['"AA"', 'true', '5', '["x"]', '{"a": 1}', 'null', '"BB", "Carrier": "CC"']
    lines = spark.createDataFrame([(i, '{"Carrier": %s, "Distance": 2}' % v) for i, v in enumerate(values)], "line_no long, value string")
    want = ["AA", None, None, None, None, None, "CC"]
    messages = with_text(lines.select("line_no", F.col("value").cast("binary").alias("value")))
    assert [r.c for r in messages.orderBy("line_no").select(text("Carrier").alias("c")).collect()] == want
    assert [(r.Carrier, r.Distance) for r in decode_feature_lines(lines).orderBy("line_no").collect()] == [(c, 2.0) for c in want]

