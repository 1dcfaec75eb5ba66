"""The stored flight history: merging deliveries, and lookups that read little of it."""

import os

from oracle import assert_matches, duck, spark_rows
from pyspark.sql import functions as F

from contrail.plans import stored_history as stored
from contrail.reference_sql import reference_sql
from contrail.sources.schemas import FLIGHT_COLUMNS, FLIGHT_HISTORY, FLOWN_FLIGHTS
from contrail.sources.tables import flights


def test_merged_history_matches_reference_sql(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        assert_matches(stored.merge_flown_flights(spark, data_dir), duck(data_dir), reference_sql("contrail.plans", "merge_flown_flights"))


def leg(date, number, delay):
    return (2024, 1, 5, 5, date, "AA", "N1", number, "ATL", "SFO", 2139.0, 300.0, 5.0, delay, "0800", "1105", "0805", "1117", None)


#: Made up for the test: two stored flights, one of them in two rows, and one without a number or a date.
HISTORY = [leg("2024-01-05", "10", 1.0), leg("2024-01-05", "10", 2.0), leg("2024-02-05", "10", 3.0), leg("soon", None, 4.0)]
#: Made up for the test: corrections, repeated ones, a cancelled flight and flights not stored before.
RECORDS = [(1, "2024-01-05", "AA", "10", "ATL", "SFO", 2100.0, 5.0, 50.0), (4, "2024-01-05", "AA", "10", "ATL", "SFO", None, None, None),
           (2, "soon", "AA", None, "ATL", "SFO", 2100.0, 5.0, 60.0), (3, "2024-03-01", "AA", "11", "ATL", "SFO", 2100.0, 5.0, 70.0),
           (5, "2024-03-01", "AA", "11", "ATL", "SFO", 2100.0, 5.0, 80.0), (6, None, "AA", "12", "ATL", "SFO", 2100.0, 5.0, 90.0)]


def test_deliveries_in_any_order_give_the_same_table(spark, tmp_path):
    tables = []
    for name, deliveries in {"one": [RECORDS], "backwards": [RECORDS[3:], RECORDS[:3], RECORDS[2:4]]}.items():
        root = f"{tmp_path}/{name}"
        stored.store_history(spark.createDataFrame(HISTORY, FLIGHT_HISTORY), root)
        for records in deliveries:
            stored.merge_delivery(spark, spark.createDataFrame(records, FLOWN_FLIGHTS), root)
        tables.append(spark_rows(stored.read_stored(spark, root)))
    assert tables[0] == tables[1]
    found = sorted((str(row.FlightDate), str(row.FlightNum), row.ArrDelay or 0.0, row.record_id or 0, row.Month or 0)
                   for row in stored.read_stored(spark, root).collect())
    assert found == [("2024-01-05", "10", 0.0, 4, 1), ("2024-01-05", "10", 0.0, 4, 1), ("2024-02-05", "10", 3.0, 0, 1),
                     ("2024-03-01", "11", 80.0, 5, 3), ("None", "12", 90.0, 6, 0), ("soon", "None", 60.0, 2, 1)]


def files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/flights") for name in names if name.endswith(".parquet")}


def test_stopped_delivery_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    stored.store_history(spark.createDataFrame(HISTORY, FLIGHT_HISTORY), root)
    before = files(root)
    with monkeypatch.context() as patched:
        patched.setattr(stored, "_put_in_place", lambda *_: None)
        stored.merge_delivery(spark, spark.createDataFrame(RECORDS[:2], FLOWN_FLIGHTS), root)
    assert files(root) == before
    assert stored.merge_delivery(spark, spark.createDataFrame(RECORDS[3:4], FLOWN_FLIGHTS), root) == ["2024-03"]
    assert stored.read_stored(spark, root).where("record_id = 4").count() == 2
    kept = {path for path in before if "flown_in=2024-02" in path or "undated" in path}
    assert kept and kept <= files(root)


def rows_scanned(df):
    """Rows that the scan of a plan without shuffles gave to the filter above it."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_lookup_reads_a_small_part(spark, sf_mid, tmp_path):
    history, root = flights(spark, sf_mid), str(tmp_path)
    stored.store_history(history, root)
    wanted = history.where("FlightNum IS NOT NULL").orderBy(F.md5(F.concat("FlightDate", "FlightNum"))).first()
    found = stored.find_stored_flight(spark, root, wanted.Carrier, wanted.FlightDate, wanted.FlightNum)
    same = (F.col("Carrier") == wanted.Carrier) & (F.col("FlightDate") == wanted.FlightDate) & (F.col("FlightNum") == wanted.FlightNum)
    assert spark_rows(found.select(*FLIGHT_COLUMNS)) == spark_rows(history.where(same).distinct())
    assert rows_scanned(found) <= history.count() / 20
    # A flight number that no row has: the Bloom filters rule out every row group.
    assert rows_scanned(stored.find_stored_flight(spark, root, wanted.Carrier, wanted.FlightDate, wanted.FlightNum + "x")) == 0
