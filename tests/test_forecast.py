"""The forecast of late arrivals and the choice of forest settings."""

import hashlib

from oracle import spark_rows
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from contrail.plans import forecast, training
from contrail.sources.tables import flights, read_table


def late_pairs_ranked(rows):
    """Share of pairs of a late and another flight in which the late one has the higher probability."""
    late, other = ([row.late_probability for row in rows if row.late == late] for late in (True, False))
    return sum((a > b) + (a == b) / 2 for a in late for b in other) / (len(late) * len(other))


def test_late_flights_get_higher_probabilities(spark, sf_mid, tmp_path):
    found = forecast.forecast_late_arrivals(spark, sf_mid, str(tmp_path))
    history = flights(spark, sf_mid).distinct().where("FlightDate >= '2024-12-01'")
    rows = found.collect()
    assert len(rows) == history.count() and all(0 <= row.late_probability <= 1 for row in rows)
    keys = ["Carrier", "TailNum", "FlightNum", "Origin", "Dest", "CRSDepTime"]
    outcomes = history.where("ArrDelay IS NOT NULL").select(F.to_date("FlightDate").alias("FlightDate"), *keys, (F.col("ArrDelay") >= 15).alias("late"))
    judged = found.join(outcomes, ["FlightDate", *keys]).collect()
    assert len(judged) > 1000 and late_pairs_ranked(judged) >= 0.53
    PipelineModel.load(f"{tmp_path}/model")


def test_later_delays_change_no_earlier_forecast(spark, sf_small, tmp_path):
    history, day = flights(spark, sf_small), "2024-12-15"
    later = F.col("FlightDate") >= day
    changed = history.withColumn("ArrDelay", F.when(later, F.col("ArrDelay") * 3 + 50).otherwise(F.col("ArrDelay")))
    changed.write.parquet(f"{tmp_path}/flight_history.parquet")
    first, second = ([(*row[:-1], round(row[-1], 6)) for row in spark_rows(forecast.forecast_late_arrivals(spark, folder)) if row[0] <= day]
                     for folder in (sf_small, str(tmp_path)))
    assert first and first == second


def test_history_of_one_month_has_nothing_to_learn_from(spark, sf_small, tmp_path):
    flights(spark, sf_small).where("FlightDate LIKE '2024-03-%'").write.parquet(f"{tmp_path}/flight_history.parquet")
    assert {row.late_probability for row in forecast.forecast_late_arrivals(spark, str(tmp_path)).collect()} == {0.5}


def test_distinct_flights_are_stored_for_all_groups(spark, sf_small, tmp_path):
    month = flights(spark, sf_small).where("FlightDate LIKE '2024-03-%'")
    month.unionAll(month).write.parquet(f"{tmp_path}/flight_history.parquet")
    forecast.forecast_late_arrivals(spark, str(tmp_path), f"{tmp_path}/forecast")
    assert spark.read.parquet(f"{tmp_path}/forecast/flights").count() == month.distinct().count()


def test_setting_with_most_correct_rows_is_chosen(spark, sf_small, tmp_path):
    rows = training.tune_delay_classifier(spark, sf_small, str(tmp_path)).collect()
    assert sorted((row.trees, row.depth) for row in rows) == [(20, 5), (20, 10), (50, 5), (50, 10)]
    labels = training.training_rows(spark, sf_small).groupBy("label").count().collect()
    total = sum(row["count"] for row in labels)
    assert {row.rows for row in rows} == {total}
    best = min(rows, key=lambda row: (-row.correct, row.trees, row.depth))
    assert [row for row in rows if row.chosen] == [best]
    forest = PipelineModel.load(f"{tmp_path}/model").stages[-1]
    assert forest.getNumTrees == best.trees


def test_skipped_lines_are_counted_on_the_way(spark, sf_mid):
    skipped = Observation()
    rows = training.parse_feature_lines(spark, sf_mid, skipped).count()
    assert skipped.get["lines"] == read_table(spark, sf_mid, "feature_lines").count() - rows > 0
