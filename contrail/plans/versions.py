"""Retraining the delay classifier with newly flown flights, and choosing the version that scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.calendar import calendar_fields, parse_iso_date
from contrail.model import classifier as clf
from contrail.model import versions
from contrail.operators.outcomes import latest_outcomes
from contrail.plans.training import classifier_model, training_rows, versions_root
from contrail.sources.schemas import empty_frame
from contrail.sources.tables import read_table


def flown_training_rows(flown: DataFrame) -> DataFrame:
    """Newest record of every flown flight that has a date, both delays and a distance, labelled for training."""
    day = parse_iso_date(F.col("FlightDate"))
    dated = latest_outcomes(flown).withColumn("month", F.trunc(day, "month")).withColumns(calendar_fields(day))
    return clf.training_rows(dated)


def retrain_and_promote(spark: SparkSession, data_dir: str, root: str | None = None) -> dict[str, int]:
    """Train on the saved model's rows and the flown flights before the latest month; promote the better model.

    Both models are kept as versions under ``root`` with their accuracy on the latest month. Returns the version
    number of ``saved`` and ``retrained``, or nothing if no flight can be tested. The retrained
    model must be better to be promoted.
    """
    root = root or versions_root(spark, data_dir)
    flights = flown_training_rows(read_table(spark, data_dir, "flown_flights")).persist()
    latest = flights.agg(F.max("month")).first()[0]
    if latest is None:
        return {}
    test, earlier = flights.where(F.col("month") == F.lit(latest)), flights.where(F.col("month") < F.lit(latest))
    columns = [*clf.TRAINING_REQUIRED, "label"]
    models = {"saved": classifier_model(spark, data_dir),
              "retrained": clf.fit_classifier(training_rows(spark, data_dir).select(columns).unionByName(earlier.select(columns)))}
    numbers, correct = {}, {}
    for name, model in models.items():
        numbers[name] = versions.add_version(spark, root, model)
        versions.record_accuracy(root, numbers[name], clf.accuracy(clf.score(model, test)))
    for version, found in versions.recorded_accuracy(spark, root).select("version", "correct").collect():
        correct[version] = found
    better = correct[numbers["retrained"]] > correct[numbers["saved"]]
    versions.promote(spark, root, numbers["retrained" if better else "saved"])
    flights.unpersist()
    return numbers


def retrain_and_promote_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accuracy of the saved and the retrained model on the latest month of flown flights, and which one was promoted."""
    root = root or versions_root(spark, data_dir)
    numbers = retrain_and_promote(spark, data_dir, root)
    if not numbers:
        return empty_frame(spark, "model string, test_flights bigint, correct bigint, accuracy double, promoted boolean")
    name = F.when(F.col("version") == numbers["saved"], "saved").when(F.col("version") == numbers["retrained"], "retrained")
    return (versions.recorded_accuracy(spark, root).withColumn("model", name).where("model IS NOT NULL")
            .select("model", F.col("rows").alias("test_flights"), "correct", "accuracy",
                    (F.col("version") == versions.promoted_version(spark, root)).alias("promoted")))
