"""How likely a flight is to arrive late, judged the day before by its schedule and past delays."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.calendar import iso_weekday
from contrail.functions.clocks import clock_hour
from contrail.operators.past_delays import DELAY_GROUPS, with_past_delays

LATE_MINUTES = 15
CATEGORIES = ["Carrier", "Origin", "Dest", "hour", "weekday"]
NUMBERS = ["miles", *[f"{group}_{name}" for group in DELAY_GROUPS for name in ("known", "delay")]]


def forecast_features(flights: DataFrame) -> DataFrame:
    """What is known of each flight the day before, and whether it was late (null if it never arrived).

    ``flights`` have ``FlightDate`` as a date. Past delays count flights with both delays, of earlier days only.
    """
    flown = flights.withColumn("ArrDelay", F.when(F.col("DepDelay").isNotNull(), F.col("ArrDelay")))
    past = {}
    for group in DELAY_GROUPS:
        past[f"{group}_known"] = F.log1p(f"{group}_flights")
        past[f"{group}_delay"] = F.coalesce(f"{group}_mean_delay", F.lit(0.0))
    return with_past_delays(flights, flown).withColumns({
        "hour": clock_hour(F.col("CRSDepTime")).cast("string"), "weekday": iso_weekday(F.col("FlightDate")).cast("string"),
        "miles": F.coalesce("Distance", F.lit(0.0)), "late": (F.col("ArrDelay") >= LATE_MINUTES).cast("double"), **past})


def fit_forecast(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on flights known to be late or not. Categories never seen, and nulls, share an extra slot."""
    indexed, encoded = [f"{name}_index" for name in CATEGORIES], [f"{name}_slots" for name in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, *NUMBERS], outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="late", regParam=0.01, maxIter=50)]).fit(features)


def late_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``late_probability`` to flights."""
    return model.transform(features).withColumn("late_probability", vector_to_array("probability")[1])
