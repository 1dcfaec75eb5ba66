"""The forecast of late arrivals for the latest month of the flight history."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.model import late_forecast as model
from contrail.operators.past_delays import dated_flights
from contrail.session import fresh_folder
from contrail.sources.tables import flights, stored

FORECAST_COLUMNS = ["FlightDate", "Carrier", "TailNum", "FlightNum", "Origin", "Dest", "CRSDepTime"]
#: Given to every flight if no earlier month has flights to learn from.
NOTHING_KNOWN = 0.5


def forecast_late_arrivals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Probability that each flight of the latest month arrives 15 minutes late or more, learnt from earlier months.

    Repeated records count once, cancelled flights get a forecast too. The inputs are kept by month in
    ``<root>/features``, the distinct flights in ``<root>/flights`` and the fitted model in ``<root>/model``.
    """
    root = root or fresh_folder(spark, "late-forecast")
    dated = stored(dated_flights(flights(spark, data_dir)).select(*FORECAST_COLUMNS, "Distance", "DepDelay", "ArrDelay"),
                   f"{root}/flights")
    features = model.forecast_features(dated).select(*FORECAST_COLUMNS, *model.NUMBERS, "hour", "weekday", "late",
                                                     F.trunc("FlightDate", "month").alias("flown_in"), F.col("ArrDelay").isNotNull().alias("arrived"))
    features = stored(features, f"{root}/features")
    latest = features.agg(F.max("flown_in")).first()[0]
    asked, known = features.where(F.col("flown_in") == F.lit(latest)), features.where((F.col("flown_in") < F.lit(latest)) & F.col("arrived"))
    if not known.take(1):
        return asked.select(*FORECAST_COLUMNS, F.lit(NOTHING_KNOWN).alias("late_probability"))
    model.fit_forecast(known).write().overwrite().save(f"{root}/model")
    fitted = PipelineModel.load(f"{root}/model")  # without the summary of its training, which would be sent to every task
    return model.late_probability(fitted, asked).select(*FORECAST_COLUMNS, "late_probability")
