"""Linear regression of arrival delay in minutes for queued requests."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.tables import spread

CATEGORICAL = ["Origin", "Dest", "FlightNum"]
NUMERIC = ["Distance", "DayOfYear", "DayOfMonth", "DayOfWeek"]


def regression_rows(parsed: DataFrame) -> DataFrame:
    cond = F.col("ArrDelay").isNotNull()
    for c in CATEGORICAL + NUMERIC:
        cond = cond & F.col(c).isNotNull()
    return parsed.where(cond)


def fit_regressor(training: DataFrame) -> PipelineModel:
    """Categories one-hot encoded (unseen values encode as all zeros), numbers as is."""
    indexed = [f"{c}_code" for c in CATEGORICAL]
    encoded = [f"{c}_onehot" for c in CATEGORICAL]
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=True),
        VectorAssembler(inputCols=encoded + NUMERIC, outputCol="regression_features"),
        LinearRegression(featuresCol="regression_features", labelCol="ArrDelay",
                         predictionCol="PredictedArrDelay", maxIter=100),
    ]
    training = spread(training).persist()
    model = Pipeline(stages=stages).fit(training)
    training.unpersist()
    return model


def predict_delay(model: PipelineModel, requests: DataFrame) -> DataFrame:
    return model.transform(requests).drop("regression_features", *[f"{c}_code" for c in CATEGORICAL],
                                          *[f"{c}_onehot" for c in CATEGORICAL])
