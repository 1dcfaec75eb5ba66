"""The four-class arrival-delay classifier: training rows, fitting, scoring.

The saved model is one ``PipelineModel``: route derivation, the four category
indexers (unseen or null values map to one extra index), the nine-slot
feature assembly and a random forest. Batch and streaming scoring call the
same :func:`score`, so both see identical features and predictions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.delays import delay_class
from contrail.sources.tables import spread
from contrail.model.vocabulary import apply_indexers, category_vocabularies, indexer_from_vocabularies, with_route

NUMERIC_FEATURES = ["DepDelay", "Distance", "DayOfMonth", "DayOfWeek", "DayOfYear"]
INDEX_FEATURES = ["Carrier_index", "Origin_index", "Dest_index", "Route_index"]
FEATURE_COLUMNS = NUMERIC_FEATURES + INDEX_FEATURES
TRAINING_REQUIRED = ["ArrDelay", "DepDelay", "Distance", "DayOfMonth", "DayOfWeek", "DayOfYear",
                     "Carrier", "Origin", "Dest"]

NUM_TREES = 20
MAX_DEPTH = 5
TRAINING_SEED = 27
# Memory budget of the forest's split statistics, per executor.
MAX_MEMORY_MB = 1024

ROUTE_STAGE_SQL = "SELECT *, concat(Origin, '-', Dest) AS Route FROM __THIS__"


def training_rows(parsed: DataFrame) -> DataFrame:
    """Parsed feature rows usable for training, with the class label."""
    cond = F.lit(True)
    for c in TRAINING_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return parsed.where(cond).withColumn("label", delay_class(F.col("ArrDelay")).cast("double"))


def fit_classifier(training: DataFrame, seed: int = TRAINING_SEED, num_trees: int = NUM_TREES,
                   max_depth: int = MAX_DEPTH) -> PipelineModel:
    """Fit the pipeline on training rows (as returned by :func:`training_rows`)."""
    return fit_classifiers(training, [(num_trees, max_depth)], seed)[0]


def fit_classifiers(training: DataFrame, settings: list[tuple[int, int]], seed: int = TRAINING_SEED) -> list[PipelineModel]:
    """Fit one pipeline per number of trees and depth; all share the indexers.

    ``maxBins`` is set one above the largest vocabulary (plus its unseen
    index), the least the forest accepts for categorical features.
    """
    training = spread(training).persist()
    routed = SQLTransformer(statement=ROUTE_STAGE_SQL)
    vocab = category_vocabularies(with_route(training))
    indexers = indexer_from_vocabularies(vocab)
    largest = max(len(ix.labels) for ix in indexers) + 1
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features_vector", handleInvalid="keep")
    prepared = assembler.transform(apply_indexers(indexers, routed.transform(training)))
    models = []
    for num_trees, max_depth in settings:
        forest = RandomForestClassifier(featuresCol="features_vector", labelCol="label",
                                        predictionCol="Prediction", numTrees=num_trees, maxDepth=max_depth,
                                        maxBins=max(32, largest + 1), maxMemoryInMB=MAX_MEMORY_MB, seed=seed)
        models.append(PipelineModel(stages=[routed, *indexers, assembler, forest.fit(prepared)]))
    training.unpersist()
    return models


def save_classifier(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing any model at ``path``."""
    model.write().overwrite().save(path)


def load_classifier(path: str) -> PipelineModel:
    """Load a saved pipeline once; score any number of frames or streams with it."""
    return PipelineModel.load(path)


def score(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add ``Prediction`` (a class 0.0-3.0) and drop the model's working columns."""
    scored = model.transform(requests)
    working = set(INDEX_FEATURES) | {"features_vector", "rawPrediction", "probability"}
    keep = [c for c in scored.columns if c not in working]
    return scored.select(*keep)


def class_counts(scored: DataFrame) -> DataFrame:
    """Per class 0-3: training rows with that label and rows predicted as it."""
    counts = scored.agg(*[F.count_if(F.col("label") == k).alias(f"l{k}") for k in range(4)],
                        *[F.count_if(F.col("Prediction") == k).alias(f"p{k}") for k in range(4)])
    args = ", ".join(f"{k}, l{k}, p{k}" for k in range(4))
    return counts.selectExpr(f"stack(4, {args}) as (class, label_rows, predicted_rows)") \
        .select(F.col("class").cast("int"), "label_rows", "predicted_rows")


def accuracy(scored: DataFrame) -> DataFrame:
    """rows, correct and accuracy of a scored frame with ``label`` and ``Prediction``."""
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("Prediction") == F.col("label")).alias("correct")) \
        .select("rows", "correct", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy"))
