"""Jobs around the training-feature export and the delay models.

A fitted model is saved once per input and reused: :func:`classifier_model`
keys the saved pipeline by the export's content, so every job that scores
(training reports, daily scoring, streaming) shares one fit.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.functions.calendar import calendar_fields, parse_flight_date
from contrail.functions.sampling import key_hash_sample
from contrail.model import classifier as clf
from contrail.model import regressor as reg
from contrail.model import tuning
from contrail.model.versions import load_promoted
from contrail.model.vocabulary import category_vocabularies as build_vocabularies
from contrail.model.vocabulary import apply_indexers, indexer_from_vocabularies, with_route
from contrail.operators import features as feats
from contrail.plans.exports import FEATURE_EXPORT, read_json_export
from contrail.session import fresh_folder, pin_settings, table_path, work_root
from contrail.sources.feature_lines import decode_feature_lines
from contrail.sources.files import fingerprint, path_exists, write_marker
from contrail.sources.tables import read_table

log = logging.getLogger(__name__)

MODEL_FORMAT = "classifier-v2"
HOLDOUT_SEED = 5
HOLDOUT_FRACTION = 0.2
PREVIEW_SEED = 18
PREVIEW_FRACTION = 0.001
PREVIEW_ROWS = 6

_fitted: dict[str, PipelineModel] = {}


def parse_feature_lines(spark: SparkSession, data_dir: str, skipped: Observation | None = None) -> DataFrame:
    """Typed rows of the feature export text (blank and non-object lines skipped).

    ``skipped.get["lines"]`` is the number of lines skipped, once the rows have been used.
    """
    return decode_feature_lines(read_table(spark, data_dir, "feature_lines"), skipped)


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feats.feature_null_profile(parse_feature_lines(spark, data_dir))


def delay_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return feats.delay_class_labels(parse_feature_lines(spark, data_dir))


def sample_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feats.sample_feature_rows(parse_feature_lines(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.training_rows(parse_feature_lines(spark, data_dir))


def category_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies of Carrier, Origin, Dest and Route over the training rows."""
    return build_vocabularies(with_route(training_rows(spark, data_dir)))


# ------------------------------------------------------------------ models

def _model_dir(spark: SparkSession, data_dir: str, kind: str) -> str:
    key = fingerprint(spark, table_path(data_dir, "feature_lines"), MODEL_FORMAT, kind)
    return f"{work_root(spark)}/models/{kind}-{key}"


def _fit_or_load(spark: SparkSession, data_dir: str, kind: str, fit) -> tuple[PipelineModel, str]:
    folder = _model_dir(spark, data_dir, kind)
    if folder in _fitted:
        return _fitted[folder], folder
    if path_exists(spark, f"{folder}/_FITTED"):
        model = clf.load_classifier(folder)
    else:
        model = fit()
        clf.save_classifier(model, folder)
        write_marker(spark, f"{folder}/_FITTED")
    _fitted[folder] = model
    return model, folder


def classifier_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The delay classifier fitted on this folder's feature export (fitted once, then loaded)."""
    return _fit_or_load(spark, data_dir, "delay-classifier",
                        lambda: clf.fit_classifier(training_rows(spark, data_dir)))[0]


def versions_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the model versions that retraining keeps for this folder's classifier."""
    return _model_dir(spark, data_dir, "delay-classifier") + "-versions"


def scoring_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The model that scoring jobs use: the promoted version, or the saved classifier before any promotion."""
    return load_promoted(spark, versions_root(spark, data_dir)) or classifier_model(spark, data_dir)


@dataclass
class TrainingReport:
    """What a training run reports besides the saved model."""
    model: PipelineModel
    model_dir: str
    null_profile: DataFrame
    class_counts: DataFrame
    accuracy: DataFrame


def train_classifier(spark: SparkSession, data_dir: str) -> TrainingReport:
    """Fit the classifier, replace the saved one that scoring jobs load, and build the reports."""
    folder = _model_dir(spark, data_dir, "delay-classifier")
    skipped = Observation("feature lines skipped")
    model = clf.fit_classifier(clf.training_rows(parse_feature_lines(spark, data_dir, skipped)))
    log.info("feature export: %d lines skipped", skipped.get["lines"])
    clf.save_classifier(model, folder)
    write_marker(spark, f"{folder}/_FITTED")
    _fitted[folder] = model
    scored = clf.score(model, training_rows(spark, data_dir))
    return TrainingReport(model, folder, feature_null_profile(spark, data_dir),
                          clf.class_counts(scored), clf.accuracy(scored))


def train_from_export(spark: SparkSession, export_path: str, model_dir: str) -> TrainingReport:
    """Fit the classifier on a feature export written by the extraction job and save it.

    The export is read with its declared schema (absent fields are null); the
    model replaces any previous one at ``model_dir``.
    """
    rows = read_json_export(spark, export_path, FEATURE_EXPORT).withColumn("line_no", F.monotonically_increasing_id())
    training = clf.training_rows(rows)
    model = clf.fit_classifier(training)
    clf.save_classifier(model, model_dir)
    scored = clf.score(model, training)
    return TrainingReport(model, model_dir, feats.feature_null_profile(rows), clf.class_counts(scored),
                          clf.accuracy(scored))


def train_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: training rows labelled with it and training rows predicted as it."""
    return train_classifier(spark, data_dir).class_counts


def training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training rows the fitted classifier predicts correctly."""
    return clf.accuracy(clf.score(classifier_model(spark, data_dir), training_rows(spark, data_dir)))


def preview_predictions(spark: SparkSession, data_dir: str, fraction: float = PREVIEW_FRACTION) -> DataFrame:
    """The six earliest-departing rows of a small keyed sample, scored, beside their labels."""
    model = classifier_model(spark, data_dir)
    rows = training_rows(spark, data_dir)
    sampled = rows.where(key_hash_sample(F.col("line_no"), PREVIEW_SEED, fraction))
    first = sampled.orderBy(F.col("CRSDepTime").asc_nulls_last(), F.col("line_no")).limit(PREVIEW_ROWS)
    return clf.score(model, first).select(
        "line_no", "CRSDepTime", "Carrier", "Origin", "Dest", "DepDelay", "ArrDelay",
        F.col("label").cast("int").alias("label"), "Prediction")


def evaluate_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts on keyed held-out rows of a model fitted on the rest."""
    rows = training_rows(spark, data_dir)
    held = key_hash_sample(F.col("line_no"), HOLDOUT_SEED, HOLDOUT_FRACTION)
    model, _ = _fit_or_load(spark, data_dir, "delay-classifier-holdout",
                            lambda: clf.fit_classifier(rows.where(~held)))
    scored = clf.score(model, rows.where(held))
    return (scored.groupBy(F.col("label").cast("int").alias("label"),
                           F.col("Prediction").cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("rows")))


def tune_delay_classifier(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accuracy of each number of trees and depth in cross-validation, and which was chosen.

    The chosen setting's model, trained on all rows, is saved to ``<root>/model``, from where scoring jobs can load it.
    """
    root = root or fresh_folder(spark, "tuning")
    lines = read_table(spark, data_dir, "feature_lines").withColumn("fold", tuning.fold_of(F.col("value")))
    rows = clf.training_rows(decode_feature_lines(lines, keep=("fold",))).persist()
    tuning.with_choice(tuning.cross_validated(rows)).write.parquet(f"{root}/accuracy")
    measured = spark.read.parquet(f"{root}/accuracy")
    chosen = measured.where("chosen").first()
    if chosen.rows:
        clf.save_classifier(clf.fit_classifier(rows.drop("fold"), num_trees=chosen.trees, max_depth=chosen.depth), f"{root}/model")
    rows.unpersist()
    return measured


# ------------------------------------------------------------------ requests

def queued_with_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_route(read_table(spark, data_dir, "queued_requests"))


def index_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-vocabulary indexes of each queued request's categories."""
    indexers = indexer_from_vocabularies(category_vocabularies(spark, data_dir))
    indexed = apply_indexers(indexers, queued_with_route(spark, data_dir))
    return indexed.select("_id", "Carrier", "Origin", "Dest", "Route",
                          *[F.col(c).cast("double").alias(c) for c in clf.INDEX_FEATURES])


def with_request_calendar(requests: DataFrame) -> DataFrame:
    """Re-derive DayOfMonth, DayOfWeek (ISO) and DayOfYear from the typed FlightDate text."""
    day = parse_flight_date(F.col("FlightDate"))
    return requests.withColumns(calendar_fields(day))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-slot model input of each queued request, in model order."""
    indexers = indexer_from_vocabularies(category_vocabularies(spark, data_dir))
    rows = apply_indexers(indexers, with_request_calendar(queued_with_route(spark, data_dir)))
    slots = [F.col(c).cast("double") for c in clf.FEATURE_COLUMNS]
    complete = F.lit(True)
    for c in clf.NUMERIC_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return rows.select("_id", F.when(complete, F.array(*slots)).alias("features"))


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request values of Carrier, Origin, Dest, Route missing from the training vocabularies."""
    vocab = category_vocabularies(spark, data_dir).select("field", "value")
    fields = ["Carrier", "Origin", "Dest", "Route"]
    pairs = ", ".join(f"'{f}', `{f}`" for f in fields)
    long = queued_with_route(spark, data_dir).selectExpr(f"stack(4, {pairs}) as (field, value)")
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("requests"))
    known = vocab.withColumn("known", F.lit(True))
    joined = counts.join(known, ["field", "value"], "left")
    return joined.where(F.col("known").isNull()).select("field", "value", "requests")


def train_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival delay in minutes for each scorable queued request."""
    parsed = parse_feature_lines(spark, data_dir)
    model, _ = _fit_or_load(spark, data_dir, "delay-regressor",
                            lambda: reg.fit_regressor(reg.regression_rows(parsed)))
    pin_settings(spark)
    requests = with_request_calendar(read_table(spark, data_dir, "queued_requests"))
    day = parse_flight_date(F.col("FlightDate"))
    scorable = requests.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
                              & F.col("FlightNum").isNotNull() & F.col("Distance").isNotNull()
                              & day.isNotNull())
    return reg.predict_delay(model, scorable).select("_id", "PredictedArrDelay")


