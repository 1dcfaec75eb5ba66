import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from contrail.model import classifier as clf
from contrail.plans import training


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def test_class_counts_and_accuracy_laws(spark, mid_dir):
    report = training.train_classifier(spark, mid_dir)
    counts = {r["class"]: r for r in report.class_counts.collect()}
    assert sorted(counts) == [0, 1, 2, 3]
    rows = training.training_rows(spark, mid_dir).count()
    assert sum(r.predicted_rows for r in counts.values()) == rows
    assert sum(r.label_rows for r in counts.values()) == rows
    acc = report.accuracy.first()
    assert acc.rows == rows and 0 <= acc.correct <= rows
    largest_share = max(r.label_rows for r in counts.values()) / rows
    assert acc.accuracy >= largest_share + 0.10


def test_training_replaces_the_model_that_scoring_loads(spark, data_root):
    small = f"{data_root}/sf0.001"
    first = training.train_classifier(spark, small)
    second = training.train_classifier(spark, small)
    assert first.model_dir == second.model_dir and first.model.uid != second.model.uid
    assert PipelineModel.load(second.model_dir).uid == second.model.uid
    assert training.classifier_model(spark, small).uid == second.model.uid


def test_reloaded_model_predicts_identically(spark, mid_dir, tmp_path):
    model = training.classifier_model(spark, mid_dir)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    rows = training.training_rows(spark, mid_dir)
    a = clf.score(model, rows).select("line_no", F.col("Prediction").alias("a"))
    b = clf.score(reloaded, rows).select("line_no", F.col("Prediction").alias("b"))
    assert a.join(b, "line_no").where(F.col("a") != F.col("b")).count() == 0


def test_category_changes_can_change_prediction(spark, mid_dir):
    model = training.classifier_model(spark, mid_dir)
    rows = training.training_rows(spark, mid_dir).limit(300)
    base = clf.score(model, rows).select("line_no", F.col("Prediction").alias("a"))
    swapped = clf.score(model, rows.withColumn("Carrier", F.lit("??")).withColumn("Origin", F.lit("??"))
                        .withColumn("Dest", F.lit("??"))).select("line_no", F.col("Prediction").alias("b"))
    predictions = swapped.select("b").distinct().collect()
    assert all(p.b in (0.0, 1.0, 2.0, 3.0) for p in predictions)
    both = base.join(swapped, "line_no").collect()
    assert len(both) == 300
    assert any(r.a != r.b for r in both)


def test_holdout_confusion_laws(spark, mid_dir):
    from contrail.functions.sampling import key_hash_sample
    conf = training.evaluate_classifier_holdout(spark, mid_dir).collect()
    rows = training.training_rows(spark, mid_dir)
    held = rows.where(key_hash_sample(F.col("line_no"), 5, 0.2))
    per_label = {int(r.label): r["count"] for r in held.groupBy("label").count().collect()}
    n = sum(per_label.values())
    assert sum(r.rows for r in conf) == n
    for label, count in per_label.items():
        assert sum(r.rows for r in conf if r.label == label) == count
    diagonal = sum(r.rows for r in conf if r.label == r.prediction) / n
    assert diagonal >= max(per_label.values()) / n + 0.05


def test_preview_is_keyed_sample_in_departure_order(spark, mid_dir):
    rows = training.preview_predictions(spark, mid_dir, fraction=0.05).collect()
    assert len(rows) == 6
    times = [r.CRSDepTime for r in rows]
    assert times == sorted(times)
    assert all(r.Prediction in (0.0, 1.0, 2.0, 3.0) for r in rows)


def ids(rows):
    return sorted(r._id for r in rows)


def test_regressor_laws(spark, mid_dir):
    import math
    from contrail.model import regressor as reg
    preds = training.train_delay_regressor(spark, mid_dir).collect()
    assert preds and all(math.isfinite(p.PredictedArrDelay) for p in preds)
    parsed = training.parse_feature_lines(spark, mid_dir)
    rows = reg.regression_rows(parsed)
    model = reg.fit_regressor(rows)
    scored = reg.predict_delay(model, rows)
    stats = scored.agg(F.sqrt(F.avg((F.col("PredictedArrDelay") - F.col("ArrDelay")) ** 2)).alias("rmse"),
                       F.stddev_pop("ArrDelay").alias("sd")).first()
    assert stats.rmse <= stats.sd
