"""Sensor profiling, the anomaly model's training run and batch scoring."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import ml
from millwright.operators.forest import Forest
from millwright.plans.etl import write_table
from millwright.session import run_dir, stable_dir
from millwright.sources import storage
from millwright.sources.tables import PlantTables, table_path

_COMMITTED = "committed-"


def model_root(spark: SparkSession, data_dir: str) -> str:
    """Folder holding every saved version of the model trained on this folder's readings."""
    source = storage.fingerprint(spark, table_path(data_dir, "sensor_readings"))
    return stable_dir(spark, "sensor_anomaly_forest", source)


def held_out_path(model_path: str) -> str:
    """Where the readings are that a saved model was not trained on."""
    return f"{model_path}-held-out"


def save_model(spark: SparkSession, model: Forest, root: str, held_out: DataFrame) -> str:
    """Save a new model version with its held-out readings and commit it with a marker; returns its path."""
    name = f"model-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{name}"
    model.save(spark, path)
    write_table(held_out, held_out_path(path))
    storage.create_marker(spark, f"{root}/{_COMMITTED}{name}", path)
    return path


def latest_model_path(spark: SparkSession, root: str) -> str | None:
    markers = storage.list_names(spark, root, _COMMITTED)
    return f"{root}/{markers[-1][len(_COMMITTED):]}" if markers else None


def train_and_evaluate(
    spark: SparkSession, sensor_readings: DataFrame, root: str, work: str
) -> DataFrame:
    """Profile, split, fit, save, and evaluate on the held-out rows.

    Prints the null profile and class balance, writes the split and the
    confusion matrix under ``work``, saves the model under ``root`` and
    returns the classification report.
    """
    print("Null profile of the sensor readings:")
    ml.null_profile(sensor_readings).show(truncate=False)
    print("Class balance:")
    ml.class_distribution(sensor_readings).show()
    split = write_table(ml.stratified_split(sensor_readings), f"{work}/split")
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = ml.train_anomaly_model(train)
    save_model(spark, model, root, test)
    scored = ml.score_readings(model, test).select(ml.LABEL, "prediction")
    predictions = write_table(scored, f"{work}/predictions")
    print(f"Accuracy on the held-out readings: {ml.model_accuracy(predictions):.4f}")
    write_table(ml.confusion_matrix(predictions).coalesce(1), f"{work}/confusion_matrix")
    return ml.classification_report(predictions)


def run_train_sensor_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = PlantTables(spark, data_dir).sensor_readings
    work = run_dir(spark, "train_sensor_anomaly_model")
    return train_and_evaluate(spark, readings, model_root(spark, data_dir), work)


def _trained_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the latest saved model; trains one first if none exists."""
    root = model_root(spark, data_dir)
    path = latest_model_path(spark, root)
    if path is None:
        run_train_sensor_anomaly_model(spark, data_dir).collect()
        path = latest_model_path(spark, root)
    return path


def run_evaluate_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the latest saved model on its held-out readings, per machine and for the plant."""
    path = _trained_model_path(spark, data_dir)
    held_out = spark.read.parquet(held_out_path(path))
    return ml.accuracy_by_machine(ml.score_readings(Forest.load(spark, path), held_out))


def run_score_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading with the latest saved model, training one first if none exists."""
    model = Forest.load(spark, _trained_model_path(spark, data_dir))
    readings = PlantTables(spark, data_dir).sensor_readings
    scored = ml.score_readings(model, readings)
    return scored.select("reading_id", "machine_id", "is_anomaly", "prediction")


def run_sensor_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.null_profile(PlantTables(spark, data_dir).sensor_readings)


def run_sensor_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.class_distribution(PlantTables(spark, data_dir).sensor_readings)


def run_sensor_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = ml.stratified_split(PlantTables(spark, data_dir).sensor_readings)
    return split.select("reading_id", "is_anomaly", "split")


def run_sensor_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.describe_numeric(PlantTables(spark, data_dir).sensor_readings)


def run_sensor_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.label_correlation(PlantTables(spark, data_dir).sensor_readings)


def run_sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.sensor_quantiles_approx(PlantTables(spark, data_dir).sensor_readings)
