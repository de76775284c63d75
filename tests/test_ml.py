"""Sensor profiling, the exact split, metrics and the trained model's held-out quality."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from millwright.operators import ml
from millwright.operators.ranking import rank_rows
from millwright.plans import ml as ml_jobs


def test_split_sizes_are_exact_and_partition_free(spark):
    rows = [(i, 0) for i in range(96)] + [(100 + i, 1) for i in range(4)] + [(999, None)]
    df = spark.createDataFrame(rows, "reading_id long, is_anomaly int")
    a = ml.stratified_split(df)
    counts = {(r.is_anomaly, r.split): r["count"] for r in a.groupBy("is_anomaly", "split").count().collect()}
    assert counts == {(0, "test"): 20, (0, "train"): 76, (1, "test"): 1, (1, "train"): 3}
    b = ml.stratified_split(df.repartition(7))
    assert sorted(a.collect()) == sorted(b.collect())


def test_split_ranks_only_the_rows_near_the_border(spark, monkeypatch):
    ranked = []

    def counting(df, *args, **kwargs):
        ranked.append(df.count())
        return rank_rows(df, *args, **kwargs)

    monkeypatch.setattr(ml, "rank_rows", counting)
    df = spark.range(50_000).selectExpr("id as reading_id", "cast(id % 5 = 0 as int) as is_anomaly")
    order = F.row_number().over(Window.partitionBy("is_anomaly").orderBy(F.xxhash64(F.lit(42), "reading_id", "is_anomaly")))
    expected = df.withColumn("n", order).where("n <= if(is_anomaly = 1, 2000, 8000)").drop("n")
    assert sorted(ml.stratified_split(df).where("split = 'test'").drop("split").collect()) == sorted(expected.collect())
    assert sum(ranked) < 500


def test_metrics_from_fixed_predictions(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 0)] * 5 + [(0, 1)]
    preds = spark.createDataFrame(rows, "is_anomaly int, prediction int")
    cm = {(r.actual, r.predicted): r.rows for r in ml.confusion_matrix(preds).collect()}
    assert cm == {(0, 0): 5, (0, 1): 1, (1, 0): 1, (1, 1): 3}
    rep = {r["class"]: r for r in ml.classification_report(preds).collect()}
    assert math.isclose(rep["1"].precision, 0.75) and math.isclose(rep["1"].recall, 0.75)
    assert math.isclose(rep["0"].recall, 5 / 6) and rep["0"].support == 6
    assert rep["weighted avg"].support == 10 and math.isclose(rep["weighted avg"].recall, 0.8)
    empty = spark.createDataFrame([(0, 0)], "is_anomaly int, prediction int")
    assert {r["class"]: r.precision for r in ml.classification_report(empty).collect()}["1"] == 0.0


def test_describe_and_correlation_match_numpy(spark, small_dir):
    table = pq.read_table(f"{small_dir}/sensor_readings.parquet").to_pandas()
    got = {r.column_name: r for r in ml_jobs.run_sensor_describe_numeric(spark, small_dir).collect()}
    corr = {r.column_name: r.r for r in ml_jobs.run_sensor_label_correlation(spark, small_dir).collect()}
    for c in ["reading_id", "temperature", "is_anomaly"]:
        v = table[c].dropna().astype(float).to_numpy()
        assert got[c]["count"] == len(v)
        assert math.isclose(got[c].p25, float(np.percentile(v, 25)), rel_tol=1e-12)
        assert math.isclose(got[c].p50, float(np.median(v)), rel_tol=1e-12)
        assert math.isclose(got[c].std, float(np.std(v, ddof=1)), rel_tol=1e-9)
        if c == "is_anomaly":
            assert math.isclose(corr[c], 1.0, rel_tol=1e-9)
            continue
        pair = table[[c, "is_anomaly"]].dropna().astype(float)
        assert math.isclose(corr[c], float(np.corrcoef(pair[c], pair["is_anomaly"])[0, 1]), rel_tol=1e-9)


def test_approximate_quantiles_within_one_percent_of_rank(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/sensor_readings.parquet").to_pandas()
    got = {r.machine_id: r for r in ml_jobs.run_sensor_quantiles_approx(spark, medium_dir).collect()}
    for machine in [7, 1, 100]:
        v = np.sort(table.loc[table.machine_id == machine, "temperature"].dropna().astype(float).to_numpy())
        n = len(v)
        for q, value in [(0.5, got[machine].temperature_p50), (0.95, got[machine].temperature_p95)]:
            exact = math.ceil(q * n)
            lo, hi = np.searchsorted(v, value, "left") + 1, np.searchsorted(v, value, "right")
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_model_meets_held_out_floors_and_scores_every_row(spark, medium_dir):
    report = {r["class"]: r for r in ml_jobs.run_train_sensor_anomaly_model(spark, medium_dir).collect()}
    assert report["weighted avg"].recall >= 0.95
    assert report["1"].recall >= 0.6 and report["1"].precision >= 0.6
    scored = ml_jobs.run_score_sensor_readings(spark, medium_dir)
    labelled = scored.filter(F.col("is_anomaly").isNotNull())
    stats = labelled.agg(
        F.avg((F.col("prediction") == F.col("is_anomaly")).cast("double")).alias("agree"),
        (F.sum(((F.col("prediction") == 1) & (F.col("is_anomaly") == 1)).cast("int")) / F.sum((F.col("is_anomaly") == 1).cast("int"))).alias("recall"),
    ).first()
    assert scored.count() == spark.read.parquet(f"{medium_dir}/sensor_readings.parquet").count()
    assert stats.agree >= 0.95 and stats.recall >= 0.6
    plant, *machines = ml_jobs.run_evaluate_anomaly_model(spark, medium_dir).collect()
    held_out = {r.is_anomaly: math.ceil(r["count"] / 5) for r in labelled.groupBy("is_anomaly").count().collect()}
    assert (plant.machine_id, plant.test_readings, plant.actual_anomalies) == (None, sum(held_out.values()), held_out[1])
    assert plant.accuracy >= 0.95
    for column in ["test_readings", "actual_anomalies", "predicted_anomalies", "missed_anomalies"]:
        assert plant[column] == sum(r[column] for r in machines)
    assert {r.prediction for r in scored.select("prediction").distinct().collect()} <= {0, 1}


def test_quantiles_match_numpy_on_repeated_unique_and_missing_values(spark):
    from millwright.operators.quantiles import exact_quantiles

    rows = [(float((i * 37) % 101), i, 5 if i % 3 else None, None) for i in range(203)] + [(None, None, 9, None)]
    df = spark.createDataFrame(rows, "mixed double, single long, repeated int, missing double").repartition(4)
    got = exact_quantiles(df, df.columns, [0.0, 0.25, 0.5, 0.9, 1.0])
    assert got.pop("missing") == [None] * 5
    for place, column in enumerate(got):
        values = np.array([row[place] for row in rows if row[place] is not None], float)
        assert np.allclose(got[column], np.percentile(values, [0, 25, 50, 90, 100]), rtol=1e-12)
    assert exact_quantiles(df.limit(0), ["mixed"], [0.5]) == {"mixed": [None]}
    many = spark.range(60_000).select((F.col("id") * 7919 % 60_013).alias("v"), F.floor(F.sqrt("id")).alias("w"))
    found, rows = exact_quantiles(many, many.columns, [0.001, 0.5, 0.77]), np.array(many.collect(), float)
    assert np.allclose([found["v"], found["w"]], np.percentile(rows, [0.1, 50, 77], axis=0).T, rtol=1e-12)


def test_accuracy_is_the_share_of_right_predictions(spark):
    predictions = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "is_anomaly int, prediction int")
    assert ml.model_accuracy(predictions) == 0.75
    assert math.isnan(ml.model_accuracy(predictions.limit(0)))


def test_accuracy_per_machine_and_plant(spark):
    rows = [(1, 1, 1), (1, 1, 0), (2, 0, 1), (2, 0, 0), (None, 0, 0)]
    predictions = spark.createDataFrame(rows, "machine_id long, is_anomaly int, prediction int")
    assert [tuple(r) for r in ml.accuracy_by_machine(predictions).collect()] == [
        (None, 5, 2, 2, 1, 0.6),
        (1, 2, 2, 1, 1, 0.5),
        (2, 2, 0, 1, 0, 0.5),
    ]
