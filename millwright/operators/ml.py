"""Sensor profiling and the anomaly classifier.

Profiling (null counts, class balance, numeric summaries, correlation with
the label) is plain aggregation. The model is a random forest (see
``forest``) in which exact training medians stand for missing features. The
train/test split is exact and stratified: rows of each class are in the order
of a seeded hash, and the first ceil(0.2 n) of every class go to test, whatever
the partitioning.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.operators.cleaning import column_medians
from millwright.operators.forest import Forest, fit_forest
from millwright.operators.quantiles import exact_quantiles
from millwright.operators.ranking import asc, rank_rows

FEATURES = ("temperature", "vibration", "pressure", "rpm", "power_kw")
LABEL = "is_anomaly"
SEED = 42
TEST_FRACTION = 0.2
#: The split counts rows by so many leading bits of their hash.
HASH_BUCKET_BITS = 12
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def _unpivot_one_row(row_df: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    structs = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, n in enumerate(names)
    ]
    return row_df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: all rows and the rows where that column is NULL."""
    names = df.columns
    agg = df.agg(
        *[F.count(F.lit(1)).alias(f"rows__{i}") for i in range(len(names))],
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"nulls__{i}") for i, c in enumerate(names)],
    )
    out = _unpivot_one_row(agg, names, ["rows", "nulls"])
    return out.select(
        "column_name",
        F.col("rows").cast("long"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("long").alias("nulls"),
    )


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value (NULL its own group), largest first."""
    return (
        df.groupBy(label)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col(label).asc_nulls_last())
    )


def stratified_split(
    df: DataFrame,
    label: str = LABEL,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    split_col: str = "split",
) -> DataFrame:
    """Every labelled row once, tagged ``test`` or ``train``: exactly
    ceil(test_fraction * n) test rows per class of n rows.

    The order within a class is a seeded hash of the row, so the choice
    depends on the seed and the data only; identical rows are interchangeable.
    """
    labelled = df.filter(F.col(label).isNotNull())
    hashed = labelled.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]))
    bucket = F.shiftright("_h", 64 - HASH_BUCKET_BITS)
    sizes: dict = {}
    for row in hashed.groupBy(label, bucket.alias("bucket")).count().orderBy(label, "bucket").collect():
        sizes.setdefault(row[label], []).append((row["bucket"], row["count"]))
    if not sizes:
        return labelled.withColumn(split_col, F.lit("train"))
    # Only in one bucket of a class does the order decide; all before it is test, all after it train.
    border, left = F.lit(None).cast("long"), F.lit(None).cast("long")
    for value, buckets in sizes.items():
        quota = math.ceil(sum(count for _, count in buckets) * Decimal(str(test_fraction)))
        for last, count in buckets:
            if quota <= count:
                break
            quota -= count
        border = F.when(F.col(label) == F.lit(value), F.lit(last)).otherwise(border)
        left = F.when(F.col(label) == F.lit(value), F.lit(quota)).otherwise(left)
    decided = hashed.where(bucket != border).withColumn(
        split_col, F.when(bucket < border, "test").otherwise("train")
    )
    ranked = rank_rows(
        hashed.where(bucket == border),
        [asc("_h"), *[asc(c) for c in df.columns]],
        partition_by=[label],
        row_number="_pos",
    ).withColumn(split_col, F.when(F.col("_pos") <= left, "test").otherwise("train"))
    return decided.drop("_h").unionByName(ranked.drop("_h", "_pos"))


def train_anomaly_model(
    train: DataFrame,
    features=FEATURES,
    label: str = LABEL,
    num_trees: int = 100,
    max_depth: int = 8,
    seed: int = SEED,
) -> Forest:
    """Fit a seeded random forest; medians come from the training rows only."""
    medians = column_medians(train, list(features))
    return fit_forest(train, medians, label, num_trees, max_depth, seed)


def score_readings(model: Forest, df: DataFrame) -> DataFrame:
    """``df`` plus an int ``prediction`` column."""
    return df.withColumn("prediction", model.prediction())


def confusion_matrix(predictions: DataFrame, label: str = LABEL, classes=(0, 1)) -> DataFrame:
    """Counts of (actual, predicted), with empty cells as 0."""
    spark = predictions.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = predictions.groupBy(
        F.col(label).cast("int").alias("actual"), F.col("prediction").cast("int").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return (
        grid.join(counts, ["actual", "predicted"], "left")
        .select("actual", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
        .orderBy("actual", "predicted")
    )


def classification_report(predictions: DataFrame, label: str = LABEL, classes=(0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class plus macro and weighted means."""
    cm = confusion_matrix(predictions, label, classes)
    per_class = []
    for k in classes:
        tp = F.sum(F.when((F.col("actual") == k) & (F.col("predicted") == k), F.col("rows")).otherwise(0))
        actual = F.sum(F.when(F.col("actual") == k, F.col("rows")).otherwise(0))
        predicted = F.sum(F.when(F.col("predicted") == k, F.col("rows")).otherwise(0))
        per_class.append(
            cm.agg(
                F.lit(str(k)).alias("class"),
                F.coalesce(F.try_divide(tp.cast("double"), predicted.cast("double")), F.lit(0.0)).alias("precision"),
                F.coalesce(F.try_divide(tp.cast("double"), actual.cast("double")), F.lit(0.0)).alias("recall"),
                actual.cast("long").alias("support"),
            )
        )
    rows = reduce(lambda a, b: a.unionByName(b), per_class)
    p, r = F.col("precision"), F.col("recall")
    rows = rows.withColumn("f1", F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)))
    total = F.sum("support")
    means = rows.agg(
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.coalesce(F.try_divide(F.sum(p * F.col("support")), total.cast("double")), F.lit(0.0)).alias("wp"),
        F.coalesce(F.try_divide(F.sum(r * F.col("support")), total.cast("double")), F.lit(0.0)).alias("wr"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), total.cast("double")), F.lit(0.0)).alias("wf"),
        total.cast("long").alias("n"),
    )
    averages = means.select(
        F.explode(
            F.array(
                F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("weighted avg").alias("class"), F.col("wp").alias("precision"), F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support")),
            )
        ).alias("s")
    ).select("s.*")
    cols = ["class", "precision", "recall", "f1", "support"]
    return rows.select(*cols).unionByName(averages.select(*cols))


def model_accuracy(predictions: DataFrame, label: str = LABEL) -> float:
    row = predictions.agg(F.avg((F.col(label) == F.col("prediction")).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else math.nan


def accuracy_by_machine(predictions: DataFrame, label: str = LABEL) -> DataFrame:
    """Right and missed predictions per machine, and for the whole plant where ``machine_id`` is NULL.

    Readings without a machine count for the plant only.
    """
    anomaly, predicted = F.col(label) == 1, F.col("prediction") == 1
    return (
        predictions.rollup("machine_id")
        .agg(
            F.grouping_id().alias("_plant"),
            F.count(F.lit(1)).alias("test_readings"),
            F.count_if(anomaly).alias("actual_anomalies"),
            F.count_if(predicted).alias("predicted_anomalies"),
            F.count_if(anomaly & ~predicted).alias("missed_anomalies"),
            F.avg((F.col(label) == F.col("prediction")).cast("double")).alias("accuracy"),
        )
        .where("_plant = 1 or machine_id is not null")
        .drop("_plant")
        .orderBy(F.col("machine_id").asc_nulls_first())
    )


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated p25/p50/p75 and max per numeric column.

    The percentiles are exact; see ``quantiles.exact_quantiles``.
    """
    spark = df.sparkSession
    names = columns or numeric_columns(df)
    qs = (0.25, 0.5, 0.75)
    first = df.agg(
        *[
            e
            for i, c in enumerate(names)
            for e in (
                F.count(c).alias(f"count__{i}"),
                F.avg(F.col(c).cast("double")).alias(f"mean__{i}"),
                F.stddev_samp(F.col(c).cast("double")).alias(f"std__{i}"),
                F.min(F.col(c).cast("double")).alias(f"min__{i}"),
                F.max(F.col(c).cast("double")).alias(f"max__{i}"),
            )
        ]
    ).first()
    exact = exact_quantiles(df, names, qs)
    rows = [
        (
            c,
            int(first[f"count__{i}"]),
            first[f"mean__{i}"],
            first[f"std__{i}"],
            first[f"min__{i}"],
            *exact[c],
            first[f"max__{i}"],
        )
        for i, c in enumerate(names)
    ]
    schema = (
        "column_name string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double"
    )
    return spark.createDataFrame(rows, schema)


def label_correlation(df: DataFrame, label: str = LABEL, columns: list[str] | None = None) -> DataFrame:
    """Pearson r of each numeric column with the label over pairwise complete rows."""
    names = columns or numeric_columns(df)
    y = F.col(label).cast("double")
    exprs = []
    for i, c in enumerate(names):
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xm, ym = F.when(both, x), F.when(both, y)
        denom = F.stddev_samp(xm) * F.stddev_samp(ym)
        r = F.try_divide(F.covar_samp(xm, ym), F.when(denom > 0, denom))
        if c == label:
            r = F.when(denom > 0, F.lit(1.0))
        exprs.append(r.alias(f"r__{i}"))
    row = df.agg(*exprs)
    return _unpivot_one_row(row, names, ["r"]).select("column_name", F.col("r").cast("double"))


def sensor_quantiles_approx(sensor_readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 of temperature and vibration per machine.

    ``percentile_approx`` keeps a mergeable sketch per group, so a machine
    with a large share of readings is summarised in pieces and merged.
    """
    def q(c):
        return F.percentile_approx(F.col(c).cast("double"), [0.5, 0.95], accuracy)

    per_machine = sensor_readings.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        q("temperature").alias("_t"),
        q("vibration").alias("_v"),
    )
    return per_machine.select(
        "machine_id",
        "readings",
        F.col("_t")[0].alias("temperature_p50"),
        F.col("_t")[1].alias("temperature_p95"),
        F.col("_v")[0].alias("vibration_p50"),
        F.col("_v")[1].alias("vibration_p95"),
    ).orderBy("machine_id")
