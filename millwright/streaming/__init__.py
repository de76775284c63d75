"""Structured Streaming jobs over the sensor and production-log feeds.

The daily totals keep running aggregates in Spark's state store and emit, per
micro-batch, the keys whose totals changed (``update`` mode). The sink
writes each batch into its own folder (``batch=N/attempt=U``); a replayed
batch after a failure writes the same rows again under a new attempt, and
readers take, per key, the row of the latest batch. Together with the
checkpoint this gives results that a restart neither loses nor counts twice,
and nothing is ever overwritten or deleted.

A late reading can join two anomaly episodes into one, which would leave a row
of the old state behind. So the episodes are written in full with each batch
(``complete`` mode), and readers take the latest batch as a whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.functions import pct
from millwright.plans.common import count_when
from millwright.session import stable_dir
from millwright.sources import storage
from millwright.sources.tables import CONTRACTS, table_path


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 100
) -> DataFrame:
    """Read a plant table as a stream of its Parquet files, with the declared schema."""
    schema = CONTRACTS[name].schema()
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    # A single file: watch the folder, but only that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def versioned_sink(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer: each batch in its own ``batch=N/attempt=U`` folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(target)

    return write


def latest_values(
    spark: SparkSession, path: str, keys: list[str], schema: T.StructType
) -> DataFrame:
    """Current row per key: the one written by the latest batch."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    updates = spark.read.parquet(path)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct("batch", "attempt")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_batch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the latest batch that was written in full."""
    for batch in reversed(storage.list_names(spark, path, "batch=")):
        for attempt in storage.list_names(spark, f"{path}/{batch}", "attempt="):
            folder = f"{path}/{batch}/{attempt}"
            if storage.exists(spark, f"{folder}/_SUCCESS"):
                return spark.read.schema(schema).parquet(folder)
    return spark.createDataFrame([], schema)


def run_update_stream(
    aggregated: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    mode: str = "update",
) -> None:
    """Run an aggregation into the versioned sink until input is drained."""
    writer = (
        aggregated.writeStream.outputMode(mode)
        .foreachBatch(versioned_sink(sink_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()


def daily_anomaly_counts(readings: DataFrame) -> DataFrame:
    """Running daily reading and anomaly counts.

    There is no watermark: the state is one row per calendar day, and a
    reading counts however late it arrives.
    """
    day = F.to_date("reading_ts").cast("timestamp")
    return (
        readings.withColumn("event_day", day)
        .groupBy("event_day")
        .agg(
            F.count(F.lit(1)).alias("total_readings"),
            count_when(F.col("is_anomaly") == 1).alias("total_anomalies"),
        )
    )


def machine_daily_output(logs: DataFrame) -> DataFrame:
    """Running per-machine, per-day output, scrap, downtime and log count."""
    return logs.groupBy("machine_id", "log_date").agg(
        F.sum("units_produced").alias("units_produced"),
        F.sum("units_scrapped").alias("units_scrapped"),
        F.sum("downtime_minutes").alias("downtime_minutes"),
        F.count(F.lit(1)).alias("log_entries"),
    )


def anomaly_episodes(readings: DataFrame, gap: str = "8 hours") -> DataFrame:
    """Anomalies of a machine that follow each other within ``gap``, as one row.

    There is no watermark: the state is one row per episode, so at most a few
    per machine and day, and an anomaly counts however late it arrives.
    """
    return (
        readings.where("is_anomaly = 1")
        .groupBy("machine_id", F.session_window("reading_ts", gap))
        .agg(
            F.min("reading_ts").alias("episode_start"),
            F.max("reading_ts").alias("episode_end"),
            F.count(F.lit(1)).alias("anomalies"),
        )
        .drop("session_window")
    )


_EPISODE_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.LongType()),
        T.StructField("episode_start", T.TimestampNTZType()),
        T.StructField("episode_end", T.TimestampNTZType()),
        T.StructField("anomalies", T.LongType()),
    ]
)

_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("event_day", T.TimestampType()),
        T.StructField("total_readings", T.LongType()),
        T.StructField("total_anomalies", T.LongType()),
    ]
)

_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.LongType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("units_produced", T.DecimalType(24, 3)),
        T.StructField("units_scrapped", T.DecimalType(24, 3)),
        T.StructField("downtime_minutes", T.LongType()),
        T.StructField("log_entries", T.LongType()),
    ]
)


def sensor_anomaly_rate_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the sensor feed into daily anomaly counts and return the current totals."""
    source = storage.fingerprint(spark, table_path(data_dir, "sensor_readings"))
    base = state_dir or stable_dir(spark, "sensor_daily_anomalies", source)
    counts = daily_anomaly_counts(stream_table(spark, data_dir, "sensor_readings"))
    run_update_stream(counts, f"{base}/updates", f"{base}/checkpoint")
    current = latest_values(spark, f"{base}/updates", ["event_day"], _DAILY_SCHEMA)
    return current.select(
        F.to_date("event_day").alias("reading_date"),
        "total_readings",
        "total_anomalies",
        pct("total_anomalies", "total_readings").alias("daily_anomaly_percentage"),
    ).orderBy("reading_date")


def machine_output_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream production logs into per-machine daily totals and return the current totals."""
    source = storage.fingerprint(spark, table_path(data_dir, "production_logs"))
    base = state_dir or stable_dir(spark, "machine_output_stream", source)
    totals = machine_daily_output(stream_table(spark, data_dir, "production_logs"))
    run_update_stream(totals, f"{base}/updates", f"{base}/checkpoint")
    current = latest_values(spark, f"{base}/updates", ["machine_id", "log_date"], _OUTPUT_SCHEMA)
    return current.orderBy("machine_id", "log_date")


def anomaly_episodes_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int = 100
) -> DataFrame:
    """Stream the sensor feed into anomaly episodes per machine and return the current ones."""
    source = storage.fingerprint(spark, table_path(data_dir, "sensor_readings"))
    base = state_dir or stable_dir(spark, "anomaly_episodes", source)
    readings = stream_table(spark, data_dir, "sensor_readings", max_files_per_trigger)
    run_update_stream(anomaly_episodes(readings), f"{base}/episodes", f"{base}/checkpoint", mode="complete")
    return latest_batch(spark, f"{base}/episodes", _EPISODE_SCHEMA).select(
        "machine_id",
        "episode_start",
        "episode_end",
        F.timestamp_diff("SECOND", "episode_start", "episode_end").alias("duration_seconds"),
        "anomalies",
    )


def run_sensor_anomaly_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_anomaly_rate_stream(spark, data_dir)


def run_machine_output_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return machine_output_stream(spark, data_dir)


def run_anomaly_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_episodes_stream(spark, data_dir)
