"""When machines break down: warning signs, running times and drifting sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions import AS_OF, as_of_timestamp, elapsed_days_floor, pct
from millwright.operators.ranking import asc, rank_rows
from millwright.plans.reliability.drift import drifts
from millwright.sources.tables import PlantTables

UNPLANNED = ("Corrective", "Emergency")


def unplanned_repairs(maintenance_logs: DataFrame) -> DataFrame:
    """Id, machine and start of each repair that nobody planned, repeated rows once."""
    return (
        maintenance_logs.where(F.col("maintenance_type").isin(*UNPLANNED))
        .select("maintenance_log_id", "machine_id", "start_time")
        .dropDuplicates(["maintenance_log_id"])
    )


def breakdown_warning_signs(
    maintenance_logs: DataFrame, sensor_readings: DataFrame, days: int = 7
) -> DataFrame:
    """Anomalies in the ``days`` before each unplanned repair beside the machine's usual rate.

    Repairs and readings share one timeline for each machine. The running
    totals of readings where the days begin and where the repair starts give
    what lies between, so no repair is ever paired with its readings. A
    reading at the very beginning counts, one at the start of the repair
    doesn't. A missing label counts as a normal reading.
    """
    anomaly = F.coalesce(F.col("is_anomaly") == 1, F.lit(False))
    readings = sensor_readings.select(
        "machine_id",
        F.col("reading_ts").alias("at"),
        F.lit(1).alias("reading"),
        anomaly.cast("int").alias("anomaly"),
        F.when(anomaly, F.col("reading_ts")).alias("anomaly_ts"),
    )
    start = F.col("start_time")
    ends = F.array(
        F.struct((start - F.expr(f"INTERVAL {int(days)} DAYS")).alias("at"), F.lit(-1).alias("sign")),
        F.struct(start.alias("at"), F.lit(1).alias("sign")),
    )
    looks = unplanned_repairs(maintenance_logs).select("*", F.inline(ends)).withColumn("reading", F.lit(0))
    timeline = rank_rows(
        looks.unionByName(readings, allowMissingColumns=True),
        [asc("at"), asc("reading")],
        partition_by=["machine_id"],
        running_sum={"readings": "reading", "anomalies": "anomaly"},
        earlier_max={"last_anomaly_ts": "anomaly_ts"},
    )
    before = (
        timeline.where("reading = 0")
        .groupBy("maintenance_log_id", "machine_id", "start_time")
        .agg(
            F.sum(F.col("sign") * F.col("readings")).alias("readings_before"),
            F.sum(F.col("sign") * F.coalesce("anomalies", F.lit(0))).alias("anomalies_before"),
            F.max("last_anomaly_ts").alias("last_anomaly_ts"),
        )
    )
    usual = readings.groupBy("machine_id").agg(
        pct(F.sum("anomaly"), F.count("*")).alias("usual_anomaly_rate")
    )
    return before.join(usual, "machine_id", "left").select(
        "maintenance_log_id",
        "machine_id",
        "start_time",
        "readings_before",
        "anomalies_before",
        pct("anomalies_before", "readings_before").alias("anomaly_rate_before"),
        "usual_anomaly_rate",
        "last_anomaly_ts",
    )


def machine_survival(maintenance_logs: DataFrame, machines: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per machine type, the share of machines still running after so many days.

    A run goes from one unplanned repair to the next and lasts its full
    24-hour periods. Runs that still go on at ``as_of`` count as at risk up to
    their present length, but not as ended (the Kaplan-Meier estimate). There
    is one row for each length at which a run ended.
    """
    types = machines.select("machine_id", "machine_type")
    repairs = (
        unplanned_repairs(maintenance_logs)
        .where(F.col("start_time") < as_of_timestamp(as_of))
        .join(types, "machine_id")
    )
    ended = rank_rows(
        repairs, [asc("start_time")], partition_by=["machine_id"], lag={"since": "start_time"}
    ).where("since is not null")
    running = repairs.groupBy("machine_id", "machine_type").agg(F.max("start_time").alias("since"))
    runs = ended.select("machine_type", elapsed_days_floor("since", "start_time").alias("days"), F.lit(1).alias("end"))
    runs = runs.union(
        running.select("machine_type", elapsed_days_floor("since", as_of_timestamp(as_of)), F.lit(0))
    )
    # One row for each type and length from here on, however many repairs there are.
    lengths = runs.groupBy("machine_type", F.col("days").cast("long").alias("days_run")).agg(
        F.count("*").alias("runs"), F.sum("end").alias("repairs")
    )
    by_length = Window.partitionBy("machine_type").orderBy("days_run")
    left = F.sum("runs").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    return (
        lengths.withColumn("runs_at_risk", left)
        .where("repairs > 0")
        .select(
            "machine_type",
            "days_run",
            "runs_at_risk",
            "repairs",
            F.product(1 - F.col("repairs") / F.col("runs_at_risk")).over(by_length).alias("survival_share"),
        )
    )


def sensor_shift_points(sensor_readings: DataFrame, measure: str = "vibration") -> DataFrame:
    """When each machine's ``measure`` drifted from its usual level, up or down.

    See ``drift.drifts``. ``signalled_at`` is the first reading at which the
    drift could be told from chance.
    """
    return drifts(sensor_readings, measure)


def run_breakdown_warning_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return breakdown_warning_signs(t.maintenance_logs, t.sensor_readings)


def run_machine_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return machine_survival(t.maintenance_logs, t.machines)


def run_sensor_shift_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_shift_points(PlantTables(spark, data_dir).sensor_readings)
