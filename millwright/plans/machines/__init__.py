"""Machine, maintenance and sensor reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions import (
    AS_OF,
    as_of_date,
    day_boundaries,
    hour_boundaries,
    iavg,
    mean_double,
    mean_half_up,
    minute_boundaries,
    month_start,
    pct,
)
from millwright.operators.ranking import asc, rank_rows
from millwright.plans.common import count_when
from millwright.sources.tables import PlantTables

_MACHINE = ["machine_id", "machine_code", "machine_name"]


def _log_totals(production_logs: DataFrame) -> DataFrame:
    """Per-machine log totals, aggregated before any join."""
    return production_logs.groupBy("machine_id").agg(
        F.sum("units_produced").alias("total_units_produced"),
        F.sum("downtime_minutes").alias("total_downtime_minutes"),
        F.sum(minute_boundaries("shift_start_time", "shift_end_time")).alias("total_shift_minutes"),
        F.count(F.lit(1)).alias("_logs"),
    )


def _utilization(shift: str = "total_shift_minutes", down: str = "total_downtime_minutes"):
    return pct(F.col(shift) - F.col(down), F.col(shift))


def machine_utilization(production_logs: DataFrame, machines: DataFrame) -> DataFrame:
    """Shift-time utilization per machine after downtime, with a tier."""
    totals = _log_totals(production_logs)
    rate = _utilization()
    joined = totals.join(machines.select(*_MACHINE, "machine_type"), "machine_id")
    out = joined.select(
        *_MACHINE,
        "machine_type",
        "total_shift_minutes",
        "total_downtime_minutes",
        rate.alias("utilization_rate_percentage"),
    )
    r = F.col("utilization_rate_percentage")
    tier = F.when(r >= 85, "High").when(r >= 70, "Moderate").otherwise("Low")
    return out.withColumn("utilization_tier", tier).orderBy(r.desc_nulls_last(), "machine_id")


def machine_performance_rank(production_logs: DataFrame, machines: DataFrame) -> DataFrame:
    """Machines ranked by output and by reliability, with output quartile."""
    totals = _log_totals(production_logs)
    joined = totals.join(machines.select(*_MACHINE, "machine_type", "status"), "machine_id")
    units, down = F.col("total_units_produced"), F.col("total_downtime_minutes")
    return joined.select(
        *_MACHINE,
        "machine_type",
        "status",
        "total_units_produced",
        "total_downtime_minutes",
        F.dense_rank().over(Window.orderBy(units.desc_nulls_last())).alias("output_rank"),
        F.dense_rank().over(Window.orderBy(down.asc_nulls_first())).alias("reliability_rank"),
        F.ntile(4)
        .over(Window.orderBy(units.desc_nulls_last(), F.col("machine_id")))
        .alias("output_quartile"),
    ).orderBy("output_rank", "machine_id")


def _last_completed(maintenance_logs: DataFrame) -> DataFrame:
    completed = maintenance_logs.filter(F.col("status") == "Completed")
    return completed.groupBy("machine_id").agg(F.max("start_time").alias("last_maintenance_date"))


def predictive_maintenance_risk(
    machines: DataFrame,
    sensor_readings: DataFrame,
    maintenance_logs: DataFrame,
    as_of=AS_OF,
) -> DataFrame:
    """Every machine's anomaly rate and time since last completed maintenance, with a risk tier."""
    readings = sensor_readings.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("_readings"),
        count_when(F.col("is_anomaly") == 1).alias("_anomalies"),
    )
    joined = (
        machines.select(*_MACHINE)
        .join(readings, "machine_id", "left")
        .join(_last_completed(maintenance_logs), "machine_id", "left")
    )
    rate = F.coalesce(pct("_anomalies", "_readings"), F.lit(0).cast("decimal(18,2)"))
    days = day_boundaries("last_maintenance_date", as_of_date(as_of))
    out = joined.select(
        *_MACHINE,
        rate.alias("anomaly_rate_percentage"),
        "last_maintenance_date",
        days.alias("days_since_last_maintenance"),
    )
    r, d = F.col("anomaly_rate_percentage"), F.col("days_since_last_maintenance")
    tier = (
        F.when(F.col("last_maintenance_date").isNull(), "Critical - Never Serviced")
        .when((r > 10) & (d > 180), "Critical")
        .when((r > 5) | (d > 120), "Elevated")
        .otherwise("Normal")
    )
    return out.withColumn("predictive_maintenance_risk_tier", tier).orderBy(
        r.desc(), "machine_id"
    )


def maintenance_intervals(maintenance_logs: DataFrame) -> DataFrame:
    """Days between consecutive completed maintenance jobs of each machine.

    The previous job comes from the distributed ranking, so a machine with a
    large share of the jobs is still spread over several tasks.
    """
    completed = maintenance_logs.filter(F.col("status") == "Completed").select(
        "maintenance_log_id", "machine_id", "maintenance_type", "start_time"
    )
    ranked = rank_rows(
        completed,
        [asc("start_time"), asc("maintenance_log_id")],
        partition_by=["machine_id"],
        row_number="_seq",
        lag={"prior_maintenance_date": "start_time"},
    )
    return (
        ranked.filter(F.col("_seq") > 1)
        .select(
            "maintenance_log_id",
            "machine_id",
            "maintenance_type",
            F.col("start_time").alias("maintenance_date"),
            "prior_maintenance_date",
            day_boundaries("prior_maintenance_date", "start_time").alias(
                "days_since_prior_maintenance"
            ),
        )
        .orderBy("machine_id", "maintenance_date", "maintenance_log_id")
    )


def latest_maintenance(machines: DataFrame, maintenance_logs: DataFrame) -> DataFrame:
    """Each machine's latest completed job (type, start, cost); NULL if none."""
    completed = maintenance_logs.filter(F.col("status") == "Completed")
    latest = completed.groupBy("machine_id").agg(
        F.max_by(
            F.struct("maintenance_type", "start_time", "cost"),
            F.struct("start_time", "maintenance_log_id"),
        ).alias("_job")
    )
    return (
        machines.select(*_MACHINE, "status")
        .join(latest, "machine_id", "left")
        .select(
            *_MACHINE,
            "status",
            F.col("_job.maintenance_type").alias("last_maintenance_type"),
            F.col("_job.start_time").alias("last_maintenance_start"),
            F.col("_job.cost").alias("last_maintenance_cost"),
        )
        .orderBy(F.col("last_maintenance_start").desc_nulls_last(), "machine_id")
    )


def monthly_downtime_rank(production_logs: DataFrame, machines: DataFrame) -> DataFrame:
    """Monthly downtime per machine with its prior month and rank within the month."""
    monthly = production_logs.groupBy(
        "machine_id", month_start("log_date").alias("downtime_month")
    ).agg(F.sum("downtime_minutes").alias("total_downtime_minutes"))
    joined = monthly.join(machines.select(*_MACHINE), "machine_id")
    prior = F.lag("total_downtime_minutes").over(
        Window.partitionBy("machine_id").orderBy("downtime_month")
    )
    rank = F.rank().over(
        Window.partitionBy("downtime_month").orderBy(
            F.col("total_downtime_minutes").desc_nulls_last()
        )
    )
    return joined.select(
        *_MACHINE,
        "downtime_month",
        "total_downtime_minutes",
        prior.alias("prior_month_downtime"),
        rank.alias("downtime_rank_in_month"),
    ).orderBy("downtime_month", "downtime_rank_in_month", "machine_id")


def work_center_summary(
    machines: DataFrame, production_logs: DataFrame, maintenance_logs: DataFrame
) -> DataFrame:
    """Every machine's output, downtime, capacity utilization and maintenance totals."""
    maintenance = maintenance_logs.groupBy("machine_id").agg(
        F.sum("cost").alias("_cost"), F.count(F.lit(1)).alias("_jobs")
    )
    joined = (
        machines.select(*_MACHINE, "machine_type", "status")
        .join(_log_totals(production_logs), "machine_id", "left")
        .join(maintenance, "machine_id", "left")
    )
    return joined.select(
        *_MACHINE,
        "machine_type",
        "status",
        F.coalesce("total_units_produced", F.lit(0).cast("decimal(24,3)")).alias(
            "total_units_produced"
        ),
        F.coalesce("total_downtime_minutes", F.lit(0).cast("long")).alias(
            "total_downtime_minutes"
        ),
        F.when(F.col("_logs").isNotNull(), _utilization()).alias(
            "capacity_utilization_percentage"
        ),
        F.coalesce("_cost", F.lit(0).cast("decimal(22,2)")).alias("total_maintenance_cost"),
        F.coalesce("_jobs", F.lit(0).cast("long")).alias("total_maintenance_events"),
    ).orderBy(F.col("capacity_utilization_percentage").desc_nulls_last(), "machine_id")


def bottleneck_machines(production_logs: DataFrame, machines: DataFrame) -> DataFrame:
    """Machines in the top quartile for downtime and for orders served."""
    totals = production_logs.groupBy("machine_id").agg(
        F.sum("units_produced").alias("total_units_produced"),
        F.sum("downtime_minutes").alias("total_downtime_minutes"),
        F.countDistinct("production_order_id").alias("orders_served"),
    )
    joined = totals.join(machines.select(*_MACHINE), "machine_id")
    by_down = Window.orderBy(F.col("total_downtime_minutes").desc_nulls_last(), "machine_id")
    by_orders = Window.orderBy(F.col("orders_served").desc(), "machine_id")
    q_down, q_orders = F.ntile(4).over(by_down), F.ntile(4).over(by_orders)
    flag = (
        F.when((q_down == 1) & (q_orders == 1), "Critical Bottleneck")
        .when((q_down == 1) | (q_orders == 1), "Potential Bottleneck")
        .otherwise("Normal")
    )
    return joined.select(
        *_MACHINE,
        "total_units_produced",
        "total_downtime_minutes",
        "orders_served",
        flag.alias("bottleneck_flag"),
    ).orderBy("bottleneck_flag", F.col("total_downtime_minutes").desc_nulls_last(), "machine_id")


def process_stability(sensor_readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Per-machine temperature and vibration mean and spread, anomaly rate and status."""
    stats = sensor_readings.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("total_readings"),
        mean_half_up(F.sum("temperature"), F.count("temperature"), 3).alias("avg_temperature"),
        F.round(F.stddev_samp("temperature"), 3).cast("decimal(18,3)").alias("temperature_std_dev"),
        mean_half_up(F.sum("vibration"), F.count("vibration"), 3).alias("avg_vibration"),
        F.round(F.stddev_samp("vibration"), 3).cast("decimal(18,3)").alias("vibration_std_dev"),
        count_when(F.col("is_anomaly") == 1).alias("_anomalies"),
    )
    joined = stats.join(machines.select(*_MACHINE), "machine_id")
    rate = pct("_anomalies", "total_readings")
    out = joined.select(
        *_MACHINE,
        "total_readings",
        "avg_temperature",
        "temperature_std_dev",
        "avg_vibration",
        "vibration_std_dev",
        rate.alias("anomaly_rate_percentage"),
    )
    r = F.col("anomaly_rate_percentage")
    status = F.when(r > 8, "Unstable").when(r > 3, "Watch").otherwise("Stable")
    return out.withColumn("process_stability_status", status).orderBy(
        r.desc_nulls_last(), "machine_id"
    )


def mean_time_between_maintenance(maintenance_logs: DataFrame) -> DataFrame:
    """Truncated mean hours between consecutive maintenance starts per machine."""
    starts = maintenance_logs.select("machine_id", "maintenance_log_id", "start_time")
    ranked = rank_rows(
        starts,
        [asc("start_time"), asc("maintenance_log_id")],
        partition_by=["machine_id"],
        row_number="_seq",
        lag={"_prior": "start_time"},
    )
    gaps = ranked.filter(F.col("_seq") > 1).select(
        "machine_id", hour_boundaries("_prior", "start_time").alias("_hours")
    )
    per_machine = gaps.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("maintenance_events"),
        iavg(F.sum("_hours"), F.count("_hours"))
        .cast("decimal(18,2)")
        .alias("mean_time_between_maintenance_hours"),
    )
    return per_machine.orderBy(
        F.col("mean_time_between_maintenance_hours").asc_nulls_last(), "machine_id"
    )


def maintenance_cost_rank(maintenance_logs: DataFrame) -> DataFrame:
    """Maintenance jobs, total and mean cost per machine, ranked by total cost."""
    per_machine = maintenance_logs.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("maintenance_jobs"),
        F.sum("cost").alias("total_maintenance_cost"),
        mean_double(F.sum("cost"), F.count("cost")).alias("average_maintenance_cost"),
    )
    rank = F.rank().over(Window.orderBy(F.col("total_maintenance_cost").desc_nulls_last()))
    return per_machine.withColumn("cost_rank", rank).orderBy("cost_rank", "machine_id")


def maintenance_duration(maintenance_logs: DataFrame) -> DataFrame:
    """Truncated mean and longest job duration in minutes per machine."""
    jobs = maintenance_logs.filter(F.col("end_time").isNotNull()).withColumn(
        "_minutes", minute_boundaries("start_time", "end_time")
    )
    per_machine = jobs.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("maintenance_jobs"),
        iavg(F.sum("_minutes"), F.count("_minutes")).alias("average_maintenance_duration_minutes"),
        F.max("_minutes").alias("longest_maintenance_duration_minutes"),
    )
    return per_machine.orderBy(
        F.col("average_maintenance_duration_minutes").desc_nulls_last(), "machine_id"
    )


def daily_anomaly_rate(sensor_readings: DataFrame) -> DataFrame:
    """Plant-wide daily readings, anomalies and anomaly percentage."""
    daily = sensor_readings.groupBy(F.to_date("reading_ts").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("total_readings"),
        count_when(F.col("is_anomaly") == 1).alias("total_anomalies"),
    )
    return daily.withColumn(
        "daily_anomaly_percentage", pct("total_anomalies", "total_readings")
    ).orderBy("reading_date")


def daily_anomaly_trend(sensor_readings: DataFrame) -> DataFrame:
    """Daily anomaly rate with the neighbouring dates' anomaly counts."""
    by_date = Window.orderBy("reading_date")
    return (
        daily_anomaly_rate(sensor_readings)
        .withColumns(
            {
                "previous_day_anomalies": F.lag("total_anomalies").over(by_date),
                "next_day_anomalies": F.lead("total_anomalies").over(by_date),
            }
        )
        .orderBy("reading_date")
    )


def _exact_mean(column: str) -> F.Column:
    return F.when(
        F.count(column) > 0,
        F.sum(column).cast("decimal(20,3)") / F.count(column).cast("decimal(20,0)"),
    )


def machine_health_score(sensor_readings: DataFrame) -> DataFrame:
    """Sensor means and a health score per machine, dense-ranked by the exact score."""
    stats = sensor_readings.groupBy("machine_id").agg(
        _exact_mean("temperature").alias("_t"),
        _exact_mean("vibration").alias("_v"),
        mean_double(F.sum("pressure"), F.count("pressure")).alias("avg_pressure"),
        mean_double(F.sum("rpm"), F.count("rpm")).alias("avg_rpm"),
        mean_double(F.sum("power_kw"), F.count("power_kw")).alias("avg_power_consumption_kw"),
        F.count(F.lit(1)).alias("_rows"),
        count_when(F.col("is_anomaly") == 1).alias("_anomalies"),
    )
    share = F.col("_anomalies").cast("decimal(20,0)") / F.col("_rows").cast("decimal(20,0)")
    score = (
        F.lit(100).cast("decimal(3,0)")
        - F.lit(60).cast("decimal(2,0)") * share.cast("decimal(24,20)")
        - F.col("_v").cast("decimal(30,20)") / 2
        - F.col("_t").cast("decimal(30,20)") / 10
    )
    scored = stats.withColumn("_score", score)
    rank = F.dense_rank().over(Window.orderBy(F.col("_score").desc_nulls_last()))
    return scored.select(
        "machine_id",
        F.col("_t").cast("double").alias("avg_temperature"),
        F.col("_v").cast("double").alias("avg_vibration"),
        "avg_pressure",
        "avg_rpm",
        "avg_power_consumption_kw",
        pct("_anomalies", "_rows").alias("anomaly_percentage"),
        F.round("_score", 2).cast("decimal(18,2)").alias("machine_health_score"),
        rank.alias("health_rank"),
    ).orderBy("health_rank", "machine_id")


def machine_output_quartiles(production_logs: DataFrame) -> DataFrame:
    """Per-machine output totals and means with performance quartile and output rank."""
    per_machine = production_logs.groupBy("machine_id").agg(
        F.sum("units_produced").alias("total_units_produced"),
        F.sum("downtime_minutes").alias("total_downtime_minutes"),
        mean_double(F.sum("units_produced"), F.count("units_produced")).alias("average_units_produced"),
    )
    units = F.col("total_units_produced").desc_nulls_last()
    return per_machine.withColumns(
        {
            "performance_quartile": F.ntile(4).over(Window.orderBy(units, F.col("machine_id"))),
            "output_rank": F.rank().over(Window.orderBy(units)),
        }
    ).orderBy("output_rank", "machine_id")


def machine_efficiency_rank(production_logs: DataFrame) -> DataFrame:
    """Units produced per downtime minute (plus one) per machine, ranked."""
    per_machine = production_logs.groupBy("machine_id").agg(
        F.sum("units_produced").alias("total_units_produced"),
        F.sum("downtime_minutes").alias("total_downtime_minutes"),
    )
    divisor = (F.col("total_downtime_minutes") + 1).cast("decimal(20,0)")
    exact = F.when(divisor != 0, F.col("total_units_produced").cast("decimal(20,3)") / divisor)
    scored = per_machine.withColumn("_score", exact)
    rank = F.rank().over(Window.orderBy(F.col("_score").desc_nulls_last()))
    return scored.select(
        "machine_id",
        "total_units_produced",
        "total_downtime_minutes",
        F.round("_score", 2).cast("decimal(18,2)").alias("efficiency_score"),
        rank.alias("efficiency_rank"),
    ).orderBy("efficiency_rank", "machine_id")


def rolling_machine_temperature(sensor_readings: DataFrame) -> DataFrame:
    """Daily mean temperature per machine with the mean of its last seven dates.

    Daily means are kept to 21 fractional digits. A mean of repeating
    decimals can land exactly on a half cent (62.075 from thirds); the
    computed value then sits within 1e-21 of it, so a 1e-19 nudge away from
    zero rounds such ties up without moving any other value across a cent.
    """
    daily = (
        sensor_readings.groupBy("machine_id", F.to_date("reading_ts").alias("reading_date"))
        .agg(
            F.when(
                F.count("temperature") > 0,
                F.sum("temperature").cast("decimal(20,3)")
                / F.count("temperature").cast("decimal(20,0)"),
            ).alias("_mean")
        )
        .filter(F.col("_mean").isNotNull())
    )
    last7 = Window.partitionBy("machine_id").orderBy("reading_date").rowsBetween(-6, 0)
    rolling = F.avg("_mean").over(last7)
    nudge = F.lit(Decimal("1E-19"))
    rolling = F.when(rolling >= 0, rolling + nudge).otherwise(rolling - nudge)
    return daily.select(
        "machine_id",
        "reading_date",
        F.round("_mean", 2).cast("decimal(18,2)").alias("avg_temperature"),
        F.round(rolling, 2).cast("decimal(18,2)").alias("rolling_7day_temperature"),
    ).orderBy("machine_id", "reading_date")


def machine_risk_class(
    production_logs: DataFrame, sensor_readings: DataFrame, fan_out: bool = True
) -> DataFrame:
    """Per-machine downtime and anomaly totals combined into a risk category.

    With ``fan_out`` (the default) the totals equal those of pairing every
    log of a machine with every reading of it: downtime times the reading
    count (at least 1) and anomalies times the log count. Each side is
    aggregated first, so no pair is ever materialised. ``fan_out=False``
    gives the plain per-machine sums.
    """
    logs = production_logs.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("_logs"), F.sum("downtime_minutes").alias("_down")
    )
    readings = sensor_readings.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("_readings"),
        count_when(F.col("is_anomaly") == 1).alias("_anomalies"),
    )
    joined = logs.join(readings, "machine_id", "left")
    anomalies = F.coalesce("_anomalies", F.lit(0).cast("long"))
    if fan_out:
        down = F.col("_down") * F.greatest(F.coalesce("_readings", F.lit(0)), F.lit(1))
        anomalies = anomalies * F.col("_logs")
    else:
        down = F.col("_down")
    out = joined.select(
        "machine_id",
        down.cast("long").alias("total_downtime_minutes"),
        anomalies.cast("long").alias("total_anomalies"),
    )
    d, a = F.col("total_downtime_minutes"), F.col("total_anomalies")
    risk = (
        F.when((d > 5000) | (a > 500), "High Risk")
        .when((d > 2500) | (a > 250), "Medium Risk")
        .otherwise("Low Risk")
    )
    return out.withColumn("risk_category", risk).orderBy(
        d.desc_nulls_last(), a.desc_nulls_last(), "machine_id"
    )


def run_machine_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return machine_utilization(t.production_logs, t.machines)


def run_machine_performance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return machine_performance_rank(t.production_logs, t.machines)


def run_predictive_maintenance_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return predictive_maintenance_risk(t.machines, t.sensor_readings, t.maintenance_logs)


def run_maintenance_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance_intervals(PlantTables(spark, data_dir).maintenance_logs)


def run_latest_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return latest_maintenance(t.machines, t.maintenance_logs)


def run_monthly_downtime_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return monthly_downtime_rank(t.production_logs, t.machines)


def run_work_center_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return work_center_summary(t.machines, t.production_logs, t.maintenance_logs)


def run_bottleneck_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return bottleneck_machines(t.production_logs, t.machines)


def run_process_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return process_stability(t.sensor_readings, t.machines)


def run_mean_time_between_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_time_between_maintenance(PlantTables(spark, data_dir).maintenance_logs)


def run_maintenance_cost_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance_cost_rank(PlantTables(spark, data_dir).maintenance_logs)


def run_maintenance_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance_duration(PlantTables(spark, data_dir).maintenance_logs)


def run_daily_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_anomaly_trend(PlantTables(spark, data_dir).sensor_readings)


def run_machine_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return machine_health_score(PlantTables(spark, data_dir).sensor_readings)


def run_machine_output_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return machine_output_quartiles(PlantTables(spark, data_dir).production_logs)


def run_daily_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_anomaly_rate(PlantTables(spark, data_dir).sensor_readings)


def run_machine_efficiency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return machine_efficiency_rank(PlantTables(spark, data_dir).production_logs)


def run_rolling_machine_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_machine_temperature(PlantTables(spark, data_dir).sensor_readings)


def run_machine_risk_class(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return machine_risk_class(t.production_logs, t.sensor_readings)
