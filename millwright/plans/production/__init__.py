"""Production reports: cycle times, output trends, operators, scrap, schedule risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions import (
    AS_OF,
    as_of_date,
    day_boundaries,
    iavg,
    mean_double,
    month_start,
    pct,
)
from millwright.operators.ranking import asc, rank_rows
from millwright.plans.common import count_when, priority_order, whole
from millwright.sources.tables import OPEN_PRODUCTION, PlantTables, table_path

# Shift names of the plant's three eight-hour shifts, by start hour.
SHIFTS = (("Day", 6), ("Evening", 14), ("Night", 22))


def cycle_time_by_priority(production_orders: DataFrame) -> DataFrame:
    """Planned cycle time in days per priority: truncated mean, minimum and maximum."""
    days = day_boundaries("scheduled_start_date", "scheduled_end_date")
    per_priority = production_orders.withColumn("_days", days).groupBy("priority").agg(
        F.count(F.lit(1)).alias("order_count"),
        iavg(F.sum("_days"), F.count("_days")).alias("avg_planned_cycle_time_days"),
        F.min("_days").alias("min_planned_cycle_time_days"),
        F.max("_days").alias("max_planned_cycle_time_days"),
    )
    return per_priority.orderBy(priority_order(), F.col("priority").asc_nulls_last())


def daily_output_moving_avg(production_logs: DataFrame) -> DataFrame:
    """Daily output and scrap with the mean output of the last seven logged dates."""
    daily = production_logs.groupBy("log_date").agg(
        F.sum("units_produced").alias("daily_units_produced"),
        F.sum("units_scrapped").alias("daily_units_scrapped"),
    )
    last7 = Window.orderBy("log_date").rowsBetween(-6, 0)
    return daily.withColumn(
        "seven_day_moving_avg_output",
        mean_double(
            F.sum("daily_units_produced").over(last7), F.count("daily_units_produced").over(last7)
        ),
    ).orderBy("log_date")


def operator_rank_by_shift(production_logs: DataFrame, operators: DataFrame) -> DataFrame:
    """Operators of the roster ranked by units produced within their assigned shift.

    Only operators with production logs appear. Those whom the roster lacks
    are ranked among themselves, without a name and a shift.
    """
    per_operator = production_logs.groupBy("operator_id").agg(
        F.sum("units_produced").alias("total_units_produced"),
        F.sum("units_scrapped").alias("total_units_scrapped"),
    )
    roster = operators.select("operator_id", F.trim("full_name").alias("full_name"), "shift")
    rank = F.rank().over(
        Window.partitionBy("shift").orderBy(F.col("total_units_produced").desc_nulls_last())
    )
    return (
        per_operator.join(roster, "operator_id", "left")
        .select(
            "operator_id",
            "full_name",
            "shift",
            "total_units_produced",
            "total_units_scrapped",
            rank.alias("productivity_rank_in_shift"),
        )
        .orderBy("shift", "productivity_rank_in_shift", "operator_id")
    )


def shift_performance(production_logs: DataFrame, operators: DataFrame) -> DataFrame:
    """Output, scrap and downtime per assigned operator shift; NULL for operators off the roster."""
    logs = production_logs.join(operators.select("operator_id", "shift"), "operator_id", "left")
    per_shift = logs.groupBy("shift").agg(
        F.countDistinct("production_log_id").alias("total_shift_log_entries"),
        F.sum("units_produced").alias("total_units_produced"),
        F.sum("units_scrapped").alias("total_units_scrapped"),
        F.sum("downtime_minutes").alias("total_downtime_minutes"),
    )
    total = F.col("total_units_produced") + F.col("total_units_scrapped")
    return per_shift.withColumn(
        "scrap_rate_percentage", pct("total_units_scrapped", total)
    ).orderBy(F.col("total_units_produced").desc_nulls_last())


def scrap_by_product(
    production_logs: DataFrame, production_orders: DataFrame, inventory_items: DataFrame
) -> DataFrame:
    """Scrap rate per produced item with a risk tier."""
    per_order = production_logs.groupBy("production_order_id").agg(
        F.sum("units_produced").alias("_p"), F.sum("units_scrapped").alias("_s")
    )
    # Every matching order row counts, so repeated order rows repeat the logs.
    per_item = (
        per_order.join(production_orders.select("production_order_id", "item_id"), "production_order_id")
        .groupBy("item_id")
        .agg(
            F.sum("_p").cast("decimal(24,3)").alias("total_units_produced"),
            F.sum("_s").cast("decimal(24,3)").alias("total_units_scrapped"),
        )
    )
    items = inventory_items.select("item_id", "item_name", "item_category")
    p, s = F.col("total_units_produced"), F.col("total_units_scrapped")
    total = p + s
    exact_rate = F.when(total != 0, s.cast("decimal(20,3)") * 100 / total.cast("decimal(20,3)"))
    tier = (
        F.when(s == 0, "No Scrap")
        .when(exact_rate < 5, "Within Tolerance")
        .when(exact_rate < 15, "Elevated")
        .otherwise("Critical")
    )
    return (
        per_item.join(items, "item_id")
        .select(
            "item_id",
            "item_name",
            "item_category",
            "total_units_produced",
            "total_units_scrapped",
            pct(s, total).alias("scrap_rate_percentage"),
            tier.alias("scrap_risk_category"),
        )
        .orderBy(F.col("scrap_rate_percentage").desc_nulls_last(), "item_id")
    )


def machine_output_rank(production_logs: DataFrame) -> DataFrame:
    """Units produced, downtime and log entries per machine, ranked by output."""
    per_machine = production_logs.groupBy("machine_id").agg(
        F.sum("units_produced").alias("total_units_produced"),
        F.sum("downtime_minutes").alias("total_downtime_minutes"),
        F.count(F.lit(1)).alias("total_log_entries"),
    )
    rank = F.rank().over(Window.orderBy(F.col("total_units_produced").desc_nulls_last()))
    return per_machine.withColumn("output_rank", rank).orderBy("output_rank", "machine_id")


def orders_at_risk(production_orders: DataFrame, as_of=AS_OF) -> DataFrame:
    """Open production orders with days past their scheduled end."""
    end = F.col("scheduled_end_date")
    open_orders = production_orders.filter(F.col("status").isin(*OPEN_PRODUCTION))
    return open_orders.select(
        "production_order_id",
        "production_order_number",
        "status",
        "priority",
        "scheduled_start_date",
        "scheduled_end_date",
        day_boundaries(end, as_of_date(as_of)).alias("days_past_due"),
        F.when(end < as_of_date(as_of), "At Risk").otherwise("On Track").alias("schedule_risk_flag"),
    ).orderBy(F.col("days_past_due").desc_nulls_last(), "production_order_id")


def order_burn_up(production_logs: DataFrame) -> DataFrame:
    """Running total of units produced per production order, one row per log.

    The running sum comes from the distributed ranking, so one order with a
    large share of the logs is summed in slices and stitched together.
    """
    logs = production_logs.select(
        "production_log_id", "production_order_id", "log_date", "units_produced"
    )
    ranked = rank_rows(
        logs,
        [asc("log_date"), asc("production_log_id")],
        partition_by=["production_order_id"],
        running_sum={"cumulative_units_produced": "units_produced"},
    )
    return ranked.withColumn(
        "cumulative_units_produced", F.col("cumulative_units_produced").cast("decimal(24,3)")
    )


def material_consumption_trend(
    production_orders: DataFrame, inventory_items: DataFrame
) -> DataFrame:
    """Monthly actual production per item category with change on the prior month."""
    per_item_month = production_orders.groupBy(
        "item_id", month_start("scheduled_start_date").alias("consumption_month")
    ).agg(F.sum("actual_quantity").alias("_q"))
    monthly = (
        per_item_month.join(inventory_items.select("item_id", "item_category"), "item_id")
        .groupBy("item_category", "consumption_month")
        .agg(F.sum("_q").cast("decimal(24,3)").alias("total_consumed_quantity"))
    )
    prior = F.lag("total_consumed_quantity").over(
        Window.partitionBy("item_category").orderBy("consumption_month")
    )
    return (
        monthly.withColumn("prior_month_consumption", prior)
        .withColumn(
            "mom_change",
            (F.col("total_consumed_quantity") - F.col("prior_month_consumption")).cast(
                "decimal(24,3)"
            ),
        )
        .orderBy("item_category", "consumption_month")
    )


def quality_pass_trend(quality_inspections: DataFrame) -> DataFrame:
    """Monthly inspection pass rate with the prior month's rate."""
    monthly = quality_inspections.groupBy(
        month_start("inspection_ts").alias("inspection_month")
    ).agg(
        F.count(F.lit(1)).alias("total_inspections"),
        count_when(F.col("result") == "Pass").alias("passed_inspections"),
    )
    rate = monthly.withColumn(
        "pass_rate_percentage", pct("passed_inspections", "total_inspections")
    )
    prior = F.lag("pass_rate_percentage").over(Window.orderBy("inspection_month"))
    return rate.withColumn("prior_month_pass_rate", prior).orderBy("inspection_month")


def scrap_rework_trend(
    production_logs: DataFrame, quality_inspections: DataFrame
) -> DataFrame:
    """Monthly scrap rate from logs beside the monthly count of rework inspections."""
    logs = production_logs.groupBy(month_start("log_date").alias("production_month")).agg(
        F.sum("units_produced").alias("total_units_produced"),
        F.sum("units_scrapped").alias("total_units_scrapped"),
    )
    rework = (
        quality_inspections.filter(F.col("result") == "ReworkRequired")
        .groupBy(month_start("inspection_ts").alias("production_month"))
        .agg(F.count(F.lit(1)).alias("_rework"))
    )
    total = F.col("total_units_produced") + F.col("total_units_scrapped")
    return (
        logs.join(rework, "production_month", "left")
        .select(
            "production_month",
            "total_units_produced",
            "total_units_scrapped",
            pct("total_units_scrapped", total).alias("scrap_rate_percentage"),
            F.coalesce(F.col("_rework"), F.lit(0)).cast("long").alias("rework_count"),
        )
        .orderBy("production_month")
    )


def rolling_forecast_baseline(production_orders: DataFrame) -> DataFrame:
    """Monthly actual production, its three-month rolling mean and variance on the prior three."""
    monthly = production_orders.groupBy(
        month_start("scheduled_start_date").alias("production_month")
    ).agg(F.sum("actual_quantity").alias("total_actual_quantity"))
    by_month = Window.orderBy("production_month")
    rolling = F.avg("total_actual_quantity").over(by_month.rowsBetween(-2, 0))
    prior3 = F.avg("total_actual_quantity").over(by_month.rowsBetween(-3, -1))
    return monthly.select(
        "production_month",
        "total_actual_quantity",
        F.round(rolling, 2).cast("decimal(18,2)").alias("three_month_rolling_avg"),
        (F.col("total_actual_quantity") - F.round(prior3, 2))
        .cast("decimal(26,3)")
        .alias("variance_vs_prior_three_month_avg"),
    ).orderBy("production_month")


def production_priority_mix(production_orders: DataFrame) -> DataFrame:
    """Production orders per priority with actual quantity totals, means and share."""
    per_priority = production_orders.groupBy("priority").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("actual_quantity").alias("total_actual_quantity"),
        mean_double(F.sum("actual_quantity"), F.count("actual_quantity")).alias("average_actual_quantity"),
    )
    return per_priority.withColumn(
        "percentage_of_orders", pct("total_orders", F.sum("total_orders").over(whole()))
    ).orderBy(F.col("total_orders").desc(), F.col("priority").asc_nulls_last())


def run_cycle_time_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycle_time_by_priority(PlantTables(spark, data_dir).production_orders)


def run_daily_output_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_output_moving_avg(PlantTables(spark, data_dir).production_logs)


def run_operator_rank_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    operators = spark.read.parquet(table_path(data_dir, "operators"))
    return operator_rank_by_shift(PlantTables(spark, data_dir).production_logs, operators)


def run_shift_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    operators = spark.read.parquet(table_path(data_dir, "operators"))
    return shift_performance(PlantTables(spark, data_dir).production_logs, operators)


def run_scrap_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return scrap_by_product(t.production_logs, t.production_orders, t.inventory_items)


def run_machine_output_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return machine_output_rank(PlantTables(spark, data_dir).production_logs)


def run_orders_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_at_risk(PlantTables(spark, data_dir).production_orders)


def run_order_burn_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_burn_up(PlantTables(spark, data_dir).production_logs)


def run_material_consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return material_consumption_trend(t.production_orders, t.inventory_items)


def run_quality_pass_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_pass_trend(PlantTables(spark, data_dir).quality_inspections)


def run_scrap_rework_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return scrap_rework_trend(t.production_logs, t.quality_inspections)


def run_rolling_forecast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_forecast_baseline(PlantTables(spark, data_dir).production_orders)


def run_production_priority_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_priority_mix(PlantTables(spark, data_dir).production_orders)
