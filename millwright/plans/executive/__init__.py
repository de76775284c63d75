"""Executive reports: delivery, yield, order mix, growth, scrap, downtime, backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions import iavg, month_start, pct
from millwright.plans.common import count_when, whole
from millwright.sources.tables import OPEN_PRODUCTION, PlantTables


def on_time_delivery_rate(shipments: DataFrame) -> DataFrame:
    """Share of delivered shipments (both arrival dates known) that arrived on time."""
    delivered = shipments.filter(
        (F.col("status") == "Delivered")
        & F.col("actual_arrival_date").isNotNull()
        & F.col("estimated_arrival_date").isNotNull()
    )
    agg = delivered.agg(
        F.count(F.lit(1)).alias("total_delivered_shipments"),
        count_when(F.col("actual_arrival_date") <= F.col("estimated_arrival_date")).alias(
            "on_time_shipments"
        ),
    )
    return agg.withColumn(
        "on_time_delivery_percentage", pct("on_time_shipments", "total_delivered_shipments")
    )


def first_pass_yield(quality_inspections: DataFrame) -> DataFrame:
    """Pass share of final inspections; every attempt counts."""
    final = quality_inspections.filter(F.col("inspection_type") == "FinalInspection")
    agg = final.agg(
        F.count(F.lit(1)).alias("total_final_inspections"),
        count_when(F.col("result") == "Pass").alias("passed_inspections"),
    )
    return agg.withColumn(
        "first_pass_yield_percentage", pct("passed_inspections", "total_final_inspections")
    )


def production_status_mix(production_orders: DataFrame) -> DataFrame:
    """Production orders per status with their share of all orders."""
    counts = production_orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.select(
        "status",
        "order_count",
        pct("order_count", F.sum("order_count").over(whole())).alias(
            "percentage_of_total_orders"
        ),
    ).orderBy(F.col("order_count").desc(), F.col("status").asc_nulls_last())


def monthly_production_growth(production_orders: DataFrame) -> DataFrame:
    """Monthly planned and actual quantity with month-over-month growth of actual."""
    monthly = production_orders.groupBy(
        month_start("scheduled_start_date").alias("production_month")
    ).agg(
        F.sum("planned_quantity").alias("total_planned_quantity"),
        F.sum("actual_quantity").alias("total_actual_quantity"),
    )
    prior = F.lag("total_actual_quantity").over(Window.orderBy("production_month"))
    return (
        monthly.withColumn("prior_month_actual_quantity", prior)
        .withColumn(
            "mom_growth_percentage",
            pct(
                F.col("total_actual_quantity") - F.col("prior_month_actual_quantity"),
                "prior_month_actual_quantity",
            ),
        )
        .orderBy("production_month")
    )


def top_customers_delivered(
    shipments: DataFrame, customers: DataFrame, top: int = 10
) -> DataFrame:
    """The customers with the most delivered quantity, ranked (ties share a rank)."""
    per_customer = (
        shipments.filter(F.col("status") == "Delivered")
        .groupBy("customer_id")
        .agg(
            F.sum("shipped_quantity").alias("total_shipped_quantity"),
            F.count(F.lit(1)).alias("total_shipments"),
        )
    )
    named = per_customer.join(customers.select("customer_id", "customer_name"), "customer_id")
    best = named.orderBy(
        F.col("total_shipped_quantity").desc_nulls_last(), F.col("customer_id")
    ).limit(top)
    rank = F.rank().over(Window.orderBy(F.col("total_shipped_quantity").desc_nulls_last()))
    return best.select(
        "customer_id",
        "customer_name",
        "total_shipped_quantity",
        "total_shipments",
        rank.alias("customer_rank"),
    )


def plant_scrap_and_yield(production_logs: DataFrame) -> DataFrame:
    """Plant-wide units produced and scrapped with scrap and yield percentages."""
    agg = production_logs.agg(
        F.sum("units_produced").alias("total_units_produced"),
        F.sum("units_scrapped").alias("total_units_scrapped"),
    )
    total = F.col("total_units_produced") + F.col("total_units_scrapped")
    return agg.select(
        "total_units_produced",
        "total_units_scrapped",
        pct("total_units_scrapped", total).alias("scrap_rate_percentage"),
        pct("total_units_produced", total).alias("yield_percentage"),
    )


def downtime_per_order(production_logs: DataFrame) -> DataFrame:
    """Truncated mean downtime per logged order and the share with any downtime."""
    per_order = production_logs.groupBy("production_order_id").agg(
        F.sum("downtime_minutes").alias("d")
    )
    agg = per_order.agg(
        F.count(F.lit(1)).alias("total_orders_logged"),
        iavg(F.sum("d"), F.count("d")).alias("avg_downtime_minutes_per_order"),
        count_when(F.col("d") > 0).alias("orders_with_downtime_events"),
    )
    return agg.withColumn(
        "percent_orders_with_downtime",
        pct("orders_with_downtime_events", "total_orders_logged"),
    )


def quarterly_backlog(production_orders: DataFrame) -> DataFrame:
    """Open production orders per scheduled-start quarter and change on the prior quarter."""
    start = F.col("scheduled_start_date")
    per_quarter = production_orders.groupBy(
        F.year(start).alias("order_year"), F.quarter(start).alias("order_quarter")
    ).agg(
        count_when(F.col("status").isin(*OPEN_PRODUCTION)).alias("open_orders"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    prior = F.lag("open_orders").over(Window.orderBy("order_year", "order_quarter"))
    return (
        per_quarter.withColumn("prior_quarter_open_orders", prior)
        .withColumn(
            "backlog_change_vs_prior_quarter",
            F.col("open_orders") - F.col("prior_quarter_open_orders"),
        )
        .orderBy("order_year", "order_quarter")
    )


def run_on_time_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_time_delivery_rate(PlantTables(spark, data_dir).shipments)


def run_first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_pass_yield(PlantTables(spark, data_dir).quality_inspections)


def run_production_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_status_mix(PlantTables(spark, data_dir).production_orders)


def run_monthly_production_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_production_growth(PlantTables(spark, data_dir).production_orders)


def run_top_customers_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return top_customers_delivered(t.shipments, t.customers)


def run_plant_scrap_and_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_scrap_and_yield(PlantTables(spark, data_dir).production_logs)


def run_downtime_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return downtime_per_order(PlantTables(spark, data_dir).production_logs)


def run_quarterly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_backlog(PlantTables(spark, data_dir).production_orders)
