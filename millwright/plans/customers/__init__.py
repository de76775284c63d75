"""Customer and logistics reports: carriers, demand, shipments and delivery times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions import day_boundaries, iavg, mean_double, mean_half_up, month_start, pct
from millwright.operators.ranking import asc, desc, rank_rows
from millwright.plans.common import count_when
from millwright.sources.tables import PlantTables, table_path


def _named(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    return per_customer.join(customers.select("customer_id", "customer_name"), "customer_id")


def carrier_on_time(shipments: DataFrame) -> DataFrame:
    """Delivered and on-time counts and truncated mean transit days per carrier."""
    delivered = F.col("status") == "Delivered"
    transit = F.when(
        F.col("actual_arrival_date").isNotNull(),
        day_boundaries("shipment_date", "actual_arrival_date"),
    )
    per_carrier = shipments.withColumn("_transit", transit).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_when(delivered).alias("delivered_shipments"),
        count_when(delivered & (F.col("actual_arrival_date") <= F.col("estimated_arrival_date"))).alias(
            "on_time_deliveries"
        ),
        iavg(F.sum("_transit"), F.count("_transit")).alias("avg_transit_days"),
    )
    # NULL carriers form their own group first and are relabelled afterwards.
    return per_carrier.select(
        F.coalesce("carrier", F.lit("Unknown")).alias("carrier"),
        "total_shipments",
        "delivered_shipments",
        "on_time_deliveries",
        pct("on_time_deliveries", "delivered_shipments").alias("on_time_rate_percentage"),
        "avg_transit_days",
    ).orderBy(F.col("on_time_rate_percentage").desc_nulls_last(), "carrier")


def customer_planned_demand(production_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly planned demand per customer with neighbouring months and a quartile."""
    monthly = (
        production_orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("scheduled_start_date").alias("demand_month"))
        .agg(F.sum("planned_quantity").alias("total_demand_quantity"))
    )
    named = _named(monthly, customers)
    per_customer = Window.partitionBy("customer_id").orderBy("demand_month")
    with_neighbours = named.select(
        "customer_id",
        "customer_name",
        "demand_month",
        "total_demand_quantity",
        F.lag("total_demand_quantity").over(per_customer).alias("prior_month_demand"),
        F.lead("total_demand_quantity").over(per_customer).alias("next_month_demand"),
    )
    return rank_rows(
        with_neighbours,
        [desc("total_demand_quantity"), asc("customer_id"), asc("demand_month")],
        ntile=("demand_quartile", 4),
    )


def customer_shipped_rank(customers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipped quantity and shipment count per customer, dense-ranked."""
    per_customer = shipments.groupBy("customer_id").agg(
        F.sum("shipped_quantity").alias("total_shipped_quantity"),
        F.count(F.lit(1)).alias("total_shipments"),
    )
    named = _named(per_customer, customers)
    rank = F.dense_rank().over(Window.orderBy(F.col("total_shipped_quantity").desc_nulls_last()))
    return named.select(
        "customer_id",
        "customer_name",
        "total_shipped_quantity",
        "total_shipments",
        rank.alias("customer_rank"),
    ).orderBy("customer_rank", "customer_id")


def monthly_shipments(shipments: DataFrame) -> DataFrame:
    """Monthly shipped quantity with the prior month's quantity and the difference."""
    monthly = shipments.groupBy(month_start("shipment_date").alias("shipment_month")).agg(
        F.sum("shipped_quantity").alias("total_quantity")
    )
    prior = F.lag("total_quantity").over(Window.orderBy("shipment_month"))
    return (
        monthly.withColumn("previous_month", prior)
        .withColumn("monthly_difference", F.col("total_quantity") - F.col("previous_month"))
        .orderBy("shipment_month")
    )


def carrier_volume_rank(shipments: DataFrame) -> DataFrame:
    """Shipments and quantity per carrier (NULL kept), dense-ranked by quantity."""
    per_carrier = shipments.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum("shipped_quantity").alias("total_quantity"),
        mean_double(F.sum("shipped_quantity"), F.count("shipped_quantity")).alias("average_shipment_quantity"),
    )
    rank = F.dense_rank().over(Window.orderBy(F.col("total_quantity").desc_nulls_last()))
    return per_carrier.withColumn("carrier_rank", rank).orderBy(
        "carrier_rank", F.col("carrier").asc_nulls_last()
    )


def customer_actual_demand(production_orders: DataFrame) -> DataFrame:
    """Monthly actual production per customer (NULL kept) with neighbouring months."""
    monthly = production_orders.groupBy(
        "customer_id", month_start("scheduled_start_date").alias("demand_month")
    ).agg(F.sum("actual_quantity").alias("monthly_demand"))
    per_customer = Window.partitionBy("customer_id").orderBy("demand_month")
    return monthly.select(
        "customer_id",
        "demand_month",
        "monthly_demand",
        F.lag("monthly_demand").over(per_customer).alias("previous_month_demand"),
        F.lead("monthly_demand").over(per_customer).alias("next_month_demand"),
    ).orderBy(F.col("customer_id").asc_nulls_first(), "demand_month")


def customer_shipment_frequency(customers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipment count and quantity for every customer, dense-ranked by count."""
    per_customer = shipments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("shipped_quantity").alias("total_quantity")
    )
    joined = customers.select("customer_id", "customer_name").join(
        per_customer, "customer_id", "left"
    )
    out = joined.select(
        "customer_id",
        "customer_name",
        F.coalesce("_n", F.lit(0).cast("long")).alias("shipment_count"),
        "total_quantity",
    )
    rank = F.dense_rank().over(Window.orderBy(F.col("shipment_count").desc()))
    return out.withColumn("frequency_rank", rank).orderBy("frequency_rank", "customer_id")


def customer_production_rank(customers: DataFrame, production_orders: DataFrame) -> DataFrame:
    """Actual production and order count per customer, dense-ranked."""
    per_customer = production_orders.groupBy("customer_id").agg(
        F.sum("actual_quantity").alias("total_production"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    named = _named(per_customer, customers)
    rank = F.dense_rank().over(Window.orderBy(F.col("total_production").desc_nulls_last()))
    return named.select(
        "customer_id", "customer_name", "total_production", "total_orders", rank.alias("production_rank")
    ).orderBy("production_rank", "customer_id")


def shipments_by_country(customers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipments and quantity per customer country, dense-ranked."""
    per_customer = shipments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("shipped_quantity").alias("_q")
    )
    joined = per_customer.join(customers.select("customer_id", "country"), "customer_id")
    per_country = joined.groupBy("country").agg(
        F.sum("_n").cast("long").alias("total_shipments"),
        F.sum("_q").cast("decimal(24,3)").alias("total_quantity"),
    )
    rank = F.dense_rank().over(Window.orderBy(F.col("total_quantity").desc_nulls_last()))
    return per_country.withColumn("country_rank", rank).orderBy(
        "country_rank", F.col("country").asc_nulls_last()
    )


def customer_growth(customers: DataFrame) -> DataFrame:
    """New customers per month and the running total."""
    monthly = customers.groupBy(month_start("created_at").alias("created_month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    running = Window.orderBy("created_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn(
        "cumulative_customers", F.sum("new_customers").over(running).cast("long")
    ).orderBy("created_month")


def customer_completion_rate(production_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each customer's production orders that are completed."""
    per_customer = production_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_when(F.col("status") == "Completed").alias("completed_orders"),
    )
    named = _named(per_customer, customers)
    return named.select(
        "customer_id",
        "customer_name",
        "total_orders",
        "completed_orders",
        pct("completed_orders", "total_orders").alias("completion_rate"),
    ).orderBy(F.col("completion_rate").desc_nulls_last(), "customer_id")


def customer_shipment_timeline(shipments: DataFrame) -> DataFrame:
    """Each customer's shipments in sequence with the previous shipment date.

    One customer can hold a large share of all shipments, so the sequence is
    numbered by the distributed ranking, which splits a hot customer over
    several tasks, instead of one window partition per customer.
    """
    rows = shipments.select("customer_id", "shipment_id", "shipment_date", "shipped_quantity")
    ranked = rank_rows(
        rows,
        [asc("shipment_date"), asc("shipment_id")],
        partition_by=["customer_id"],
        row_number="shipment_sequence",
        lag={"previous_shipment_date": "shipment_date"},
    )
    return ranked.withColumn("shipment_sequence", F.col("shipment_sequence").cast("int"))


def customer_delivery_time(customers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Truncated mean, fastest and slowest delivery days per customer."""
    arrived = shipments.filter(F.col("actual_arrival_date").isNotNull()).withColumn(
        "_days", day_boundaries("shipment_date", "actual_arrival_date")
    )
    per_customer = arrived.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        iavg(F.sum("_days"), F.count("_days")).cast("decimal(18,2)").alias("average_delivery_days"),
        F.min("_days").alias("fastest_delivery"),
        F.max("_days").alias("slowest_delivery"),
    )
    named = _named(per_customer, customers)
    return named.select(
        "customer_id",
        "customer_name",
        "total_shipments",
        "average_delivery_days",
        "fastest_delivery",
        "slowest_delivery",
    ).orderBy(F.col("average_delivery_days").asc_nulls_last(), "customer_id")


def customer_demand_quartiles(production_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers placed in quartiles by total actual production."""
    per_customer = production_orders.groupBy("customer_id").agg(
        F.sum("actual_quantity").alias("total_demand")
    )
    named = _named(per_customer, customers).select("customer_id", "customer_name", "total_demand")
    quartile = F.ntile(4).over(
        Window.orderBy(F.col("total_demand").desc_nulls_last(), F.col("customer_id"))
    )
    return named.withColumn("demand_quartile", quartile).orderBy(
        "demand_quartile", F.col("total_demand").desc_nulls_last(), "customer_id"
    )


def carrier_speed_rank(shipments: DataFrame) -> DataFrame:
    """Truncated mean delivery days per carrier, dense-ranked fastest first."""
    arrived = shipments.filter(F.col("actual_arrival_date").isNotNull()).withColumn(
        "_days", day_boundaries("shipment_date", "actual_arrival_date")
    )
    per_carrier = arrived.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        iavg(F.sum("_days"), F.count("_days")).alias("_t"),
    )
    rank = F.dense_rank().over(Window.orderBy(F.col("_t").asc_nulls_last()))
    return per_carrier.select(
        "carrier",
        "total_shipments",
        F.col("_t").cast("decimal(18,2)").alias("average_delivery_days"),
        rank.alias("carrier_performance_rank"),
    ).orderBy("carrier_performance_rank", F.col("carrier").asc_nulls_last())


def customer_dashboard(shipments: DataFrame) -> DataFrame:
    """One-row shipping summary."""
    return shipments.agg(
        F.countDistinct("customer_id").alias("total_customers"),
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum("shipped_quantity").alias("total_shipped_quantity"),
        mean_half_up(F.sum("shipped_quantity"), F.count("shipped_quantity"), 2).alias(
            "average_shipment_quantity"
        ),
        F.min("shipment_date").alias("first_shipment"),
        F.max("shipment_date").alias("latest_shipment"),
    )


def trace_shipments(
    shipments: DataFrame,
    production_logs: DataFrame,
    quality_inspections: DataFrame,
    operators: DataFrame,
) -> DataFrame:
    """Machines, operators and the deciding final inspection behind every shipment.

    The deciding inspection is the order's latest final one up to the day of
    shipment. Inspections and shipments meet per order and day, so an order
    with many of both never pairs them all.
    """
    made_by = production_logs.groupBy("production_order_id").agg(
        F.count_distinct("machine_id").alias("machines_used"),
        F.count_distinct("operator_id").alias("operators_used"),
    )
    traced = shipments.select(
        "shipment_id", "production_order_id", "customer_id", "shipment_date", "status"
    ).distinct()
    inspection = F.struct("inspection_ts", "inspection_id", "result", "inspector_operator_id")
    inspected = (
        quality_inspections.where("inspection_type = 'FinalInspection' and inspection_ts is not null")
        .groupBy("production_order_id", F.to_date("inspection_ts").alias("shipment_date"))
        .agg(F.max(inspection).alias("latest"))
    )
    days = traced.select("production_order_id", "shipment_date").dropna().distinct()
    so_far = Window.partitionBy("production_order_id").orderBy("shipment_date")
    deciding = (
        days.join(inspected, ["production_order_id", "shipment_date"], "full")
        .withColumn("deciding", F.last("latest", ignorenulls=True).over(so_far))
        .select("production_order_id", "shipment_date", "deciding.*")
    )
    names = operators.groupBy(F.col("operator_id").alias("inspector_operator_id")).agg(
        F.min("full_name").alias("inspector_name")
    )
    release = (
        F.when(F.col("inspection_id").isNull(), "Not inspected")
        .when(F.col("result") == "Pass", "Passed")
        .otherwise("Not passed")
    )
    return (
        traced.join(made_by, "production_order_id", "left")
        .join(deciding, ["production_order_id", "shipment_date"], "left")
        .join(names, "inspector_operator_id", "left")
        .select(
            "shipment_id",
            "production_order_id",
            "customer_id",
            "shipment_date",
            "status",
            F.coalesce("machines_used", F.lit(0)).alias("machines_used"),
            F.coalesce("operators_used", F.lit(0)).alias("operators_used"),
            F.col("inspection_id").alias("final_inspection_id"),
            F.col("result").alias("final_result"),
            "inspector_name",
            release.alias("release_status"),
        )
    )


def run_carrier_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_on_time(PlantTables(spark, data_dir).shipments)


def run_customer_planned_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return customer_planned_demand(t.production_orders, t.customers)


def run_customer_shipped_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return customer_shipped_rank(t.customers, t.shipments)


def run_monthly_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_shipments(PlantTables(spark, data_dir).shipments)


def run_carrier_volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_volume_rank(PlantTables(spark, data_dir).shipments)


def run_customer_actual_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_actual_demand(PlantTables(spark, data_dir).production_orders)


def run_customer_shipment_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return customer_shipment_frequency(t.customers, t.shipments)


def run_customer_production_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return customer_production_rank(t.customers, t.production_orders)


def run_shipments_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return shipments_by_country(t.customers, t.shipments)


def run_customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_growth(PlantTables(spark, data_dir).customers)


def run_customer_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return customer_completion_rate(t.production_orders, t.customers)


def run_customer_shipment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_shipment_timeline(PlantTables(spark, data_dir).shipments)


def run_customer_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return customer_delivery_time(t.customers, t.shipments)


def run_customer_demand_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return customer_demand_quartiles(t.production_orders, t.customers)


def run_carrier_speed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_speed_rank(PlantTables(spark, data_dir).shipments)


def run_customer_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_dashboard(PlantTables(spark, data_dir).shipments)


def run_trace_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    operators = spark.read.parquet(table_path(data_dir, "operators"))
    return trace_shipments(t.shipments, t.production_logs, t.quality_inspections, operators)
