"""Supplier and procurement reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions import (
    AS_OF,
    as_of_date,
    day_boundaries,
    iavg,
    mean_double,
    mean_half_up,
    month_start,
    pct,
)
from millwright.operators.ranking import asc, desc, rank_rows
from millwright.plans.common import count_when, whole
from millwright.sources.tables import OPEN_PURCHASE, PlantTables


def _overdue(as_of) -> F.Column:
    return F.col("status").isin(*OPEN_PURCHASE) & (
        F.col("expected_delivery_date") < as_of_date(as_of)
    )


def supplier_on_time_rank(
    purchase_orders: DataFrame, suppliers: DataFrame, as_of=AS_OF
) -> DataFrame:
    """Suppliers ranked by the share of their non-cancelled orders that are overdue."""
    live = purchase_orders.filter(
        F.col("status").isNull() | (F.col("status") != "Cancelled")
    )
    per_supplier = live.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_when(F.col("status") == "Received").alias("received_orders"),
        count_when(_overdue(as_of)).alias("overdue_open_orders"),
    )
    joined = per_supplier.join(
        suppliers.select("supplier_id", "supplier_code", "supplier_name", "quality_rating"),
        "supplier_id",
    )
    rated = joined.withColumn(
        "overdue_rate_percentage", pct("overdue_open_orders", "total_orders")
    )
    rank = F.rank().over(Window.orderBy(F.col("overdue_rate_percentage").asc_nulls_first()))
    return rated.select(
        "supplier_id",
        "supplier_code",
        "supplier_name",
        "quality_rating",
        "total_orders",
        "received_orders",
        "overdue_open_orders",
        "overdue_rate_percentage",
        rank.alias("on_time_performance_rank"),
    ).orderBy("on_time_performance_rank", "supplier_id")


def supplier_risk_scorecard(
    suppliers: DataFrame, purchase_orders: DataFrame, as_of=AS_OF
) -> DataFrame:
    """Active suppliers' spend, orders and delayed orders with a risk tier."""
    per_supplier = purchase_orders.groupBy("supplier_id").agg(
        F.sum("total_amount").alias("_spend"),
        F.count(F.lit(1)).alias("_orders"),
        count_when(_overdue(as_of)).alias("_delayed"),
    )
    active = suppliers.filter(F.col("is_active") == 1).select(
        "supplier_id", "supplier_name", "quality_rating"
    )
    joined = active.join(per_supplier, "supplier_id", "left")
    out = joined.select(
        "supplier_id",
        "supplier_name",
        "quality_rating",
        F.coalesce("_spend", F.lit(0).cast("decimal(26,2)")).alias("total_spend"),
        F.coalesce("_orders", F.lit(0).cast("long")).alias("total_orders"),
        F.coalesce("_delayed", F.lit(0).cast("long")).alias("delayed_orders"),
    )
    rating, delayed = F.col("quality_rating"), F.col("delayed_orders")
    tier = (
        F.when((rating < 3) | (delayed > 5), "High Risk")
        .when((rating < 4) | delayed.between(1, 5), "Moderate Risk")
        .otherwise("Low Risk")
    )
    return out.withColumn("supplier_risk_tier", tier).orderBy(
        "supplier_risk_tier", F.col("total_spend").desc(), "supplier_id"
    )


def line_fulfillment(purchase_order_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Received share and status of every line on a non-cancelled order."""
    live = purchase_orders.filter(
        F.col("status").isNull() | (F.col("status") != "Cancelled")
    ).select("purchase_order_id")
    lines = purchase_order_lines.join(live, "purchase_order_id", "left_semi")
    got, ordered = F.col("quantity_received"), F.col("quantity_ordered")
    status = (
        F.when(got == 0, "Not Received")
        .when(got >= ordered, "Fully Received")
        .otherwise("Partially Received")
    )
    return lines.select(
        "purchase_order_line_id",
        "purchase_order_id",
        "item_id",
        "quantity_ordered",
        "quantity_received",
        pct(got, ordered).alias("fulfillment_rate_percentage"),
        status.alias("fulfillment_status"),
    ).orderBy(F.col("fulfillment_rate_percentage").asc_nulls_first(), "purchase_order_line_id")


def lead_time_variability(purchase_orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lead time mean, spread and range per supplier with more than one dated order."""
    lead = day_boundaries("order_date", "expected_delivery_date")
    per_supplier = (
        purchase_orders.filter(F.col("expected_delivery_date").isNotNull())
        .withColumn("_lead", lead)
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            iavg(F.sum("_lead"), F.count("_lead")).alias("avg_lead_time_days"),
            F.round(F.stddev_samp("_lead"), 2).cast("decimal(18,2)").alias("lead_time_std_dev_days"),
            F.min("_lead").alias("min_lead_time_days"),
            F.max("_lead").alias("max_lead_time_days"),
        )
        .filter(F.col("total_orders") > 1)
    )
    return (
        per_supplier.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .select(
            "supplier_id",
            "supplier_name",
            "total_orders",
            "avg_lead_time_days",
            "lead_time_std_dev_days",
            "min_lead_time_days",
            "max_lead_time_days",
        )
        .orderBy(F.col("lead_time_std_dev_days").desc_nulls_last(), "supplier_id")
    )


def supplier_spend_rank(suppliers: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Purchase orders and spend per supplier, dense-ranked by spend."""
    per_supplier = purchase_orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_purchase_orders"),
        F.sum("total_amount").alias("total_spend"),
    )
    joined = per_supplier.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    rank = F.dense_rank().over(Window.orderBy(F.col("total_spend").desc_nulls_last()))
    return joined.select(
        "supplier_id", "supplier_name", "total_purchase_orders", "total_spend", rank.alias("spend_rank")
    ).orderBy("spend_rank", "supplier_id")


def supplier_order_frequency(suppliers: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Purchase order count for every supplier, dense-ranked."""
    counts = purchase_orders.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = suppliers.select("supplier_id", "supplier_name").join(counts, "supplier_id", "left")
    n = F.coalesce("_n", F.lit(0).cast("long"))
    out = joined.select("supplier_id", "supplier_name", n.alias("purchase_order_count"))
    rank = F.dense_rank().over(Window.orderBy(F.col("purchase_order_count").desc()))
    return out.withColumn("frequency_rank", rank).orderBy("frequency_rank", "supplier_id")


def monthly_procurement_spend(purchase_orders: DataFrame) -> DataFrame:
    """Monthly purchase spend with the prior month's spend and the difference."""
    monthly = purchase_orders.groupBy(month_start("order_date").alias("purchase_month")).agg(
        F.sum("total_amount").alias("monthly_spend")
    )
    prior = F.lag("monthly_spend").over(Window.orderBy("purchase_month"))
    return (
        monthly.withColumn("previous_month_spend", prior)
        .withColumn("spend_difference", F.col("monthly_spend") - F.col("previous_month_spend"))
        .orderBy("purchase_month")
    )


def supplier_quality_rank(suppliers: DataFrame) -> DataFrame:
    """Active suppliers dense-ranked by quality rating, unrated last."""
    active = suppliers.filter(F.col("is_active") == 1)
    rank = F.dense_rank().over(Window.orderBy(F.col("quality_rating").desc_nulls_last()))
    return active.select(
        "supplier_id",
        "supplier_code",
        "supplier_name",
        "country",
        "quality_rating",
        rank.alias("quality_rank"),
    ).orderBy("quality_rank", "supplier_name", "supplier_id")


def order_fulfillment(purchase_order_lines: DataFrame) -> DataFrame:
    """Ordered and received totals per purchase order with a fulfillment status."""
    per_order = purchase_order_lines.groupBy("purchase_order_id").agg(
        F.sum("quantity_ordered").alias("total_ordered"),
        F.sum("quantity_received").alias("total_received"),
    )
    rated = per_order.withColumn(
        "fulfillment_percentage", pct("total_received", "total_ordered")
    )
    p = F.col("fulfillment_percentage")
    status = (
        F.when(F.col("total_received") == F.col("total_ordered"), "Complete")
        .when(p >= 90, "Nearly Complete")
        .when(p >= 50, "Partial")
        .otherwise("Low Fulfillment")
    )
    return rated.withColumn("fulfillment_status", status).orderBy(
        p.desc_nulls_last(), "purchase_order_id"
    )


def purchase_status_mix(purchase_orders: DataFrame) -> DataFrame:
    """Purchase orders per status with their share of all orders."""
    counts = purchase_orders.groupBy("status").agg(F.count(F.lit(1)).alias("purchase_order_count"))
    return counts.withColumn(
        "percentage_of_orders", pct("purchase_order_count", F.sum("purchase_order_count").over(whole()))
    ).orderBy(F.col("purchase_order_count").desc(), F.col("status").asc_nulls_last())


def monthly_purchase_volume(purchase_orders: DataFrame) -> DataFrame:
    """Monthly purchase order count, spend and mean order value."""
    return (
        purchase_orders.groupBy(month_start("order_date").alias("purchase_month"))
        .agg(
            F.count(F.lit(1)).alias("purchase_order_count"),
            F.sum("total_amount").alias("total_spend"),
            mean_double(F.sum("total_amount"), F.count("total_amount")).alias("average_order_value"),
        )
        .orderBy("purchase_month")
    )


def purchase_spend_quartiles(purchase_orders: DataFrame) -> DataFrame:
    """Every purchase order row placed in a spend quartile.

    The order table grows with the plant, so the quartiles come from the
    distributed ranking rather than one ordered window.
    """
    rows = purchase_orders.select("purchase_order_id", "po_number", "supplier_id", "total_amount")
    return rank_rows(
        rows,
        [desc("total_amount", nulls_last=True), asc("purchase_order_id")],
        ntile=("spend_quartile", 4),
    )


def procurement_dashboard(purchase_orders: DataFrame) -> DataFrame:
    """One-row procurement summary."""
    return purchase_orders.agg(
        F.count(F.lit(1)).alias("total_purchase_orders"),
        F.countDistinct("supplier_id").alias("active_suppliers"),
        F.sum("total_amount").alias("total_procurement_spend"),
        mean_half_up(F.sum("total_amount"), F.count("total_amount"), 2).alias(
            "average_purchase_order_value"
        ),
        F.min("order_date").alias("earliest_order"),
        F.max("order_date").alias("latest_order"),
    )


def run_supplier_on_time_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return supplier_on_time_rank(t.purchase_orders, t.suppliers)


def run_supplier_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return supplier_risk_scorecard(t.suppliers, t.purchase_orders)


def run_line_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return line_fulfillment(t.purchase_order_lines, t.purchase_orders)


def run_lead_time_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return lead_time_variability(t.purchase_orders, t.suppliers)


def run_supplier_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return supplier_spend_rank(t.suppliers, t.purchase_orders)


def run_supplier_order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return supplier_order_frequency(t.suppliers, t.purchase_orders)


def run_monthly_procurement_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_procurement_spend(PlantTables(spark, data_dir).purchase_orders)


def run_supplier_quality_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_quality_rank(PlantTables(spark, data_dir).suppliers)


def run_order_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_fulfillment(PlantTables(spark, data_dir).purchase_order_lines)


def run_purchase_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_status_mix(PlantTables(spark, data_dir).purchase_orders)


def run_monthly_purchase_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_purchase_volume(PlantTables(spark, data_dir).purchase_orders)


def run_purchase_spend_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_spend_quartiles(PlantTables(spark, data_dir).purchase_orders)


def run_procurement_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return procurement_dashboard(PlantTables(spark, data_dir).purchase_orders)
