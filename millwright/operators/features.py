"""Feature engineering on the plant tables.

Each ``enrich_*`` returns its first input with the new columns appended, one
row per input row. Rates and durations are doubles rounded half to even after
scaling (``half_even``), as the curated tables store them; null quantities
count as zero where the rule says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions import (
    AS_OF,
    as_of_date,
    as_of_timestamp,
    day_boundaries,
    elapsed_days_floor,
    elapsed_hours,
    elapsed_minutes,
    half_even,
)
from millwright.sources.tables import OPEN_PURCHASE

DOWNTIME_THRESHOLD_MINUTES = 30
OVERDUE_AFTER_DAYS = 180
GRACE_DAYS = 0


def _zero(column: str) -> F.Column:
    return F.coalesce(F.col(column), F.lit(0))


def enrich_inventory(inventory_items: DataFrame) -> DataFrame:
    """Stock status against the reorder level, and the stock value."""
    q = _zero("quantity_on_hand")
    r = _zero("reorder_level")
    # Ratio thresholds compared exactly: q/r < 1, <= 1.5, <= 4.
    status = (
        F.when(r <= 0, "Adequate")
        .when(q <= 0, "OutOfStock")
        .when(q < r, "Shortage")
        .when(q * 2 <= r * 3, "Low")
        .when(q <= r * 4, "Adequate")
        .otherwise("Overstock")
    )
    value = half_even(q.cast("double") * F.col("unit_cost").cast("double"), 2)
    return inventory_items.withColumns({"inventory_status": status, "inventory_value": value})


def enrich_purchase_orders(
    purchase_orders: DataFrame, as_of=AS_OF, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Lead time and supplier delay as of a snapshot date."""
    status = F.col("status")
    expected = F.col("expected_delivery_date")
    late = day_boundaries(expected, as_of_date(as_of)) - grace_days
    delay = (
        F.when(status == "Received", F.lit(0))
        .when(status == "Cancelled", F.lit(None))
        .when(expected.isNull(), F.lit(None))
        .when(status.isin(*OPEN_PURCHASE), F.greatest(late, F.lit(0)))
        .otherwise(F.lit(0))
        .cast("int")
    )
    return purchase_orders.withColumns(
        {
            "days_to_expected_delivery": day_boundaries("order_date", expected),
            "supplier_delay_days": delay,
        }
    ).withColumn(
        "supplier_delay", F.coalesce((F.col("supplier_delay_days") > 0).cast("int"), F.lit(0))
    )


def enrich_purchase_lines(purchase_order_lines: DataFrame) -> DataFrame:
    """Line total, received share and a fully-received flag."""
    ordered = _zero("quantity_ordered").cast("double")
    received = _zero("quantity_received").cast("double")
    price = _zero("unit_price").cast("double")
    rate = F.when(ordered > 0, half_even(received / ordered, 4)).otherwise(F.lit(0.0))
    return purchase_order_lines.withColumns(
        {"line_total": half_even(ordered * price, 2), "received_rate": rate}
    ).withColumn("fully_received", (F.col("received_rate") >= 0.999).cast("int"))


def enrich_machines(
    machines: DataFrame,
    maintenance_logs: DataFrame,
    as_of=AS_OF,
    overdue_after_days: int = OVERDUE_AFTER_DAYS,
) -> DataFrame:
    """Last completed maintenance, whole days since it and an overdue flag."""
    last = (
        maintenance_logs.filter(F.col("status") == "Completed")
        .groupBy("machine_id")
        .agg(F.max("start_time").alias("last_maintenance_date"))
    )
    days = elapsed_days_floor("last_maintenance_date", as_of_timestamp(as_of))
    overdue = F.when(
        F.col("last_maintenance_date").isNull() | (F.col("days_since_last_maintenance") > overdue_after_days),
        1,
    ).otherwise(0)
    return (
        machines.join(last, "machine_id", "left")
        .withColumn("days_since_last_maintenance", days)
        .withColumn("maintenance_overdue", overdue)
    )


def enrich_production_orders(
    production_orders: DataFrame, production_logs: DataFrame
) -> DataFrame:
    """Actual finish, delay past the scheduled end date, variance and completion rate."""
    finish = production_logs.groupBy("production_order_id").agg(
        F.max("shift_end_time").alias("actual_finish_time")
    )
    end_midnight = F.col("scheduled_end_date").cast("timestamp_ntz")
    minutes = elapsed_minutes(end_midnight, F.col("actual_finish_time"))
    delay = F.coalesce(F.greatest(half_even(minutes, 2), F.lit(0.0)), F.lit(0.0))
    planned = _zero("planned_quantity").cast("double")
    actual = _zero("actual_quantity").cast("double")
    completion = F.when(planned > 0, half_even(actual / planned, 4)).otherwise(F.lit(0.0))
    return (
        production_orders.join(finish, "production_order_id", "left")
        .withColumn("production_delay_minutes", delay)
        .withColumns(
            {
                "is_delayed": (F.col("production_delay_minutes") > 0).cast("int"),
                "quantity_variance": half_even(actual - planned, 2),
                "completion_rate": completion,
            }
        )
    )


def enrich_production_logs(
    production_logs: DataFrame, downtime_threshold: int = DOWNTIME_THRESHOLD_MINUTES
) -> DataFrame:
    """Shift hours, downtime flag, utilization and scrap rate per log."""
    hours = half_even(elapsed_hours("shift_start_time", "shift_end_time"), 3)
    down = _zero("downtime_minutes").cast("double")
    produced = _zero("units_produced").cast("double")
    scrapped = _zero("units_scrapped").cast("double")
    total = produced + scrapped
    with_hours = production_logs.withColumn("production_duration_hours", hours)
    m = F.col("production_duration_hours") * 60.0
    utilization = F.when(m > 0, half_even(F.greatest(m - down, F.lit(0.0)) / m, 4)).otherwise(
        F.lit(0.0)
    )
    scrap = F.when(total > 0, half_even(scrapped / total, 4)).otherwise(F.lit(0.0))
    return with_hours.withColumns(
        {
            "downtime_flag": (down > downtime_threshold).cast("int"),
            "machine_utilization_rate": utilization,
            "scrap_rate": scrap,
        }
    )


def enrich_inspections(quality_inspections: DataFrame) -> DataFrame:
    """Passed unless the result is exactly Fail or ReworkRequired."""
    failed = F.coalesce(F.col("result").isin("Fail", "ReworkRequired"), F.lit(False))
    return quality_inspections.withColumn("inspection_passed", (~failed).cast("int"))


def enrich_maintenance(maintenance_logs: DataFrame) -> DataFrame:
    """Job duration in hours and an unplanned flag."""
    hours = F.coalesce(half_even(elapsed_hours("start_time", "end_time"), 3), F.lit(0.0))
    unplanned = F.coalesce(
        F.col("maintenance_type").isin("Corrective", "Emergency"), F.lit(False)
    ).cast("int")
    return maintenance_logs.withColumns(
        {"maintenance_duration_hours": hours, "is_unplanned": unplanned}
    )


def enrich_shipments(shipments: DataFrame) -> DataFrame:
    """Arrival delay in days and an on-time flag for arrived shipments."""
    d = day_boundaries("estimated_arrival_date", "actual_arrival_date")
    delay = F.when(d < 0, F.lit(0)).otherwise(d)
    with_delay = shipments.withColumn("shipment_delay_days", delay)
    dd = F.col("shipment_delay_days")
    on_time = (
        F.when(F.col("actual_arrival_date").isNull(), F.lit(None))
        .when(dd.isNull() | (dd == 0), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )
    return with_delay.withColumn("on_time_delivery", on_time)
